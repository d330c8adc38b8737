"""One job per published result: each takes (spark, data folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (embedding_dedup, exact_dedup, language, line_dedup, packing, posting_lists, severity, sharding, simhash,
                            subword_samples, token_counts)
from marketlens.session import materialiser, ship_library, table_path, work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), materialiser(spark, "shards"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents"), materialiser(spark, "lines"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and join those at most two bits apart into components."""
    ship_library(spark)
    found = simhash.near_duplicates(_table(spark, folder, "documents"), materialiser(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the 50k byte-level vocabulary, and whether they exceed a context of 512."""
    ship_library(spark)
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document into pieces of at most 4096 tokens and pack them into full training sequences."""
    ship_library(spark)
    return packing.pack_documents(_table(spark, folder, "documents"), materialiser(spark, "packing"),
                                  tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Join embeddings of one label with a cosine of 0.98 or more; the smallest id of each component is kept."""
    ship_library(spark)
    found = embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"), materialiser(spark, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    ship_library(spark)
    return posting_lists.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0,
                                            materialiser(spark, "neighbours"), neighbours=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a third of them, held out, only serves to measure the accuracy."""
    ship_library(spark)
    documents = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = language.fit_language(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    ship_library(spark)
    documents = _table(spark, folder, "documents")
    model = severity.fit_severity(documents, _table(spark, folder, "labels"), materialiser(spark, "toxicity"))
    found = documents.select("doc_id", severity.severity(F.col("text"), model).alias("found"))
    return found.select("doc_id", F.col("found.expected").alias("severity"), "found.grade", "found.toxic")


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct random segmentations of every document, for training that varies the pieces of a word."""
    ship_library(spark)
    return subword_samples.sample_segmentations(_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"), samples=2)


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, with the one that stays of each."""
    path = table_path(folder, "documents")
    # as a pattern, since a stream takes a single file only through one
    found = exact_dedup.exact_duplicates(spark, f"{path[:-1]}[{path[-1]}]", work_path(spark, "arrivals"), materialiser(spark, "exact"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
