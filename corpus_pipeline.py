"""From raw documents to packed training sequences, a stage at a time.

Toxic documents and those in no known language go first, then lines that a site repeats, then near copies, and what is
left is packed.  Each stage takes (spark, documents, data folder) and returns a DataFrame; all but the last keep the
columns of ``documents``.  Stages are written and read again, so a lost executor costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language, line_dedup, packing, severity, simhash
from marketlens.llm.jobs import tokenizer_path
from marketlens.session import materialiser, ship_library, table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model learned from the labelled ones."""
    ship_library(spark)
    model = severity.fit_severity(docs, spark.read.parquet(table_path(sf_dir, "labels")), materialiser(spark, "toxicity"))
    return docs.where(~severity.severity(F.col("text"), model)["toxic"])


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is near enough to that of a known language; texts without letters go."""
    ship_library(spark)
    return docs.where(~language.language(F.col("text"), language.fit_language(docs))["rejected"])


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    cleaned = line_dedup.drop_boilerplate(docs, materialiser(spark, "lines"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    ship_library(spark)
    store = materialiser(spark, "simhash")
    copies = store(simhash.near_duplicates(docs, store).where("doc_id != component_id").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 4096 tokens."""
    ship_library(spark)
    return packing.pack_documents(docs, materialiser(spark, "packing"), tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("boilerplate lines", without_boilerplate),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    store = materialiser(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
