"""Exact duplicates of texts that keep arriving, by a stream with keyed state on disk.

Texts are read as a stream of files.  A first query writes one small row per text: its digest, its stable identifier
(doc_id) and where its content lies (file and row).  A second query keeps, for each digest, the number of texts and the
first of them by identifier.  That state has no watermark and so never expires; it lies in RocksDB on the executors'
disks, with copies in the shared folder, and holds no texts, so it grows with the number of different texts only.  A
later run over the same folders reads only files that have come since.

A digest seen before is a hit, not yet a duplicate: the texts of all hits are fetched by file and row and compared
in full.  Texts that share a digest and differ are grouped by their bytes instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.settings import settings

#: Files that one batch of the stream takes at most.
FILES_PER_BATCH = 1000
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # each of the state's partitions would reserve megabytes of disk for its logs
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    # a lone space already is what it should be, so only other runs are matched
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _run(rows: DataFrame, checkpoint: str, mode: str, **sink: str) -> None:
    """Process all that has arrived, then stop."""
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.options(**{k: v for k, v in sink.items() if k != "format"}).format(sink["format"]).start().awaitTermination()


def _first(no_id: Column) -> Column:
    """What orders the texts of a group: those with an identifier first, then by it, then by their place."""
    return F.struct(no_id.alias("no_id"), "doc_id", "file", "row")


def exact_duplicates(spark: SparkSession, source: str, state: str, store: Callable[[DataFrame], DataFrame],
                     normalise: Callable[[Column], Column] = single_spaced, digest: Callable[[Column], Column] = sha256,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept): one row for each text that has arrived at ``source`` so far.

    ``source`` is a path pattern of Parquet files with the columns doc_id and text; others are not read.  ``state`` is
    a shared folder that belongs to this source; run again with it, the operator adds what is new.  Texts are equal if
    they are identical after ``normalise``.  Of equal texts the one with the smallest doc_id stays; rows that share it
    as well are told apart by file and row, and a row without doc_id stays only if the whole group has none.  Null
    texts count as empty ones.  An empty source gives an empty result.
    """
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    digests = arriving.select("doc_id", digest(normalise(F.col("text"))).alias("digest"), *place)
    _run(digests, f"{state}/checkpoint-digests", "append", format="parquet", path=f"{state}/digests")
    rows = spark.read.schema(digests.schema).parquet(f"{state}/digests")
    if rows.isEmpty():
        return rows.select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(True).alias("kept"))

    seen = (spark.readStream.schema(digests.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{state}/digests")
            .groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(_first(F.col("doc_id").isNull())).alias("first")))
    with settings(spark, STATE_ON_DISK):
        _run(seen, f"{state}/checkpoint-groups", "update", format="noop")
        groups = store(spark.read.format("statestore").load(f"{state}/checkpoint-groups")
                       .select("key.digest", "value.*").toDF("digest", "group_size", "first"))

    found = store(rows.join(groups, "digest"))
    hits = found.where("group_size > 1").select("file", "row", "digest")
    texts = (spark.read.schema(schema).parquet(source).select("doc_id", normalise(F.col("text")).alias("text"), *place)
             .join(hits, ["file", "row"]))
    # equal texts collapse before they are shuffled, however many copies there are
    differing = store(texts.groupBy("digest", "text").count().groupBy("digest").count().where("count > 1").select("digest"))
    if not differing.isEmpty():
        apart = texts.join(differing, "digest")
        by_bytes = apart.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("group_size"), F.min(_first(F.col("doc_id").isNull())).alias("first"))
        found = found.join(differing, "digest", "left_anti").unionByName(apart.join(by_bytes, ["digest", "text"]).drop("text"))
    kept = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    return found.select("doc_id", "digest", F.col("first.doc_id").alias("keep_id"), "group_size", kept.alias("kept"))
