"""The receipt ledger store: an append-only Parquet table that several writers may share.

An append is one commit: a numbered folder with the new receipts in folders by event date.  A receipt's id comes from
its content, its time included, so an id can only repeat within its date, and an append reads only the dates that it
touches.  A writer that finds its number taken checks its receipts against the commits that came in between and tries
the next number.  Replaying the same callbacks adds nothing, and old rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marketlens.functions import utc_day_number
from marketlens.operators.receipts import LEDGER_COLUMNS, new_receipts
from marketlens.session import checkpoint_root, materialiser, rebalanced
from marketlens.sources.numbered import numbers, publish, staging_path
from marketlens.sources.tables import LEDGER_SCHEMA

COMMIT = "commit"
STORED = T.StructType([*LEDGER_SCHEMA.fields, T.StructField(COMMIT, T.IntegerType()), T.StructField("event_day", T.IntegerType())])


def read_commits(spark: SparkSession, path: str, after: int = -1) -> DataFrame:
    """The receipts of all commits with a number above ``after``, with their commit and event day (days since 1970)."""
    if not numbers(spark, path, COMMIT):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(path).where(F.col(COMMIT) > after)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger; a location that does not exist reads as an empty ledger."""
    return read_commits(spark, path).select(*LEDGER_COLUMNS)


def append_rejects(spark: SparkSession, path: str, rejects: DataFrame) -> None:
    """Append the distinct rejected callbacks that the quarantine doesn't hold, so replaying them adds nothing."""
    checkpoint_root(spark)
    rows = rejects.distinct().withColumn("reject_id", F.sha2(F.to_json(F.struct(*rejects.columns)), 256))
    try:
        held = spark.read.schema(rows.schema).parquet(path).select("reject_id")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        held = spark.createDataFrame([], rows.schema).select("reject_id")
    rows.join(held, "reject_id", "left_anti").select(*rows.columns).checkpoint(eager=True).write.mode("append").parquet(path)


def append_receipts(spark: SparkSession, path: str, receipts: DataFrame) -> int:
    """Append the receipts whose id the store does not hold; returns how many were added."""
    store = materialiser(spark, "new-receipts")
    fresh = store(receipts.select(*LEDGER_COLUMNS).distinct().withColumn("event_day", utc_day_number("event_timestamp")))
    days = [row.event_day for row in fresh.select("event_day").distinct().collect()]  # a few numbers
    checked = -1
    while True:
        last = max(numbers(spark, path, COMMIT), default=-1)
        if last > checked:
            held = read_commits(spark, path, after=checked).where(F.col("event_day").isin(days))
            fresh = store(fresh.join(held.select("receipt_id"), "receipt_id", "left_anti"))
            checked = last
        added = fresh.count()
        if not added:
            return 0
        staged = staging_path(path)
        rebalanced(fresh, ["event_day"]).write.partitionBy("event_day").parquet(staged)
        if publish(spark, staged, path, COMMIT, last + 1):
            return added
