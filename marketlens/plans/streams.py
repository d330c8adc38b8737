"""Streaming receipt jobs: process every callback file landed so far, then return the current result.

Callbacks arrive as Parquet files in a landing folder.  Each job keeps a
ledger, its progress and a snapshot of its result under a state folder, so
calling it again with the same state folder picks up only files that landed
since the last call: a stop between calls loses and repeats nothing.  The
result after the last call equals the batch job over all landed callbacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import funnel as fn
from marketlens.operators import receipts as rc
from marketlens.sources.ledger import read_ledger
from marketlens.sources.ledger_views import FOLD_AFTER, read_view
from marketlens.streaming.receipts import FILES_PER_BATCH, start_ledger_ingest


def ingest_ledger(spark: SparkSession, landing: str, state: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest the landed callbacks into the de-duplicated ledger under ``state``; returns the ledger."""
    for query in start_ledger_ingest(spark, landing, f"{state}/ledger", f"{state}/quarantine", f"{state}/checkpoint",
                                     files_per_batch=files_per_batch):
        query.awaitTermination()
    return read_ledger(spark, f"{state}/ledger")


def track_latest_status(spark: SparkSession, landing: str, state: str, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Update the furthest stage per message from the landed callbacks; returns the status table."""
    ingest_ledger(spark, landing, state)
    return rc.status_of(read_view(
        spark, f"{state}/ledger", f"{state}/status", ["communication_id"],
        lambda: [F.max(rc.status_key()).alias("status_key")], lambda: [F.max("status_key").alias("status_key")], fold_after))


def track_campaign_funnel(spark: SparkSession, landing: str, state: str, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Update event counts per campaign and message from the landed callbacks; returns the funnel of each campaign."""
    ingest_ledger(spark, landing, state)
    counts = ["receipts", *(f"n_{e.lower()}" for e in rc.EVENTS)]
    totals = lambda: [F.sum(c).alias(c) for c in counts]
    messages = read_view(spark, f"{state}/ledger", f"{state}/funnel", ["campaign_id", "communication_id"],
                         lambda: [F.count(F.lit(1)).alias("receipts"), *fn.event_counts()], totals, fold_after)
    per = messages.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("total_communications"), *totals())
    return per.select("campaign_id", "total_communications", F.col("receipts").alias("total_receipts"), *fn.rates(2))


def track_event_traces(spark: SparkSession, landing: str, state: str, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Update each message's ordered event path from the landed callbacks; returns the path table."""
    ingest_ledger(spark, landing, state)
    traces = read_view(spark, f"{state}/ledger", f"{state}/traces", ["communication_id"],
                       lambda: [F.collect_list(rc.trace_item()).alias("steps")],
                       lambda: [F.flatten(F.collect_list("steps")).alias("steps")], fold_after)
    return traces.select("communication_id", rc.trace_path(F.col("steps")).alias("path"), F.size("steps").cast("long").alias("events"))
