"""Delivery and engagement of customer segments week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import UNKNOWN
from marketlens.functions import utc_day_number
from marketlens.operators.funnel import RATE_COLUMNS, event_counts, rates


def segment_engagement_trends(messages: DataFrame, ledger: DataFrame, segments: DataFrame) -> DataFrame:
    """Messages, receipts and funnel rates per week of creation and segment, with the change since the week before.

    ``messages`` comes from ``conversions.manifest_messages`` and ``segments`` holds (customer_id, segment).  Receipts
    count for the week in which their message was created, however late they come.  They are summed per message before
    they meet the manifest.  Customers missing from ``segments`` are UNKNOWN.
    """
    receipts = ledger.groupBy("communication_id").agg(F.count(F.lit(1)).alias("receipts"), *event_counts())
    counts = [c for c in receipts.columns if c != "communication_id"]
    created = F.date_from_unix_date(utc_day_number("created_at"))
    weekly = (messages.select("communication_id", "customer_id", F.date_sub(F.next_day(created, "MON"), 7).alias("week_start"))
              .join(receipts, "communication_id", "left").join(segments, "customer_id", "left")
              .groupBy("week_start", F.coalesce("segment", F.lit(UNKNOWN)).alias("segment"))
              .agg(F.count(F.lit(1)).alias("messages"), *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts)))
    # a row per week and segment is left here
    by_week = Window.partitionBy("segment").orderBy("week_start")
    week_before = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)

    def change(rate: str):
        return F.when(week_before, F.round(F.col(rate) - F.lag(rate).over(by_week), 2)).alias(rate.replace("_rate", "_change"))

    return (weekly.select("week_start", "segment", "messages", "receipts", *rates())
            .select("*", *(change(r) for r in RATE_COLUMNS[:3])))
