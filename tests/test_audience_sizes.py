"""Pairs of goals and customers, which may be very many: their order and how they are stored (all rows are made up for the test)."""

import os

from pyspark.sql import functions as F

from marketlens.operators import audience as aud
from marketlens.session import materialiser


def test_pairs_come_customer_by_customer(spark):
    people = spark.range(100).selectExpr(
        "format_string('CUST%010d', id) AS customer_id", "'Loyal Parents' AS segment", "'HIGH' AS churn_risk", "'HIGH' AS clv_tier",
        "'HIGH' AS campaign_priority")
    goals = spark.range(300).selectExpr(
        "format_string('GOAL-%09d', id) AS goal_id", "'UPSELL' AS run_type", "'ALL_CUSTOMERS' AS target_segment",
        "CAST(NULL AS INT) AS requested_size")
    rows = aud.audience_eligibility(goals, aud.segment_scope(goals, people), people).collect()
    assert len(rows) == len(set(rows)) == 30_000
    assert sum(a.customer_id != b.customer_id for a, b in zip(rows, rows[1:])) == 99


def test_unpacked_tables_take_the_room_of_their_rows(spark):
    rows = spark.range(0, 200_000, 1, 1).select(F.lit("GOAL-000000001").alias("goal_id"), F.lit(1).alias("rank"))
    stored = materialiser(spark, "test", packed=False)(rows)
    assert stored.count() == 200_000
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in stored.inputFiles()) > 200_000 * 14
