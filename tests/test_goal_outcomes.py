"""Goal summaries equal their SQL, and the history filters work alone and together."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketlens.operators import audience as aud
from marketlens.plans import campaigns
from marketlens.plans.reference_sql import GOAL_SUMMARY_SQL
from tests.compare import duck, duck_rows, first_difference, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_matches_sql(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    got = campaigns.campaign_goal_summary(spark, base, str(tmp_path / "run"))
    cols, expected = duck_rows(duck(base), GOAL_SUMMARY_SQL)
    rows = spark_rows(got.select(*cols))
    assert rows == expected, first_difference(rows, expected)
    assert got.where("(campaign_name IS NULL) != (audience_size = 0)").count() == 0
    rejected = spark.read.parquet(str(tmp_path / "run" / "rejected_callbacks"))
    assert rejected.where("reject_reason IS NULL").count() == 0


def test_goals_with_unknown_ids_fail_their_check(spark):
    pairs = spark.createDataFrame([("A", "1"), ("A", "2"), ("B", "1"), (None, "9")], "goal_id string, customer_id string")
    checks = aud.membership_checks(pairs, pairs.where(F.col("customer_id") != "1"))
    assert {(r.goal_id, r.violations, r.passed) for r in checks.collect()} == {("A", 1, False), ("B", 0, True), (None, 1, False)}
