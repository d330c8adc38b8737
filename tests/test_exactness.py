"""Results that must not depend on the size of a sum, the session's zone or the number of members."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import half_up_ratio, parse_instant
from marketlens.operators.cohorts import CohortPlan, cohort_attributes
from marketlens.operators.duplicates import duplicate_customers
from marketlens.session import materialiser


@pytest.mark.parametrize("cents,lines", [(99_999_999_999_999, 7), (46_000_000_000_000_001, 3), (999_999_999_999_999_999, 11), (-1005, 10), (5, 0)])
def test_means_are_exact_for_any_sum_of_money(spark, cents, lines):
    df = spark.createDataFrame([(cents, lines)], "n long, d long").select(half_up_ratio("n", "d", 0).alias("r"))
    exact = None if lines <= 0 else float((abs(Decimal(cents)) / lines).quantize(Decimal(1), rounding="ROUND_HALF_UP")) * (1 if cents > 0 else -1)
    assert df.first().r == exact


def test_times_without_a_zone_are_utc_in_any_session(spark):
    df = spark.createDataFrame([("2024-05-01 10:00:00",), ("2024-05-01T10:00:00Z",), ("2024-05-01T15:30:00+05:30",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        seconds = {r[0] for r in df.select(F.unix_timestamp(parse_instant("t"))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == {1714557600}


def test_cohort_ids_stay_unique_beyond_three_digits(spark):
    plan = CohortPlan(members_per_persona=300)
    sample = spark.createDataFrame([(f"C{i}-{r}", p[0], r) for i, p in enumerate(plan.personas) for r in (1, 150, 299, 300)],
                                   "customer_id string, persona string, rank int")
    ids = [r.story_customer_id for r in cohort_attributes(sample, plan).collect()]
    assert len(ids) == len(set(ids)) == 4 * len(plan.personas)
    assert "SC001" in ids and f"SC{300 * len(plan.personas)}" in ids


def test_records_of_one_person_are_joined_through_others(spark):
    rows = [("C3", " A@x.org ", "+91 9000000001"), ("C1", "a@X.org", None), ("C2", None, "09000000001"), ("C2", None, "09000000001"),
            ("C4", "  ", "123"), ("C5", None, None), ("C6", "b@x.org", "9000000002")]  # made up for the test
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {r.customer_id: (r.person_id, r.group_size) for r in duplicate_customers(df, materialiser(spark, "test")).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1), "C5": ("C5", 1), "C6": ("C6", 1)}
