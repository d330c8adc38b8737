"""Showcase cohort sampling and merge, label distributions and favourite-category reports on built rows."""

import hashlib
from datetime import date

import pytest

from marketlens.config import CohortPlan
from marketlens.operators import cohorts, reports
from marketlens.sources.tables import SCHEMAS


def shoppers_df(spark, rows):
    full = [(cid, "N", None, None, 30, "F", city, "S", persona, date(2024, 1, 1), "2024-01", " email\t", "ORGANIC",
             flag, sid) for cid, persona, city, flag, sid in rows]
    return spark.createDataFrame(full, SCHEMAS["shoppers"])


def test_cohort_sample_is_the_smallest_salted_hashes_per_persona(spark):
    plan = CohortPlan(members_per_persona=2, salt="s1", personas=(
        ("A", "TA", "Stage", "Baby Care", "Wellness", ("High",)), ("B", "TB", "Stage", "Wellness", "Nutrition", ("Low",))))
    ids = [f"C{i:03d}" for i in range(12)]
    rows = [(c, "A" if i % 2 else "B", "X", False, None) for i, c in enumerate(ids)]
    rows += [(" C001\t", "A", "X", False, None), ("C001", "A", "X", False, None), ("C999", "Other", "X", False, None)]
    got = cohorts.cohort_sample(shoppers_df(spark, rows), plan)

    def h(cid):
        return int(hashlib.sha256(f"s1|{cid}".encode()).hexdigest()[:8], 16) / 2 ** 32
    expected = []
    for persona in ("A", "B"):
        pool = sorted((h(c), c) for i, c in enumerate(ids) if ("A" if i % 2 else "B") == persona)
        expected += [(persona, c, r + 1) for r, (_, c) in enumerate(pool[:2])]
    assert sorted((r.persona, r.customer_id, r.rank) for r in got.collect()) == sorted(expected)
    again = cohorts.cohort_sample(shoppers_df(spark, rows).repartition(5), plan)
    assert sorted(got.collect()) == sorted(again.collect())


def test_cohort_sample_fails_on_a_small_pool_and_honours_exclusions(spark):
    plan = CohortPlan(members_per_persona=2, personas=(("A", "TA", "S", "Baby Care", "Wellness", ("High",)),))
    shop = shoppers_df(spark, [("C1", "A", "X", False, None), ("C2", "A", "X", False, None),
                               ("C3", "A", "X", False, None)])
    exclude = spark.createDataFrame([("C2",)], "customer_id string")
    got = cohorts.cohort_sample(shop, plan, exclude=exclude)
    assert sorted(r.customer_id for r in got.collect()) == ["C1", "C3"]
    with pytest.raises(cohorts.CohortPoolTooSmall):
        cohorts.cohort_sample(shop, plan, exclude=spark.createDataFrame([("C1",), ("C2",)], "customer_id string"))


def test_cohort_flag_merge_resets_flags_and_is_idempotent(spark):
    shop = shoppers_df(spark, [("C1", "A", "X", True, "SC9"), ("C2", "A", "X", False, None), ("C2", "A", "X", False, None),
                               ("C3", "A", "X", True, None)])
    cohort = spark.createDataFrame([("SC1", " C2", "T", "S", "P", "Q", "High", "text")], SCHEMAS["showcase_cohort"])
    once = cohorts.cohort_flag_merge(shop, cohort)
    twice = cohorts.cohort_flag_merge(once.select(*SCHEMAS["shoppers"].fieldNames()), cohort)
    rows = sorted((r.customer_id, r.is_story_customer, r.story_customer_id) for r in once.collect())
    assert rows == [("C1", False, None), ("C2", True, "SC1"), ("C3", False, None)]
    assert sorted(once.collect()) == sorted(twice.select(*once.columns).collect())


def test_label_distribution_counts_nulls_as_a_value(spark):
    df = spark.createDataFrame([("HIGH", "A"), ("HIGH", None), ("LOW", "A")], "risk string, tier string")
    got = {(r.column_name, r.value): (r.customers, r.share_pct) for r in reports.label_distribution(df, ["risk", "tier"]).collect()}
    assert got == {("risk", "HIGH"): (2, 66.67), ("risk", "LOW"): (1, 33.33), ("tier", "A"): (2, 66.67),
                   ("tier", None): (1, 33.33)}


def test_top_favorite_categories_skip_unknown_and_share_all_customers(spark):
    cats = ["Wellness"] * 3 + ["Baby Care"] * 3 + ["UNKNOWN"] * 4 + ["Nutrition", "Self Care", "Family Essentials", "Other"]
    df = spark.createDataFrame([(f"C{i}", c) for i, c in enumerate(cats)], "customer_id string, favorite_category string")
    got = [(r.favorite_category, r.customers, r.share_pct, r.rank)
           for r in reports.top_favorite_categories(df, k=3).orderBy("rank").collect()]
    assert got == [("Baby Care", 3, 21.43, 1), ("Wellness", 3, 21.43, 2), ("Family Essentials", 1, 7.14, 3)]
