"""Audits catch deliberately damaged rows (the damaged rows are made up for the test)."""

import os
from datetime import date

from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.sources.tables import Tables


def checks(df):
    return {r.check_name: r.violations for r in df.collect()}


def test_product_audit_counts_each_damage(spark, data_root):
    products = Tables(spark, os.path.join(data_root, "sf0.001")).products
    clean = checks(quality.audit_products(products))
    damaged = products.unionByName(spark.createDataFrame(
        [("PROD0001", None, "Toys", "x", 0, 1, None)], products.schema))
    bad = checks(quality.audit_products(damaged))
    assert bad["unique_id"] == clean["unique_id"] + 1
    assert bad["positive_price"] == clean["positive_price"] + 1
    assert bad["category_enum"] == clean["category_enum"] + 1
    assert bad["premium_flag_null"] == clean["premium_flag_null"] + 1


def test_customer_audit_flags_patterns_and_ages(spark, data_root):
    shoppers = Tables(spark, os.path.join(data_root, "sf0.001")).shoppers
    clean = checks(quality.audit_customers(shoppers))
    bad_row = spark.createDataFrame([("XCUST1", "N", None, "+91 98", 70, "F", "c", "s", "New Parents",
                                      date(2025, 1, 1), "2025/1", "email ", "TV", False, None)], shoppers.schema)
    bad = checks(quality.audit_customers(shoppers.unionByName(bad_row)))
    for name in ("id_pattern", "phone_pattern", "month_pattern", "channel_enum", "source_enum", "age_range", "not_null"):
        assert bad[name] == clean[name] + 1, name


def test_order_audit_has_fifteen_checks_and_sees_damage(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    got = checks(quality.audit_orders(t.order_lines, t.shoppers, t.products, t.showcase_cohort))
    assert len(got) == 15 and got["non_empty"] == 0
    for name in ("unique_id", "customer_fk", "product_fk", "quantity_range", "price_formula", "date_window"):
        assert got[name] > 0, name
    empty = checks(quality.audit_orders(t.order_lines.limit(0), t.shoppers, t.products, t.showcase_cohort))
    assert empty["non_empty"] == 1


def test_manifest_and_receipt_audits(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    man = quality.audit_manifest(t.sent_messages)
    assert man.where(F.col("check_name") == "duplicate_id").agg(F.sum("violations")).first()[0] > 0
    from marketlens.plans.measurement import ledger_of
    rec = checks(quality.audit_receipts(ledger_of(spark, os.path.join(data_root, "odd")), t.sent_messages))
    assert rec["duplicate_receipt_id"] == 0 and rec["invalid_event"] == 0 and rec["undispatched"] > 0


def test_each_intelligence_check_sees_its_own_fault(spark):
    columns = "customer_id segment churn_risk clv_tier recommended_offer recommended_channel campaign_priority recommended_campaign_type decision_reason"
    right = dict(zip(columns.split(), ("C0", "Seg", "LOW", "LOW", "Offer", "EMAIL", "LOW", "Awareness", "Because.")))
    good = [right | {"customer_id": f"C{i}"} for i in range(4)]
    shoppers = spark.createDataFrame([(f"C{i}",) for i in range(4)], "customer_id string")
    audit = lambda rows: {k for k, v in checks(quality.audit_intelligence(
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split())), shoppers)).items() if v}
    assert audit(good) == set()
    faults = {"not_null": {"segment": None}, "empty_reason": {"decision_reason": " "}, "churn_enum": {"churn_risk": "SOME"},
              "clv_enum": {"clv_tier": "low"}, "priority_enum": {"campaign_priority": ""}, "channel_enum": {"recommended_channel": "FAX"},
              "campaign_type_enum": {"recommended_campaign_type": "Spam"}}
    for check, fault in faults.items():
        assert audit([*good[1:], right | fault]) == {check}
    assert audit(good[1:]) == {"count"} and audit([*good[1:], good[1]]) == {"unique_id"}


def test_each_plan_check_sees_its_own_fault(spark):
    """Each goal has one fault, named by its id."""
    intelligence = spark.createDataFrame([(c,) for c in "abcd"], "customer_id string")
    audiences = {"none": ("ab", 2, 2), "size_matches": ("a", 2, 2), "over_cap": ("abc", 2, 3), "duplicate_member": ("aa", 2, 2),
                 "unknown_member": ("ax", 2, 2), "plan_missing_field": ("ab", 2, 2), "empty_plan": ("", 2, 0)}
    goals = spark.createDataFrame([(g,) for g in audiences], "goal_id string")
    members = spark.createDataFrame([(g, c) for g, (people, *_) in audiences.items() for c in people], "goal_id string, customer_id string")
    caps = spark.createDataFrame([(g, cap, size) for g, (_, cap, size) in audiences.items()], "goal_id string, cap long, audience_size long")
    plans = spark.createDataFrame([(g, None if g == "plan_missing_field" else "x", size) for g, (_, _, size) in audiences.items()],
                                  "goal_id string, campaign_name string, audience_size long")
    found = quality.audit_audience_plan(goals, members, caps, plans, intelligence).where("violations > 0").collect()
    assert {(r.goal_id, r.check_name) for r in found} == {(g, g) for g in audiences if g != "none"}


def test_cohort_mismatches_give_the_right_values(spark):
    lines = spark.createDataFrame([("O1", " A\t", 1, " S1"), ("O2", "A", 0, "S1"), ("O3", "A", 1, "s1"), ("O3", "A", 1, "s1"), ("O4", "B", 0, " "),
                                   ("O5", "B", 1, None), ("O6", "X", 1, "S9")], "order_id string, customer_id string, is_story_customer int, story_customer_id string")
    cohort = spark.createDataFrame([("A ", "S2"), ("A", "S1\t")], "customer_id string, story_customer_id string")
    shoppers = spark.createDataFrame([("A",), ("B",), ("B ",)], "customer_id string")
    found = quality.order_cohort_mismatches(lines, cohort, shoppers).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [
        ("O2", "A", 0, "S1", 1, "S1"), ("O3", "A", 1, "s1", 1, "S1"), ("O5", "B", 1, None, 0, None)]
