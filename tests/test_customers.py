"""Features, scores, health, stories and affinity on small hand-made tables (all rows are made up for the test)."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd

from marketlens.operators.affinity import _pair_counts, affinity_top_n, copurchase_pairs
from marketlens.operators.features import customer_feature_frame
from marketlens.operators.health import customer_health
from marketlens.operators.orders import valid_order_lines
from marketlens.operators.personalise import personalised_campaigns, with_story
from marketlens.operators.scoring import rule_reasons, score_customers, with_decision_reason
from marketlens.sources.tables import SCHEMAS


def shopper(cid, persona="Budget Families", joined=date(2025, 1, 1), channel=None, sid=None):
    return (cid, "A Name", None, "9000000000", 30, "Female", "Town", "State", persona, joined, "2025-01",
            channel, "ORGANIC", sid is not None, sid)


def line(oid, cid, day, pid="P1", qty=1, price="100.00", disc=0, channel="WEBSITE", pay="UPI"):
    return (oid, cid, day, pid, qty, Decimal(price), disc, Decimal(price), channel, pay, 0, None)


def tables(spark, shoppers, lines, products=None, cohort=()):
    prods = products or [("P1", "Plain Towel", "Wellness", "x", 100, 30, False)]
    return (spark.createDataFrame(shoppers, SCHEMAS["shoppers"]),
            spark.createDataFrame(lines, SCHEMAS["order_lines"]),
            spark.createDataFrame(list(cohort), SCHEMAS["showcase_cohort"]),
            spark.createDataFrame(prods, SCHEMAS["products"]))


def frame(spark, shoppers, lines, products=None, cohort=()):
    s, o, c, p = tables(spark, shoppers, lines, products, cohort)
    return customer_feature_frame(s, valid_order_lines(o), c, p)


def test_non_buyer_with_long_tenure_is_dormant_high_churn_and_scores_25(spark):
    # the buyer's last order fixes the reference date at 2026-06-30; the non-buyer joined 400 days earlier
    shoppers = [shopper("CUST00001", joined=date(2025, 5, 26)), shopper("CUST00002")]
    lines = [line("O1", "CUST00002", "2026-06-29")]
    scored = with_decision_reason(score_customers(frame(spark, shoppers, lines)))
    health = customer_health(scored)
    r = health.where("customer_id = 'CUST00001'").first()
    assert (r.recency_days, r.customer_tenure_days, r.days_since_last_order, r.frequency) == (400, 400, 0, 0)
    assert (r.segment, r.churn_risk, r.clv_tier, r.campaign_priority) == (
        "Dormant Reactivation Targets", "HIGH", "LOW", "MEDIUM")
    assert (r.health_score, r.health_status, r.lifecycle_stage) == (25, "DORMANT", "ACTIVE")
    pers = personalised_campaigns(with_story(health)).where("customer_id = 'CUST00001'").first()
    assert (pers.story_segment, pers.offer) == ("GENERAL", "10% off")
    assert r.sentences == 4 and "  " not in r.decision_reason


def test_gaps_payment_ties_and_dirty_lines(spark):
    shoppers = [shopper("CUST00001")]
    lines = [line("O1", "CUST00001", "2026-01-01", pay="UPI"), line("O2", " CUST00001\t", "2026-01-01", pay="CARD"),
             line("O3", "CUST00001", "2026-01-11", pay=None), line("O4", "CUST00001", "2026-01-31", pay=" "),
             line("O4", "CUST00001", "2026-01-31", pay=" "),
             line("O5", "CUST00001", "31/01/2026"), line("O6", "CUST00001", "2026-01-31", qty=5),
             line("O7", "cust00001", "2026-01-31")]
    r = frame(spark, shoppers, lines).first()
    assert (r.frequency, r.avg_days_between_orders, r.preferred_payment_method) == (4, 10.0, "CARD")
    assert (r.website_orders_pct, r.recency_days) == (1.0, 1)


def test_channel_fallback_levels_and_reason_codes(spark):
    cohort = [("SC001", "CUST00001", "T", "S", "a", "b", " HIGH ", "x")]
    shoppers = [shopper("CUST00001", sid="SC001"), shopper("CUST00002", channel=" sms\t"),
                shopper("CUST00003", persona="New Parents"), shopper("CUST00004", persona="Other")]
    lines = [line("O1", "CUST00003", "2026-01-01", pay="CARD"), line("O2", "CUST00004", "2026-01-01", pay="UPI")]
    scored = score_customers(frame(spark, shoppers, lines, cohort=cohort))
    got = {r.customer_id: r.recommended_channel for r in scored.collect()}
    assert got == {"CUST00001": "RCS", "CUST00002": "SMS", "CUST00003": "WHATSAPP", "CUST00004": "WHATSAPP"}
    codes = {r.customer_id: r.reason_code for r in rule_reasons(scored).where("decision = 'channel'").collect()}
    assert codes == {"CUST00001": "CHANNEL_1_ENGAGEMENT", "CUST00002": "CHANNEL_2_PREFERENCE",
                     "CUST00003": "CHANNEL_4_PERSONA", "CUST00004": "CHANNEL_3_PAYMENT"}


def test_stories_count_distinct_keywords_within_each_name(spark):
    products = [("P1", "Vitamin Gummies", "Wellness", "x", 1, 1, False),
                ("P2", "Vitamin Drops", "Wellness", "x", 1, 1, False),
                ("P3", "Omega Oil", "Wellness", "x", 1, 1, False),
                ("P4", "Baby Cabinet Lock", "Baby Care", "x", 1, 1, False),
                ("P5", "Baby", "Baby Care", "x", 1, 1, False), ("P6", "cabinet", "Other", "x", 1, 1, False)]
    shoppers = [shopper(f"CUST0000{i}") for i in range(1, 5)]
    lines = [line("O1", "CUST00001", "2026-01-01", "P1"), line("O2", "CUST00001", "2026-01-02", "P2"),
             line("O3", "CUST00002", "2026-01-01", "P1"), line("O4", "CUST00002", "2026-01-02", "P3"),
             line("O5", "CUST00003", "2026-01-01", "P4"), line("O6", "CUST00004", "2026-01-01", "P9")]
    df = with_story(frame(spark, shoppers, lines, products))
    got = {r.customer_id: (r["_story"]["segment"] if r["_story"] else None) for r in df.collect()}
    assert got == {"CUST00001": "GENERAL", "CUST00002": "WELLNESS_SEEKER", "CUST00003": "NEW_PARENT",
                   "CUST00004": None}


def test_copurchase_counts_lifetime_baskets_once_and_is_symmetric(spark):
    lines = [line("O1", "C1", "2026-01-01", "A"), line("O2", "C1", "2026-01-02", "A"),
             line("O3", "C1", "2026-01-03", "B"), line("O4", "C1", "2026-01-04", "C"),
             line("O5", "C2", "2026-01-01", "A"), line("O6", "C2", "2026-01-01", "B"),
             line("O7", "C3", "2026-01-01", "D")]
    valid = valid_order_lines(spark.createDataFrame(lines, SCHEMAS["order_lines"]))
    pairs = {(r.product_a, r.product_b): r.customers for r in copurchase_pairs(valid).collect()}
    assert pairs == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}
    products = spark.createDataFrame([("A", "Apple", "Other", "x", 1, 1, False)], SCHEMAS["products"])
    top = affinity_top_n(copurchase_pairs(valid), products).orderBy("product_id", "rank").collect()
    assert [(r.product_id, r.recommended_product_id, r.co_purchase_count, r.rank) for r in top] == [
        ("A", "B", 2, 1), ("A", "C", 1, 2), ("B", "A", 2, 1), ("B", "C", 1, 2), ("C", "A", 1, 1), ("C", "B", 1, 2)]
    assert top[0].product_name == "Apple" and top[2].recommended_product_name == "Apple"
    assert top[2].product_name == "B"


def test_copurchase_pairs_survive_repartitioning(spark):
    rows = [line(f"O{i}", f"C{i % 7}", "2026-01-01", f"P{(i * 3) % 11}") for i in range(200)]
    valid = valid_order_lines(spark.createDataFrame(rows, SCHEMAS["order_lines"]))
    a = sorted(copurchase_pairs(valid).collect())
    b = sorted(copurchase_pairs(valid.repartition(13)).collect())
    assert a == b and len(a) > 0
    assert all(r.product_a < r.product_b for r in a)


def test_pairs_of_thousands_of_products_are_counted_in_slices():
    rng = np.random.default_rng(5)
    names = np.array([f"P{i:05d}" for i in range(6000)])
    baskets = [np.sort(names[rng.choice(6000, size, replace=False)]).astype(object) for size in [2, 5, 1] + [300] * 25]
    baskets.append(baskets[3])
    assert len(set(np.concatenate(baskets))) > 4096
    expected = Counter(pair for b in baskets for pair in combinations(b, 2))
    got = Counter()
    for part in _pair_counts(iter([pd.DataFrame({"basket": baskets}), pd.DataFrame({"basket": []})]), pairs_at_once=10_000):
        got.update({(a, b): n for a, b, n in part.itertuples(index=False)})
    assert got == expected
