"""Health migration, churn estimates and personal cross-sell offers."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.functions import strip_blanks
from marketlens.operators.churn import churn_scores
from marketlens.operators.uplift import campaign_uplift
from marketlens.plans import affinity, campaigns, customers
from marketlens.sources.tables import Tables
from tests.compare import spark_rows


class KnownBy:
    """The tables as they would have been at the end of a month: shoppers who had joined and order lines of that time."""

    def __init__(self, tables, last_day):
        self._tables = tables
        self.shoppers = tables.shoppers.where(F.col("join_date") <= F.lit(last_day))
        self.order_lines = tables.order_lines.where(F.try_to_date("order_date", "yyyy-MM-dd") <= F.lit(last_day))

    def __getattr__(self, name):
        return getattr(self._tables, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_migration_follows_the_health_table_of_each_month(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    moves = customers.health_migration(spark, base).collect()
    months = sorted({r.month for r in moves})
    into = {(m, s): sum(r.customers for r in moves if (r.month, r.to_status) == (m, s)) for m in months for s in {r.to_status for r in moves}}
    for earlier, later in zip(months, months[1:]):
        for status in {s for _, s in into}:
            assert into[earlier, status] == sum(r.customers for r in moves if (r.month, r.from_status) == (later, status))
    assert all(r.from_status == "NONE" for r in moves if r.month == months[0])
    for month in (months[0], months[len(months) // 2], months[-1]):
        year, number = map(int, month.split("-"))
        last_day = date(year + number // 12, number % 12 + 1, 1) - timedelta(days=1)
        then = customers.CustomerModel(spark, base, tables=KnownBy(Tables(spark, base), last_day)).columns("health_status")
        expected = {r.health_status: r["count"] for r in then.groupBy("health_status").count().collect()}
        assert expected == {s: n for (m, s), n in into.items() if m == month and n}


def daily(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, order_day date, lines long")


def test_churn_estimates_ignore_later_lines_and_tell_buyers_apart(spark):
    # made-up buyers: even numbers buy every 20 days, odd ones bought three times and stopped, a quarter of them early
    start, as_of = date(2025, 1, 1), date(2026, 1, 1)
    rows = []
    for n in range(200):
        first = start + timedelta(days=n % 37 + (0 if n % 8 == 1 else 90 * (n % 4)))
        rows += [(f"C{n}", first + timedelta(days=20 * i), 1) for i in range(28 if n % 2 == 0 else 3)]

    def scores(lines):
        return {r.customer_id: r for r in churn_scores(daily(spark, lines), as_of, lambda df: df).collect()}
    whole, cut = scores(rows), scores([r for r in rows if r[1] <= as_of])
    assert whole.keys() == cut.keys() and len(whole) == 200
    assert all(abs(whole[c].churn_probability - cut[c].churn_probability) < 1e-6 for c in whole)
    assert all(r.churned for r in cut.values()) and any(not r.churned for r in whole.values())
    stayed = [r.churn_probability for r in whole.values() if not r.churned]
    left = [r.churn_probability for r in whole.values() if r.churned]
    assert max(stayed) < min(left)
    assert all(r.reason and 0 <= r.churn_probability <= 1 for r in whole.values())


def test_churn_without_a_lesson_is_one_constant(spark):
    as_of = date(2026, 1, 1)
    new = daily(spark, [("A", date(2025, 12, 30), 2), ("B", date(2026, 1, 2), 1)])
    assert [(r.customer_id, r.churn_probability, r.churned) for r in churn_scores(new, as_of, lambda df: df).collect()] == [("A", 0.5, True)]
    gone = daily(spark, [("A", date(2025, 1, 1), 2), ("B", date(2025, 1, 9), 1)])
    assert {r.churn_probability for r in churn_scores(gone, as_of, lambda df: df).collect()} == {1.0}
    assert churn_scores(daily(spark, []), as_of, lambda df: df).count() == 0


def test_churn_beats_silence_and_few_lines(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scored = customers.churn_prediction(spark, base).toPandas().set_index("customer_id")
    lines = customers.shopper_lines(Tables(spark, base), []).where(F.col("order_day") <= F.lit(date(2026, 6, 30) - timedelta(days=90)))
    known = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"), F.max(F.unix_date("order_day")).alias("last")).toPandas()
    table = scored.join(known.set_index("customer_id"))
    assert len(table) == len(known)

    def area(score):
        ranks, churned = score.rank(), table.churned
        n = churned.sum()
        return (ranks[churned].sum() - n * (n + 1) / 2) / (n * (len(table) - n))
    assert area(table.churn_probability) > max(area(-table["last"]), area(-table.lines)) + 0.02


def test_uplift_by_hand(spark):
    # made-up shoppers: A and B got the message on 20 January; D joined too late to count; X is no shopper
    day = date(2026, 1, 20)
    shoppers = spark.createDataFrame([(c, date(2025, 1, 1)) for c in "ABCEF"] + [("D", date(2026, 1, 7)), ("N", None)],
                                     "customer_id string, join_date date")
    sent = spark.sql("SELECT * FROM VALUES ('K', 'A', TIMESTAMP '2026-01-20 05:00:00Z'), ('K', 'A', TIMESTAMP '2026-01-25 05:00:00Z'), "
                     "('K', 'B', TIMESTAMP '2026-02-20 05:00:00Z'), ('K', 'D', TIMESTAMP '2026-01-21 00:00:00Z'), "
                     "('K', 'X', TIMESTAMP '2026-01-21 00:00:00Z'), ('L', 'D', TIMESTAMP '2026-01-10 00:00:00Z') AS t(campaign_id, customer_id, delivered_at)")
    bought = {"A": [0, 1, 13], "B": [-14, 14], "C": [-1, -2, 5], "E": [-15, 13], "D": [0], "F": [-3]}
    lines = spark.createDataFrame([(c, day + timedelta(days=d)) for c, ds in bought.items() for d in ds], "customer_id string, order_day date")
    got = campaign_uplift(sent, lines, shoppers, lambda df: df).collect()
    assert [tuple(r) for r in got] == [("K", day, 2, 1, 1, 3, 2, 2, 0.0, True)]
    everyone = campaign_uplift(sent.where("customer_id = 'A'"), lines, shoppers.where("customer_id = 'A'"), lambda df: df).collect()
    assert [(r.treated, r.control, r.uplift) for r in everyone] == [(1, 0, None)]


def test_cross_sell_offers_are_personal(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    offers = campaigns.cross_sell_offers(spark, base).cache()
    goals = campaigns.goal_resolution(spark, base).where("run_type = 'CROSS_SELL'").select("goal_id")
    sent = campaigns.communication_manifest(spark, base)
    selected = campaigns.audience_selection(spark, base).join(goals, "goal_id")
    assert spark_rows(offers.select("goal_id", "customer_id")) == spark_rows(selected.select("goal_id", "customer_id")) != []
    channels = customers.recommended_channel(spark, base)
    assert offers.join(channels, "customer_id").where("channel != recommended_channel").count() == 0
    best = (affinity.customer_recommendations(spark, base).withColumn("product_name", strip_blanks("product_name"))
            .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("rank", "product_id", "product_name"))).alias("best")))
    held = offers.join(best, "customer_id", "left").collect()
    messages = {r.message for r in sent.select("message").distinct().collect()}
    for r in held:
        assert r.product_ids == [b.product_id for b in r.best or []]
        assert all(b.product_name in r.message for b in r.best or []) and (r.best or r.message in messages)
    offers.unpersist()
