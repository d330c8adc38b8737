"""Recommendations scored part by part equal a plain count over all baskets (all rows are made up for the test)."""

import random
from collections import Counter
from itertools import permutations
from types import SimpleNamespace

from pyspark.sql import functions as F

from marketlens.operators import recommendations as rec
from marketlens.plans.affinity import recommendations_for


def test_parts_of_buyers_and_catalogue_add_up(spark, monkeypatch):
    monkeypatch.setattr(rec, "BASKET_ROWS", 60)
    monkeypatch.setattr(rec, "PRODUCTS", 6)
    monkeypatch.setattr(rec, "AT_ONCE", 7)
    draw = random.Random(3)
    baskets = {f"C{i:02d}": set(draw.sample([f"P{p:02d}" for p in range(20)], draw.randint(1, 6))) for i in range(50)}
    together = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    catalogue = [f"P{p:02d}" for p in range(18)]  # two products that were bought are not in it
    wanted = set()
    for buyer, basket in baskets.items():
        scores = {p: sum(together[b, p] for b in basket) for p in catalogue if p not in basket}
        best = sorted((-score, p) for p, score in scores.items() if score)[:3]
        wanted |= {(buyer, p, -score, rank) for rank, (score, p) in enumerate(best, 1)}
    bought = spark.createDataFrame([(b, p) for b, basket in baskets.items() for p in sorted(basket)] * 2, "customer_id string, product_id string")
    pairs = spark.createDataFrame([(a, b, n) for (a, b), n in together.items() if a < b], "product_a string, product_b string, customers long")
    products = spark.createDataFrame([(p, p.lower()) for p in catalogue], "product_id string, name string")
    got = rec.customer_recommendations(bought, pairs, products).collect()
    assert len(got) == len(wanted) and {(r.customer_id, r.product_id, r.score, r["rank"]) for r in got} == wanted


def test_baskets_are_taken_from_the_order_lines_once(spark):
    """Repeated lines, blank ids, unknown buyers and bad lines count as they do for pairs and baskets apart."""
    baskets = {"A": "123", "B": "12", "C": "1", " D ": "23", "X": "13", None: "12", "": "13"}  # X is no shopper
    rows = [(f"O{i}", buyer, "2026-01-01", f" P{p}", 1) for i, (buyer, p) in enumerate((b, p) for b, own in baskets.items() for p in own)]
    rows += rows[:4] + [("O90", "A", "2026-02-01", "P1", 1), ("O91", "C", "2026-01-01", None, 1),
                        ("O92", "C", "no date", "P2", 1), ("O93", "C", "2026-01-01", "P3", 9)]
    lines = spark.createDataFrame(rows, "order_id string, customer_id string, order_date string, product_id string, quantity int")
    reads = []

    class Shop(SimpleNamespace):
        @property
        def order_lines(self):
            reads.append("order_lines")
            return lines

    shoppers = spark.createDataFrame([("A",), ("B",), ("C",), ("C",), ("D",), ("E",)], "customer_id string")
    products = spark.createDataFrame([(f"P{p}", f"Name {p}") for p in "123"], "product_id string, name string")
    shop = Shop(spark=spark, shoppers=shoppers, products=products)

    def found(**some):
        return {(r.customer_id, r.product_id, r.score, r["rank"]) for r in recommendations_for(shop, **some).collect()}
    # bought together: P1 and P2 by A, B and the null id; P1 and P3 by A, X and the blank id; P2 and P3 by A and D
    wanted = {("B", "P3", 5, 1), ("C", "P2", 3, 1), ("C", "P3", 3, 2), ("D", "P1", 6, 1)}
    assert found() == wanted
    assert reads == ["order_lines"]
    assert found(customers=shoppers.where(F.col("customer_id") == "C").distinct()) == {w for w in wanted if w[0] == "C"}
