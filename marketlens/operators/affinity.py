"""Product co-purchase affinity over customers' lifetime baskets.

A basket is the distinct set of products a customer ever bought.  The pair
count of (a, b) is the number of baskets holding both, i.e. the off-diagonal
entries of B^T B for the customer-by-product incidence matrix B.

Pairs are counted inside each task with numpy, a bounded number at a time,
and only the counts leave the task; Spark then sums them per pair.  The rows
leaving a task are bounded by the number of product pairs, whatever the
basket or customer skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import strip_blanks

PAIR_SCHEMA = "product_a string, product_b string, customers long"
NEIGHBOUR_TYPE = "array<struct<rank:int,product_id:string,product_name:string,co_purchase_count:bigint>>"
# Pairs that a task lists before it counts them.
_PAIRS_AT_ONCE = 1 << 22

# Ship the per-task function by value, so executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lifetime_baskets(valid_lines: DataFrame) -> DataFrame:
    """(customer_id, basket): each customer's distinct products.

    ``collect_set`` combines map-side, so a customer with very many lines
    sends at most one partial set per task; a set is bounded by the number
    of distinct products, not by the customer's line count.
    """
    return (valid_lines.where(F.col("product_id").isNotNull())
            .groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket")))


def _pair_counts(batches: Iterator[pd.DataFrame], pairs_at_once: int = _PAIRS_AT_ONCE) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        lengths = batch["basket"].map(len).to_numpy()
        codes, names = pd.factorize(np.concatenate(batch["basket"].to_numpy()), sort=True)
        # baskets are sorted, so a product pairs with those after it in its basket
        followers = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes)) - 1
        listed = np.cumsum(followers)
        start = 0
        while start < len(codes):
            before = listed[start] - followers[start]
            stop = max(start + 1, int(np.searchsorted(listed, before + pairs_at_once, side="right")))
            n = followers[start:stop]
            first = np.repeat(np.arange(start, stop), n)
            step = np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n) + 1
            pairs, customers = np.unique(codes[first] * len(names) + codes[first + step], return_counts=True)
            a, b = np.divmod(pairs, len(names))
            yield pd.DataFrame({"product_a": names[a], "product_b": names[b], "customers": customers})
            start = stop


def copurchase_pairs(valid_lines: DataFrame, baskets: DataFrame | None = None) -> DataFrame:
    """One row per unordered pair product_a < product_b with the number of customers who bought both.

    ``baskets`` are the ``lifetime_baskets`` of these lines, for callers who have them already.
    """
    baskets = lifetime_baskets(valid_lines) if baskets is None else baskets
    partial = baskets.where(F.size("basket") >= 2).select("basket").mapInPandas(_pair_counts, PAIR_SCHEMA)
    return partial.groupBy("product_a", "product_b").agg(F.sum("customers").cast("long").alias("customers"))


def product_names(products: DataFrame) -> DataFrame:
    """(product_id, name) with trimmed ids, one row per id."""
    return (products.select(strip_blanks("product_id").alias("product_id"), F.col("name"))
            .groupBy("product_id").agg(F.min("name").alias("name")))


def affinity_top_n(pairs: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Both directions of every pair, ranked per product by count then neighbour id, ranks 1..n, with names.

    The pair table is bounded by the square of the catalogue, so the ranking
    window is small; the literal rank bound lets Spark cut each product's
    rows before the window's shuffle.
    """
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("recommended_product_id"),
                 F.col("customers").alias("co_purchase_count")),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("recommended_product_id"),
                 F.col("customers").alias("co_purchase_count")))).alias("p")).select("p.*")
    w = Window.partitionBy("product_id").orderBy(F.desc("co_purchase_count"), F.asc("recommended_product_id"))
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    names = product_names(products)
    own = names.select("product_id", F.col("name").alias("product_name"))
    other = names.select(F.col("product_id").alias("recommended_product_id"), F.col("name").alias("recommended_product_name"))
    return (ranked.join(own, "product_id", "left").join(other, "recommended_product_id", "left")
            .select("product_id", F.coalesce("product_name", "product_id").alias("product_name"),
                    "recommended_product_id",
                    F.coalesce("recommended_product_name", "recommended_product_id").alias("recommended_product_name"),
                    F.col("co_purchase_count").cast("long"), F.col("rank").cast("int")))


def affinity_nested(top: DataFrame) -> DataFrame:
    """One record per product with its neighbours ordered by rank."""
    neighbour = F.struct(F.col("rank").cast("int").alias("rank"), F.col("recommended_product_id").alias("product_id"),
                         F.col("recommended_product_name").alias("product_name"),
                         F.col("co_purchase_count").cast("long").alias("co_purchase_count"))
    return (top.groupBy("product_id", "product_name")
            .agg(F.array_sort(F.collect_list(neighbour)).alias("neighbours")))
