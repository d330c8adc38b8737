"""Product affinity jobs: pair counts, top neighbours, nested records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import affinity as af
from marketlens.operators.orders import valid_order_lines
from marketlens.operators.recommendations import customer_recommendations as best_unbought
from marketlens.plans.customers import shopper_lines
from marketlens.session import materialiser, work_path
from marketlens.sources.tables import Tables

BASKET_COLUMNS = ("order_id", "customer_id", "order_date", "quantity", "product_id")


def _pairs(t: Tables) -> DataFrame:
    return af.copurchase_pairs(valid_order_lines(t.order_lines, BASKET_COLUMNS))


def copurchase_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who bought both products, for every product pair."""
    return _pairs(Tables(spark, base_dir))


def affinity_top_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Top n co-purchased neighbours of every product, with names."""
    t = Tables(spark, base_dir)
    return af.affinity_top_n(_pairs(t), t.products, n)


def affinity_nested(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """One record per product with its ordered neighbours."""
    t = Tables(spark, base_dir)
    return af.affinity_nested(af.affinity_top_n(_pairs(t), t.products, n))


def product_affinity_build(spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 3) -> DataFrame:
    """Publish the flat top-3 affinity table and one nested JSON record per product."""
    t = Tables(spark, base_dir)
    out = out_dir or work_path(spark, "product-affinity")
    top = af.affinity_top_n(_pairs(t), t.products, n)
    top.write.mode("overwrite").parquet(f"{out}/flat")
    flat = spark.read.schema(top.schema).parquet(f"{out}/flat")
    af.affinity_nested(flat).write.mode("overwrite").json(f"{out}/nested")
    return flat


def recommendations_for(t: Tables, customers: DataFrame | None = None, n: int = 3) -> DataFrame:
    """The n best products that each buyer lacks, or only each buyer among ``customers``; pairs come from all buyers.

    Pairs and purchases both follow from the baskets, which are stored.  A repeated line adds nothing to a basket, so only
    customer and product are moved, not whole lines to look for repeats.  They are dealt out by both: a task that reads a
    large file passes its rows on, and those of one busy customer are shared between tasks.
    """
    lines = (valid_order_lines(t.order_lines, BASKET_COLUMNS, repeats=True).select("customer_id", "product_id")
             .repartition("customer_id", "product_id"))
    baskets = materialiser(t.spark, "baskets")(af.lifetime_baskets(lines))
    pairs = materialiser(t.spark, "copurchase-pairs")(af.copurchase_pairs(lines, baskets))
    if customers is not None:
        baskets = baskets.join(customers, "customer_id", "left_semi")
    bought = shopper_lines(t, lines=baskets).select("customer_id", F.explode("basket").alias("product_id"))
    return best_unbought(materialiser(t.spark, "purchases")(bought), pairs, t.products, n)


def customer_recommendations(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Publish the n products that each buyer lacks and that go best with what they have."""
    return materialiser(spark, "customer-recommendations")(recommendations_for(Tables(spark, base_dir), n=n))
