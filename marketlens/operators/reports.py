"""Reporting tables: sales, customer profile, feature summary and label distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import UNKNOWN
from marketlens.functions import clean_upper, half_up_ratio, money_cents
from marketlens.operators.orders import distinct_shoppers


def _share(count_col: str, total):
    return F.coalesce(half_up_ratio(F.col(count_col) * 100, total, 2), F.lit(0.0))


def sales_summary(valid_lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders, revenue, mean value and discount, and date range: overall and by persona, cohort flag and channel.

    Lines are first summed per (customer, channel, cohort flag), which
    collapses a customer's many lines map-side, so the join with the
    customer master moves one row per group instead of every line.  The four
    groupings are then expanded and summed again.
    """
    partial = valid_lines.groupBy("customer_id", "channel", "is_story_customer").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("final_price").alias("_rev"),
        F.count("final_price").alias("_priced"), F.sum("discount_pct").alias("_disc"),
        F.count("discount_pct").alias("_disc_n"), F.min("order_day").alias("first_date"),
        F.max("order_day").alias("last_date"))
    rows = partial.join(distinct_shoppers(shoppers, ["persona"]), "customer_id", "left")
    dims = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("persona").alias("dimension"), F.col("persona").alias("value")),
        F.struct(F.lit("cohort_flag").alias("dimension"), F.col("is_story_customer").cast("string").alias("value")),
        F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("value")))
    agg = (rows.select(F.explode(dims).alias("d"), "orders", "_rev", "_priced", "_disc", "_disc_n", "first_date",
                       "last_date")
           .groupBy("d.dimension", "d.value").agg(
               F.sum("orders").alias("orders"), F.sum("_rev").alias("_rev"), F.sum("_priced").alias("_priced"),
               F.sum("_disc").alias("_disc"), F.sum("_disc_n").alias("_disc_n"),
               F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))
    return agg.select(
        "dimension", "value", F.col("orders").cast("long"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.coalesce(half_up_ratio(money_cents("_rev"), F.col("_priced") * 100, 2), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(half_up_ratio("_disc", "_disc_n", 2), F.lit(0.0)).alias("avg_discount_pct"),
        "first_date", "last_date")


def customer_profile(shoppers: DataFrame, top_cities: int = 10) -> DataFrame:
    """Counts and shares of customers by persona, gender, channel, source, join month and top cities."""
    shop = distinct_shoppers(shoppers, ["persona", "gender", "preferred_channel", "source", "join_date", "city"])
    total = shop.agg(F.count(F.lit(1)).alias("_all"), F.min("join_date").alias("_first"), F.max("join_date").alias("_last"))
    dims = F.array(
        F.struct(F.lit("persona").alias("dimension"), F.col("persona").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
        F.struct(F.lit("preferred_channel").alias("dimension"), clean_upper("preferred_channel").alias("value")),
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        F.struct(F.lit("join_month").alias("dimension"), F.date_format("join_date", "yyyy-MM").alias("value")))
    counts = (shop.select(F.explode(dims).alias("d")).groupBy("d.dimension", "d.value")
              .agg(F.count(F.lit(1)).alias("customers")))
    cities = (shop.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("customers"))
              .orderBy(F.desc("customers"), F.asc("city")).limit(top_cities)
              .select(F.lit("city").alias("dimension"), F.col("city").alias("value"), "customers"))
    out = counts.unionByName(cities).select("dimension", "value", F.col("customers").cast("long"),
                                            _share("customers", total.select("_all").scalar()).alias("share_pct"))
    span = total.select(F.lit("join_date").alias("dimension"),
                        F.concat_ws("..", F.col("_first").cast("string"), F.col("_last").cast("string")).alias("value"),
                        F.col("_all").cast("long").alias("customers"), F.lit(100.0).alias("share_pct"))
    return out.unionByName(span)


#: The features that the summary is made of.
SUMMARISED = ("frequency", "story_customer_id", "recency_days", "monetary", "orders_per_month", "customer_tenure_days")


def feature_summary(features: DataFrame) -> DataFrame:
    """Customers, buyers, cohort members; means over buyers and mean tenure over everyone (2 places)."""
    buyer = F.col("frequency") > 0

    def buyer_mean(num, scale=1):
        return half_up_ratio(F.sum(F.when(buyer, num)), F.count_if(buyer) * scale, 2)

    return features.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(buyer).cast("long").alias("buyers"),
        F.count_if(F.col("story_customer_id").isNotNull()).cast("long").alias("cohort_members"),
        buyer_mean(F.col("recency_days")).alias("avg_recency_days"),
        buyer_mean(F.col("frequency")).alias("avg_frequency"),
        buyer_mean(money_cents("monetary"), 100).alias("avg_monetary"),
        buyer_mean(F.round(F.col("orders_per_month") * 1000).cast("long"), 1000).alias("avg_orders_per_month"),
        half_up_ratio(F.sum("customer_tenure_days"), F.count(F.lit(1)), 2).alias("avg_tenure_days"),
    )


def top_favorite_categories(features: DataFrame, k: int = 5) -> DataFrame:
    """The k most common favourite categories other than UNKNOWN, with shares of all customers."""
    total = features.agg(F.count(F.lit(1))).scalar()
    top = (features.where(F.col("favorite_category") != UNKNOWN).groupBy("favorite_category")
           .agg(F.count(F.lit(1)).alias("customers"))
           .orderBy(F.desc("customers"), F.asc("favorite_category")).limit(k))
    # at most k aggregated rows, so ranking them in one partition is trivial
    w = Window.orderBy(F.desc("customers"), F.asc("favorite_category"))
    return (top.select("favorite_category", F.col("customers").cast("long"),
                       _share("customers", total).alias("share_pct"),
                       F.row_number().over(w).cast("int").alias("rank")))


def label_distribution(df: DataFrame, columns) -> DataFrame:
    """Count and share of every value of each named column."""
    total = df.agg(F.count(F.lit(1))).scalar()
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    counts = df.select(pairs.alias("p")).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("customers"))
    return counts.select("column_name", "value", F.col("customers").cast("long"),
                         _share("customers", total).alias("share_pct"))
