"""Customer health score, band and lifecycle stage.

Health looks back from the latest order date plus a buffer (30 days by
default).  It reuses the per-customer aggregate of the feature frame: the
days since the last order are the feature recency shifted by the difference
of the two reference dates, so no second pass over the order lines is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import HEALTH_BANDS, HealthRules
from marketlens.operators.derived import Derived, derive

HEALTH_COLUMNS = ("customer_id", "health_score", "health_status", "days_since_last_order", "total_orders",
                  "total_spend", "lifecycle_stage", "lifecycle_reason", "health_reason")


#: What the health table is made of, besides customer_id.
HEALTH_INPUTS = ("health_score", "health_status", "h_days", "h_orders", "h_spend", "lifecycle_stage", "lifecycle_reason",
                 "health_reason")


def health_score_expr(rules: HealthRules = HealthRules()) -> Column:
    d, n, tier = F.col("h_days"), F.col("h_orders"), F.col("clv_tier")
    rec = F.lit(rules.stale_points)
    for limit, pts in reversed(rules.recency_points):
        rec = F.when(d <= limit, F.lit(pts)).otherwise(rec)
    orders = F.lit(0)
    for limit, pts in reversed(rules.order_points):
        orders = F.when(n >= limit, F.lit(pts)).otherwise(orders)
    value = F.lit(0)
    for label, pts in reversed(rules.tier_points):
        value = F.when(tier == label, F.lit(pts)).otherwise(value)
    raw = F.lit(rules.base) + rec + orders + value
    return F.least(F.greatest(raw, F.lit(0)), F.lit(100)).cast("int")


def health_band_expr(rules: HealthRules = HealthRules()) -> Column:
    s = F.col("health_score")
    expr = F.lit(rules.lowest_band)
    for floor, band in reversed(rules.bands):
        expr = F.when(s >= floor, F.lit(band)).otherwise(expr)
    return expr


_BAND_REASONS = {
    "CHAMPION": "Buys often, bought recently and brings high value.",
    "LOYAL": "A steady customer with good recent activity.",
    "ENGAGED": "Active, with room to buy more often.",
    "AT_RISK": "Activity is slowing and needs attention.",
    "DORMANT": "Little or no recent activity.",
}


def health_reason_expr() -> Column:
    expr = F.lit(_BAND_REASONS["DORMANT"])
    for band in reversed(HEALTH_BANDS):
        expr = F.when(F.col("health_status") == band, F.lit(_BAND_REASONS[band])).otherwise(expr)
    return F.concat(expr, F.format_string(" Score %d of 100.", F.col("health_score")))


def lifecycle_expr(rules: HealthRules = HealthRules()) -> Column:
    """struct(stage, reason); a null day count fails every comparison, leaving ACTIVE."""
    d, n, band = F.col("h_days"), F.col("h_orders"), F.col("health_status")

    def st(stage, reason):
        return F.struct(F.lit(stage).alias("stage"), (reason if isinstance(reason, Column) else F.lit(reason)).alias("reason"))

    return (F.when(d > rules.lost_days, st("LOST", F.format_string("No order for %d days.", d)))
            .when(d > rules.hibernating_days, st("HIBERNATING", F.format_string("Quiet for %d days.", d)))
            .when((n <= rules.new_max_orders) & (d <= rules.new_max_days),
                  st("NEW", F.format_string("%d orders so far, the latest %d days ago.", n, d)))
            .when(band == "CHAMPION", st("CHAMPION", "Top health band."))
            .when(band == "LOYAL", st("LOYAL", "Loyal health band."))
            .otherwise(st("ACTIVE", "Buying without a stronger lifecycle signal.")))


def health_columns(rules: HealthRules = HealthRules(), feature_offset_days: int = 1) -> dict[str, Derived]:
    """Health from the feature frame and ``clv_tier``; ``h_days``, ``h_orders`` and ``h_spend`` are null for non-buyers."""
    def of_buyers(value: Column) -> Column:
        return F.when(F.col("last_order").isNotNull(), value)

    shift = rules.reference_buffer_days - feature_offset_days
    return {
        "h_days": Derived(("last_order", "recency_days"), lambda: of_buyers(F.col("recency_days") + shift)),
        "h_orders": Derived(("last_order", "frequency"), lambda: of_buyers(F.col("frequency"))),
        "h_spend": Derived(("last_order", "spend"), lambda: of_buyers(
            F.coalesce(F.col("spend"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)"))),
        "health_score": Derived(("h_days", "h_orders", "clv_tier"), lambda: health_score_expr(rules)),
        "health_status": Derived(("health_score",), lambda: health_band_expr(rules)),
        "health_reason": Derived(("health_status", "health_score"), health_reason_expr),
        "lifecycle_why": Derived(("h_days", "h_orders", "health_status"), lambda: lifecycle_expr(rules)),
        "lifecycle_stage": Derived(("lifecycle_why",), lambda: F.col("lifecycle_why.stage")),
        "lifecycle_reason": Derived(("lifecycle_why",), lambda: F.col("lifecycle_why.reason")),
    }


def customer_health(scored: DataFrame, rules: HealthRules = HealthRules(), feature_offset_days: int = 1) -> DataFrame:
    """Health columns added to a scored feature frame (needs clv_tier)."""
    return derive(scored, health_columns(rules, feature_offset_days))


def health_table(health: DataFrame) -> DataFrame:
    """The published health table."""
    return health.select(
        "customer_id", "health_score", "health_status", F.col("h_days").cast("int").alias("days_since_last_order"),
        F.col("h_orders").cast("long").alias("total_orders"), F.col("h_spend").alias("total_spend"),
        "lifecycle_stage", "lifecycle_reason", "health_reason")


def health_distribution(health: DataFrame) -> DataFrame:
    """Customers per band in band order, empty bands included (a five-row literal band table)."""
    bands = health.sparkSession.createDataFrame([(b, i + 1) for i, b in enumerate(HEALTH_BANDS)],
                                                "health_status string, position int")
    counts = health.groupBy("health_status").agg(F.count(F.lit(1)).alias("customers"))
    return (bands.join(counts, "health_status", "left")
            .select("health_status", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), "position"))
