"""Per-customer behaviour features.

All order measures come from one fused ``groupBy(customer_id)`` over valid
lines.  The aggregate combines map-side, so a customer who holds a large
share of all lines never gathers their raw lines in one task; only then is
the (one row per customer) result joined to the customer master.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import FEATURE_CATEGORIES, ORDER_CHANNELS, UNKNOWN
from marketlens.functions import blank_to_null, clean_upper, half_up_ratio, money_cents, strip_blanks
from marketlens.operators.derived import Derived, derive, needed
from marketlens.operators.orders import distinct_shoppers
from marketlens.operators.stories import keyword_mask_expr

CHANNEL_SHARE_COLUMNS = tuple(f"{c.lower()}_orders_pct" for c in ORDER_CHANNELS)

#: Columns that a line gets from the catalogue.
PRODUCT_MEASURES = ("category", "keyword_mask", "known")

FEATURE_COLUMNS = (
    "customer_id", "persona", "is_story_customer", "story_customer_id", "recency_days", "frequency",
    "monetary", "avg_order_value", "total_quantity", "avg_discount_pct", "discount_usage_rate",
    *CHANNEL_SHARE_COLUMNS, "preferred_payment_method", "favorite_category", "customer_tenure_days",
    "days_since_last_order", "avg_days_between_orders", "orders_per_month", "story_type",
    "journey_stage", "engagement_level",
)


def product_categories(products: DataFrame) -> DataFrame:
    """(product_id, category, keyword_mask, known) of the catalogue with trimmed ids."""
    return products.select(strip_blanks("product_id").alias("product_id"), "category",
                           keyword_mask_expr("name").alias("keyword_mask"), F.lit(True).alias("known"))


class Aggregate(NamedTuple):
    """What a measure of a customer's lines reads from them, how it is taken, and how partial results are put together."""
    reads: tuple[str, ...]
    column: Callable[[], Column]
    merge: Callable[[str], Column] = F.sum


def line_aggregates() -> dict[str, Aggregate]:
    """Every measure that is taken from order lines and the catalogue, except the most used payment method."""
    return {
        "frequency": Aggregate((), lambda: F.count(F.lit(1))),
        "last_order": Aggregate(("order_day",), lambda: F.max("order_day"), F.max),
        "first_order": Aggregate(("order_day",), lambda: F.min("order_day"), F.min),
        "total_quantity": Aggregate(("quantity",), lambda: F.sum("quantity").cast("long")),
        "spend": Aggregate(("final_price",), lambda: F.sum("final_price")),
        "priced_lines": Aggregate(("final_price",), lambda: F.count("final_price")),
        "max_order_value": Aggregate(("final_price",), lambda: F.max("final_price"), F.max),
        "min_order_value": Aggregate(("final_price",), lambda: F.min("final_price"), F.min),
        "discount_sum": Aggregate(("discount_pct",), lambda: F.sum("discount_pct").cast("long")),
        "discount_lines": Aggregate(("discount_pct",), lambda: F.count("discount_pct")),
        "discounted_lines": Aggregate(("discount_pct",), lambda: F.count_if(F.col("discount_pct") > 0)),
        **{f"{ch.lower()}_lines": Aggregate(("channel",), partial(_lines_with, "channel", ch)) for ch in ORDER_CHANNELS},
        **{col: Aggregate(("category",), partial(_lines_with, "category", cat)) for cat, col in FEATURE_CATEGORIES},
        "keyword_mask": Aggregate(("keyword_mask",), lambda: F.bit_or("keyword_mask"), F.bit_or),
        "known_product_lines": Aggregate(("known",), lambda: F.count_if(F.col("known"))),
    }


def _lines_with(column: str, value: str) -> Column:
    return F.count_if(F.col(column) == value)


def customer_order_stats(valid_lines: DataFrame, products: DataFrame | None = None,
                         wanted: Collection[str] | None = None) -> DataFrame:
    """One row per customer with the raw order aggregates, in a single pass.

    All measures that the columns of ``valid_lines`` allow are taken, or only those in ``wanted``.  With ``products``
    the category counts are included; the catalogue is a small dimension, so Spark broadcasts it by its measured size
    and the fact side is not shuffled for that join.

    The most used payment method is found in two stages: lines are counted by customer and method, and the few rows
    that are left of each customer are put together.  The largest count wins, ties go to the alphabetically first.
    """
    have = {*valid_lines.columns, *(PRODUCT_MEASURES if products is not None else ())}
    aggregates = {name: a for name, a in line_aggregates().items()
                  if have.issuperset(a.reads) and (wanted is None or name in wanted)}
    lines = valid_lines
    if any(c in PRODUCT_MEASURES for a in aggregates.values() for c in a.reads):
        lines = lines.join(product_categories(products), "product_id", "left")
    measures = [a.column().alias(name) for name, a in aggregates.items()]
    if "payment_method" not in have or (wanted is not None and "top_payment" not in wanted):
        return lines.groupBy("customer_id").agg(*measures) if measures else lines.select("customer_id").distinct()
    by_method = lines.groupBy("customer_id", "payment_method").agg(F.count(F.lit(1)).alias("_lines"), *measures)
    most_used = F.min(F.when(F.col("payment_method").isNotNull(), F.struct((-F.col("_lines")).alias("order"), "payment_method")))
    merged = by_method.groupBy("customer_id").agg(*(a.merge(name).alias(name) for name, a in aggregates.items()),
                                                  most_used["payment_method"].alias("top_payment"))
    return merged.withColumn("spend", F.col("spend").cast("decimal(28,2)")) if "spend" in aggregates else merged


def favorite_category_expr() -> Column:
    """Category with the most lines; ties to the alphabetically first; UNKNOWN when all are zero."""
    ordered = sorted(FEATURE_CATEGORIES)
    top = F.greatest(*[F.col(c) for _, c in ordered])
    expr = F.lit(UNKNOWN)
    for name, col in reversed(ordered):
        expr = F.when((F.col(col) == top) & (top > 0), F.lit(name)).otherwise(expr)
    return expr


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def order_columns() -> dict[str, Derived]:
    """The rounded per-buyer measures that need no reference date."""
    counts = tuple(f"{ch.lower()}_lines" for ch in ORDER_CHANNELS)

    def share(own: str) -> Column:
        return _or_zero(half_up_ratio(own, sum((F.col(c) for c in counts[1:]), F.col(counts[0])), 4))

    return {
        "avg_days_between_orders": Derived(("frequency", "last_order", "first_order"), lambda: F.when(
            F.col("frequency") >= 2,
            half_up_ratio(F.datediff("last_order", "first_order"), F.col("frequency") - 1, 2)).otherwise(F.lit(0.0))),
        "monetary": Derived(("spend",), lambda: F.coalesce(F.col("spend"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")),
        "avg_order_value": Derived(("spend", "priced_lines"), lambda: _or_zero(
            half_up_ratio(money_cents("spend"), F.col("priced_lines") * 100, 2))),
        "avg_discount_pct": Derived(("discount_sum", "discount_lines"), lambda: _or_zero(half_up_ratio("discount_sum", "discount_lines", 2))),
        "discount_usage_rate": Derived(("discounted_lines", "discount_lines"), lambda: _or_zero(
            half_up_ratio("discounted_lines", "discount_lines", 4))),
        "preferred_payment_method": Derived(("top_payment",), lambda: F.coalesce(F.col("top_payment"), F.lit(UNKNOWN))),
        **{name: Derived(counts, partial(share, own)) for own, name in zip(counts, CHANNEL_SHARE_COLUMNS)},
        "favorite_category": Derived(tuple(c for _, c in FEATURE_CATEGORIES), favorite_category_expr),
    }


def order_measures(stats: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """Add the per-buyer measures that the aggregates in ``stats`` allow, or only those in ``wanted``."""
    have = set(stats.columns)
    possible = {n: d for n, d in order_columns().items() if have.issuperset(d.reads)}
    return derive(stats, possible, None if wanted is None else wanted)


def reference_date(df: DataFrame, last_col: str = "last_order", days_after: int = 1,
                   as_of: date | None = None) -> Column:
    """The analysis date: ``as_of`` when given, else the latest order date plus ``days_after``.

    The latest date is a scalar subquery over already aggregated rows, so it
    is evaluated once and inlined as a constant rather than joined per row.
    """
    if as_of is not None:
        return F.lit(as_of)
    return F.date_add(df.select(F.max(last_col)).scalar(), days_after)


def cohort_columns(cohort: DataFrame) -> DataFrame:
    """One cohort row per trimmed customer_id (the smallest cohort id when repeated)."""
    df = cohort.withColumn("customer_id", strip_blanks("customer_id"))
    return (df.groupBy("customer_id")
            .agg(F.min(F.struct("story_customer_id", "story_type", "journey_stage", "engagement_level")).alias("_c"))
            .select("customer_id", "_c.story_type", "_c.journey_stage", "_c.engagement_level"))


SHOPPER_COLUMNS = ("persona", "join_date", "is_story_customer", "story_customer_id", "preferred_channel")
COHORT_COLUMNS = ("story_type", "journey_stage", "engagement_level")


def feature_columns(ref: Column | None = None) -> dict[str, Derived]:
    """The features of every shopper, buyer or not, as of the date ``ref``, which comes from ``last_order``."""
    zero = dict.fromkeys(("frequency", "total_quantity", *(c for _, c in FEATURE_CATEGORIES)), (0, "long"))
    zero |= dict.fromkeys(("avg_order_value", "avg_discount_pct", "discount_usage_rate", *CHANNEL_SHARE_COLUMNS,
                           "avg_days_between_orders"), (0.0, "double"))
    zero |= {"monetary": (0, "decimal(18,2)"), "preferred_payment_method": (UNKNOWN, "string"), "favorite_category": (UNKNOWN, "string")}

    def or_nothing(name: str, value: object, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(value).cast(kind))

    def is_buyer() -> Column:
        return F.col("last_order").isNotNull()

    def tenure() -> Column:
        return F.datediff(ref, F.col("join_date"))

    return {
        **{c: Derived((c,), partial(or_nothing, c, *nothing)) for c, nothing in zero.items()},
        "is_story_customer": Derived(("is_story_customer",), lambda: F.coalesce(F.col("is_story_customer").cast("int"), F.lit(0))),
        "preferred_channel": Derived(("preferred_channel",), lambda: clean_upper("preferred_channel")),
        "story_customer_id": Derived(("story_customer_id",), lambda: blank_to_null("story_customer_id")),
        "customer_tenure_days": Derived(("join_date", "last_order"), tenure),
        "recency_days": Derived(("join_date", "last_order"), lambda: F.when(
            is_buyer(), F.datediff(ref, F.col("last_order"))).otherwise(tenure())),
        "days_since_last_order": Derived(("last_order", "recency_days"), lambda: F.when(
            is_buyer(), F.col("recency_days")).otherwise(F.lit(0))),
        "orders_per_month": Derived(("frequency", "customer_tenure_days"), lambda: F.when(
            F.col("customer_tenure_days") > 0,
            half_up_ratio(F.col("frequency") * 30, "customer_tenure_days", 3)).otherwise(F.lit(0.0))),
    }


def stored_columns(wanted: Collection[str] | None = None) -> set[str]:
    """The aggregates and shopper columns that the features in ``wanted`` (default: all) are computed from."""
    graph = feature_columns()
    everything = (*graph, *order_columns(), *line_aggregates(), *SHOPPER_COLUMNS, *COHORT_COLUMNS)
    return needed(graph, everything if wanted is None else wanted)


def line_columns(wanted: Collection[str] | None = None) -> tuple[str, ...]:
    """The columns of the order lines that the features in ``wanted`` (default: all) are computed from."""
    names, aggregates = needed(order_columns(), stored_columns(wanted)), line_aggregates()
    read = {c for name in names if name in aggregates for c in aggregates[name].reads}
    if "top_payment" in names:
        read.add("payment_method")
    if read.intersection(PRODUCT_MEASURES):
        read.add("product_id")
    return ("order_id", "customer_id", "order_date", "quantity",
            *(c for c in ("product_id", "final_price", "discount_pct", "channel", "payment_method") if c in read))


def customer_feature_frame(shoppers: DataFrame, valid_lines: DataFrame, cohort: DataFrame,
                           products: DataFrame, as_of: date | None = None,
                           materialise: Callable[[DataFrame], DataFrame] | None = None,
                           wanted: Collection[str] | None = None) -> DataFrame:
    """Every feature for every shopper, plus the internal columns later rules use; or only those in ``wanted``.

    ``valid_lines`` are distinct, parseable lines of any customer; lines of
    customers missing from the master drop out in the join and do not move
    the reference date.  ``materialise`` (for example a write to the shared
    folder and a read back) is applied to the one-row-per-customer aggregate
    before the reference date is taken from it, so the order lines are
    aggregated once rather than again for the date.
    """
    stored = stored_columns(wanted)
    shop = distinct_shoppers(shoppers, [c for c in SHOPPER_COLUMNS if c in stored])
    aggregates = needed(order_columns(), stored)
    stats = order_measures(customer_order_stats(valid_lines, products, aggregates), stored)
    joined = shop.join(stats.select("customer_id", *(c for c in stats.columns if c in stored and c != "customer_id")), "customer_id", "left")
    if materialise is not None:
        joined = materialise(joined)
    ref = None
    if "last_order" in stored:
        ref = reference_date(joined.where(F.col("last_order").isNotNull()), as_of=as_of)
    out = derive(joined, feature_columns(ref), wanted)
    members = [c for c in COHORT_COLUMNS if c in stored]
    if not members:
        return out
    out = out.join(cohort_columns(cohort).select("customer_id", *members), "customer_id", "left")
    return out.withColumns({c: F.coalesce(c, F.lit(UNKNOWN)) for c in members})


def buyer_stats_with_recency(valid_lines: DataFrame, products: DataFrame | None = None,
                             as_of: date | None = None,
                             materialise: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per-buyer aggregates for any customer id, with recency from the latest line plus a day."""
    stats = order_measures(customer_order_stats(valid_lines, products))
    if materialise is not None:
        stats = materialise(stats)
    ref = reference_date(stats, as_of=as_of)
    return stats.withColumn("recency_days", F.datediff(ref, F.col("last_order")))
