"""Cleaning of the customer master and the order-line fact table.

The order table is read as exported: ids may carry blanks or tabs, dates may
be malformed, lines may be repeated whole.  These operators produce the
de-duplicated, typed lines every customer feature is computed from, and the
reason a line is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import QUANTITY_RANGE
from marketlens.functions import blank_to_null, clean_upper, half_up_ratio, money_cents, strip_blanks

DATE_FORMAT = "yyyy-MM-dd"


def distinct_shoppers(shoppers: DataFrame, columns=None) -> DataFrame:
    """One row per trimmed customer_id.

    Rows that share a customer_id are copies, so a hash-based ``distinct``
    over the needed columns keeps one of each; it combines map-side, so
    repeated ids never gather in one task before the shuffle.
    """
    keep = [c for c in (columns or shoppers.columns) if c != "customer_id"]
    return shoppers.select(strip_blanks("customer_id").alias("customer_id"), *keep).distinct()


ORDER_LINE_COLUMNS = ("order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price",
                      "discount_pct", "final_price", "channel", "payment_method", "is_story_customer",
                      "story_customer_id")


def typed_order_lines(order_lines: DataFrame, columns=None, repeats: bool = False) -> DataFrame:
    """Distinct order lines with trimmed ids, parsed date and normalised channel.

    Exact repeats count once.  Lines that share an order_id are copies, so a
    ``distinct`` over order_id and the columns the caller needs is an exact
    de-duplication that reads only those columns from the scan.  It is a
    hash aggregate keyed on whole rows, which spreads evenly however skewed
    customers or products are.  Nearly all lines differ, so they are dealt out
    by order_id first: a task that reads a large file passes its rows on
    instead of gathering all of them to look for repeats.

    With ``repeats`` they are left in and no line is moved, for callers to
    whom a repeated line tells nothing new.
    """
    need = list(dict.fromkeys(["order_id", *(columns or ORDER_LINE_COLUMNS)]))
    lines = order_lines.select(*need)
    if not repeats:
        lines = lines.repartition("order_id").distinct()
    cols = {"order_id": strip_blanks("order_id")}
    if "customer_id" in need:
        cols["customer_id"] = strip_blanks("customer_id")
    if "product_id" in need:
        cols["product_id"] = strip_blanks("product_id")
    if "order_date" in need:
        cols["order_day"] = F.try_to_date("order_date", DATE_FORMAT)
    if "channel" in need:
        cols["channel"] = clean_upper("channel")
    if "payment_method" in need:
        cols["payment_method"] = blank_to_null("payment_method")
    return lines.withColumns(cols)


def line_problem(lines: DataFrame) -> DataFrame:
    """Add ``problem``: why a typed line cannot be used (date or quantity), else null."""
    lo, hi = QUANTITY_RANGE
    return lines.withColumn(
        "problem",
        F.when(F.col("order_day").isNull(), F.lit("BAD_ORDER_DATE"))
        .when(F.col("quantity").isNull() | ~F.col("quantity").between(lo, hi), F.lit("BAD_QUANTITY")))


def valid_order_lines(order_lines: DataFrame, columns=None, repeats: bool = False) -> DataFrame:
    """Distinct lines, or with ``repeats`` all, with a parseable date and quantity 1 to 4 (any customer id)."""
    need = list(dict.fromkeys([*(columns or ORDER_LINE_COLUMNS), "order_date", "quantity"]))
    return line_problem(typed_order_lines(order_lines, need, repeats)).where(F.col("problem").isNull()).drop("problem")


def net_price_expr() -> Column:
    """unit_price x quantity x (1 - discount_pct / 100), half up to cents; null without quantity or discount.

    Computed in whole cents, so no binary rounding creeps in.
    """
    num = money_cents("unit_price") * F.col("quantity").cast("long") * (100 - F.col("discount_pct").cast("long"))
    net_cents = half_up_ratio(num, F.lit(100), 0)
    net = (net_cents.cast("long").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return F.when(F.col("quantity").isNotNull() & F.col("discount_pct").isNotNull(), net)


def net_price(order_lines: DataFrame) -> DataFrame:
    """Net price of each distinct line and whether the stored final price disagrees by more than 0.01."""
    lines = (order_lines.select("order_id", "unit_price", "quantity", "discount_pct", "final_price").distinct()
             .withColumns({"order_id": strip_blanks("order_id"), "net_price": net_price_expr()}))
    return lines.select(
        "order_id", "net_price", "final_price",
        F.when(F.col("net_price").isNotNull(),
               F.col("final_price").isNull() | (F.abs(F.col("final_price") - F.col("net_price")) > 0.01))
        .alias("mismatch"))
