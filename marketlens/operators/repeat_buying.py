"""Repeat buying: monthly retention of first-time buyers and restock reminders per product."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import pct_rate, strip_blanks


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def retention_cohorts(valid_lines: DataFrame, materialise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Customers, active customers, retention rate and revenue per first month and months since.

    Lines are summed per customer and month before anything is grouped by customer, so a customer with very many
    lines is one row per month there.  Months without a purchase up to the latest month of all lines have zeros.
    """
    monthly = (valid_lines.groupBy("customer_id", _month_number("order_day").alias("month"))
               .agg(F.sum("final_price").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    # one row per pair of months, however many customers there are
    cells = materialise(monthly.withColumn("first_month", first).groupBy("first_month", "month")
                        .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    latest = cells.agg(F.max("month")).scalar()
    grid = (cells.where("month = first_month")
            .select("first_month", F.col("active").alias("customers"),
                    F.explode(F.sequence(F.col("first_month"), latest)).alias("month")))
    active = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(cells, ["first_month", "month"], "left").select(
        _month_text(F.col("first_month")).alias("first_month"),
        (F.col("month") - F.col("first_month")).cast("int").alias("months_since"),
        F.col("customers").cast("long"), active.alias("active"),
        pct_rate(active, "customers").alias("retention_rate"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def replenishment_due(valid_lines: DataFrame, products: DataFrame,
                      materialise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """When each customer should run out of each product they bought, as seen on the day after the latest order.

    Only products with a known number of days between purchases count.
    """
    latest = materialise(valid_lines.groupBy("customer_id", "product_id").agg(F.max("order_day").alias("last_order_date")))
    today = F.date_add(latest.agg(F.max("last_order_date")).scalar(), 1)
    periods = (products.groupBy(strip_blanks("product_id").alias("product_id"))
               .agg(F.min("replenishment_days").alias("days")).where("days IS NOT NULL"))
    due = latest.join(periods, "product_id").withColumn("due_date", F.date_add("last_order_date", F.col("days")))
    overdue = F.date_diff(today, F.col("due_date"))
    return due.select("customer_id", "product_id", "last_order_date", "due_date", overdue.alias("days_overdue"),
                      (overdue >= 0).alias("is_due"))
