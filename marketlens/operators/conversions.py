"""What campaigns sold: order lines credited to the delivered message before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import blank_to_null, pct_rate, strip_blanks, utc_day_number


def manifest_messages(manifest: DataFrame) -> DataFrame:
    """(communication_id, created_at, campaign_id, customer_id) of every message with an id.

    Rows that share an id count as one: the earliest created.
    """
    sent = manifest.select(blank_to_null("communication_id").alias("communication_id"), F.struct(
        "created_at", strip_blanks("campaign_id").alias("campaign_id"), strip_blanks("customer_id").alias("customer_id"))
        .alias("message")).where("communication_id IS NOT NULL")
    return sent.groupBy("communication_id").agg(F.min("message").alias("message")).select("communication_id", "message.*")


def deliveries(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """(communication_id, campaign_id, customer_id, delivered_at) of every message with a DELIVERED receipt.

    The earliest receipt gives the time.
    """
    delivered = (ledger.where("event = 'DELIVERED'").groupBy("communication_id")
                 .agg(F.min("event_timestamp").alias("delivered_at")))
    return (manifest_messages(manifest).join(delivered, "communication_id")
            .select("communication_id", "campaign_id", "customer_id", "delivered_at"))


def campaign_conversions(delivered: DataFrame, valid_lines: DataFrame, window_days: int = 14) -> DataFrame:
    """Customers reached and converted, credited lines and revenue per campaign with a delivery.

    A line is credited to its customer's latest delivery of the ``window_days`` days up to and including the order
    date; at equal times, to the smallest communication id.  Deliveries and lines are first brought to one row per
    customer and day, so the window over a customer holds at most one row a day.
    """
    # the smallest key is the latest delivery of the day
    latest = F.min(F.struct((-F.unix_micros("delivered_at")).alias("recency"), "communication_id", "campaign_id"))
    sent_days = delivered.groupBy("customer_id", utc_day_number("delivered_at").alias("day")).agg(latest.alias("delivery"))
    order_days = (valid_lines.groupBy("customer_id", F.unix_date("order_day").alias("day"))
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("final_price").alias("revenue")))
    recent = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-window_days, 0)
    credited = (order_days.join(sent_days, ["customer_id", "day"], "full_outer")
                .withColumn("campaign_id", F.last("delivery.campaign_id", ignorenulls=True).over(recent))
                .where("lines IS NOT NULL AND campaign_id IS NOT NULL"))
    sales = (credited.groupBy("campaign_id", "customer_id")
             .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
             .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("converted"), F.sum("lines").alias("lines"),
                                         F.sum("revenue").alias("revenue")))
    reached = (delivered.select("campaign_id", "customer_id").distinct()
               .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("reached")))
    converted = F.coalesce("converted", F.lit(0)).cast("long")
    return reached.join(sales, "campaign_id", "left").select(
        "campaign_id", "reached", converted.alias("converted"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("order_lines"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        pct_rate(converted, "reached").alias("conversion_rate"))
