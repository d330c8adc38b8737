"""How customers move between health bands from month to month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.derived import derive, needed
from marketlens.operators.features import feature_columns, order_measures
from marketlens.operators.health import health_columns
from marketlens.operators.scoring import decision_columns

NOT_JOINED = "NONE"


def health_by_month(shoppers: DataFrame, valid_lines: DataFrame, materialise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(customer_id, month, health_status) of every shopper in every month with an order line, from the month they joined.

    A month's status is what the health rules give from the lines and shoppers known by its end.  Lines are summed per
    customer and month first; running totals over these few rows then stand for the lines up to each month.
    """
    graph = {**decision_columns(), **health_columns()}
    features = needed(graph, ["health_status"])
    month = F.trunc("order_day", "MM")
    sums = {"frequency": F.count(F.lit(1)), "spend": F.sum("final_price"), "priced_lines": F.count("final_price"),
            "last_order": F.max("order_day")}
    monthly = valid_lines.groupBy("customer_id", month.alias("month")).agg(*(a.alias(name) for name, a in sums.items()))
    # at most one entry per calendar month
    history = monthly.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct(*sums)))).alias("history"))
    known = materialise(shoppers.where("join_date IS NOT NULL").join(history, "customer_id", "left")
                        .withColumn("joined", F.trunc("join_date", "MM")))

    # the latest order known by the end of each month; an order ahead of its buyer's joining is known from then on
    orders = known.select("joined", F.explode("history").alias("month", "sums"))
    so_far = Window.orderBy("known_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = (orders.groupBy(F.greatest("month", "joined").alias("known_from")).agg(F.max("sums.last_order").alias("latest"))
                .unionByName(orders.select(F.col("month").alias("known_from"), F.lit(None).cast("date").alias("latest")).distinct()
                             .withColumn("listed", F.lit(True)), allowMissingColumns=True)
                .withColumn("latest", F.max("latest").over(so_far)).where("listed"))
    months = calendar.agg(F.sort_array(F.collect_list(F.struct(F.col("known_from").alias("month"), "latest")))).scalar()

    by_month = Window.partitionBy("customer_id").orderBy("month")
    entry = F.col("history")[F.col("month")]
    running = {name: (F.max if name == "last_order" else F.sum)(entry[name]).over(by_month) for name in sums}
    rows = (known.withColumn("m", F.explode(months)).select("customer_id", "join_date", "joined", "history", "m.*")
            .withColumns(running).where("month >= joined").drop("history", "joined"))
    measured = derive(order_measures(rows, features), feature_columns(F.date_add("latest", 1)), features)
    return derive(measured, graph, ["health_status"]).select("customer_id", "month", "health_status")


def health_migration(statuses: DataFrame) -> DataFrame:
    """Customers per month, band in the month before and band in the month; NONE before they had joined."""
    before = F.lag("health_status", 1, NOT_JOINED).over(Window.partitionBy("customer_id").orderBy("month"))
    return (statuses.withColumn("from_status", before)
            .groupBy(F.date_format("month", "yyyy-MM").alias("month"), "from_status", F.col("health_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("customers")))
