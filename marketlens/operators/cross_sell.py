"""Personal offers for the audiences of cross-sell campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import strip_blanks
from marketlens.operators.campaigns import plan_message


def product_bundles(recommendations: DataFrame) -> DataFrame:
    """(customer_id, products): the recommended products of each customer, best first."""
    item = F.struct("rank", "product_id", strip_blanks("product_name").alias("name"))
    return recommendations.groupBy("customer_id").agg(F.sort_array(F.collect_list(item)).alias("products"))


def cross_sell_offers(selection: DataFrame, plans: DataFrame, channels: DataFrame, recommendations: DataFrame) -> DataFrame:
    """A product bundle, the own channel and a message for every selected (goal, customer).

    ``channels`` holds (customer_id, recommended_channel).  Customers without recommendations get an empty bundle and the
    message of their goal's plan.
    """
    names = F.transform("products", lambda p: p["name"])
    message = F.when(F.size("products") > 0, F.concat(F.lit("Picked to go with what you have: "), F.array_join(names, ", "), F.lit(".")))
    ids = F.transform("products", lambda p: p["product_id"])
    return (selection.select("goal_id", "customer_id").join(channels, "customer_id")
            .join(product_bundles(recommendations), "customer_id", "left")
            .join(plans.select("goal_id", plan_message().alias("plan_message")), "goal_id")
            .select("goal_id", "customer_id", F.col("recommended_channel").alias("channel"),
                    F.coalesce(ids, F.array().cast("array<string>")).alias("product_ids"),
                    F.coalesce(message, "plan_message").alias("message")))
