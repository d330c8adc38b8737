"""What campaigns changed: buying before and after a campaign, of those it reached and of everyone else."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import half_up_ratio, utc_day_number

GROUP_COUNTS = ("shoppers", "before", "after")


def buyers_by_start(shoppers: DataFrame, buying_days: DataFrame, starts: DataFrame, window: int = 14) -> DataFrame:
    """For each day in ``starts``: shoppers who had joined ``window`` days before, and how many bought before and from then on.

    A purchase counts its customer in every period that holds it and no earlier purchase of theirs.  Those periods begin on
    consecutive days, so two changes of a running total stand for all of them, and customers are never compared with
    campaigns.  The running total has a row per calendar day, however many customers there are.

    ``shoppers`` holds (customer_id, joined) and ``buying_days`` distinct (customer_id, day), all as day numbers.
    """
    earlier = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    # the first days of the periods in which this purchase is the customer's first; none may begin before they joined
    first = buying_days.withColumn("earlier", earlier).join(shoppers, "customer_id")
    after_from = F.greatest(F.col("day") - (window - 1), F.col("earlier") + 1, F.col("joined") + window)
    before_from = F.greatest(F.col("day") - (window - 1), F.col("earlier") + 1, F.col("joined")) + window

    def change(day, name, by):
        return F.struct(day.alias("day"), *(F.lit(by if c == name else 0).cast("long").alias(c) for c in GROUP_COUNTS))

    def period(name, begin, end):
        return F.when(begin <= end, F.array(change(begin, name, 1), change(end + 1, name, -1)))

    changes = first.select(F.explode(F.concat(
        F.coalesce(period("after", after_from, F.col("day")), F.array()),
        F.coalesce(period("before", before_from, F.col("day") + window), F.array()))).alias("c")).select("c.*")
    joined = shoppers.select(change(F.col("joined") + window, "shoppers", 1).alias("c")).select("c.*")
    asked = starts.select(change(F.col("day"), "none", 0).alias("c")).select("c.*")
    daily = changes.unionByName(joined).unionByName(asked).groupBy("day").agg(*(F.sum(c).alias(c) for c in GROUP_COUNTS))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", *(F.sum(c).over(so_far).alias(f"all_{c}") for c in GROUP_COUNTS)).join(starts, "day", "left_semi")


def campaign_uplift(delivered: DataFrame, valid_lines: DataFrame, shoppers: DataFrame,
                    materialise: Callable[[DataFrame], DataFrame], window: int = 14) -> DataFrame:
    """How much more the buying of a campaign's recipients rose than that of all other shoppers, in percentage points.

    A campaign starts on the day of its first delivery.  Compared are the ``window`` days from then on with those ahead of
    it, for shoppers who had joined by the first of these days.  Campaigns that reached none of them are left out.
    ``delivered`` comes from ``conversions.deliveries``.
    """
    members = shoppers.where("join_date IS NOT NULL").groupBy("customer_id").agg(F.min(F.unix_date("join_date")).alias("joined"))
    days = materialise(valid_lines.select("customer_id", F.unix_date("order_day").alias("day")).distinct())
    reached = delivered.select("campaign_id", "customer_id").distinct()
    begun = materialise(delivered.groupBy("campaign_id").agg(F.min(utc_day_number("delivered_at")).alias("day")))
    treated = materialise(reached.join(begun, "campaign_id").join(members, "customer_id")
                          .where(F.col("joined") <= F.col("day") - window).select("campaign_id", "customer_id", "day"))

    # one row per customer and day, so a busy customer stays small
    by_day = Window.partitionBy("customer_id").orderBy("day")
    bought = F.max("bought")
    around = (treated.select("customer_id", "day").distinct().withColumn("asked", F.lit(True))
              .join(days.withColumn("bought", F.lit(True)), ["customer_id", "day"], "full_outer")
              .withColumns({"before": bought.over(by_day.rangeBetween(-window, -1)),
                            "after": bought.over(by_day.rangeBetween(0, window - 1))})
              .where("asked").select("customer_id", "day", "before", "after"))
    groups = treated.join(around, ["customer_id", "day"]).groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("treated"), F.count("before").alias("treated_before"), F.count("after").alias("treated_after"))
    everyone = buyers_by_start(members, days, begun.select("day").distinct(), window)
    compared = groups.join(everyone, "day").withColumns({
        "control": F.col("all_shoppers") - F.col("treated"),
        "control_before": F.col("all_before") - F.col("treated_before"),
        "control_after": F.col("all_after") - F.col("treated_after")})

    def wide(name):
        return F.col(name).cast("decimal(18,0)")

    rise = ((wide("treated_after") - wide("treated_before")) * wide("control")
            - (wide("control_after") - wide("control_before")) * wide("treated"))
    latest = days.agg(F.max("day")).scalar()
    return compared.select(
        "campaign_id", F.date_from_unix_date("day").alias("start_date"), "treated", "treated_before", "treated_after",
        "control", "control_before", "control_after",
        half_up_ratio(rise * 100, wide("treated") * wide("control"), 2).alias("uplift"),
        F.coalesce(latest >= F.col("day") + (window - 1), F.lit(False)).alias("complete"))
