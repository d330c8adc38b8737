"""Which buyers will stop buying: a logistic regression that learns from how earlier periods turned out."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Signal(NamedTuple):
    """A number that the model weighs, and what a reason says about it."""
    value: Callable[[], Column]
    text: Callable[[], Column]


def _monthly_pace() -> Column:
    # two more months keep one purchase of last week from looking like a weekly habit
    return F.col("lines") * 30 / (F.col("days_known") + 60)


SIGNALS = {
    "pace": Signal(lambda: F.log(_monthly_pace()), lambda: F.format_string("Buys about %.1f times a month", _monthly_pace())),
    "lines": Signal(lambda: F.log("lines"), lambda: F.format_string("Bought %d times so far", F.col("lines"))),
    "silence": Signal(lambda: F.log1p("days_silent"), lambda: F.format_string("Last bought %d days ago", F.col("days_silent"))),
    "recent": Signal(lambda: F.log1p("recent_lines"), lambda: F.format_string("Bought %d times lately", F.col("recent_lines"))),
}


def buyers_at(daily_lines: DataFrame, days: list[date], horizon: int = 90) -> DataFrame:
    """What was known on each of ``days`` of every buyer so far, and whether they then bought nothing for ``horizon`` days.

    ``daily_lines`` holds (customer_id, order_day, lines).  Only ``churned`` looks past the day.
    """
    day, bought = F.col("as_of"), F.col("order_day")
    past = bought <= day
    seen = (daily_lines.withColumn("as_of", F.explode(F.array(*(F.lit(d) for d in days))))
            .where(bought <= F.date_add(day, horizon))
            .groupBy("customer_id", "as_of").agg(
                F.sum(F.when(past, F.col("lines"))).alias("lines"),
                F.coalesce(F.sum(F.when(past & (bought > F.date_sub(day, horizon)), F.col("lines"))), F.lit(0)).alias("recent_lines"),
                F.min("order_day").alias("first_day"), F.max(F.when(past, bought)).alias("last_day"),
                (F.count_if(~past) == 0).alias("churned"))
            .where("lines IS NOT NULL"))
    return seen.select("customer_id", "as_of", "lines", "recent_lines", "churned",
                       F.date_diff("as_of", "first_day").alias("days_known"), F.date_diff("as_of", "last_day").alias("days_silent"))


def churn_scores(daily_lines: DataFrame, as_of: date, materialise: Callable[[DataFrame], DataFrame], horizon: int = 90,
                 periods: int = 4) -> DataFrame:
    """(customer_id, churn_probability, churned, reason) of everyone who had bought by ``as_of``.

    The model learns from the ``periods`` spans of ``horizon`` days that end with ``as_of``, so nothing later has a part in
    an estimate.  Where they show one outcome only, everyone gets that outcome's share; where they show none, one half.
    The reason names the signal that moved the estimate furthest from that of an average buyer.
    """
    days = [as_of - timedelta(days=horizon * n) for n in range(periods + 1)]
    buyers = materialise(buyers_at(daily_lines, days, horizon).withColumns({f"x_{n}": s.value() for n, s in SIGNALS.items()}))
    inputs = [f"x_{n}" for n in SIGNALS]
    now, before = buyers.where(F.col("as_of") == F.lit(as_of)), buyers.where(F.col("as_of") < F.lit(as_of))
    known = before.agg(F.avg(F.col("churned").cast("double")).alias("share"), *(F.avg(x).alias(x) for x in inputs)).first()
    if known.share is None or known.share in (0.0, 1.0):
        return now.select("customer_id", F.lit(0.5 if known.share is None else known.share).alias("churn_probability"), "churned",
                          F.lit("Earlier periods don't tell buyers apart, so all have the same estimate.").alias("reason"))

    examples = VectorAssembler(inputCols=inputs, outputCol="features").transform(
        before.select(*inputs, F.col("churned").cast("double").alias("label")))
    model = LogisticRegression(regParam=1e-4, maxIter=200, tol=1e-9).fit(examples)
    # how far each signal moves the log-odds away from those of an average buyer
    moves = {n: F.lit(float(w)) * (F.col(f"x_{n}") - F.lit(known[f"x_{n}"])) for n, w in zip(SIGNALS, model.coefficients)}
    average = model.intercept + math.fsum(float(w) * known[x] for w, x in zip(model.coefficients, inputs))
    odds = sum(moves.values(), F.lit(average))
    told = F.array_max(F.array(*(F.struct(F.abs(move).alias("size"), F.concat(
        SIGNALS[n].text(), F.when(move > 0, F.lit(", which raises the risk.")).otherwise(F.lit(", which lowers the risk."))).alias("text"))
        for n, move in moves.items())))
    return now.select("customer_id", (1 / (1 + F.exp(-odds))).alias("churn_probability"), "churned", told["text"].alias("reason"))
