"""Goal tagging: plain-language marketing goals to intent, metric and target segment.

A whole table of goals is tagged in one projection.  The phrase dictionary
is compiled to one ordered ``coalesce`` of ``contains`` tests, so the first
phrase in dictionary order wins wherever it sits in the text, and the whole
text is searched however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import (
    ALL_CUSTOMERS, AUDIENCE_RULES, DEFAULT_GOAL, FALLBACK_RUN_TYPE, GOAL_INTENTS, GOAL_SEGMENTS, MANUAL_REVIEW,
)
from marketlens.functions import blank_to_null, clean_upper, normalise_phrase_text


def _intent_match(text: Column) -> Column:
    branches = []
    for intent, metric, phrases in GOAL_INTENTS:
        for phrase in phrases:
            branches.append(F.when(text.contains(phrase), F.struct(
                F.lit(intent).alias("intent"), F.lit(metric).alias("metric"), F.lit(phrase).alias("phrase"))))
    return F.coalesce(*branches)


def _segment_match(text: Column) -> Column:
    return F.coalesce(*[F.when(text.contains(p), F.lit(seg)) for p, seg in GOAL_SEGMENTS])


def metric_of(intent: Column) -> Column:
    """Success metric of an intent (null for unknown intents)."""
    expr = F.lit(None).cast("string")
    for name, metric, _ in reversed(GOAL_INTENTS):
        expr = F.when(intent == name, F.lit(metric)).otherwise(expr)
    return expr


def tag_goal_text(df: DataFrame, text_col: str) -> DataFrame:
    """Add goal_type, objective, success_metric, target_segment and matched_phrase for a text column."""
    text = normalise_phrase_text(text_col)
    df = df.withColumns({"_m": _intent_match(text), "_seg": _segment_match(text)})
    matched = F.col("_m").isNotNull()
    goal_type = F.coalesce(F.col("_m.intent"), F.lit(MANUAL_REVIEW))
    return (df.withColumns({
        "goal_type": goal_type,
        "objective": F.lower(goal_type),
        "success_metric": F.col("_m.metric"),
        "target_segment": F.when(matched, F.coalesce(F.col("_seg"), F.lit(ALL_CUSTOMERS))).otherwise(F.lit(ALL_CUSTOMERS)),
        "matched_phrase": F.col("_m.phrase"),
    }).drop("_m", "_seg"))


def goal_intents(goals: DataFrame) -> DataFrame:
    """Tags of every goal text as written."""
    return tag_goal_text(goals.select("goal_id", "goal"), "goal").select(
        "goal_id", "goal_type", "objective", "success_metric", "target_segment", "matched_phrase")


def goal_objectives(goals: DataFrame, default_goal: str = DEFAULT_GOAL) -> DataFrame:
    """(goal_id, goal, objective): the goal as given and what it aims at; a blank one aims at the default goal."""
    text = F.coalesce(blank_to_null("goal"), F.lit(default_goal))
    return tag_goal_text(goals.withColumn("_text", text), "_text").select("goal_id", "goal", "objective")


def strategy_of(run_type: Column) -> Column:
    expr = F.lit(None).cast("string")
    for rt, strategy, _ in reversed(AUDIENCE_RULES):
        expr = F.when(run_type == rt, F.lit(strategy)).otherwise(expr)
    return expr


def default_cap_of(run_type: Column) -> Column:
    expr = F.lit(None).cast("long")
    for rt, _, cap in reversed(AUDIENCE_RULES):
        expr = F.when(run_type == rt, F.lit(cap).cast("long")).otherwise(expr)
    return expr


def goal_resolution(goals: DataFrame, default_goal: str = DEFAULT_GOAL) -> DataFrame:
    """The intent, segment, strategy and requested size each goal request runs with.

    A blank goal takes the default goal; an untagged goal runs as RETENTION and
    is flagged for review; a size counts only under the CUSTOM strategy.
    """
    text = F.coalesce(blank_to_null("goal"), F.lit(default_goal))
    tagged = tag_goal_text(goals.withColumn("_text", text), "_text")
    strategy = clean_upper("audience_strategy")
    strategy = F.when(strategy == "CUSTOM", F.lit("CUSTOM")).otherwise(F.lit("AUTO"))
    review = F.col("goal_type") == MANUAL_REVIEW
    return tagged.select(
        "goal_id",
        F.when(review, F.lit(FALLBACK_RUN_TYPE)).otherwise(F.col("goal_type")).alias("run_type"),
        "target_segment",
        strategy.alias("strategy"),
        F.when((strategy == "CUSTOM") & (F.col("audience_size") >= 1), F.col("audience_size")).cast("int").alias("requested_size"),
        review.alias("needs_review"),
    )
