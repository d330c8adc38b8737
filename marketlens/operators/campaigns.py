"""Campaign plans, content-derived keys, message manifests and the pre-send gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import SENDABLE_CHANNELS, STRATEGY_THEMES, Namespaces
from marketlens.functions import blank_to_null, clean_upper, content_key, strip_blanks
from marketlens.operators.goals import metric_of, strategy_of

PLAN_COLUMNS = ("goal_id", "campaign_name", "goal_type", "campaign_type", "recommended_channel", "recommended_offer",
                "message_theme", "audience_size", "success_metric", "execution_reason")
MANIFEST_COLUMNS = ("communication_id", "campaign_id", "customer_id", "channel", "campaign_type", "message", "status",
                    "retry_count", "created_at")


def audience_modes(members: DataFrame) -> DataFrame:
    """Most common non-null channel and offer of each goal's members; ties go to the alphabetically first.

    ``mode`` keeps a small count map per group and combines map-side.
    """
    return members.groupBy("goal_id").agg(
        F.mode("recommended_channel", True).alias("channel"),
        F.mode("recommended_offer", True).alias("offer"))


def theme_of(strategy: Column) -> Column:
    expr = F.lit("Something picked for you")
    for name, theme in reversed(STRATEGY_THEMES):
        expr = F.when(strategy == name, F.lit(theme)).otherwise(expr)
    return expr


def campaign_plans(resolved: DataFrame, caps: DataFrame, modes: DataFrame) -> DataFrame:
    """One plan per goal with a non-empty audience."""
    strategy = strategy_of(F.col("run_type"))
    df = (resolved.join(caps.select("goal_id", "audience_size"), "goal_id")
          .where(F.col("audience_size") > 0)
          .join(modes, "goal_id", "left"))
    theme = theme_of(strategy)
    name = F.format_string("%s %s for %s", F.initcap(F.regexp_replace(F.lower(strategy), "_", " ")),
                           F.col("goal_id"), F.initcap(F.regexp_replace(F.lower(F.col("target_segment")), "_", " ")))
    reason = F.format_string(
        "%s goal%s: %d customers selected, reached by %s with %s.", F.col("run_type"),
        F.when(F.col("needs_review"), F.lit(" (no intent found, run as retention and flagged for review)")).otherwise(F.lit("")),
        F.col("audience_size"), F.col("channel"), F.col("offer"))
    return df.select(
        "goal_id", name.alias("campaign_name"), F.col("run_type").alias("goal_type"), strategy.alias("campaign_type"),
        F.col("channel").alias("recommended_channel"), F.col("offer").alias("recommended_offer"),
        theme.alias("message_theme"), F.col("audience_size").cast("long"),
        metric_of(F.col("run_type")).alias("success_metric"), reason.alias("execution_reason"))


def campaign_id_expr(namespace: str, goal_type: Column, strategy: Column, execution_id: Column) -> Column:
    return content_key("CAMP-", 16, namespace, F.lit("CAMPAIGN"), goal_type, strategy,
                       F.coalesce(execution_id, F.lit("STATIC")))


def communication_id_expr(namespace: str, campaign_id: Column, customer_id: Column) -> Column:
    return content_key("COMM-", 20, namespace, F.lit("COMMUNICATION"), campaign_id, customer_id)


def communication_ids(selection: DataFrame, plans: DataFrame, ns: Namespaces = Namespaces(), *also: str) -> DataFrame:
    """Campaign and communication keys of every selected (goal, customer); the execution id is the goal id.

    The columns of ``selection`` named in ``also`` are kept.
    """
    keyed = plans.select("goal_id", campaign_id_expr(ns.keys, F.col("goal_type"), F.col("campaign_type"),
                                                     F.col("goal_id")).alias("campaign_id"))
    return (selection.select("goal_id", "customer_id", *also).join(keyed, "goal_id")
            .withColumn("communication_id", communication_id_expr(ns.keys, F.col("campaign_id"), F.col("customer_id")))
            .select("goal_id", "customer_id", "campaign_id", "communication_id", *also))


def plan_message() -> Column:
    """The one-line message of a plan."""
    return F.regexp_replace(F.concat(F.col("message_theme"), F.lit(" Offer: "), F.col("recommended_offer")), r"[\r\n]+", " ")


def manifest_rows(selection: DataFrame, plans: DataFrame, created_at: Column | None = None,
                  ns: Namespaces = Namespaces()) -> DataFrame:
    """One message row per selected customer with the plan's channel, type and one-line message."""
    created = created_at if created_at is not None else F.current_timestamp()
    return (communication_ids(selection, plans, ns, "selection_score").join(plans, "goal_id")
            .select("goal_id", "campaign_id", "communication_id", "customer_id",
                    F.col("recommended_channel").alias("channel"), "campaign_type", plan_message().alias("message"),
                    F.lit("CREATED").alias("status"), F.lit(0).alias("retry_count"), created.alias("created_at"),
                    "selection_score"))


def dispatch_gate(manifest: DataFrame, channels=SENDABLE_CHANNELS) -> DataFrame:
    """Each distinct manifest row with its normalised channel and reject reason (null when sendable)."""
    rows = manifest.distinct().withColumn("channel", clean_upper("channel"))
    reason = (F.when(blank_to_null("communication_id").isNull(), F.lit("BLANK_ID"))
              .when(blank_to_null("customer_id").isNull(), F.lit("BLANK_CUSTOMER"))
              .when(~F.coalesce(F.col("channel").isin(*channels), F.lit(False)), F.lit("BAD_CHANNEL")))
    return rows.withColumn("reject_reason", reason).withColumn("sendable", F.col("reject_reason").isNull())


RETRY_COLUMNS = ("communication_id", "campaign_id", "customer_id", "channel", "campaign_type", "message", "status", "retry_count")


def retry_queue(gated: DataFrame, statuses: DataFrame, most_retries: int = 3) -> DataFrame:
    """The sendable messages whose furthest stage is a failure, queued for another attempt.

    ``gated`` comes from ``dispatch_gate`` and ``statuses`` from ``latest_status``.  Rows that share a message id count
    as one: that with the most retries, then the latest.  Messages that were retried ``most_retries`` times are given up.
    """
    rows = gated.where("sendable").select(
        strip_blanks("communication_id").alias("communication_id"),
        F.struct((-F.col("retry_count")).alias("tries"), (-F.unix_micros("created_at")).alias("age"),
                 strip_blanks("campaign_id").alias("campaign_id"), strip_blanks("customer_id").alias("customer_id"),
                 "channel", "campaign_type", "message").alias("row"))
    latest = rows.groupBy("communication_id").agg(F.min("row").alias("row")).where(-F.col("row.tries") < most_retries)
    failed = statuses.where("status = 'FAILED'").select("communication_id")
    return latest.join(failed, "communication_id", "left_semi").select(
        "communication_id", "row.campaign_id", "row.customer_id", "row.channel", "row.campaign_type", "row.message",
        F.lit("RETRY").alias("status"), (1 - F.col("row.tries")).cast("int").alias("retry_count"))
