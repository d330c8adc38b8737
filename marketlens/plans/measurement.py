"""Measurement jobs: receipt ledger, delivery status, funnels, recommendations and campaign summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import Namespaces
from marketlens.operators import conversions as cv
from marketlens.operators import funnel as fn
from marketlens.operators import quality
from marketlens.operators import receipts as rc
from marketlens.operators import campaigns as camp
from marketlens.operators.engagement import segment_engagement_trends as weekly_engagement
from marketlens.operators.orders import distinct_shoppers
from marketlens.operators.uplift import campaign_uplift as uplift_of
from marketlens.plans.customers import CustomerModel, shopper_lines
from marketlens.session import materialiser, rebalanced, work_path
from marketlens.sources.ledger import append_receipts, append_rejects, read_ledger
from marketlens.sources.tables import Tables


def ledger_of(spark: SparkSession, base_dir: str, ns: Namespaces = Namespaces()) -> DataFrame:
    """The de-duplicated ledger of every valid callback in the folder."""
    return rc.receipt_ledger(Tables(spark, base_dir).receipt_callbacks, ns)


def receipt_ledger_ingest(spark: SparkSession, base_dir: str, ledger_path: str | None = None,
                          ns: Namespaces = Namespaces()) -> DataFrame:
    """Quarantine invalid callbacks and append new receipts to the ledger; returns the ledger."""
    path = ledger_path or work_path(spark, "receipt-ledger")
    normalised = rc.normalise_callbacks(Tables(spark, base_dir).receipt_callbacks, ns)
    append_rejects(spark, f"{path}-quarantine", rc.quarantined(normalised))
    append_receipts(spark, path, rc.valid_receipts(normalised).distinct())
    return read_ledger(spark, path)


def latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Furthest delivery stage of every message."""
    return rc.latest_status(ledger_of(spark, base_dir))


def event_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts, share and messages per event, with a total row."""
    return rc.event_distribution(ledger_of(spark, base_dir))


def event_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered event path of every message."""
    return rc.event_traces(ledger_of(spark, base_dir))


def campaign_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel rates per campaign and for the whole ledger."""
    return fn.campaign_funnel(ledger_of(spark, base_dir))


def channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel of every ledger message and where it came from."""
    return fn.channel_attribution(ledger_of(spark, base_dir), Tables(spark, base_dir).sent_messages)


def channel_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel rates per channel, best delivery first."""
    ledger = ledger_of(spark, base_dir)
    return fn.channel_funnel(ledger, fn.channel_attribution(ledger, Tables(spark, base_dir).sent_messages))


def _measured(spark: SparkSession, base_dir: str):
    ledger = materialiser(spark, "ledger")(ledger_of(spark, base_dir))
    manifest = Tables(spark, base_dir).sent_messages
    channels = fn.channel_funnel(ledger, fn.channel_attribution(ledger, manifest))
    return ledger, manifest, channels


def funnel_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendations for every campaign funnel row and channel funnel row."""
    ledger, _, channels = _measured(spark, base_dir)
    return fn.funnel_recommendations(fn.campaign_funnel(ledger), channels)


def campaign_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary per campaign of the manifest or the ledger."""
    t = Tables(spark, base_dir)
    return fn.campaign_summary(t.sent_messages, ledger_of(spark, base_dir)).drop(
        "receipt_messages", "recommendation_texts", "first_created_at")


def campaign_history(spark: SparkSession, base_dir: str, campaign_type: str | None = None, created_from=None,
                     created_to=None, search: str | None = None) -> DataFrame:
    """Campaign summaries filtered by type, creation date or text, newest first."""
    t = Tables(spark, base_dir)
    summary = fn.campaign_summary(t.sent_messages, ledger_of(spark, base_dir))
    return fn.campaign_history(summary, campaign_type, created_from, created_to, search)


def campaign_measurement(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Measure every campaign: write the channel funnel with recommendations and the campaign summary.

    Messages and receipts are those of the ledger, so a campaign that has no receipts yet has 0 of both.
    """
    ledger, manifest, channels = _measured(spark, base_dir)
    out = out_dir or work_path(spark, "campaign-measurement")
    advised = channels.withColumn("recommendations", F.transform(fn.recommendation_items(), lambda x: x["text"]))
    advised.write.mode("overwrite").parquet(f"{out}/channel_funnel")
    summary = fn.campaign_summary(manifest, ledger)
    summary.write.mode("overwrite").parquet(f"{out}/campaign_summary")
    stored = spark.read.schema(summary.schema).parquet(f"{out}/campaign_summary")
    return stored.select("campaign_id", F.col("receipt_messages").alias("total_communications"),
                         F.col("receipts").alias("total_receipts"), *fn.RATE_COLUMNS,
                         F.col("recommendation_texts").alias("recommendations"))


def campaign_conversions(spark: SparkSession, base_dir: str, window_days: int = 14) -> DataFrame:
    """Buyers, revenue and conversion rate of every campaign with a delivered message."""
    t = Tables(spark, base_dir)
    delivered = materialiser(spark, "deliveries")(cv.deliveries(ledger_of(spark, base_dir), t.sent_messages))
    return materialiser(spark, "conversions")(cv.campaign_conversions(delivered, shopper_lines(t, ["final_price"]), window_days))


def campaign_uplift(spark: SparkSession, base_dir: str, window_days: int = 14) -> DataFrame:
    """How much more the buying of each campaign's recipients rose than that of the shoppers it did not reach."""
    t = Tables(spark, base_dir)
    delivered = materialiser(spark, "deliveries")(cv.deliveries(ledger_of(spark, base_dir), t.sent_messages))
    return uplift_of(delivered, shopper_lines(t, []), distinct_shoppers(t.shoppers, ["join_date"]),
                     materialiser(spark, "uplift"), window_days)


def segment_engagement_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery and engagement of each customer segment per week, with the change since the week before."""
    return weekly_engagement(cv.manifest_messages(Tables(spark, base_dir).sent_messages), ledger_of(spark, base_dir),
                             CustomerModel(spark, base_dir).columns("segment"))


def message_retries(spark: SparkSession, base_dir: str, most_retries: int = 3, out_dir: str | None = None) -> DataFrame:
    """Queue the messages that failed for another attempt, in one manifest per campaign."""
    queued = camp.retry_queue(camp.dispatch_gate(Tables(spark, base_dir).sent_messages), latest_status(spark, base_dir), most_retries)
    path = f"{out_dir or work_path(spark, 'retries')}/manifest"
    # a folder name can't tell a blank campaign from none, so the id is stored in the rows as well
    rebalanced(queued.withColumn("campaign", F.col("campaign_id")), ["campaign"]).write.mode("overwrite").partitionBy("campaign").parquet(path)
    return spark.read.schema(queued.schema).parquet(path).select(*camp.RETRY_COLUMNS)


def audit_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of the ledger and of manifest messages never dispatched."""
    return quality.audit_receipts(ledger_of(spark, base_dir), Tables(spark, base_dir).sent_messages)


def audit_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-campaign checks of the sent-message manifest."""
    return quality.audit_manifest(Tables(spark, base_dir).sent_messages)
