"""Customer-intelligence jobs: features, scores, health, stories and personal campaigns.

Every job reads the raw tables of one data folder and returns a DataFrame.
The jobs that publish a table write it as Parquet under the session's shared
checkpoint folder and return the table read back, which also cuts lineage
for whoever reads it next.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import FEATURE_CATEGORIES
from marketlens.operators import churn, migration, quality, repeat_buying
from marketlens.operators.derived import derive, needed
from marketlens.operators.duplicates import duplicate_customers as same_person
from marketlens.operators.features import (
    CHANNEL_SHARE_COLUMNS, FEATURE_COLUMNS, buyer_stats_with_recency, customer_feature_frame, line_columns,
)
from marketlens.operators.health import HEALTH_INPUTS, health_columns, health_distribution as band_counts, health_table
from marketlens.operators.orders import distinct_shoppers, line_problem, net_price, typed_order_lines, valid_order_lines
from marketlens.operators.personalise import PERSONALISED_COLUMNS, personalised_campaigns, story_columns
from marketlens.operators.scoring import (
    INTELLIGENCE_COLUMNS, decision_columns, rule_reasons as explode_reasons, score_customers, with_decision_reason,
)
from marketlens.operators.stories import STORY_COLUMNS
from marketlens.session import materialiser, work_path
from marketlens.sources.tables import Tables

class CustomerModel:
    """The lazily built per-customer frames shared by the customer jobs."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: date | None = None,
                 tables: Tables | None = None):
        self.spark = spark
        self.tables = tables or Tables(spark, base_dir)
        self.as_of = as_of
        self._frame = None

    def _features(self, wanted: set[str] | None) -> DataFrame:
        t = self.tables
        return customer_feature_frame(t.shoppers, valid_order_lines(t.order_lines, line_columns(wanted)), t.showcase_cohort,
                                      t.products, self.as_of, materialiser(self.spark, "customer-aggregates"), wanted)

    def frame(self) -> DataFrame:
        """Every feature, computed and stored once."""
        if self._frame is None:
            self._frame = self._features(None)
        return self._frame

    def scored(self) -> DataFrame:
        return with_decision_reason(score_customers(self.frame()))

    def columns(self, *wanted: str) -> DataFrame:
        """customer_id and the ``wanted`` features, decisions, health columns or story of every shopper.

        Only what these columns are computed from is read from the tables, aggregated and stored.
        """
        graph = {**decision_columns(), **health_columns(), **story_columns()}
        return derive(self._features(needed(graph, wanted)), graph, wanted).select("customer_id", *wanted)


def shopper_lines(t: Tables, columns=(), lines: DataFrame | None = None) -> DataFrame:
    """Valid order lines of known shoppers, or those rows of ``lines`` that are theirs.

    Lines and shoppers are merged by customer.  Packed ids look small enough to be sent to every task, but each task would
    then hold all of them, and more as the table grows.  Each shopper is there once, so a plain join repeats no line; Spark
    would move a semi join before the search for repeats, and deal out all lines once more.
    """
    if lines is None:
        lines = valid_order_lines(t.order_lines, ("order_id", "customer_id", "order_date", "quantity", *columns))
    return lines.join(distinct_shoppers(t.shoppers, ["customer_id"]).hint("merge"), "customer_id")


def _publish(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = work_path(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _raise_on_failed_checks(checks: DataFrame, what: str) -> None:
    failed = checks.where(~F.col("passed")).select("check_name", "violations").limit(20).collect()
    if failed:
        detail = ", ".join(f"{r.check_name}={r.violations}" for r in failed)
        raise ValueError(f"{what} failed validation: {detail}")


# ---------------------------------------------------------------- per-line and per-buyer measures

def order_net_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net price of every distinct order line and whether its stored final price disagrees."""
    return net_price(Tables(spark, base_dir).order_lines)


def _buyer_stats(spark: SparkSession, base_dir: str, columns, with_products: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    lines = valid_order_lines(t.order_lines, columns)
    return buyer_stats_with_recency(lines, t.products if with_products else None,
                                    materialise=materialiser(spark, "buyer-aggregates"))


def rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, order-line count and spend per buyer (any customer id with a valid line)."""
    s = _buyer_stats(spark, base_dir, ("order_id", "customer_id", "order_date", "quantity", "final_price"))
    return s.select("customer_id", F.col("recency_days").cast("int"), "frequency", "monetary")


def order_value_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, largest and smallest line value and total quantity per buyer."""
    s = _buyer_stats(spark, base_dir, ("order_id", "customer_id", "order_date", "quantity", "final_price"))
    return s.select("customer_id", "avg_order_value", "max_order_value", "min_order_value", "total_quantity")


def discount_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean discount and share of discounted lines per buyer."""
    s = _buyer_stats(spark, base_dir, ("order_id", "customer_id", "order_date", "quantity", "discount_pct"))
    return s.select("customer_id", "avg_discount_pct", "discount_usage_rate")


def channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each buyer's WEBSITE, APP and WHATSAPP lines."""
    s = _buyer_stats(spark, base_dir, ("order_id", "customer_id", "order_date", "quantity", "channel"))
    return s.select("customer_id", *CHANNEL_SHARE_COLUMNS)


def preferred_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's most used payment method (alphabetical on ties, UNKNOWN when none)."""
    s = _buyer_stats(spark, base_dir, ("order_id", "customer_id", "order_date", "quantity", "payment_method"))
    return s.select("customer_id", "preferred_payment_method")


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per buyer in each of the five feature categories."""
    s = _buyer_stats(spark, base_dir, ("order_id", "customer_id", "order_date", "quantity", "product_id"), True)
    return s.select("customer_id", *[c for _, c in FEATURE_CATEGORIES])


def favorite_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's category with the most lines."""
    s = _buyer_stats(spark, base_dir, ("order_id", "customer_id", "order_date", "quantity", "product_id"), True)
    return s.select("customer_id", "favorite_category")


def lifecycle_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenure, days since the last order and mean gap between lines per shopper."""
    return CustomerModel(spark, base_dir).columns("customer_tenure_days", "days_since_last_order", "avg_days_between_orders")


def purchase_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per 30 days of tenure per shopper."""
    return CustomerModel(spark, base_dir).columns("orders_per_month")


# ---------------------------------------------------------------- published tables

def duplicate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records that belong to one person, so that each person is contacted once."""
    return same_person(Tables(spark, base_dir).shoppers, materialiser(spark, "people"))


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's new buyers who buy again in every later month, with their revenue."""
    return repeat_buying.retention_cohorts(shopper_lines(Tables(spark, base_dir), ["final_price"]),
                                           materialiser(spark, "retention"))


def replenishment_due(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected day of the next purchase of each product by each of its buyers, and whether it has come."""
    t = Tables(spark, base_dir)
    return repeat_buying.replenishment_due(shopper_lines(t, ["product_id"]), t.products, materialiser(spark, "last-orders"))


def churn_prediction(spark: SparkSession, base_dir: str, as_of: date | None = None, out_dir: str | None = None,
                     horizon: int = 90) -> DataFrame:
    """Chance that each buyer buys nothing in the ``horizon`` days after ``as_of``, and whether that came true.

    By default these are the last days on record, so estimates can be held against outcomes.  Estimates for the days still
    to come, as of the latest order, are published along the way; their ``churned`` is null.
    """
    daily = materialiser(spark, "daily-lines")(shopper_lines(Tables(spark, base_dir), []).groupBy("customer_id", "order_day")
                                               .agg(F.count(F.lit(1)).alias("lines")))
    latest = daily.agg(F.max("order_day")).first()[0] or date(1970, 1, 1)
    store = materialiser(spark, "buyers")
    upcoming = churn.churn_scores(daily, latest, store, horizon).withColumn("churned", F.lit(None).cast("boolean"))
    upcoming.withColumn("as_of", F.lit(latest)).write.mode("overwrite").parquet(f"{out_dir or work_path(spark, 'churn')}/scores")
    return churn.churn_scores(daily, as_of or latest - timedelta(days=horizon), store, horizon)


def health_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who moved from one health band to another, or stayed, month by month."""
    t = Tables(spark, base_dir)
    return migration.health_migration(migration.health_by_month(
        distinct_shoppers(t.shoppers, ["join_date"]), shopper_lines(t, ["final_price"]), materialiser(spark, "monthly-orders")))


def customer_features_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the raw tables, quarantine unusable order lines and publish one feature row per shopper."""
    model = CustomerModel(spark, base_dir)
    t = model.tables
    out = work_path(spark, "customer-features")
    # lines left out, with the reason: bad date or quantity, or a customer missing from the master
    lines = line_problem(typed_order_lines(t.order_lines))
    shopper_ids = distinct_shoppers(t.shoppers, ["customer_id"]).withColumn("is_shopper", F.lit(True))
    line_customers = lines.where(F.col("problem").isNull()).select("customer_id").distinct()
    unknown = line_customers.join(shopper_ids, "customer_id", "left_anti").withColumn("unknown_customer", F.lit(True))
    quarantine = (lines.join(unknown, "customer_id", "left")
                  .withColumn("reason", F.coalesce("problem", F.when(F.col("unknown_customer"), F.lit("UNKNOWN_CUSTOMER"))))
                  .where(F.col("reason").isNotNull())
                  .drop("problem", "unknown_customer"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    table = model.frame().select(*FEATURE_COLUMNS)
    table.write.mode("overwrite").parquet(f"{out}/features")
    features = spark.read.schema(table.schema).parquet(f"{out}/features")
    _raise_on_failed_checks(quality.audit_features(features, t.shoppers), "customer features")
    return features


def customer_intelligence_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every customer and publish the validated intelligence table."""
    model = CustomerModel(spark, base_dir)
    intel = _publish(spark, model.columns(*INTELLIGENCE_COLUMNS[1:]), "customer-intelligence")
    _raise_on_failed_checks(quality.audit_intelligence(intel, model.tables.shoppers), "customer intelligence")
    return intel


def customer_health_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish health score, band and lifecycle stage with reasons for every customer."""
    return _publish(spark, health_table(CustomerModel(spark, base_dir).columns(*HEALTH_INPUTS)), "customer-health")


def purchase_story_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the life-stage story of every buyer of a catalogue product."""
    framed = CustomerModel(spark, base_dir).columns("_story").where(F.col("_story").isNotNull())
    stories = framed.select(
        "customer_id", F.col("_story.segment").alias("story_segment"), F.col("_story.stage").alias("story_stage"),
        F.col("_story.campaign").alias("recommended_campaign"), F.col("_story.reason").alias("story_reason"))
    return _publish(spark, stories.select(*STORY_COLUMNS), "purchase-stories")


def personalised_campaign_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a campaign, offer, channel and message for every customer."""
    df = personalised_campaigns(CustomerModel(spark, base_dir).columns(
        "_story", "health_status", "lifecycle_stage", "recommended_channel"))
    return _publish(spark, df.select(*PERSONALISED_COLUMNS), "personalised-campaigns")


# ---------------------------------------------------------------- single decisions

def customer_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment of each customer."""
    return CustomerModel(spark, base_dir).columns("segment")


def churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn risk of each customer."""
    return CustomerModel(spark, base_dir).columns("churn_risk")


def clv_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime-value points and tier of each customer."""
    return CustomerModel(spark, base_dir).columns("clv_points", "clv_tier")


def recommended_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer of each customer."""
    return CustomerModel(spark, base_dir).columns("recommended_offer")


def recommended_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact channel of each customer."""
    return CustomerModel(spark, base_dir).columns("recommended_channel")


def campaign_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign priority of each customer."""
    return CustomerModel(spark, base_dir).columns("campaign_priority")


def campaign_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign type of each customer."""
    return CustomerModel(spark, base_dir).columns("recommended_campaign_type")


def rule_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch code and reason of each customer's churn, value, channel and campaign decision."""
    return explode_reasons(CustomerModel(spark, base_dir).columns("churn_why", "clv_why", "channel_why", "campaign_why"))


def decision_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """The explanatory paragraph of each customer and how many sentences it has."""
    return CustomerModel(spark, base_dir).columns("decision_reason", "sentences")


def health_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health score of each customer."""
    return CustomerModel(spark, base_dir).columns("health_score")


def health_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health score and band of each customer."""
    return CustomerModel(spark, base_dir).columns("health_score", "health_status")


def lifecycle_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifecycle stage of each customer."""
    return CustomerModel(spark, base_dir).columns("lifecycle_stage")


def health_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per health band, empty bands included."""
    return band_counts(CustomerModel(spark, base_dir).columns("health_status"))
