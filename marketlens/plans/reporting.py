"""Report, audit and showcase-cohort jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.config import CohortPlan
from marketlens.operators import cohorts, quality, reports
from marketlens.operators.orders import valid_order_lines
from marketlens.plans.customers import CustomerModel
from marketlens.operators.features import FEATURE_COLUMNS
from marketlens.operators.scoring import INTELLIGENCE_COLUMNS
from marketlens.session import materialiser
from marketlens.sources.tables import Tables

LABEL_COLUMNS = ("segment", "churn_risk", "clv_tier", "recommended_offer", "recommended_channel", "campaign_priority")


def sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue, mean value and discount overall and by persona, cohort flag and channel."""
    t = Tables(spark, base_dir)
    lines = valid_order_lines(t.order_lines, ("order_id", "customer_id", "order_date", "quantity", "final_price",
                                              "discount_pct", "channel", "is_story_customer"))
    return reports.sales_summary(lines, t.shoppers)


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer counts and shares by persona, gender, channel, source, join month and top cities."""
    return reports.customer_profile(Tables(spark, base_dir).shoppers)


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort counts and mean behaviour over buyers."""
    return reports.feature_summary(CustomerModel(spark, base_dir).columns(*reports.SUMMARISED))


def top_favorite_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most common favourite categories."""
    return reports.top_favorite_categories(CustomerModel(spark, base_dir).columns("favorite_category"))


def intelligence_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each value of six intelligence labels."""
    return reports.label_distribution(CustomerModel(spark, base_dir).columns(*LABEL_COLUMNS), LABEL_COLUMNS)


def audit_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality checks of the customer master."""
    return quality.audit_customers(Tables(spark, base_dir).shoppers)


def audit_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality checks of the product catalogue."""
    return quality.audit_products(Tables(spark, base_dir).products)


def audit_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen data-quality checks of the order lines."""
    t = Tables(spark, base_dir)
    return quality.audit_orders(t.order_lines, t.shoppers, t.products, t.showcase_cohort)


def order_cohort_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose showcase flag or cohort id is wrong, with what they should be."""
    t = Tables(spark, base_dir)
    return materialiser(spark, "order-mismatches")(quality.order_cohort_mismatches(t.order_lines, t.showcase_cohort, t.shoppers))


def audit_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of the showcase cohort against the customer flags."""
    t = Tables(spark, base_dir)
    return quality.audit_cohort(t.showcase_cohort, t.shoppers)


def audit_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of the feature table."""
    model = CustomerModel(spark, base_dir)
    return quality.audit_features(model.frame().select(*FEATURE_COLUMNS), model.tables.shoppers)


def audit_intelligence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of the intelligence table."""
    model = CustomerModel(spark, base_dir)
    return quality.audit_intelligence(model.columns(*INTELLIGENCE_COLUMNS[1:]), model.tables.shoppers)


def cohort_sample(spark: SparkSession, base_dir: str, plan: CohortPlan = CohortPlan()) -> DataFrame:
    """A reproducible sample of showcase members per persona."""
    return cohorts.cohort_sample(Tables(spark, base_dir).shoppers, plan)


def cohort_attributes(spark: SparkSession, base_dir: str, plan: CohortPlan = CohortPlan()) -> DataFrame:
    """Story attributes and ids of a freshly sampled showcase cohort."""
    return cohorts.cohort_attributes(cohorts.cohort_sample(Tables(spark, base_dir).shoppers, plan), plan)


def cohort_narratives(spark: SparkSession, base_dir: str, plan: CohortPlan = CohortPlan()) -> DataFrame:
    """Story summaries for a freshly sampled showcase cohort."""
    shoppers = Tables(spark, base_dir).shoppers
    sample = cohorts.cohort_sample(shoppers, plan)
    return cohorts.cohort_narratives(cohorts.cohort_attributes(sample, plan), sample, shoppers)


def cohort_flag_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer master with showcase flags and ids taken from the cohort table."""
    t = Tables(spark, base_dir)
    return cohorts.cohort_flag_merge(t.shoppers, t.showcase_cohort).select(
        "customer_id", "is_story_customer", "story_customer_id")
