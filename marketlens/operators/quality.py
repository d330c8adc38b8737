"""Data-quality audits.

Each audit returns ``(check_name, violations, passed)`` rows.  Row checks
share one aggregate of ``count_if`` terms; a predicate that evaluates to
null counts as a violation.  Key checks compare counts with distinct counts,
and reference checks use anti-joins.  Per-group audits (per goal, per
campaign) add the group key in front.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import (
    CAMPAIGN_TYPES, CATALOGUE_CATEGORIES, CONTACT_CHANNELS, DISCOUNT_STEPS, EVENT_STAGES, ORDER_CHANNELS,
    ORDER_WINDOW, PAYMENT_METHODS, PERSONA_AGE_RANGE, PERSONAS, ACQUISITION_SOURCES, QUANTITY_RANGE,
    RISK_LEVELS, CohortPlan,
)
from marketlens.functions import blank_to_null, clean_upper, strip_blanks
from marketlens.operators.features import CHANNEL_SHARE_COLUMNS
from marketlens.operators.orders import distinct_shoppers, net_price_expr



def violated(ok: Column) -> Column:
    """Count rows where ``ok`` is false or null."""
    return F.count_if(~F.coalesce(ok, F.lit(False)))


def any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def checks_from_row(agg: DataFrame, names, keys=()) -> DataFrame:
    """Turn one aggregate row (one column per check) into one row per check."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names]))
    return (agg.select(*keys, stacked.alias("c"))
            .select(*keys, "c.check_name", "c.violations", (F.col("c.violations") == 0).alias("passed")))


def audit_customers(shoppers: DataFrame, id_pattern: str = r"^CUST\d{5,10}$") -> DataFrame:
    """Keys, patterns, completeness, vocabularies and age ranges of the customer master."""
    age_ok = None
    for persona, (lo, hi) in PERSONA_AGE_RANGE.items():
        term = F.when(F.col("persona") == persona, F.col("age").between(lo, hi))
        age_ok = term if age_ok is None else F.coalesce(age_ok, term)
    agg = shoppers.agg(
        (F.count(F.lit(1)) - F.countDistinct("customer_id")).alias("unique_id"),
        (F.count("email") - F.countDistinct("email")).alias("unique_email"),
        (F.count("phone") - F.countDistinct("phone")).alias("unique_phone"),
        violated(F.col("customer_id").rlike(id_pattern)).alias("id_pattern"),
        violated(F.col("phone").rlike(r"^[6789]\d{9}$")).alias("phone_pattern"),
        violated(F.col("customer_since_month").rlike(r"^\d{4}-\d{2}$")).alias("month_pattern"),
        F.count_if(any_null(shoppers.columns)).alias("not_null"),
        violated(F.col("persona").isin(*PERSONAS)).alias("persona_enum"),
        violated(F.col("preferred_channel").isin(*CONTACT_CHANNELS)).alias("channel_enum"),
        violated(F.col("source").isin(*ACQUISITION_SOURCES)).alias("source_enum"),
        violated(age_ok).alias("age_range"),
    )
    return checks_from_row(agg, ["unique_id", "unique_email", "unique_phone", "id_pattern", "phone_pattern",
                                 "month_pattern", "not_null", "persona_enum", "channel_enum", "source_enum",
                                 "age_range"])


def audit_products(products: DataFrame) -> DataFrame:
    """Keys, completeness, prices and categories of the catalogue."""
    agg = products.agg(
        (F.count(F.lit(1)) - F.countDistinct("product_id")).alias("unique_id"),
        F.count_if(any_null(products.columns)).alias("not_null"),
        violated(F.col("price") > 0).alias("positive_price"),
        violated(F.col("category").isin(*CATALOGUE_CATEGORIES)).alias("category_enum"),
        F.count_if(F.col("is_premium").isNull()).alias("premium_flag_null"),
    )
    return checks_from_row(agg, ["unique_id", "not_null", "positive_price", "category_enum", "premium_flag_null"])


def audit_orders(order_lines: DataFrame, shoppers: DataFrame, products: DataFrame, cohort: DataFrame) -> DataFrame:
    """Fifteen checks over every order line, against customers, products and the cohort."""
    lines = order_lines.withColumns({
        "order_id": strip_blanks("order_id"),
        "customer_id": strip_blanks("customer_id"),
        "product_id": strip_blanks("product_id"),
        "order_day": F.try_to_date("order_date", "yyyy-MM-dd"),
    })
    shop = (distinct_shoppers(shoppers, ["join_date", "is_story_customer", "story_customer_id"])
            .select("customer_id", F.col("join_date").alias("_join"), F.col("is_story_customer").alias("_flag"),
                    blank_to_null("story_customer_id").alias("_sid"), F.lit(True).alias("_shopper")))
    prods = products.select(strip_blanks("product_id").alias("product_id"), F.lit(True).alias("_product")).distinct()
    lines = (lines.withColumn("net_price", net_price_expr())
             .join(shop, "customer_id", "left").join(prods, "product_id", "left"))
    lo, hi = QUANTITY_RANGE
    start, end = ORDER_WINDOW
    flag = F.col("is_story_customer")
    sid = blank_to_null("story_customer_id")
    agg = lines.agg(
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("non_empty"),
        (F.count(F.lit(1)) - F.countDistinct("order_id")).alias("unique_id"),
        violated(F.col("_shopper")).alias("customer_fk"),
        violated(F.col("_product")).alias("product_fk"),
        violated(F.col("order_day") >= F.col("_join")).alias("before_join"),
        violated(F.col("quantity").between(lo, hi)).alias("quantity_range"),
        violated(F.col("discount_pct").isin(*DISCOUNT_STEPS)).alias("discount_set"),
        violated((F.col("unit_price") > 0) & (F.col("final_price") > 0)).alias("positive_price"),
        violated(F.abs(F.col("final_price") - F.col("net_price")) <= 0.01).alias("price_formula"),
        violated(strip_blanks("payment_method").isin(*PAYMENT_METHODS)).alias("payment_enum"),
        violated(clean_upper("channel").isin(*ORDER_CHANNELS)).alias("channel_enum"),
        violated(flag == F.col("_flag").cast("int")).alias("flag_matches_shopper"),
        violated(sid.eqNullSafe(F.col("_sid")) & F.col("_shopper")).alias("cohort_id_matches"),
        violated(F.when(flag == 1, sid.isNotNull()).otherwise(flag.isNotNull())).alias("flag_needs_id"),
        violated(F.col("order_day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_window"),
    )
    return checks_from_row(agg, ["non_empty", "unique_id", "customer_fk", "product_fk", "before_join",
                                 "quantity_range", "discount_set", "positive_price", "price_formula", "payment_enum",
                                 "channel_enum", "flag_matches_shopper", "cohort_id_matches", "flag_needs_id",
                                 "date_window"])


def audit_cohort(cohort: DataFrame, shoppers: DataFrame, plan: CohortPlan = CohortPlan()) -> DataFrame:
    """Shape of the showcase cohort and its agreement with the customer flags."""
    spark = cohort.sparkSession
    c = cohort.withColumn("customer_id", strip_blanks("customer_id"))
    type_persona = spark.createDataFrame([(p[1], p[0]) for p in plan.personas], "story_type string, _persona string")
    shop = distinct_shoppers(shoppers, ["persona", "is_story_customer"])
    joined = (c.join(F.broadcast(type_persona), "story_type", "left")
              .join(shop.select("customer_id", "persona", F.lit(True).alias("_known")), "customer_id", "left"))
    sizes = c.groupBy("story_type").agg(F.count(F.lit(1)).alias("n"))
    uneven = sizes.agg(F.count_if(F.col("n") != sizes.agg(F.max("n")).scalar()))
    members = c.select("customer_id").distinct().withColumn("_member", F.lit(True))
    flags = shop.join(members, "customer_id", "full_outer")
    flag_agg = flags.agg(
        (F.count_if(F.coalesce(F.col("is_story_customer"), F.lit(False)) & F.col("_member").isNull())
         + F.count_if(F.col("_member") & ~F.coalesce(F.col("is_story_customer"), F.lit(False)))).alias("flag_agrees"))
    row_agg = joined.agg(
        (F.count(F.lit(1)) - F.countDistinct("story_customer_id")).alias("unique_story_id"),
        (F.count(F.lit(1)) - F.countDistinct("customer_id")).alias("unique_customer"),
        violated(F.col("persona") == F.col("_persona")).alias("persona_fits_type"),
        violated(F.col("engagement_level").isin("High", "Medium", "Low")).alias("engagement_enum"),
        violated(F.length(F.btrim(F.col("story_summary"))) > 0).alias("blank_summary"),
        violated(F.col("_known")).alias("unknown_customer"),
    )
    agg = row_agg.select("*", uneven.scalar().alias("equal_quotas"), flag_agg.scalar().alias("flag_agrees"))
    return checks_from_row(agg, ["unique_story_id", "unique_customer", "equal_quotas", "persona_fits_type",
                                 "engagement_enum", "blank_summary", "unknown_customer", "flag_agrees"])


def audit_features(features: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row per customer, no negative measures, shares in range and summing to one."""
    expected = distinct_shoppers(shoppers, ["customer_id"]).agg(F.count(F.lit(1))).scalar()
    measures = ["recency_days", "frequency", "monetary", "avg_order_value", "total_quantity", "avg_discount_pct",
                "customer_tenure_days", "days_since_last_order", "avg_days_between_orders", "orders_per_month"]
    shares = [*CHANNEL_SHARE_COLUMNS, "discount_usage_rate"]
    total = sum((F.col(c) for c in CHANNEL_SHARE_COLUMNS[1:]), F.col(CHANNEL_SHARE_COLUMNS[0]))
    counted = reduce(lambda a, b: a | b, [F.col(c) > 0 for c in CHANNEL_SHARE_COLUMNS])
    agg = features.agg(
        F.countDistinct("customer_id").alias("_ids"),
        F.count_if(reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in measures])).alias("negative_measure"),
        F.count_if(reduce(lambda a, b: a | b, [~F.coalesce(F.col(c).between(0, 1), F.lit(False)) for c in shares])).alias("share_range"),
        F.count_if((F.col("frequency") > 0) & counted & (F.abs(total - 1) > 0.01)).alias("share_sum"),
    ).withColumn("one_row_per_customer", F.abs(expected - F.col("_ids")))
    return checks_from_row(agg, ["one_row_per_customer", "negative_measure", "share_range", "share_sum"])


def audit_intelligence(intelligence: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Count against the customer master, unique ids, completeness, reasons and vocabularies."""
    expected = distinct_shoppers(shoppers, ["customer_id"]).agg(F.count(F.lit(1))).scalar()
    agg = intelligence.agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count(F.lit(1)) - F.countDistinct("customer_id")).alias("unique_id"),
        F.count_if(any_null(intelligence.columns)).alias("not_null"),
        violated(F.length(F.btrim(F.col("decision_reason"))) > 0).alias("empty_reason"),
        violated(F.col("churn_risk").isin(*RISK_LEVELS)).alias("churn_enum"),
        violated(F.col("clv_tier").isin(*RISK_LEVELS)).alias("clv_enum"),
        violated(F.col("campaign_priority").isin(*RISK_LEVELS)).alias("priority_enum"),
        violated(F.col("recommended_channel").isin(*CONTACT_CHANNELS)).alias("channel_enum"),
        violated(F.col("recommended_campaign_type").isin(*CAMPAIGN_TYPES)).alias("campaign_type_enum"),
    ).withColumn("count", F.abs(F.col("_rows") - expected))
    return checks_from_row(agg, ["count", "unique_id", "not_null", "empty_reason", "churn_enum", "clv_enum",
                                 "priority_enum", "channel_enum", "campaign_type_enum"])


def audit_audience_plan(goals: DataFrame, members: DataFrame, caps: DataFrame, plans: DataFrame,
                        intelligence: DataFrame) -> DataFrame:
    """Per goal: size, cap, duplicate and unknown members, plan completeness, empty plans.

    ``goals`` has goal_id; ``members`` (goal_id, customer_id); ``caps`` (goal_id, cap, audience_size);
    ``plans`` one row per planned goal.
    """
    known = intelligence.select("customer_id").distinct().withColumn("_known", F.lit(True))
    per_goal = (members.join(known, "customer_id", "left").groupBy("goal_id")
                .agg(F.count(F.lit(1)).alias("_members"), F.countDistinct("customer_id").alias("_distinct"),
                     F.count_if(F.col("_known").isNull()).alias("unknown_member")))
    plan_cols = [c for c in plans.columns if c != "goal_id"]
    plan_flags = plans.select("goal_id", any_null(plan_cols).cast("int").alias("plan_missing_field"),
                              (F.col("audience_size") <= 0).cast("int").alias("empty_plan"))
    df = (goals.select("goal_id").join(caps, "goal_id", "left").join(per_goal, "goal_id", "left")
          .join(plan_flags, "goal_id", "left"))
    m = F.coalesce(F.col("_members"), F.lit(0))
    df = df.select(
        "goal_id",
        F.when(m != F.coalesce(F.col("audience_size"), F.lit(0)), 1).otherwise(0).alias("size_matches"),
        F.when(m > F.col("cap"), 1).otherwise(0).alias("over_cap"),
        (m - F.coalesce(F.col("_distinct"), F.lit(0))).alias("duplicate_member"),
        F.coalesce(F.col("unknown_member"), F.lit(0)).alias("unknown_member"),
        F.coalesce(F.col("plan_missing_field"), F.lit(0)).alias("plan_missing_field"),
        F.coalesce(F.col("empty_plan"), F.lit(0)).alias("empty_plan"),
    )
    return checks_from_row(df, ["size_matches", "over_cap", "duplicate_member", "unknown_member",
                                "plan_missing_field", "empty_plan"], keys=["goal_id"])


def audit_manifest(manifest: DataFrame) -> DataFrame:
    """Per campaign: duplicate messages and customers, blank ids, status and retries (all rows count)."""
    agg = manifest.groupBy("campaign_id").agg(
        (F.count(F.lit(1)) - F.countDistinct("communication_id")).alias("duplicate_id"),
        (F.count(F.lit(1)) - F.countDistinct("customer_id")).alias("duplicate_customer"),
        F.count_if(blank_to_null("communication_id").isNull()).alias("blank_id"),
        violated(F.col("status") == "CREATED").alias("not_created"),
        violated(F.col("retry_count") == 0).alias("retried"),
    )
    return checks_from_row(agg, ["duplicate_id", "duplicate_customer", "blank_id", "not_created", "retried"],
                           keys=["campaign_id"])


def audit_receipts(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Ledger completeness, events and keys; manifest messages never dispatched; unknown messages."""
    events = [e for e, _ in EVENT_STAGES]
    fields = ["receipt_id", "communication_id", "campaign_id", "event", "event_timestamp"]
    blank = reduce(lambda a, b: a | b,
                   [F.col(c).isNull() if c == "event_timestamp" else blank_to_null(c).isNull() for c in fields])
    row_agg = ledger.agg(
        F.count_if(blank).alias("blank_field"),
        violated(F.col("event").isin(*events)).alias("invalid_event"),
        (F.count(F.lit(1)) - F.countDistinct("receipt_id")).alias("duplicate_receipt_id"),
    )
    sent = manifest.select(blank_to_null("communication_id").alias("communication_id")).where(
        F.col("communication_id").isNotNull()).distinct()
    dispatched = ledger.where(F.col("event") == "DISPATCHED").select("communication_id").distinct()
    undispatched = sent.join(dispatched, "communication_id", "left_anti").agg(F.count(F.lit(1)))
    unknown = ledger.select("communication_id").distinct().join(sent, "communication_id", "left_anti").agg(
        F.count(F.lit(1)))
    agg = row_agg.select("*", undispatched.scalar().alias("undispatched"), unknown.scalar().alias("unknown_message"))
    return checks_from_row(agg, ["blank_field", "invalid_event", "duplicate_receipt_id", "undispatched",
                                 "unknown_message"])


def order_cohort_mismatches(order_lines: DataFrame, cohort: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The shoppers' order lines whose showcase flag or id disagrees with the cohort, with the right values.

    The cohort alone decides: the flag and id of the customer master play no part.  Of several ids of one member the
    smallest counts.  Exact repeats of a line count once, and lines of unknown customers are left out.
    """
    members = (cohort.select(strip_blanks("customer_id").alias("customer_id"), blank_to_null("story_customer_id").alias("expected_id"))
               .groupBy("customer_id").agg(F.min("expected_id").alias("expected_id")).withColumn("expected_flag", F.lit(1)))
    lines = order_lines.select("order_id", strip_blanks("customer_id").alias("customer_id"), "is_story_customer",
                               blank_to_null("story_customer_id").alias("story_customer_id"))
    # the cohort is small, so lines are compared with it where they are read, and only those that disagree are moved
    checked = lines.join(members, "customer_id", "left").withColumn("expected_flag", F.coalesce("expected_flag", F.lit(0)))
    agrees = F.col("is_story_customer").eqNullSafe(F.col("expected_flag")) & F.col("story_customer_id").eqNullSafe(F.col("expected_id"))
    return checked.where(~agrees).distinct().join(distinct_shoppers(shoppers, ["customer_id"]), "customer_id", "left_semi").select(
        "order_id", "customer_id", "is_story_customer", "story_customer_id", "expected_flag", "expected_id")
