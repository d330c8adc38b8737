"""Rule-based customer intelligence: segment, churn, value, offer, channel, priority, campaign type.

Each decision is an ordered list of branches ``(condition, label, code, reason)``
compiled to one ``when`` chain that yields ``struct(label, code, reason)``, so
a label and its explanation cannot drift apart.  The first branch that holds
wins.  Everything stays a column expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import (
    CONTACT_CHANNELS, DORMANT_SEGMENT, GENERAL_SEGMENT, PAYMENT_CHANNEL, PERSONA_CHANNEL,
    SEGMENT_TABLE, ScoringRules,
)
from marketlens.functions import strip_blanks
from marketlens.operators.derived import Derived, derive

INTELLIGENCE_COLUMNS = (
    "customer_id", "segment", "churn_risk", "clv_tier", "recommended_offer", "recommended_channel",
    "campaign_priority", "recommended_campaign_type", "decision_reason",
)


def first_match(branches, default) -> Column:
    """Compile ordered ``(condition, label, code, reason)`` branches and a default to a struct column."""
    def make(label, code, reason):
        lab = label if isinstance(label, Column) else F.lit(label)
        rea = reason if isinstance(reason, Column) else F.lit(reason)
        return F.struct(lab.alias("label"), F.lit(code).alias("code"), rea.alias("reason"))

    expr = make(*default)
    for cond, label, code, reason in reversed(branches):
        expr = F.when(F.coalesce(cond, F.lit(False)), make(label, code, reason)).otherwise(expr)
    return expr


def segment_expr(rules: ScoringRules = ScoringRules()) -> Column:
    """Segment from recency, persona and order count."""
    f, persona = F.col("frequency"), F.col("persona")
    expr = F.lit(GENERAL_SEGMENT)
    for name, low, mid, high in reversed(SEGMENT_TABLE):
        by_count = F.when(f <= 2, F.lit(low)).when(f < rules.repeat_buyer_orders, F.lit(mid)).otherwise(F.lit(high))
        expr = F.when(persona == name, by_count).otherwise(expr)
    return F.when(F.col("recency_days") >= rules.dormant_recency, F.lit(DORMANT_SEGMENT)).otherwise(expr)


def churn_decision(r: ScoringRules = ScoringRules()) -> Column:
    rec, opm, ten, f = F.col("recency_days"), F.col("orders_per_month"), F.col("customer_tenure_days"), F.col("frequency")
    return first_match([
        (rec >= r.churn_high_recency, "HIGH", "CHURN_HIGH_INACTIVE",
         F.format_string("No order for %d days, which is past the %d-day limit.", rec, F.lit(r.churn_high_recency))),
        ((opm < r.churn_high_opm) & (ten > r.churn_high_tenure), "HIGH", "CHURN_HIGH_SLOW_PACE",
         F.format_string("Orders only %.3f times a month after %d days as a customer.", opm, ten)),
        ((f == 1) & (rec > r.churn_single_order_recency), "HIGH", "CHURN_HIGH_SINGLE_ORDER",
         F.format_string("A single order, %d days ago, and nothing since.", rec)),
        (rec >= r.churn_medium_recency, "MEDIUM", "CHURN_MEDIUM_INACTIVE",
         F.format_string("No order for %d days.", rec)),
        ((opm < r.churn_medium_opm) & (ten > r.churn_medium_tenure), "MEDIUM", "CHURN_MEDIUM_SLOW_PACE",
         F.format_string("Buying pace of %.3f orders a month is below the healthy level.", opm)),
    ], ("LOW", "CHURN_LOW", F.format_string("Ordered %d days ago and buys regularly.", rec)))


def clv_points_expr(r: ScoringRules = ScoringRules()) -> Column:
    def points(col, full_half):
        full, half = full_half
        return F.when(F.col(col) >= full, 1.0).when(F.col(col) >= half, 0.5).otherwise(0.0)

    return (points("monetary", r.clv_monetary) + points("frequency", r.clv_frequency)
            + points("avg_order_value", r.clv_order_value) + points("orders_per_month", r.clv_velocity)
            + F.when(F.col("customer_tenure_days") >= r.clv_tenure_half, 0.5).otherwise(0.0))


def clv_decision(r: ScoringRules = ScoringRules()) -> Column:
    pts = F.col("clv_points")
    return first_match([
        (pts >= r.clv_high, "HIGH", "VALUE_HIGH",
         F.format_string("Scores %.1f value points from spend, order count, order size, pace and tenure.", pts)),
        (pts >= r.clv_medium, "MEDIUM", "VALUE_MEDIUM",
         F.format_string("Scores a moderate %.1f value points.", pts)),
    ], ("LOW", "VALUE_LOW", F.format_string("Scores only %.1f value points so far.", pts)))


def offer_expr() -> Column:
    churn, tier, fav = F.col("churn_risk"), F.col("clv_tier"), F.col("favorite_category")
    low_churn = (F.when(tier == "HIGH", F.lit("Loyalty Reward"))
                 .when(fav.isin("Wellness", "Baby Care"), F.lit("Bundle Discount"))
                 .when(fav == "Family Essentials", F.lit("Cross-sell Recommendation"))
                 .when(tier == "MEDIUM", F.lit("Cross-sell Recommendation"))
                 .otherwise(F.lit("New Arrival Promotion")))
    return (F.when(F.col("segment").contains("Dormant"), F.lit("Win-back Discount"))
            .when(churn == "HIGH", F.lit("Win-back Discount"))
            .when(churn == "MEDIUM", F.when(tier == "HIGH", F.lit("Loyalty Reward")).otherwise(F.lit("Bundle Discount")))
            .otherwise(low_churn))


def _lookup(col: Column, pairs) -> Column:
    expr = F.lit(None).cast("string")
    for key, value in reversed(pairs):
        expr = F.when(col == key, F.lit(value)).otherwise(expr)
    return expr


def channel_decision() -> Column:
    engaged = F.lower(strip_blanks("engagement_level")) == "high"
    pref = F.col("preferred_channel")
    by_payment = _lookup(F.col("preferred_payment_method"), PAYMENT_CHANNEL)
    by_persona = _lookup(F.col("persona"), PERSONA_CHANNEL)
    return first_match([
        (engaged, "RCS", "CHANNEL_1_ENGAGEMENT", "Highly engaged showcase member, so rich messaging (RCS) is used."),
        (pref.isin(*CONTACT_CHANNELS), pref, "CHANNEL_2_PREFERENCE",
         F.format_string("The customer asked to be reached by %s.", pref)),
        (by_payment.isNotNull(), by_payment, "CHANNEL_3_PAYMENT",
         F.format_string("Pays mostly by %s, which pairs with %s.", F.col("preferred_payment_method"), by_payment)),
        (by_persona.isNotNull(), by_persona, "CHANNEL_4_PERSONA",
         F.format_string("Customers like %s respond best on %s.", F.col("persona"), by_persona)),
    ], ("EMAIL", "CHANNEL_5_DEFAULT", "No stronger signal, so email is the default."))


def priority_expr(r: ScoringRules = ScoringRules()) -> Column:
    member = F.col("story_customer_id").isNotNull()
    churn, tier = F.col("churn_risk"), F.col("clv_tier")
    return (F.when(member | (tier == "HIGH") | ((churn == "HIGH") & (tier == "MEDIUM")), F.lit("HIGH"))
            .when((churn == "HIGH") | (tier == "MEDIUM") | (F.col("monetary") >= r.priority_monetary), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def campaign_decision() -> Column:
    churn, tier = F.col("churn_risk"), F.col("clv_tier")
    dormant = F.col("segment").contains("Dormant")
    return first_match([
        (dormant, "Reactivation", "CAMPAIGN_DORMANT_SEGMENT", "Sits in the dormant segment, so a reactivation campaign is planned."),
        (churn == "HIGH", "Reactivation", "CAMPAIGN_HIGH_CHURN", "High churn risk calls for reactivation."),
        ((churn == "MEDIUM") & (tier == "HIGH"), "Loyalty", "CAMPAIGN_VALUABLE_AT_RISK",
         "A valuable customer starting to drift is kept close with a loyalty campaign."),
        (churn == "MEDIUM", "Retention", "CAMPAIGN_MEDIUM_CHURN", "Some churn risk, so a retention campaign follows."),
        (tier == "HIGH", "Upsell", "CAMPAIGN_HIGH_VALUE", "Loyal and valuable, so premium products are offered."),
        (tier == "MEDIUM", "Cross-sell", "CAMPAIGN_MEDIUM_VALUE", "Room to grow, so related products are suggested."),
    ], ("Awareness", "CAMPAIGN_AWARENESS", "No urgent need, so the customer hears about new arrivals."))


def decision_columns(rules: ScoringRules = ScoringRules()) -> dict[str, Derived]:
    """Every decision as a label column plus ``*_why`` structs with code and reason, and the paragraph that sums them up."""
    def label(why: str) -> Derived:
        return Derived((why,), lambda: F.col(f"{why}.label"))

    def present() -> Column:
        parts = decision_sentences(rules)
        return sum((F.when(p.isNotNull(), 1).otherwise(0) for p in parts[1:]), F.when(parts[0].isNotNull(), 1).otherwise(0)).cast("int")

    told = ("churn_risk", "churn_why", "clv_tier", "clv_why", "frequency", "story_customer_id", "recommended_campaign_type",
            "campaign_why", "recommended_channel", "channel_why")
    return {
        "segment": Derived(("recency_days", "persona", "frequency"), lambda: segment_expr(rules)),
        "churn_why": Derived(("recency_days", "orders_per_month", "customer_tenure_days", "frequency"), lambda: churn_decision(rules)),
        "churn_risk": label("churn_why"),
        "clv_points": Derived(("monetary", "frequency", "avg_order_value", "orders_per_month", "customer_tenure_days"),
                              lambda: clv_points_expr(rules)),
        "clv_why": Derived(("clv_points",), lambda: clv_decision(rules)),
        "clv_tier": label("clv_why"),
        "channel_why": Derived(("engagement_level", "preferred_channel", "preferred_payment_method", "persona"), channel_decision),
        "recommended_channel": label("channel_why"),
        "recommended_offer": Derived(("churn_risk", "clv_tier", "favorite_category", "segment"), offer_expr),
        "campaign_priority": Derived(("story_customer_id", "churn_risk", "clv_tier", "monetary"), lambda: priority_expr(rules)),
        "campaign_why": Derived(("churn_risk", "clv_tier", "segment"), campaign_decision),
        "recommended_campaign_type": label("campaign_why"),
        "decision_reason": Derived(told, lambda: F.concat_ws(" ", *decision_sentences(rules))),
        "sentences": Derived(told, present),
    }


_PARAGRAPH = ("decision_reason", "sentences")


def score_customers(features: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Add every decision as a label column plus ``*_why`` structs with code and reason."""
    return derive(features, {n: d for n, d in decision_columns(rules).items() if n not in _PARAGRAPH})


def decision_sentences(rules: ScoringRules = ScoringRules()) -> list[Column]:
    """The six optional sentences of the decision paragraph, in order (null when absent)."""
    return [
        F.concat(F.lit("Churn risk "), F.col("churn_risk"), F.lit(": "), F.col("churn_why.reason")),
        F.concat(F.lit("Value tier "), F.col("clv_tier"), F.lit(": "), F.col("clv_why.reason")),
        F.when(F.col("frequency") >= rules.repeat_buyer_orders,
               F.format_string("A repeat buyer with %d orders.", F.col("frequency"))),
        F.when(F.col("story_customer_id").isNotNull(),
               F.concat(F.lit("Showcase cohort member "), F.col("story_customer_id"), F.lit("."))),
        F.concat(F.lit("Campaign "), F.col("recommended_campaign_type"), F.lit(": "), F.col("campaign_why.reason")),
        F.concat(F.lit("Channel "), F.col("recommended_channel"), F.lit(": "), F.col("channel_why.reason")),
    ]


def with_decision_reason(scored: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Add the explanatory paragraph and how many sentences it has."""
    return derive(scored, {n: d for n, d in decision_columns(rules).items() if n in _PARAGRAPH})


def rule_reasons(scored: DataFrame) -> DataFrame:
    """One row per (customer, decision) with label, branch code and reason."""
    pick = F.array(
        F.struct(F.lit("churn").alias("decision"), F.col("churn_why").alias("why")),
        F.struct(F.lit("value").alias("decision"), F.col("clv_why").alias("why")),
        F.struct(F.lit("channel").alias("decision"), F.col("channel_why").alias("why")),
        F.struct(F.lit("campaign").alias("decision"), F.col("campaign_why").alias("why")),
    )
    return (scored.select("customer_id", F.explode(pick).alias("d"))
            .select("customer_id", F.col("d.decision").alias("decision"), F.col("d.why.label").alias("label"),
                    F.col("d.why.code").alias("reason_code"), F.col("d.why.reason").alias("reason")))
