"""Vocabularies, thresholds and rule tables.

Every business rule is data here and is compiled to Spark expressions by the
operators, so a label and its explanation are read from one place.  The
values are the defaults of the customer-intelligence and campaign rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Personas of the customer master, in their usual reporting order.
PERSONAS = (
    "New Parents",
    "Seasoned Parents",
    "Wellness Seekers",
    "Premium Self-Care",
    "Budget Families",
    "Dormant Customers",
)

# Allowed age range per persona (inclusive).
PERSONA_AGE_RANGE = {
    "New Parents": (24, 35),
    "Seasoned Parents": (28, 42),
    "Wellness Seekers": (22, 38),
    "Premium Self-Care": (25, 45),
    "Budget Families": (25, 45),
    "Dormant Customers": (22, 45),
}

CONTACT_CHANNELS = ("EMAIL", "WHATSAPP", "SMS", "RCS")
ACQUISITION_SOURCES = ("ORGANIC", "INSTAGRAM", "GOOGLE", "REFERRAL", "WHATSAPP", "INFLUENCER")
ORDER_CHANNELS = ("WEBSITE", "APP", "WHATSAPP")
PAYMENT_METHODS = ("UPI", "CARD", "COD", "NETBANKING")

# Product categories that carry a per-customer order count, with the output column names.
FEATURE_CATEGORIES = (
    ("Baby Care", "baby_care_orders"),
    ("Family Essentials", "family_essentials_orders"),
    ("Wellness", "wellness_orders"),
    ("Self Care", "self_care_orders"),
    ("Nutrition", "nutrition_orders"),
)
CATALOGUE_CATEGORIES = ("Baby Care", "Self Care", "Wellness", "Family Essentials", "Nutrition")
UNKNOWN = "UNKNOWN"

ORDER_WINDOW = ("2024-06-01", "2026-06-30")
DISCOUNT_STEPS = (0, 5, 10, 15, 20, 25, 30)
QUANTITY_RANGE = (1, 4)

# Delivery events and their stage rank; DELIVERED and FAILED share stage 2.
EVENT_STAGES = (
    ("DISPATCHED", 1),
    ("DELIVERED", 2),
    ("FAILED", 2),
    ("OPENED", 3),
    ("READ", 4),
    ("CLICKED", 5),
)
SENDABLE_CHANNELS = ("EMAIL", "SMS", "PUSH", "WHATSAPP")

# Legacy communication ids carry their channel after this prefix.
LEGACY_ID_CHANNELS = (
    ("COMM-CH-EMAIL-", "EMAIL"),
    ("COMM-CH-SMS-", "SMS"),
    ("COMM-CH-PUSH-", "PUSH"),
    ("COMM-CH-WA-", "WHATSAPP"),
)

HEALTH_BANDS = ("CHAMPION", "LOYAL", "ENGAGED", "AT_RISK", "DORMANT")
CAMPAIGN_TYPES = ("Reactivation", "Loyalty", "Retention", "Upsell", "Cross-sell", "Awareness")
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")

# Segment per persona and order count: (persona, label for <= 2 orders, 3-7 orders, >= 8 orders).
SEGMENT_TABLE = (
    ("Wellness Seekers", "Occasional Wellness Shoppers", "Wellness Advocates", "Growing Wellness Customers"),
    ("Seasoned Parents", "Occasional Parents", "Loyal Parents", "Loyal Parents"),
    ("New Parents", "New Family Shoppers", "Growing Family Shoppers", "Growing Family Shoppers"),
    ("Premium Self-Care", "Premium Wellness Advocates", "Premium Wellness Advocates", "Premium Wellness Advocates"),
    ("Budget Families", "Budget Family Shoppers", "Budget Family Shoppers", "Budget Family Shoppers"),
    ("Dormant Customers", "Dormant Reactivation Targets", "Dormant Reactivation Targets", "Dormant Reactivation Targets"),
)
DORMANT_SEGMENT = "Dormant Reactivation Targets"
GENERAL_SEGMENT = "General Shoppers"
SEGMENTS = tuple(sorted({s for row in SEGMENT_TABLE for s in row[1:]} | {GENERAL_SEGMENT}))

# Channel by payment method and by persona (the third and fourth fallback levels).
PAYMENT_CHANNEL = (
    ("UPI", "WHATSAPP"),
    ("Credit Card", "EMAIL"),
    ("Debit Card", "EMAIL"),
    ("Net Banking", "EMAIL"),
    ("Cash", "SMS"),
)
PERSONA_CHANNEL = (
    ("Wellness Seekers", "EMAIL"),
    ("Premium Self-Care", "EMAIL"),
    ("New Parents", "WHATSAPP"),
    ("Seasoned Parents", "WHATSAPP"),
    ("Budget Families", "SMS"),
    ("Dormant Customers", "SMS"),
)

@dataclass(frozen=True)
class ScoringRules:
    """Thresholds of the churn, value, priority and segment rules."""

    dormant_recency: int = 180
    repeat_buyer_orders: int = 8
    churn_high_recency: int = 120
    churn_high_opm: float = 0.3
    churn_high_tenure: int = 90
    churn_single_order_recency: int = 60
    churn_medium_recency: int = 60
    churn_medium_opm: float = 0.7
    churn_medium_tenure: int = 60
    # (full point at, half point at) for monetary, frequency, mean order value, orders per month
    clv_monetary: tuple = (10000, 4000)
    clv_frequency: tuple = (8, 4)
    clv_order_value: tuple = (900, 600)
    clv_velocity: tuple = (1.5, 0.7)
    clv_tenure_half: int = 365
    clv_high: float = 3.0
    clv_medium: float = 1.5
    priority_monetary: int = 9000


@dataclass(frozen=True)
class HealthRules:
    """Health score terms, bands and lifecycle cut-offs."""

    base: int = 50
    # (at most this many days since the last order, points); anything later or unknown scores `stale_points`
    recency_points: tuple = ((30, 30), (60, 15), (90, 5), (120, -10))
    stale_points: int = -25
    order_points: tuple = ((12, 15), (6, 8))
    tier_points: tuple = (("HIGH", 15), ("MEDIUM", 8))
    bands: tuple = ((90, "CHAMPION"), (75, "LOYAL"), (60, "ENGAGED"), (35, "AT_RISK"))
    lowest_band: str = "DORMANT"
    lost_days: int = 240
    hibernating_days: int = 120
    new_max_orders: int = 2
    new_max_days: int = 60
    reference_buffer_days: int = 30


# Purchase stories: (story, stage, campaign, offer, keyword groups, rule).
# Rule "all_groups" needs a keyword from every group; "min2" needs two distinct keywords of the one group.
STORY_RULES = (
    ("NEW_PARENT", "CHILDPROOFING", "Home Safety Essentials", "20% off",
     (("baby", "infant"), ("cabinet", "safety", "first aid", "smoke detector")), "all_groups"),
    ("WELLNESS_SEEKER", "HABIT_BUILDING", "Wellness Routine Bundle", "15% off",
     (("vitamin", "ashwagandha", "collagen", "omega", "journal", "lavender", "turmeric", "probiotic"),), "min2"),
    ("ECO_CONSCIOUS_HOME", "SUSTAINABLE_LIVING", "Healthy Home Collection", "free shipping",
     (("beeswax", "compost", "reusable", "food storage", "eco"),), "min2"),
)
GENERAL_STORY = ("GENERAL", "ENGAGED_CUSTOMER", "Personalized Recommendations", "10% off")
# Offer prefix by health band.
BAND_OFFER_PREFIX = (("AT_RISK", "URGENT: "),)

# Goal phrase dictionary: intent, success metric, phrases in matching order.
GOAL_INTENTS = (
    ("REACTIVATION", "retention_rate", (
        "reduce churn", "win back", "reactivate", "bring back", "recover inactive",
        "reduce customer loss", "reduce cancellations", "inactive customers", "dormant customers")),
    ("RETENTION", "repeat_purchase_rate", (
        "increase retention", "improve retention", "increase repeat purchases",
        "encourage repeat purchases", "retain customers", "keep customers")),
    ("UPSELL", "average_order_value", (
        "increase average order value", "increase basket size", "upsell", "sell premium products",
        "increase customer lifetime value", "move customers to premium tiers", "upsell premium products",
        "encourage customers to buy higher value items")),
    ("CROSS_SELL", "cross_sell_conversion_rate", (
        "cross sell", "recommend complementary products", "promote related products",
        "product recommendations", "suggest related products", "cross sell relevant items")),
    ("LOYALTY", "loyalty_engagement_rate", (
        "reward loyal customers", "strengthen loyalty", "increase loyalty engagement", "loyalty program",
        "retain our best customers", "increase loyalty among repeat buyers")),
)
# Segment phrases in matching order.
GOAL_SEGMENTS = (
    ("new parents", "Growing Family Shoppers"),
    ("seasoned parents", "Loyal Parents"),
    ("wellness seekers", "Wellness Advocates"),
    ("premium customers", "Premium Wellness Advocates"),
    ("budget families", "Budget Family Shoppers"),
    ("dormant customers", "Dormant Reactivation Targets"),
)
ALL_CUSTOMERS = "ALL_CUSTOMERS"
MANUAL_REVIEW = "MANUAL_REVIEW"
FALLBACK_RUN_TYPE = "RETENTION"
DEFAULT_GOAL = "Win back premium customers who have gone inactive"

# Audience rules per run type: (run type, strategy, default cap).
AUDIENCE_RULES = (
    ("REACTIVATION", "WIN_BACK", 600),
    ("RETENTION", "NURTURE", 450),
    ("UPSELL", "PREMIUM_PROMOTION", 250),
    ("CROSS_SELL", "RECOMMENDATION", 350),
    ("LOYALTY", "REWARDS", 150),
)
NAMED_SEGMENT_CAP = 500
PRIORITY_SCORES = (("HIGH", 3), ("MEDIUM", 2), ("LOW", 1))

# Message theme per strategy, in this library's words.
STRATEGY_THEMES = (
    ("WIN_BACK", "We saved something for you"),
    ("NURTURE", "Thanks for coming back"),
    ("PREMIUM_PROMOTION", "Made for your routine"),
    ("RECOMMENDATION", "Picked to go with your favourites"),
    ("REWARDS", "A thank-you for staying with us"),
)


@dataclass(frozen=True)
class FunnelRules:
    """Thresholds of the funnel recommendations (percent, on rounded rates)."""

    high_failure: float = 20.0
    low_delivery: float = 80.0
    elevated_failure: float = 10.0
    low_open: float = 20.0
    low_click: float = 5.0
    strong_delivery: float = 90.0
    strong_open: float = 40.0
    strong_click: float = 15.0


@dataclass(frozen=True)
class Namespaces:
    """Prefix hashed in front of every content-derived key."""

    keys: str = "marketlens"


@dataclass(frozen=True)
class CohortPlan:
    """Showcase cohort layout: persona -> (story type, stage, primary, secondary, engagement cycle)."""

    members_per_persona: int = 15
    salt: str = "showcase"
    personas: tuple = field(default=(
        ("New Parents", "Devoted New Parents", "Loyal", "Baby Care", "Family Essentials", ("High",)),
        ("Premium Self-Care", "Premium Care Advocates", "Advocate", "Self Care", "Wellness", ("High",)),
        ("Wellness Seekers", "Emerging Wellness Fans", "Growing", "Wellness", "Nutrition", ("Medium", "High")),
        ("Budget Families", "Steady Budget Households", "Stable", "Family Essentials", "Baby Care", ("Medium",)),
        ("Dormant Customers", "Returning Lapsed Buyers", "Reactivated", "Wellness", "Family Essentials", ("Low", "Medium")),
    ))
