"""Per-customer campaign, offer, channel and message from purchase story and health band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import BAND_OFFER_PREFIX, GENERAL_STORY, STORY_RULES
from marketlens.operators.derived import Derived, derive
from marketlens.operators.stories import story_decision

PERSONALISED_COLUMNS = ("customer_id", "story_segment", "health_status", "lifecycle_stage", "campaign_name",
                        "offer", "channel", "message")


def story_columns() -> dict[str, Derived]:
    """The story struct ``_story`` for buyers with a catalogue product, null otherwise."""
    return {"_story": Derived(("known_product_lines", "keyword_mask"), lambda: F.when(
        F.coalesce(F.col("known_product_lines"), F.lit(0)) > 0, story_decision()))}


def with_story(frame: DataFrame) -> DataFrame:
    """Add the story of each customer to a feature frame."""
    return derive(frame, story_columns())


def _story_lookup(col: Column, pick: int) -> Column:
    expr = F.lit(GENERAL_STORY[pick])
    for rule in reversed(STORY_RULES):
        expr = F.when(col == rule[0], F.lit(rule[pick])).otherwise(expr)
    return expr


def personalised_campaigns(health_with_story: DataFrame) -> DataFrame:
    """One row per customer; a missing or unknown story is treated as GENERAL."""
    seg = F.coalesce(F.col("_story.segment"), F.lit(GENERAL_STORY[0]))
    campaign = _story_lookup(seg, 2)
    offer = _story_lookup(seg, 3)
    prefix = F.lit("")
    for band, p in reversed(BAND_OFFER_PREFIX):
        prefix = F.when(F.col("health_status") == band, F.lit(p)).otherwise(prefix)
    full_offer = F.concat(prefix, offer)
    message = F.format_string("%s: enjoy %s on picks chosen for you.", campaign, full_offer)
    return health_with_story.select(
        "customer_id", seg.alias("story_segment"), "health_status", "lifecycle_stage",
        campaign.alias("campaign_name"), full_offer.alias("offer"), F.col("recommended_channel").alias("channel"),
        message.alias("message"))
