"""Life-stage purchase stories from keywords in the names of bought products.

Each catalogue product gets a bitmask of the story keywords its own name
contains (lower case, substring).  Order lines carry the mask through a join
with the small catalogue, ``bit_or`` folds the masks per customer, and the
story rules become bit tests: a keyword bought many times still sets one bit,
so the rules count distinct keywords, never purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import GENERAL_STORY, STORY_RULES

STORY_COLUMNS = ("customer_id", "story_segment", "story_stage", "recommended_campaign", "story_reason")


def story_keywords() -> list[str]:
    """Every story keyword, each with a fixed bit position."""
    words = []
    for *_, groups, _rule in STORY_RULES:
        for group in groups:
            for w in group:
                if w not in words:
                    words.append(w)
    return words


def keyword_mask_expr(name_col: str = "name") -> Column:
    """Bitmask of the story keywords contained in one product name (0 for a null name)."""
    lowered = F.lower(F.col(name_col))
    mask = F.lit(0).cast("long")
    for bit, word in enumerate(story_keywords()):
        mask = mask.bitwiseOR(F.when(lowered.contains(word), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return F.coalesce(mask, F.lit(0).cast("long"))


def _group_mask(group) -> int:
    words = story_keywords()
    return sum(1 << words.index(w) for w in group)


def story_decision(mask_col: str = "keyword_mask") -> Column:
    """struct(segment, stage, campaign, offer, reason) by the first story rule that holds."""
    mask = F.col(mask_col)

    def hits(group) -> Column:
        return F.bit_count(mask.bitwiseAND(F.lit(_group_mask(group)).cast("long")))

    seg, stage, campaign, offer = GENERAL_STORY
    expr = F.struct(F.lit(seg).alias("segment"), F.lit(stage).alias("stage"), F.lit(campaign).alias("campaign"),
                    F.lit(offer).alias("offer"),
                    F.lit("Purchases do not yet point to a particular life stage.").alias("reason"))
    for segment, stage, campaign, offer, groups, rule in reversed(STORY_RULES):
        if rule == "all_groups":
            cond = None
            for g in groups:
                c = hits(g) > 0
                cond = c if cond is None else cond & c
            reason = F.lit("Bought products for a little one together with home-safety items.")
        else:
            cond = hits(groups[0]) >= 2
            reason = F.format_string("Bought products matching %d different %s keywords.", hits(groups[0]),
                                     F.lit(segment.lower().replace("_", " ")))
        expr = F.when(cond, F.struct(F.lit(segment).alias("segment"), F.lit(stage).alias("stage"),
                                     F.lit(campaign).alias("campaign"), F.lit(offer).alias("offer"),
                                     reason.alias("reason"))).otherwise(expr)
    return expr
