"""Showcase cohort: reproducible per-persona sampling, attributes and flag merge.

Sampling orders each persona's shoppers by a salted SHA-256 value, so the
same salt always picks the same members on any cluster and any partitioning.
The per-persona limit is a literal, so each task keeps only its n best rows
per persona before the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import CohortPlan
from marketlens.functions import blank_to_null, strip_blanks, unit_hash
from marketlens.operators.orders import distinct_shoppers


class CohortPoolTooSmall(ValueError):
    """A persona has fewer candidates than the members asked for."""


def cohort_sample(shoppers: DataFrame, plan: CohortPlan = CohortPlan(), exclude: DataFrame | None = None,
                  check: bool = True) -> DataFrame:
    """Exactly ``n`` members per planned persona, the smallest (hash, customer_id) first."""
    personas = [p[0] for p in plan.personas]
    n = plan.members_per_persona
    pool = distinct_shoppers(shoppers, ["persona"]).where(F.col("persona").isin(*personas))
    if exclude is not None:
        pool = pool.join(exclude.select(strip_blanks("customer_id").alias("customer_id")), "customer_id", "left_anti")
    pool = pool.withColumn("h", unit_hash(plan.salt, F.col("customer_id")))
    w = Window.partitionBy("persona").orderBy("h", "customer_id")
    sample = pool.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    sample = sample.select("persona", "customer_id", F.col("rank").cast("int"), "h")
    if check:
        got = {r.persona: r.c for r in sample.groupBy("persona").agg(F.count(F.lit(1)).alias("c")).collect()}
        short = [p for p in personas if got.get(p, 0) < n]
        if short:
            raise CohortPoolTooSmall(f"fewer than {n} candidates for: {', '.join(short)}")
    return sample


def cohort_attributes(sample: DataFrame, plan: CohortPlan = CohortPlan()) -> DataFrame:
    """Story type, stage, interests, cycled engagement and sequential ``SC`` ids of sampled members."""
    spark = sample.sparkSession
    n = plan.members_per_persona
    layout = spark.createDataFrame(
        [(p, t, s, a, b, list(cycle), i * n) for i, (p, t, s, a, b, cycle) in enumerate(plan.personas)],
        "persona string, story_type string, journey_stage string, primary_category_interest string, "
        "secondary_category_interest string, cycle array<string>, offset int")
    df = sample.join(F.broadcast(layout), "persona")
    engagement = F.element_at(F.col("cycle"), F.pmod(F.col("rank") - 1, F.size("cycle")) + 1)
    position = (F.col("offset") + F.col("rank")).cast("string")
    return df.select(  # at least three digits; longer positions stay whole
        F.concat(F.lit("SC"), F.lpad(position, F.greatest(F.length(position), F.lit(3)), "0")).alias("story_customer_id"),
        "customer_id", "story_type", "journey_stage", "primary_category_interest", "secondary_category_interest",
        engagement.alias("engagement_level"))


def cohort_flag_merge(shoppers: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every distinct shopper with flag and cohort id taken from the cohort alone (idempotent)."""
    members = (cohort.select(strip_blanks("customer_id").alias("customer_id"), blank_to_null("story_customer_id").alias("_sid"))
               .groupBy("customer_id").agg(F.min("_sid").alias("_sid"), F.lit(True).alias("_member")))
    others = [c for c in shoppers.columns if c not in ("customer_id", "is_story_customer", "story_customer_id")]
    return (distinct_shoppers(shoppers, others).join(members, "customer_id", "left")
            .select("customer_id", *others, F.coalesce("_member", F.lit(False)).alias("is_story_customer"),
                    F.col("_sid").alias("story_customer_id")))


# Summary templates, cycled by a member's rank; {name}, {city}, {source} and {channel} are filled per member.
NARRATIVE_TEMPLATES = (
    "{city}: {name}. Acquired through {source}, contacted by {channel}.",
    "Send updates for {name} ({city}) by {channel}. Acquisition: {source}.",
    "Acquisition by {source}, contact by {channel}: {name}, {city}.",
)
SOURCE_LABELS = (("ORGANIC", "unpaid search"), ("INSTAGRAM", "Instagram"), ("GOOGLE", "paid search"),
                 ("REFERRAL", "referral"), ("WHATSAPP", "WhatsApp"), ("INFLUENCER", "creators"))
CHANNEL_LABELS = (("EMAIL", "email"), ("WHATSAPP", "WhatsApp"), ("SMS", "text message"), ("RCS", "rich messaging"))


def _label(col, pairs, default):
    expr = F.lit(default)
    for key, label in reversed(pairs):
        expr = F.when(col == key, F.lit(label)).otherwise(expr)
    return expr


def cohort_narratives(attributes: DataFrame, sample: DataFrame, shoppers: DataFrame) -> DataFrame:
    """A short story summary per member: templates cycled by rank, filled from the member's own record."""
    people = distinct_shoppers(shoppers, ["name", "city", "source", "preferred_channel"])
    df = (attributes.join(sample.select("customer_id", "rank"), "customer_id")
          .join(people, "customer_id", "left"))
    first_name = F.element_at(F.split(F.btrim(F.regexp_replace(F.coalesce("name", F.lit("")), r"\s+", " ")), " "), 1)
    fills = {
        "{name}": F.when(first_name != "", first_name).otherwise(F.lit("This customer")),
        "{city}": F.coalesce(F.col("city"), F.lit("their town")),
        "{source}": _label(F.upper(strip_blanks("source")), SOURCE_LABELS, "an unknown source"),
        "{channel}": _label(F.upper(strip_blanks("preferred_channel")), CHANNEL_LABELS, "email"),
    }
    template = F.element_at(F.array(*[F.lit(t) for t in NARRATIVE_TEMPLATES]),
                            F.pmod(F.col("rank") - 1, F.lit(len(NARRATIVE_TEMPLATES))) + 1)
    text = template
    for token, value in fills.items():
        text = F.replace(text, F.lit(token), value)
    return df.select("story_customer_id", "customer_id", text.alias("story_summary"))
