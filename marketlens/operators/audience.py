"""Audience selection for a whole table of goals in one plan.

Goals that share a run type and effective segment share an eligible pool,
so pools are ranked once per such audience key, not once per goal: each
customer is expanded to the (run type, scope) keys it qualifies for (at
most five run types, in its own segment and in ALL_CUSTOMERS), ranked per
key by priority score then customer id, and each goal takes the first
``audience_size`` ranks of its key.  Only keys that a goal asks for are
ranked.  They are few and may be very large, so their rows are first counted
by score and range of customer ids.  The counts show where the requested
audience ends, and only rows up to there are shuffled and sorted, range by
range: no task ever holds a whole key, however large the audience.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import ALL_CUSTOMERS, AUDIENCE_RULES, NAMED_SEGMENT_CAP, PRIORITY_SCORES
from marketlens.operators.goals import default_cap_of

_POOL = ["run_type", "scope"]
#: Ranges of customer ids: a pool's part in one of them is what a task sorts.
SLICES = 256
#: Pairs of a goal and a customer that one task makes, about.
ROWS_PER_TASK = 1_000_000
#: Pairs that one task compares with each other and looks up, about: it holds them several times over.
MEMBERS_PER_TASK = 200_000


def eligibility_rules() -> list[tuple[str, Column]]:
    """(run type, predicate over an intelligence row) in rule order."""
    churn, tier, prio = F.col("churn_risk"), F.col("clv_tier"), F.col("campaign_priority")
    preds = {
        "REACTIVATION": churn == "HIGH",
        "RETENTION": (churn == "MEDIUM") & (prio != "LOW"),
        "UPSELL": tier == "HIGH",
        "CROSS_SELL": tier.isin("MEDIUM", "HIGH"),
        "LOYALTY": (churn == "LOW") & (tier == "HIGH"),
    }
    return [(rt, preds[rt]) for rt, _, _ in AUDIENCE_RULES]


def selection_score() -> Column:
    expr = F.lit(0)
    for label, score in reversed(PRIORITY_SCORES):
        expr = F.when(F.col("campaign_priority") == label, F.lit(score)).otherwise(expr)
    return expr


def segment_scope(resolved: DataFrame, intelligence: DataFrame) -> DataFrame:
    """Effective segment per goal: its target when any customer holds it, else ALL_CUSTOMERS."""
    counts = intelligence.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    everyone = intelligence.agg(F.count(F.lit(1))).scalar()
    df = resolved.join(counts, resolved["target_segment"] == counts["segment"], "left")
    named = F.col("target_segment") != ALL_CUSTOMERS
    held = F.coalesce(F.col("_n"), F.lit(0)) > 0
    return df.select(
        "goal_id",
        F.when(named & held, F.col("target_segment")).otherwise(F.lit(ALL_CUSTOMERS)).alias("effective_segment"),
        (named & ~held).alias("fell_back"),
        F.when(named & held, F.col("_n")).otherwise(everyone).cast("long").alias("scope_size"),
    )


def customer_keys(intelligence: DataFrame) -> DataFrame:
    """(run_type, scope, customer_id, selection_score, campaign_priority): every pool a customer belongs to."""
    types = F.array_compact(F.array(*[F.when(pred, F.lit(rt)) for rt, pred in eligibility_rules()]))
    per_type = intelligence.select("customer_id", "campaign_priority", selection_score().alias("selection_score"),
                                   "segment", F.explode(types).alias("run_type"))
    return per_type.select("run_type", F.explode(F.array(F.col("segment"), F.lit(ALL_CUSTOMERS))).alias("scope"),
                           "customer_id", "selection_score", "campaign_priority")


def goal_keys(resolved: DataFrame, scope: DataFrame) -> DataFrame:
    return resolved.join(scope, "goal_id").select("goal_id", "run_type", F.col("effective_segment").alias("scope"),
                                                  "target_segment", "requested_size")


def dealt_rows(df: DataFrame, rows: int, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt into tasks by the number of ``rows`` that the next step makes of it.

    Spark sizes tasks by the bytes that they read, which say nothing where each customer meets very many goals.
    """
    return df.repartition(max(1, -(-rows // per_task)), "customer_id")


def audience_eligibility(resolved: DataFrame, scope: DataFrame, intelligence: DataFrame) -> DataFrame:
    """(goal_id, customer_id) for every customer eligible for each goal.

    The goals are sent to every task, and each customer meets those of its pools there, so that the pairs, of which
    there may be thousands per customer, are never moved.  Customers of one pool come out together, each with the same
    goals in the same order, which stores the pairs in a small part of the space that they take otherwise.
    """
    goals = goal_keys(resolved, scope).groupBy(*_POOL).agg(F.array_sort(F.collect_list("goal_id")).alias("goals"))
    pools = customer_keys(intelligence).select(*_POOL, "customer_id")
    found = (pools.groupBy(*_POOL).agg(F.count(F.lit(1)).alias("_n")).join(goals, _POOL)
             .agg(F.sum(F.col("_n") * F.size("goals"))).first()[0] or 0)
    return (dealt_rows(pools, found).join(F.broadcast(goals), _POOL).sortWithinPartitions(*_POOL, "customer_id")
            .select(F.explode("goals").alias("goal_id"), "customer_id"))


def audience_caps(resolved: DataFrame, scope: DataFrame, intelligence: DataFrame) -> DataFrame:
    """Eligible count, cap and audience size per goal."""
    pool = customer_keys(intelligence).groupBy("run_type", "scope").agg(F.count(F.lit(1)).alias("_eligible"))
    g = goal_keys(resolved, scope).join(pool, ["run_type", "scope"], "left")
    eligible = F.coalesce(F.col("_eligible"), F.lit(0)).cast("long")
    auto = F.when(F.col("target_segment") != ALL_CUSTOMERS, F.lit(NAMED_SEGMENT_CAP).cast("long")).otherwise(
        default_cap_of(F.col("run_type")))
    explicit = F.col("requested_size").cast("long")
    cap = F.when(explicit.isNotNull(), explicit).otherwise(F.least(auto, eligible))
    return g.select("goal_id", eligible.alias("eligible"), cap.alias("cap"),
                    F.least(cap, eligible).alias("audience_size"))


def cuts_up_to(column: str, cuts: list[str]) -> Column:
    """How many of the sorted ``cuts`` are not above the column's value.

    The cuts are kept in blocks, about as many as each has cuts.  Only the first cut of every block and then the cuts of
    one block are looked at, not all.
    """
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts)) + 1
    blocks = [F.array(*map(F.lit, cuts[i:i + step])) for i in range(0, len(cuts), step)]

    def passed(some: Column) -> Column:
        return F.size(F.filter(some, lambda cut: cut <= F.col(column)))

    block = passed(F.array(*map(F.lit, cuts[::step]))) - 1
    return F.when(block >= 0, block * step + passed(F.get(F.array(*blocks), block))).otherwise(F.lit(0))


def near_the_cut(pools: DataFrame, slices: int = SLICES) -> DataFrame:
    """The rows of each pool that can be among its first ``bound``, with the number of rows ahead of their slice.

    The customer ids are cut into ``slices`` ranges at the ids with the smallest hashes.  Counting each pool's rows by
    score and range tells where its bound falls, so rows beyond that range are left out without being moved or sorted.
    """
    cuts = sorted(r.customer_id for r in pools.select("customer_id").orderBy(F.xxhash64("customer_id", *_POOL)).limit(slices - 1).collect())
    sliced = pools.withColumn("_slice", cuts_up_to("customer_id", cuts))
    group = [*_POOL, "bound", "selection_score", "_slice"]
    earlier = (Window.partitionBy(*_POOL).orderBy(F.desc("selection_score"), F.asc("_slice"))
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sliced.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
               .select(*group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
               .where(F.col("_offset") < F.col("bound")))
    # at most one row per run type, segment, score and slice, whatever the number of customers
    return sliced.join(F.broadcast(offsets), group)


def ranked_pools(pools: DataFrame, slices: int = SLICES) -> DataFrame:
    """The first ``bound`` rows of each pool by score desc, then customer id, with their rank.

    A row's rank is the number of rows ahead of its slice plus its row number inside it.
    """
    inner = Window.partitionBy(*_POOL, "bound", "selection_score", "_slice").orderBy(F.asc("customer_id"))
    ranked = near_the_cut(pools, slices).withColumn("rank", F.col("_offset") + F.row_number().over(inner))
    return ranked.where(F.col("rank") <= F.col("bound")).drop("_slice", "_offset", "bound")


def audience_selection(resolved: DataFrame, scope: DataFrame, intelligence: DataFrame,
                       caps: DataFrame | None = None, slices: int = SLICES) -> DataFrame:
    """The first ``audience_size`` eligible customers of every goal by score desc, then customer id.

    ``slices`` is the number of ranges of customer ids in which a pool is counted and ranked.
    """
    caps = caps if caps is not None else audience_caps(resolved, scope, intelligence)
    goals = goal_keys(resolved, scope).join(caps.select("goal_id", "audience_size"), "goal_id")
    asked = goals.groupBy(*_POOL).agg(F.max("audience_size").alias("bound")).where(F.col("bound") > 0)
    # at most one row per run type and segment, whatever the number of goals
    pools = customer_keys(intelligence).join(F.broadcast(asked), _POOL)
    selected = goals.agg(F.sum("audience_size")).first()[0] or 0
    # the goals go to the ranked customers, who are few, but of whom each is selected by very many goals
    return (dealt_rows(ranked_pools(pools, slices), selected).join(F.broadcast(goals), _POOL)
            .where(F.col("rank") <= F.col("audience_size"))
            .select("goal_id", "customer_id", F.col("selection_score").cast("int"), "campaign_priority",
                    F.col("rank").cast("int")))


def audience_profile(resolved: DataFrame, selection: DataFrame, intelligence: DataFrame) -> DataFrame:
    """Per goal: a total row, then member counts by segment and by priority."""
    members = selection.join(intelligence.select("customer_id", "segment"), "customer_id", "left")
    by_dim = (members.select("goal_id", F.explode(F.array(
        F.struct(F.lit("segment").alias("dimension"), F.col("segment").alias("value")),
        F.struct(F.lit("priority").alias("dimension"), F.col("campaign_priority").alias("value")))).alias("d"))
        .groupBy("goal_id", "d.dimension", "d.value").agg(F.count(F.lit(1)).alias("members")))
    totals = selection.groupBy("goal_id").agg(F.count(F.lit(1)).alias("_n"))
    total_rows = (resolved.select("goal_id").join(totals, "goal_id", "left")
                  .select("goal_id", F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"),
                          F.coalesce("_n", F.lit(0)).cast("long").alias("members")))
    return total_rows.unionByName(by_dim.select("goal_id", "dimension", "value", F.col("members").cast("long")))


def audience_members(pairs: DataFrame, intelligence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Intelligence rows of a supplied (goal_id, customer_id) list, and the pairs whose id is unknown.

    The pairs are counted first, so they should be stored.  They pack into very little space, so tasks get them by number.
    """
    distinct_pairs = dealt_rows(pairs.select("goal_id", "customer_id"), pairs.count(), MEMBERS_PER_TASK).distinct()
    # merged, since the customers would otherwise be sent to every task as long as they pack into little space
    cols = intelligence.select("customer_id", "recommended_channel", "recommended_offer", "campaign_priority", "segment").hint("merge")
    known = distinct_pairs.join(cols, "customer_id").select(
        "goal_id", "customer_id", "recommended_channel", "recommended_offer", "campaign_priority", "segment")
    unknown = distinct_pairs.join(cols.select("customer_id"), "customer_id", "left_anti")
    return known, unknown


def membership_checks(pairs: DataFrame, unknown: DataFrame) -> DataFrame:
    """One check per goal of a supplied list: how many of its ids are unknown, and whether it passed."""
    missing = unknown.groupBy("goal_id").agg(F.count(F.lit(1)).alias("violations"))
    violations = F.coalesce("violations", F.lit(0)).cast("long")
    # joined null-safe, so ids supplied without a goal have their check too
    goals = pairs.select(F.col("goal_id").alias("goal")).distinct()
    return goals.join(missing, F.col("goal").eqNullSafe(F.col("goal_id")), "left").select(
        F.col("goal").alias("goal_id"), F.lit("known_customers").alias("check_name"), violations.alias("violations"),
        (violations == 0).alias("passed"))
