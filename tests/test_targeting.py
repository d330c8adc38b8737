"""Goal tagging, audience selection, plans, keys and the dispatch gate (all rows are made up for the test)."""

import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from marketlens.operators import audience as aud
from marketlens.operators import campaigns as camp
from marketlens.operators import goals as gl
from marketlens.sources.tables import SCHEMAS


def goals_df(spark, rows):
    now = datetime(2026, 7, 1)
    return spark.createDataFrame([(g, t, s, n, now) for g, t, s, n in rows], SCHEMAS["goal_requests"])


def test_goal_phrases_follow_dictionary_order(spark):
    cases = {
        "G1": ("win back dormant users", "REACTIVATION", "ALL_CUSTOMERS"),
        "G2": ("retain our best customers", "LOYALTY", "ALL_CUSTOMERS"),
        "G3": ("upsell premium products", "UPSELL", "ALL_CUSTOMERS"),
        "G4": ("suggest related products", "CROSS_SELL", "ALL_CUSTOMERS"),
        "G5": ("launch a campaign on mars next week", "MANUAL_REVIEW", "ALL_CUSTOMERS"),
        "G6": ("Improve   retention of budget\nfamilies", "RETENTION", "Budget Family Shoppers"),
        "G7": ("Upsell first, then WIN-BACK", "REACTIVATION", "ALL_CUSTOMERS"),
        "G8": ("Say hello to new parents", "MANUAL_REVIEW", "ALL_CUSTOMERS"),
        "G9": ("cross-sell relevant items to dormant customers", "REACTIVATION", "Dormant Reactivation Targets"),
    }
    df = gl.goal_intents(goals_df(spark, [(g, t, "AUTO", None) for g, (t, _, _) in cases.items()]))
    got = {r.goal_id: (r.goal_type, r.target_segment) for r in df.collect()}
    assert got == {g: (i, s) for g, (_, i, s) in cases.items()}
    assert df.where("goal_id = 'G5'").first().success_metric is None


def test_goal_resolution_defaults_and_sizes(spark):
    rows = [("A", None, "custom ", 10), ("B", "  ", None, None), ("C", "hello there", "CUSTOM", 0),
            ("D", "upsell", "Auto", 99), ("E", "upsell", "custom\t", 7)]
    got = {r.goal_id: r for r in gl.goal_resolution(goals_df(spark, rows)).collect()}
    assert (got["A"].run_type, got["A"].target_segment, got["A"].strategy, got["A"].requested_size) == (
        "REACTIVATION", "Premium Wellness Advocates", "CUSTOM", 10)
    assert got["B"].run_type == "REACTIVATION" and got["B"].strategy == "AUTO"
    assert (got["C"].run_type, got["C"].needs_review, got["C"].requested_size) == ("RETENTION", True, None)
    assert got["D"].requested_size is None and got["E"].requested_size == 7


def intelligence(spark, n=40):
    rows = []
    for i in range(n):
        churn = ["HIGH", "MEDIUM", "LOW"][i % 3]
        tier = ["HIGH", "MEDIUM", "LOW"][(i // 3) % 3]
        prio = ["HIGH", "MEDIUM", "LOW"][(i // 9) % 3]
        seg = "Loyal Parents" if i % 2 else "Budget Family Shoppers"
        rows.append((f"C{i:03d}", seg, churn, tier, prio, ["EMAIL", "SMS"][i % 2], "Bundle Discount"))
    return spark.createDataFrame(rows, "customer_id string, segment string, churn_risk string, clv_tier string, "
                                       "campaign_priority string, recommended_channel string, recommended_offer string")


def test_selection_takes_top_scores_then_ids_within_caps(spark):
    intel = intelligence(spark)
    goals = goals_df(spark, [("G1", "reduce churn", "AUTO", None), ("G2", "reduce churn", "CUSTOM", 3),
                             ("G3", "win back seasoned parents", "AUTO", None),
                             ("G4", "strengthen loyalty among wellness seekers", "AUTO", None)])
    resolved = gl.goal_resolution(goals)
    scope = aud.segment_scope(resolved, intel)
    fell = {r.goal_id: (r.effective_segment, r.fell_back) for r in scope.collect()}
    assert fell["G3"] == ("Loyal Parents", False) and fell["G4"] == ("ALL_CUSTOMERS", True)
    caps = {r.goal_id: r for r in aud.audience_caps(resolved, scope, intel).collect()}
    eligible_high = intel.where("churn_risk = 'HIGH'").count()
    assert (caps["G1"].eligible, caps["G1"].audience_size) == (eligible_high, eligible_high)
    assert (caps["G2"].cap, caps["G2"].audience_size) == (3, 3)
    sel = aud.audience_selection(resolved, scope, intel)
    g2 = [r.customer_id for r in sel.where("goal_id = 'G2'").orderBy("rank").collect()]
    brute = (intel.where("churn_risk = 'HIGH'")
             .withColumn("s", F.when(F.col("campaign_priority") == "HIGH", 3)
                         .when(F.col("campaign_priority") == "MEDIUM", 2).otherwise(1))
             .orderBy(F.desc("s"), "customer_id").limit(3).collect())
    assert g2 == [r.customer_id for r in brute]
    g3 = sel.where("goal_id = 'G3'").collect()
    assert all(r.customer_id in {x.customer_id for x in intel.where("segment = 'Loyal Parents'").collect()} for r in g3)
    prof = aud.audience_profile(resolved, sel, intel).where("goal_id = 'G2' AND dimension = 'total'").first()
    assert prof.members == 3


def test_plans_keys_and_manifest(spark):
    intel = intelligence(spark)
    goals = goals_df(spark, [("G1", "reduce churn", "AUTO", None), ("G2", "hello", "AUTO", None)])
    resolved = gl.goal_resolution(goals)
    scope = aud.segment_scope(resolved, intel)
    caps = aud.audience_caps(resolved, scope, intel)
    sel = aud.audience_selection(resolved, scope, intel, caps)
    members, unknown = aud.audience_members(sel.select("goal_id", "customer_id"), intel)
    assert unknown.count() == 0
    plans = camp.campaign_plans(resolved, caps, camp.audience_modes(members))
    p = {r.goal_id: r for r in plans.collect()}
    assert p["G1"].campaign_type == "WIN_BACK" and p["G2"].goal_type == "RETENTION"
    assert p["G2"].success_metric == "repeat_purchase_rate"
    man = camp.manifest_rows(sel, plans, ns=camp.Namespaces("ns"))
    row = man.where("goal_id = 'G1'").first()
    camp_id = "CAMP-" + hashlib.sha256(b"ns|CAMPAIGN|REACTIVATION|WIN_BACK|G1").hexdigest()[:16].upper()
    assert row.campaign_id == camp_id
    comm = "COMM-" + hashlib.sha256(f"ns|COMMUNICATION|{camp_id}|{row.customer_id}".encode()).hexdigest()[:20].upper()
    assert row.communication_id == comm and row.status == "CREATED" and row.retry_count == 0
    assert man.groupBy("goal_id", "customer_id").count().where("count > 1").count() == 0
    assert man.select("created_at").distinct().count() == 1


def test_unknown_members_are_reported(spark):
    intel = intelligence(spark, 5)
    pairs = spark.createDataFrame([("G", "C000"), ("G", "C000"), ("G", "NOPE")], "goal_id string, customer_id string")
    known, unknown = aud.audience_members(pairs, intel)
    assert known.count() == 1 and [r.customer_id for r in unknown.collect()] == ["NOPE"]


def test_dispatch_gate_rejects_blank_ids_and_unsendable_channels(spark):
    now = datetime(2026, 1, 1)
    rows = [("", "C", "U1", "EMAIL", "T", "m", "CREATED", 0, now), ("I2", "C", "U2", "carrier pigeon", "T", "m", "CREATED", 0, now),
            ("I3", "C", "U3", " ", "T", "m", "CREATED", 0, now), ("I4", "C", "U4", "rcs", "T", "m", "CREATED", 0, now),
            ("I5", "C", "U5", " sms\t", "T", "m", "CREATED", 0, now), ("I5", "C", "U5", " sms\t", "T", "m", "CREATED", 0, now),
            ("I6", "C", " ", "EMAIL", "T", "m", "CREATED", 0, now)]
    out = camp.dispatch_gate(spark.createDataFrame(rows, SCHEMAS["sent_messages"]))
    got = sorted((r.communication_id, r.channel, r.reject_reason) for r in out.collect())
    assert got == [("", "EMAIL", "BLANK_ID"), ("I2", "CARRIER PIGEON", "BAD_CHANNEL"), ("I3", None, "BAD_CHANNEL"),
                   ("I4", "RCS", "BAD_CHANNEL"), ("I5", "SMS", None), ("I6", "EMAIL", "BLANK_CUSTOMER")]


def test_ranks_do_not_depend_on_slices(spark):
    # a made-up pool table: one hot pool holding most rows, a small one, and a pool of a single row
    rows = [("RETENTION", "ALL_CUSTOMERS", f"H{i:04d}", [3, 2, 1][i % 3]) for i in range(300)]
    rows += [("UPSELL", "Loyal Parents", f"S{i:02d}", 2) for i in range(12)]
    rows += [("LOYALTY", "Loyal Parents", "ONE", 1)]
    pools = spark.createDataFrame(rows, "run_type string, scope string, customer_id string, selection_score int")
    for bound in (1, 5, 150, 10_000):
        expected = []
        for pool in {r[:2] for r in rows}:
            ordered = sorted((r for r in rows if r[:2] == pool), key=lambda r: (-r[3], r[2]))[:bound]
            expected += [(*r, i + 1) for i, r in enumerate(ordered)]
        for slices in (1, 3, 7):
            got = aud.ranked_pools(pools.withColumn("bound", F.lit(bound)), slices)
            assert sorted(tuple(r) for r in got.select(*pools.columns, "rank").collect()) == sorted(expected)


def test_only_rows_near_the_cut_are_ranked(spark):
    pools = spark.range(40_000).select(
        F.lit("RETENTION").alias("run_type"), F.lit("ALL_CUSTOMERS").alias("scope"), F.format_string("CUST%010d", "id").alias("customer_id"),
        (F.col("id") % 3 + 1).cast("int").alias("selection_score"), F.lit(500).alias("bound")).cache()
    ahead = aud.near_the_cut(pools).count()
    assert 500 <= ahead < 1500 and aud.ranked_pools(pools).count() == 500
    assert aud.ranked_pools(pools.limit(0)).count() == 0


def test_audiences_of_thousands_are_whole(spark):
    goals = goals_df(spark, [("G1", "reduce churn", "AUTO", None), ("G2", "reduce churn", "CUSTOM", 5000)])
    intel = intelligence(spark, n=4500)
    resolved = gl.goal_resolution(goals)
    sel = aud.audience_selection(resolved, aud.segment_scope(resolved, intel), intel, slices=4)
    got = [(r.rank, r.customer_id) for r in sel.where("goal_id = 'G2'").orderBy("rank").collect()]
    score = F.when(F.col("campaign_priority") == "HIGH", 3).when(F.col("campaign_priority") == "MEDIUM", 2).otherwise(1)
    brute = intel.where("churn_risk = 'HIGH'").orderBy(score.desc(), "customer_id").collect()
    assert len(got) > 1000
    assert got == [(i + 1, r.customer_id) for i, r in enumerate(brute)]
