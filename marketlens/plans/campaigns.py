"""Targeting jobs: goals to audiences, plans and message manifests, for a whole table of goals at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import Namespaces
from marketlens.operators import audience as aud
from marketlens.operators import campaigns as camp
from marketlens.operators import cross_sell
from marketlens.operators import goal_outcomes as outcomes
from marketlens.operators import goals as gl
from marketlens.operators import quality
from marketlens.plans.affinity import recommendations_for
from marketlens.plans.customers import CustomerModel
from marketlens.session import fine_shuffles, materialiser, rebalanced, work_path
from marketlens.sources.tables import Tables

INTELLIGENCE_FIELDS = ("segment", "churn_risk", "clv_tier", "campaign_priority", "recommended_channel",
                       "recommended_offer")
#: Plan documents that one task writes, about.
PLANS_PER_TASK = 100


class CampaignModel:
    """Goal resolution and the customer intelligence it targets, built once per job.

    The intelligence is read several times (segment sizes, pools, caps,
    members), so it is written to the shared folder once: every later use
    reads the stored columns instead of recomputing the features.
    """

    def __init__(self, spark: SparkSession, base_dir: str, ns: Namespaces = Namespaces(),
                 created_at: Column | None = None, run_type: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.ns = ns
        self.created_at = created_at
        self.run_type = run_type  # only goals that run as this, or all
        self._intel = None
        self._resolved = None
        self._caps = None
        self._selection = None
        self._plans = None

    def intelligence(self) -> DataFrame:
        if self._intel is None:
            customers = CustomerModel(self.spark, self.tables.base_dir, tables=self.tables)
            self._intel = materialiser(self.spark, "intelligence")(customers.columns(*INTELLIGENCE_FIELDS))
        return self._intel

    def resolved(self) -> DataFrame:
        if self._resolved is None:
            resolved = gl.goal_resolution(self.tables.goal_requests)
            if self.run_type is not None:
                # stored first: Spark would put the whole tagging into the filter as well, and can't compile that much code
                resolved = materialiser(self.spark, "resolved-goals")(resolved).where(F.col("run_type") == self.run_type)
            self._resolved = resolved
        return self._resolved

    def scope(self) -> DataFrame:
        return aud.segment_scope(self.resolved(), self.intelligence())

    def caps(self) -> DataFrame:
        if self._caps is None:
            caps = aud.audience_caps(self.resolved(), self.scope(), self.intelligence())
            self._caps = materialiser(self.spark, "audience-caps")(caps)
        return self._caps

    def selection(self) -> DataFrame:
        if self._selection is None:
            sel = aud.audience_selection(self.resolved(), self.scope(), self.intelligence(), self.caps())
            self._selection = materialiser(self.spark, "audience-selection", packed=False)(sel)
        return self._selection

    def members(self) -> DataFrame:
        known, _ = aud.audience_members(self.selection().select("goal_id", "customer_id"), self.intelligence())
        return known

    def modes(self) -> DataFrame:
        return camp.audience_modes(self.members())

    def plans(self) -> DataFrame:
        if self._plans is None:
            plans = camp.campaign_plans(self.resolved(), self.caps(), self.modes())
            self._plans = materialiser(self.spark, "campaign-plans")(plans)
        return self._plans

    def manifest(self) -> DataFrame:
        return camp.manifest_rows(self.selection(), self.plans(), self.created_at, self.ns)


def goal_intents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intent, objective, metric, target segment and matched phrase of every goal."""
    return gl.goal_intents(Tables(spark, base_dir).goal_requests)


def goal_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run type, segment, strategy and requested size of every goal request."""
    return gl.goal_resolution(Tables(spark, base_dir).goal_requests)


def audience_segment_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective segment of each goal, whether it fell back to all customers, and its size."""
    return CampaignModel(spark, base_dir).scope()


def audience_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (goal, customer) pair the goal's intent and segment admit."""
    m = CampaignModel(spark, base_dir)
    return aud.audience_eligibility(m.resolved(), m.scope(), m.intelligence())


def audience_caps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible count, cap and audience size per goal."""
    return CampaignModel(spark, base_dir).caps()


def audience_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The selected customers of every goal with score, priority and rank."""
    return CampaignModel(spark, base_dir).selection()


def audience_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audience size and member counts by segment and priority per goal."""
    m = CampaignModel(spark, base_dir)
    return aud.audience_profile(m.resolved(), m.selection(), m.intelligence())


def audience_members(spark: SparkSession, base_dir: str, lists: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Intelligence rows of supplied (goal_id, customer_id) lists.

    Ids that the intelligence lacks are written apart, and so is a check per goal, which fails if it has any.
    """
    m = CampaignModel(spark, base_dir)
    out = out_dir or work_path(spark, "audience-members")
    lists = materialiser(spark, "audience-lists")(lists.select("goal_id", "customer_id").distinct())
    known, unknown = aud.audience_members(lists, m.intelligence())
    unknown.write.mode("overwrite").parquet(f"{out}/unknown_ids")
    unknown = spark.read.schema(unknown.schema).parquet(f"{out}/unknown_ids")
    aud.membership_checks(lists, unknown).write.mode("overwrite").parquet(f"{out}/checks")
    return known


def audience_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common channel and offer of each goal's audience."""
    return CampaignModel(spark, base_dir).modes()


def campaign_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """One plan per goal with a non-empty audience."""
    return CampaignModel(spark, base_dir).plans()


def communication_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign and communication keys of every selected customer."""
    m = CampaignModel(spark, base_dir)
    return camp.communication_ids(m.selection(), m.plans(), m.ns)


def communication_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One CREATED message per selected customer with the plan's channel, type and message."""
    return CampaignModel(spark, base_dir).manifest().select(*camp.MANIFEST_COLUMNS[:-1])


def write_plan_documents(plans: DataFrame, path: str) -> None:
    """One JSON document per goal.  A plan is small, but making its folder and file takes time, so tasks get few plans each."""
    tasks = max(1, -(-plans.count() // PLANS_PER_TASK))
    plans.repartition(tasks, "goal_id").write.mode("overwrite").partitionBy("goal_id").json(path)


def publish_campaigns(m: CampaignModel, out: str) -> DataFrame:
    """Write the audiences per goal type, a plan document per goal and a manifest per campaign.

    Returns the rows of the manifest as they were made: they come from the few files of the selection, while the written
    manifest has a folder per campaign, each of which takes time to list and open.
    """
    selection = m.selection()
    plans = m.plans()
    # checked before anything is published, so a failure leaves an earlier run's output as it was
    checks = quality.audit_audience_plan(m.resolved(), selection, m.caps(), plans, m.intelligence())
    failed = materialiser(m.spark, "failed-checks")(checks.where(~F.col("passed")))
    if n_failed := failed.count():
        raise ValueError(f"campaign run failed {n_failed} checks, listed in {failed.inputFiles()[0]}")
    audiences = (selection.join(plans.select("goal_id", "goal_type"), "goal_id")
                 .select("goal_type", "goal_id", "customer_id", "selection_score", "campaign_priority"))
    with fine_shuffles(m.spark):
        (rebalanced(audiences, ["goal_type"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("goal_type").parquet(f"{out}/audiences"))
    write_plan_documents(plans, f"{out}/plans")
    manifest = m.manifest()
    with fine_shuffles(m.spark):
        rebalanced(manifest, ["campaign_id"]).write.mode("overwrite").partitionBy("campaign_id").parquet(f"{out}/manifest")
    return manifest


def campaign_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every goal request: audiences per goal type, plan documents, a manifest per campaign, checks.

    Goals with an empty audience get no plan and no messages; the others go on.
    """
    written = publish_campaigns(CampaignModel(spark, base_dir), out_dir or work_path(spark, "campaign-run"))
    return written.select("goal_id", "campaign_id", "communication_id", "customer_id", "channel", "campaign_type",
                          "message", "status", "retry_count", "selection_score")


def cross_sell_offers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish a personal product bundle, channel and message for everyone selected by a cross-sell goal."""
    m = CampaignModel(spark, base_dir, run_type="CROSS_SELL")
    bundles = recommendations_for(m.tables, m.selection().select("customer_id").distinct())
    offers = cross_sell.cross_sell_offers(m.selection(), m.plans(), m.intelligence().select("customer_id", "recommended_channel"), bundles)
    path = f"{out_dir or work_path(spark, 'cross-sell')}/offers"
    offers.write.mode("overwrite").parquet(path)
    return spark.read.schema(offers.schema).parquet(path)


def campaign_goal_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every goal request and publish one record each: plan, audience, messages, measured rates, recommendations.

    Callbacks that can't be used are written apart with the reason.
    """
    m = CampaignModel(spark, base_dir)
    out = out_dir or work_path(spark, "goal-summary")
    manifest = publish_campaigns(m, out)
    callbacks = outcomes.checked_goal_callbacks(m.tables.goal_callbacks)
    callbacks.where("reject_reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/rejected_callbacks")
    summary = outcomes.goal_summary(gl.goal_objectives(m.tables.goal_requests), m.caps(), m.plans(), manifest,
                                    outcomes.goal_receipts(callbacks, m.selection()))
    with fine_shuffles(spark):
        summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.schema(summary.schema).parquet(f"{out}/summary")


def goal_history(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Goal requests that pass the filters of ``goal_outcomes.goal_history``, newest first."""
    requested = Tables(spark, base_dir).goal_requests.select("goal_id", "requested_at")
    return outcomes.goal_history(campaign_goal_summary(spark, base_dir).join(requested, "goal_id"), **filters)


def audit_audience_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-goal checks of audience size, cap, members and plan completeness."""
    m = CampaignModel(spark, base_dir)
    return materialiser(spark, "plan-checks")(
        quality.audit_audience_plan(m.resolved(), m.selection(), m.caps(), m.plans(), m.intelligence()))


def dispatch_gate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the sent-message manifest into sendable rows and rejects, written apart."""
    t = Tables(spark, base_dir)
    gated = materialiser(spark, "gated")(camp.dispatch_gate(t.sent_messages))
    out = out_dir or work_path(spark, "dispatch")
    gated.where(F.col("sendable")).drop("reject_reason", "sendable").write.mode("overwrite").parquet(f"{out}/sendable")
    gated.where(~F.col("sendable")).write.mode("overwrite").parquet(f"{out}/rejected")
    return gated.select("communication_id", "campaign_id", "customer_id", "channel", "reject_reason", "sendable")

