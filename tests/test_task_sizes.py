"""Work on very many rows or documents is shared between tasks (all rows are made up for the test)."""

import glob
import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from marketlens import session
from marketlens.operators import audience
from marketlens.operators.audience import cuts_up_to
from marketlens.operators.orders import valid_order_lines
from marketlens.operators.receipts import normalise_callbacks, valid_receipts
from marketlens.plans.campaigns import write_plan_documents
from marketlens.plans.customers import shopper_lines
from marketlens.sources.tables import SCHEMAS
from tests.test_plans import plan_text


def test_plan_documents_are_written_by_several_tasks(spark, tmp_path):
    plans = spark.range(0, 250, 1, 1).select(F.format_string("GOAL-%03d", "id").alias("goal_id"), F.lit("UPSELL").alias("goal_type"))
    write_plan_documents(plans, f"{tmp_path}/plans")
    files = glob.glob(f"{tmp_path}/plans/goal_id=*/*.json")
    assert len(files) == 250 and len({os.path.basename(f)[:10] for f in files}) == 3


def test_stored_results_of_large_tables_are_grouped_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_SIZE", "64k")  # so that a small table counts as a large one
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(parts, None)
    ids = spark.range(0, 400_000, 1, 4).select(F.sha2(F.col("id").cast("string"), 256).alias("id")).distinct()
    stored = session.materialiser(spark, "test")(ids.withColumn("task", F.spark_partition_id()))
    assert stored.count() == 400_000
    assert stored.select("task").distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get(parts, None) == before


def test_ranges_are_found_by_few_comparisons(spark):
    cuts = [f"C{n:03d}" for n in range(0, 510, 2)]
    for some in ([], cuts[:1], cuts[:7], cuts):
        rows = spark.range(-1, 520).select(F.when(F.col("id") < 0, "A").otherwise(F.format_string("C%03d", "id")).alias("id"))
        got = rows.withColumn("n", cuts_up_to("id", some)).collect()
        assert all(r.n == sum(cut <= r.id for cut in some) for r in got)


def test_stored_rows_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_SIZE", "64k")  # so that a small table counts as a large one
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    store = session.materialiser(spark, "test")
    stored = store(spark.range(0, 400_000, 1, 16).select(F.sha2(F.col("id").cast("string"), 256).alias("id")))
    assert store(stored.withColumn("task", F.spark_partition_id())).select("task").distinct().count() >= 16
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_rows_are_dealt_out_without_being_gathered(spark):
    """Spark sorts a task's rows in memory before it deals them out to more than 200 parts."""
    with session.fine_shuffles(spark):
        assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) <= 200


def test_order_lines_are_dealt_out_before_repeats_are_looked_for(spark):
    lines = valid_order_lines(spark.createDataFrame([], SCHEMAS["order_lines"]).union(
        spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["order_lines"]))), ["customer_id"])
    tree = plan_text(lines).split("\n\n")[0]
    assert tree.rindex("HashAggregate") < tree.index("Exchange")


def test_callback_fields_are_trimmed_once(spark):
    found = valid_receipts(normalise_callbacks(spark.createDataFrame([], SCHEMAS["receipt_callbacks"])))
    assert "trim(trim(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_shoppers_are_not_sent_to_every_task_for_their_lines(spark):
    ids = spark.range(9).select(F.col("id").cast("string").alias("customer_id"))
    lines = ids.select("customer_id", F.col("customer_id").alias("order_id"), F.lit("2026-01-01").alias("order_date"), F.lit(1).alias("quantity"))
    found = shopper_lines(SimpleNamespace(order_lines=lines, shoppers=ids.where("customer_id < 5").union(ids.limit(1))), [])
    assert "Broadcast" not in plan_text(found)
    assert found.count() == 5


def test_audience_members_are_looked_up_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(audience, "MEMBERS_PER_TASK", 100)  # so that a small list counts as a large one
    pairs = spark.range(1000).select(F.lit("G").alias("goal_id"), F.format_string("C%04d", F.col("id") % 500).alias("customer_id"))
    names = ("recommended_channel", "recommended_offer", "campaign_priority", "segment")
    customers = spark.range(400).select(F.format_string("C%04d", "id").alias("customer_id"), *(F.lit("A").alias(n) for n in names))
    known, unknown = audience.audience_members(pairs, customers)
    assert "Broadcast" not in plan_text(known) + plan_text(unknown)
    assert known.count() == 400 and unknown.count() == 100
    assert known.select(F.spark_partition_id()).distinct().count() == 10
