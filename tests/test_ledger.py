"""The shared ledger store and the tables that follow it (all receipts are made up for the test)."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.operators import receipts as rc
from marketlens.plans import streams
from marketlens.sources import ledger as store
from marketlens.sources import ledger_views
from marketlens.sources.numbered import numbers
from marketlens.sources.tables import LEDGER_SCHEMA, SCHEMAS
from tests.compare import spark_rows
from tests.test_plans import plan_text

DAY = datetime(2026, 3, 1, 23, 30)


def receipts(spark, numbers_of, day=DAY):
    return spark.createDataFrame([(f"R{i}", f"M{i % 4}", "C", "DELIVERED", day + timedelta(days=i % 3)) for i in numbers_of], LEDGER_SCHEMA)


def test_two_writers_with_the_same_receipts_leave_each_once(spark, tmp_path, monkeypatch):
    """The second writer commits after the first has checked the ledger and before it publishes."""
    path, publish, waiting = str(tmp_path / "ledger"), store.publish, [receipts(spark, range(5, 12))]

    def interrupted(*args):
        if waiting:
            assert store.append_receipts(spark, path, waiting.pop()) == 7
        return publish(*args)
    monkeypatch.setattr(store, "publish", interrupted)
    assert store.append_receipts(spark, path, receipts(spark, range(8))) == 5
    assert sorted(r.receipt_id for r in store.read_ledger(spark, path).collect()) == sorted(f"R{i}" for i in range(12))
    assert numbers(spark, path, store.COMMIT) == [0, 1]
    assert store.append_receipts(spark, path, receipts(spark, range(12))) == 0


def test_an_append_reads_only_the_dates_it_touches(spark, tmp_path):
    path = str(tmp_path / "ledger")
    store.append_receipts(spark, path, receipts(spark, range(9)))
    held = store.read_commits(spark, path).where(F.col("event_day").isin([20513])).select("receipt_id")
    assert "PartitionFilters: [isnotnull(commit" in plan_text(held) and "(event_day" in plan_text(held)
    assert len(list((tmp_path / "ledger" / "commit=0").glob("event_day=*"))) == 3


def callbacks(spark, landing, batches):
    for i, rows in enumerate(batches):
        made = [(m, "C1", event, f"2026-01-{day:02d}T10:00:00Z", datetime(2026, 1, 20, i)) for m, event, day in rows]
        spark.createDataFrame(made, SCHEMAS["receipt_callbacks"]).coalesce(1).write.mode("append").parquet(landing)


def test_late_callbacks_count_once_without_any_state(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    batches = [[("M1", "DISPATCHED", 1)], [("M1", "DELIVERED", 15)], [("M1", "DISPATCHED", 1), ("M1", "OPENED", 2)], [("M1", "OPENED", 2)]]
    callbacks(spark, landing, batches)
    found = streams.ingest_ledger(spark, landing, state, files_per_batch=1)
    assert sorted(r.event for r in found.collect()) == ["DELIVERED", "DISPATCHED", "OPENED"]
    # nothing but offsets and commits: there is no state store to grow
    assert "state" not in os.listdir(f"{state}/checkpoint/ledger")


@pytest.mark.parametrize("job", [streams.track_latest_status, streams.track_campaign_funnel, streams.track_event_traces])
def test_views_survive_a_stop_while_they_are_folded(spark, tmp_path, monkeypatch, job):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first = [[("M1", "DISPATCHED", 1), ("M2", "DISPATCHED", 1)], [("M1", "DELIVERED", 2)]]
    for rows in first:
        callbacks(spark, landing, [rows])
        before = spark_rows(job(spark, landing, state, fold_after=9))
    view = next(f"{state}/{v}" for v in ("status", "funnel", "traces") if v in job.__name__)
    assert not os.path.exists(view)

    def stopped(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ledger_views, "publish", stopped)
        job(spark, landing, state, fold_after=2)
    assert numbers(spark, view, "snapshot") == []
    assert spark_rows(job(spark, landing, state, fold_after=2)) == before and numbers(spark, view, "snapshot") == [1]
    callbacks(spark, landing, [[("M1", "OPENED", 3), ("M2", "FAILED", 3), ("M1", "DELIVERED", 2)]])
    folded = job(spark, landing, state, fold_after=1)
    # a folded view reads its snapshot and no commit
    assert all("/snapshot=2/" in f for f in folded.inputFiles())
    fresh = job(spark, landing, str(tmp_path / "other"), fold_after=9)
    assert spark_rows(folded) == spark_rows(fresh)


def test_status_keys_keep_the_order_of_stage_time_and_failure(spark):
    times = [datetime(1, 1, 2), datetime(1970, 1, 1), datetime(2026, 1, 1, 0, 0, 0, 1), datetime(9999, 12, 30)]
    rows = [(f"{e}{i}", f"{e}{i}", "C", e, t) for e in rc.EVENTS for i, t in enumerate(times)]
    keys = spark.createDataFrame(rows, LEDGER_SCHEMA).withColumn("key", rc.status_key()).collect()
    ranks = dict(rc.EVENT_STAGES)
    assert [r.receipt_id for r in sorted(keys, key=lambda r: r.key)] == [r.receipt_id for r in sorted(
        keys, key=lambda r: (ranks[r.event], r.event_timestamp, r.event == "FAILED"))]
    status = rc.latest_status(spark.createDataFrame(rows, LEDGER_SCHEMA))
    assert all((r.status, r.status_at) == (r.communication_id[:-1], times[int(r.communication_id[-1])]) for r in status.collect())
    assert "Sort" not in plan_text(status)
