"""Receipt ledger, status and funnel on small hand-made callback logs (all rows are made up for the test)."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from marketlens.operators import receipts as rc
from marketlens.plans import measurement
from marketlens.sources.tables import SCHEMAS

PATHS = {
    "EMAIL": [["DELIVERED", "OPENED", "CLICKED"], ["DELIVERED", "OPENED"], ["FAILED"]],
    "SMS": [["DELIVERED", "READ", "CLICKED"], ["DELIVERED"]],
    "PUSH": [["DELIVERED", "OPENED"], ["FAILED"]],
    "WHATSAPP": [["DELIVERED", "READ", "CLICKED"], ["DELIVERED", "READ"], ["DELIVERED"]],
}


def _funnel_fixture(spark):
    callbacks, manifest = [], []
    start = datetime(2026, 1, 1, 12, 0, 0)
    n = 0
    for channel, paths in PATHS.items():
        for path in paths:
            n += 1
            comm = f"COMM-T{n:02d}"
            manifest.append((comm, "CAMP-T", f"CUST{n}", channel, "Upsell", "Hi Offer: X", "CREATED", 0, start))
            for i, event in enumerate(["DISPATCHED", *path]):
                ts = (start + timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%SZ")
                callbacks.append((comm, "CAMP-T", event, ts, start + timedelta(minutes=i)))
    cb = spark.createDataFrame(callbacks, SCHEMAS["receipt_callbacks"])
    sent = spark.createDataFrame(manifest, SCHEMAS["sent_messages"])
    return cb, sent


def test_rerunning_callbacks_adds_nothing(spark):
    cb, _ = _funnel_fixture(spark)
    doubled = cb.unionByName(cb).unionByName(cb.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY")))
    assert rc.receipt_ledger(doubled).count() == 29
    assert rc.new_receipts(rc.receipt_ledger(doubled), rc.receipt_ledger(cb)).count() == 0


def test_latest_status_ignores_arrival_order_and_later_lower_stages(spark):
    def t(second):
        return f"2026-01-01T12:00:{second:02d}Z"

    arrive = datetime(2026, 1, 2)
    rows = [
        ("M1", "DISPATCHED", t(0)), ("M1", "DELIVERED", t(1)), ("M1", "OPENED", t(2)), ("M1", "CLICKED", t(3)),
        ("M2", "DISPATCHED", t(0)), ("M2", "FAILED", t(1)),
        ("M3", "DISPATCHED", t(0)), ("M3", "DELIVERED", t(1)), ("M3", "READ", t(2)),
        ("M4", "CLICKED", t(3)), ("M4", "DELIVERED", t(1)), ("M4", "OPENED", t(2)),
        ("M5", "CLICKED", t(3)), ("M5", "OPENED", t(9)),
        ("M6", "DELIVERED", t(5)), ("M6", "FAILED", t(5)),
    ]
    cb = spark.createDataFrame([(m, "C", e, ts, arrive) for m, e, ts in rows], SCHEMAS["receipt_callbacks"])
    got = {r.communication_id: r.status for r in rc.latest_status(rc.receipt_ledger(cb)).collect()}
    assert got == {"M1": "CLICKED", "M2": "FAILED", "M3": "READ", "M4": "CLICKED", "M5": "CLICKED", "M6": "FAILED"}


def test_invalid_callbacks_are_quarantined_with_reasons(spark):
    now = datetime(2026, 1, 2)
    rows = [("", "C", "DISPATCHED", "2026-01-01T00:00:00Z", now), ("M", " ", "DISPATCHED", "2026-01-01T00:00:00Z", now),
            ("M", "C", "BOUNCED", "2026-01-01T00:00:00Z", now), ("M", "C", "read\t", "  ", now),
            ("M", "C", "read\t", "not-a-time", now), ("M", "C", None, "2026-01-01T00:00:00Z", now),
            (" M ", "C", " read\t", " 2026-01-01T00:00:00Z ", now)]
    norm = rc.normalise_callbacks(spark.createDataFrame(rows, SCHEMAS["receipt_callbacks"]))
    reasons = [r.reject_reason for r in norm.collect()]
    assert reasons == ["BLANK_COMMUNICATION_ID", "BLANK_CAMPAIGN_ID", "UNKNOWN_EVENT", "BLANK_TIMESTAMP",
                       "BAD_TIMESTAMP", "BLANK_EVENT", None]
    good = rc.valid_receipts(norm).first()
    assert (good.communication_id, good.event) == ("M", "READ")


def test_event_traces_order_by_time_then_stage(spark):
    now = datetime(2026, 1, 2)
    rows = [("M", "C", "OPENED", "2026-01-01T00:00:05Z", now), ("M", "C", "DISPATCHED", "2026-01-01T00:00:00Z", now),
            ("M", "C", "FAILED", "2026-01-01T00:00:01Z", now), ("M", "C", "DELIVERED", "2026-01-01T00:00:01Z", now)]
    tr = rc.event_traces(rc.receipt_ledger(spark.createDataFrame(rows, SCHEMAS["receipt_callbacks"]))).first()
    assert (tr.path, tr.events) == ("DISPATCHED > DELIVERED > FAILED > OPENED", 4)


def test_repeated_ingest_leaves_ledger_and_quarantine_alone(spark, data_root, tmp_path):
    path = str(tmp_path / "ledger")
    sizes = []
    for _ in range(2):
        ledger = measurement.receipt_ledger_ingest(spark, os.path.join(data_root, "odd"), path)
        sizes.append((ledger.count(), spark.read.parquet(f"{path}-quarantine").count()))
    assert sizes[0] == sizes[1]
    assert min(sizes[0]) > 0


def test_measured_campaigns_count_the_ledgers_messages(spark, data_root):
    base = os.path.join(data_root, "odd")
    cols = ["campaign_id", "total_communications", "total_receipts"]
    measured = measurement.campaign_measurement(spark, base)
    funnel = measurement.campaign_funnel(spark, base).where("campaign_id IS NOT NULL")
    assert sorted(measured.where("total_receipts > 0").select(*cols).collect()) == sorted(funnel.select(*cols).collect())
    assert measured.where("total_receipts = 0 AND (total_communications > 0 OR size(recommendations) > 0)").count() == 0
