"""Streams over landed callback files, stopped and restarted midway, equal their batch twins."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from marketlens.plans import streams
from marketlens.sources.tables import SCHEMAS


def land_halves(callbacks, landing):
    """Land the earlier-arriving half of the callbacks now; return a function that lands the rest."""
    cut = callbacks.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = (F.col("received_at") <= F.lit(cut)) | F.col("received_at").isNull()
    callbacks.where(early).write.mode("append").parquet(landing)
    return lambda: callbacks.where(~early).write.mode("append").parquet(landing)


def test_a_late_lower_stage_never_lowers_the_status(spark, tmp_path):
    landing = str(tmp_path / "landing")
    first = [("M1", "C1", "OPENED", "2026-01-01T10:00:00Z", datetime(2026, 1, 1, 10, 0, 1))]
    late = [("M1", "C1", "DELIVERED", "2026-01-01T09:00:00Z", datetime(2026, 1, 2)),
            ("M1", "C1", " dispatched\t", "2026-01-01T08:00:00Z", datetime(2026, 1, 3))]
    spark.createDataFrame(first, SCHEMAS["receipt_callbacks"]).write.mode("append").parquet(landing)
    state = str(tmp_path / "state")
    assert streams.track_latest_status(spark, landing, state).first().status == "OPENED"
    spark.createDataFrame(late, SCHEMAS["receipt_callbacks"]).write.mode("append").parquet(landing)
    row = streams.track_latest_status(spark, landing, state).first()
    assert (row.status, row.stage_rank) == ("OPENED", 3)
