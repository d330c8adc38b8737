"""Session settings that hold for one step only."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Whole texts that Python workers get at a time: a batch lies in memory several times over.
FEW_TEXTS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]):
    """Apply ``wanted`` for the time of a block, which has to run what depends on it."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
