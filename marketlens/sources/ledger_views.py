"""Tables that follow the receipt ledger, kept up to date from its new commits.

A view is a snapshot of an aggregate, numbered by the last commit that it covers, and what has come since.  Reading it
costs one snapshot and a few commits, however many appends there were.  When enough commits have gathered, they are
folded into the next snapshot.  A snapshot is published whole, so a stop on the way leaves the earlier one in place;
each commit lies in exactly one snapshot or after it, so no receipt is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from marketlens.sources.ledger import COMMIT, read_commits
from marketlens.sources.numbered import numbers, publish, staging_path

SNAPSHOT = "snapshot"
#: Commits that are read along with a snapshot before they are folded into the next one.
FOLD_AFTER = 8


def read_view(spark: SparkSession, ledger: str, view: str, keys: Sequence[str], measures: Callable[[], list[Column]],
              merged: Callable[[], list[Column]], fold_after: int = FOLD_AFTER) -> DataFrame:
    """The ``measures`` of all ledger receipts by ``keys``.

    ``merged`` puts the measures of a snapshot and of newer receipts together, under the same names.
    """
    covered = max(numbers(spark, view, SNAPSHOT), default=-1)
    new = [n for n in numbers(spark, ledger, COMMIT) if n > covered]
    last = new[-1] if new else covered
    found = read_commits(spark, ledger, after=covered).where(f"{COMMIT} <= {last}").groupBy(*keys).agg(*measures())
    if covered >= 0:
        held = spark.read.schema(found.schema).parquet(f"{view}/{SNAPSHOT}={covered}")
        found = held.unionByName(found).groupBy(*keys).agg(*merged()) if new else held
    if len(new) >= fold_after:
        staged = staging_path(view)
        found.write.parquet(staged)
        publish(spark, staged, view, SNAPSHOT, last)  # if another reader was first, its snapshot holds the same
        found = spark.read.schema(found.schema).parquet(f"{view}/{SNAPSHOT}={last}")
    return found
