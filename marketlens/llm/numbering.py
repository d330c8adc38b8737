"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 256


def number_within(rows: DataFrame, group: str, order: list[str], name: str, slices: int = SLICES) -> DataFrame:
    """``rows`` with a long column ``name`` that counts 0, 1, 2, ... within each value of ``group``.

    A window over the whole group would gather a large group in one task.  Here each group is dealt into ``slices`` by
    a hash of the ``order`` columns; a slice numbers its own rows and starts where the smaller slices end.  ``order``
    should tell the rows of a group apart; rows that it can't tell apart get different numbers in any order.
    """
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .select("_group", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    own = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1
    return (dealt.withColumn("_own", own)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part")))
            .withColumn(name, F.col("_own") + F.col("_start"))
            .drop("_group", "_part", "_slice", "_own", "_start"))
