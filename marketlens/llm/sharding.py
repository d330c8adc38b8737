"""Shards of nearly equal size in bytes, with equal texts kept together.

Equal texts form atomic groups, ordered by the hash of their text.  A shard is a contiguous run of groups, and the
largest shard is as small as any contiguous cut allows: the smallest feasible capacity is found by binary search, each
candidate being checked greedily, and the groups are cut there.

The group sizes of a large corpus don't fit the driver.  The search therefore runs on sizes summed by leading digits
of the hash.  Inside such a cell the greedy check knows only a lower and an upper bound of where a shard can end, so
the search yields a lower and an upper bound of the capacity; the few cells that make the difference are split by
further digits until both bounds meet.  What reaches the driver depends on the number of shards, not on the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.numbering import number_within

#: Hash digits of the first cells, and by how many more a cell is split.
FIRST_DIGITS, MORE_DIGITS, ALL_DIGITS = 3, 2, 32
#: Orders null texts, which have no hash, as one group.
NULL_KEY = "0" * ALL_DIGITS


class Cells:
    """Sizes of consecutive runs of groups. A cell of one group can't be cut, others can be split further."""

    def __init__(self, cells: list[tuple[str, int, int]]):
        self.cells = sorted(cells)
        self.ends = [0, *accumulate(size for _, size, _ in self.cells)]
        self.total = self.ends[-1]

    def known_end(self, at: int) -> int:
        """The last boundary between cells that is not beyond ``at``."""
        return self.ends[bisect_right(self.ends, at) - 1]

    def possible_end(self, at: int) -> int:
        """The furthest place up to ``at`` where a boundary between groups may be."""
        if at >= self.total:
            return self.total
        k = bisect_right(self.ends, at) - 1
        return at if self.cells[k][2] > 1 else self.ends[k]

    def path(self, end: Callable[[int], int], capacity: int, shards: int) -> list[int]:
        """Where the shards end if each one is filled greedily."""
        at, ends = 0, []
        for _ in range(shards):
            at = end(at + capacity)
            ends.append(at)
        return ends

    def capacity(self, end: Callable[[int], int], shards: int) -> int:
        """The smallest capacity with which greedy filling places everything."""
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.path(end, middle, shards)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def unclear(self, shards: int) -> list[str]:
        """Cells that must be split before the cuts are certain: none when they are."""
        low, high = self.capacity(self.possible_end, shards), self.capacity(self.known_end, shards)
        spans = [(self.total * i // shards,) * 2 for i in range(1, shards)]
        if low < high:
            spans += zip(self.path(self.known_end, low, shards), self.path(self.possible_end, high, shards))
        found = set()
        for first, last in spans:
            for k in range(max(0, bisect_right(self.ends, first) - 1), min(len(self.cells), bisect_left(self.ends, last) + 1)):
                if self.cells[k][2] > 1:
                    found.add(self.cells[k][0])
        return sorted(found)

    def cuts(self, shards: int) -> list[str]:
        """The hash digits at which each shard but the first begins; as even as the best capacity allows."""
        capacity = self.capacity(self.known_end, shards)
        earliest = [self.total]
        for _ in range(shards - 1):
            earliest.append(self.ends[bisect_left(self.ends, max(0, earliest[-1] - capacity))])
        earliest.reverse()
        at, starts = 0, []
        for i in range(1, shards):
            latest = self.known_end(at + capacity)
            even = self.total * i // shards
            below = self.known_end(even)
            above = self.ends[bisect_left(self.ends, even)]
            at = min(max(below if even - below <= above - even else above, earliest[i - 1], at), latest)
            k = bisect_left(self.ends, at)
            starts.append(self.cells[k][0] if k < len(self.cells) else "~")
        return starts


def _sizes(groups: DataFrame, digits: int, within: list[str] | None = None) -> list[tuple[str, int, int]]:
    if within is not None:
        groups = groups.where(F.substring("key", 1, len(within[0])).isin(within))
    cells = groups.groupBy(F.substring("key", 1, digits).alias("cell")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return [(r.cell, r["size"], r.n) for r in cells.collect()]


def minimax_cuts(groups: DataFrame, shards: int) -> list[str]:
    """Where to cut ``groups`` (key: hash digits, size) so that the largest of ``shards`` runs is as small as possible."""
    cells = Cells(_sizes(groups, FIRST_DIGITS))
    while wanted := cells.unclear(shards):
        kept = [c for c in cells.cells if c[0] not in set(wanted)]
        for digits in {len(c) for c in wanted}:
            kept += _sizes(groups, min(ALL_DIGITS, digits + MORE_DIGITS), [c for c in wanted if len(c) == digits])
        cells = Cells(kept)
    return cells.cuts(shards)


def shard_by_bytes(documents: DataFrame, store: Callable[[DataFrame], DataFrame], shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): each document's shard and its place there.

    ``size`` is the text's UTF-8 length plus 1, so documents without text count too; null and empty texts have size 1
    and the checksum 0, and are two groups.  Equal texts share a shard, even if together they exceed an even share.
    Slots count from 0 without gaps.  An empty table gives an empty result; other columns are left out.
    """
    sized = store(documents.select(
        "doc_id", F.coalesce(F.md5("text"), F.lit(NULL_KEY)).alias("key"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32")))
    groups = store(sized.groupBy("key").agg(F.sum("size").alias("size")))
    starts = minimax_cuts(groups, shards)
    shard = sum((F.when(F.col("key") >= start, 1).otherwise(0) for start in starts), F.lit(0))
    placed = sized.withColumn("shard", shard.cast("int"))
    return number_within(placed, "shard", ["key", "doc_id"], "slot").drop("key")
