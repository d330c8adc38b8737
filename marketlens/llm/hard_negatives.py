"""Hard negatives: for each anchor and each of its nearest rows of the same label, rows of another label that score
almost as high.

The rows are packed into R-trees by sort-tile-recursive packing: sorted by label and the coordinate that varies most,
cut into slabs, each slab sorted by the next coordinate and cut again, until a tile fits a leaf.  A node keeps the
smallest and largest value of each coordinate, so its interval for the inner product with an anchor is the sum of the
intervals of the coordinates.

A search takes the most promising node first.  It passes over nodes of the wrong label, nodes whose interval misses
every score window, and nodes that stay strictly below the worst row already held by each full list.  Nodes that can
only tie are searched, since ties go to the smaller id.  Nothing is approximated.

Spark cuts the table into trees of bounded size.  A task holds one tree at a time and lets the anchors stream past it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import as_matrix

#: Rows in a leaf and children of a node.
LEAF, FANOUT = 64, 8
#: Rows in a tree: at least and at most (about). Between them, a table has about 1000 trees.
SMALL_TREE, LARGE_TREE, TREES = 4096, 100_000, 1000


class Tree(NamedTuple):
    """Rows in the order of their leaves, and nodes with the root first."""
    ids: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    labels: np.ndarray  # smallest and largest label of each node
    children: list[range]  # nodes, or rows for a leaf
    is_leaf: np.ndarray


def _tiles(rows: np.ndarray, members: np.ndarray, coordinates: np.ndarray, leaf: int) -> Iterator[np.ndarray]:
    """``members`` in tiles of at most ``leaf`` rows that lie close together in ``coordinates``."""
    pages = -(-len(members) // leaf)
    if pages <= 1:
        yield members
        return
    ordered = members[np.argsort(rows[members, coordinates[0]], kind="stable")]
    slabs = pages if len(coordinates) == 1 else int(np.ceil(pages ** (1 / len(coordinates))))
    width = -(-pages // slabs) * leaf
    for start in range(0, len(ordered), width):
        yield from _tiles(rows, ordered[start:start + width], coordinates[1:] if len(coordinates) > 1 else coordinates, leaf)


def pack(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, leaf: int = LEAF, fanout: int = FANOUT) -> Tree:
    """An R-tree over at least one row, with leaves of one label each."""
    pages = max(2, len(rows) // leaf)
    coordinates = np.argsort(-rows.var(axis=0))[:int(np.ceil(np.log2(pages)))]  # at least two slabs for each
    tiles = [t for label in np.unique(labels) for t in _tiles(rows, np.flatnonzero(labels == label), coordinates, leaf)]
    order = np.concatenate(tiles)
    ends = np.cumsum([len(t) for t in tiles])
    levels = [[(rows[t].min(axis=0), rows[t].max(axis=0), labels[t[0]], labels[t[0]], range(end - len(t), end)) for t, end in zip(tiles, ends)]]
    while len(levels[-1]) > 1:
        below = levels[-1]
        groups = [below[i:i + fanout] for i in range(0, len(below), fanout)]
        levels.append([(np.min([n[0] for n in g], axis=0), np.max([n[1] for n in g], axis=0), min(n[2] for n in g), max(n[3] for n in g),
                        range(i * fanout, i * fanout + len(g))) for i, g in enumerate(groups)])
    levels.reverse()
    starts = np.cumsum([0, *map(len, levels)])
    nodes = [node for level in levels for node in level]
    children = [n[4] if depth == len(levels) - 1 else range(n[4].start + starts[depth + 1], n[4].stop + starts[depth + 1])
                for depth, level in enumerate(levels) for n in level]
    return Tree(ids[order], rows[order], np.array([n[0] for n in nodes]), np.array([n[1] for n in nodes]),
                np.array([n[2:4] for n in nodes]), children, np.arange(len(nodes)) >= starts[-2])


def intervals(tree: Tree, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each anchor can have in each node."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ tree.low.T + down @ tree.high.T, up @ tree.high.T + down @ tree.low.T


def search(tree: Tree, own_id: int, label: int, anchor: np.ndarray, least: np.ndarray, greatest: np.ndarray,
           windows: list[tuple[float, float]], count: int, same_label: bool) -> list[list[tuple[int, int]]]:
    """For each score window its first ``count`` (score, id): highest scores first, ties by smaller id.

    Only rows of the anchor's label count, or with ``same_label`` false only those of others; the anchor itself never
    does.  ``least`` and ``greatest`` are its intervals.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    floor = [low for low, _ in windows]  # rises to the worst row held once a list is full

    def matters(node: int) -> bool:
        low_label, high_label = tree.labels[node]
        if not (low_label <= label <= high_label if same_label else low_label != label or high_label != label):
            return False
        return any(greatest[node] >= bottom and least[node] <= top for bottom, (_, top) in zip(floor, windows))

    queue = [(-greatest[0], 0)]
    while queue:
        _, node = heapq.heappop(queue)
        if not matters(node):
            continue
        inside = tree.children[node]
        if not tree.is_leaf[node]:
            for child in inside:
                if matters(child):
                    heapq.heappush(queue, (-greatest[child], child))
            continue
        scores, ids = tree.rows[inside.start:inside.stop] @ anchor, tree.ids[inside.start:inside.stop]
        for k, (_, top) in enumerate(windows):
            good = np.flatnonzero((scores >= floor[k]) & (scores <= top) & (ids != own_id))
            if len(good):
                merged = sorted([*found[k], *zip(scores[good].astype(int).tolist(), ids[good].tolist())], key=lambda x: (-x[0], x[1]))
                found[k] = merged[:count]
                if len(merged) >= count:
                    floor[k] = found[k][-1][0]
    return found


def window_of(score: int, low: int, high: int) -> tuple[int, int]:
    """The whole numbers from ``low`` to ``high`` percent of a positive's score; for a negative score there are none."""
    return -(-low * score // 100), high * score // 100


def _stream_past(trees: DataFrame, asking: DataFrame, count: int, percent: tuple[int, int] | None) -> DataFrame:
    """(anchor_id, positive_id, positive_score, found_id, score): the answers of every tree to those who ask it.

    Without ``percent`` the search is for positives, and positive_id and positive_score are null.
    """
    number = asking.select("tree").distinct().count()
    if not number:
        return trees.sparkSession.createDataFrame([], "anchor_id long, positive_id long, positive_score long, found_id long, score long")
    both = (trees.withColumns({"asks": F.lit(False), "positives": F.lit(None).cast("array<struct<score:bigint,id:bigint>>")})
            .unionByName(asking.withColumn("asks", F.lit(True))))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, tree, held = None, None, []
        for batch in batches:
            out = []
            for (number, asks), part in batch.groupby(["tree", "asks"], sort=False):
                if number != current:
                    current, tree, held = number, None, []
                if not asks:  # the rows of a tree come before its anchors
                    held.append((part["vec_id"].to_numpy(), part["label"].to_numpy(), as_matrix(part["vector"])))
                    continue
                if tree is None:
                    if not held:
                        continue
                    tree, held = pack(*(np.concatenate(x) for x in zip(*held))), []
                anchors = as_matrix(part["vector"])
                for own, label, anchor, positives, least, greatest in zip(part["vec_id"], part["label"], anchors, part["positives"], *intervals(tree, anchors)):
                    pairs = [(None, None)] if percent is None else [(p["id"], p["score"]) for p in positives]
                    windows = [(-np.inf, np.inf)] if percent is None else [window_of(score, *percent) for _, score in pairs]
                    for (positive, top), rows in zip(pairs, search(tree, own, label, anchor, least, greatest, windows, count, percent is None)):
                        out += [(own, positive, top, i, score) for score, i in rows]
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "found_id", "score"]).astype(
                {"positive_id": "Int64", "positive_score": "Int64"})

    return (both.repartition(number, "tree").sortWithinPartitions("tree", "asks")
            .mapInPandas(answer, "anchor_id long, positive_id long, positive_score long, found_id long, score long"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, store: Callable[[DataFrame], DataFrame], positives: int = 5,
                   negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, vector) rows.

    ``vector`` holds whole numbers.  The positives of an anchor are its first rows of the same label by inner product;
    the negatives of a positive are the first rows of other labels that score from ``low`` to ``high`` percent of it.
    Ties go to the smaller vec_id, and if there are fewer rows, all of them count.  Rows without id, label or vector
    or with a null in the vector, and those of another size than most, take no part; rows that share an id count once.
    An empty table gives an empty result.  Inner products have to stay below 2^53 to be exact.
    """
    complete = F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    rows = store(vectors.where(F.col("vec_id").isNotNull() & complete).groupBy("vec_id")
                 .agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("size")))
    sizes = rows.groupBy("size").count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    width, total = sizes[0]["size"], sizes[0]["count"]
    rows = rows.where(F.col("size") == width).drop("size")
    spread = rows.agg(*(F.var_pop(F.get("vector", F.lit(i)).cast("double")).alias(str(i)) for i in range(width))).first()
    widest = max(range(width), key=lambda i: spread[i])
    number = -(-total // min(LARGE_TREE, max(SMALL_TREE, total // TREES)))
    # stored, so that a task that is run again finds every row in the same tree
    trees = store(rows.repartitionByRange(number, "label", F.get("vector", F.lit(widest)), "vec_id").withColumn("tree", F.spark_partition_id()))

    anchors = store(trees.where(is_anchor).drop("tree"))
    none = F.lit(None).cast("array<struct<score:bigint,id:bigint>>")
    own = anchors.join(trees.select("label", "tree").distinct(), "label").withColumn("positives", none)
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    best = (_stream_past(trees, own, positives, None).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("score", F.col("found_id").alias("id"))).alias("positives")))
    asking = store(anchors.join(best, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    everywhere = asking.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees.agg(F.max("tree")).first()[0]))))
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return (_stream_past(trees, everywhere, negatives, (low, high)).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
