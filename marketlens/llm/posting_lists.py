"""Nearest neighbours of embeddings by cosine, through balanced posting lists.

A bounded sample of the vectors is clustered into centroids.  Every vector is then posted to the list of its nearest
centroid, and boundary vectors also to the next ones that are almost as near, so that a search of one list finds what
lies just across its border.  Lists are balanced in two ways: clusters that are too large are split again when they are
fitted, and a list is dealt into sections of bounded length, so that a vector with very many copies fills sections and
not one task.

A search walks a graph of the centroids, held in memory, and keeps the lists whose centroid is not much further than the
nearest one.  The graph links each centroid to others in every direction, however far: from any centroid there is a way
to any other on which each step comes nearer, also between clusters that lie far apart.  How much further a list may be
is measured: the smallest distance ratio is taken with which sampled vectors find nearly all of their true neighbours in
the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import as_matrix, unit_rows, usable

#: Vectors that the index is fitted on at most, centroids at most, and sampled vectors per centroid.
SAMPLE, MAX_LISTS, PER_LIST = 40_000, 1024, 512
#: Lists that may hold one vector, and how much further than the nearest their centroids may be.
REPLICAS, REPLICA_RATIO = 3, 1.03
#: Rows in a section of a list (about), centroids that a walk leaves at least, and the recall at which the distance ratio is set.
SECTION, BEAM, RECALL = 4096, 16, 0.985


class Index(NamedTuple):
    """What a search needs in memory. Its size is bounded by ``MAX_LISTS``."""
    centroids: np.ndarray
    graph: np.ndarray
    ratio: float


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors and centroids."""
    squares = 1 + (centroids * centroids).sum(axis=1) - 2 * vectors @ centroids.T
    return np.sqrt(np.maximum(squares, 1e-12))


def _balanced_centroids(sample: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Lloyd's algorithm; each round moves the centroids of the smallest clusters into the largest ones."""
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(12):
        nearest = _distances(sample, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = sums / np.maximum(sizes, 1)[:, None]
        order = np.argsort(sizes)
        for small, large in zip(order, order[::-1]):
            if sizes[large] <= 2 * max(len(sample) / lists, 4 * sizes[small]):
                break
            centroids[small] = sample[rng.choice(np.flatnonzero(nearest == large))]
    return centroids


def _linked(between: np.ndarray) -> np.ndarray:
    """For each centroid the ones it is linked to, by the distances between all; rows are filled up with the centroid itself.

    A centroid is linked to another unless one of its nearer links is closer to that other than itself.
    """
    links = []
    for own, distances in enumerate(between):
        found, order = [own], np.argsort(distances)
        order = order[order != own]
        while len(order):
            found.append(order[0])
            order = order[1:][between[order[0], order[1:]] >= distances[order[1:]]]
        links.append(found)
    width = max(map(len, links))
    return np.array([found + found[:1] * (width - len(found)) for found in links])


def search_lists(index: Index, queries: np.ndarray, homes: np.ndarray, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, list) pairs: for each query the lists within the distance ratio, found by walking the centroid graph.

    ``homes`` has for each list the vectors that are nearest to its centroid.  A query whose lists hold fewer than
    ``needed`` of them also gets the next nearest lists, until there are enough or no list is left.

    All queries walk at once.  Each keeps the centroids it has met and goes on from the nearest one that it has not
    left yet, until all that are within the ratio or among the ``BEAM`` nearest have been left.
    """
    n, k = len(queries), len(index.centroids)
    distances = np.full((n, k), np.inf)
    waiting = np.zeros((n, k), dtype=bool)
    start = 0
    distances[:, start] = _distances(queries, index.centroids[start:start + 1])[:, 0]
    waiting[:, start] = True
    active = np.arange(n)
    while len(active):
        open_now = np.where(waiting[active], distances[active], np.inf)
        here = open_now.argmin(axis=1)
        met = np.partition(distances[active], min(BEAM, k) - 1, axis=1)[:, :BEAM]
        nearest_open = open_now[np.arange(len(active)), here]
        going = np.isfinite(nearest_open) & (nearest_open <= np.maximum(met.max(axis=1), index.ratio * met.min(axis=1)))
        active, here = active[going], here[going]
        waiting[active, here] = False
        for neighbour in index.graph[here].T:
            new = np.isinf(distances[active, neighbour])
            rows, columns = active[new], neighbour[new]
            difference = queries[rows] - index.centroids[columns]
            distances[rows, columns] = np.sqrt((difference * difference).sum(axis=1))
            waiting[rows, columns] = True
    chosen = distances <= index.ratio * distances.min(axis=1, keepdims=True)
    short = np.flatnonzero(chosen @ homes < needed)
    order = np.argsort(_distances(queries[short], index.centroids), axis=1)
    before = np.cumsum(homes[order], axis=1) - homes[order]
    rows, places = np.nonzero(before < needed)
    chosen[short[rows], order[rows, places]] = True
    return np.nonzero(chosen)


def _posted(index: Index, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, list, is nearest): the nearest list and, for boundary vectors, the next ones."""
    distances = _distances(vectors, index.centroids)
    width = min(REPLICAS, distances.shape[1])
    nearest = np.argpartition(distances, width - 1, axis=1)[:, :width]
    far = np.take_along_axis(distances, nearest, axis=1)
    rows, places = np.nonzero(far <= REPLICA_RATIO * far.min(axis=1, keepdims=True))
    return rows, nearest[rows, places], places == far.argmin(axis=1)[rows]


def fit_index(sample: np.ndarray, neighbours: int, seed: int = 0) -> Index:
    """Centroids, their graph and the distance ratio, from unit vectors."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(sample, axis=0)
    lists = int(np.clip(len(distinct) // PER_LIST, 1, MAX_LISTS))
    centroids = _balanced_centroids(distinct, lists, rng)
    between = np.stack([np.sqrt(((centroids - c) ** 2).sum(axis=1)) for c in centroids])
    index = Index(centroids, _linked(between), 1.0)
    trial = distinct[rng.choice(len(distinct), min(200, len(distinct)), replace=False)]
    products = trial @ distinct.T
    wanted = np.argsort(-products, axis=1)[:, 1:neighbours + 1]
    rows, lists_of, _ = _posted(index, distinct)
    held = np.zeros((len(distinct), lists), dtype=bool)
    held[rows, lists_of] = True
    relative = _distances(trial, centroids)
    relative /= relative.min(axis=1, keepdims=True)
    needed = np.sort(np.where(held[wanted], relative[:, None, :], np.inf).min(axis=2).ravel())
    ratio = needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))] if len(needed) else 1.0
    return index._replace(ratio=float(ratio) + 1e-9)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:count]


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of a vector with rows, in an order of summation that does not depend on the other rows."""
    return np.einsum("ij,j->i", b, a) / np.sqrt(np.einsum("ij,ij->i", b, b) * np.dot(a, a))


def nearest_neighbours(vectors: DataFrame, is_query: Column, store: Callable[[DataFrame], DataFrame], neighbours: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its nearest other rows, by cosine in double precision.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; all other rows are candidates, and ties go to the
    smaller vec_id.  Vectors without a direction (null, all zero, or with a null or non-finite component) and those of
    another size than most take no part.  If fewer candidates are found than asked for, all are returned.
    """
    rows = store(vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("is_query"), F.size("embedding").alias("size")))
    sizes = rows.groupBy("size").count().orderBy(F.desc("count"), "size").limit(1).collect()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sizes:
        return empty
    rows = rows.where(F.col("size") == sizes[0]["size"]).drop("size")
    # the smallest hashes are a sample that does not depend on how the rows are stored
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    index = fit_index(unit_rows(as_matrix(sample)), neighbours)

    kind = f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, list int"

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                row, place, home = _posted(index, unit_rows(as_matrix(batch["embedding"])))
                yield batch.iloc[row].assign(list=place, home=home)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                row, place = search_lists(index, unit_rows(as_matrix(part["embedding"])), homes, neighbours + 1)
                yield part.iloc[row].assign(list=place)

    posted = store(rows.select("vec_id", "embedding").mapInPandas(post, f"{kind}, home boolean"))
    homes = np.zeros(len(index.centroids), dtype=np.int64)
    for row in posted.where("home").groupBy("list").count().collect():
        homes[row["list"]] = row["count"]
    asked = store(rows.where("is_query").select("vec_id", "embedding").mapInPandas(ask, kind))
    # both sides of a list are dealt into parts of bounded length, and each part meets each of the other side
    parts = store(posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / SECTION).cast("int").alias("sections")).join(
        asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / SECTION).cast("int").alias("blocks")), "list"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["list", "section", "block"]
    held = posted.join(parts, "list").withColumn("section", own("sections")).withColumn("block", every("blocks")).select(*key, "vec_id", "embedding")
    asking = asked.join(parts, "list").withColumn("block", own("blocks")).withColumn("section", every("sections")).select(*key, "vec_id", "embedding")

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            vectors, ids = as_matrix(candidates["embedding"]), candidates["vec_id"].to_numpy()
            asked_vectors, unit = as_matrix(queries["embedding"]), unit_rows(vectors)
            for start in range(0, len(queries), 256):
                products = unit_rows(asked_vectors[start:start + 256]) @ unit.T
                for query, vector, row in zip(queries["vec_id"].to_numpy()[start:], asked_vectors[start:], products):
                    row[ids == query] = -np.inf
                    least = np.partition(row, -neighbours)[-neighbours] if len(row) > neighbours else -2.0
                    near = np.flatnonzero(row >= max(least - 1e-9, -2.0))
                    scores = cosine(vector, vectors[near])
                    best = _best(ids[near], scores, neighbours)
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    scored = (held.groupBy(*key).cogroup(asking.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double")
              .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))  # a boundary vector is met in several lists
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
