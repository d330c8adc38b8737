"""Embedding operators against a comparison of all pairs."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import embedding_dedup, posting_lists
from marketlens.session import materialiser, ship_library


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: random ones, copies, near copies, and ones without a direction."""
    ship_library(spark)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 12))
    rows = [*base, *(base[:10] + rng.normal(size=(10, 12)) * 0.04), *[base[0]] * 8, *(base[5:8] * 3)]
    table = [(i, list(map(float, v)), i % 2 if i < 60 else (i - 60) % 2 if i < 70 else 0, "x") for i, v in enumerate(rows)]
    table += [(200, None, 0, "x"), (201, [0.0] * 12, 0, "x"), (202, [float("nan")] + [1.0] * 11, 0, "x"), (203, [None] + [1.0] * 11, 0, "x"), (204, table[0][1], None, "x")]
    return spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, size string").cache()


def usable(rows):
    good = [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    matrix = np.array([r.embedding for r in good], dtype=float)
    return good, matrix / np.linalg.norm(matrix, axis=1)[:, None]


def test_links_and_components_equal_all_pairs(spark, vectors):
    rows = vectors.collect()
    good, unit = usable([r for r in rows if r.label is not None])
    labels = np.array([r.label for r in good])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    lowest = np.array([r.vec_id for r in good])
    for _ in good:
        lowest = np.where(near, lowest, 10**9).min(axis=1)
    wanted = {r.vec_id: (0, r.vec_id) for r in rows} | {r.vec_id: (int(n) - 1, int(c)) for r, n, c in zip(good, near.sum(axis=1), lowest)}
    got = embedding_dedup.near_duplicates(vectors, materialiser(spark, "test"), 0.98, tile=7).collect()
    assert len(got) == len(rows) and {r.vec_id: (r.n_links, r.component_id) for r in got} == wanted
    assert embedding_dedup.near_duplicates(vectors.limit(0), materialiser(spark, "test")).count() == 0


def test_neighbours_equal_all_pairs(spark, vectors):
    good, unit = usable(vectors.collect())
    ids = np.array([r.vec_id for r in good])
    found = posting_lists.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, materialiser(spark, "test"), 5).collect()
    for k in np.flatnonzero(ids % 10 == 0):
        scores = unit @ unit[k]
        scores[k] = -9
        wanted = [int(ids[i]) for i in np.lexsort((ids, -np.round(scores, 9)))[:5]]
        own = sorted((r for r in found if r.query_id == ids[k]), key=lambda r: r["rank"])
        assert [r.vec_id for r in own] == wanted and [r["rank"] for r in own] == [1, 2, 3, 4, 5]
    assert posting_lists.nearest_neighbours(vectors.where("vec_id >= 200 and vec_id < 204"), F.lit(True), materialiser(spark, "test")).count() == 0


def test_many_lists_are_searched_far_enough(spark):
    """Made-up vectors in a dozen posting lists: recall is high, and lonely vectors get as many neighbours as others."""
    rng = np.random.default_rng(6)
    crowd = rng.normal(size=(6000, 8)) * 0.3 + np.eye(8)[rng.integers(0, 7, 6000)]
    rows = np.concatenate([crowd, -np.ones((3, 8)) + rng.normal(size=(3, 8)) * 0.01])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    is_query = (F.col("vec_id") % 20 == 0) | (F.col("vec_id") >= 6000)
    found = posting_lists.nearest_neighbours(table, is_query, materialiser(spark, "test"), 5).toPandas().groupby("query_id")["vec_id"].apply(set)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    wanted = {q: set(np.argsort(-(unit @ unit[q]))[1:6]) for q in [*range(0, 6001, 20), 6001, 6002]}
    assert set(found.index) == set(wanted) and all(len(x) == 5 for x in found)
    assert np.mean([len(found[q] & wanted[q]) / 5 for q in wanted]) >= 0.95


def test_searches_reach_clusters_far_apart():
    """Made-up vectors in clusters far from each other: nearly every search gets to the list that holds its own cluster."""
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(100, 64))[rng.integers(0, 100, 30_000)] + rng.normal(size=(30_000, 64)) * 0.7
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    index = posting_lists.fit_index(unit, 5)
    queries = unit[::50]
    own = (queries @ index.centroids.T - (index.centroids ** 2).sum(axis=1) / 2).argmax(axis=1)
    found = set(zip(*posting_lists.search_lists(index, queries, np.full(len(index.centroids), 500), 6)))
    assert len(index.centroids) > 50 and np.mean([pair in found for pair in enumerate(own)]) >= 0.98
