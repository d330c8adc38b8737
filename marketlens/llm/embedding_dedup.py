"""Near-duplicate embeddings by a tiled comparison in the order of their principal components.

Equal vectors of a label are joined first and stand for one.  The others are rotated so that the directions with the
most variance come first, and cut into tiles.  Two vectors that are close are close in every direction, so tiles are
cut along the first component, and only tiles in reach of each other are compared.

A pair of tiles is compared a few dimensions at a time.  What the remaining dimensions can add to a product is at most
the product of both vectors' remaining lengths; once even that can't reach the threshold, the pair is dropped, and the
tiles are left as soon as no pair remains.  Survivors are decided by the cosine of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.vectors import as_matrix, unit_rows, usable
from marketlens.operators.components import connected_components

#: Vectors in a tile at most (about), and dimensions added at a time.
TILE, STEP = 2048, 8
#: Products are compared with this much tolerance before the exact decision.
SLACK = 1e-9


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Orthonormal axes of the unit vectors, most variance first, from second moments over all rows."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            if len(batch):
                unit = unit_rows(as_matrix(batch["embedding"]))
                total += unit.T @ unit
        yield pd.DataFrame({"i": np.repeat(np.arange(dimensions), dimensions), "j": np.tile(np.arange(dimensions), dimensions), "m": total.ravel()})
    summed = (vectors.select("embedding").mapInPandas(moments, "i int, j int, m double")
              .groupBy("i", "j").agg(F.sum("m").alias("m")).toPandas())
    matrix = np.zeros((dimensions, dimensions))
    matrix[summed["i"], summed["j"]] = summed["m"]
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1]


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the rows of both tiles whose cosine reaches ``threshold``."""
    a, b = unit_rows(left), unit_rows(right)
    p, q = a @ axes, b @ axes
    rest_p, rest_q = (np.sqrt(np.maximum(0, 1 - np.cumsum(x * x, axis=1))) for x in (p, q))
    first = min(STEP, p.shape[1])
    products = p[:, :first] @ q[:, :first].T
    i, j = np.nonzero(products + np.outer(rest_p[:, first - 1], rest_q[:, first - 1]) >= threshold - SLACK)
    products = products[i, j]
    for start in range(first, p.shape[1], STEP):
        if not len(i):
            break
        stop = min(start + STEP, p.shape[1])
        products = products + np.einsum("ij,ij->i", p[i, start:stop], q[j, start:stop])
        possible = products + rest_p[i, stop - 1] * rest_q[j, stop - 1] >= threshold - SLACK
        i, j, products = i[possible], j[possible], products[possible]
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def _lowest(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest id that it reaches by the links between positions ``i`` and ``j``."""
    lowest = ids.copy()
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, i, before[j])
        np.minimum.at(lowest, j, before[i])
        if (lowest == before).all():
            return lowest


def near_duplicates(vectors: DataFrame, store: Callable[[DataFrame], DataFrame], threshold: float = 0.98,
                    tile: int = TILE) -> DataFrame:
    """(vec_id, n_links, component_id): links per vector, and the smallest vec_id that it reaches.

    Vectors are linked if their labels are equal and their cosine is at least ``threshold``.  Vectors without a label
    or direction (null, all zero, or with a null or non-finite component) have no links and are their own component.
    Vectors of different sizes aren't compared.  An empty table gives an empty result; other columns are left out.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    taking_part = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    keyed = store(taking_part.withColumn("size", F.size("embedding")))
    # equal vectors are one from here on, so a vector with very many copies costs no more than another
    distinct = store(keyed.groupBy("label", "size", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    found = None
    for size in sorted(r["size"] for r in distinct.select("size").distinct().collect()):
        part = _links(distinct.where(F.col("size") == size), store, size, threshold, tile)
        found = part if found is None else found.unionByName(part)
    alone = lambda some: some.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if found is None:
        return alone(rows)
    found = store(found)
    components = connected_components(found.where("first != lowest").select("first", "lowest"), store)
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    labelled = store(distinct.join(links, "first", "left").join(components, F.col("first") == F.col("node"), "left").select(
        "label", "size", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id")))
    linked = keyed.join(labelled, ["label", "size", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = rows.where(~usable(F.col("embedding")) | F.col("label").isNull())
    return linked.unionByName(alone(rest))


def _links(distinct: DataFrame, store: Callable[[DataFrame], DataFrame], size: int, threshold: float, tile: int) -> DataFrame:
    """(first, links, lowest): linked vectors per vector and pair of tiles, and the smallest one reached there."""
    axes = principal_axes(distinct, size)
    # unit vectors with at least this cosine differ by no more than this much in any direction
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    first_axis = axes[:, 0]

    def positions(embeddings: pd.Series) -> pd.Series:
        return pd.Series(np.floor(unit_rows(as_matrix(embeddings)) @ first_axis / reach).astype(np.int64)) if len(embeddings) else pd.Series([], dtype="int64")

    placed = store(distinct.withColumn("band", F.pandas_udf(positions, "long")("embedding")))
    bands = placed.groupBy("label", "band").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    dealt = placed.join(bands, ["label", "band"]).withColumn("tile", F.pmod(F.xxhash64("first"), F.col("tiles")).cast("int"))
    names = store(bands.select("label", "band", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")))
    left = names.select("label", F.col("band").alias("band_a"), F.col("tile").alias("tile_a"), F.explode(F.array("band", F.col("band") + 1)).alias("band_b"))
    pairs = (left.join(names.select("label", F.col("band").alias("band_b"), F.col("tile").alias("tile_b")), ["label", "band_b"])
             .where((F.col("band_a") < F.col("band_b")) | (F.col("tile_a") <= F.col("tile_b"))))
    key = ["label", "band_a", "tile_a", "band_b", "tile_b"]
    sides = (pairs.select("*", F.explode(F.array_distinct(F.array(
        F.struct(F.col("band_a").alias("band"), F.col("tile_a").alias("tile")),
        F.struct(F.col("band_b").alias("band"), F.col("tile_b").alias("tile"))))).alias("side")).select(*key, "side.*"))

    def compare(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, band_a, tile_a, band_b, tile_b = pair
        in_left = ((rows["band"] == band_a) & (rows["tile"] == tile_a)).to_numpy()
        vectors, ids, copies = as_matrix(rows["embedding"]), rows["first"].to_numpy(), rows["copies"].to_numpy()
        a = np.flatnonzero(in_left)
        if (band_a, tile_a) == (band_b, tile_b):
            i, j = close_pairs(vectors, vectors, axes, threshold)
            i, j = i[i < j], j[i < j]
        else:
            b = np.flatnonzero(~in_left)
            if not len(a) or not len(b):
                return pd.DataFrame({"first": [], "links": [], "lowest": []}, dtype="int64")
            i, j = close_pairs(vectors[a], vectors[b], axes, threshold)
            i, j = a[i], b[j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        linked = np.flatnonzero(links)
        return pd.DataFrame({"first": ids[linked], "links": links[linked].astype(np.int64), "lowest": _lowest(ids, i, j)[linked]})

    return dealt.join(sides, ["label", "band", "tile"]).groupBy(*key).applyInPandas(compare, "first long, links long, lowest long")
