"""Near-duplicate documents by SimHash fingerprints and a table of distances to reference fingerprints.

A fingerprint has one bit per majority vote over the hashes of a text's word shingles; near copies differ in few bits.
Equal fingerprints are joined first.  The others meet in blocks that agree on half of their bits: with two differing
bits at most, two of any four parts of the bits agree.  A crowded block is dealt again by the bits that are still free,
until at most 256 different fingerprints can be left, so that no block grows with the corpus.

In a block, the Hamming distance of each member to many reference fingerprints is taken once.  By the triangle
inequality two members are at least as far apart as any of these distances differ, so pairs with a larger difference
are discarded by the table, and only the survivors are compared.  Linked members form components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text_blocks import ASCII_GAP, whole_word_blocks
from marketlens.operators.components import connected_components

SEED = 42
MAX_BITS = 2
#: Reference fingerprints; any will do, these are spread at random.
REFERENCES = np.random.default_rng(SEED).integers(0, 1 << 64, 24, dtype=np.uint64)
#: Members above which a block is dealt again. Three levels leave 8 free bits, so no more than this can remain.
CROWDED, LEVELS = 256, 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of the lower-cased (A-Z) words of ``text``.

    A bit is set if more than half of the shingles' XXH64 hashes have it.  A text with fewer words than a shingle is
    one shingle; null and wordless texts have fingerprint 0.
    """
    votes, hashes, words = np.zeros(64, dtype=np.int64), 0, []
    for block in whole_word_blocks(text or "", between=ASCII_GAP):
        words += block.encode().lower().split()
        if len(words) >= shingle:
            runs = zip(*(words[i:] for i in range(shingle)))
            found = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
            for part in range(0, len(found), 1 << 16):
                bits = np.unpackbits(found[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                votes += bits.sum(axis=0, dtype=np.int64)
            hashes += len(found)
            words = words[len(words) - shingle + 1:]
    if not hashes:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(votes * 2 > hashes, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprints as signed longs with the same bits."""
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))
    return F.pandas_udf(fingerprints, "long")(text)


def _finer(mask: int) -> list[int]:
    """``mask`` with two of four parts of its free bits added, in each of the six ways."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    parts = [sum(free[i * len(free) // 4:(i + 1) * len(free) // 4]) for i in range(4)]
    return [mask | a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked_members(docs: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(member, smallest member it reaches) for the members of one block that reach a smaller one."""
    order = np.argsort(docs)
    docs, prints = docs[order], prints[order].view(np.uint64)
    distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    near = np.ones((len(docs), len(docs)), dtype=bool)
    for coordinate in distances.T:
        near &= np.abs(coordinate[:, None] - coordinate) <= max_bits
    left, right = np.nonzero(near)
    near[left, right] = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
    lowest = near.argmax(axis=1)
    while True:
        lower = np.where(near, lowest, len(docs)).min(axis=1)
        lower = lower[lower]
        if (lower == lowest).all():
            break
        lowest = lower
    moved = np.flatnonzero(lowest < np.arange(len(docs)))
    return docs[moved], docs[lowest[moved]]


def _links(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in blocks:
        found = [linked_members(np.asarray(d), np.asarray(p)) for d, p in zip(batch["docs"], batch["prints"])]
        if found:
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})


def fingerprint_links(distinct: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(a, b): links that join every two rows of ``distinct`` (doc_id, print) at most two bits apart, directly or through others."""
    masks, links = _finer(0), None
    blocks = distinct.withColumn("mask", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))))
    for level in range(LEVELS):
        blocks = blocks.withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
        sizes = blocks.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = store(blocks.join(sizes, ["mask", "value"]))
        members = (shared.where(F.col("n") <= CROWDED).groupBy("mask", "value")
                   .agg(F.collect_list(F.struct("doc_id", "print")).alias("members"))
                   .select(F.col("members.doc_id").alias("docs"), F.col("members.print").alias("prints")))
        found = members.mapInPandas(_links, "a long, b long")
        links = found if links is None else links.unionByName(found)
        crowded = shared.where(F.col("n") > CROWDED)
        if level + 1 == LEVELS or crowded.isEmpty():
            return links
        finer = F.create_map(*(x for m in masks for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(f)) for f in _finer(m))))))
        blocks = crowded.select("doc_id", "print", F.explode(finer[F.col("mask")]).alias("mask")).distinct()
        masks = sorted({f for m in masks for f in _finer(m)})


def near_duplicates(documents: DataFrame, store: Callable[[DataFrame], DataFrame], shingle: int = 3) -> DataFrame:
    """(doc_id, print, component_id): one row per document; its component is the smallest doc_id that it reaches.

    Documents are linked if their fingerprints differ in two bits or fewer.  Documents without words all have
    fingerprint 0 and so form one component.  An empty table gives an empty result; other columns are left out.
    """
    prints = store(documents.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("print")))
    distinct = store(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")))
    components = connected_components(fingerprint_links(distinct, store), store)
    labels = store(distinct.join(components, F.col("doc_id") == F.col("node"), "left")
                   .select("print", F.coalesce("component", "doc_id").alias("component_id")))
    return prints.join(labels, "print").select("doc_id", "print", "component_id")
