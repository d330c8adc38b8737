"""Language of a text by the nearest centroid of TF-IDF weighted character n-grams.

A text is a vector of the trigrams of its UTF-8 letters, hashed to a fixed number of buckets, weighted by their rarity
and scaled to length 1.  A language has several centroids, found by clustering its examples, since texts of one
language come in several kinds.  The centroid with the largest cosine decides.  A text that is far from all of them is
rejected.  A short text can't come close to any centroid, so its cosine is compared with the largest one that a text
with as many different trigrams could have.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.sampling import hash_limit
from marketlens.llm.text_blocks import whole_word_blocks

BUCKETS = 4096
#: Examples per language that the model is fitted on at most (about), and centroids per language.
SAMPLE, CENTROIDS = 800, 4
#: A text is rejected below this share of the closeness that nearly all examples reach.
REJECT_SHARE = 0.3
UNKNOWN = "und"
#: ASCII characters that aren't letters become blanks.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


class Model(NamedTuple):
    languages: tuple[str, ...]
    centroids: np.ndarray
    of_centroid: np.ndarray
    rarity: np.ndarray
    attainable: np.ndarray
    least: float


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of trigrams occurs in the whole text."""
    counts = np.zeros(BUCKETS, dtype=np.float32)
    for block in whole_word_blocks(text or ""):
        letters = np.frombuffer(b" " + b" ".join(block.lower().encode().translate(_LETTERS).split()) + b" ", dtype=np.uint8).astype(np.uint32)
        grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS)
    return counts


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * rarity
    return vectors / np.maximum(np.sqrt((vectors * vectors).sum(axis=1, keepdims=True)), 1e-12)


def _cluster(vectors: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of length 1 by spherical k-means."""
    centroids = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _closeness(vectors: np.ndarray, centroids: np.ndarray, attainable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the cosine, and its share of the largest cosine it could have."""
    cosines = vectors @ centroids.T
    best = cosines.argmax(axis=1)
    nearest = cosines[np.arange(len(best)), best]
    return best, nearest, nearest / attainable[best, np.maximum((vectors > 0).sum(axis=1) - 1, 0)]


def fit_language(examples: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from (doc_id, text, lang) rows; those without text or language don't count.

    About ``sample`` examples of each language are used, chosen by a hash of doc_id.  Without examples the model knows
    no language.
    """
    known = examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r.lang: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return Model((), np.zeros((1, BUCKETS), np.float32), np.zeros(1, int), np.ones(BUCKETS, np.float32), np.ones((1, BUCKETS)), 0.0)
    limit = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, hash_limit(n, sample))))
    chosen = known.where(F.xxhash64("doc_id") <= limit[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "counts": [trigram_counts(t).tobytes() for t in batch["text"]]})

    rows = chosen.select("lang", "text").mapInPandas(count, "lang string, counts binary").toPandas()
    if rows.empty:
        return fit_language(examples.limit(0))
    counts = np.stack([np.frombuffer(c, dtype=np.float32) for c in rows["counts"]])
    rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, rng = _weighted(counts, rarity), np.random.default_rng(0)
    languages = sorted(rows["lang"].unique())
    groups = [_cluster(vectors[(rows["lang"] == lang).to_numpy()], CENTROIDS, rng) for lang in languages]
    centroids = np.concatenate(groups)
    attainable = np.sqrt(np.cumsum(np.sort(centroids.astype(float) ** 2, axis=1)[:, ::-1], axis=1))
    usual = np.quantile(_closeness(vectors, centroids, attainable)[2], 0.01)
    return Model(tuple(languages), centroids, np.repeat(np.arange(len(groups)), [len(g) for g in groups]), rarity, attainable, float(REJECT_SHARE * usual))


def language(text: Column, model: Model) -> Column:
    """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected`` for each text.

    Texts that are null or hold no letter are ``und`` with score 0, and rejected.  Others always have a learned
    language, even when they are rejected for their distance.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        langs, scores, rejected = [], [], []
        for start in range(0, len(texts), 256):
            part = texts.iloc[start:start + 256]
            vectors = _weighted(np.stack([trigram_counts(t) for t in part]), model.rarity)
            for text, k, cosine, close in zip(part, *_closeness(vectors, model.centroids, model.attainable)):
                lettered = bool(model.languages) and text is not None and any(map(str.isalpha, text))
                langs.append(model.languages[model.of_centroid[k]] if lettered else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosine))) if lettered else 0.0)
                rejected.append(not lettered or bool(close < model.least))
        return pd.DataFrame({"lang": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype=float), "rejected": pd.Series(rejected, dtype=bool)})
    return F.pandas_udf(predict, "lang string, score double, rejected boolean")(text)
