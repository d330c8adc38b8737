"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Features are a text's words and the beginnings of its words, so that inflected forms share a feature.  Only the
features that mark toxic documents most clearly are kept.  One weight per feature is shared by all
severity grades; the grades differ only in their ordered thresholds:  P(grade >= k) = sigmoid(weights - threshold k).
The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.sampling import hash_limit
from marketlens.llm.text_blocks import whole_word_blocks

#: Labelled documents that the model is fitted on at most (about), and features at most.
SAMPLE, MAX_FEATURES = 30_000, 256
#: Least documents with a feature, and least likelihood ratio of its link with toxicity.
MIN_DOCUMENTS, MIN_EVIDENCE = 4, 16.0
#: Lengths of word beginnings, and the characters that start any feature.
BEGINNINGS, HEAD = (4, 5, 6), 4
#: Uses of toxic terms from which a toxic document has grade 2, and grade 3.
GRADE_USES = (4, 8)
_WORD = re.compile(r"\w+")


class Model(NamedTuple):
    weights: dict[str, float]
    heads: frozenset[str]
    thresholds: tuple[float, ...]
    cut: float


def words_of(text: str | None) -> Iterator[list[str]]:
    """The lower-cased words of a text, a block at a time."""
    for block in whole_word_blocks(text or ""):
        yield _WORD.findall(block.lower())


def features_of(word: str) -> list[str]:
    """The word itself, and its beginnings marked with a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def matches(text: str | None, known: frozenset[str] | dict, heads: frozenset[str]) -> tuple[frozenset[str], int]:
    """The ``known`` features of a text, and how many of its words have one."""
    found, uses = set(), 0
    for words in words_of(text):
        for word in words:
            if word[:HEAD] in heads:
                own = [f for f in features_of(word) if f in known]
                found.update(own)
                uses += bool(own)
    return frozenset(found), uses


def _heads(features) -> frozenset[str]:
    return frozenset(f.rstrip("-")[:HEAD] for f in features)


def toxic_features(labelled: DataFrame) -> list[str]:
    """Features of (text, toxic) rows that mark toxic documents, strongest first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {w for part in words_of(text) for w in part}
                counts[toxic].update({f for w in words for f in features_of(w)})
            toxic, clean = counts[1], counts[0]
            yield pd.DataFrame([(f, n, clean[f]) for f, n in toxic.items()], columns=["feature", "toxic", "clean"])
            yield pd.DataFrame([(f, 0, n) for f, n in clean.items() if f not in toxic], columns=["feature", "toxic", "clean"])

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()[0]
    if not totals["toxic"]:
        return []
    share = totals["toxic"] / totals["n"]
    documents = F.col("toxic") + F.col("clean")
    # twice the log likelihood ratio of the feature's own toxic share against the overall one
    part = lambda n, rate: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / documents / rate)).otherwise(0.0)
    evidence = 2 * (part("toxic", F.lit(share)) + part("clean", F.lit(max(1 - share, 1e-9))))
    chosen = (labelled.select("text", "toxic").mapInPandas(count, "feature string, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") > F.col("clean")))
              .withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
              .orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES))
    return [r.feature for r in chosen.select("feature").collect()]


def fit_ordinal(rows: np.ndarray, grades: np.ndarray, counts: np.ndarray, penalty: float = 0.01,
                rounds: int = 800) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the penalised likelihood of ``grades`` 0 to K, by Adam."""
    top = int(grades.max(initial=0))
    total = counts.sum()
    weights, first, gaps = np.zeros(rows.shape[1]), 1.0, np.zeros(max(0, top - 1))
    state = [np.zeros(len(weights) + 1 + len(gaps)) for _ in range(2)]
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, rounds + 1 if top else 1):
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        score = rows @ weights
        reached = np.column_stack([np.ones(len(rows)), *(sigmoid(score - t) for t in thresholds), np.zeros(len(rows))])
        at = np.arange(len(rows))
        low, high = reached[at, grades], reached[at, grades + 1]
        chance = np.maximum(low - high, 1e-12)
        pull = counts * (1 - low - high) / total
        slopes = np.zeros(top)
        np.add.at(slopes, grades[grades > 0] - 1, (-counts * low * (1 - low) / chance / total)[grades > 0])
        np.add.at(slopes, grades[grades < top], (counts * high * (1 - high) / chance / total)[grades < top])
        # a threshold moves with all gaps below it
        gap_slopes = np.array([slopes[k + 1:].sum() for k in range(len(gaps))]) * np.exp(gaps)
        gradient = np.concatenate([rows.T @ pull - penalty * weights / len(rows), [slopes.sum()], gap_slopes])
        state[0] += 0.1 * (gradient - state[0])
        state[1] += 0.001 * (gradient ** 2 - state[1])
        move = 0.05 * state[0] / (1 - 0.9 ** step) / (np.sqrt(state[1] / (1 - 0.999 ** step)) + 1e-10)
        weights, first, gaps = weights + move[:len(weights)], first + move[len(weights)], gaps + move[len(weights) + 1:]
    return weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def best_cut(chances: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> float:
    """The chance of grade 1 or more from which calling a document toxic makes the fewest errors."""
    values = np.unique(chances)
    cuts = np.concatenate([values[:1] / 2, (values[1:] + values[:-1]) / 2, (values[-1:] + 1) / 2])
    errors = [(counts * ((chances >= cut) != toxic)).sum() for cut in cuts]
    return float(cuts[int(np.argmin(errors))])


def fit_severity(documents: DataFrame, labels: DataFrame, store: Callable[[DataFrame], DataFrame], sample: int = SAMPLE) -> Model:
    """A model from the texts of ``documents`` and the 0/1 column ``toxic`` of ``labels``; rows without either don't count.

    About ``sample`` labelled documents are used, chosen by a hash of doc_id.  A toxic document's grade is 1, 2 or 3 by
    how often it uses terms that mark toxicity.  Without toxic examples the model finds nothing toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.where(F.xxhash64("doc_id") <= hash_limit(known.count(), sample))
    labelled = store(documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"))
    features = toxic_features(labelled)
    if not features:
        return Model({}, frozenset(), (np.inf,), 0.5)
    column, heads = {f: i for i, f in enumerate(features)}, _heads(features)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [matches(text, column, heads) for text in batch["text"]]
            grades = [toxic and 1 + sum(uses >= least for least in GRADE_USES) for toxic, (_, uses) in zip(batch["toxic"], found)]
            yield pd.DataFrame({"features": [sorted(column[f] for f in own) for own, _ in found], "grade": grades})

    # documents with the same features and grade are one weighted example
    examples = (labelled.mapInPandas(describe, "features array<int>, grade int")
                .groupBy("features", "grade").agg(F.count(F.lit(1)).alias("n")).toPandas())
    rows = np.zeros((len(examples), len(features)), dtype=np.float32)
    for row, own in zip(rows, examples["features"]):
        row[np.asarray(own, dtype=int)] = 1
    grades, counts = examples["grade"].to_numpy(), examples["n"].to_numpy(dtype=float)
    weights, thresholds = fit_ordinal(rows, grades, counts)
    cut = best_cut(1 / (1 + np.exp(thresholds[0] - rows @ weights)), grades > 0, counts)
    return Model(dict(zip(features, map(float, weights))), heads, tuple(map(float, thresholds)), cut)


def severity(text: Column, model: Model) -> Column:
    """A struct of ``expected`` (0 to the number of grades), ``grade`` and ``toxic`` for each text; null and empty texts are clean."""
    def predict(texts: pd.Series) -> pd.DataFrame:
        scores = np.array([sum(model.weights[f] for f in matches(t, model.weights, model.heads)[0]) for t in texts], dtype=float)
        reached = 1 / (1 + np.exp(np.clip(np.array(model.thresholds) - scores[:, None], -40, 700)))
        return pd.DataFrame({"expected": reached.sum(axis=1), "grade": (reached >= 0.5).sum(axis=1).astype(np.int32), "toxic": reached[:, 0] >= model.cut})
    return F.pandas_udf(predict, "expected double, grade int, toxic boolean")(text)
