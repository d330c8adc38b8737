"""Distinct random segmentations of whole texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice.  Pieces have a probability by their rank in the vocabulary (Zipf's
law), and a segmentation that of its pieces, scaled so that all segmentations of the text sum to 1.  Adding Gumbel
noise to the log probabilities and taking the highest ones draws without replacement.

The lattice is searched best first instead of listed.  A region of segmentations gets the noisy score of its best
member at once, since the maximum of Gumbel variables has a known law.  Taking the best region emits one segmentation;
the rest of the region falls into parts that first differ from it at its first, second, ... piece, whose scores are
drawn below that of the region.  So each emitted segmentation costs one walk through the text.

No piece has a space after another character, so the lattice falls apart before each run of spaces, and equal words
share their part of it.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

_UNIT = re.compile(" *[^ ]+| +")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Characters whose words share one lattice: bounds the memory of a task.
GROUP = 1 << 21
SCHEMA = "doc_id long, sample int, ids array<int>, log_probability double, perturbed double, inclusion double, decodes boolean"


class Vocabulary:
    """Pieces and beginnings of pieces (id -1) by a hash of their characters, for each length."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.bytes_of, self.by_length = [b""] * size, {}
        pieces: dict[int, dict[int, tuple[int, float]]] = {}
        for i in range(size):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if " " in piece.lstrip(" "):
                    raise ValueError(f"piece {piece!r} reaches across words")
                self.bytes_of[i] = piece.encode()
                key = np.uint64(0)
                with np.errstate(over="ignore"):
                    for length, c in enumerate(piece, 1):
                        key = (key + np.uint64(ord(c) + 1)) * _BASE
                        pieces.setdefault(length, {}).setdefault(int(key), (-1, 0.0))
                pieces[len(piece)][int(key)] = (i, -np.log(2 - model.get_score(i)))
        for length, found in pieces.items():
            keys = sorted(found)
            self.by_length[length] = (np.array(keys, dtype=np.uint64), *(np.array([found[k][j] for k in keys], dtype=t) for j, t in ((0, np.int32), (1, float))))
        self.longest, self.byte_score = max(self.by_length), -np.log(size)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts before it."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")[1:]


class Lattice:
    """The pieces at every position of some words, with the chance to go on by each of them."""

    def __init__(self, vocabulary: Vocabulary, units: list[str]):
        lengths = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.stops = np.cumsum(lengths)
        self.starts = self.stops - lengths
        left = np.repeat(self.stops, lengths) - np.arange(len(codes))  # characters up to the end of the word
        keys, at = np.zeros(len(codes), dtype=np.uint64), np.arange(len(codes))
        sources, steps, ids, scores = [], [], [], []
        for length in range(1, vocabulary.longest + 1):
            inside = left[at] >= length
            at = at[inside]
            keys = (keys[inside] + codes[at + length - 1] + np.uint64(1)) * _BASE
            known, known_ids, known_scores = vocabulary.by_length[length]
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[place] == keys
            piece = hit & (known_ids[place] >= 0)
            sources.append(at[piece]), ids.append(known_ids[place[piece]]), scores.append(known_scores[place[piece]])
            steps.append(np.full(len(sources[-1]), length))
            if length == 1:  # characters that are no piece are written as bytes
                other = at[~piece]
                size = 1 + (codes[other] > 0x7F) + (codes[other] > 0x7FF) + (codes[other] > 0xFFFF)
                sources.append(other), ids.append(-1 - codes[other].astype(np.int64)), steps.append(np.ones(len(other), dtype=np.int64))
                scores.append(vocabulary.byte_score * size)
            at, keys = at[hit], keys[hit]
        source, ids, step, score = (np.concatenate(x) for x in (sources, ids, steps, scores))
        # words are solved from their ends; of one position's pieces the likely ones come first
        order = np.argsort((left[source] * len(codes) + source) * 64 + np.minimum(-6 * score, 63).astype(np.int64), kind="stable")
        source, self.ids, score = source[order], ids[order], score[order]
        self.next = source + step[order]
        ahead = np.zeros(len(codes) + 1)  # log sum over all ways to finish the word
        heads = np.flatnonzero(np.diff(source, prepend=-1))
        levels = np.flatnonzero(np.diff(left[source[heads]], prepend=-1))
        ends_word = self.next == np.repeat(self.stops, lengths)[source]
        for first, last in zip(levels, [*levels[1:], len(heads)]):
            low, high = heads[first], heads[last] if last < len(heads) else len(source)
            total = score[low:high] + np.where(ends_word[low:high], 0.0, ahead[self.next[low:high]])
            own = heads[first:last] - low
            top = np.maximum.reduceat(total, own)
            counts = np.diff(own, append=high - low)
            ahead[source[heads[first:last]]] = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, counts)), own))
        self.log_chance = score + np.where(ends_word, 0.0, ahead[self.next]) - ahead[source]
        self.chance = np.exp(self.log_chance)
        self.next = np.where(ends_word, -1, self.next)
        self.heads = np.append(heads, len(source))  # where the edges of each position begin
        self.first = np.zeros(len(codes), dtype=np.int64)
        self.first[source[heads]] = heads
        self.count = np.zeros(len(codes), dtype=np.int64)
        self.count[source[heads]] = np.diff(heads, append=len(source))

    def walk(self, positions: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Random pieces from each position to the end of its word: (which position, edge), in the order of the text."""
        which, owners, edges = np.arange(len(positions)), [], []
        while len(which):
            edge = self.first[positions]
            last = edge + self.count[positions] - 1
            rest = rng.random(len(which)) - self.chance[edge]
            open_ = np.flatnonzero((rest >= 0) & (edge < last))
            while len(open_):
                edge[open_] += 1
                rest[open_] -= self.chance[edge[open_]]
                open_ = open_[(rest[open_] >= 0) & (edge[open_] < last[open_])]
            owners.append(which), edges.append(edge)
            going = self.next[edge] >= 0
            which, positions = which[going], self.next[edge[going]]
        owner = np.concatenate(owners) if owners else which
        order = np.argsort(owner, kind="stable")
        return owner[order], np.concatenate(edges)[order] if edges else which


class Sample(NamedTuple):
    edges: np.ndarray
    log_probability: float
    perturbed: float


def top_segmentations(lattice: Lattice, units: np.ndarray, samples: int, rng: np.random.Generator) -> tuple[list[Sample], float]:
    """Up to ``samples`` distinct segmentations, highest noisy score first, and the noisy score of the next one."""
    starts = lattice.starts[units]
    # a region: all paths that follow `edges` to a place and leave it by none of the edges in `barred`
    heap: list = [(-rng.gumbel(), 0, None, 0, ())]
    found, ties = [], 1
    while heap and len(found) < samples:
        score, _, parent, place, barred = heapq.heappop(heap)
        score = -score
        if parent is None:
            owner, edges = lattice.walk(starts, rng)
        else:
            old_owner, old_edges = parent
            edge = old_edges[place]
            position = np.searchsorted(lattice.heads, edge, side="right") - 1
            low, high = lattice.heads[position], lattice.heads[position + 1]
            chances = lattice.chance[low:high].copy()
            chances[np.asarray(barred) - low] = 0
            choice = low + int(rng.choice(high - low, p=chances / chances.sum()))
            unit, onward = old_owner[place], lattice.next[choice]
            later = starts[unit + 1:] if onward < 0 else np.concatenate([[onward], starts[unit + 1:]])
            more, tail = lattice.walk(later, rng)
            owner = np.concatenate([old_owner[:place + 1], more + unit + (onward < 0)])
            edges = np.concatenate([old_edges[:place], [choice], tail])
        steps = lattice.log_chance[edges]
        through = np.cumsum(steps)
        found.append(Sample(edges, float(through[-1]) if len(edges) else 0.0, score))
        # the rest of the region, by the place where it first leaves this path
        other = 1 - lattice.chance[edges[place:]]
        if barred and len(other):
            other[0] -= lattice.chance[list(barred)].sum()
        parts = np.flatnonzero(other > 1e-12)
        if len(parts):
            mass = (through - steps)[place:][parts] + np.log(other[parts])
            noisy = mass - np.log(np.exp(np.minimum(mass - score, 700)) + rng.exponential(size=len(parts)))
            keep = samples + 1 - len(found)
            for k in np.argpartition(-noisy, min(keep, len(noisy)) - 1)[:keep]:
                at = place + int(parts[k])
                heapq.heappush(heap, (-noisy[k], ties, (owner, edges), at, (*(barred if at == place else ()), edges[at])))
                ties += 1
    return found, -heap[0][0] if heap else -np.inf


_LOADED: dict[str, Vocabulary] = {}


def sample_segmentations(documents: DataFrame, model_file: str, samples: int = 2, seed: int = 0) -> DataFrame:
    """``samples`` distinct segmentations of each text, drawn without replacement; the same for a doc_id in every run.

    ``ids`` are piece ids without begin or end, as from an encoder that puts a space before the text.  ``perturbed``
    is the noisy log probability that ranks the samples, and ``inclusion`` the chance that a segmentation of this
    probability is among them.  ``decodes`` tells whether the ids decode to the text.  Null and empty texts have one
    empty segmentation; texts with fewer segmentations than asked for have all of theirs.  Rows without doc_id are
    sampled as if it were 0.
    """
    def rows(vocabulary: Vocabulary, group: list[tuple[int, str, list[str]]]) -> pd.DataFrame:
        places: defaultdict[str, int] = defaultdict()
        places.default_factory = places.__len__
        indices = [np.fromiter(map(places.__getitem__, units), dtype=np.int64, count=len(units)) for _, _, units in group]
        lattice = Lattice(vocabulary, list(places)) if places else None
        out = []
        for (doc, text, _), units in zip(group, indices):
            if not len(units):
                out.append((doc, 0, np.zeros(0, dtype=np.int32), 0.0, 0.0, 1.0, True))
                continue
            found, bound = top_segmentations(lattice, units, samples, np.random.default_rng([seed, 0 if pd.isna(doc) else int(doc) & 0xFFFFFFFFFFFFFFFF]))
            for i, sample in enumerate(found):
                ids = lattice.ids[sample.edges]
                ids = np.where((ids < 0) & (ids >= -128), vocabulary.byte_ids[(-1 - ids) & 127], ids)
                if (ids < 0).any():  # characters of several bytes
                    ids = np.concatenate([[x] if x >= 0 else vocabulary.byte_ids[list(chr(-1 - x).encode())] for x in ids])
                inclusion = -np.expm1(-np.exp(min(700.0, sample.log_probability - bound)))
                out.append((doc, i, ids.astype(np.int32), sample.log_probability, sample.perturbed, inclusion, vocabulary.decode(ids) == text))
        found = pd.DataFrame(out, columns=["doc_id", "sample", "ids", "log_probability", "perturbed", "inclusion", "decodes"])
        return found.astype({"doc_id": "Int64"})

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _LOADED.get(model_file) or _LOADED.setdefault(model_file, Vocabulary(model_file))
        for batch in batches:
            group, size = [], 0
            for doc, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                group.append((doc, text, _UNIT.findall(" " + text.replace("▁", " ")) if text else []))
                size += len(text)
                if size >= GROUP:
                    yield rows(vocabulary, group)
                    group, size = [], 0
            if group:
                yield rows(vocabulary, group)

    return documents.select("doc_id", "text").mapInPandas(segment, SCHEMA)
