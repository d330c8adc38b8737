"""Which documents share a sequence, decided on the histogram of their lengths.

Documents of one length are interchangeable, so a plan only has to say where the first, second, ... document of each
length goes.  Its size depends on the number of different lengths, not on the number of documents.

Patterns of a few documents that fill a sequence are enumerated over coarse lengths.  Non-negative least squares finds
how often to repeat each pattern so that together they come closest to the histogram.  The repeats are rounded down.
Each opens its sequences with all but the last document of the pattern: the room for that one is known only to a coarse
step, so it is filled with what fits best.  The documents that are left go to the fullest place that has room, longest
first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np

#: Coarse lengths in a sequence, and documents in a pattern.
STEPS, DEPTH = 64, 3
#: Documents up to this share of a sequence aren't put in patterns: they fill the gaps that the others leave.
SMALL = 1 / 16


class Run(NamedTuple):
    """Documents ``first`` to ``first + count - 1`` of one length: each starts at ``offset`` of the next sequence."""
    length: int
    first: int
    count: int
    sequence: int
    offset: int


def patterns(steps: int, depth: int, smallest: int = 1) -> list[tuple[int, ...]]:
    """Every way to fill ``steps`` with at most ``depth`` parts of at least ``smallest``, longest first."""
    found: list[tuple[int, ...]] = []

    def extend(parts: tuple[int, ...], left: int) -> None:
        if left == 0:
            found.append(parts)
        elif len(parts) < depth:
            for part in range(min(left, parts[-1] if parts else left), smallest - 1, -1):
                extend((*parts, part), left - part)

    extend((), steps)
    return found


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """x >= 0 with the least ||ax - b||, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(rounds):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (best <= 1e-12)
            if not below.any():
                x = best
                break
            step = np.min(x[below] / np.maximum(x[below] - best[below], 1e-300))
            x += step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.taken: dict[int, int] = defaultdict(int)
        self.runs: list[Run] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: runs of sequences
        self.spaces: list[int] = []

    def leave(self, free: int, first: int, count: int) -> None:
        if free and count:
            if not self.open[free]:
                insort(self.spaces, free)
            self.open[free].append((first, count))

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append(Run(length, self.taken[length], count, sequence, offset))
        self.taken[length] += count
        self.left[length] -= count

    def repeat(self, lengths_of_parts: list[list[int]], count: int) -> None:
        """Opens ``count`` sequences that each take one document for each part, the longest ones of the part's lengths."""
        groups = [(self.sequences, count, 0)]
        self.sequences += count
        for lengths in lengths_of_parts:
            split = []
            for first, n, used in groups:
                for length in lengths:
                    some = min(n, self.left[length])
                    if some:
                        self.place(length, some, first, used)
                        split.append((first, some, used + length))
                        first, n = first + some, n - some
            groups = split
        for first, n, used in groups:
            self.leave(self.capacity - used, first, n)

    def fill(self, length: int) -> None:
        """Places all documents of a length that are left, each where the least space remains."""
        while n := self.left[length]:
            k = bisect_left(self.spaces, length)
            if k == len(self.spaces):
                each = self.capacity // length
                new = max(1, n // each)
                for i in range(min(each, n)):
                    self.place(length, new, self.sequences, i * length)
                self.leave(self.capacity - min(each, n) * length, self.sequences, new)
                self.sequences += new
                continue
            free = self.spaces[k]
            first, count = self.open[free].pop()
            if not self.open[free]:
                self.spaces.pop(k)
            some = min(n, count)
            self.place(length, some, first, self.capacity - free)
            self.leave(free - length, first, some)
            self.leave(free, first + some, count - some)


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """The runs that place ``counts`` documents of each length from 1 to ``capacity``, and the number of sequences."""
    plan = _Plan(counts, capacity)
    step = -(-capacity // STEPS)
    bins: dict[int, list[int]] = defaultdict(list)
    for length in sorted(plan.left, reverse=True):
        if length > capacity * SMALL:
            bins[-(-length // step)].append(length)
    steps = -(-capacity // step)
    parts = patterns(steps, DEPTH, max(1, int(steps * SMALL)))
    matrix = np.array([[p.count(i) for p in parts] for i in range(1, STEPS + 1)], dtype=float)
    in_bin = lambda i: sum(plan.left[n] for n in bins[i])
    repeats = non_negative_least_squares(matrix, np.array([in_bin(i) for i in range(1, STEPS + 1)], dtype=float))
    for k in np.argsort(-repeats, kind="stable"):
        possible = min(in_bin(i) // parts[k].count(i) for i in set(parts[k]))
        if len(parts[k]) > 1 and (count := min(int(repeats[k]), possible)):
            plan.repeat([bins[i] for i in parts[k][:-1]], count)
    for length in sorted(plan.left, reverse=True):
        plan.fill(length)
    return plan.runs, plan.sequences
