"""Columns that are computed on demand.

A graph names for each derived column what it is computed from.  A job asks for the columns that it returns; the graph
tells which aggregates and raw columns they come down to, so nothing else is read, summed or stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class Derived(NamedTuple):
    """The names that a column reads, and how it is made.  One that reads its own name replaces the column of that name."""
    reads: tuple[str, ...]
    column: Callable[[], Column]  # called only for columns that are needed, since making expressions takes time


def needed(graph: Mapping[str, Derived], wanted: Iterable[str]) -> set[str]:
    """``wanted`` and all that they are computed from, directly or through others."""
    found, open_ = set(), list(wanted)
    while open_:
        name = open_.pop()
        if name not in found:
            found.add(name)
            open_ += graph[name].reads if name in graph else ()
    return found


def derive(df: DataFrame, graph: Mapping[str, Derived], wanted: Iterable[str] | None = None) -> DataFrame:
    """``df`` with the columns of ``graph`` that ``wanted`` needs (default: all), each after those it reads."""
    waiting = set(graph) if wanted is None else needed(graph, wanted) & set(graph)
    while waiting:
        ready = [n for n in graph if n in waiting and not waiting.intersection(graph[n].reads) - {n}]
        if not ready:
            raise ValueError(f"columns read each other: {', '.join(sorted(waiting))}")
        df = df.withColumns({n: graph[n].column() for n in ready})
        waiting.difference_update(ready)
    return df
