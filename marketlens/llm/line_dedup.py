"""Removal of lines that a site repeats on many of its pages.

Navigation, notices and slogans recur across the pages of one site.  A line's frequency is taken relative to its site:
the pages of the host that hold the line, divided by all pages of the host.  Lines above a ratio are boilerplate there
and are dropped from every page of that host; the same line stays on hosts where it is rare.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a host's pages above which a line is boilerplate, and the pages it must be on at least.
MAX_RATIO, MIN_PAGES = 0.08, 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r"))


def _fingerprint(line: Column) -> Column:
    """Lines that differ only in outer blanks are one line."""
    return F.xxhash64(_bare(line))


def boilerplate_lines(pages: DataFrame, host: str, store: Callable[[DataFrame], DataFrame],
                      max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, boilerplate): the fingerprints of each host's boilerplate lines, for hosts that have any.

    A page counts once for a line, however often it repeats it.  Since every such line is on more than ``max_ratio``
    of the pages, a host has at most (distinct lines per page) / ``max_ratio`` of them.
    """
    known = pages.where(F.col(host).isNotNull())
    totals = store(known.groupBy(F.col(host).alias("site")).agg(F.count(F.lit(1)).alias("pages")))
    fingerprints = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: _bare(x) != ""), _fingerprint))
    counts = (known.select(F.col(host).alias("site"), F.explode(fingerprints).alias("line"))
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    return store(counts.join(totals, "site").where(F.col("n") > max_ratio * F.col("pages"))
                 .groupBy("site").agg(F.collect_set("line").alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, store: Callable[[DataFrame], DataFrame], host: str = "source",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with their boilerplate lines taken out of ``text`` and a count ``lines_dropped``.

    All pages are kept: one that holds only boilerplate is left with an empty text.  Blank lines are never dropped.
    Null texts stay null, and pages without a host stay as they are.  The result has all columns of ``pages``; its
    own column replaces one of the same name.
    """
    found = boilerplate_lines(pages, host, store, max_ratio, min_pages).select(
        F.col("site").alias("_site"), F.col("boilerplate").alias("_boilerplate"))
    joined = pages.drop("lines_dropped").join(found, F.col(host) == F.col("_site"), "left")
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda x: (_bare(x) == "") | ~F.array_contains("_boilerplate", _fingerprint(x)))
    affected = F.col("_boilerplate").isNotNull() & F.col("text").isNotNull()
    return (joined.withColumn("_kept", F.when(affected, kept))
            .withColumn("lines_dropped", F.when(affected, F.size(lines) - F.size("_kept")).otherwise(0))
            .withColumn("text", F.when(affected, F.array_join("_kept", "\n")).otherwise(F.col("text")))
            .drop("_site", "_boilerplate", "_kept"))
