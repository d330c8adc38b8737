"""Exact duplicates of arriving texts against grouping by the whole normalised text."""
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm.exact_dedup import exact_duplicates, single_spaced
from marketlens.session import materialiser

TEXTS = ["a b", "a  b", "a\t\r\nb", "a b ", " a b", "a\xa0b", "a\x1cb", "", None, " ", "\n\n", "A b", "x" * 100_000, "x" * 100_000, "a b", "c \x0b d", "c d"]


def land(spark, folder, rows):
    spark.createDataFrame(rows, "text string, doc_id long, digest int, file string").coalesce(1).write.mode("append").parquet(folder)


def expected(rows):
    groups = defaultdict(list)
    for text, doc, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc)
    return sorted(((doc, min(group), len(group)) for group in groups.values() for doc in group))


@pytest.mark.parametrize("weak", [False, True])
def test_groups_follow_whole_texts_over_several_runs(spark, tmp_path, weak):
    """A digest with many collisions gives the same groups, since hits are compared in full."""
    source, state = str(tmp_path / "texts"), str(tmp_path / "state")
    kind = {"digest": lambda text: F.encode(F.substring(text, 1, 1), "utf-8")} if weak else {}
    first = [(text, 50 - i, 1, "x") for i, text in enumerate(TEXTS)]
    second = [("a b", 3, 1, "x"), ("new", 2, 1, "x"), (None, 1, None, None)]
    run = lambda: [tuple(r) for r in exact_duplicates(spark, source, state, materialiser(spark, "test"), files_per_batch=1, **kind)
                   .select("doc_id", "keep_id", "group_size", "kept").collect()]
    land(spark, source, first[:9])
    land(spark, source, first[9:])
    found = run()
    assert sorted(r[:3] for r in found) == expected(first)
    land(spark, source, second)
    found = run()
    assert sorted(r[:3] for r in found) == expected(first + second)
    assert all(kept == (doc == keep) for doc, keep, _, kept in found)


def test_repeated_rows_missing_ids_and_an_empty_table(spark, tmp_path):
    source = str(tmp_path / "texts")
    land(spark, source, [])
    empty = exact_duplicates(spark, source, str(tmp_path / "first"), materialiser(spark, "test"))
    assert empty.count() == 0 and set(empty.columns) == {"doc_id", "digest", "keep_id", "group_size", "kept"}
    land(spark, source, [("a", 7, 1, "x"), ("a", 7, 1, "x"), ("a", None, 1, "x"), ("b", None, 1, "x")])
    found = exact_duplicates(spark, source, str(tmp_path / "second"), materialiser(spark, "test")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found) == [(0, 0, 1), (0, 7, 3), (7, 7, 3), (7, 7, 3)]
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]


def test_white_space_is_ascii_only(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for row in rows.select("text", single_spaced(F.col("text")).alias("spaced")).collect():
        assert row.spaced == re.sub("[\x20\x09-\x0d]+", " ", row.text or "")
