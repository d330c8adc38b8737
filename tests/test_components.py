import random

from marketlens.operators.components import connected_components
from marketlens.session import materialiser


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is None or b is None or a == b:
            continue
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_equal_a_union_find(spark):
    rng = random.Random(7)
    cases = [
        [(i, i + 1) for i in range(60)],                                      # a chain
        [(0, i) for i in range(1, 80)] + [(500, i) for i in range(501, 520)],  # hubs
        [(rng.randrange(300), rng.randrange(300)) for _ in range(220)],
        [(5, 5), (None, 3), (9, 2), (9, 2), (2, 9)],                           # self-link, null, repeats
        [],
    ]
    for links in cases:
        df = spark.createDataFrame(links, "a long, b long")
        rows = connected_components(df, materialiser(spark, "test")).collect()
        got = {r.node: r.component for r in rows}
        assert len(rows) == len(got)
        assert got == union_find(links)


def test_text_nodes(spark):
    df = spark.createDataFrame([("c", "b"), ("b", "a"), ("x", "y")], "l string, r string")
    got = {r.node: r.component for r in connected_components(df, materialiser(spark, "test")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
