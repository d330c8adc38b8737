"""Hard negatives against scores of all pairs, and the bounds of the tree."""
import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives as hn
from marketlens.session import materialiser, ship_library


def expected(ids, labels, rows, anchors, positives=5, negatives=10):
    out = set()
    for a in anchors:
        scores = rows @ rows[a]
        best = lambda good, count: sorted(((-int(scores[i]), int(ids[i])) for i in good), )[:count]
        others = np.arange(len(ids)) != a
        for score, positive in best(np.flatnonzero(others & (labels == labels[a])), positives):
            p = -score
            fit = np.flatnonzero((labels != labels[a]) & (30 * p <= 100 * scores) & (100 * scores <= 90 * p))
            out |= {(int(ids[a]), positive, rank, i, p, -s) for rank, (s, i) in enumerate(best(fit, negatives), 1)}
    return out


def test_negatives_equal_all_pairs_over_many_trees(spark, monkeypatch):
    """Made-up vectors with many equal scores, a label with half of all rows and one with a single row."""
    ship_library(spark)
    monkeypatch.setattr(hn, "SMALL_TREE", 150)
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-9, 10, (700, 6)), np.tile(rng.integers(-9, 10, (1, 6)), (100, 1)), np.zeros((5, 6), int)])
    ids = rng.permutation(len(vectors)) + 1
    labels = np.where(rng.random(len(ids)) < 0.5, 0, rng.integers(1, 5, len(ids)))
    labels[0], ids[0] = 99, 5000
    table = [(int(i), int(l), v.tolist(), "x") for i, l, v in zip(ids, labels, vectors)]
    odd = [(9000, None, [1] * 6, "x"), (9010, 1, None, "x"), (9020, 1, [None] + [1] * 5, "x"), (9030, 1, [1, 2], "x"), (9040, 1, [], "x"), (None, 1, [9] * 6, "x"), table[3]]
    frame = spark.createDataFrame(table + odd, "vec_id long, label int, vector array<long>, tree string")
    found = hn.hard_negatives(frame, F.col("vec_id") % 10 == 0, materialiser(spark, "test")).collect()
    wanted = expected(ids, labels, vectors, np.flatnonzero(ids % 10 == 0))
    assert len(found) == len(wanted) > 1000 and {tuple(r) for r in found} == wanted
    assert hn.hard_negatives(frame.limit(0), F.lit(True), materialiser(spark, "test")).count() == 0
    assert hn.hard_negatives(frame, F.lit(False), materialiser(spark, "test")).count() == 0


def test_the_tree_holds_every_row_once_within_its_bounds():
    rng = np.random.default_rng(4)
    rows, labels = rng.integers(-50, 50, (3000, 8)).astype(float), rng.integers(0, 3, 3000)
    tree = hn.pack(np.arange(3000), labels, rows, leaf=16)
    assert sorted(tree.ids) == list(range(3000)) and (tree.rows == rows[tree.ids]).all()
    anchor = rng.integers(-50, 50, (1, 8)).astype(float)
    least, greatest = (x[0] for x in hn.intervals(tree, anchor))

    def members(node):
        inside = tree.children[node]
        found = np.arange(inside.start, inside.stop) if tree.is_leaf[node] else np.concatenate([members(c) for c in inside])
        scores = tree.rows[found] @ anchor[0]
        assert least[node] <= scores.min() and scores.max() <= greatest[node]
        assert (tree.labels[node] == [labels[tree.ids[found]].min(), labels[tree.ids[found]].max()]).all()
        return found

    assert len(members(0)) == 3000 and max(len(c) for c in tree.children) <= 16


def test_a_search_passes_over_boxes_that_cannot_count():
    """Rows in two far corners: those opposite the anchor are never scored."""
    rows = np.concatenate([np.full((640, 4), 100.0), np.full((640, 4), -100.0)]) + np.arange(1280)[:, None] % 7
    tree = hn.pack(np.arange(1280), np.zeros(1280, int), rows)
    scored = []

    class Counting(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    watched = tree._replace(rows=tree.rows.view(Counting))
    anchor = np.ones(4)
    least, greatest = (x[0] for x in hn.intervals(tree, anchor[None]))
    found = hn.search(watched, -1, 0, anchor, least, greatest, [(-np.inf, np.inf)], 5, True)
    assert [i for _, i in found[0]] == [6, 13, 20, 27, 34] and sum(scored) <= 640
