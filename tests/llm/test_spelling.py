"""Spelling variants against a comparison of all pairs of words."""
import random
import re
from collections import Counter

from marketlens.llm.spelling import spelling_variants, word_counts
from marketlens.session import materialiser, ship_library


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, times=10):
    forms, near = {}, {}
    for word, n in counts.items():
        others = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        near[word] = len(others)
        forms[word] = min(others)[1] if others and -min(others)[0] >= times * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, n, near[word], forms[word], counts.get(forms[word]), root))
    return rows


def variants(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants(words, materialiser(spark, "test"))
    return {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()}


def test_neighbours_forms_and_roots_equal_all_pairs(spark):
    """Made-up words over few letters, so that doubled letters, chains of forms and ties are common."""
    rng = random.Random(5)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([2, 3, 20, 30, 30, 300, 3000]) for _ in range(400)}
    assert variants(spark, counts) == expected(counts)


def test_words_of_one_range_are_neighbours_of_each_other_only_once(spark):
    counts = {"balloon": 100, "baloon": 9, "ballon": 9, "balloons": 1000, "baloons": 2, "xalloon": 2}
    assert variants(spark, counts) == expected(counts)
    assert variants(spark, {}) == set()


def test_words_of_whole_texts(spark):
    """Odd texts: null, empty, one word over a megabyte, letters that Latin-1 lacks, and a multiplication sign."""
    ship_library(spark)
    store = materialiser(spark, "test")
    texts = [None, "", "Straßen-ÉCLAIRS straßen éclairs", "ÉCLAIRS Éclairs", "longest" * 200_000, "longest" * 200_000, "naïvetés\nnaïvetés",
             "abcdef×g abcdef×G", "Łódźkich Łódźkich", "short short", "x " * 700_000 + "distant distant"]
    rows = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    wanted = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(word_counts(rows, store).collect()) == {w: n for w, n in wanted.items() if len(w) >= 7 and n > 1}
    assert word_counts(rows.limit(0), store).count() == 0
