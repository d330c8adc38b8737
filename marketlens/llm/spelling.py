"""Spelling variants of words: those one inserted, deleted or replaced character apart, by permuterm rotations.

A word is marked at its end and turned so that each of its characters comes last once.  Two words that differ in one
character have the same turned text before it, so sorting the rotations brings them together: they share a prefix that
skips the edited character.  A word that lacks the character has that prefix as a whole rotation of its own.  Such a
range holds at most one word per character of the alphabet and the one without, so it never grows with the corpus, and
all of its members are neighbours: nothing is compared in vain.

Frequent words are taken as the forms that their much rarer neighbours were meant to be.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.settings import FEW_TEXTS, settings
from marketlens.llm.text_blocks import whole_word_blocks

LETTERS = "A-Za-zÀ-ÿ"
END = "$"
#: Different words that a task counts before it passes them on: bounds its memory.
HELD = 100_000


def word_counts(documents: DataFrame, store: Callable[[DataFrame], DataFrame], least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of letters in the whole texts, A-Z in lower case, with their number of occurrences.

    Shorter and rarer words are left out.  Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, found = re.compile(f"[{LETTERS}]{{{least_length},}}"), Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return rows
        for batch in batches:
            for text in batch.column(0):
                for block in whole_word_blocks(text.as_py() or ""):
                    # as bytes, lower() changes nothing but A-Z
                    found.update(runs.findall(block.encode().lower().decode()))
                    if len(found) >= HELD:
                        yield counted()
        yield counted()

    with settings(documents.sparkSession, FEW_TEXTS):
        return store(documents.select("text").mapInArrow(count, "word string, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _rotations(words: DataFrame) -> DataFrame:
    """(range, word, n, edited): each word in the ranges that it shares with its neighbours.

    ``edited`` is the character that the range skips, or null where the range is a whole rotation of the word.
    """
    marked, length = F.concat("word", F.lit(END)), F.length("word")
    turned = lambda after, before: F.concat(F.substr(marked, after), F.substr(marked, F.lit(1), before))
    skipping = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(turned(i + 1, i - 1).alias("range"), F.substr("word", i, F.lit(1)).alias("edited")))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(turned(i + 1, i).alias("range"), F.lit(None).cast("string").alias("edited")))
    return words.where("word != ''").select("word", "n", F.explode(F.concat(skipping, whole)).alias("at")).select("at.range", "word", "n", "at.edited")


def nearest_forms(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): how many neighbours a word has, and the most frequent one.

    Ties go to the smallest word in code point order.  Words without neighbours are left out.
    """
    everyone = Window.partitionBy("range")
    ordered = everyone.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # the same deletion from a doubled letter shows in two ranges; it counts where the first of the letters is skipped
    doubled = F.coalesce(F.substr("range", F.lit(-1)) == F.col("edited"), F.lit(False))
    lacking = F.col("edited").isNull()
    members = _rotations(words).withColumns({"lacking": lacking, "doubled": doubled})
    # all but one of the first three are neighbours of any member, so the best one is among them
    best = F.array(*(F.nth_value(F.struct((-F.col("n")).alias("order"), "word", "lacking", "doubled"), i).over(ordered) for i in (1, 2, 3)))
    scanned = members.withColumns({
        "members": F.count(F.lit(1)).over(everyone),
        "any_lacking": F.max("lacking").over(everyone), "any_doubled": F.max("doubled").over(everyone),
        "best": best}).where("members > 1")
    apart = (F.col("lacking") & F.col("any_doubled")) | (F.col("doubled") & F.col("any_lacking"))
    others = F.filter("best", lambda x: x.isNotNull() & (x["word"] != F.col("word"))
                      & ~(x["lacking"] & F.col("doubled")) & ~(x["doubled"] & F.col("lacking")))
    near = scanned.select("word", (F.col("members") - 1 - apart.cast("long")).alias("near"),
                          F.get(others, F.lit(0)).alias("best"))
    return (near.where("near > 0").groupBy("word")
            .agg(F.sum("near").alias("n_near"), F.min(F.struct("best.order", "best.word")).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.order")).alias("form_n")))


def spelling_variants(words: DataFrame, store: Callable[[DataFrame], DataFrame], times: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each of ``words`` (word, n).

    ``form`` is the most frequent neighbour if it is at least ``times`` as frequent as the word, else null.  ``root``
    is where the forms lead in the end, or the word itself.  Words are distinct and don't hold the end mark ``$``; they
    are read twice, so a table that is costly to compute should be stored first.  An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variant")
    found = words.join(nearest_forms(words), "word", "left")
    frequent = F.col("form_n") >= times * F.col("n")
    found = store(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")))
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the steps taken, and every step multiplies the frequency
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        steps = store(steps.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return found.join(steps.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
