"""Records of large text exports, read by many tasks at a time.

Quoted text may hold line breaks, so a task that starts in the middle of a file can't tell from its first line whether a
record starts there.  The parity of the quotes before it does: inside quoted text it is odd.  A first scan counts the quotes of
each byte range.  Put in order, these few rows tell how each range begins, and the last scan returns whole records: a range
leaves its first lines out if they end a record of the range before, and takes from the next what its own last record lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE = ["file", "start"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of each byte range, in order."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def _heads(lines: DataFrame) -> DataFrame:
    """(file, start, head, whole): the lines of each range up to the first with an odd number of quotes, and whether
    there is no such line."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, list] = {}
        for batch in batches:
            for value, *place in zip(*(batch.column(i).to_pylist() for i in range(3))):
                head = found.setdefault(tuple(place), [[], True])
                if head[1]:
                    head[0].append(value)
                    head[1] = value.count('"') % 2 == 0
        yield pa.RecordBatch.from_pylist(
            [{"file": f, "start": s, "head": "\n".join(head), "whole": whole} for (f, s), (head, whole) in found.items()],
            pa.schema([("file", pa.string()), ("start", pa.int64()), ("head", pa.string()), ("whole", pa.bool_())]))
    return lines.mapInArrow(scan, "file string, start long, head string, whole boolean")


def _boundaries(lines: DataFrame) -> DataFrame:
    """(file, start, inside, rest) for the ranges that begin or end inside a record; ``rest`` is what follows up to its end."""
    order = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parity = lines.groupBy(*RANGE).agg((F.sum(quotes) % 2).alias("odd"))
    before = F.coalesce(F.sum("odd").over(order), F.lit(0)) % 2
    placed = parity.select(*RANGE, (before == 1).alias("inside"), ((before + F.col("odd")) % 2 == 1).alias("open"))
    # only ranges that begin inside a record are looked at again
    heads = _heads(lines.join(F.broadcast(placed.where("inside").select(*RANGE)), RANGE).select("value", *RANGE))
    # a record may go on through whole ranges; all of them belong to the range where it begins
    begins = F.col("open") & ~F.coalesce(F.col("whole"), F.lit(False))
    marked = placed.join(heads, RANGE, "left").withColumn("begun", F.last(F.when(begins, F.col("start")), True).over(order))
    parts = F.array_sort(F.collect_list(F.struct("start", "head")))
    rests = (marked.where("inside").groupBy("file", "begun").agg(F.array_join(F.transform(parts, lambda x: x["head"]), "\n").alias("rest"))
             .withColumnRenamed("begun", "start"))
    return marked.where("inside OR open").select(*RANGE, "inside").join(rests, RANGE, "left")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, header): each record of the quoted text files at ``path``; ``header`` marks the first one of a file.

    Quotes inside quoted text are doubled, and text without quotes around it holds none.  Blank lines between records
    are left out.
    """
    lines = _lines(spark, path)
    # at most one row per byte range
    placed = lines.join(F.broadcast(_boundaries(lines)), RANGE, "left").select("value", *RANGE, "inside", "rest")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, skipping, inside, rest, first = None, [], False, False, None, False
        out: list[tuple[str, bool]] = []

        def emit(text: str) -> None:
            nonlocal first
            text = text.removesuffix("\r")
            if text:
                out.append((text, first))
                first = False

        def close() -> None:
            if held:  # the range ends inside a record
                emit("\n".join([*held, rest] if rest is not None else held))
                held.clear()

        def batch_of() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array([r for r, _ in out], pa.string()), pa.array([h for _, h in out], pa.bool_())], ["record", "header"])
            out.clear()
            return made
        for batch in batches:
            ends = [(batch.column(1)[i].as_py(), batch.column(2)[i].as_py()) for i in (0, -1)] if len(batch) else []
            odd_lines = pc.any(pc.equal(pc.bit_wise_and(pc.count_substring(batch.column(0), '"'), 1), 1)).as_py()
            if ends == [current, current] and not (odd_lines or inside or skipping or held or first):
                plain = pc.replace_substring_regex(batch.column(0), r"\r\z", "")  # each line is a record
                plain = plain.filter(pc.not_equal(plain, ""))
                yield pa.RecordBatch.from_arrays([plain, pa.repeat(False, len(plain))], ["record", "header"])
                continue
            for value, file, start, begins_inside, missing in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if (file, start) != current:
                    close()
                    current, inside, rest, first = (file, start), bool(begins_inside), missing, start == 0
                    skipping = inside
                odd = value.count('"') % 2 == 1
                inside ^= odd
                if skipping:  # these lines belong to a record that began earlier
                    skipping = not odd
                    continue
                held.append(value)
                if not inside:
                    emit("\n".join(held))
                    held.clear()
            yield batch_of()
        close()
        yield batch_of()
    return placed.mapInArrow(records, "record string, header boolean")
