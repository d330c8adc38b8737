"""Documents as token pieces, packed into as few sequences of a fixed length as possible.

The tokens are counted and cut where the text is; only short rows about the pieces move.  The histogram of piece
lengths decides the packing (see ``packing_plan``); every piece then finds its place by its number among the pieces of
its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.numbering import number_within
from marketlens.llm.packing_plan import plan_packing
from marketlens.llm.text_blocks import split_words, whole_word_blocks

#: Words a Python worker remembers, and the longest of them: bounds its memory.
REMEMBERED, LONGEST = 600_000, 48
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


class WordIds(dict):
    """The token ids of each word as little-endian 32-bit numbers, encoded when the word is first met.

    Right for tokenizers that lower the case, drop white space and split at it and between letters and punctuation, so
    that a text's ids are those of its words in turn.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,;:!?")
        if letters != word and letters.lower().isalpha():  # the tokenizer splits here too
            ids = self[letters] + self[word[len(letters):]]
        elif word.isascii() and word != word.lower() and word.isalpha():  # it lowers the case first
            ids = self[word.lower()]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= LONGEST and len(self) < REMEMBERED:  # frequent words are met early
            self[word] = ids
        return ids


_LOADED: dict[str, WordIds] = {}


def cut_pieces(words: WordIds, text: str | None, end_id: int, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, checksum of the ids) for a text's ids with ``end_id`` after them."""
    piece, start, full, held = 0, 0, 4 * capacity, b""
    for block in whole_word_blocks(text or ""):
        held += b"".join(map(words.__getitem__, split_words(block)))
        while len(held) > full:
            yield piece, start, capacity, zlib.crc32(held[:full])
            piece, start, held = piece + 1, start + capacity, held[full:]
    held += np.array([end_id], dtype="<u4").tobytes()
    for at in range(0, len(held), full):
        part = held[at:at + full]
        yield piece, start, len(part) // 4, zlib.crc32(part)
        piece, start = piece + 1, start + len(part) // 4


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens; only a document's last piece can be shorter.

    A null or empty text is the end id alone.  ``tokenizer_file`` is a path that every executor can open.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _LOADED.get(tokenizer_file) or _LOADED.setdefault(tokenizer_file, WordIds(tokenizer_file))
        for batch in batches:
            rows = [(doc, *cut) for doc, text in zip(batch["doc_id"], batch["text"]) for cut in cut_pieces(words, text, end_id, capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
    return documents.select("doc_id", "text").mapInPandas(pieces, PIECES)


def pack_documents(documents: DataFrame, store: Callable[[DataFrame], DataFrame], tokenizer_file: str,
                   end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens without gaps.  An empty table gives an empty
    result; columns other than doc_id and text are left out.
    """
    pieces = store(token_pieces(documents, tokenizer_file, end_id, capacity))
    counts = {r.length: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs, _ = plan_packing(counts, capacity)
    # a plan has a few runs for each of at most `capacity` lengths, however many documents there are
    plan = F.broadcast(documents.sparkSession.createDataFrame(
        pd.DataFrame(runs, columns=["run_length", "first", "count", "sequence", "offset"], dtype="int64"),
        "run_length long, first long, count long, sequence long, offset long"))
    numbered = number_within(pieces, "length", ["doc_id", "piece"], "number")
    return (numbered.join(plan, (F.col("length") == F.col("run_length")) & (F.col("number") >= F.col("first"))
                          & (F.col("number") < F.col("first") + F.col("count")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"))
