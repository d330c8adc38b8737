"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A huge document is encoded a chunk at a time, so memory doesn't grow with it.  Consecutive chunks overlap, and the
tokenizer's own offsets tell where its words begin in both.  A place where both begin a word is a stable boundary: the
tokens before it are taken from the left chunk and those after it from the right one.

Why it is stable: the byte-level pattern finds words from left to right and looks only ahead, a few characters at most.
So the left chunk, which begins where the last boundary was, has all words right but those near its end, and from a
place where both chunks begin a word they go on alike.  Merges never cross words.  If the overlap holds no such place, as
inside a very long word, it is widened, in the end to the whole left chunk.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers, processors

#: Characters in a chunk and in the first overlap.
CHUNK, OVERLAP = 1 << 14, 256
#: Characters that the pattern looks at from the beginning of a word on, at most, to tell whether it ends ("'ll" and one more).
LOOKAHEAD = 4


class ChunkEncoder:
    """A byte-level tokenizer that counts the tokens of texts of any length."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = self.tokenizer.pre_tokenizer
        if not isinstance(split, pre_tokenizers.ByteLevel) or split.add_prefix_space or self.tokenizer.normalizer is not None:
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        added = self.tokenizer.get_added_tokens_decoder().values()
        if reaching := [t.content for t in added if t.lstrip or t.rstrip]:
            raise ValueError(f"special tokens that take the space around them: {reaching}")
        # adds no tokens and leaves the space before a word in its offsets
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        # a special token cut by the end of a chunk looks like other words
        self.unsure = max([LOOKAHEAD, *(len(t.content) for t in added)])

    def words(self, text: str, start: int, stop: int) -> tuple[dict[int, int], int]:
        """The tokens before each word of a part of ``text``, by where the word begins, and those of the whole part.

        The first word is left out, since the part may begin inside it.
        """
        encoded = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
        numbers, offsets = encoded.word_ids, encoded.offsets
        begins = {start + offsets[i][0]: i for i in range(1, len(numbers)) if numbers[i] != numbers[i - 1]}
        return begins, len(numbers)

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """The number of tokens of the whole ``text``."""
        if len(text) <= chunk:
            return len(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])
        total, done, stop = 0, 0, chunk  # tokens of the text before `done`, a boundary; the left chunk goes on to `stop`
        left, tokens = self.words(text, done, stop)
        skipped = 0  # tokens of the left chunk that lie before `done`
        while stop < len(text):
            wide = overlap
            while True:
                start = max(done, stop - wide)
                further = min(len(text), stop + max(chunk, wide))
                right, right_tokens = self.words(text, start, further)
                if start == done:  # the chunk itself, encoded further
                    shared, before = done, 0
                    break
                shared = max((b for b in right if b in left and done < b <= stop - self.unsure), default=None)
                if shared is not None:
                    before = right[shared]
                    break
                wide *= 2
            if shared > done:
                total += left[shared] - skipped
            left, tokens, skipped, done, stop = right, right_tokens, before, shared, further
        return total + tokens - skipped


_LOADED: dict[str, ChunkEncoder] = {}


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each text by a byte-level tokenizer file, without begin, end or added special tokens.

    Special strings inside a text count as the tokenizer handles them by default.  Null and empty texts have none.
    ``tokenizer_file`` is a path that every executor can open.
    """
    if not os.path.basename(tokenizer_file).endswith(".json"):
        raise ValueError(f"not a tokenizers file: {tokenizer_file}")

    def counts(texts: pd.Series) -> pd.Series:
        encoder = _LOADED.get(tokenizer_file) or _LOADED.setdefault(tokenizer_file, ChunkEncoder(tokenizer_file))
        return pd.Series([encoder.count(t) if t else 0 for t in texts], dtype="int64")
    return F.pandas_udf(counts, "long")(text)
