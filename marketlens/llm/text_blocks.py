"""Long texts in blocks that end between words, and words as the tokenizers' patterns see them."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Unicode white space, as `\s` in the tokenizers' patterns; Python's own `\s` also takes four control characters.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[^{WHITE}]+")
_GAP = re.compile(f"[{WHITE}]")
#: White space where only ASCII counts, as in `bytes.split`.
ASCII_GAP = re.compile(r"[\t-\r ]")
#: Characters of a text that are held as separate words at a time.
BLOCK = 1 << 20


def split_words(text: str) -> list[str]:
    """The runs of characters between white space."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space for split() only
        return _WORD.findall(text)
    return text.split()


def whole_word_blocks(text: str, size: int = BLOCK, between: re.Pattern = _GAP) -> Iterator[str]:
    """``text`` in consecutive blocks of about ``size`` characters, each ending before a match of ``between`` or with the text."""
    start = 0
    while len(text) - start > size:
        gap = between.search(text, start + size)
        if gap is None:
            break
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]
