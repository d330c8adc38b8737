"""Samples of about a fixed size that don't depend on how the rows are stored."""

from __future__ import annotations


def hash_limit(rows: int, sample: int) -> int:
    """The signed 64-bit hash up to which about ``sample`` of ``rows`` keys are chosen; all of them if there are no more.

    The share is taken of the whole range of the hash, so it stays above zero for any table.
    """
    return max(0, (1 << 64) * min(rows, sample) // max(1, rows) - 1) - (1 << 63)
