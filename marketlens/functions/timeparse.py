"""Parsing of ISO-8601 instants sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or a blank, time with optional fraction, then Z, an offset or nothing (read as UTC).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def parse_instant(c) -> Column:
    """The instant a stripped ISO-8601 text names, as a UTC timestamp; null if it names none."""
    s = F.col(c) if isinstance(c, str) else c
    # without a zone the text would be read in the session's; most texts end in Z, which is found without a pattern
    zoned = F.when(s.endswith("Z") | s.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT), F.try_to_timestamp(zoned))


def utc_day_number(c) -> Column:
    """Days since 1970-01-01 of an instant's date in UTC, whatever the session's zone."""
    return F.floor(F.unix_seconds(c) / 86_400).cast("int")
