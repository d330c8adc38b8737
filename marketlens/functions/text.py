"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = " \t"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing blanks and tabs (Spark's ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(_BLANKS))


def blank_to_null(c) -> Column:
    """Strip blanks and tabs and turn an empty result into null."""
    s = strip_blanks(c)
    return F.when(s != "", s)


def clean_upper(c) -> Column:
    """Stripped, upper-cased value; blank becomes null."""
    return F.upper(blank_to_null(c))


def normalise_phrase_text(c) -> Column:
    """Lower case, hyphens to spaces, runs of white space to one space, trimmed."""
    s = F.regexp_replace(F.lower(_col(c)), "-", " ")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.btrim(s, F.lit(" "))
