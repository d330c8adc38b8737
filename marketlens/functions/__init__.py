"""Reusable column expressions (all JVM-side, inside whole-stage codegen)."""

from marketlens.functions.numeric import half_up_ratio, money_cents, pct_rate
from marketlens.functions.text import blank_to_null, clean_upper, strip_blanks, normalise_phrase_text
from marketlens.functions.keys import content_key, unit_hash
from marketlens.functions.timeparse import parse_instant, utc_day_number

__all__ = [
    "half_up_ratio",
    "money_cents",
    "pct_rate",
    "blank_to_null",
    "clean_upper",
    "strip_blanks",
    "normalise_phrase_text",
    "content_key",
    "unit_hash",
    "parse_instant",
    "utc_day_number",
]
