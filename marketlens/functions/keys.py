"""Content-derived keys from SHA-256."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.lit(c) if not isinstance(c, Column) else c


def content_key(prefix: str, digits: int, namespace: str, *fields) -> Column:
    """``prefix`` + the first ``digits`` upper-case hex digits of SHA-256 of the fields.

    The namespace comes first and the fields are joined with ``|``.  A null
    field makes the key null, so callers reject incomplete rows first.
    """
    parts = [F.lit(namespace)] + [_col(f) for f in fields]
    joined = F.concat_ws("|", *parts)
    any_null = None
    for p in parts[1:]:
        any_null = p.isNull() if any_null is None else (any_null | p.isNull())
    key = F.concat(F.lit(prefix), F.upper(F.substring(F.sha2(joined, 256), 1, digits)))
    return F.when(~any_null, key) if any_null is not None else key


def unit_hash(salt: str, value) -> Column:
    """A reproducible number in [0, 1): first 8 hex digits of SHA-256 of salt|value over 2^32."""
    hexdigits = F.substring(F.sha2(F.concat_ws("|", F.lit(salt), _col(value)), 256), 1, 8)
    return F.conv(hexdigits, 16, 10).cast("long") / F.lit(float(2 ** 32))
