"""Stable keys and fingerprints computed from values alone.

Keys never depend on row order or on other rows, so keys made by separate
batches, reruns or executors agree without a global sort or a sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope import settings

# Each non-NULL value enters as "<length>:<text>" and NULL as "N"; every part
# starts with a digit or N and its length is stated, so the joined text
# determines the values exactly.
_NULL_MARK = "N"
_FIELD_SEP = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def change_hash(*columns: Column | str, separator: str = settings.HASH_SEPARATOR) -> Column:
    """Hex MD5 of the values as text joined by the separator, NULL read as empty text."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns]
    return F.md5(F.concat_ws(separator, *parts))


def _encoded(columns) -> Column:
    """An unambiguous text form of several values: each is length-prefixed, NULL is a mark."""
    parts = []
    for c in columns:
        text = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text),
                                F.lit(_NULL_MARK)))
    return F.concat_ws(_FIELD_SEP, *parts)


def hash_key(*columns: Column | str) -> Column:
    """Non-negative 60-bit key from the first 15 hex digits of an MD5 of the values.

    NULL and the empty text are told apart and values cannot run into each
    other.  Zone-less timestamps enter as their text, so the key does not
    depend on the session time zone.
    """
    return F.conv(F.substring(F.md5(_encoded(columns)), 1, 15), 16, 10).cast("bigint")


def row_digest(*columns: Column | str) -> Column:
    """128-bit hex digest of a row's values, NULL told apart from any text."""
    return F.md5(_encoded(columns))


def label_key(label: Column | str) -> Column:
    """Stable non-negative key of a label (used for the badge dimension)."""
    return hash_key(label)


def date_key(day: Column | str) -> Column:
    """The number YYYYMMDD of a date."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")
