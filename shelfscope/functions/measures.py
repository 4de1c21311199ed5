"""Measures and labels derived from typed listing columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope import settings


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_count(term: Column | str) -> Column:
    """Words in a term: trim spaces, split at runs of white space; empty text counts 1."""
    return F.size(F.split(F.trim(_col(term)), r"\s+"))


def discount_pct(price: Column | str, original: Column | str) -> Column:
    """(original - price) / original * 100 when original > 0, else NULL; unrounded."""
    price, original = _col(price), _col(original)
    return F.when(price.isNotNull() & (original > 0), (original - price) / original * 100.0)


def _exact(number: Column, digits: str) -> Column:
    """A double as a decimal from its shortest text form, or NULL where that would round it."""
    exact = number.cast("string").try_cast(f"decimal({digits})")
    return F.when(exact.cast("double") == number, exact)


def to_usd(amount: Column | str, rate: Column | str) -> Column:
    """Amount times rate, half up to cents; NULL only if one of them is.

    The product is exact in decimal for amounts up to 16 digits and rates up to
    4, or both up to 10, before the point.  Beyond that a double has no cents to
    lose, and doubles are multiplied.
    """
    amount, rate = _col(amount).cast("double"), _col(rate).cast("double")
    return F.coalesce(
        F.round(_exact(amount, "24,8") * _exact(rate, "12,8"), 2).cast("double"),
        F.round(_exact(amount, "18,8") * _exact(rate, "18,8"), 2).cast("double"),
        F.round(amount * rate, 2))


def badge_label(flags: Sequence[Column | str],
                labels: Sequence[str] = tuple(lbl for _, lbl in settings.BADGE_LABELS),
                none_label: str = settings.NO_BADGE_LABEL,
                separator: str = settings.BADGE_SEPARATOR) -> Column:
    """Labels of the true flags joined in order; the none label when all are false."""
    joined = F.concat_ws(separator, *[F.when(_col(f), F.lit(lbl)) for f, lbl in zip(flags, labels)])
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit(none_label))


def percent_of(count: Column | str, total: Column | str) -> Column:
    """100 * count / total rounded half up to 2 places, computed exactly in integers."""
    n, t = _col(count).cast("bigint"), _col(total).cast("bigint")
    scaled, divisor = n * 20000 + t, t * 2
    whole = ((scaled - scaled % divisor) / divisor).cast("bigint")
    return F.when(t > 0, whole.cast("double") / 100.0)
