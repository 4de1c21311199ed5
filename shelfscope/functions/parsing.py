"""Reading raw capture text: prices, currencies, numbers, flags, stamps, sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope import settings

_DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
_WHOLE_TEXT = r"^ *[+-]?[0-9]+ *$"
_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Run stamps look like 2026-03-01T06-30-00Z: a UTC wall-clock time.
_RUN_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def detect_currency(price: Column | str, pattern: str = settings.CURRENCY_MARK_PATTERN) -> Column:
    """Leftmost currency mark in a raw price: three capitals or a symbol.

    No mark gives the empty text and a NULL price gives NULL.
    """
    return F.regexp_extract(_col(price), pattern, 1)


def normalize_currency(detected: Column | str, price: Column | str,
                       symbol_map: Mapping[str, str] | None = None,
                       unknown: str = settings.UNKNOWN_CURRENCY) -> Column:
    """Currency code used for conversion: mapped symbols, else the mark; UNKNOWN for no price."""
    symbol_map = settings.CURRENCY_SYMBOL_MAP if symbol_map is None else symbol_map
    detected = _col(detected)
    mapped = detected
    for symbol, code in symbol_map.items():
        mapped = F.when(detected == F.lit(symbol), F.lit(code)).otherwise(mapped)
    return F.when(_col(price).isNull(), F.lit(unknown)).otherwise(mapped)


def parse_price(text: Column | str) -> Column:
    """Keep only digits and dots, then read a number; NULL when nothing valid remains."""
    stripped = F.regexp_replace(_col(text), r"[^0-9.]", "")
    return F.when(stripped.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                  stripped.try_cast("double"))


def parse_decimal(text: Column | str) -> Column:
    """The text as a decimal number, NULL if it is not one."""
    c = _col(text)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_whole(text: Column | str) -> Column:
    """The text as a whole number (int), NULL if it is not one or does not fit."""
    c = _col(text)
    return F.when(c.rlike(_WHOLE_TEXT), F.trim(c).try_cast("int"))


def parse_flag(text: Column | str, true_texts: list[str] | None = None) -> Column:
    """True for the configured true texts in any case, spaces ignored; anything else false."""
    true_texts = settings.TRUE_TEXTS if true_texts is None else true_texts
    return F.coalesce(F.lower(F.trim(_col(text))).isin(true_texts), F.lit(False))


def parse_day(text: Column | str) -> Column:
    """A landing-day text YYYY-MM-DD as a date, NULL if invalid."""
    c = _col(text)
    return F.when(c.rlike(_DAY_TEXT), c.try_cast("date"))


def parse_run_timestamp(text: Column | str) -> Column:
    """A run stamp YYYY-MM-DDTHH-mm-ssZ as a UTC wall-clock timestamp, NULL otherwise.

    The text is rewritten to ISO form and cast to a zone-less timestamp, so the
    result does not depend on the session time zone.
    """
    c = _col(text)
    iso = F.concat(F.substring(c, 1, 10), F.lit(" "),
                   F.translate(F.substring(c, 12, 8), "-", ":"))
    return F.when(c.rlike(_RUN_TEXT), iso.try_cast("timestamp_ntz"))


def parse_sales_volume(text: Column | str) -> Column:
    """Units stated by a sales text.

    If some run of digits and dots is directly followed by a capital K, the
    first run of digits and dots times 1000, fraction dropped; otherwise the
    first run of digits; otherwise NULL.
    """
    c = _col(text)
    first_number = F.regexp_extract(c, r"[0-9.]+", 0)
    thousands = (F.when(first_number.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                        F.regexp_extract(first_number, r"^[0-9]*\.?[0-9]{0,3}", 0).try_cast("decimal(18,3)"))
                 * F.lit(1000)).try_cast("int")
    first_digits = F.regexp_extract(c, r"[0-9]+", 0)
    return (F.when(c.rlike(r"[0-9.]K"), thousands)
            .when(c.rlike(r"[0-9]"), first_digits.try_cast("int")))


def run_text(ts) -> str:
    """The run stamp text of a time, in the landed form YYYY-MM-DDTHH-mm-ssZ."""
    return ts.strftime("%Y-%m-%dT%H-%M-%SZ")


def run_text_after(text: Column | str, ts) -> Column:
    """A filter implied by ``parse_run_timestamp(text) > ts``, on the raw text.

    Well-formed stamps sort as text in time order, so every stamp that parses
    to a later time is also greater as text.  The comparison needs no parsing
    and reaches the Parquet reader, which skips row groups of older runs.
    """
    return _col(text) > F.lit(run_text(ts))
