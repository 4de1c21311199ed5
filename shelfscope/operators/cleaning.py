"""Typing and cleaning conformed listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope import settings
from shelfscope.functions import parsing
from shelfscope.schemas import CLEAN_COLUMNS, CLEAN_LISTINGS


def type_listings(rows: DataFrame, rating_default: float = settings.RATING_DEFAULT,
                  symbol_map: dict[str, str] | None = None) -> DataFrame:
    """Parse every text column of conformed listings into the clean listing schema.

    Prices keep digits and dots; ratings are decimal numbers with missing ones
    set to the default; page numbers are whole numbers; flags read the true
    texts; the currency mark is taken from the raw price before stripping.
    Extra columns of the input (such as ``source``) are kept at the end.
    """
    c = F.col
    detected = parsing.detect_currency(c("product_price"))
    typed = {
        "asin": c("asin"),
        "product_title": c("product_title"),
        "page_position": parsing.parse_whole(c("page_position")),
        "page": parsing.parse_whole(c("page")),
        "product_price": parsing.parse_price(c("product_price")),
        "product_original_price": parsing.parse_price(c("product_original_price")),
        "currency": c("currency"),
        "product_star_rating": F.coalesce(parsing.parse_decimal(c("product_star_rating")),
                                          F.lit(rating_default)),
        "product_num_ratings": F.coalesce(parsing.parse_decimal(c("product_num_ratings")),
                                          F.lit(rating_default)),
        "product_url": c("product_url"),
        "product_photo": c("product_photo"),
        "product_num_offers": parsing.parse_whole(c("product_num_offers")),
        "product_minimum_offer_price": parsing.parse_price(c("product_minimum_offer_price")),
        **{flag: parsing.parse_flag(c(flag)) for flag in settings.BOOLEAN_COLUMNS},
        "sales_volume": c("sales_volume"),
        "delivery": c("delivery"),
        "search_term": c("search_term"),
        "date": parsing.parse_day(c("date")),
        "detected_currency": detected,
        "actual_currency": parsing.normalize_currency(detected, c("product_price"), symbol_map),
        "run_timestamp": parsing.parse_run_timestamp(c("run")),
        "sales_volume_numeric": parsing.parse_sales_volume(c("sales_volume")),
    }
    types = {f.name: f.dataType for f in CLEAN_LISTINGS.fields}
    extra = [x for x in rows.columns if x not in settings.LISTING_TEXT_COLUMNS]
    return rows.select(*[typed[n].cast(types[n]).alias(n) for n in CLEAN_COLUMNS], *extra)


def drop_keyless(listings: DataFrame, keys: tuple[str, ...] = ("asin",)) -> DataFrame:
    """Rows whose key columns are all present; empty or padded ids stay."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return listings.where(cond)


def keyless_rows(listings: DataFrame, keys: tuple[str, ...] = ("asin",)) -> DataFrame:
    """Complement of :func:`drop_keyless`: the rows silver sets aside."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return listings.where(cond)


def listing_defaults(source_rows: DataFrame) -> DataFrame:
    """Typed, cleaned listings with a product id, from conformed source rows."""
    return type_listings(drop_keyless(source_rows)).select(*CLEAN_COLUMNS)
