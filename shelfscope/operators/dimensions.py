"""Dimension builders: calendar, badges, currencies and search terms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import settings
from shelfscope.functions import calendar, keys, measures


def date_dimension(spark: SparkSession, start: dt.date = settings.CALENDAR_START,
                   end: dt.date = settings.CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive, with calendar parts and flags."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(*calendar.calendar_columns(F.col("date")))


def badge_dimension(spark: SparkSession) -> DataFrame:
    """All combinations of the badge flags with their label and a label-derived key."""
    flags = [name for name, _ in settings.BADGE_LABELS]
    n = len(flags)
    combos = spark.range(2 ** n).select(
        *[((F.col("id").bitwiseAND(1 << (n - 1 - i))) != 0).alias(f) for i, f in enumerate(flags)])
    label = measures.badge_label(flags)
    return combos.select(keys.label_key(label).alias("badge_key"), *flags,
                         label.alias("badge_combination"))


def check_badges(badges: DataFrame, listings: DataFrame, listing_flags: list[str]) -> None:
    """Fail if listings show a combination of badge flags that has no row in the dimension.

    Their rows would silently drop out of every report joined with it.
    ``listing_flags`` names the flags in the order of the dimension; a missing
    flag counts as false.
    """
    flags = [name for name, _ in settings.BADGE_LABELS]
    seen = listings.select(*[F.coalesce(F.col(c).cast("boolean"), F.lit(False)).alias(f)
                             for c, f in zip(listing_flags, flags)]).distinct()
    missing = seen.join(badges, flags, "left_anti").first()
    if missing is not None:
        raise ValueError(f"the badge dimension lacks the combination {missing.asDict()}")


def badge_key_of(flag_columns: list[str]) -> "F.Column":
    """The badge dimension key of a row's flags, without a lookup join."""
    return keys.label_key(measures.badge_label(flag_columns))


def currency_dimension(rates: DataFrame) -> DataFrame:
    """Currency rows from configured rates, with a code-derived key and an active flag."""
    return rates.select(
        keys.hash_key("currency_code").alias("currency_key"), "currency_code", "currency_name",
        F.col("usd_rate").cast("double").alias("usd_conversion_rate"),
        F.lit(True).alias("is_active"))


def term_keys(listings: DataFrame) -> DataFrame:
    """Each distinct non-NULL search term with a key that depends on the term alone."""
    terms = listings.select("search_term").where(F.col("search_term").isNotNull()).distinct()
    return terms.select("search_term", keys.hash_key("search_term").alias("search_key"))


def new_terms(listings: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct non-NULL terms of the listings that the known terms do not hold (exact text)."""
    terms = listings.select("search_term").where(F.col("search_term").isNotNull()).distinct()
    stored = known.select("search_term").where(F.col("search_term").isNotNull())
    return terms.join(stored, "search_term", "left_anti")


def term_dimension_rows(new: DataFrame) -> DataFrame:
    """Dimension rows for new terms: term-derived key and word count."""
    return new.select(keys.hash_key("search_term").alias("search_key"), "search_term",
                      measures.keyword_count("search_term").cast("int").alias("keyword_count"))
