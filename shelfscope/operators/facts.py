"""Snapshot fact, star join and the denormalized reporting rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import settings
from shelfscope.functions import keys, measures
from shelfscope.operators import dimensions, history
from shelfscope.schemas import FACT_COLUMNS, REPORTING_COLUMNS
from shelfscope.session import stored

#: A snapshot id ends in the part of its run and the place in that part.
PART_BITS, PLACE_BITS = 12, 18
FLAGS_IN_LISTINGS = ["is_best_seller", "is_amazon_choice", "is_prime", "climate_pledge_friendly"]


def bounded_broadcast(df: DataFrame, max_rows: int = settings.BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup table only after checking it is small; otherwise leave it to the planner."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unique_terms(terms: DataFrame) -> DataFrame:
    """One key per exact term (the least if a term was stored twice); NULL terms dropped."""
    return (terms.where(F.col("search_term").isNotNull()).groupBy("search_term")
            .agg(F.min("search_key").alias("search_key")))


def unique_titles(products: DataFrame) -> DataFrame:
    """One title per product version (the least if a key was stored twice)."""
    return products.groupBy("product_key").agg(F.min("product_title").alias("product_title"))


def usd_amounts(listings: DataFrame, currencies: DataFrame) -> DataFrame:
    """Attach currency key and rate by exact code, and the three dollar amounts."""
    rates = currencies.select(F.col("currency_code").alias("actual_currency"),
                              "currency_key", F.col("usd_conversion_rate").alias("_rate"))
    joined = listings.join(bounded_broadcast(rates), "actual_currency", "left")
    return joined.withColumns({
        "product_price_usd": measures.to_usd("product_price", "_rate"),
        "product_original_price_usd": measures.to_usd("product_original_price", "_rate"),
        "min_offer_price_usd": measures.to_usd("product_minimum_offer_price", "_rate"),
    })


def rate_map(rates: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for code, rate in rates.items() for x in (code, float(rate))])


def restated_dollars(rows: DataFrame, rates: dict[str, float], amounts: dict[str, str]) -> DataFrame:
    """Dollar amounts computed anew for the currencies given, and ``restated``: whether one has changed.

    ``amounts`` maps each amount to its dollar column; ``rates`` is a short
    list of corrections and enters the plan as literals.
    """
    rate = F.try_element_at(rate_map(rates), F.col("actual_currency"))
    new = {dollars: F.when(rate.isNotNull(), measures.to_usd(amount, rate)).otherwise(F.col(dollars))
           for amount, dollars in amounts.items()}
    changed = F.lit(False)
    for dollars, value in new.items():
        changed = changed | ~value.eqNullSafe(F.col(dollars))
    return rows.withColumns({**new, "restated": changed})


def snapshot_id(*columns: str, placed: tuple[str, ...] = ()) -> Column:
    """Distinct numbers for the rows of whole runs, the same whenever these rows are numbered again.

    A number holds the second of the run, one of 4,096 parts of the run that
    the row's digest places it in, and its place in that part.  A load takes
    runs whole, so no two loads number rows of the same run; and a run that
    holds most rows is numbered by as many tasks as it has parts.  ``placed``
    names columns that follow from the part and by which the rows lie together.
    """
    digest = keys.row_digest(*columns)
    part = F.conv(F.substring(digest, 1, 3), 16, 10).cast("bigint")
    place = F.row_number().over(Window.partitionBy("run_timestamp", *placed, part).orderBy(digest)) - 1
    second = F.coalesce(F.unix_seconds(F.col("run_timestamp").cast("timestamp")), F.lit(0))
    number = F.shiftleft(second, PART_BITS + PLACE_BITS) + F.shiftleft(part, PLACE_BITS) + place
    return F.when(place < 2 ** PLACE_BITS, number).otherwise(
        F.raise_error(F.lit("a run has more rows than snapshot ids")).cast("bigint"))


def snapshot_fact(rows: DataFrame, products: DataFrame, terms: DataFrame,
                  currencies: DataFrame, calendar_start: dt.date = settings.CALENDAR_START,
                  calendar_end: dt.date = settings.CALENDAR_END) -> DataFrame:
    """Snapshot fact rows: four resolved keys, discount and dollar amounts.

    The product key comes from the version in force at the run (a listing
    matching two stored versions appears twice).  Date and badge keys are
    computed from the row with the same expressions that key those
    dimensions, so no lookup join is needed; the calendar key is NULL outside
    the calendar's span.  ``terms`` has each term once, see ``unique_terms``.
    Pass it as a stored table: Spark can split a term with very many rows only
    if it joins the tables as they are.
    """
    # One key takes less room in the shuffles than the four flags that it stands for.
    keyed = rows.withColumn("badge_key", dimensions.badge_key_of(FLAGS_IN_LISTINGS))
    with_product = history.point_in_time(keyed, products)
    with_term = with_product.join(terms.select("search_term", "search_key"), "search_term", "left")
    day = F.col("date")
    in_span = day.between(F.lit(calendar_start), F.lit(calendar_end))
    # Sixteen groups of a run's parts lie together: few tasks hold rows of one
    # day, which can then be written by day without another shuffle.
    identity = ("asin", "search_term", "run_timestamp", "product_key")
    with_money = usd_amounts(with_term.withColumn("_parts", F.substring(keys.row_digest(*identity), 1, 1)).repartition(
        "run_timestamp", "_parts"), currencies)
    out = with_money.select(
        snapshot_id(*identity, placed=("_parts",)).alias("snapshot_id"),
        "product_key", "asin", "search_key",
        F.when(in_span, keys.date_key(day)).alias("date_key"),
        "badge_key", "currency_key",
        F.col("run_timestamp").alias("snapshot_timestamp"),
        F.to_date("run_timestamp").alias("snapshot_date"),
        "page", "page_position", "rank_by_keyword", "product_price", "product_original_price",
        measures.discount_pct("product_price", "product_original_price").alias("discount_pct"),
        "product_price_usd", "product_original_price_usd",
        F.col("product_minimum_offer_price").alias("min_offer_price"), "min_offer_price_usd",
        "actual_currency", "product_star_rating", "product_num_ratings", "product_num_offers",
        "sales_volume_numeric",
    )
    return out.select(*FACT_COLUMNS)


def dangling_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """The keys of fact rows that have no dimension row, stored.

    Only distinct keys are shuffled to find them.  They are few unless a load
    went wrong, and then fact rows are compared with them where they lie.
    """
    used = fact.select(key).where(F.col(key).isNotNull()).distinct()
    return stored(used.join(dimension.select(key), key, "left_anti"), f"dangling-{key}")


def star_join(fact: DataFrame, products: DataFrame, terms: DataFrame, dates: DataFrame,
              badges: DataFrame) -> DataFrame:
    """Fact rows whose product, term, date and badge keys all resolve; each row once.

    The calendar (one row per day of its span) and the badge combinations
    (sixteen rows) are small by construction and are broadcast; of products and
    terms, which grow with the data, only the keys that they lack are joined.
    """
    resolved = (fact.where(F.col("product_key").isNotNull() & F.col("search_key").isNotNull())
                .join(dangling_keys(fact, products, "product_key"), "product_key", "left_anti")
                .join(dangling_keys(fact, terms, "search_key"), "search_key", "left_anti")
                .join(F.broadcast(dates.select("date_key")), "date_key", "left_semi")
                .join(F.broadcast(badges.select("badge_key")), "badge_key", "left_semi"))
    return resolved.select(*FACT_COLUMNS)


def reporting_rows(fact: DataFrame, titles: DataFrame, terms: DataFrame, dates: DataFrame,
                   badges: DataFrame) -> DataFrame:
    """Fact measures with term, product, badge and calendar attributes.

    A fact row of which one of these keys has no dimension row is left out, as
    in ``star_join``; a single join to each dimension does both.  ``titles``
    and ``terms`` have each key once (``unique_titles``, ``unique_terms``); pass
    them as stored tables, as for ``snapshot_fact``.  The rows are shuffled
    once, to their titles; terms, badges and the calendar widen them after that.
    They are not placed by day: a load's new rows are of few days.
    """
    term_names = terms.select("search_key", "search_term")
    calendar = dates.drop("day_of_week", "day_of_year")
    badge_cols = badges.select("badge_key", "badge_combination", "is_best_seller",
                               "is_amazon_choice", "is_prime", "climate_pledge")
    wide = (fact
            .join(titles, "product_key", "inner")
            .join(term_names, "search_key", "inner")
            .join(F.broadcast(badge_cols), "badge_key", "inner")
            .join(F.broadcast(calendar), "date_key", "inner"))
    return wide.select(*REPORTING_COLUMNS)


def unresolved_keys(fact: DataFrame, products: DataFrame, terms: DataFrame, dates: DataFrame,
                    badges: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per snapshot day and dimension: fact rows, and those whose key has no dimension row.

    The dimension ``any`` counts the rows that ``star_join`` leaves out; the
    currency plays no part there.
    """
    found, missing = fact, {}
    for name, dimension, key in (("product", products, "product_key"), ("search_term", terms, "search_key")):
        lacking = dangling_keys(fact, dimension, key).withColumn(f"_no_{key}", F.lit(True))
        found = found.join(lacking, key, "left")
        missing[name] = F.col(key).isNull() | F.col(f"_no_{key}").isNotNull()
    for name, dimension, key in (("date", dates, "date_key"), ("badge", badges, "badge_key"),
                                 ("currency", currencies, "currency_key")):
        known = dimension.select(key).distinct().withColumn(f"_{key}", F.lit(True))
        found = found.join(F.broadcast(known), key, "left")
        missing[name] = F.col(f"_{key}").isNull()
    missing["any"] = missing["product"] | missing["search_term"] | missing["date"] | missing["badge"]
    daily = found.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), *[F.count_if(cond).alias(name) for name, cond in missing.items()])
    return daily.select("snapshot_date", "fact_rows", F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("unresolved_rows")) for name in missing]))).select(
            "snapshot_date", "dimension", "fact_rows", "unresolved_rows")
