"""Deduplicating and ranking listings within each capture (term and run)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import settings
from shelfscope.schemas import CLEAN_COLUMNS

#: Parts into which the terms of a run are divided among tasks.
RUN_PARTS = 16


def _survivor_order(columns: list[str]):
    """Least page, then least place, then every column in order; NULLs last."""
    return ([F.col("page").asc_nulls_last(), F.col("page_position").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in columns])


def cluster_by_capture(listings: DataFrame) -> DataFrame:
    """Hash-partition listings by capture (term, run).

    Deduplication groups by (asin, term, run) and ranking by (page, term, run);
    both contain the capture key, so one shuffle serves both windows.  A
    capture is bounded by its page count, so no partition grows with a hot term.
    """
    return listings.repartition(*[F.col(c) for c in settings.CAPTURE_KEY])


def deduplicate(listings: DataFrame, columns: list[str] | None = None, placed: tuple[str, ...] = ()) -> DataFrame:
    """One row per (asin, search_term, run_timestamp), the earliest place winning.

    NULL is a value in each key part.  Ties on page and place go to the least
    values of the remaining columns in order, so the survivor is deterministic.
    ``placed`` names columns that follow from the key and by which the rows lie
    together already.
    """
    columns = CLEAN_COLUMNS if columns is None else columns
    w = Window.partitionBy(*settings.SILVER_KEY, *placed).orderBy(*_survivor_order(columns))
    return (listings.withColumn("_survivor", F.row_number().over(w))
            .where(F.col("_survivor") == 1).drop("_survivor"))


def search_rank(listings: DataFrame, name: str = "rank_by_keyword", placed: tuple[str, ...] = ()) -> DataFrame:
    """Number listings 1..n on each result page of a capture by place, NULL places first."""
    w = (Window.partitionBy(*settings.PAGE_RANK_KEY, *placed)
         .orderBy(F.col("page_position").asc_nulls_first(), F.col("asin").asc()))
    return listings.withColumn(name, F.row_number().over(w))


def keyword_rank(listings: DataFrame, name: str = "keyword_rank") -> DataFrame:
    """Number listings 1..n across all pages of a capture by page, then place, NULLs first."""
    w = (Window.partitionBy(*settings.CAPTURE_KEY)
         .orderBy(F.col("page").asc_nulls_first(), F.col("page_position").asc_nulls_first(),
                  F.col("asin").asc()))
    return listings.withColumn(name, F.row_number().over(w))


def landed_late(rows: DataFrame) -> DataFrame:
    """Add ``late``: whether a row's run is not after the greatest run that landed on an earlier day.

    A load after each landing day moves its mark to the greatest run, so it
    never takes such rows.  There is one group for each day; the running
    maximum is over days, not rows.
    """
    days = rows.groupBy(F.col("ingestion_date").alias("_day")).agg(F.max("run_timestamp").alias("_latest"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = days.select("_day", F.max("_latest").over(earlier).alias("_mark"))
    return (rows.join(F.broadcast(marks), F.col("ingestion_date") == F.col("_day"), "left")
            .withColumn("late", F.coalesce(F.col("run_timestamp") <= F.col("_mark"), F.lit(False)))
            .drop("_day", "_mark"))


def search_rank_in_parts(listings: DataFrame, name: str = "rank_by_keyword") -> DataFrame:
    """The ranks of ``search_rank`` for pages of any size.

    A page is cut into parts by place and the first letters of the product id,
    which follow each other in ranking order.  A listing's rank is its number
    within its part plus the listings in the parts before.
    """
    parts = listings.withColumn("_letters", F.substring("asin", 1, 5))
    part = [*settings.PAGE_RANK_KEY, "page_position", "_letters"]
    earlier = (Window.partitionBy(*settings.PAGE_RANK_KEY)
               .orderBy(F.col("page_position").asc_nulls_first(), "_letters")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (parts.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(c).alias(f"_of_{c}") for c in part],
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy(*part).orderBy("asin"))
    return (parts.withColumn("_own", own)
            .join(before, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in part])
            .withColumn(name, (F.col("_before") + F.col("_own")).cast("int"))
            .select(*listings.columns, name))


def silver_from_clean(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicate and rank clean listings in a single shuffle.

    Whole captures lie together by run and one of ``RUN_PARTS`` parts of its
    terms.  A day's rows thus end in few tasks, and can be written by day
    without another shuffle.  ``by`` names other columns, which follow from
    run and term, to place the rows by and to keep.
    """
    if by:
        return search_rank(deduplicate(clean.repartition(*by), placed=by), placed=by)
    part = F.pmod(F.xxhash64("search_term"), F.lit(RUN_PARTS)).cast("int")
    rows = clean.withColumn("_part", part).repartition("run_timestamp", "_part")
    return search_rank(deduplicate(rows, placed=("_part",)), placed=("_part",)).drop("_part")


def silver_with_unknown_runs(clean: DataFrame) -> DataFrame:
    """The rows of ``silver_from_clean``, however many listings have no readable run.

    These count as one capture per term, which has no bound on its size.  They
    are read once more and take a way of their own, on which no task needs to
    hold a whole term or page.
    """
    unknown = deduplicate(clean.where(F.col("run_timestamp").isNull()))
    return silver_from_clean(clean.where(F.col("run_timestamp").isNotNull())).unionByName(
        search_rank_in_parts(unknown))
