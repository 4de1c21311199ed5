"""Scheduled loads, stage by stage, over one deployment's stored tables.

A deployment is a root folder holding the stored tables (silver, term and
product dimensions, fact, reporting, aggregates, ledger) plus the tables it
started from.  Every stage reads its mark from the ledger, processes only
what came after it, writes a batch named after that mark, and logs the
attempt.  A stored table consists of the batches named before its stage's
mark: what a load wrote but never logged is not read, and its retry replaces it.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas, settings
from shelfscope.functions import measures, parsing
from shelfscope.operators import cleaning, dimensions, facts, history, listings, metrics, reshape
from shelfscope.plans import ledger as L
from shelfscope.plans.audit import Ledger, audited_write
from shelfscope.session import stored
from shelfscope.sources import catalog, tables

log = logging.getLogger(__name__)


# The tables written batch by batch; product versions are stored apart by state.
STORED = {
    "silver_products": schemas.SILVER,
    "dim_search_term": schemas.DIM_SEARCH_TERM,
    "dim_product": schemas.struct(*[(f.name, f.dataType) for f in schemas.PRODUCT_VERSIONS.fields], ("state", schemas.S)),
    "fact_product_snapshot": schemas.FACT,
    "product_visibility_daily": schemas.REPORTING,
}
#: The stage that logs the batches of each stored table.
STAGES = {
    "silver_products": settings.STAGE_SILVER, "dim_search_term": settings.STAGE_TERMS,
    "dim_product": settings.STAGE_PRODUCTS, "fact_product_snapshot": settings.STAGE_FACT,
    "product_visibility_daily": settings.STAGE_REPORTING,
}
#: The daily reports over the reporting rows: schema and how they are computed.
REPORTS = {
    "agg_keyword_visibility_daily": (schemas.KEYWORD_DAILY, metrics.keyword_visibility_daily),
    "agg_badge_performance_daily": (schemas.BADGE_DAILY, metrics.badge_performance_daily),
}


def batch_name(mark: L.Mark) -> str:
    """Name of a batch: the mark it starts from (all zeros without one), sortable by time."""
    return "from-00000000T000000" if mark.ts is None else mark.ts.strftime("from-%Y%m%dT%H%M%S")


@dataclass
class Sources:
    """The tables a deployment starts from (raw captures and stored state)."""
    pages: DataFrame
    csv_rows: DataFrame
    product_versions: DataFrame
    known_terms: DataFrame
    currency_rates: DataFrame
    load_ledger: DataFrame | None = None


@dataclass
class Deployment:
    """Stored tables under a root folder and the loads that keep them; with ``names`` also tables in the catalog."""
    spark: SparkSession
    root: str
    sources: Sources
    calendar_start: dt.date = settings.CALENDAR_START
    calendar_end: dt.date = settings.CALENDAR_END
    fresh: bool = False
    names: catalog.Namespaces | None = None
    ledger: Ledger = field(init=False)
    written: set = field(default_factory=set)

    def __post_init__(self) -> None:
        # A fresh root has no ledger rows of its own yet; an existing root's are read.
        self.ledger = Ledger(self.spark, self.path("ledger"), self.sources.load_ledger,
                             written=not self.fresh)
        if self.names is not None:
            # Loads that were logged but not yet published by an earlier run appear now.
            catalog.declare(self.spark, self.names)
            self.publish(*STORED, *REPORTS)

    def publish(self, *changed: str) -> None:
        """Make the named tables show the logged loads, and only those.

        Of the product history this is the latest set of current versions and
        the closed ones of all loads.
        """
        for name in changed if self.names is not None else ():
            rows = self._batches(name) if name in STORED else self._report_rows(name)
            found = catalog.stored_partitions(rows, catalog.partition_columns(name)) if rows is not None else set()
            if name in STORED:
                until = batch_name(self.ledger.mark(STAGES[name]))
                found = {p for p in found if dict(p)[tables.BATCH_COLUMN] < until}
            if name == "dim_product":
                latest = max((dict(p)[tables.BATCH_COLUMN] for p in found), default="")
                found = {p for p in found if dict(p)["state"] == "closed" or dict(p)[tables.BATCH_COLUMN] == latest}
            catalog.register(self.spark, self.names, name, found)
        if self.names is not None:
            for table in ("silver_ledger", "gold_ledger"):
                self.spark.catalog.refreshTable(self.names.name(table))

    def _batches(self, name: str) -> DataFrame | None:
        if self.fresh and name not in self.written:
            return None
        return tables.read_batches(self.spark, self.path(name), STORED[name])

    def _logged(self, name: str, stage: str) -> DataFrame | None:
        """The stored batches whose load is in the ledger, or None if nothing is stored."""
        rows = self._batches(name)
        if rows is None:
            return None
        return rows.where(F.col(tables.BATCH_COLUMN) < F.lit(batch_name(self.ledger.mark(stage))))

    def logged_batches(self, name: str) -> DataFrame:
        """A stored table's logged rows with the columns that its folders are named by."""
        rows = self._logged(name, STAGES[name])
        if rows is None:
            return self.spark.createDataFrame([], STORED[name]).withColumn(tables.BATCH_COLUMN, F.lit(""))
        return rows.select(*STORED[name].fieldNames(), tables.BATCH_COLUMN)

    def _typed(self, rows: DataFrame | None, schema) -> DataFrame:
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def _write_batch(self, name: str, df: DataFrame, batch: str, **kw) -> dict:
        stats = tables.replace_batch(self._typed(df, STORED[name]), self.path(name), batch, **kw)
        self.written.add(name)
        return stats

    def seed(self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), placed: bool = False) -> None:
        """Store rows as loads before the first of this deployment would have."""
        self._write_batch(name, rows, "earlier", partition_by=partition_by, placed=placed)

    def seed_silver(self, silver: DataFrame) -> None:
        self.seed("silver_products", silver, ["date"])

    def seed_unprocessed(self, stages: Sequence[str]) -> None:
        """Store the silver rows that at least one of the stages has yet to process.

        Deduplication and ranking never cross runs, so leaving out the runs up
        to the least mark changes none of the rows kept.
        """
        marks = [self.ledger.mark(stage) for stage in stages]
        least = None if any(m.ts is None for m in marks) else min(m.ts for m in marks)
        self.seed("silver_products", self.silver_after(L.Mark(least, None)), ["date"], placed=True)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    # -- stored tables -------------------------------------------------------
    def silver(self) -> DataFrame:
        return self._typed(self._logged("silver_products", settings.STAGE_SILVER), schemas.SILVER)

    def new_terms_table(self) -> DataFrame:
        return self._typed(self._logged("dim_search_term", settings.STAGE_TERMS), schemas.DIM_SEARCH_TERM)

    def terms(self) -> DataFrame:
        known = self.sources.known_terms.select(
            "search_key", "search_term",
            measures.keyword_count("search_term").cast("int").alias("keyword_count"))
        return known.unionByName(self.new_terms_table())

    def unique_terms(self) -> DataFrame:
        """Each term with one key, stored for joins with a skewed side."""
        return stored(facts.unique_terms(self.terms()), "terms")

    def products(self) -> DataFrame:
        """The whole product history: closed versions plus the current set.

        Closed versions never change again, so each load appends only the
        versions it closed (state ``closed``) and rewrites the current set
        (state ``current``); the history is the stored closed rows, every
        load's closed rows, and the latest load's current rows.
        """
        closed = self.sources.product_versions.where(~F.coalesce(F.col("is_current"), F.lit(False)))
        loaded = self._logged("dim_product", settings.STAGE_PRODUCTS)
        if loaded is not None:
            closed = closed.unionByName(
                loaded.where(F.col("state") == "closed").select(*self._product_cols()))
        return closed.select(*schemas.PRODUCT_COLUMNS).unionByName(self.current_products())

    def current_products(self) -> DataFrame:
        """The current versions after the latest product load (or as stored before any)."""
        loaded = self._logged("dim_product", settings.STAGE_PRODUCTS)
        latest = None if loaded is None else loaded.agg(F.max(tables.BATCH_COLUMN)).first()[0]
        if latest is None:
            return (history.current_versions(self.sources.product_versions)
                    .select(*schemas.PRODUCT_COLUMNS))
        return (loaded.where((F.col("state") == "current") & (F.col(tables.BATCH_COLUMN) == F.lit(latest)))
                .select(*self._product_cols()))

    @staticmethod
    def _product_cols():
        return [F.col(f.name).cast(f.dataType) for f in schemas.PRODUCT_VERSIONS.fields]

    def fact(self) -> DataFrame:
        return self._typed(self._logged("fact_product_snapshot", settings.STAGE_FACT), schemas.FACT)

    def reporting(self) -> DataFrame:
        return self._typed(self._logged("product_visibility_daily", settings.STAGE_REPORTING), schemas.REPORTING)

    def currencies(self) -> DataFrame:
        return dimensions.currency_dimension(self.sources.currency_rates)

    def dates(self) -> DataFrame:
        return dimensions.date_dimension(self.spark, self.calendar_start, self.calendar_end)

    def badges(self) -> DataFrame:
        return dimensions.badge_dimension(self.spark)

    # -- stages ----------------------------------------------------------------
    def silver_batch(self) -> tuple[L.Mark, str, DataFrame]:
        """The silver rows of every run after the silver mark, and the batch's name."""
        mark = self.ledger.mark(settings.STAGE_SILVER)
        return mark, batch_name(mark), self.silver_after(mark)

    def silver_after(self, mark: L.Mark) -> DataFrame:
        """The captures of every run after a mark as silver rows.

        Whole runs pass the mark together, so deduplication and ranking, which
        group by run, see every capture complete.
        """
        pages, csv_rows = self.sources.pages, self.sources.csv_rows
        if mark.ts is not None:
            pages = pages.where(parsing.run_text_after("metadata.run_timestamp", mark.ts))
            csv_rows = csv_rows.where(parsing.run_text_after("run", mark.ts))
        raw = reshape.union_sources(reshape.flatten_api_pages(pages), csv_rows)
        typed = cleaning.listing_defaults(raw).where(F.col("run_timestamp").isNotNull())
        return listings.silver_from_clean(L.after_mark(typed, mark, day_column=None))

    def write_silver(self, name: str, batch: DataFrame) -> dict:
        return self._write_batch("silver_products", batch, name, partition_by=["date"],
                                 max_columns=["run_timestamp", "date"], placed=True)

    def load_silver(self) -> DataFrame:
        """Append the silver batch after the mark and log it; returns the rows appended."""
        mark, name, batch = self.silver_batch()
        audited_write(self.ledger, settings.STAGE_SILVER, lambda: self.write_silver(name, batch), mark)
        self.publish("silver_products")
        return self._batch_rows("silver_products", schemas.SILVER, name)

    def _batch_rows(self, table: str, schema, name: str) -> DataFrame:
        """The rows one named batch wrote to a stored table."""
        rows = self._batches(table)
        return self._typed(None if rows is None else rows.where(F.col(tables.BATCH_COLUMN) == F.lit(name)), schema)

    def increment(self, stage: str) -> tuple[L.Mark, DataFrame]:
        mark = self.ledger.mark(stage)
        rows = self.silver().where(F.col("run_timestamp").isNotNull() & F.col("date").isNotNull())
        return mark, L.after_mark(rows, mark)

    def load_terms(self) -> DataFrame:
        """Append newly seen terms of the increment with keys and word counts."""
        mark, inc = self.increment(settings.STAGE_TERMS)
        known = self.terms()
        new = dimensions.term_dimension_rows(dimensions.new_terms(inc, known))
        name = batch_name(mark)
        stats_of_inc = inc.agg(F.max("run_timestamp").alias("ts")).first()

        def write() -> dict:
            stats = self._write_batch("dim_search_term", new, name)
            added = self._batch_rows("dim_search_term", schemas.DIM_SEARCH_TERM, name)
            if added.join(known.select("search_key"), "search_key", "left_semi").first() is not None:
                raise ValueError("a new search term key equals a stored key")
            stats["max_run_timestamp"] = stats_of_inc["ts"]
            if not stats.get("rows"):
                stats["rows"] = 0
            return stats
        audited_write(self.ledger, settings.STAGE_TERMS, write, mark)
        self.publish("dim_search_term")
        return self._batch_rows("dim_search_term", schemas.DIM_SEARCH_TERM, name)

    def load_products(self) -> None:
        """Fold the increment into the current versions, in one write.

        Only current versions take part in a load (closed ones never change),
        so the work is proportional to the products and the increment, not to
        the whole history.
        """
        mark, inc = self.increment(settings.STAGE_PRODUCTS)
        current = self.current_products()
        dupes = history.duplicate_currents(current).count()
        if dupes:
            log.warning("%d products hold more than one current version before loading", dupes)
        folded = history.fold_history(current, inc)
        name = batch_name(mark)
        latest_run = inc.agg(F.max("run_timestamp").alias("ts")).first()["ts"]
        obs = Observation()
        counted = (folded.observe(obs, F.count(F.when(F.col(history.INSERTED), 1)).alias("rows"))
                   .drop(history.INSERTED)
                   .withColumn("state", F.when(F.col("is_current"), "current").otherwise("closed")))

        def write() -> dict:
            self._write_batch("dim_product", counted, name, partition_by=["state"], placed=True)
            return {"rows": obs.get["rows"], "max_run_timestamp": latest_run}
        audited_write(self.ledger, settings.STAGE_PRODUCTS, write, mark)
        self.publish("dim_product")

    def load_fact(self) -> DataFrame:
        """Build and append the snapshot fact for the increment.

        Versions that ended by the mark were in force at none of its runs.
        """
        mark, inc = self.increment(settings.STAGE_FACT)
        versions = self.products()
        if mark.ts is not None:
            versions = versions.where(F.col("valid_upto").isNull() | (F.col("valid_upto") > F.lit(mark.ts)))
        fact = facts.snapshot_fact(inc, versions, self.unique_terms(), self.currencies(),
                                   self.calendar_start, self.calendar_end)
        name = batch_name(mark)

        def write() -> dict:
            stats = self._write_batch("fact_product_snapshot", fact, name,
                                       partition_by=["snapshot_date"],
                                       max_columns=["snapshot_timestamp"], placed=True)
            stats["max_run_timestamp"] = stats.get("max_snapshot_timestamp")
            return stats
        audited_write(self.ledger, settings.STAGE_FACT, write, mark)
        self.publish("fact_product_snapshot")
        return self._batch_rows("fact_product_snapshot", schemas.FACT, name)

    def load_reporting(self) -> tuple[DataFrame, str]:
        """Append the reporting rows of resolved facts after the reporting mark."""
        mark = self.ledger.mark(settings.STAGE_REPORTING)
        new = L.after_mark(self.fact(), mark, ts_column="snapshot_timestamp", day_column="snapshot_date")
        titles = stored(facts.unique_titles(self.products()), "titles")
        rows = facts.reporting_rows(new, titles, self.unique_terms(), self.dates(), self.badges())
        name = batch_name(mark)

        def write() -> dict:
            stats = self._write_batch("product_visibility_daily", rows, name, partition_by=["date"],
                                       max_columns=["snapshot_timestamp"], placed=True)
            stats["max_run_timestamp"] = stats.get("max_snapshot_timestamp")
            return stats
        audited_write(self.ledger, settings.STAGE_REPORTING, write, mark)
        self.publish("product_visibility_daily")
        return self._batch_rows("product_visibility_daily", schemas.REPORTING, name), name

    def export_reporting(self, batch: DataFrame, name: str) -> tuple[str, list[str]]:
        return tables.export_parquet(batch, self.path("export/product_visibility_daily"), name)

    def rebuild_keyword_report(self) -> DataFrame:
        """Replace the daily keyword report from all reporting rows."""
        return self._rebuild("agg_keyword_visibility_daily")

    def rebuild_badge_report(self) -> DataFrame:
        """Replace the daily badge report from all reporting rows."""
        return self._rebuild("agg_badge_performance_daily")

    def _rebuild(self, name: str) -> DataFrame:
        tables.replace_rows(REPORTS[name][1](self.reporting()), self.path(name), ["date"])
        self.written.add(name)
        self.publish(name)
        return self.report(name)

    def _report_rows(self, name: str) -> DataFrame | None:
        if self.fresh and name not in self.written:
            return None
        return tables.read_batches(self.spark, self.path(name))

    def report(self, name: str) -> DataFrame:
        """A daily report as stored."""
        return tables.read_store(self.spark, self.path(name), REPORTS[name][0])

    def stale_days(self, name: str) -> list[dt.date | None]:
        """Days for which a report counts other rows than there are reporting rows.

        Only the rows of each day are counted, so no reporting column is read.
        A load that stopped before its reports were written is found like a new one.
        """
        held = self.reporting().groupBy("date").agg(F.count("*").alias("held"))
        shown = self.report(name).groupBy(F.col("date").alias("day")).agg(F.sum("total_products").alias("shown"))
        differ = held.join(shown, F.col("date").eqNullSafe(F.col("day")), "left").where(~F.col("held").eqNullSafe(F.col("shown")))
        return [r["date"] for r in differ.select("date").collect()]

    def refresh_reports(self, days: Sequence[dt.date | None] = ()) -> None:
        """Recompute both daily reports for the stale days and those given; other days stay."""
        for name in REPORTS:
            self._refresh(name, self.reporting(), {*days, *self.stale_days(name)})

    def _refresh(self, name: str, reporting: DataFrame, days: set[dt.date | None]) -> None:
        if days:
            tables.replace_partitions(REPORTS[name][1](reporting.where(on_days(days))), self.path(name), ["date"])
            self.written.add(name)
            self.publish(name)

    @staticmethod
    def touched_keyword_report(batch: DataFrame, reporting: DataFrame) -> DataFrame:
        """The daily keyword report for the days of a batch, from all their reporting rows.

        The days, at most as many as the calendar has, enter the filter as
        literals, so only their partitions of the reporting rows are read.
        """
        return metrics.keyword_visibility_daily(reporting.where(on_days(days_of(batch))))

    def refresh_keyword_report(self, batch: DataFrame, reporting: DataFrame) -> None:
        """Recompute the days of a batch in the daily keyword report; other days stay."""
        self._refresh("agg_keyword_visibility_daily", reporting, days_of(batch))

    # -- static dimensions as tables --------------------------------------------
    def store_dimensions(self) -> None:
        """Write the calendar, badge and currency dimensions where they differ from what is stored."""
        for name, rows, schema in (("dim_date", self.dates(), schemas.DIM_DATE),
                                   ("dim_badge_flags", self.badges(), schemas.DIM_BADGE),
                                   ("dim_currency_rate", self.currencies(), schemas.DIM_CURRENCY)):
            held = tables.read_store(self.spark, self.path(name), schema)
            if not (rows.exceptAll(held).isEmpty() and held.exceptAll(rows).isEmpty()):
                tables.replace_rows(rows, self.path(name))
                if self.names is not None:
                    self.spark.catalog.refreshTable(self.names.name(name))


def days_of(rows: DataFrame) -> set[dt.date | None]:
    return {r["date"] for r in rows.select("date").distinct().collect()}


def on_days(days: set[dt.date | None]) -> Column:
    """A filter on the partition column date, with the days as literals."""
    known = F.col("date").isin(sorted(d for d in days if d is not None))
    return known | F.col("date").isNull() if None in days else known
