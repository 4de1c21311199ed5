"""Jobs over incremental marks, dimensions and the gold chain (fact, reporting, aggregates)."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas, settings
from shelfscope.functions import parsing
from shelfscope.jobs import captures, common
from shelfscope.operators import dimensions, facts, metrics, reshape
from shelfscope.plans import ledger as L
from shelfscope.plans.audit import audited_write
from shelfscope.plans.loads import Deployment, Sources
from shelfscope.sources import captures as landing
from shelfscope.sources import catalog, tables, warehouse


# -- marks and increments -----------------------------------------------------

def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load stage: last successful run time and, separately, greatest loaded day."""
    return L.high_water_marks(common.ledger(spark, tables_dir))


def stage_increment(spark: SparkSession, tables_dir: str,
                    stage: str = settings.STAGE_FACT) -> DataFrame:
    """Silver rows a stage has not processed yet, by its ledger marks."""
    mark = L.stage_mark(common.ledger(spark, tables_dir), stage)
    silver = captures.silver_rows(spark, tables_dir)
    if mark.ts is None:
        return silver
    return L.after_mark(silver.where(F.col("run_timestamp").isNotNull()), mark,
                        day_column="date" if mark.day is not None else None)


def table_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows the fact stage has not processed yet."""
    return stage_increment(spark, tables_dir, settings.STAGE_FACT)


def bronze_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw conformed captures whose run is strictly after the silver mark, any landing day."""
    mark = L.stage_mark(common.ledger(spark, tables_dir), settings.STAGE_SILVER)
    pages, csv_rows = captures.load_pages(spark, tables_dir), captures.load_csv_rows(spark, tables_dir)
    if mark.ts is not None:
        pages = pages.where(parsing.run_text_after("metadata.run_timestamp", mark.ts))
        csv_rows = csv_rows.where(parsing.run_text_after("run", mark.ts))
    rows = reshape.union_sources(reshape.flatten_api_pages(pages), csv_rows).withColumn(
        "run_timestamp", parsing.parse_run_timestamp("run"))
    return L.after_mark(rows, mark, day_column=None)


def audited_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact stage's increment to a table and return the ledger row logged."""
    dep = common.deployment(spark, tables_dir, "audited-write")
    mark = dep.ledger.mark(settings.STAGE_FACT)
    batch = stage_increment(spark, tables_dir, settings.STAGE_FACT)
    audited_write(dep.ledger, settings.STAGE_FACT, lambda: tables.write_batch(
        batch, dep.path("fact_product_snapshot"), "audited", max_columns=["run_timestamp"]), mark)
    return dep.ledger.appended()


# -- dimensions ---------------------------------------------------------------

def check_landing_span(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date) -> None:
    """Fail when a capture landed outside the calendar's span."""
    days = (captures.load_pages(spark, tables_dir).select("ingestion_date")
            .unionByName(captures.load_csv_rows(spark, tables_dir).select("ingestion_date")))
    lo, hi = days.agg(F.min("ingestion_date"), F.max("ingestion_date")).first()
    if (lo is not None and lo < start) or (hi is not None and hi > end):
        raise ValueError(f"landing days {lo}..{hi} fall outside the calendar {start}..{end}")


def date_dimension(spark: SparkSession, tables_dir: str, start: dt.date = settings.CALENDAR_START,
                   end: dt.date = settings.CALENDAR_END) -> DataFrame:
    """Calendar dimension between two bounds; refuses to build if captures fall outside."""
    check_landing_span(spark, tables_dir, start, end)
    dep = common.deployment(spark, tables_dir, "dim-date")
    tables.replace_rows(dimensions.date_dimension(spark, start, end), dep.path("dim_date"))
    return tables.read_store(spark, dep.path("dim_date"), schemas.DIM_DATE)


def badge_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All combinations of the four badge flags with label and stable key.

    Fails if a captured page shows a combination without a row.
    """
    dep = common.deployment(spark, tables_dir, "dim-badge")
    tables.replace_rows(dimensions.badge_dimension(spark), dep.path("dim_badge_flags"))
    badges = tables.read_store(spark, dep.path("dim_badge_flags"), schemas.DIM_BADGE)
    dimensions.check_badges(badges, reshape.flatten_api_pages(dep.sources.pages), facts.FLAGS_IN_LISTINGS)
    return badges


def currency_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency dimension from the configured rates, with a stable key per code."""
    rates = common.read(spark, tables_dir, "currency_rates", schemas.CURRENCY_RATES)
    dep = common.deployment(spark, tables_dir, "dim-currency")
    tables.replace_rows(dimensions.currency_dimension(rates), dep.path("dim_currency_rate"))
    return tables.read_store(spark, dep.path("dim_currency_rate"), schemas.DIM_CURRENCY)


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable key for every distinct search term of silver."""
    return dimensions.term_keys(captures.silver_rows(spark, tables_dir))


def new_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of silver that the stored term dimension does not hold yet."""
    known = common.read(spark, tables_dir, "known_terms", schemas.KNOWN_TERMS)
    return dimensions.new_terms(captures.silver_rows(spark, tables_dir), known)


def _seeded(spark: SparkSession, tables_dir: str, name: str, stages: Sequence[str]):
    """A deployment with the silver rows that the stages have yet to process."""
    dep = common.deployment(spark, tables_dir, name)
    dep.seed_unprocessed(stages)
    return dep


def search_term_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append newly seen terms to the term dimension and log the load."""
    return _seeded(spark, tables_dir, "term-load", [settings.STAGE_TERMS]).load_terms()


def usd_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar amounts of each silver listing's three prices."""
    rates = common.read(spark, tables_dir, "currency_rates", schemas.CURRENCY_RATES)
    converted = facts.usd_amounts(captures.silver_rows(spark, tables_dir),
                                  dimensions.currency_dimension(rates))
    return converted.select("asin", "search_term", "run_timestamp", "actual_currency",
                            "product_price_usd", "product_original_price_usd",
                            "min_offer_price_usd")


# -- gold chain -----------------------------------------------------------------

def _through_fact(spark: SparkSession, tables_dir: str, name: str):
    dep = _seeded(spark, tables_dir, name, [settings.STAGE_TERMS, settings.STAGE_PRODUCTS, settings.STAGE_FACT])
    dep.load_terms()
    dep.load_products()
    fact = dep.load_fact()
    return dep, fact


def fact_product_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot fact rows appended for the silver rows after the fact mark."""
    return _through_fact(spark, tables_dir, "fact")[1]


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose product, term, date and badge keys all resolve."""
    dep, fact = _through_fact(spark, tables_dir, "star")
    return facts.star_join(fact, dep.products(), dep.terms(), dep.dates(), dep.badges())


def dimension_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the new fact rows that each dimension fails to resolve and that reports would miss.

    Fails if a captured page shows a badge combination without a dimension row.
    """
    dep, fact = _through_fact(spark, tables_dir, "coverage")
    dimensions.check_badges(dep.badges(), reshape.flatten_api_pages(dep.sources.pages), facts.FLAGS_IN_LISTINGS)
    return facts.unresolved_keys(fact, dep.products(), dep.terms(), dep.dates(), dep.badges(), dep.currencies())


def _through_reporting(spark: SparkSession, tables_dir: str, name: str):
    dep, _ = _through_fact(spark, tables_dir, name)
    rows, batch = dep.load_reporting()
    return dep, rows, batch


def product_visibility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting rows appended for the new resolved facts."""
    return _through_reporting(spark, tables_dir, "reporting")[1]


def keyword_visibility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily keyword report over all reporting rows, rebuilt in full."""
    dep, _, _ = _through_reporting(spark, tables_dir, "keyword-daily")
    return dep.rebuild_keyword_report().select(*metrics.KEYWORD_DAILY_COLUMNS)


def badge_performance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily badge report over all reporting rows, rebuilt in full."""
    dep, _, _ = _through_reporting(spark, tables_dir, "badge-daily")
    return dep.rebuild_badge_report().select(*metrics.BADGE_DAILY_COLUMNS)


def reporting_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the new reporting rows as a Parquet batch folder and read it back."""
    dep, rows, batch = _through_reporting(spark, tables_dir, "export")
    folder, files = dep.export_reporting(rows, batch)
    if not files:
        raise RuntimeError(f"no data files were exported to {folder}")
    return spark.read.schema(schemas.REPORTING).parquet(folder).select(*schemas.REPORTING_COLUMNS)


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain in order, logging each stage; returns the ledger rows appended."""
    dep = common.deployment(spark, tables_dir, "nightly")
    run_chain(dep)
    return dep.ledger.appended()


def run_chain(dep) -> None:
    """Silver, terms, products, fact, reporting with export, then the new days of both daily reports."""
    if dep.names is not None:
        dep.store_dimensions()
    dep.load_silver()
    dep.load_terms()
    dep.load_products()
    dep.load_fact()
    rows, batch = dep.load_reporting()
    dep.export_reporting(rows, batch)
    dep.refresh_reports()


def incremental_aggregate_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword daily report kept current by recomputing only the dates a batch touches."""
    dep, rows, _ = _through_reporting(spark, tables_dir, "incremental-aggregate")
    split = F.lit(dt.datetime(2026, 2, 15))
    first = rows.where(F.col("snapshot_timestamp") < split)
    second = rows.where(~(F.col("snapshot_timestamp") < split))
    dep.refresh_keyword_report(first, first)
    dep.refresh_keyword_report(second, rows)
    return dep.report("agg_keyword_visibility_daily")


def refresh_from_landing(spark: SparkSession, api_root: str, csv_root: str, rates: DataFrame,
                         names: catalog.Namespaces) -> Deployment:
    """The scheduled nightly run: from the landing folders to every named table.

    Creates missing tables, loads the captures after the silver table's mark
    and carries them through to the reports.  ``rates`` holds the configured
    currency rates.  Stored rows, also those of the ledgers, are found in the
    tables' own folders.  A run without new captures adds ledger rows only.
    """
    nothing = {name: spark.createDataFrame([], schema) for name, schema in (
        ("product_versions", schemas.PRODUCT_VERSIONS), ("known_terms", schemas.KNOWN_TERMS))}
    landed = Sources(pages=landing.read_api_pages(spark, api_root), csv_rows=landing.read_csv_listings(spark, csv_root),
                     currency_rates=rates, **nothing)
    deployment = Deployment(spark, names.root, landed, names=names)
    run_chain(deployment)
    return deployment


# -- scheduled silver loads and storage ----------------------------------------

def silver_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the runs after the ledger mark, appended and logged."""
    return common.deployment(spark, tables_dir, "silver-load").load_silver()


def restart_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver load that stopped after writing its data, then restarted unchanged.

    The interrupted attempt wrote its batch but no ledger row, so the retry
    starts from the same mark, names the same batch and replaces that batch's
    output instead of adding to it.
    """
    dep = common.deployment(spark, tables_dir, "silver-restart")
    mark, name, batch = dep.silver_batch()
    dep.write_silver(name, batch)
    dep.load_silver()
    return L.after_mark(dep.silver(), mark, day_column=None)


def evolving_append(spark: SparkSession, tables_dir: str,
                    split_day: dt.date = dt.date(2026, 2, 15)) -> DataFrame:
    """Two appends to one date-partitioned store, the later one adding two columns."""
    dep = common.deployment(spark, tables_dir, "evolving")
    silver = captures.silver_rows(spark, tables_dir)
    early = F.col("date") < F.lit(split_day)
    first = silver.where(early).drop("sales_volume_numeric", "rank_by_keyword")
    second = silver.where(~early | F.col("date").isNull())
    path = dep.path("silver_products")
    tables.append_observed(first, path, partition_by=["date"])
    tables.append_observed(second, path, partition_by=["date"])
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SILVER.fields])


def declare_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the namespaces and typed tables, load the ledgers, declare again; list columns."""
    dep = common.deployment(spark, tables_dir, "declare")
    names = catalog.Namespaces.unique(dep.root)
    catalog.declare(spark, names)
    ledger_rows = common.ledger(spark, tables_dir)
    catalog.load_ledgers(spark, names, ledger_rows)
    catalog.declare(spark, names)
    return catalog.describe(spark, names)


def warehouse_load(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Load the exported reporting batch into a warehouse table over JDBC and read it back.

    Without a URL the warehouse is an in-memory Derby database living in the
    job's own process.
    """
    dep, rows, batch = _through_reporting(spark, tables_dir, "warehouse")
    folder, _ = dep.export_reporting(rows, batch)
    exported = spark.read.schema(schemas.REPORTING).parquet(folder)
    url = url or warehouse.in_process_url(os.path.basename(dep.root))
    warehouse.load(exported, url, "product_visibility_daily", name=batch)
    return warehouse.read(spark, url, "product_visibility_daily", schemas.REPORTING)


# DuckDB SQL stating what some of the jobs above return.
HIGH_WATER_MARK_SQL = """
SELECT stage, max(logged_at) FILTER (WHERE status = 'success') AS mark_ts,
       max(mark_date) FILTER (WHERE status = 'success') AS mark_date
FROM load_ledger GROUP BY 1"""

TABLE_INCREMENT_SQL = "WITH " + captures.SILVER_CTE + """,
_mark AS (SELECT max(logged_at) AS t, max(mark_date) AS d FROM load_ledger
          WHERE stage = 'fact_product_snapshot' AND status = 'success')
SELECT s.* FROM silver s, _mark m
WHERE m.t IS NULL OR (s.run_timestamp > m.t AND (m.d IS NULL OR s.date >= m.d))"""

BRONZE_INCREMENT_SQL = "WITH " + captures.SOURCE_UNION_CTE + f""",
_mark AS (SELECT max(logged_at) AS t FROM load_ledger WHERE stage = 'silver_products' AND status = 'success'),
_p AS (SELECT *, {captures._sql_run('run')} AS run_timestamp FROM source_union)
SELECT _p.* FROM _p, _mark m WHERE m.t IS NULL OR _p.run_timestamp > m.t"""

NEW_SEARCH_TERMS_SQL = "WITH " + captures.SILVER_CTE + """
SELECT DISTINCT search_term FROM silver WHERE search_term IS NOT NULL
  AND search_term NOT IN (SELECT search_term FROM known_terms WHERE search_term IS NOT NULL)"""

SILVER_INCREMENTAL_LOAD_SQL = "WITH " + captures.SILVER_CTE + """,
_mark AS (SELECT max(logged_at) AS t FROM load_ledger WHERE stage = 'silver_products' AND status = 'success')
SELECT s.* FROM silver s, _mark m WHERE s.run_timestamp IS NOT NULL AND (m.t IS NULL OR s.run_timestamp > m.t)"""

DATE_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       strftime(d, '%a') AS day_of_week, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_num,
       dayofweek(d) IN (0, 6) AS is_weekend, day(d) = 1 AS is_month_start,
       CAST(d AS DATE) = last_day(CAST(d AS DATE)) AS is_month_end,
       day(d) = 1 AND month(d) IN (1, 4, 7, 10) AS is_quarter_start,
       CAST(d AS DATE) = last_day(CAST(d AS DATE)) AND month(d) IN (3, 6, 9, 12) AS is_quarter_end
FROM (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)"""

EVOLVING_APPEND_SQL = "WITH " + captures.SILVER_CTE + """
SELECT * REPLACE (
  CASE WHEN date < DATE '2026-02-15' THEN NULL ELSE sales_volume_numeric END AS sales_volume_numeric,
  CASE WHEN date < DATE '2026-02-15' THEN NULL ELSE rank_by_keyword END AS rank_by_keyword)
FROM silver"""

# Daily aggregates restated over a view named product_visibility_daily.
_PCT = "CAST((20000 * {n} + total_products) // (2 * total_products) AS DOUBLE) / 100"

KEYWORD_DAILY_OVER_REPORTING_SQL = """
SELECT date, search_term, total_products, avg_price_usd, min_price_usd, max_price_usd,
  avg_original_price_usd, avg_discount_pct, avg_rating, avg_num_ratings, avg_sales_volume,
  best_seller_products, amazon_choice_products, prime_products, climate_pledge_products,
  """ + _PCT.format(n="best_seller_products") + """ AS pct_best_seller,
  """ + _PCT.format(n="amazon_choice_products") + """ AS pct_amazon_choice,
  """ + _PCT.format(n="prime_products") + """ AS pct_prime,
  """ + _PCT.format(n="climate_pledge_products") + """ AS pct_climate_pledge,
  page_1_products, """ + _PCT.format(n="page_1_products") + """ AS pct_page_1,
  top_10_products, """ + _PCT.format(n="top_10_products") + """ AS pct_top_10
FROM (SELECT date, search_term, count(*) AS total_products,
        avg(product_price_usd) AS avg_price_usd, min(product_price_usd) AS min_price_usd,
        max(product_price_usd) AS max_price_usd, avg(product_original_price_usd) AS avg_original_price_usd,
        avg(discount_pct) AS avg_discount_pct, avg(product_star_rating) AS avg_rating,
        avg(product_num_ratings) AS avg_num_ratings, avg(sales_volume_numeric) AS avg_sales_volume,
        count(*) FILTER (WHERE is_best_seller) AS best_seller_products,
        count(*) FILTER (WHERE is_amazon_choice) AS amazon_choice_products,
        count(*) FILTER (WHERE is_prime) AS prime_products,
        count(*) FILTER (WHERE climate_pledge) AS climate_pledge_products,
        count(*) FILTER (WHERE page = 1) AS page_1_products,
        count(*) FILTER (WHERE rank_by_keyword <= 10) AS top_10_products
      FROM product_visibility_daily GROUP BY 1, 2)"""

BADGE_DAILY_OVER_REPORTING_SQL = """
SELECT date, is_best_seller, is_amazon_choice, is_prime, climate_pledge, total_products,
  avg_rank, best_rank, worst_rank, avg_page, avg_page_position,
  page_1_products, """ + _PCT.format(n="page_1_products") + """ AS pct_page_1,
  top_10_products, """ + _PCT.format(n="top_10_products") + """ AS pct_top_10,
  avg_price_usd, avg_discount_pct, avg_rating, avg_num_ratings, avg_sales_volume, visibility_score
FROM (SELECT date, is_best_seller, is_amazon_choice, is_prime, climate_pledge, count(*) AS total_products,
        avg(rank_by_keyword) AS avg_rank, min(rank_by_keyword) AS best_rank, max(rank_by_keyword) AS worst_rank,
        avg(page) AS avg_page, avg(page_position) AS avg_page_position,
        count(*) FILTER (WHERE page = 1) AS page_1_products,
        count(*) FILTER (WHERE rank_by_keyword <= 10) AS top_10_products,
        avg(product_price_usd) AS avg_price_usd, avg(discount_pct) AS avg_discount_pct,
        avg(product_star_rating) AS avg_rating, avg(product_num_ratings) AS avg_num_ratings,
        avg(sales_volume_numeric) AS avg_sales_volume, avg(1.0::DOUBLE / rank_by_keyword) AS visibility_score
      FROM product_visibility_daily GROUP BY 1, 2, 3, 4, 5)"""


# ---------------------------------------------------------------------------
# The gold chain restated in DuckDB SQL: term load, product history fold,
# snapshot fact, star join, reporting rows and the two daily reports, each
# over the given tables with the ledger marks of its stage.
# ---------------------------------------------------------------------------

def _sql_digest(*exprs: str) -> str:
    parts = [f"coalesce(CAST(length(CAST({e} AS VARCHAR)) AS VARCHAR) || ':' || CAST({e} AS VARCHAR), 'N')"
             for e in exprs]
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def _sql_key(*exprs: str) -> str:
    return f"CAST(('0x' || substr({_sql_digest(*exprs)}, 1, 15)) AS BIGINT)"


def _sql_snapshot_id(*exprs: str) -> str:
    digest = _sql_digest(*exprs)
    part = f"CAST(('0x' || substr({digest}, 1, 3)) AS BIGINT)"
    return (f"CAST(floor(epoch(f.run_timestamp)) AS BIGINT) * (1 << 30) + {part} * (1 << 18) - 1"
            f" + row_number() OVER (PARTITION BY f.run_timestamp, {part} ORDER BY {digest})")


def _sql_increment(name: str, stage: str, source: str = "silver") -> str:
    return f"""{name} AS (
  SELECT s.* FROM {source} s LEFT JOIN g_mark m ON m.stage = '{stage}'
  WHERE s.run_timestamp IS NOT NULL AND s.date IS NOT NULL
    AND (m.t IS NULL OR (s.run_timestamp > m.t AND (m.d IS NULL OR s.date >= m.d))))"""


def _sql_usd(amount: str) -> str:
    return (f"CAST(round(CAST(CAST({amount} AS VARCHAR) AS DECIMAL(24,8)) * "
            f"CAST(CAST(r.usd_rate AS VARCHAR) AS DECIMAL(12,8)), 2) AS DOUBLE)")


_HASH = ("md5(coalesce(product_title, '') || '||' || coalesce(product_url, '') || '||' || "
         "coalesce(product_photo, '') || '||' || coalesce(CAST(has_variations AS VARCHAR), ''))")
_LABEL = """coalesce(nullif(concat_ws(' + ', CASE WHEN {0} THEN 'Best Seller' END,
  CASE WHEN {1} THEN 'Amazon Choice' END, CASE WHEN {2} THEN 'Prime' END,
  CASE WHEN {3} THEN 'Climate Pledge' END), ''), 'None')"""
_LISTING_LABEL = _LABEL.format("f.is_best_seller", "f.is_amazon_choice", "f.is_prime",
                               "f.climate_pledge_friendly")
_DIM_LABEL = _LABEL.format("b1", "b2", "b3", "b4")

def _gold_cte(source: str) -> str:
    """The gold chain over the silver rows of ``source`` (a CTE name)."""
    return """g_mark AS (
  SELECT stage, max(logged_at) FILTER (WHERE status = 'success') AS t,
         max(mark_date) FILTER (WHERE status = 'success') AS d
  FROM load_ledger GROUP BY stage),
""" + _sql_increment("g_inc_terms", "dim_search_term", source) + """,
g_new_terms AS (
  SELECT DISTINCT search_term FROM g_inc_terms WHERE search_term IS NOT NULL
    AND search_term NOT IN (SELECT search_term FROM known_terms WHERE search_term IS NOT NULL)),
g_terms AS (
  SELECT search_key, search_term FROM known_terms
  UNION ALL SELECT """ + _sql_key("search_term") + """ AS search_key, search_term FROM g_new_terms),
g_term_lookup AS (
  SELECT search_term, min(search_key) AS search_key FROM g_terms WHERE search_term IS NOT NULL GROUP BY 1),
""" + _sql_increment("g_inc_products", "dim_product", source) + """,
g_obs AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT asin, run_timestamp, """ + _HASH + """ AS hash_value, product_title, product_url,
           product_photo, has_variations,
           row_number() OVER (PARTITION BY asin, run_timestamp ORDER BY """ + _HASH + """,
             product_title NULLS FIRST, product_url NULLS FIRST, product_photo NULLS FIRST,
             has_variations NULLS FIRST) AS _r
    FROM g_inc_products) WHERE _r = 1),
g_open AS (
  SELECT asin, valid_from AS open_from, hash_value AS open_hash FROM (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY valid_from DESC, hash_value DESC) AS _r
    FROM product_versions WHERE is_current) WHERE _r = 1),
g_cand AS (
  SELECT o.*, p.open_from, p.open_hash FROM g_obs o LEFT JOIN g_open p ON p.asin = o.asin
  WHERE p.open_from IS NULL OR o.run_timestamp > p.open_from),
g_seq AS (
  SELECT *, coalesce(lag(hash_value) OVER (PARTITION BY asin ORDER BY run_timestamp), open_hash) AS _prev
  FROM g_cand),
g_changes AS (SELECT * FROM g_seq WHERE _prev IS NULL OR _prev <> hash_value),
g_inserted AS (
  SELECT """ + _sql_key("asin", "run_timestamp") + """ AS product_key, asin, product_title, product_url,
         product_photo, has_variations, run_timestamp AS valid_from,
         lead(run_timestamp) OVER (PARTITION BY asin ORDER BY run_timestamp) AS valid_upto,
         lead(run_timestamp) OVER (PARTITION BY asin ORDER BY run_timestamp) IS NULL AS is_current,
         hash_value
  FROM g_changes),
g_closing AS (SELECT asin, min(valid_from) AS closed_at FROM g_inserted GROUP BY 1),
g_products AS (
  SELECT v.product_key, v.asin, v.product_title, v.product_url, v.product_photo, v.has_variations,
         v.valid_from,
         CASE WHEN v.is_current AND c.closed_at IS NOT NULL THEN c.closed_at ELSE v.valid_upto END AS valid_upto,
         CASE WHEN v.is_current AND c.closed_at IS NOT NULL THEN false ELSE v.is_current END AS is_current,
         v.hash_value
  FROM product_versions v LEFT JOIN g_closing c ON c.asin = v.asin
  UNION ALL SELECT * FROM g_inserted),
""" + _sql_increment("g_inc_fact", "fact_product_snapshot", source) + """,
g_pairs AS (SELECT DISTINCT asin, run_timestamp FROM g_inc_fact),
g_keyed AS (
  SELECT p.asin, p.run_timestamp, v.product_key FROM g_pairs p JOIN g_products v
    ON v.asin = p.asin AND v.valid_from <= p.run_timestamp
   AND (v.valid_upto IS NULL OR p.run_timestamp < v.valid_upto)),
g_fact AS (
  SELECT """ + _sql_snapshot_id("f.asin", "f.search_term", "f.run_timestamp", "k.product_key") + """ AS snapshot_id,
         k.product_key, f.asin, t.search_key,
         CASE WHEN f.date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
              THEN CAST(strftime(f.date, '%Y%m%d') AS BIGINT) END AS date_key,
         """ + _sql_key(_LISTING_LABEL) + """ AS badge_key,
         CASE WHEN r.currency_code IS NOT NULL THEN """ + _sql_key("r.currency_code") + """ END AS currency_key,
         f.run_timestamp AS snapshot_timestamp, CAST(f.run_timestamp AS DATE) AS snapshot_date,
         f.page, f.page_position, f.rank_by_keyword, f.product_price, f.product_original_price,
         CASE WHEN f.product_price IS NOT NULL AND f.product_original_price > 0
              THEN (f.product_original_price - f.product_price) / f.product_original_price * 100.0 END AS discount_pct,
         """ + _sql_usd("f.product_price") + """ AS product_price_usd,
         """ + _sql_usd("f.product_original_price") + """ AS product_original_price_usd,
         f.product_minimum_offer_price AS min_offer_price,
         """ + _sql_usd("f.product_minimum_offer_price") + """ AS min_offer_price_usd,
         f.actual_currency, f.product_star_rating, f.product_num_ratings, f.product_num_offers,
         f.sales_volume_numeric
  FROM g_inc_fact f
  LEFT JOIN g_keyed k ON k.asin = f.asin AND k.run_timestamp = f.run_timestamp
  LEFT JOIN g_term_lookup t ON t.search_term = f.search_term
  LEFT JOIN currency_rates r ON r.currency_code = f.actual_currency),
g_badges AS (
  SELECT """ + _sql_key(_DIM_LABEL) + """ AS badge_key, b1 AS is_best_seller, b2 AS is_amazon_choice,
         b3 AS is_prime, b4 AS climate_pledge, """ + _DIM_LABEL + """ AS badge_combination
  FROM (SELECT (i >> 3) & 1 = 1 AS b1, (i >> 2) & 1 = 1 AS b2, (i >> 1) & 1 = 1 AS b3, i & 1 = 1 AS b4
        FROM (SELECT unnest(range(16)) AS i))),
g_star AS (
  SELECT * FROM g_fact
  WHERE product_key IN (SELECT product_key FROM g_products)
    AND search_key IN (SELECT search_key FROM g_terms)
    AND date_key IS NOT NULL AND badge_key IN (SELECT badge_key FROM g_badges)),
g_reporting_rows AS (
  SELECT s.* FROM g_star s LEFT JOIN g_mark m ON m.stage = 'product_visibility_daily'
  WHERE m.t IS NULL OR (s.snapshot_timestamp > m.t AND (m.d IS NULL OR s.snapshot_date >= m.d))),
g_reporting AS (
  SELECT s.date_key, d.d AS date, s.search_key, t.search_term, s.product_key, p.product_title, s.asin,
         s.actual_currency, s.page, s.page_position, s.rank_by_keyword, s.product_price,
         s.product_price_usd, s.product_original_price, s.product_original_price_usd, s.discount_pct,
         s.product_star_rating, s.product_num_ratings, s.sales_volume_numeric, b.badge_combination,
         b.is_best_seller, b.is_amazon_choice, b.is_prime, b.climate_pledge,
         CAST(year(d.d) AS INTEGER) AS year, CAST(quarter(d.d) AS INTEGER) AS quarter,
         CAST(month(d.d) AS INTEGER) AS month, strftime(d.d, '%b') AS month_name,
         CAST(weekofyear(d.d) AS INTEGER) AS week, CAST(weekofyear(d.d) AS INTEGER) AS week_of_year,
         CAST(day(d.d) AS INTEGER) AS day, CAST(dayofweek(d.d) + 1 AS INTEGER) AS day_of_week_num,
         dayofweek(d.d) IN (0, 6) AS is_weekend, day(d.d) = 1 AS is_month_start,
         d.d = last_day(d.d) AS is_month_end, day(d.d) = 1 AND month(d.d) IN (1, 4, 7, 10) AS is_quarter_start,
         d.d = last_day(d.d) AND month(d.d) IN (3, 6, 9, 12) AS is_quarter_end, s.snapshot_timestamp
  FROM g_reporting_rows s
  JOIN (SELECT date_key, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
        FROM (SELECT DISTINCT date_key FROM g_reporting_rows)) d ON d.date_key = s.date_key
  JOIN (SELECT search_key, min(search_term) AS search_term FROM g_term_lookup GROUP BY 1) t
    ON t.search_key = s.search_key
  JOIN (SELECT product_key, min(product_title) AS product_title FROM g_products GROUP BY 1) p
    ON p.product_key = s.product_key
  JOIN g_badges b ON b.badge_key = s.badge_key)"""


GOLD_CTE = captures.SILVER_CTE + ",\n" + _gold_cte("silver")

_REPORTING_ORDER = ", ".join(schemas.REPORTING_COLUMNS)

PRODUCT_HISTORY_LOAD_SQL = "WITH " + GOLD_CTE + "\nSELECT * FROM g_products"
HISTORY_REPLAY_SQL = PRODUCT_HISTORY_LOAD_SQL
SEARCH_TERM_DIMENSION_LOAD_SQL = ("WITH " + GOLD_CTE + "\nSELECT " + _sql_key("search_term")
                                  + " AS search_key, search_term, CAST(len(regexp_split_to_array("
                                  "trim(search_term), '\\s+')) AS INTEGER) AS keyword_count FROM g_new_terms")
FACT_PRODUCT_SNAPSHOT_SQL = "WITH " + GOLD_CTE + "\nSELECT * FROM g_fact"
STAR_JOIN_SQL = "WITH " + GOLD_CTE + "\nSELECT * FROM g_star"
PRODUCT_VISIBILITY_DAILY_SQL = "WITH " + GOLD_CTE + f"\nSELECT {_REPORTING_ORDER} FROM g_reporting"
KEYWORD_VISIBILITY_DAILY_SQL = ("WITH " + GOLD_CTE + ",\nproduct_visibility_daily AS (SELECT * FROM g_reporting)\n"
                                + KEYWORD_DAILY_OVER_REPORTING_SQL)
BADGE_PERFORMANCE_DAILY_SQL = ("WITH " + GOLD_CTE + ",\nproduct_visibility_daily AS (SELECT * FROM g_reporting)\n"
                               + BADGE_DAILY_OVER_REPORTING_SQL)
BADGE_DIMENSION_SQL = "WITH " + GOLD_CTE + "\nSELECT * FROM g_badges"
CURRENCY_DIMENSION_SQL = ("SELECT " + _sql_key("currency_code") + " AS currency_key, currency_code, "
                          "currency_name, usd_rate AS usd_conversion_rate, true AS is_active FROM currency_rates")
SURROGATE_KEYS_SQL = ("WITH " + captures.SILVER_CTE + "\nSELECT DISTINCT search_term, "
                      + _sql_key("search_term") + " AS search_key FROM silver WHERE search_term IS NOT NULL")

AUDITED_WRITE_SQL = "WITH " + GOLD_CTE + """,
_b AS (SELECT count(*) AS n, max(run_timestamp) AS t FROM g_inc_fact)
SELECT 'fact_product_snapshot' AS stage, 'gold' AS layer, 'success' AS status,
       CASE WHEN _b.n > 0 THEN _b.t ELSE m.t END AS logged_at,
       CASE WHEN _b.n > 0 THEN CAST(_b.t AS DATE) ELSE m.d END AS mark_date, _b.n AS total_records
FROM _b LEFT JOIN g_mark m ON m.stage = 'fact_product_snapshot'"""


def _declared_columns_sql() -> str:
    rows = []
    for _, table, schema, parts in catalog.table_declarations():
        for i, f in enumerate(schema.fields, start=1):
            rows.append(f"('{table}', {i}, '{f.name}', '{catalog.type_name(f.dataType)}', "
                        f"{'true' if f.name in parts else 'false'})")
    return ("SELECT table_name, CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type, is_partition "
            "FROM (VALUES " + ", ".join(rows) + ") AS t(table_name, ordinal, column_name, data_type, is_partition)")


DECLARE_TABLES_SQL = _declared_columns_sql()

PRODUCT_HISTORY_INITIAL_SQL = "WITH " + captures.SILVER_CTE + """,
_obs AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT asin, run_timestamp, """ + _HASH + """ AS hash_value, product_title, product_url,
           product_photo, has_variations,
           row_number() OVER (PARTITION BY asin, run_timestamp ORDER BY """ + _HASH + """,
             product_title NULLS FIRST, product_url NULLS FIRST, product_photo NULLS FIRST,
             has_variations NULLS FIRST) AS _r
    FROM silver WHERE run_timestamp IS NOT NULL) WHERE _r = 1),
_c AS (SELECT *, lag(hash_value) OVER (PARTITION BY asin ORDER BY run_timestamp) AS _prev FROM _obs),
_ch AS (SELECT * FROM _c WHERE _prev IS NULL OR _prev <> hash_value)
SELECT """ + _sql_key("asin", "run_timestamp") + """ AS product_key, asin, product_title, product_url,
       product_photo, has_variations, run_timestamp AS valid_from,
       lead(run_timestamp) OVER (PARTITION BY asin ORDER BY run_timestamp) AS valid_upto,
       lead(run_timestamp) OVER (PARTITION BY asin ORDER BY run_timestamp) IS NULL AS is_current, hash_value
FROM _ch"""

NIGHTLY_REFRESH_SQL = "WITH " + captures.SILVER_CTE + """,
_silver_mark AS (SELECT max(logged_at) AS t, max(mark_date) AS d FROM load_ledger
                 WHERE stage = 'silver_products' AND status = 'success'),
nightly_silver AS (SELECT s.* FROM silver s, _silver_mark m
                   WHERE s.run_timestamp IS NOT NULL AND (m.t IS NULL OR s.run_timestamp > m.t)),
""" + _gold_cte("nightly_silver") + """,
_stats AS (
  SELECT 'silver_products' AS stage, (SELECT count(*) FROM nightly_silver) AS n,
         (SELECT max(run_timestamp) FROM nightly_silver) AS t, (SELECT max(date) FROM nightly_silver) AS d
  UNION ALL SELECT 'dim_search_term', (SELECT count(*) FROM g_new_terms),
         (SELECT max(run_timestamp) FROM g_inc_terms), NULL
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM g_inserted),
         (SELECT max(run_timestamp) FROM g_inc_products), NULL
  UNION ALL SELECT 'fact_product_snapshot', (SELECT count(*) FROM g_fact),
         (SELECT max(snapshot_timestamp) FROM g_fact), NULL
  UNION ALL SELECT 'product_visibility_daily', (SELECT count(*) FROM g_reporting),
         (SELECT max(snapshot_timestamp) FROM g_reporting), NULL)
SELECT s.stage, CASE WHEN s.stage = 'silver_products' THEN 'silver' ELSE 'gold' END AS layer,
       'success' AS status,
       CASE WHEN s.t IS NULL THEN m.t ELSE s.t END AS logged_at,
       CASE WHEN s.t IS NULL THEN m.d WHEN s.stage = 'silver_products' THEN s.d
            ELSE CAST(s.t AS DATE) END AS mark_date,
       s.n AS total_records
FROM _stats s LEFT JOIN g_mark m ON m.stage = s.stage"""
