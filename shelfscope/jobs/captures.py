"""Jobs over raw captures: flattening, conforming, typing, deduplicating, ranking."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas, session, settings
from shelfscope.functions import keys, measures, parsing
from shelfscope.operators import cleaning, listings, reshape
from shelfscope.sources import tables

log = logging.getLogger(__name__)


def load_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(session.prepare(spark), tables_dir, "search_pages",
                              schemas.SEARCH_PAGES)


def load_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(session.prepare(spark), tables_dir, "listing_rows",
                              schemas.LISTING_ROWS)


def source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both capture tables conformed to text and stacked."""
    return reshape.union_sources(reshape.flatten_api_pages(load_pages(spark, tables_dir)),
                                 load_csv_rows(spark, tables_dir))


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.listing_defaults(source_rows(spark, tables_dir))


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver listing rows of all captures, not yet stored."""
    return listings.silver_from_clean(clean_rows(spark, tables_dir))


def api_page_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product listed on each API result page, places numbered from 1."""
    return reshape.flatten_api_pages(load_pages(spark, tables_dir))


def source_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API and CSV listings on one all-text schema, every row kept with its source."""
    return source_rows(spark, tables_dir)


def listing_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and cleaned listings; rows without a product id are dropped."""
    return clean_rows(spark, tables_dir)


def listing_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing per (asin, term, run) across pages and sources, earliest place winning."""
    return listings.deduplicate(listings.cluster_by_capture(clean_rows(spark, tables_dir)))


def search_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each deduplicated listing on its result page."""
    return silver_rows(spark, tables_dir).select(
        "asin", "search_term", "run_timestamp", "page", "page_position", "rank_by_keyword")


def keyword_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each deduplicated listing across all pages of its capture."""
    deduped = listings.deduplicate(listings.cluster_by_capture(clean_rows(spark, tables_dir)))
    return listings.keyword_rank(deduped).select(
        "asin", "search_term", "run_timestamp", "page", "page_position", "keyword_rank")


def silver_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole silver job: store the silver table partitioned by date and read it back."""
    store = session.new_store(spark, "silver")
    silver = listings.silver_with_unknown_runs(clean_rows(spark, tables_dir))
    stats = tables.append_observed(silver, store, partition_by=["date"],
                                   max_columns=["run_timestamp", "date"])
    log.info("silver stored %s rows, latest run %s, latest landing day %s",
             stats.get("rows"), stats.get("max_run_timestamp"), stats.get("max_date"))
    return tables.read_store(spark, store, schemas.SILVER)


def _distinct_texts(spark: SparkSession, tables_dir: str, api_fields: list[str],
                    csv_columns: list[str], name: str) -> DataFrame:
    """Distinct values of some text fields of both capture tables, stacked in one column."""
    pages = load_pages(spark, tables_dir)
    csv_rows = load_csv_rows(spark, tables_dir)
    meta = [f for f in api_fields if f.startswith("metadata.")]
    element = [f for f in api_fields if not f.startswith("metadata.")]
    parts = [pages.select(F.col(f).alias(name)) for f in meta]
    if element:
        items = (pages.select(F.explode("data.products").alias("_e"))
                 .where(F.col("_e").isNotNull()))
        parts.append(items.select(
            F.explode(F.array(*[F.col("_e").getField(f) for f in element])).alias(name)))
    parts.append(csv_rows.select(F.explode(F.array(*[F.col(c) for c in csv_columns])).alias(name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def currency_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency mark and conversion code of every distinct raw price text."""
    prices = _distinct_texts(spark, tables_dir, ["product_price"], ["product_price"], "raw_price")
    detected = parsing.detect_currency("raw_price")
    return prices.select("raw_price", detected.alias("detected_currency"),
                         parsing.normalize_currency(detected, "raw_price").alias("actual_currency"))


def price_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount of every distinct raw price text (main, original and least offer prices)."""
    prices = _distinct_texts(spark, tables_dir, settings.PRICE_COLUMNS, settings.PRICE_COLUMNS,
                             "raw_price")
    return prices.select("raw_price", parsing.parse_price("raw_price").alias("amount"))


def run_timestamp_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time denoted by every distinct raw run stamp."""
    runs = _distinct_texts(spark, tables_dir, ["metadata.run_timestamp"], ["run"], "raw_run")
    return runs.select("raw_run", parsing.parse_run_timestamp("raw_run").alias("run_timestamp"))


def sales_volume_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units stated by every distinct raw sales text."""
    sales = _distinct_texts(spark, tables_dir, ["sales_volume"], ["sales_volume"], "raw_sales")
    return sales.select("raw_sales",
                        parsing.parse_sales_volume("raw_sales").alias("sales_volume_numeric"))


def keyword_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of every distinct captured search term."""
    terms = _distinct_texts(spark, tables_dir, ["metadata.search_term"], ["search_term"],
                            "search_term")
    return terms.select("search_term",
                        measures.keyword_count("search_term").cast("int").alias("keyword_count"))


def change_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each distinct tracked attribute combination of a product in silver."""
    cols = ["asin"] + settings.TRACKED_PRODUCT_COLUMNS
    return (silver_rows(spark, tables_dir).select(*cols).distinct()
            .withColumn("hash_value", keys.change_hash(*settings.TRACKED_PRODUCT_COLUMNS)))


def discount_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage by which each silver listing's price is below its original price."""
    return silver_rows(spark, tables_dir).select(
        "asin", "search_term", "run_timestamp", "product_price", "product_original_price",
        measures.discount_pct("product_price", "product_original_price").alias("discount_pct"))


def batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, emptiness, latest run and latest landing day of the silver batch."""
    return silver_rows(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) == 0).alias("is_empty"),
        F.max("run_timestamp").alias("max_run_timestamp"),
        F.max("date").alias("max_date"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL (over the tables registered as views under their
# names) stating what the jobs above return.  The test suite runs both.
# ---------------------------------------------------------------------------

def _sql_price(c: str) -> str:
    s = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    return (f"CASE WHEN regexp_matches({s}, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def _sql_decimal(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^ *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *$') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def _sql_whole(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^ *[+-]?[0-9]+ *$') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END")


def _sql_flag(c: str) -> str:
    return f"coalesce(lower(trim({c})) IN ('true', 't', 'yes', 'y', '1'), false)"


def _sql_run(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}Z$') "
            f"THEN TRY_CAST(substr({c}, 1, 10) || ' ' || replace(substr({c}, 12, 8), '-', ':') AS TIMESTAMP) END")


def _sql_sales(c: str) -> str:
    first = f"regexp_extract({c}, '[0-9.]+', 0)"
    thousands = (f"TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches({first}, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
                 f"THEN {first} END AS DECIMAL(18,6)) * 1000) AS INTEGER)")
    return (f"CASE WHEN regexp_matches({c}, '[0-9.]K') THEN {thousands} "
            f"WHEN regexp_matches({c}, '[0-9]') THEN TRY_CAST(regexp_extract({c}, '[0-9]+', 0) AS INTEGER) END")


def _sql_detect(c: str) -> str:
    return f"regexp_extract({c}, '([A-Z]{{3}}|[₹$€£])', 1)"


def _sql_actual(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'UNKNOWN' WHEN {_sql_detect(c)} = '$' THEN 'USD' "
            f"ELSE {_sql_detect(c)} END")


_ELEMENTS = ", ".join(f"items[pos].{f} AS {f}" for f in settings.API_ELEMENT_FIELDS)
_TEXT_API = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in settings.LISTING_TEXT_COLUMNS)
_TEXT_CSV = ", ".join(settings.LISTING_TEXT_COLUMNS)

API_PAGE_FLATTEN_CTE = f"""
_pages AS (
  SELECT ingestion_date, metadata,
         CASE WHEN data.products IS NULL OR len(data.products) = 0 THEN NULL
              ELSE data.products END AS items
  FROM search_pages
),
_page_items AS (
  SELECT ingestion_date, metadata, items,
         unnest(CASE WHEN items IS NULL THEN [NULL::BIGINT]
                     ELSE generate_series(1, len(items)) END) AS pos
  FROM _pages
),
api_page_flatten AS (
  SELECT {_ELEMENTS}, CAST(pos AS INTEGER) AS page_position,
         metadata.search_term AS search_term, metadata.page_number AS page,
         metadata.ingestion_date AS date, metadata.run_timestamp AS run, ingestion_date
  FROM _page_items
)"""

SOURCE_UNION_CTE = API_PAGE_FLATTEN_CTE + f""",
source_union AS (
  SELECT {_TEXT_API}, ingestion_date, 'api' AS source FROM api_page_flatten
  UNION ALL
  SELECT {_TEXT_CSV}, ingestion_date, 'csv' AS source FROM listing_rows
)"""

_CLEAN_SELECT = f"""
    asin, product_title, {_sql_whole('page_position')} AS page_position,
    {_sql_whole('page')} AS page, {_sql_price('product_price')} AS product_price,
    {_sql_price('product_original_price')} AS product_original_price, currency,
    coalesce({_sql_decimal('product_star_rating')}, 0.0) AS product_star_rating,
    coalesce({_sql_decimal('product_num_ratings')}, 0.0) AS product_num_ratings,
    product_url, product_photo, {_sql_whole('product_num_offers')} AS product_num_offers,
    {_sql_price('product_minimum_offer_price')} AS product_minimum_offer_price,
    {_sql_flag('is_best_seller')} AS is_best_seller, {_sql_flag('is_amazon_choice')} AS is_amazon_choice,
    {_sql_flag('is_prime')} AS is_prime, {_sql_flag('climate_pledge_friendly')} AS climate_pledge_friendly,
    sales_volume, delivery, {_sql_flag('has_variations')} AS has_variations, search_term,
    CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(date AS DATE) END AS date,
    {_sql_detect('product_price')} AS detected_currency, {_sql_actual('product_price')} AS actual_currency,
    {_sql_run('run')} AS run_timestamp, {_sql_sales('sales_volume')} AS sales_volume_numeric"""

_CLEAN_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in schemas.CLEAN_COLUMNS)

SILVER_CTE = SOURCE_UNION_CTE + f""",
listing_defaults AS (
  SELECT {_CLEAN_SELECT}
  FROM source_union WHERE asin IS NOT NULL
),
listing_deduplication AS (
  SELECT * EXCLUDE (_survivor) FROM (
    SELECT *, row_number() OVER (PARTITION BY asin, search_term, run_timestamp
      ORDER BY page ASC NULLS LAST, page_position ASC NULLS LAST, {_CLEAN_ORDER}) AS _survivor
    FROM listing_defaults) WHERE _survivor = 1
),
silver AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY page, search_term, run_timestamp
      ORDER BY page_position ASC NULLS FIRST, asin ASC) AS INTEGER) AS rank_by_keyword
  FROM listing_deduplication
)"""

API_PAGE_FLATTEN_SQL = "WITH " + API_PAGE_FLATTEN_CTE + "\nSELECT * FROM api_page_flatten"
SOURCE_UNION_SQL = "WITH " + SOURCE_UNION_CTE + "\nSELECT * FROM source_union"
LISTING_DEFAULTS_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM listing_defaults"
LISTING_DEDUPLICATION_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM listing_deduplication"
SILVER_LISTINGS_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"
SEARCH_RANK_SQL = ("WITH " + SILVER_CTE + "\nSELECT asin, search_term, run_timestamp, page, "
                   "page_position, rank_by_keyword FROM silver")
KEYWORD_RANK_SQL = ("WITH " + SILVER_CTE + """
SELECT asin, search_term, run_timestamp, page, page_position,
       CAST(row_number() OVER (PARTITION BY search_term, run_timestamp
         ORDER BY page ASC NULLS FIRST, page_position ASC NULLS FIRST, asin ASC) AS INTEGER) AS keyword_rank
FROM listing_deduplication""")

_RAW_PRICES = """(
  SELECT e.product_price AS raw_price FROM (SELECT unnest(data.products) AS e FROM search_pages) WHERE e IS NOT NULL
  UNION SELECT product_price FROM listing_rows)"""
CURRENCY_DETECTION_SQL = f"""
SELECT raw_price, {_sql_detect('raw_price')} AS detected_currency, {_sql_actual('raw_price')} AS actual_currency
FROM {_RAW_PRICES}"""

PRICE_PARSING_SQL = f"""
SELECT raw_price, {_sql_price('raw_price')} AS amount FROM (
  SELECT unnest([e.product_price, e.product_original_price, e.product_minimum_offer_price]) AS raw_price
  FROM (SELECT unnest(data.products) AS e FROM search_pages) WHERE e IS NOT NULL
  UNION SELECT unnest([product_price, product_original_price, product_minimum_offer_price]) FROM listing_rows)"""

RUN_TIMESTAMP_PARSING_SQL = f"""
SELECT raw_run, {_sql_run('raw_run')} AS run_timestamp FROM (
  SELECT metadata.run_timestamp AS raw_run FROM search_pages UNION SELECT run FROM listing_rows)"""

SALES_VOLUME_PARSING_SQL = f"""
SELECT raw_sales, {_sql_sales('raw_sales')} AS sales_volume_numeric FROM (
  SELECT e.sales_volume AS raw_sales FROM (SELECT unnest(data.products) AS e FROM search_pages) WHERE e IS NOT NULL
  UNION SELECT sales_volume FROM listing_rows)"""

KEYWORD_COUNT_SQL = """
SELECT search_term,
       CAST(CASE WHEN search_term IS NULL THEN NULL
                 ELSE len(regexp_split_to_array(trim(search_term), '\\s+')) END AS INTEGER) AS keyword_count
FROM (SELECT metadata.search_term AS search_term FROM search_pages UNION SELECT search_term FROM listing_rows)"""

CHANGE_HASH_SQL = "WITH " + SILVER_CTE + """
SELECT DISTINCT asin, product_title, product_url, product_photo, has_variations,
       md5(coalesce(product_title, '') || '||' || coalesce(product_url, '') || '||' ||
           coalesce(product_photo, '') || '||' || coalesce(CAST(has_variations AS VARCHAR), '')) AS hash_value
FROM silver"""

DISCOUNT_PCT_SQL = "WITH " + SILVER_CTE + """
SELECT asin, search_term, run_timestamp, product_price, product_original_price,
       CASE WHEN product_price IS NOT NULL AND product_original_price > 0
            THEN (product_original_price - product_price) / product_original_price * 100.0 END AS discount_pct
FROM silver"""

BATCH_STATS_SQL = "WITH " + SILVER_CTE + """
SELECT CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS is_empty,
       max(run_timestamp) AS max_run_timestamp, max(date) AS max_date
FROM silver"""
