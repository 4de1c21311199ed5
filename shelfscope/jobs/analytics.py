"""Visibility analytics jobs over the silver listings of all captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import schemas
from shelfscope.jobs import captures, common
from shelfscope.operators import analytics, dimensions, facts


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.silver_rows(spark, tables_dir)


def _converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = common.read(spark, tables_dir, "currency_rates", schemas.CURRENCY_RATES)
    return facts.usd_amounts(_silver(spark, tables_dir), dimensions.currency_dimension(rates))


def product_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, term and run day: runs shown and best, worst and mean rank and best page."""
    return analytics.product_rank_history(_silver(spark, tables_dir))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run at which a product's listed price or currency changed."""
    return analytics.price_change_events(_silver(spark, tables_dir))


def badge_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run at which a product's badge combination changed."""
    return analytics.badge_transitions(_silver(spark, tables_dir))


def first_appearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, at what rank and on which page each product first appeared under each term."""
    return analytics.first_appearance(_silver(spark, tables_dir))


def keyword_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and run day: listings, distinct products and runs."""
    return analytics.keyword_competition(_silver(spark, tables_dir))


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and run day: estimated distinct products and exact listings."""
    return analytics.approx_distinct_products(_silver(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and run day: approximate median and 90th percentile dollar price."""
    return analytics.approx_price_quantiles(_converted(spark, tables_dir))


def top_products_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, the ten most visible products by mean reciprocal rank."""
    return analytics.top_products_per_keyword(_silver(spark, tables_dir))


def rank_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and product seen in two runs or more: spread of its rank across all pages."""
    return analytics.rank_volatility(_silver(spark, tables_dir))


def currency_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day and currency: listings, priced listings, convertible listings."""
    return analytics.currency_mix_daily(_converted(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct product with first and last sighting, runs, terms and listings."""
    return analytics.product_catalog(_silver(spark, tables_dir))


def badge_rank_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and badge: how much better badged listings rank than unbadged ones beside them."""
    return analytics.badge_rank_lift(_silver(spark, tables_dir))


# DuckDB SQL stating what the exact jobs above return.
_S = "WITH " + captures.SILVER_CTE

USD_CTE = """,
usd AS (
  SELECT s.*, r.usd_rate AS _rate,
    CAST(round(CAST(CAST(s.product_price AS VARCHAR) AS DECIMAL(24,8)) * CAST(CAST(r.usd_rate AS VARCHAR) AS DECIMAL(12,8)), 2) AS DOUBLE) AS product_price_usd,
    CAST(round(CAST(CAST(s.product_original_price AS VARCHAR) AS DECIMAL(24,8)) * CAST(CAST(r.usd_rate AS VARCHAR) AS DECIMAL(12,8)), 2) AS DOUBLE) AS product_original_price_usd,
    CAST(round(CAST(CAST(s.product_minimum_offer_price AS VARCHAR) AS DECIMAL(24,8)) * CAST(CAST(r.usd_rate AS VARCHAR) AS DECIMAL(12,8)), 2) AS DOUBLE) AS min_offer_price_usd
  FROM silver s LEFT JOIN currency_rates r ON r.currency_code = s.actual_currency
)"""

PRODUCT_RANK_HISTORY_SQL = _S + """
SELECT asin, search_term, CAST(run_timestamp AS DATE) AS run_date,
       count(DISTINCT run_timestamp) AS runs, min(rank_by_keyword) AS best_rank,
       max(rank_by_keyword) AS worst_rank, avg(rank_by_keyword) AS mean_rank, min(page) AS best_page
FROM silver WHERE run_timestamp IS NOT NULL GROUP BY 1, 2, 3"""

PRICE_CHANGE_EVENTS_SQL = _S + """,
_p AS (SELECT asin, run_timestamp, min(product_price) AS price FROM silver
       WHERE run_timestamp IS NOT NULL AND product_price IS NOT NULL GROUP BY 1, 2),
_pc AS (SELECT p.asin, p.run_timestamp, p.price, min(s.actual_currency) AS currency
        FROM _p p JOIN silver s ON s.asin = p.asin AND s.run_timestamp = p.run_timestamp
                               AND s.product_price = p.price GROUP BY 1, 2, 3),
_seq AS (SELECT *, lag(price) OVER w AS previous_price, lag(currency) OVER w AS previous_currency,
                lag(run_timestamp) OVER w AS _prev_run
         FROM _pc WINDOW w AS (PARTITION BY asin ORDER BY run_timestamp))
SELECT asin, run_timestamp, previous_price, price, previous_currency, currency FROM _seq
WHERE _prev_run IS NOT NULL
  AND (price IS DISTINCT FROM previous_price OR currency IS DISTINCT FROM previous_currency)"""

BADGE_LABEL_SQL = """coalesce(nullif(concat_ws(' + ', CASE WHEN {0} THEN 'Best Seller' END,
  CASE WHEN {1} THEN 'Amazon Choice' END, CASE WHEN {2} THEN 'Prime' END,
  CASE WHEN {3} THEN 'Climate Pledge' END), ''), 'None')"""

BADGE_TRANSITIONS_SQL = _S + """,
_r AS (SELECT asin, run_timestamp, bool_or(is_best_seller) AS b1, bool_or(is_amazon_choice) AS b2,
              bool_or(is_prime) AS b3, bool_or(climate_pledge_friendly) AS b4
       FROM silver WHERE run_timestamp IS NOT NULL GROUP BY 1, 2),
_l AS (SELECT asin, run_timestamp, """ + BADGE_LABEL_SQL.format("b1", "b2", "b3", "b4") + """ AS combination FROM _r),
_seq AS (SELECT *, lag(combination) OVER (PARTITION BY asin ORDER BY run_timestamp) AS previous_combination FROM _l)
SELECT asin, run_timestamp, previous_combination, combination FROM _seq
WHERE previous_combination IS NOT NULL AND previous_combination <> combination"""

FIRST_APPEARANCE_SQL = _S + """
SELECT search_term, asin, run_timestamp AS first_seen, rank_by_keyword AS first_rank, page AS first_page
FROM (SELECT *, row_number() OVER (PARTITION BY search_term, asin ORDER BY run_timestamp) AS _r
      FROM silver WHERE search_term IS NOT NULL AND run_timestamp IS NOT NULL) WHERE _r = 1"""

KEYWORD_COMPETITION_SQL = _S + """
SELECT search_term, CAST(run_timestamp AS DATE) AS run_date, count(*) AS listings,
       count(DISTINCT asin) AS distinct_products, count(DISTINCT run_timestamp) AS runs
FROM silver WHERE run_timestamp IS NOT NULL GROUP BY 1, 2"""

TOP_PRODUCTS_PER_KEYWORD_SQL = _S + """,
_sc AS (SELECT search_term, asin, avg(1.0::DOUBLE / rank_by_keyword) AS visibility_score, count(*) AS listings
        FROM silver WHERE search_term IS NOT NULL AND rank_by_keyword IS NOT NULL GROUP BY 1, 2)
SELECT search_term, CAST(position AS INTEGER) AS position, asin, visibility_score, listings FROM (
  SELECT *, row_number() OVER (PARTITION BY search_term
    ORDER BY round(visibility_score, 12) DESC, listings DESC, asin) AS position FROM _sc)
WHERE position <= 10"""

RANK_VOLATILITY_SQL = _S + """,
_kr AS (SELECT *, CAST(row_number() OVER (PARTITION BY search_term, run_timestamp
          ORDER BY page NULLS FIRST, page_position NULLS FIRST, asin) AS INTEGER) AS keyword_rank
        FROM listing_deduplication)
SELECT search_term, asin, count(*) AS runs, avg(keyword_rank) AS mean_rank,
       stddev_samp(keyword_rank) AS stddev_rank, min(keyword_rank) AS best_rank, max(keyword_rank) AS worst_rank
FROM _kr WHERE search_term IS NOT NULL AND run_timestamp IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

CURRENCY_MIX_DAILY_SQL = _S + USD_CTE + """
SELECT CAST(run_timestamp AS DATE) AS run_date, actual_currency, count(*) AS listings,
       count(product_price) AS priced, count(product_price_usd) AS converted
FROM usd GROUP BY 1, 2"""

PRODUCT_CATALOG_SQL = _S + """
SELECT asin, min(run_timestamp) AS first_seen, max(run_timestamp) AS last_seen,
       count(DISTINCT run_timestamp) AS runs, count(DISTINCT search_term) AS terms, count(*) AS listings
FROM silver GROUP BY 1"""

USD_CONVERSION_SQL = _S + USD_CTE + """
SELECT asin, search_term, run_timestamp, actual_currency, product_price_usd,
       product_original_price_usd, min_offer_price_usd FROM usd"""


def ad_slot_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day, term and source: share of result slots without a product id."""
    return analytics.ad_slot_share_daily(captures.source_rows(spark, tables_dir))


def price_rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and run day: correlation of dollar price with rank across all pages."""
    return analytics.price_rank_correlation(_converted(spark, tables_dir))


def keyword_rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, product and run day: best rank and its change since the previous day."""
    return analytics.keyword_rank_movers(_silver(spark, tables_dir))


AD_SLOT_SHARE_DAILY_SQL = "WITH " + captures.SOURCE_UNION_CTE + f""",
_s AS (SELECT CAST({captures._sql_run('run')} AS DATE) AS run_date, search_term, source,
              count(*) AS slots, count(*) FILTER (WHERE asin IS NULL) AS ad_slots
       FROM source_union WHERE page_position IS NOT NULL OR asin IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST((20000 * ad_slots + slots) // (2 * slots) AS DOUBLE) / 100 AS pct_ad_slots FROM _s"""

KEYWORD_RANK_MOVERS_SQL = _S + """,
_kr AS (SELECT *, row_number() OVER (PARTITION BY search_term, run_timestamp
          ORDER BY page NULLS FIRST, page_position NULLS FIRST, asin) AS keyword_rank
        FROM listing_deduplication),
_d AS (SELECT search_term, asin, CAST(run_timestamp AS DATE) AS run_date, CAST(min(keyword_rank) AS INTEGER) AS best_rank
       FROM _kr WHERE run_timestamp IS NOT NULL AND search_term IS NOT NULL GROUP BY 1, 2, 3)
SELECT search_term, asin, run_date, best_rank,
       lag(run_date) OVER w AS previous_run_date, lag(best_rank) OVER w AS previous_best_rank,
       lag(best_rank) OVER w - best_rank AS rank_change
FROM _d WINDOW w AS (PARTITION BY search_term, asin ORDER BY run_date)"""

PRICE_RANK_CORRELATION_SQL = _S + USD_CTE + """,
_kr AS (SELECT *, row_number() OVER (PARTITION BY search_term, run_timestamp
          ORDER BY page NULLS FIRST, page_position NULLS FIRST, asin) AS keyword_rank FROM usd)
SELECT search_term, CAST(run_timestamp AS DATE) AS run_date, count(*) AS priced_listings,
       CASE WHEN stddev_pop(product_price_usd) * stddev_pop(keyword_rank) <> 0
            THEN covar_pop(product_price_usd, CAST(keyword_rank AS DOUBLE))
                 / (stddev_pop(product_price_usd) * stddev_pop(keyword_rank)) END AS price_rank_corr
FROM _kr WHERE run_timestamp IS NOT NULL AND product_price_usd IS NOT NULL GROUP BY 1, 2"""

BADGE_RANK_LIFT_SQL = _S + """,
_kr AS (SELECT *, row_number() OVER (PARTITION BY search_term, run_timestamp
          ORDER BY page NULLS FIRST, page_position NULLS FIRST, asin) AS keyword_rank FROM listing_deduplication),
_b AS (SELECT *, 'Best Seller' AS badge, is_best_seller AS badged FROM _kr
       UNION ALL SELECT *, 'Amazon Choice', is_amazon_choice FROM _kr
       UNION ALL SELECT *, 'Prime', is_prime FROM _kr
       UNION ALL SELECT *, 'Climate Pledge', climate_pledge_friendly FROM _kr),
_c AS (SELECT search_term, badge, count(*) FILTER (WHERE badged) AS n, avg(keyword_rank) FILTER (WHERE badged) AS b,
              avg(keyword_rank) FILTER (WHERE NOT badged) AS u
       FROM _b WHERE search_term IS NOT NULL AND run_timestamp IS NOT NULL
       GROUP BY search_term, run_timestamp, badge HAVING b IS NOT NULL AND u IS NOT NULL)
SELECT search_term, badge, count(*) AS captures, CAST(sum(n) AS BIGINT) AS badged_listings, avg(b) AS mean_rank_badged,
       avg(u) AS mean_rank_unbadged, avg(u) - avg(b) AS rank_lift,
       avg(u) - avg(b) - 1.96 * stddev_samp(u - b) / sqrt(count(*)) AS ci_low,
       avg(u) - avg(b) + 1.96 * stddev_samp(u - b) / sqrt(count(*)) AS ci_high
FROM _c GROUP BY 1, 2"""
