"""Jobs on shelf share, streaks of visibility, discounts and what moves ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import schemas
from shelfscope.jobs import captures, common
from shelfscope.operators import dimensions, facts, shelf


def share_of_shelf_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and run day, the share of the first page held by each brand and each seller."""
    register = common.read(spark, tables_dir, "product_register", schemas.PRODUCT_REGISTER)
    return shelf.share_of_shelf_daily(captures.silver_rows(spark, tables_dir), register)


def product_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that each product most often meets on first result pages, and who stands ahead."""
    return shelf.product_rivals(captures.silver_rows(spark, tables_dir))


def visibility_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product entered a term's results, how long it stayed, and whether it dropped out."""
    return shelf.visibility_streaks(captures.silver_rows(spark, tables_dir))


def advertised_discount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each advertised discount beside the one against the lowest price of the 30 days before."""
    return shelf.advertised_discounts(captures.silver_rows(spark, tables_dir))


def rank_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How badges, price, rating and number of ratings go with a product's place in its capture."""
    rates = common.read(spark, tables_dir, "currency_rates", schemas.CURRENCY_RATES)
    return shelf.rank_drivers(facts.usd_amounts(captures.silver_rows(spark, tables_dir),
                                                dimensions.currency_dimension(rates)))


# DuckDB SQL stating what the jobs above return.
_S = "WITH " + captures.SILVER_CTE

SHARE_OF_SHELF_DAILY_SQL = _S + """,
_p AS (SELECT s.search_term, CAST(s.run_timestamp AS DATE) AS run_date, r.brand, r.seller
       FROM silver s LEFT JOIN product_register r ON r.asin = s.asin
       WHERE s.page = 1 AND s.run_timestamp IS NOT NULL),
_h AS (SELECT search_term, run_date, 'brand' AS holder_type, brand AS holder FROM _p
       UNION ALL SELECT search_term, run_date, 'seller', seller FROM _p),
_t AS (SELECT search_term, run_date, count(*) AS page_listings FROM _p GROUP BY 1, 2)
SELECT h.search_term, h.run_date, h.holder_type, h.holder, count(*) AS listings, any_value(t.page_listings) AS page_listings,
       count(*) / any_value(t.page_listings) AS share
FROM _h h JOIN _t t ON t.search_term IS NOT DISTINCT FROM h.search_term AND t.run_date = h.run_date
GROUP BY 1, 2, 3, 4"""

PRODUCT_RIVALS_SQL = _S + """,
_p AS (SELECT * FROM silver WHERE page = 1 AND search_term IS NOT NULL AND run_timestamp IS NOT NULL),
_m AS (SELECT a.asin, b.asin AS rival_asin, count(*) AS meetings,
              count(*) FILTER (WHERE a.rank_by_keyword < b.rank_by_keyword) AS ahead
       FROM _p a JOIN _p b ON a.search_term = b.search_term AND a.run_timestamp = b.run_timestamp AND a.asin <> b.asin
       GROUP BY 1, 2),
_r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY meetings DESC, rival_asin) AS position FROM _m)
SELECT asin, CAST(position AS INTEGER) AS position, rival_asin, meetings, ahead FROM _r WHERE position <= 10"""

VISIBILITY_STREAKS_SQL = _S + """,
_k AS (SELECT search_term, asin, run_timestamp, row_number() OVER (PARTITION BY search_term, run_timestamp
          ORDER BY page NULLS FIRST, page_position NULLS FIRST, asin) AS keyword_rank,
          dense_rank() OVER (PARTITION BY search_term ORDER BY run_timestamp) AS run_no
       FROM silver WHERE search_term IS NOT NULL AND run_timestamp IS NOT NULL),
_b AS (SELECT *, lag(run_no) OVER (PARTITION BY search_term, asin ORDER BY run_no) IS DISTINCT FROM run_no - 1 AS starts
       FROM _k),
_n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY search_term, asin ORDER BY run_no) AS streak,
              max(run_timestamp) OVER (PARTITION BY search_term) AS latest FROM _b)
SELECT search_term, asin, min(run_timestamp) AS streak_start, max(run_timestamp) AS streak_end, count(*) AS runs,
       CAST(min(keyword_rank) AS INTEGER) AS best_rank, max(run_timestamp) < any_value(latest) AS dropped_out
FROM _n GROUP BY search_term, asin, streak"""

ADVERTISED_DISCOUNT_CHECK_SQL = _S + """,
_i AS (SELECT * FROM silver WHERE run_timestamp IS NOT NULL AND product_price IS NOT NULL),
_low AS (SELECT a.asin, a.search_term, a.run_timestamp, min(b.product_price) AS prior_low
         FROM _i a JOIN _i b ON b.asin = a.asin AND b.actual_currency IS NOT DISTINCT FROM a.actual_currency
          AND b.run_timestamp < a.run_timestamp AND b.run_timestamp >= a.run_timestamp - INTERVAL 30 DAY
         GROUP BY 1, 2, 3)
SELECT i.asin, i.search_term, i.run_timestamp, i.actual_currency, i.product_price, i.product_original_price,
       (i.product_original_price - i.product_price) / i.product_original_price * 100 AS advertised_pct, l.prior_low,
       CASE WHEN l.prior_low <> 0 THEN (l.prior_low - i.product_price) / l.prior_low * 100 END AS real_pct
FROM _i i LEFT JOIN _low l ON l.asin = i.asin AND l.run_timestamp = i.run_timestamp
     AND l.search_term IS NOT DISTINCT FROM i.search_term
WHERE i.product_original_price > i.product_price"""
