"""Jobs on price levels, brands' sales, effects of price moves and the words of leading titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import schemas
from shelfscope.jobs import analytics, captures, common
from shelfscope.operators import dimensions, facts, market


def _converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = common.read(spark, tables_dir, "currency_rates", schemas.CURRENCY_RATES)
    return facts.usd_amounts(captures.silver_rows(spark, tables_dir), dimensions.currency_dimension(rates))


def price_index_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's price level from day to day, unmoved by products that come and go."""
    return market.price_index_daily(_converted(spark, tables_dir))


def price_move_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, whether products climb after a price cut or fall after a rise."""
    return market.price_move_effect(captures.silver_rows(spark, tables_dir))


def market_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and month, each brand's estimated sales and share of revenue."""
    register = common.read(spark, tables_dir, "product_register", schemas.PRODUCT_REGISTER)
    return market.market_share_monthly(_converted(spark, tables_dir), register)


def title_word_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, the title words that leading listings use more often than the rest."""
    return market.title_word_lift(captures.silver_rows(spark, tables_dir))


# DuckDB SQL stating what the jobs above return.
_S = "WITH " + captures.SILVER_CTE
_RANKED = """,
_k AS (SELECT *, row_number() OVER (PARTITION BY search_term, run_timestamp
          ORDER BY page NULLS FIRST, page_position NULLS FIRST, asin) AS keyword_rank
       FROM silver WHERE search_term IS NOT NULL AND run_timestamp IS NOT NULL)"""

PRICE_INDEX_DAILY_SQL = _S + analytics.USD_CTE + """,
_p AS (SELECT search_term, CAST(run_timestamp AS DATE) AS run_date, asin, min(product_price_usd) AS price
       FROM usd WHERE search_term IS NOT NULL AND run_timestamp IS NOT NULL AND product_price_usd > 0 GROUP BY 1, 2, 3),
_d AS (SELECT search_term, run_date, count(*) AS products,
              lag(run_date) OVER (PARTITION BY search_term ORDER BY run_date) AS before FROM _p GROUP BY 1, 2),
_m AS (SELECT d.search_term, d.run_date, count(*) AS matched, avg(ln(a.price / b.price)) AS change
       FROM _d d JOIN _p a ON a.search_term = d.search_term AND a.run_date = d.run_date
       JOIN _p b ON b.search_term = d.search_term AND b.run_date = d.before AND b.asin = a.asin GROUP BY 1, 2)
SELECT d.search_term, d.run_date, d.products, coalesce(m.matched, 0) AS matched_products,
       100 * exp(sum(coalesce(m.change, 0)) OVER (PARTITION BY d.search_term ORDER BY d.run_date)) AS price_index
FROM _d d LEFT JOIN _m m ON m.search_term = d.search_term AND m.run_date = d.run_date"""

PRICE_MOVE_EFFECT_SQL = _S + _RANKED + """,
_i AS (SELECT *, dense_rank() OVER (PARTITION BY search_term ORDER BY run_timestamp) AS step FROM _k WHERE product_price > 0),
_c AS (SELECT b.search_term, b.step, a.keyword_rank - b.keyword_rank AS climb,
              (b.product_price - a.product_price) / a.product_price * 100 AS change,
              CASE WHEN b.product_price < a.product_price THEN 'cut' WHEN b.product_price > a.product_price THEN 'rise' END AS move
       FROM _i a JOIN _i b ON a.search_term = b.search_term AND a.asin = b.asin AND b.step = a.step + 1
        AND a.actual_currency IS NOT DISTINCT FROM b.actual_currency),
_s AS (SELECT search_term, step, avg(climb) AS steady FROM _c WHERE move IS NULL GROUP BY 1, 2)
SELECT c.search_term, c.move, count(*) AS moves, avg(c.change) AS mean_price_change_pct, avg(c.climb) AS mean_climb,
       avg(s.steady) AS steady_climb, avg(c.climb) - avg(s.steady) AS effect
FROM _c c JOIN _s s ON s.search_term = c.search_term AND s.step = c.step WHERE c.move IS NOT NULL GROUP BY 1, 2"""

MARKET_SHARE_MONTHLY_SQL = _S + analytics.USD_CTE + """,
_r AS (SELECT *, CAST(date_trunc('month', run_timestamp) AS DATE) AS month,
              row_number() OVER (PARTITION BY search_term, asin, date_trunc('month', run_timestamp)
                                 ORDER BY run_timestamp DESC) AS age
       FROM usd WHERE search_term IS NOT NULL AND run_timestamp IS NOT NULL
         AND sales_volume_numeric IS NOT NULL AND product_price_usd IS NOT NULL),
_b AS (SELECT r.search_term, r.month, lower(trim(p.brand)) AS brand, count(*) AS products,
              CAST(sum(r.sales_volume_numeric) AS BIGINT) AS units,
              sum(r.sales_volume_numeric * r.product_price_usd) AS revenue_usd
       FROM _r r LEFT JOIN product_register p ON p.asin = r.asin WHERE r.age = 1 GROUP BY 1, 2, 3)
SELECT *, revenue_usd / nullif(sum(revenue_usd) OVER (PARTITION BY search_term, month), 0) AS revenue_share FROM _b"""

TITLE_WORD_LIFT_SQL = _S + _RANKED + """,
_w AS (SELECT search_term, keyword_rank <= 10 AS leads,
              unnest(list_distinct(regexp_extract_all(lower(product_title), '[\\p{L}\\p{M}\\p{Nd}]+'))) AS word FROM _k),
_t AS (SELECT search_term, count(*) FILTER (WHERE keyword_rank <= 10) AS front,
              count(*) FILTER (WHERE keyword_rank > 10) AS back FROM _k GROUP BY 1),
_c AS (SELECT search_term, word, count(*) FILTER (WHERE leads) AS leading_with,
              count(*) FILTER (WHERE NOT leads) AS others_with FROM _w GROUP BY 1, 2)
SELECT c.*, leading_with / nullif(front, 0) AS leading_share, others_with / nullif(back, 0) AS other_share,
       (leading_with / nullif(front, 0)) / nullif(others_with / nullif(back, 0), 0) AS lift
FROM _c c JOIN _t t ON t.search_term = c.search_term"""
