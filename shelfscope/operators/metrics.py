"""Daily aggregates over reporting rows: per keyword and per badge combination.

Each is a single grouped aggregation, planned as a map-side partial and a
final hash aggregate, so a dominant keyword is pre-aggregated before the
shuffle.  Shares are exact integer arithmetic, rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.functions.measures import percent_of

KEYWORD_DAILY_COLUMNS = [f.name for f in schemas.KEYWORD_DAILY.fields]

BADGE_DAILY_COLUMNS = [f.name for f in schemas.BADGE_DAILY.fields]


def count_where(cond: Column) -> Column:
    """Rows meeting a condition; NULL counts as false."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def keyword_visibility_daily(reporting: DataFrame) -> DataFrame:
    """Per landing day and term: prices, discount, rating and sales averages and shares."""
    c = F.col
    agg = reporting.groupBy("date", "search_term").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_products"),
        F.avg("product_price_usd").alias("avg_price_usd"),
        F.min("product_price_usd").alias("min_price_usd"),
        F.max("product_price_usd").alias("max_price_usd"),
        F.avg("product_original_price_usd").alias("avg_original_price_usd"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.avg("product_star_rating").alias("avg_rating"),
        F.avg("product_num_ratings").alias("avg_num_ratings"),
        F.avg("sales_volume_numeric").alias("avg_sales_volume"),
        count_where(c("is_best_seller")).alias("best_seller_products"),
        count_where(c("is_amazon_choice")).alias("amazon_choice_products"),
        count_where(c("is_prime")).alias("prime_products"),
        count_where(c("climate_pledge")).alias("climate_pledge_products"),
        count_where(c("page") == 1).alias("page_1_products"),
        count_where(c("rank_by_keyword") <= 10).alias("top_10_products"),
    )
    return agg.withColumns({
        "pct_best_seller": percent_of("best_seller_products", "total_products"),
        "pct_amazon_choice": percent_of("amazon_choice_products", "total_products"),
        "pct_prime": percent_of("prime_products", "total_products"),
        "pct_climate_pledge": percent_of("climate_pledge_products", "total_products"),
        "pct_page_1": percent_of("page_1_products", "total_products"),
        "pct_top_10": percent_of("top_10_products", "total_products"),
    }).select(*KEYWORD_DAILY_COLUMNS)


def badge_performance_daily(reporting: DataFrame) -> DataFrame:
    """Per landing day and badge flags: rank, page, price, rating, sales and visibility."""
    c = F.col
    agg = reporting.groupBy("date", "is_best_seller", "is_amazon_choice", "is_prime",
                            "climate_pledge").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_products"),
        F.avg("rank_by_keyword").alias("avg_rank"),
        F.min("rank_by_keyword").alias("best_rank"),
        F.max("rank_by_keyword").alias("worst_rank"),
        F.avg("page").alias("avg_page"),
        F.avg("page_position").alias("avg_page_position"),
        count_where(c("page") == 1).alias("page_1_products"),
        count_where(c("rank_by_keyword") <= 10).alias("top_10_products"),
        F.avg("product_price_usd").alias("avg_price_usd"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.avg("product_star_rating").alias("avg_rating"),
        F.avg("product_num_ratings").alias("avg_num_ratings"),
        F.avg("sales_volume_numeric").alias("avg_sales_volume"),
        F.avg(F.lit(1.0) / c("rank_by_keyword")).alias("visibility_score"),
    )
    return agg.withColumns({
        "pct_page_1": percent_of("page_1_products", "total_products"),
        "pct_top_10": percent_of("top_10_products", "total_products"),
    }).select(*BADGE_DAILY_COLUMNS)
