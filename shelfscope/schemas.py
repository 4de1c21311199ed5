"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

from shelfscope import settings

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


API_ELEMENT = struct(
    ("asin", S), ("product_title", S), ("product_price", S), ("product_original_price", S),
    ("currency", S), ("product_star_rating", S), ("product_num_ratings", L),
    ("product_url", S), ("product_photo", S), ("product_num_offers", L),
    ("product_minimum_offer_price", S), ("is_best_seller", B), ("is_amazon_choice", B),
    ("is_prime", B), ("climate_pledge_friendly", B), ("sales_volume", S), ("delivery", S),
    ("has_variations", B),
)

API_METADATA = struct(
    ("search_term", S), ("page_number", L), ("ingestion_date", S), ("run_timestamp", S),
)

# One API result page as landed; ingestion_date is the landing folder's day.
SEARCH_PAGES = struct(
    ("ingestion_date", DATE),
    ("metadata", API_METADATA),
    ("data", struct(("products", T.ArrayType(API_ELEMENT, True)))),
)
# The same page as a JSON line: the landing day comes from the folder name.
SEARCH_PAGE_LINE = struct(
    ("metadata", API_METADATA),
    ("data", struct(("products", T.ArrayType(API_ELEMENT, True)))),
)

# One CSV listing row as landed: all text.
LISTING_TEXT = struct(*[(c, S) for c in settings.LISTING_TEXT_COLUMNS])
LISTING_ROWS = struct(*[(c, S) for c in settings.LISTING_TEXT_COLUMNS], ("ingestion_date", DATE))

# Flattened API page rows, one per listed product.
API_LISTINGS = struct(
    *[(f.name, f.dataType) for f in API_ELEMENT.fields],
    ("page_position", I), ("search_term", S), ("page", L), ("date", S), ("run", S),
    ("ingestion_date", DATE),
)

# Both sources conformed to text, with their origin.
SOURCE_UNION = struct(
    *[(c, S) for c in settings.LISTING_TEXT_COLUMNS], ("ingestion_date", DATE), ("source", S),
)

# Typed and cleaned listings (before deduplication).
CLEAN_LISTINGS = struct(
    ("asin", S), ("product_title", S), ("page_position", I), ("page", I),
    ("product_price", D), ("product_original_price", D), ("currency", S),
    ("product_star_rating", D), ("product_num_ratings", D), ("product_url", S),
    ("product_photo", S), ("product_num_offers", I), ("product_minimum_offer_price", D),
    ("is_best_seller", B), ("is_amazon_choice", B), ("is_prime", B),
    ("climate_pledge_friendly", B), ("sales_volume", S), ("delivery", S),
    ("has_variations", B), ("search_term", S), ("date", DATE), ("detected_currency", S),
    ("actual_currency", S), ("run_timestamp", TS), ("sales_volume_numeric", I),
)
CLEAN_COLUMNS = [f.name for f in CLEAN_LISTINGS.fields]

SILVER = struct(*[(f.name, f.dataType) for f in CLEAN_LISTINGS.fields], ("rank_by_keyword", I))
SILVER_COLUMNS = [f.name for f in SILVER.fields]

PRODUCT_VERSIONS = struct(
    ("product_key", L), ("asin", S), ("product_title", S), ("product_url", S),
    ("product_photo", S), ("has_variations", B), ("valid_from", TS), ("valid_upto", TS),
    ("is_current", B), ("hash_value", S),
)
PRODUCT_COLUMNS = [f.name for f in PRODUCT_VERSIONS.fields]

KNOWN_TERMS = struct(("search_key", L), ("search_term", S))
DIM_SEARCH_TERM = struct(("search_key", L), ("search_term", S), ("keyword_count", I))

CURRENCY_RATES = struct(("currency_code", S), ("currency_name", S), ("usd_rate", D))
DIM_CURRENCY = struct(
    ("currency_key", L), ("currency_code", S), ("currency_name", S),
    ("usd_conversion_rate", D), ("is_active", B),
)

DIM_DATE = struct(
    ("date_key", L), ("date", DATE), ("year", I), ("quarter", I), ("month", I),
    ("month_name", S), ("week", I), ("week_of_year", I), ("day", I), ("day_of_year", I),
    ("day_of_week", S), ("day_of_week_num", I), ("is_weekend", B), ("is_month_start", B),
    ("is_month_end", B), ("is_quarter_start", B), ("is_quarter_end", B),
)

DIM_BADGE = struct(
    ("badge_key", L), ("is_best_seller", B), ("is_amazon_choice", B), ("is_prime", B),
    ("climate_pledge", B), ("badge_combination", S),
)

PRODUCT_REGISTER = struct(("asin", S), ("brand", S), ("seller", S))

LOAD_LEDGER = struct(
    ("stage", S), ("layer", S), ("status", S), ("logged_at", TS), ("mark_date", DATE),
    ("total_records", L),
)

FACT = struct(
    ("snapshot_id", L), ("product_key", L), ("asin", S), ("search_key", L), ("date_key", L),
    ("badge_key", L), ("currency_key", L), ("snapshot_timestamp", TS), ("snapshot_date", DATE),
    ("page", I), ("page_position", I), ("rank_by_keyword", I), ("product_price", D),
    ("product_original_price", D), ("discount_pct", D), ("product_price_usd", D),
    ("product_original_price_usd", D), ("min_offer_price", D), ("min_offer_price_usd", D),
    ("actual_currency", S), ("product_star_rating", D), ("product_num_ratings", D),
    ("product_num_offers", I), ("sales_volume_numeric", I),
)
FACT_COLUMNS = [f.name for f in FACT.fields]

REPORTING = struct(
    ("date_key", L), ("date", DATE), ("search_key", L), ("search_term", S), ("product_key", L),
    ("asin", S), ("product_title", S), ("actual_currency", S), ("page", I),
    ("page_position", I), ("rank_by_keyword", I), ("product_price", D),
    ("product_price_usd", D), ("product_original_price", D),
    ("product_original_price_usd", D), ("discount_pct", D), ("product_star_rating", D),
    ("product_num_ratings", D), ("sales_volume_numeric", I), ("badge_combination", S),
    ("is_best_seller", B), ("is_amazon_choice", B), ("is_prime", B), ("climate_pledge", B),
    ("year", I), ("quarter", I), ("month", I), ("month_name", S), ("week", I),
    ("week_of_year", I), ("day", I), ("day_of_week_num", I), ("is_weekend", B),
    ("is_month_start", B), ("is_month_end", B), ("is_quarter_start", B),
    ("is_quarter_end", B), ("snapshot_timestamp", TS),
)
REPORTING_COLUMNS = [f.name for f in REPORTING.fields]

KEYWORD_DAILY = struct(
    ("date", DATE), ("search_term", S), ("total_products", L), ("avg_price_usd", D),
    ("min_price_usd", D), ("max_price_usd", D), ("avg_original_price_usd", D),
    ("avg_discount_pct", D), ("avg_rating", D), ("avg_num_ratings", D), ("avg_sales_volume", D),
    ("best_seller_products", L), ("amazon_choice_products", L), ("prime_products", L),
    ("climate_pledge_products", L), ("pct_best_seller", D), ("pct_amazon_choice", D),
    ("pct_prime", D), ("pct_climate_pledge", D), ("page_1_products", L), ("pct_page_1", D),
    ("top_10_products", L), ("pct_top_10", D),
)

BADGE_DAILY = struct(
    ("date", DATE), ("is_best_seller", B), ("is_amazon_choice", B), ("is_prime", B), ("climate_pledge", B),
    ("total_products", L), ("avg_rank", D), ("best_rank", I), ("worst_rank", I), ("avg_page", D),
    ("avg_page_position", D), ("page_1_products", L), ("pct_page_1", D), ("top_10_products", L),
    ("pct_top_10", D), ("avg_price_usd", D), ("avg_discount_pct", D), ("avg_rating", D),
    ("avg_num_ratings", D), ("avg_sales_volume", D), ("visibility_score", D),
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
