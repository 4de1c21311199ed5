"""Who holds the first page, how long products stay visible, what moves ranks, honest discounts."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import settings
from shelfscope.functions import measures
from shelfscope.operators import listings

DAY_SECONDS = 24 * 60 * 60
DRIVERS = ["is_best_seller", "is_amazon_choice", "is_prime", "climate_pledge", "log_price", "star_rating",
           "log_num_ratings"]


def share_of_shelf_daily(silver: DataFrame, register: DataFrame) -> DataFrame:
    """Per term and run day: share of the first page held by each brand and by each seller.

    Listings are counted per product before the register is joined, so a
    product shown in every run of a day takes part in the join once.
    """
    day = ["search_term", "run_date"]
    counted = (silver.where((F.col("page") == 1) & F.col("run_timestamp").isNotNull())
               .groupBy("search_term", F.to_date("run_timestamp").alias("run_date"), "asin")
               .agg(F.count(F.lit(1)).alias("listings")))
    held = counted.join(register.select("asin", "brand", "seller"), "asin", "left")
    holders = held.select(*day, "listings", F.inline(F.array(
        F.struct(F.lit("brand").alias("holder_type"), F.col("brand").alias("holder")),
        F.struct(F.lit("seller").alias("holder_type"), F.col("seller").alias("holder")))))
    total = F.sum("listings").over(Window.partitionBy(*day, "holder_type"))
    return (holders.groupBy(*day, "holder_type", "holder").agg(F.sum("listings").alias("listings"))
            .withColumn("page_listings", total)
            .withColumn("share", F.col("listings") / F.col("page_listings")))


def product_rivals(silver: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` others it most often shares a first result page with.

    Pairs are made within a result page, which has a bounded number of places,
    and each pair once; they are counted before the other direction is added.
    Each task keeps only a product's best rivals before they are brought
    together, so a product that is on every page does not fill one task.
    """
    page = (silver.where((F.col("page") == 1) & F.col("search_term").isNotNull() & F.col("run_timestamp").isNotNull())
            .groupBy("search_term", "run_timestamp")
            .agg(F.sort_array(F.collect_list(F.struct("asin", "rank_by_keyword"))).alias("_shown")))
    met = (page.select("_shown", F.posexplode("_shown").alias("_place", "_one"))
           .select("_one", F.explode(F.expr("slice(_shown, _place + 2, size(_shown))")).alias("_other"))
           .groupBy(F.col("_one.asin").alias("_a"), F.col("_other.asin").alias("_b"))
           .agg(F.count(F.lit(1)).alias("meetings"),
                F.count(F.when(F.col("_one.rank_by_keyword") < F.col("_other.rank_by_keyword"), 1)).alias("_ahead")))
    both = met.select("meetings", F.inline(F.array(
        F.struct(F.col("_a").alias("asin"), F.col("_b").alias("rival_asin"), F.col("_ahead").alias("ahead")),
        F.struct(F.col("_b").alias("asin"), F.col("_a").alias("rival_asin"),
                 (F.col("meetings") - F.col("_ahead")).alias("ahead")))))
    order = Window.partitionBy("asin").orderBy(F.desc("meetings"), "rival_asin")
    return (both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
            .select("asin", "position", "rival_asin", "meetings", "ahead"))


def visibility_streaks(silver: DataFrame) -> DataFrame:
    """Per term and product: each unbroken sequence of the term's runs that show the product.

    Runs are numbered once per term over its distinct runs.  Within a product,
    that number less the product's own count of runs is constant along a streak.
    """
    shown = listings.keyword_rank(silver.where(F.col("search_term").isNotNull() & F.col("run_timestamp").isNotNull()))
    by_term = Window.partitionBy("search_term")
    runs = (shown.select("search_term", "run_timestamp").distinct()
            .withColumn("_run", F.row_number().over(by_term.orderBy("run_timestamp")))
            .withColumn("_last", F.count(F.lit(1)).over(by_term)))
    own = F.row_number().over(Window.partitionBy("search_term", "asin").orderBy("run_timestamp"))
    return (shown.select("search_term", "run_timestamp", "asin", "keyword_rank")
            .join(runs, ["search_term", "run_timestamp"])
            .withColumn("_streak", F.col("_run") - own)
            .groupBy("search_term", "asin", "_streak")
            .agg(F.min("run_timestamp").alias("streak_start"), F.max("run_timestamp").alias("streak_end"),
                 F.count(F.lit(1)).alias("runs"), F.min("keyword_rank").alias("best_rank"),
                 (F.max("_run") < F.max("_last")).alias("dropped_out"))
            .drop("_streak"))


def advertised_discounts(silver: DataFrame, days: int = 30) -> DataFrame:
    """Each advertised discount beside the one against the product's lowest price of the days before.

    Prices are reduced to the least of each product, currency and run before
    they are compared over time.
    """
    priced = silver.where(F.col("run_timestamp").isNotNull() & F.col("product_price").isNotNull())
    key = ["asin", "actual_currency", "run_timestamp"]
    lowest = priced.groupBy(*key).agg(F.min("product_price").alias("_low"))
    before = (Window.partitionBy("asin", "actual_currency")
              .orderBy(F.unix_seconds(F.col("run_timestamp").cast("timestamp")))
              .rangeBetween(-days * DAY_SECONDS, -1))
    prior = lowest.select(*[F.col(c).alias(f"_{c}") for c in key], F.min("_low").over(before).alias("prior_low"))
    discounted = priced.where(F.col("product_original_price") > F.col("product_price"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    low = F.col("prior_low")
    return discounted.join(prior, same, "left").select(
        "asin", "search_term", "run_timestamp", "actual_currency", "product_price", "product_original_price",
        measures.discount_pct("product_price", "product_original_price").alias("advertised_pct"), "prior_low",
        F.when(low != 0, (low - F.col("product_price")) / low * 100).alias("real_pct"))


def rank_drivers(converted: DataFrame) -> DataFrame:
    """Least-squares weights of badges, price and ratings on the logarithm of the rank.

    Every value is taken relative to its mean in the same capture.  Spark sums
    the products of all pairs of columns; what is solved here is a system of
    seven equations, whatever the number of listings.  Without listings, or
    for features that never vary, the least weights that fit are returned.
    """
    ranked = listings.keyword_rank(converted.where(
        F.col("search_term").isNotNull() & F.col("run_timestamp").isNotNull()))
    usable = ranked.where((F.col("product_price_usd") > 0) & (F.col("product_star_rating") > 0)
                          & (F.col("product_num_ratings") >= 0))

    def flag(name: str):
        return F.when(F.col(name), 1.0).otherwise(0.0)
    values = {
        "is_best_seller": flag("is_best_seller"), "is_amazon_choice": flag("is_amazon_choice"),
        "is_prime": flag("is_prime"), "climate_pledge": flag("climate_pledge_friendly"),
        "log_price": F.ln("product_price_usd"), "star_rating": F.col("product_star_rating"),
        "log_num_ratings": F.log1p("product_num_ratings"), "log_rank": F.ln("keyword_rank"),
    }
    capture = Window.partitionBy(*settings.CAPTURE_KEY)
    columns = usable.select(*settings.CAPTURE_KEY, *[v.alias(n) for n, v in values.items()])
    centred = columns.select(*[(F.col(n) - F.avg(n).over(capture)).alias(n) for n in values])
    pairs = list(itertools.combinations_with_replacement(values, 2))
    sums = centred.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a, b in pairs]).first()
    product = {frozenset(pair): total for pair, total in zip(pairs, sums[1:])}
    left = np.array([[product[frozenset((a, b))] for b in DRIVERS] for a in DRIVERS])
    right = np.array([product[frozenset((a, "log_rank"))] for a in DRIVERS])
    weights = np.linalg.lstsq(left, right, rcond=None)[0]
    return converted.sparkSession.createDataFrame(
        [(name, float(weight), sums[0]) for name, weight in zip(DRIVERS, weights)],
        "feature string, coefficient double, listings bigint")
