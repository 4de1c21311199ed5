"""Visibility analytics over silver listings: ranks, prices, badges, competition.

Per-product sequences (price changes, badge transitions) first reduce the
listings to one row per (asin, run) with a partial aggregation, so a window
over a product holds at most one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import settings
from shelfscope.functions import measures, parsing
from shelfscope.operators import listings as listing_ops
from shelfscope.operators.facts import FLAGS_IN_LISTINGS

def run_date() -> "F.Column":
    return F.to_date("run_timestamp").alias("run_date")


def with_run(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("run_timestamp").isNotNull())


def product_rank_history(silver: DataFrame) -> DataFrame:
    """Per (asin, term, run day): runs shown, best, worst and mean rank, best page.

    Silver holds one row per (asin, term, run), so the row count of a group
    is its number of distinct runs.
    """
    return (with_run(silver).groupBy("asin", "search_term", run_date()).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("rank_by_keyword").alias("best_rank"),
        F.max("rank_by_keyword").alias("worst_rank"),
        F.avg("rank_by_keyword").alias("mean_rank"),
        F.min("page").alias("best_page")))


def price_change_events(silver: DataFrame) -> DataFrame:
    """Runs at which a product's (least) price or its currency changed from the previous priced run."""
    priced = with_run(silver).where(F.col("product_price").isNotNull())
    per_run = (priced.groupBy("asin", "run_timestamp")
               .agg(F.min(F.struct("product_price", "actual_currency")).alias("_p"))
               .select("asin", "run_timestamp", F.col("_p.product_price").alias("price"),
                       F.col("_p.actual_currency").alias("currency")))
    w = Window.partitionBy("asin").orderBy("run_timestamp")
    seq = per_run.select("*", F.lag("price").over(w).alias("previous_price"),
                         F.lag("currency").over(w).alias("previous_currency"),
                         F.lag("run_timestamp").over(w).alias("_prev_run"))
    changed = F.col("_prev_run").isNotNull() & ~(
        F.col("price").eqNullSafe(F.col("previous_price"))
        & F.col("currency").eqNullSafe(F.col("previous_currency")))
    return seq.where(changed).select("asin", "run_timestamp", "previous_price", "price",
                                     "previous_currency", "currency")


def badge_transitions(silver: DataFrame) -> DataFrame:
    """Runs at which a product's badge combination differs from its previous run."""
    flags = ["is_best_seller", "is_amazon_choice", "is_prime", "climate_pledge_friendly"]
    per_run = (with_run(silver).groupBy("asin", "run_timestamp")
               .agg(*[F.bool_or(f).alias(f) for f in flags])
               .select("asin", "run_timestamp", measures.badge_label(flags).alias("combination")))
    w = Window.partitionBy("asin").orderBy("run_timestamp")
    seq = per_run.withColumn("previous_combination", F.lag("combination").over(w))
    return (seq.where(F.col("previous_combination").isNotNull()
                      & (F.col("previous_combination") != F.col("combination")))
            .select("asin", "run_timestamp", "previous_combination", "combination"))


def first_appearance(silver: DataFrame) -> DataFrame:
    """Per (term, asin): first run seen, with its rank and page."""
    rows = with_run(silver).where(F.col("search_term").isNotNull())
    first = F.min(F.struct("run_timestamp", "rank_by_keyword", "page")).alias("_f")
    return (rows.groupBy("search_term", "asin").agg(first)
            .select("search_term", "asin", F.col("_f.run_timestamp").alias("first_seen"),
                    F.col("_f.rank_by_keyword").alias("first_rank"),
                    F.col("_f.page").alias("first_page")))


def keyword_competition(silver: DataFrame) -> DataFrame:
    """Per (term, run day): listings, distinct products and distinct runs."""
    return (with_run(silver).groupBy("search_term", run_date()).agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("asin").alias("distinct_products"),
        F.countDistinct("run_timestamp").alias("runs")))


def approx_distinct_products(silver: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per (term, run day): HyperLogLog estimate of distinct products, and exact listings."""
    return (with_run(silver).groupBy("search_term", run_date()).agg(
        F.approx_count_distinct("asin", relative_sd).cast("double").alias("estimated_products"),
        F.count(F.lit(1)).alias("listings")))


def approx_price_quantiles(converted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (term, run day): count, and approximate median and 90th percentile dollar price."""
    rows = with_run(converted).where(F.col("product_price_usd").isNotNull())
    q = F.percentile_approx("product_price_usd", [0.5, 0.9], accuracy)
    return (rows.groupBy("search_term", run_date())
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("search_term", "run_date", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def top_products_per_keyword(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per term, the k products with the highest mean reciprocal rank over all runs."""
    rows = silver.where(F.col("search_term").isNotNull() & F.col("rank_by_keyword").isNotNull())
    scores = rows.groupBy("search_term", "asin").agg(
        F.avg(F.lit(1.0) / F.col("rank_by_keyword")).alias("visibility_score"),
        F.count(F.lit(1)).alias("listings"))
    # Scores equal as fractions may differ in the last bit depending on the
    # order of summation, so ties are judged on the score rounded to 12 places.
    w = Window.partitionBy("search_term").orderBy(
        F.round("visibility_score", 12).desc(), F.col("listings").desc(), F.col("asin").asc())
    return (scores.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("search_term", "position", "asin", "visibility_score", "listings"))


def rank_volatility(silver: DataFrame) -> DataFrame:
    """Per (term, asin) seen in two runs or more: spread of its rank across all pages."""
    ranked = listing_ops.keyword_rank(silver)
    rows = with_run(ranked).where(F.col("search_term").isNotNull())
    stats = rows.groupBy("search_term", "asin").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("keyword_rank").alias("mean_rank"),
        F.stddev_samp("keyword_rank").alias("stddev_rank"),
        F.min("keyword_rank").alias("best_rank"),
        F.max("keyword_rank").alias("worst_rank"))
    return stats.where(F.col("runs") >= 2)


def currency_mix_daily(converted: DataFrame) -> DataFrame:
    """Per (run day, currency code): listings, priced listings and convertible listings."""
    return converted.groupBy(run_date(), "actual_currency").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("product_price").alias("priced"),
        F.count("product_price_usd").alias("converted"))


def product_catalog(silver: DataFrame) -> DataFrame:
    """Every distinct product with first and last run seen, runs, terms and listings."""
    return silver.groupBy("asin").agg(
        F.min("run_timestamp").alias("first_seen"),
        F.max("run_timestamp").alias("last_seen"),
        F.countDistinct("run_timestamp").alias("runs"),
        F.countDistinct("search_term").alias("terms"),
        F.count(F.lit(1)).alias("listings"))


def ad_slot_share_daily(rows: DataFrame) -> DataFrame:
    """Per (run day, term, source): result slots, slots without a product id (ads), their share.

    Slots come from conformed raw captures; a page without any result
    contributes no slot.
    """
    slots = rows.where(F.col("page_position").isNotNull() | F.col("asin").isNotNull())
    day = F.to_date(parsing.parse_run_timestamp("run")).alias("run_date")
    agg = slots.groupBy(day, "search_term", "source").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count(F.when(F.col("asin").isNull(), 1)).alias("ad_slots"))
    return agg.withColumn("pct_ad_slots", measures.percent_of("ad_slots", "slots"))


def price_rank_correlation(converted: DataFrame) -> DataFrame:
    """Per (term, run day): Pearson correlation of dollar price with rank across all pages.

    Positive values mean cheaper listings rank higher (lower rank numbers).
    NULL when a day has one listing or all prices or ranks are equal (the
    built-in ``corr`` would divide by zero there).
    """
    ranked = listing_ops.keyword_rank(converted)
    rows = with_run(ranked).where(F.col("product_price_usd").isNotNull())
    price, rank = F.col("product_price_usd"), F.col("keyword_rank").cast("double")
    return rows.groupBy("search_term", run_date()).agg(
        F.count(F.lit(1)).alias("priced_listings"),
        F.try_divide(F.covar_pop(price, rank),
                     F.stddev_pop(price) * F.stddev_pop(rank)).alias("price_rank_corr"))


def badge_rank_lift(silver: DataFrame) -> DataFrame:
    """Per (term, badge): how much better badged listings rank than unbadged ones beside them.

    Ranks are compared within each capture, and only in captures that hold
    both kinds, so that terms with long result lists don't distort the mean.
    The interval covers the mean lift with 95 % confidence; it is NULL for a
    single capture.
    """
    badges = F.array(*[F.struct(F.lit(label).alias("badge"), F.coalesce(F.col(flag), F.lit(False)).alias("badged"))
                       for flag, (_, label) in zip(FLAGS_IN_LISTINGS, settings.BADGE_LABELS)])
    rows = with_run(listing_ops.keyword_rank(silver)).where(F.col("search_term").isNotNull())
    captures = (rows.select("search_term", "run_timestamp", "keyword_rank", F.inline(badges))
                .groupBy("search_term", "run_timestamp", "badge").agg(
                    F.count_if("badged").alias("badged_listings"),
                    F.avg(F.when(F.col("badged"), F.col("keyword_rank"))).alias("badged_rank"),
                    F.avg(F.when(~F.col("badged"), F.col("keyword_rank"))).alias("unbadged_rank"))
                .where("badged_rank is not null and unbadged_rank is not null"))
    lifts = captures.groupBy("search_term", "badge").agg(
        F.count(F.lit(1)).alias("captures"), F.sum("badged_listings").alias("badged_listings"),
        F.avg("badged_rank").alias("mean_rank_badged"), F.avg("unbadged_rank").alias("mean_rank_unbadged"),
        F.stddev_samp(F.col("unbadged_rank") - F.col("badged_rank")).alias("spread"))
    lift = F.col("mean_rank_unbadged") - F.col("mean_rank_badged")
    margin = 1.96 * F.col("spread") / F.sqrt("captures")
    return lifts.select("search_term", "badge", "captures", "badged_listings", "mean_rank_badged",
                        "mean_rank_unbadged", lift.alias("rank_lift"), (lift - margin).alias("ci_low"),
                        (lift + margin).alias("ci_high"))


def keyword_rank_movers(silver: DataFrame) -> DataFrame:
    """Per (term, asin, run day): best rank across all pages that day and its change since
    the product's previous day under the term (positive = moved up)."""
    ranked = listing_ops.keyword_rank(silver)
    daily = (with_run(ranked).where(F.col("search_term").isNotNull())
             .groupBy("search_term", "asin", run_date())
             .agg(F.min("keyword_rank").alias("best_rank")))
    w = Window.partitionBy("search_term", "asin").orderBy("run_date")
    prev = F.lag("best_rank").over(w)
    return daily.select("search_term", "asin", "run_date", "best_rank",
                        F.lag("run_date").over(w).alias("previous_run_date"),
                        prev.alias("previous_best_rank"),
                        (prev - F.col("best_rank")).alias("rank_change"))
