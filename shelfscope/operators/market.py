"""What a market does: price levels, brands' sales, effects of price moves, words of leading titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators import listings

#: Letters with their combining marks, and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def in_known_runs(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("search_term").isNotNull() & F.col("run_timestamp").isNotNull())


def _compared_with_the_time_before(compared: DataFrame, time: str, earlier: str, figures: Column) -> DataFrame:
    """One row per term and time: the figures of the products that were also there at the term's time before.

    ``compared`` has a row for each term, time and earlier time at which
    products were last seen.  No product was last seen after the term's time
    before, so only the latest of the earlier times can be that one.
    """
    before = F.lag(time).over(Window.partitionBy("search_term").orderBy(time))
    return (compared.groupBy("search_term", time)
            .agg(F.sum("products").alias("products"), F.max(earlier).alias("_seen"),
                 F.max_by(figures, earlier).alias("_figures"))
            .withColumn("_before", before)
            .withColumn("matched", F.when(F.col("_seen") == F.col("_before"), F.col("_figures")))
            .drop("_seen", "_before", "_figures"))


def price_index_daily(converted: DataFrame) -> DataFrame:
    """Per term and run day a chained price index, in which each product is compared only with itself.

    The index starts at 100 and follows the geometric mean of the price
    changes of products that were also there on the term's run day before.
    """
    prices = (in_known_runs(converted).where(F.col("product_price_usd") > 0)
              .groupBy("search_term", F.to_date("run_timestamp").alias("run_date"), "asin")
              .agg(F.min("product_price_usd").alias("_price")))
    own = Window.partitionBy("search_term", "asin").orderBy("run_date")
    compared = (prices.withColumns({"_earlier": F.lag("run_date").over(own),
                                    "_change": F.ln(F.col("_price") / F.lag("_price").over(own))})
                .groupBy("search_term", "run_date", "_earlier")
                .agg(F.count(F.lit(1)).alias("products"), F.avg("_change").alias("_change")))
    days = _compared_with_the_time_before(compared, "run_date", "_earlier", F.struct("products", "_change"))
    so_far = Window.partitionBy("search_term").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "search_term", "run_date", "products", F.coalesce("matched.products", F.lit(0)).alias("matched_products"),
        (100 * F.exp(F.sum(F.coalesce("matched._change", F.lit(0.0))).over(so_far))).alias("price_index"))


def price_move_effect(silver: DataFrame) -> DataFrame:
    """Per term: how far products climb after a price cut or rise, beside products whose price stayed.

    Prices are compared between successive runs of a term, in the same
    currency.  Runs between which no product kept its price tell nothing.
    """
    priced = in_known_runs(listings.keyword_rank(silver)).where(F.col("product_price") > 0)
    own = Window.partitionBy("search_term", "asin").orderBy("run_timestamp")
    price, rank = F.col("product_price"), F.col("keyword_rank")
    seen = priced.select(
        "search_term", "run_timestamp", F.lag("run_timestamp").over(own).alias("_earlier"),
        F.lag("actual_currency").over(own).eqNullSafe(F.col("actual_currency")).alias("_comparable"),
        (price - F.lag(price).over(own)).alias("_rise"), F.lag(price).over(own).alias("_price"),
        (F.lag(rank).over(own) - rank).alias("_climb"))
    moves = {"cut": F.col("_rise") < 0, "rise": F.col("_rise") > 0, "steady": F.col("_rise") == 0}

    def total(which: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(which & F.col("_comparable"), value)), F.lit(0))
    compared = seen.groupBy("search_term", "run_timestamp", "_earlier").agg(
        F.count(F.lit(1)).alias("products"),
        *[F.struct(total(which, F.lit(1)).alias("moves"), total(which, F.col("_climb")).alias("climb"),
                   total(which, F.col("_rise") / F.col("_price") * 100).alias("change")).alias(name)
          for name, which in moves.items()])
    steps = _compared_with_the_time_before(compared, "run_timestamp", "_earlier", F.struct(*moves)).where(
        F.col("matched.steady.moves") > 0)
    steady = F.col("matched.steady.climb") / F.col("matched.steady.moves")
    moved = steps.select("search_term", steady.alias("_steady"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("move"), F.col(f"matched.{name}.moves").alias("n"),
                 F.col(f"matched.{name}.climb").alias("climb"), F.col(f"matched.{name}.change").alias("change"))
        for name in ("cut", "rise")]))).where("n > 0")
    n = F.sum("n")
    return (moved.groupBy("search_term", "move")
            .agg(n.alias("moves"), (F.sum("change") / n).alias("mean_price_change_pct"),
                 (F.sum("climb") / n).alias("mean_climb"), (F.sum(F.col("_steady") * F.col("n")) / n).alias("steady_climb"))
            .withColumn("effect", F.col("mean_climb") - F.col("steady_climb")))


def market_share_monthly(converted: DataFrame, register: DataFrame) -> DataFrame:
    """Per term and month: each brand's estimated sales and its share of the term's revenue.

    Sales figures cover a whole month, so a product counts once, with its latest
    run.  Brands are compared without case and outer spaces.
    """
    sold = (in_known_runs(converted)
            .where(F.col("sales_volume_numeric").isNotNull() & F.col("product_price_usd").isNotNull())
            .groupBy("search_term", F.to_date(F.date_trunc("month", "run_timestamp")).alias("month"), "asin")
            .agg(F.max_by(F.struct("sales_volume_numeric", "product_price_usd"), "run_timestamp").alias("_sold")))
    brands = register.select("asin", F.lower(F.trim("brand")).alias("brand"))
    units, market = F.col("_sold.sales_volume_numeric"), Window.partitionBy("search_term", "month")
    return (sold.join(brands, "asin", "left").groupBy("search_term", "month", "brand")
            .agg(F.count(F.lit(1)).alias("products"), F.sum(units).alias("units"),
                 F.sum(units * F.col("_sold.product_price_usd")).alias("revenue_usd"))
            .withColumn("revenue_share", F.try_divide("revenue_usd", F.sum("revenue_usd").over(market))))


def title_word_lift(silver: DataFrame, leading: int = 10) -> DataFrame:
    """Per term: how much more often the first ``leading`` listings of a capture have a word in their title.

    A word counts once per listing.  Listings are counted by word before the
    totals of their term are joined.
    """
    ranked = in_known_runs(listings.keyword_rank(silver)).select(
        "search_term", (F.col("keyword_rank") <= leading).alias("_leads"), "product_title")
    counts = [F.count_if("_leads"), F.count_if(~F.col("_leads"))]
    totals = ranked.groupBy("search_term").agg(counts[0].alias("_leading"), counts[1].alias("_others"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("product_title"), F.lit(WORD), F.lit(0)))
    return (ranked.select("search_term", "_leads", F.explode(words).alias("word"))
            .groupBy("search_term", "word").agg(counts[0].alias("leading_with"), counts[1].alias("others_with"))
            .join(totals, "search_term")
            .withColumns({"leading_share": F.try_divide("leading_with", "_leading"),
                          "other_share": F.try_divide("others_with", "_others")})
            .withColumn("lift", F.try_divide("leading_share", "other_share"))
            .drop("_leading", "_others"))
