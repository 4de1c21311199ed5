"""Shelf share, streaks, discounts and rank drivers on rows written by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.jobs import loads
from shelfscope.jobs import shelf as jobs
from shelfscope.operators import shelf


def run(day, hour=6):
    return dt.datetime(2026, 1, 1, hour) + dt.timedelta(days=day - 1)


def silver(spark, rows):
    """Made-up silver rows from the columns that matter to a test."""
    full = [tuple(row.get(c) for c in schemas.SILVER_COLUMNS) for row in rows]
    return spark.createDataFrame(full, schemas.SILVER)


def test_share_of_shelf(spark):
    rows = [dict(asin=a, search_term="mug", run_timestamp=run(1, h), page=p)
            for a, h, p in [("A", 6, 1), ("A", 7, 1), ("B", 6, 1), ("C", 6, 1), ("A", 8, 2)]]
    register = spark.createDataFrame([("A", "Acme", "S"), ("B", "Bolt", "S")], schemas.PRODUCT_REGISTER)
    got = {(r.holder_type, r.holder): (r.listings, r.page_listings, r.share)
           for r in shelf.share_of_shelf_daily(silver(spark, rows), register).collect()}
    assert got == {("brand", "Acme"): (2, 4, .5), ("brand", "Bolt"): (1, 4, .25), ("brand", None): (1, 4, .25),
                   ("seller", "S"): (3, 4, .75), ("seller", None): (1, 4, .25)}


def test_streaks_break_only_where_the_term_was_captured(spark):
    # The term has runs on days 1, 2, 5 and 6; A misses day 5, B appears last.
    rows = [dict(asin=a, search_term="mug", run_timestamp=run(d), page=1, page_position=p)
            for a, d, p in [("A", 1, 2), ("A", 2, 1), ("A", 6, 3), ("B", 5, 1), ("B", 6, 1), ("Z", 1, 1)]]
    got = {(r.asin, r.streak_start.day, r.streak_end.day, r.runs, r.best_rank, r.dropped_out)
           for r in shelf.visibility_streaks(silver(spark, rows)).collect()}
    assert got == {("A", 1, 2, 2, 1, True), ("A", 6, 6, 1, 2, False), ("B", 5, 6, 2, 1, False),
                   ("Z", 1, 1, 1, 1, True)}


def test_discounts_against_earlier_prices(spark):
    def listed(day, price, original=None, currency="USD", term="mug"):
        return dict(asin="A", search_term=term, run_timestamp=run(day), product_price=price,
                    product_original_price=original, actual_currency=currency)
    rows = [listed(1, 8.0), listed(2, 5.0, currency="EUR"), listed(20, 10.0), listed(20, 9.0, term=None),
            listed(31, 6.0, 12.0), listed(32, 6.0, 12.0, term=None)]
    got = {r.run_timestamp.day: (r.advertised_pct, r.prior_low, r.real_pct)
           for r in shelf.advertised_discounts(silver(spark, rows)).collect()}
    assert got == {31: (50.0, 8.0, 25.0), 1: (50.0, 6.0, 0.0)}


def test_rank_drivers_equal_a_direct_fit(spark, sf001):
    seen = {}

    def keep(converted):
        seen["rows"] = converted
        return original(converted)
    original = shelf.rank_drivers
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shelf, "rank_drivers", keep)
        got = {r.feature: (r.coefficient, r.listings) for r in jobs.rank_drivers(spark, sf001).collect()}
    from shelfscope.operators.listings import keyword_rank
    table = keyword_rank(seen["rows"].where("search_term is not null and run_timestamp is not null")).where(
        "product_price_usd > 0 and product_star_rating > 0 and product_num_ratings >= 0").toPandas()
    flags = ["is_best_seller", "is_amazon_choice", "is_prime", "climate_pledge_friendly"]
    x = table[flags].fillna(False).astype(float)
    x["price"], x["stars"] = np.log(table.product_price_usd), table.product_star_rating
    x["ratings"], x["y"] = np.log1p(table.product_num_ratings), np.log(table.keyword_rank)
    x = x - x.groupby([table.search_term, table.run_timestamp]).transform("mean")
    direct = np.linalg.lstsq(x.drop(columns="y").to_numpy(), x["y"].to_numpy(), rcond=None)[0]
    assert [got[f][0] for f in shelf.DRIVERS] == pytest.approx(list(direct), rel=1e-6, abs=1e-9)
    assert {n for _, n in got.values()} == {len(table)}


def test_coverage_adds_up_to_the_star_join(spark, sf001):
    rows = loads.dimension_coverage_check(spark, sf001)
    totals = rows.where("dimension = 'any'").agg(F.sum(F.col("fact_rows") - F.col("unresolved_rows"))).first()[0]
    assert totals == loads.star_join(spark, sf001).count()
    assert rows.groupBy("snapshot_date").count().where("count <> 6").count() == 0
