"""Price levels, price moves, brands' sales and title words on rows written by hand."""

import datetime as dt

import pytest

from shelfscope import schemas
from shelfscope.operators import market
from tests.test_shelf import run, silver


def with_dollars(rows):
    return rows.withColumn("product_price_usd", rows.product_price)


def test_price_index_follows_matched_products_only(spark):
    # A doubles and B stays on day 2; on day 5 only the newcomer C is left; on day 6 C halves.
    prices = [("A", 1, 10.0), ("A", 1, 12.0), ("B", 1, 5.0), ("A", 2, 20.0), ("B", 2, 5.0), ("C", 5, 99.0), ("C", 6, 49.5)]
    rows = [dict(asin=a, search_term="mug", run_timestamp=run(d, 6 + i), product_price=p)
            for i, (a, d, p) in enumerate(prices)] + [dict(asin="A", search_term="mug", product_price=1.0)]
    got = {r.run_date.day: (r.products, r.matched_products, r.price_index)
           for r in market.price_index_daily(with_dollars(silver(spark, rows))).collect()}
    assert {d: g[:2] for d, g in got.items()} == {1: (2, 0), 2: (2, 2), 5: (1, 0), 6: (1, 1)}
    assert [got[d][2] for d in (1, 2, 5, 6)] == pytest.approx([100, 100 * 2 ** .5, 100 * 2 ** .5, 50 * 2 ** .5])


def test_price_moves_beside_steady_products(spark):
    # Day 2: A is cut by half and climbs from 3 to 1; B and C stay and fall by one each; D changes its currency.
    # Day 3: no product keeps its price, so the step is left out.
    shown = {1: [("B", 4.0), ("C", 4.0), ("A", 8.0), ("D", 1.0)], 2: [("A", 4.0), ("B", 4.0), ("C", 4.0), ("D", 9.0)],
             3: [("A", 5.0), ("B", 5.0)]}
    rows = [dict(asin=a, search_term="mug", run_timestamp=run(d), page=1, page_position=i, product_price=p,
                 actual_currency="EUR" if (a, d) == ("D", 2) else "USD")
            for d, items in shown.items() for i, (a, p) in enumerate(items)]
    assert [tuple(r) for r in market.price_move_effect(silver(spark, rows)).collect()] == [
        ("mug", "cut", 1, -50.0, 2.0, -1.0, 3.0)]


def test_market_share_counts_a_product_once_a_month(spark):
    rows = [dict(asin=a, search_term="mug", run_timestamp=run(d), product_price=p, sales_volume_numeric=n)
            for a, d, p, n in [("A", 1, 1.0, 500), ("A", 9, 2.0, 100), ("B", 3, 1.0, 100), ("C", 3, 5.0, 20), ("A", 40, 0.0, 7),
                               ("C", 9, None, 900)]]
    register = spark.createDataFrame([("A", " Acme", "S"), ("B", "ACME ", "S")], schemas.PRODUCT_REGISTER)
    got = {(r.month, r.brand): tuple(r)[3:] for r in market.market_share_monthly(
        with_dollars(silver(spark, rows)), register).collect()}
    assert got == {(dt.date(2026, 1, 1), "acme"): (2, 200, 300.0, .75), (dt.date(2026, 1, 1), None): (1, 20, 100.0, .25),
                   (dt.date(2026, 2, 1), "acme"): (1, 7, 0.0, None)}


def test_title_words_of_leading_listings(spark):
    titles = ["Pro — 2-Year Größe™ pro"] * 2 + [None] * 8 + ["PRO mug", "", "mug", None]
    rows = [dict(asin=f"{i:02}", search_term="mug", run_timestamp=run(1), page=1, page_position=i, product_title=t)
            for i, t in enumerate(titles)]
    got = {r.word: tuple(r)[2:] for r in market.title_word_lift(silver(spark, rows)).collect()}
    assert got == {"pro": (2, 1, .2, .25, .8), "2": (2, 0, .2, 0.0, None), "year": (2, 0, .2, 0.0, None),
                   "größe": (2, 0, .2, 0.0, None), "mug": (0, 2, 0.0, .5, 0.0)}
