import datetime as dt

import pytest

from shelfscope.operators import analytics


def test_badge_rank_lift_by_hand(spark):
    """Two captures of one term; the badge is worth 2 places in the first and 1 in the second."""
    one, two = dt.datetime(2026, 1, 1, 6), dt.datetime(2026, 1, 1, 18)
    rows = [("A", one, 1, True), ("B", one, 2, False), ("C", one, 3, False), ("D", one, 4, False),
            ("A", two, 1, True), ("B", two, 2, False), ("E", None, 1, True)]
    silver = spark.createDataFrame(
        [(asin, "tea", run, 1, place, best, False, None, True) for asin, run, place, best in rows],
        "asin string, search_term string, run_timestamp timestamp, page int, page_position int, is_best_seller boolean,"
        " is_amazon_choice boolean, is_prime boolean, climate_pledge_friendly boolean")
    (row,) = analytics.badge_rank_lift(silver).collect()
    assert tuple(row)[:7] == ("tea", "Best Seller", 2, 2, 1.0, 2.5, 1.5)
    margin = 1.96 * 0.5 ** 0.5 / 2 ** 0.5
    assert (row.ci_low, row.ci_high) == pytest.approx((1.5 - margin, 1.5 + margin))
