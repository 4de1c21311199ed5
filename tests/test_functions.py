"""Scalar Column functions on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.functions import calendar, keys, measures, parsing


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def results(df, expr):
    return [r[0] for r in df.select(expr).collect()]


PRICES = [
    ("$1,299.99", "$", "USD", 1299.99),
    ("EUR 10.00", "EUR", "EUR", 10.0),
    ("€10.00", "€", "€", 10.0),
    ("R$ 50.00", "$", "USD", 50.0),
    ("CA$12.99", "$", "USD", 12.99),
    ("1.299,00 €", "€", "€", 1.299),
    ("$10 - $20", "$", "USD", 1020.0),
    ("$10.00 - $18.00", "$", "USD", None),
    ("19.99", "", "", 19.99),
    ("n/a", "", "", None),
    ("Currently unavailable", "", "", None),
    ("JPY 1,980", "JPY", "JPY", 1980.0),
    ("₹1,499.00", "₹", "₹", 1499.0),
    ("usd 5", "", "", 5.0),
    (None, None, "UNKNOWN", None),
]


def test_currency_and_price(spark):
    df = one_column(spark, [p[0] for p in PRICES])
    detected = parsing.detect_currency("v")
    got = df.select(detected, parsing.normalize_currency(detected, "v"), parsing.parse_price("v")).collect()
    assert [tuple(r) for r in got] == [p[1:] for p in PRICES]


def test_sales_volume(spark):
    cases = {"2K+ bought in past month": 2000, "1.5K+ bought": 1500, "500+ bought": 500,
             "3k+ bought": 3, "1M+ bought": 1, "1,000+ bought": 1, "List: $19.99": 19,
             "approx. 2K sold": None, "New": None, None: None, "2.01K": 2010,
             "99999999999K": None}
    df = one_column(spark, list(cases))
    assert results(df, parsing.parse_sales_volume("v")) == list(cases.values())


def test_run_stamps_do_not_depend_on_zone(spark):
    cases = {"2026-01-05T06-07-00Z": dt.datetime(2026, 1, 5, 6, 7),
             "2026-01-05 06:07:00Z": None, "2026-01-05 06-07-00Z": None,
             "2026-02-30T06-00-00Z": None, "2026-01-05T06-07-00": None, None: None}
    df = one_column(spark, list(cases))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert results(df, parsing.parse_run_timestamp("v")) == list(cases.values())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_flags_numbers_and_days(spark):
    flags = {"true": True, " TRUE ": True, "t": True, "Yes": True, "y": True, "1": True,
             "false": False, "no": False, "": False, None: False, "2": False}
    df = one_column(spark, list(flags))
    assert results(df, parsing.parse_flag("v")) == list(flags.values())
    nums = {"4.3": 4.3, "4.3 out of 5 stars": None, "1,234": None, " 7 ": 7.0, ".5": 0.5, "": None}
    df = one_column(spark, list(nums))
    assert results(df, parsing.parse_decimal("v")) == list(nums.values())
    whole = {"12": 12, "1.0": None, "": None, "99999999999": None, " 3": 3}
    df = one_column(spark, list(whole))
    assert results(df, parsing.parse_whole("v")) == list(whole.values())
    days = {"2026-01-05": dt.date(2026, 1, 5), "2026-02-30": None, "2026-1-5": None}
    df = one_column(spark, list(days))
    assert results(df, parsing.parse_day("v")) == list(days.values())


def test_keyword_count(spark):
    cases = {"laptop": 1, "usb c cable": 3, "": 1, "   ": 1, " wireless  earbuds ": 2, None: None}
    df = one_column(spark, list(cases))
    assert results(df, measures.keyword_count("v")) == list(cases.values())


def test_discount_and_dollars(spark):
    df = spark.createDataFrame([(75.0, 100.0), (125.0, 100.0), (5.0, 0.0), (5.0, None), (None, 100.0)],
                               "p double, o double")
    assert results(df, measures.discount_pct("p", "o")) == [25.0, -25.0, None, None, None]
    money = spark.createDataFrame([(10.0, 1.13), (0.5, 1.13), (1299.99, 1.0), (None, 1.0), (3.0, None),
                                   (1.005, 1.0)], "a double, r double")
    assert results(money, measures.to_usd("a", "r")) == [11.3, 0.57, 1299.99, None, None, 1.01]


def test_dollars_of_large_amounts_and_rates(spark):
    money = spark.createDataFrame([(2.5, 12000.0), (9.99, 12345.678), (1e17, 2.0), (1e25, 1e12), (1000.0, 1.5e-9)],
                                  "a double, r double")
    assert results(money, measures.to_usd("a", "r")) == [30000.0, 123333.32, 2e17, 1e25 * 1e12, 0.0]


def test_sales_fractions_are_dropped(spark):
    texts = spark.createDataFrame([("1.9999999K+ bought",), ("1.5K+",), (".25K",), ("2.K",), ("7K",), ("1.2.3K",)], "t string")
    assert results(texts, parsing.parse_sales_volume("t")) == [1999, 1500, 250, 2000, 7000, None]


def test_percent_is_exact_half_up(spark):
    df = spark.createDataFrame([(2, 3), (1, 3), (1, 8), (0, 5), (7, 7), (1, 0)], "n long, t long")
    assert results(df, measures.percent_of("n", "t")) == [66.67, 33.33, 12.5, 0.0, 100.0, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2026, 9, 6),), (dt.date(2026, 3, 31),), (dt.date(2027, 1, 1),)],
                               "d date")
    rows = df.select(*calendar.calendar_columns(F.col("d"))).collect()
    sep, mar, jan = rows
    assert (sep.date_key, sep.month_name, sep.day_of_week, sep.day_of_week_num, sep.is_weekend) == \
        (20260906, "Sep", "Sun", 1, True)
    assert mar.is_month_end and mar.is_quarter_end and not mar.is_quarter_start
    assert (jan.year, jan.week, jan.week_of_year, jan.is_quarter_start) == (2027, 53, 53, True)


def test_badge_label_and_hash(spark):
    df = spark.createDataFrame([(False, False, False, False), (True, False, True, False),
                                (True, True, True, True)], "a boolean, b boolean, c boolean, d boolean")
    assert results(df, measures.badge_label(["a", "b", "c", "d"])) == [
        "None", "Best Seller + Prime", "Best Seller + Amazon Choice + Prime + Climate Pledge"]
    titles = spark.createDataFrame([(None, "u", "p", True), ("", "u", "p", True), ("A", "u", "p", True)],
                                   "t string, u string, p string, h boolean")
    hashes = results(titles, keys.change_hash("t", "u", "p", "h"))
    assert hashes[0] == hashes[1] != hashes[2]
    import hashlib
    assert hashes[2] == hashlib.md5("A||u||p||true".encode()).hexdigest()


@pytest.mark.parametrize("values", [["a", "A", " a", "a ", None, ""]])
def test_hash_keys_tell_values_apart(spark, values):
    df = one_column(spark, values)
    got = results(df, keys.hash_key("v"))
    assert len(set(got)) == len(values) and all(k >= 0 for k in got)
