"""Repairs of stored tables, and tables read by name, on a small deployment."""

from collections import Counter
from dataclasses import replace

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas, session
from shelfscope.jobs import  loads
from shelfscope.operators import listings
from shelfscope.plans import repairs
from shelfscope.plans.loads import Deployment
from shelfscope.sources import catalog, tables
from tests.compare import rows_of_spark

RUN = "2026-01-{:02d}T06-00-00Z"


def landed(spark, *rows):
    """Made-up listings as (landing day, run day, term, asin, place), all on the first page."""
    columns = schemas.LISTING_ROWS.fieldNames()
    return spark.createDataFrame([tuple({
        "asin": asin, "page": "1", "page_position": str(place), "search_term": term, "run": RUN.format(run),
        "date": f"2026-01-{day:02d}", "ingestion_date": dt.date(2026, 1, day), "product_price": "EUR 10.00",
        "product_title": f"title {asin}"}.get(c) for c in columns) for day, run, term, asin, place in rows],
        schemas.LISTING_ROWS)


def deployment(spark, rows, **more):
    def nothing(schema):
        return spark.createDataFrame([], schema)
    from shelfscope.plans.loads import Sources
    rates = spark.createDataFrame([("EUR", "Euro", 1.1), ("USD", "Dollar", 1.0)], schemas.CURRENCY_RATES)
    return Deployment(spark, session.new_store(spark, "repairs"), Sources(
        nothing(schemas.SEARCH_PAGES), rows, nothing(schemas.PRODUCT_VERSIONS), nothing(schemas.KNOWN_TERMS), rates), **more)


def silver(spark, dep):
    return Counter(rows_of_spark(dep.silver().select("asin", "search_term", "run_timestamp", "date", "rank_by_keyword")))


FIRST = [(1, 1, "mug", "A", 2), (1, 1, "cup", "A", 1), (3, 3, "mug", "B", 1)]
#: A place ahead of A's in a capture stored before, the only row of a stored capture on an earlier day, a new capture.
LATE = [(4, 1, "mug", "B", 1), (4, 1, "cup", "A", 0), (5, 2, None, "C", 1)]
AFTER = [(4, 4, "mug", "B", 1), (5, 5, "mug", "B", 1)]


def test_late_captures_are_folded_in(spark):
    dep = deployment(spark, landed(spark, *FIRST[:2]))
    for rows in (FIRST[:2], FIRST, FIRST + LATE[:2] + AFTER[:1], FIRST + LATE + AFTER):
        dep.sources = replace(dep.sources, csv_rows=landed(spark, *rows))
        dep.load_silver()
    clean = deployment(spark, dep.sources.csv_rows)
    clean.load_silver()
    assert silver(spark, dep) != silver(spark, clean)
    ledger = dep.ledger.appended().count()
    repaired = repairs.backfill_late_captures(dep)
    assert {(r.search_term, r.run_timestamp.day) for r in repaired.collect()} == {("mug", 1), ("cup", 1), (None, 2)}
    assert silver(spark, dep) == silver(spark, clean) and dep.ledger.appended().count() == ledger
    files = set(dep.logged_batches("silver_products").inputFiles())
    repairs.backfill_late_captures(dep)
    assert set(dep.logged_batches("silver_products").inputFiles()) == files


def test_nothing_is_late_in_order(spark):
    rows = landed(spark, *FIRST, *AFTER).withColumn("run_timestamp", F.col("ingestion_date").cast("timestamp_ntz"))
    assert listings.landed_late(rows).where("late").count() == 0


def test_corrected_rate_restates_only_its_currency(spark):
    dep = deployment(spark, landed(spark, *FIRST).unionByName(
        landed(spark, (3, 3, "pan", "D", 1)).withColumn("product_price", F.lit("$10.00"))))
    loads.run_chain(dep)
    before = dep.reporting().count()
    files = set(dep.logged_batches("fact_product_snapshot").inputFiles())
    repairs.correct_rates(dep, {"EUR": 1.255})
    for rows in (dep.fact(), dep.reporting()):
        assert {(r.actual_currency, r.product_price_usd) for r in rows.collect()} == {("EUR", 12.55), ("USD", 10.0)}
    assert dep.reporting().count() == before
    assert {r.search_term: r.avg_price_usd for r in dep.report("agg_keyword_visibility_daily").collect()} == {
        "mug": 12.55, "cup": 12.55, "pan": 10.0}
    assert {r.usd_conversion_rate for r in dep.currencies().collect()} == {1.255, 1.0}
    restated = set(dep.logged_batches("fact_product_snapshot").inputFiles())
    assert restated.isdisjoint(files)
    repairs.correct_rates(dep, {"EUR": 1.255})
    assert set(dep.logged_batches("fact_product_snapshot").inputFiles()) == restated


def test_tables_by_name_show_logged_loads_only(spark, monkeypatch):
    names = catalog.Namespaces.unique(session.new_store(spark, "named-test"))
    dep = replace(deployment(spark, landed(spark, *FIRST)), root=names.root, names=names)
    loads.run_chain(dep)

    def counts():
        return {r.table_name: r.row_count for r in catalog.row_counts(spark, names).collect()}
    first = counts()
    assert first["silver_products"] == first["fact_product_snapshot"] == first["product_visibility_daily"] == 3
    assert (first["dim_product"], first["dim_search_term"], first["silver_ledger"], first["gold_ledger"]) == (2, 2, 1, 4)
    assert first["dim_badge_flags"] == 16 and first["dim_currency_rate"] == 2 and first["dim_date"] == 365
    loads.run_chain(dep)
    assert counts() == first | {"silver_ledger": 2, "gold_ledger": 8}

    # A changed title opens a version; the load stops before it is logged, and a later run finishes it.
    newer = landed(spark, *FIRST, *AFTER).withColumn(
        "product_title", F.when(F.col("run") == RUN.format(5), "new").otherwise(F.col("product_title")))
    dep.sources = replace(dep.sources, csv_rows=newer)
    dep.load_silver()
    with monkeypatch.context() as patch:
        patch.setattr(dep.ledger, "append", lambda entry: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            dep.load_products()
    assert counts()["silver_products"] == 5 and counts()["dim_product"] == 2
    again = Deployment(spark, names.root, dep.sources, names=names)
    loads.run_chain(again)
    assert counts()["dim_product"] == 3 and counts()["fact_product_snapshot"] == 5
    table = spark.table(names.name("dim_product"))
    assert Counter(rows_of_spark(table.select(*schemas.PRODUCT_COLUMNS))) == Counter(rows_of_spark(again.products()))
    assert table.where("is_current").count() == 2


def test_reports_of_an_interrupted_run_are_caught_up(spark):
    dep = deployment(spark, landed(spark, *FIRST))
    loads.run_chain(dep)
    dep.sources = replace(dep.sources, csv_rows=landed(spark, *FIRST, *AFTER))
    for load in (dep.load_silver, dep.load_terms, dep.load_products, dep.load_fact, dep.load_reporting):
        load()
    assert sorted(dep.stale_days("agg_badge_performance_daily")) == [dt.date(2026, 1, 4), dt.date(2026, 1, 5)]
    loads.run_chain(dep)
    for name, rebuilt in (("agg_keyword_visibility_daily", dep.rebuild_keyword_report),
                          ("agg_badge_performance_daily", dep.rebuild_badge_report)):
        stored = Counter(rows_of_spark(dep.report(name)))
        assert stored == Counter(rows_of_spark(rebuilt())) and not dep.stale_days(name)


def test_restated_rows_stay_where_their_files_held_them(spark, monkeypatch):
    dep = deployment(spark, landed(spark, *FIRST))
    loads.run_chain(dep)
    shuffled, balanced = [], tables.balanced
    monkeypatch.setattr(tables, "balanced", lambda df, by: shuffled.append(list(by)) or balanced(df, by))
    repairs.correct_rates(dep, {"EUR": 1.255})
    assert {r.product_price_usd for r in dep.fact().collect()} == {12.55}
    assert not [by for by in shuffled if tables.BATCH_COLUMN in by]


def test_stored_tables_are_well_compressed(spark):
    dep = deployment(spark, landed(spark, *FIRST))
    loads.run_chain(dep)
    for name in ("silver_products", "dim_product", "fact_product_snapshot", "product_visibility_daily"):
        assert all(f.endswith(".zstd.parquet") for f in dep.logged_batches(name).inputFiles())
