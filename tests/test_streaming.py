"""Streaming jobs on made-up landed files arriving in waves, with a restart in between."""

import datetime as dt

from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.operators import cleaning, listings, metrics, reshape
from shelfscope.streaming import captures as capture_stream
from shelfscope.streaming import reports
from tests.compare import rows_of_spark, same_rows

RUN = "2026-01-05T06-00-00Z"


def page(term, number, items, day):
    return (dt.date.fromisoformat(day),
            {"search_term": term, "page_number": number, "ingestion_date": day, "run_timestamp": RUN},
            {"products": [{"asin": a, "product_price": "$2.00", "product_title": t} for a, t in items]})


def land(spark, pages, root):
    df = spark.createDataFrame(pages, schemas.SEARCH_PAGES)
    df.write.mode("append").partitionBy("ingestion_date").json(root)


def batch_silver(spark, pages):
    df = spark.createDataFrame(pages, schemas.SEARCH_PAGES)
    csv = spark.createDataFrame([], schemas.LISTING_ROWS)
    union = reshape.union_sources(reshape.flatten_api_pages(df), csv)
    return listings.silver_from_clean(cleaning.listing_defaults(union))


def test_late_page_updates_survivor_and_ranks_across_restart(spark, tmp_path):
    api, csv = str(tmp_path / "api"), str(tmp_path / "csv")
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "ckpt")
    spark.createDataFrame([], schemas.LISTING_ROWS).write.partitionBy("ingestion_date") \
        .option("header", "true").csv(csv)
    # Made-up captures: page 2 lands first, page 1 lands a day later and holds B earlier.
    first = [page("t", 2, [("B", "b-late"), ("C", "c")], "2026-01-05")]
    second = [page("t", 1, [("A", "a"), ("B", "b-early")], "2026-01-06"),
              page("u", 1, [("A", "a")], "2026-01-06")]
    land(spark, first, api)
    capture_stream.start(spark, api, csv, store, checkpoint, buckets=4).awaitTermination()
    early = {r.asin: (r.page, r.rank_by_keyword) for r in capture_stream.read_silver(spark, store).collect()}
    assert early == {"B": (2, 1), "C": (2, 2)}
    land(spark, second, api)
    capture_stream.start(spark, api, csv, store, checkpoint, buckets=4).awaitTermination()
    got = capture_stream.read_silver(spark, store)
    expected = batch_silver(spark, first + second)
    assert same_rows(rows_of_spark(got), rows_of_spark(expected.select(*schemas.SILVER_COLUMNS))) == ([], [])
    b = got.where((F.col("asin") == "B") & (F.col("search_term") == "t")).first()
    assert (b.page, b.product_title) == (1, "b-early")


def test_keyword_report_stream_counts_each_row_once(spark, tmp_path):
    incoming, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    base = {c: None for c in schemas.REPORTING_COLUMNS}
    # Made-up reporting rows for two days and two terms, arriving in two waves.
    rows = [dict(base, date=dt.date(2026, 1, d), search_term=t, product_price_usd=float(p),
                 is_prime=(p % 2 == 0), page=1, rank_by_keyword=p)
            for d, t, p in [(1, "x", 1), (1, "x", 2), (2, "x", 3), (1, "y", 4), (2, "y", 5), (1, "x", 6)]]
    df = spark.createDataFrame(rows, schemas.REPORTING)
    df.where(F.col("rank_by_keyword") <= 3).coalesce(1).write.mode("append").parquet(incoming)
    reports.start(spark, incoming, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    df.where(F.col("rank_by_keyword") > 3).repartition(2).write.mode("append").parquet(incoming)
    reports.start(spark, incoming, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    reports.start(spark, incoming, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = reports.read_report(spark, out)
    expected = metrics.keyword_visibility_daily(df)
    assert same_rows(rows_of_spark(got), rows_of_spark(expected)) == ([], [])
