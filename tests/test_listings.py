"""Flatten, deduplicate, rank and aggregate on a capture built by hand."""

import datetime as dt

from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.operators import cleaning, listings, metrics, reshape


def page(term, number, run, items, day="2026-01-05"):
    elements = None if items is None else [
        None if a is False else {"asin": a, "product_price": "$1.00", "product_title": f"t{a}"}
        for a in items]
    return (dt.date.fromisoformat(day),
            {"search_term": term, "page_number": number, "ingestion_date": day, "run_timestamp": run},
            {"products": elements})


RUN = "2026-01-05T06-00-00Z"


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_PAGES)


def test_flatten_keeps_empty_pages_and_places(spark):
    rows = [page("t", 1, RUN, ["A", None, "B"]), page("t", 2, RUN, ["A", "C"]), page("t", 3, RUN, []),
            page("t", 4, RUN, None)]
    flat = reshape.flatten_api_pages(pages_df(spark, rows)).collect()
    assert len(flat) == 7
    got = sorted((r.page, r.page_position, r.asin) for r in flat if r.page_position is not None)
    assert got == [(1, 1, "A"), (1, 2, None), (1, 3, "B"), (2, 1, "A"), (2, 2, "C")]
    assert sorted(r.page for r in flat if r.page_position is None) == [3, 4]


def silver_of(spark, pages, csv_rows=None):
    csv = spark.createDataFrame(csv_rows or [], schemas.LISTING_ROWS)
    union = reshape.union_sources(reshape.flatten_api_pages(pages_df(spark, pages)), csv)
    return listings.silver_from_clean(cleaning.listing_defaults(union))


def test_dedup_and_rank_scopes(spark):
    rows = [page("t", 1, RUN, ["A", None, "B"]), page("t", 2, RUN, ["A", "C"]), page("t", 3, RUN, [])]
    silver = silver_of(spark, rows)
    got = sorted((r.asin, r.page, r.page_position, r.rank_by_keyword) for r in silver.collect())
    assert got == [("A", 1, 1, 1), ("B", 1, 3, 2), ("C", 2, 2, 1)]
    kw = sorted((r.asin, r.keyword_rank) for r in listings.keyword_rank(silver).collect())
    assert kw == [("A", 1), ("B", 2), ("C", 3)]


def test_case_space_and_repeats(spark):
    # Made-up captures: a term typed two ways, a padded asin, and a page landed twice.
    rows = [page("Wireless Earbuds", 1, RUN, ["A", "A "]), page("wireless earbuds", 1, RUN, ["A"]),
            page("wireless earbuds", 1, RUN, ["A"], day="2026-01-06")]
    silver = silver_of(spark, rows).collect()
    assert sorted((r.search_term, r.asin) for r in silver) == [
        ("Wireless Earbuds", "A"), ("Wireless Earbuds", "A "), ("wireless earbuds", "A")]
    survivor = [r for r in silver if r.search_term == "wireless earbuds"][0]
    assert survivor.date == dt.date(2026, 1, 5)


def test_csv_and_api_copies_collapse(spark):
    csv_row = {c: None for c in schemas.LISTING_ROWS.fieldNames()}
    csv_row.update(asin="B", page="1", page_position="1", search_term="t", run=RUN, date="2026-01-05",
                   product_price="$1.00", product_title="tB", ingestion_date=dt.date(2026, 1, 7))
    silver = silver_of(spark, [page("t", 1, RUN, ["B"])], [csv_row]).collect()
    assert len(silver) == 1 and silver[0].rank_by_keyword == 1


def test_badge_aggregate_example(spark):
    rows = [page("t", 1, RUN, ["A", None, "B"]), page("t", 2, RUN, ["A", "C"]), page("t", 3, RUN, [])]
    silver = silver_of(spark, rows).select(
        "*", F.col("climate_pledge_friendly").alias("climate_pledge"),
        F.lit(None).cast("double").alias("product_price_usd"),
        F.lit(None).cast("double").alias("discount_pct"))
    report = metrics.badge_performance_daily(silver).collect()
    assert len(report) == 1
    r = report[0]
    assert (r.total_products, r.pct_page_1, r.pct_top_10) == (3, 66.67, 100.0)
    assert abs(r.visibility_score - 2.5 / 3) < 1e-12


def test_listings_without_a_run_rank_as_one_capture(spark):
    """Made-up listings, most of one term and without a run, against the windows over whole pages."""
    n = F.col("id")
    made = spark.range(6000).withColumns({
        "asin": F.concat(F.lit("B0"), F.lpad(F.conv(n * 7919 % 2500, 10, 36), 6, "0")),
        "search_term": F.when(n % 10 > 0, "hot").when(n % 20 > 0, "mug"),
        "run_timestamp": F.when(n % 7 == 0, F.lit(dt.datetime(2026, 1, 5)).cast("timestamp_ntz")),
        "page": F.when(n % 11 > 0, n % 3), "page_position": F.when(n % 13 > 0, n % 40)})
    clean = made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in schemas.SILVER.fields if f.name != "rank_by_keyword"])
    got = listings.silver_with_unknown_runs(clean)
    whole = listings.silver_from_clean(clean)
    assert got.schema == whole.schema
    assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()
    assert got.where("run_timestamp is null").count() > 2000


def test_captures_are_placed_once_by_other_columns(spark):
    clean = spark.createDataFrame([], schemas.CLEAN_LISTINGS).withColumn("part", F.length("search_term"))
    silver = listings.silver_from_clean(clean, by=("part",))
    assert silver._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert silver.columns == [*schemas.SILVER_COLUMNS[:-1], "part", "rank_by_keyword"]


def test_landing_days_are_looked_up_without_moving_listings(spark):
    rows = spark.createDataFrame([], schemas.struct(("ingestion_date", schemas.DATE), ("run_timestamp", schemas.TS)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = listings.landed_late(rows.repartition(2))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
