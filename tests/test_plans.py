"""Physical plans: shuffles, pruning, joins and no Python evaluation."""

import contextlib
import datetime as dt
import io
import os
import re

from pyspark.sql import functions as F

from shelfscope import schemas, session
from shelfscope.jobs import captures, common
from shelfscope.operators import facts, history
from shelfscope.sources import captures as landed
from shelfscope.sources import tables

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas")
NESTED = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_silver_uses_one_shuffle(spark, sf001):
    text = plan(captures.silver_rows(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "WindowGroupLimit" in text
    assert not PYTHON_NODES.search(text)


def test_gold_plans_have_no_pair_joins(spark, sf001):
    dep = common.deployment(spark, sf001, "plan-test")
    silver = captures.silver_rows(spark, sf001)
    fact = facts.snapshot_fact(silver, dep.products(), dep.terms(), dep.currencies())
    folded = history.fold_history(dep.products(), silver)
    report = history.consistency_report(dep.products())
    for df in (fact, folded, report):
        text = plan(df)
        assert not NESTED.search(text), text[:2000]
        assert not PYTHON_NODES.search(text)


def test_day_range_prunes_landing_folders(spark, tmp_path):
    # Made-up landed rows: two CSV listing rows on different landing days.
    row = {c: "x" for c in schemas.LISTING_TEXT.fieldNames()}
    rows = [dict(row, ingestion_date=dt.date(2026, 1, d)) for d in (1, 2)]
    df = spark.createDataFrame(rows, schemas.LISTING_ROWS)
    csv_root, api_root = str(tmp_path / "csv"), str(tmp_path / "api")
    df.write.partitionBy("ingestion_date").option("header", "true").csv(csv_root)
    pages = spark.createDataFrame([], schemas.SEARCH_PAGES)
    pages.write.partitionBy("ingestion_date").json(api_root)
    os.makedirs(os.path.join(api_root, "ingestion_date=2026-01-01"), exist_ok=True)
    scan = landed.read_landed(spark, api_root, csv_root, dt.date(2026, 1, 2), dt.date(2026, 1, 2))
    text = plan(scan)
    assert "PartitionFilters: [isnotnull(ingestion_date" in text
    assert [r.ingestion_date for r in scan.collect()] == [dt.date(2026, 1, 2)]


def test_store_increment_prunes_dates(spark, sf001):
    dep = common.deployment(spark, sf001, "prune-test")
    common.seed_silver(dep, captures.silver_rows(spark, sf001))
    _, inc = dep.increment("fact_product_snapshot")
    text = plan(inc)
    assert re.search(r"PartitionFilters: \[[^\]]*date", text)


def test_report_refresh_reads_only_touched_days(spark, sf001):
    # Made-up reporting rows on three days, of which a batch touches one.
    dep = common.deployment(spark, sf001, "refresh-test")
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    rows = [tuple({"date": d, "search_term": "mug", "page": 1}.get(c) for c in schemas.REPORTING_COLUMNS) for d in days]
    reporting = spark.createDataFrame(rows, schemas.REPORTING)
    tables.replace_batch(reporting, dep.path("product_visibility_daily"), "earlier", partition_by=["date"])
    dep.written.add("product_visibility_daily")
    report = dep.touched_keyword_report(reporting.where(F.col("date") == days[1]), dep.reporting())
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = plan(report)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+ (=|IN) ", text), text
    assert [r.date for r in report.collect()] == [days[1]]


def test_reporting_rows_shuffle_their_measures_once(spark, sf001):
    dep = common.deployment(spark, sf001, "shuffle-test")
    silver, terms = session.stored(captures.silver_rows(spark, sf001), "silver"), dep.unique_terms()
    fact = facts.snapshot_fact(silver, dep.products(), terms, dep.currencies())
    titles = session.stored(facts.unique_titles(dep.products()), "titles")
    rows = facts.reporting_rows(session.stored(fact, "fact"), titles, terms, dep.dates(), dep.badges())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as out:
            rows.explain("formatted")
        # Only fact rows have a place on the page.
        shuffles = re.findall(r"\) Exchange\nInput[^\n]*", out.getvalue())
        assert sum("page_position" in s for s in shuffles) == 1, shuffles
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_unresolved_facts_are_found_without_shuffling_facts(spark):
    """Made-up facts, of which one has all keys and the others lack the row of one, or the key itself."""
    keys = [(1, 1), (2, 1), (1, 2), (None, 1), (1, None)]
    row = {"date_key": 20260105, "badge_key": 5, "currency_key": 6, "snapshot_date": dt.date(2026, 1, 5)}
    fact = session.stored(spark.createDataFrame(
        [tuple({**row, "product_key": p, "search_key": t, "page": 1}.get(c) for c in schemas.FACT_COLUMNS) for p, t in keys],
        schemas.FACT), "fact")
    one = [spark.createDataFrame([(value,)], f"{key} long") for key, value in (
        ("product_key", 1), ("search_key", 1), ("date_key", 20260105), ("badge_key", 5), ("currency_key", 6))]
    star = facts.star_join(fact, *one[:4])
    assert "Exchange hashpartitioning" not in plan(star)
    assert [(r.product_key, r.search_key) for r in star.collect()] == [(1, 1)]
    unresolved = facts.unresolved_keys(fact, *one)
    assert "Exchange hashpartitioning(product_key" not in plan(unresolved)
    counts = {r.dimension: (r.fact_rows, r.unresolved_rows) for r in unresolved.collect()}
    assert counts == {"product": (5, 2), "search_term": (5, 2), "date": (5, 0), "badge": (5, 0), "any": (5, 4), "currency": (5, 0)}


def test_a_product_with_two_versions_in_force_gives_two_facts(spark):
    """Made-up listings: A has two open versions with one key, B a closed one, and C and a row without id have none."""
    day = dt.datetime(2026, 1, 5)
    listed = spark.createDataFrame([("A", "mug", day), ("A", "cup", day), ("B", "mug", day), ("C", "mug", day), (None, "mug", day)],
                                   "asin string, search_term string, run_timestamp timestamp_ntz")
    silver = listed.select(*[(F.col(f.name) if f.name in listed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in schemas.SILVER.fields])
    start = dt.datetime(2026, 1, 1)
    held = spark.createDataFrame([(1, "A", start, None), (1, "A", start, None), (2, "B", start, day), (None, "B", start, None)],
                                 "product_key long, asin string, valid_from timestamp_ntz, valid_upto timestamp_ntz")
    terms = spark.createDataFrame([("mug", 7)], "search_term string, search_key long")
    fact = facts.snapshot_fact(silver, held, terms, spark.createDataFrame([], schemas.DIM_CURRENCY))
    found = sorted((str(r.asin), r.product_key or 0, r.search_key or 0) for r in fact.collect())
    assert found == [("A", 1, 0), ("A", 1, 0), ("A", 1, 7), ("A", 1, 7), ("B", 0, 7), ("C", 0, 7), ("None", 0, 7)]
    assert fact.select("snapshot_id").distinct().count() == 7


def test_a_term_with_most_rows_is_split(spark):
    """Made-up listings of which nine in ten have the same term."""
    term = F.when(F.col("id") % 10 == 0, F.concat(F.lit("term "), F.col("id") % 500)).otherwise("hot")
    row = spark.range(40000).repartition(8).withColumns({
        "search_term": term, "asin": F.col("id").cast("string"), "run_timestamp": F.lit(dt.datetime(2026, 1, 5))})
    silver = row.select(*[(F.col(f.name) if f.name in row.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in schemas.SILVER.fields])
    terms = session.stored(row.select("search_term").distinct().withColumn("search_key", F.xxhash64("search_term")), "terms")
    nothing = [spark.createDataFrame([], s) for s in (schemas.PRODUCT_VERSIONS, schemas.DIM_CURRENCY)]
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        fact = facts.snapshot_fact(silver, nothing[0], terms, nothing[1])
        assert len(fact.where("search_key is not null").collect()) == 40000
        counted = fact.agg(F.count("search_key"), F.max("asin"), F.max("snapshot_id"))
        assert counted.collect()[0][0] == 40000
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)


def test_facts_of_one_run_have_distinct_lasting_ids(spark):
    """Made-up listings of two runs, one with nearly all rows, numbered twice from different partitions."""
    run = F.when(F.col("id") % 100 == 0, F.lit(dt.datetime(2026, 1, 6))).otherwise(F.lit(dt.datetime(2026, 1, 5)))
    rows = spark.range(30000).select("id", F.col("id").cast("string").alias("asin"), run.alias("run_timestamp"))
    ids = [rows.repartition(n).withColumn("number", facts.snapshot_id("asin", "run_timestamp")).drop("run_timestamp")
           for n in (3, 7)]
    assert ids[0].select("number").distinct().count() == 30000
    assert ids[0].exceptAll(ids[1]).isEmpty()
    alone = rows.where(F.col("id") % 100 == 0).withColumn("number", facts.snapshot_id("asin", "run_timestamp"))
    assert alone.drop("run_timestamp").exceptAll(ids[0]).isEmpty()
