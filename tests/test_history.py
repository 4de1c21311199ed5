"""Type-2 product history on hand-built runs: letters are attribute sets, numbers are hours."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.functions import keys
from shelfscope.operators import history

T0 = dt.datetime(2026, 1, 1)


def at(hour):
    return None if hour is None else T0 + dt.timedelta(hours=hour)


def listings(spark, rows):
    """rows: (asin, letter, hour[, term])."""
    data = [(a, f"title {x}", "u", "p", False, at(h), (r[3] if len(r) > 3 else "term"))
            for r in rows for a, x, h in [r[:3]]]
    return spark.createDataFrame(data, "asin string, product_title string, product_url string, "
                                       "product_photo string, has_variations boolean, "
                                       "run_timestamp timestamp_ntz, search_term string")


def stored(spark, versions):
    """versions: (asin, letter, from_hour, upto_hour, is_current)."""
    df = spark.createDataFrame(
        [(a, f"title {x}", "u", "p", False, at(f), at(u), c) for a, x, f, u, c in versions],
        "asin string, product_title string, product_url string, product_photo string, "
        "has_variations boolean, valid_from timestamp_ntz, valid_upto timestamp_ntz, is_current boolean")
    return df.select(keys.hash_key("asin", "valid_from", F.lit("stored")).alias("product_key"), "asin",
                     "product_title", "product_url", "product_photo", "has_variations", "valid_from",
                     "valid_upto", "is_current",
                     keys.change_hash("product_title", "product_url", "product_photo",
                                      "has_variations").alias("hash_value"))


def empty_history(spark):
    return spark.createDataFrame([], schemas.PRODUCT_VERSIONS)


def summary(df):
    return sorted((r.asin, r.product_title[-1], r.valid_from, r.valid_upto, r.is_current)
                  for r in df.collect())


def fold(spark, history_df, rows):
    return history.fold_history(history_df, listings(spark, rows)).drop(history.INSERTED)


def test_first_load_collapses_terms_and_repeats(spark):
    got = summary(fold(spark, empty_history(spark), [("X", "A", 1, "t1"), ("X", "A", 1, "t2"), ("X", "A", 2)]))
    assert got == [("X", "A", at(1), None, True)]


@pytest.mark.parametrize("batch,expected", [
    ([("X", "A", 2)], [("A", 1, None, True)]),
    ([], [("A", 1, None, True)]),
    ([("X", "B", 2)], [("A", 1, 2, False), ("B", 2, None, True)]),
    ([("X", "B", 2), ("X", "C", 3)], [("A", 1, 2, False), ("B", 2, 3, False), ("C", 3, None, True)]),
    ([("X", "B", 2), ("X", "A", 3)], [("A", 1, 2, False), ("A", 3, None, True), ("B", 2, 3, False)]),
    ([("X", "B", 0)], [("A", 1, None, True)]),
])
def test_fold_cases(spark, batch, expected):
    got = summary(fold(spark, stored(spark, [("X", "A", 1, None, True)]), batch))
    assert got == sorted(("X", x, at(f), at(u), c) for x, f, u, c in expected)


def test_same_time_changes_take_least_hash(spark):
    got = summary(fold(spark, stored(spark, [("X", "A", 1, None, True)]), [("X", "B", 2), ("X", "C", 2)]))
    import hashlib
    least = min("B", "C", key=lambda x: hashlib.md5(f"title {x}||u||p||false".encode()).hexdigest())
    assert got == [("X", "A", at(1), at(2), False), ("X", least, at(2), None, True)]


def test_duplicate_current_rows_are_both_closed(spark):
    twice = stored(spark, [("X", "A", 1, None, True)])
    dup = twice.unionByName(twice.withColumn("product_key", F.col("product_key") + 1))
    got = summary(fold(spark, dup, [("X", "B", 2)]))
    assert got == [("X", "A", at(1), at(2), False)] * 2 + [("X", "B", at(2), None, True)]


def test_batched_equals_one_shot(spark):
    start = stored(spark, [("X", "A", 1, None, True), ("Y", "A", 1, 3, False), ("Y", "B", 3, None, True)])
    runs = [("X", "B", 4), ("X", "A", 6), ("Y", "B", 5), ("Y", "C", 7), ("Z", "A", 2), ("Z", "B", 8),
            ("X", "A", 9)]
    one_shot = fold(spark, start, runs)
    stepwise = start
    for day in (range(0, 5), range(5, 8), range(8, 10)):
        stepwise = fold(spark, stepwise, [r for r in runs if r[2] in day])
    assert sorted(map(tuple, one_shot.collect())) == sorted(map(tuple, stepwise.collect()))
    assert history.consistency_report(one_shot).count() == 0


def test_point_in_time(spark):
    versions = stored(spark, [("X", "A", 1, 2, False), ("X", "B", 2, None, True)])
    rows = listings(spark, [("X", "A", 2), ("X", "A", 0), ("X", "A", None), ("Q", "A", 5)])
    joined = history.point_in_time(rows, versions).join(
        versions.select("product_key", F.col("product_title").alias("version")), "product_key", "left")
    got = sorted(((r.run_timestamp or T0 - dt.timedelta(days=1)), r.asin, r.version) for r in joined.collect())
    assert [g[1:] for g in got] == [("X", None), ("X", None), ("X", "title B"), ("Q", None)]


def brute_force_report(rows):
    out = {}
    by_asin = {}
    for r in rows:
        by_asin.setdefault(r.asin, []).append(r)
    far = dt.datetime(9999, 1, 1)
    for asin, vs in by_asin.items():
        overlaps = sum(1 for a, b in itertools.combinations(vs, 2)
                       if max(a.valid_from, b.valid_from) < min(a.valid_upto or far, b.valid_upto or far))
        starts = {v.valid_from for v in vs}
        gaps = sum(1 for v in vs if v.valid_upto is not None and v.valid_upto not in starts)
        current = sum(1 for v in vs if v.is_current)
        if current != 1 or overlaps or gaps:
            out[asin] = (len(vs), current, overlaps, gaps)
    return out


def test_consistency_sweep_matches_pairs(spark):
    versions = stored(spark, [
        ("X", "A", 1, 5, False), ("X", "B", 2, 3, False), ("X", "C", 4, None, True),
        ("Y", "A", 1, None, True), ("Y", "A", 1, None, True),
        ("Z", "A", 1, 2, False), ("Z", "B", 2, None, True),
        ("W", "A", 3, 3, False), ("W", "B", 3, None, True),
        ("V", "A", 1, 4, False), ("V", "B", 2, 4, False), ("V", "C", 4, None, True),
    ]).withColumn("product_key", F.monotonically_increasing_id())
    report = {r.asin: (r.versions, r.current_rows, r.overlaps, r.gaps)
              for r in history.consistency_report(versions).collect()}
    assert report == brute_force_report(versions.collect())
    assert report["X"] == (3, 1, 2, 2) and report["Y"] == (2, 2, 1, 0) and "Z" not in report


def test_replay_by_day_equals_one_shot_load(spark, sf001):
    from collections import Counter

    from shelfscope.jobs import history as history_jobs
    cols = [c for c in schemas.PRODUCT_COLUMNS if c != "product_key"]
    one_shot = history_jobs.product_history_load(spark, sf001).select(*cols)
    replayed = history_jobs.history_replay(spark, sf001)
    assert replayed.select("product_key").distinct().count() == replayed.count()
    assert Counter(map(tuple, one_shot.collect())) == Counter(map(tuple, replayed.select(*cols).collect()))
    stored = stored_versions(spark, sf001)
    broken_before = history.consistency_report(stored).select("asin")
    loaded = history_jobs.product_history_load(spark, sf001)
    assert history.consistency_report(loaded).join(broken_before, "asin", "left_anti").count() == 0


def stored_versions(spark, folder):
    from shelfscope.jobs import common
    return common.read(spark, folder, "product_versions", schemas.PRODUCT_VERSIONS)


def test_a_load_places_runs_and_versions_by_product_once(spark):
    rows = spark.createDataFrame([], schemas.SILVER)
    folded = history.fold_history(spark.createDataFrame([], schemas.PRODUCT_VERSIONS).repartition(3), rows.repartition(3))
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2


def test_unchanged_attributes_reach_a_load_as_one_row(spark):
    runs = [("X", "A", hour) for hour in range(1, 5)] + [("X", "B", 3), ("Y", "A", 2)]
    folded = history.fold_history(empty_history(spark), listings(spark, runs))
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert "collect_set(run_timestamp" in plan
    # The third run shows two titles; the one with the least hash counts.
    least = history.observations(listings(spark, runs)).where(F.col("run_timestamp") == F.lit(at(3))).first()
    titles = {r.valid_from: r.product_title for r in folded.where("asin = 'X'").collect()}
    assert titles.get(at(3), titles[at(1)]) == least.product_title


def test_point_in_time_shuffles_runs_once_to_their_versions(spark):
    """Made-up listing and version; two shuffles: listings and versions to each other, both by product."""
    day = dt.datetime(2026, 1, 5)
    listings = spark.createDataFrame([("A", day)], "asin string, run_timestamp timestamp_ntz")
    held = spark.createDataFrame([(1, "A", day, None)],
                                 "product_key long, asin string, valid_from timestamp_ntz, valid_upto timestamp_ntz")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = history.point_in_time(listings, held)
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert [r.product_key for r in joined.collect()] == [1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_versions_are_found_across_periods(spark):
    """Made-up versions: one over several periods, two open ones, an empty one, and one of an older period."""
    day = lambda n: T0 + dt.timedelta(days=n)
    held = spark.createDataFrame(
        [(1, "A", day(0), day(100)), (2, "A", day(90), None), (3, "A", day(95), None), (4, "A", day(95), day(95)),
         (5, "A", day(-400), day(-300))],
        "product_key long, asin string, valid_from timestamp_ntz, valid_upto timestamp_ntz")
    runs = spark.createDataFrame([("A", day(n)) for n in (-350, -1, 50, 97, 100)], "asin string, run_timestamp timestamp_ntz")
    found = sorted(((r.run_timestamp - T0).days, r.product_key or 0) for r in history.point_in_time(runs, held).collect())
    assert found == [(-350, 5), (-1, 0), (50, 1), (97, 1), (97, 2), (97, 3), (100, 2), (100, 3)]
