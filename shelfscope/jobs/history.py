"""Jobs over the type-2 product history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas, session, settings
from shelfscope.jobs import captures, common
from shelfscope.operators import history
from shelfscope.plans import ledger as L
from shelfscope.plans.audit import audited_write
from shelfscope.sources import tables


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.read(spark, tables_dir, "product_versions", schemas.PRODUCT_VERSIONS)


def product_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows after the product stage's marks (run time and landing day)."""
    mark = L.stage_mark(common.ledger(spark, tables_dir), settings.STAGE_PRODUCTS)
    silver = captures.silver_rows(spark, tables_dir).where(
        F.col("run_timestamp").isNotNull() & F.col("date").isNotNull())
    return L.after_mark(silver, mark)


def collapse_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the runs whose tracked attributes differ from the run before."""
    obs = history.observations(captures.silver_rows(spark, tables_dir))
    return history.collapse_unchanged(obs).select(
        "asin", "run_timestamp", "hash_value", *settings.TRACKED_PRODUCT_COLUMNS)


def validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of each product version seen in silver."""
    obs = history.observations(captures.silver_rows(spark, tables_dir))
    return history.validity_intervals(history.collapse_unchanged(obs)).select(
        "asin", "valid_from", "valid_upto", "is_current", "hash_value")


def product_history_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the product history from all silver rows; stored history ignored."""
    dep = common.deployment(spark, tables_dir, "product-history-initial")
    seen = Observation()
    silver = captures.silver_rows(spark, tables_dir).observe(seen, F.max("run_timestamp").alias("latest"))
    built = history.initial_history(silver)
    path = dep.path("dim_product")

    def write() -> dict:
        stats = tables.write_batch(built, path, "initial")
        return {"rows": stats["rows"], "max_run_timestamp": seen.get["latest"]}
    audited_write(dep.ledger, settings.STAGE_PRODUCTS, write, L.Mark(None, None))
    return tables.read_store(spark, path, schemas.PRODUCT_VERSIONS)


def product_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the new silver rows into the stored product history; the whole history after."""
    dep = common.deployment(spark, tables_dir, "product-history-load")
    dep.seed_unprocessed([settings.STAGE_PRODUCTS])
    dep.load_products()
    return dep.products()


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored product versions currently in force."""
    return history.current_versions(_stored(spark, tables_dir))


def duplicate_current_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose stored history holds more than one current version."""
    return history.duplicate_currents(_stored(spark, tables_dir))


def history_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose stored history breaks a rule: current rows, overlaps or gaps."""
    return history.consistency_report(_stored(spark, tables_dir))


def touched_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored current versions of the products in the new silver batch."""
    return history.touched_versions(_stored(spark, tables_dir), product_increment(spark, tables_dir))


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new product observation classified new, changed or unchanged."""
    obs = history.observations(product_increment(spark, tables_dir))
    return history.classify_changes(obs, _stored(spark, tables_dir))


def scd2_expire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored current versions closed at their product's first differing later run."""
    obs = history.observations(product_increment(spark, tables_dir))
    return history.expire_changed(_stored(spark, tables_dir), obs)


def point_in_time_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver listing with the stored product version in force at its run."""
    joined = history.point_in_time(captures.silver_rows(spark, tables_dir), _stored(spark, tables_dir))
    return joined.select("asin", "search_term", "run_timestamp", "product_key")


def history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the product increment into stored history one run day at a time, in order.

    The increment is stored as one row per product and run with the tracked
    attributes.  Only current versions take part in a fold, so each step folds
    the current set and sets aside the versions it closed.  Every step is
    written once to the shared folder (partitioned by version state and step),
    and the next step reads its current set back, so the plan never grows with
    the number of days and a lost executor only repeats the step it was in.
    """
    store = session.new_store(spark, "history-replay")
    stored = _stored(spark, tables_dir)
    inc = history.observations(product_increment(spark, tables_dir)).withColumn("_day", F.to_date("run_timestamp"))
    tables.replace_rows(inc, f"{store}/increment", partition_by=["_day"])
    inc = spark.read.parquet(f"{store}/increment")
    days = [r["_day"] for r in inc.select("_day").distinct().orderBy("_day").collect()]
    steps = f"{store}/steps"
    current = history.current_versions(stored)
    for i, day in enumerate(days):
        step = inc.where(F.col("_day") == F.lit(day)).drop("_day")
        folded = (history.fold_history(current, step).drop(history.INSERTED)
                  .withColumn("state", F.when(F.col("is_current"), "current").otherwise("closed")))
        folded.write.partitionBy("state").parquet(f"{steps}/step={i:06d}")
        current = tables.read_store(spark, f"{steps}/step={i:06d}/state=current",
                                    schemas.PRODUCT_VERSIONS)
    closed = stored.where(~F.coalesce(F.col("is_current"), F.lit(False)))
    if days:
        closed = closed.unionByName(
            tables.read_store(spark, f"{steps}/step=*/state=closed", schemas.PRODUCT_VERSIONS))
    return closed.select(*schemas.PRODUCT_COLUMNS).unionByName(current)


# DuckDB SQL stating what the jobs above return.
_S = "WITH " + captures.SILVER_CTE

HASH_SQL = ("md5(coalesce(product_title, '') || '||' || coalesce(product_url, '') || '||' || "
            "coalesce(product_photo, '') || '||' || coalesce(CAST(has_variations AS VARCHAR), ''))")


def _marks_cte(stage: str) -> str:
    return f""",
_mark AS (SELECT max(logged_at) AS t, max(mark_date) AS d FROM load_ledger
          WHERE stage = '{stage}' AND status = 'success'),
increment AS (SELECT s.* FROM silver s, _mark m
              WHERE s.run_timestamp IS NOT NULL AND s.date IS NOT NULL
                AND (m.t IS NULL OR (s.run_timestamp > m.t AND (m.d IS NULL OR s.date >= m.d))))"""


def _observations_cte(source: str) -> str:
    return f""",
_h AS (SELECT asin, run_timestamp, {HASH_SQL} AS hash_value, product_title, product_url,
              product_photo, has_variations FROM {source} WHERE run_timestamp IS NOT NULL),
obs AS (SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY asin, run_timestamp
          ORDER BY hash_value, product_title NULLS FIRST, product_url NULLS FIRST,
                   product_photo NULLS FIRST, has_variations NULLS FIRST) AS _r FROM _h) WHERE _r = 1)"""


_COLLAPSE = _S + _observations_cte("silver") + """,
_c AS (SELECT *, lag(hash_value) OVER (PARTITION BY asin ORDER BY run_timestamp) AS _prev FROM obs),
changes AS (SELECT * EXCLUDE (_prev) FROM _c WHERE _prev IS NULL OR _prev <> hash_value)"""

COLLAPSE_UNCHANGED_SQL = _COLLAPSE + """
SELECT asin, run_timestamp, hash_value, product_title, product_url, product_photo, has_variations FROM changes"""

VALIDITY_INTERVALS_SQL = _COLLAPSE + """
SELECT asin, run_timestamp AS valid_from,
       lead(run_timestamp) OVER (PARTITION BY asin ORDER BY run_timestamp) AS valid_upto,
       lead(run_timestamp) OVER (PARTITION BY asin ORDER BY run_timestamp) IS NULL AS is_current, hash_value
FROM changes"""

CURRENT_VERSIONS_SQL = "SELECT * FROM product_versions WHERE is_current"

DUPLICATE_CURRENT_CHECK_SQL = """
SELECT asin, count(*) AS current_rows FROM product_versions WHERE is_current GROUP BY 1 HAVING count(*) > 1"""

HISTORY_CONSISTENCY_CHECK_SQL = """
WITH _v AS (SELECT * FROM product_versions),
_o AS (SELECT a.asin, count(*) AS overlaps FROM _v a JOIN _v b
         ON a.asin = b.asin AND a.product_key < b.product_key
        AND a.valid_from < coalesce(b.valid_upto, TIMESTAMP '9999-12-31')
        AND b.valid_from < coalesce(a.valid_upto, TIMESTAMP '9999-12-31')
        AND coalesce(a.valid_upto, TIMESTAMP '9999-12-31') > a.valid_from
        AND coalesce(b.valid_upto, TIMESTAMP '9999-12-31') > b.valid_from
       GROUP BY 1),
_g AS (SELECT a.asin, count(*) AS gaps FROM _v a WHERE a.valid_upto IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM _v b WHERE b.asin = a.asin AND b.valid_from = a.valid_upto) GROUP BY 1),
_r AS (SELECT v.asin, count(*) AS versions, count(*) FILTER (WHERE v.is_current) AS current_rows
       FROM _v v GROUP BY 1)
SELECT r.asin, r.versions, r.current_rows, coalesce(o.overlaps, 0) AS overlaps, coalesce(g.gaps, 0) AS gaps
FROM _r r LEFT JOIN _o o ON o.asin = r.asin LEFT JOIN _g g ON g.asin = r.asin
WHERE r.current_rows <> 1 OR coalesce(o.overlaps, 0) > 0 OR coalesce(g.gaps, 0) > 0"""

TOUCHED_VERSIONS_SQL = _S + _marks_cte("dim_product") + """
SELECT * FROM product_versions WHERE is_current AND asin IN (SELECT asin FROM increment)"""

CLASSIFY_CHANGES_SQL = _S + _marks_cte("dim_product") + _observations_cte("increment") + """
SELECT o.asin, o.run_timestamp, o.hash_value,
       CASE WHEN NOT EXISTS (SELECT 1 FROM product_versions v WHERE v.is_current AND v.asin = o.asin) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM product_versions v WHERE v.is_current AND v.asin = o.asin
                         AND v.hash_value = o.hash_value) THEN 'unchanged'
            ELSE 'changed' END AS change_type
FROM obs o"""

SCD2_EXPIRE_SQL = _S + _marks_cte("dim_product") + _observations_cte("increment") + """,
_first AS (SELECT v.product_key, min(o.run_timestamp) AS closed_at FROM product_versions v
           JOIN obs o ON o.asin = v.asin AND o.run_timestamp > v.valid_from AND o.hash_value <> v.hash_value
           WHERE v.is_current GROUP BY 1)
SELECT v.product_key, v.asin, v.product_title, v.product_url, v.product_photo, v.has_variations,
       v.valid_from, f.closed_at AS valid_upto, false AS is_current, v.hash_value
FROM product_versions v JOIN _first f ON f.product_key = v.product_key WHERE v.is_current"""

POINT_IN_TIME_JOIN_SQL = _S + """
SELECT s.asin, s.search_term, s.run_timestamp, v.product_key FROM silver s
LEFT JOIN product_versions v ON s.asin = v.asin AND v.valid_from <= s.run_timestamp
      AND (v.valid_upto IS NULL OR s.run_timestamp < v.valid_upto)"""
