"""Type-2 product history: change detection, validity intervals and folding new runs.

Every per-product window runs after the listings are reduced to one row per
(asin, run), so a product's window holds at most one row per run however
many terms, pages or copies showed it.  Reductions are aggregations with a
map-side partial step, so a product that dominates the results is reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope import settings
from shelfscope.functions import keys
from shelfscope.schemas import PRODUCT_COLUMNS

TRACKED = settings.TRACKED_PRODUCT_COLUMNS


def observations(listings: DataFrame) -> DataFrame:
    """One row per (asin, run_timestamp) with its tracked attributes; least hash wins."""
    hashed = (listings.where(F.col("run_timestamp").isNotNull())
              .select("asin", "run_timestamp", keys.change_hash(*TRACKED).alias("hash_value"),
                      *TRACKED))
    best = F.min(F.struct("hash_value", *TRACKED)).alias("_best")
    return (hashed.groupBy("asin", "run_timestamp").agg(best)
            .select("asin", "run_timestamp", "_best.*"))


def _product_window():
    return Window.partitionBy("asin").orderBy("run_timestamp")


def collapse_unchanged(obs: DataFrame) -> DataFrame:
    """Keep each product's first run and every run whose hash differs from the run before."""
    prev = F.lag("hash_value").over(_product_window())
    return (obs.withColumn("_prev", prev)
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_value")))
            .drop("_prev"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Each version lasts until the next one of the product starts; the last stays open."""
    nxt = F.lead("run_timestamp").over(_product_window())
    return (changes.withColumn("valid_upto", nxt)
            .withColumnRenamed("run_timestamp", "valid_from")
            .withColumn("is_current", F.col("valid_upto").isNull()))


def _as_versions(intervals: DataFrame) -> DataFrame:
    return intervals.select(
        keys.hash_key("asin", "valid_from").alias("product_key"), "asin", *TRACKED,
        "valid_from", "valid_upto", "is_current", "hash_value")


def initial_history(listings: DataFrame) -> DataFrame:
    """Product history built from listings alone, as if nothing were stored."""
    return _as_versions(validity_intervals(collapse_unchanged(observations(listings))))


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current") == F.lit(True))


def duplicate_currents(history: DataFrame) -> DataFrame:
    """Products holding more than one current version, with that number."""
    return (current_versions(history).groupBy("asin").agg(F.count(F.lit(1)).alias("current_rows"))
            .where(F.col("current_rows") > 1))


def touched_versions(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Current versions of the products that appear in the listings."""
    asins = listings.select("asin").distinct()
    return current_versions(history).join(asins, "asin", "left_semi").select(*PRODUCT_COLUMNS)


def classify_changes(obs: DataFrame, history: DataFrame) -> DataFrame:
    """Mark each observation new, changed or unchanged against the stored current versions."""
    current = (current_versions(history).groupBy("asin")
               .agg(F.collect_set("hash_value").alias("_hashes")))
    joined = obs.join(current, "asin", "left")
    kind = (F.when(F.col("_hashes").isNull(), "new")
            .when(F.array_contains("_hashes", F.col("hash_value")), "unchanged")
            .otherwise("changed"))
    return joined.select("asin", "run_timestamp", "hash_value", kind.alias("change_type"))


def expire_changed(history: DataFrame, obs: DataFrame) -> DataFrame:
    """Current versions closed at the first later run whose hash differs from theirs."""
    current = current_versions(history).alias("v")
    later = obs.select("asin", F.col("run_timestamp").alias("_run"),
                       F.col("hash_value").alias("_hash")).alias("o")
    cond = ((F.col("v.asin") == F.col("o.asin")) & (F.col("o._run") > F.col("v.valid_from"))
            & (F.col("o._hash") != F.col("v.hash_value")))
    first_change = (current.join(later, cond, "inner").groupBy("v.product_key")
                    .agg(F.min("o._run").alias("_closed_at")))
    return (current_versions(history).join(first_change, "product_key", "inner")
            .withColumn("valid_upto", F.col("_closed_at"))
            .withColumn("is_current", F.lit(False)).select(*PRODUCT_COLUMNS))


INSERTED = "_inserted"


def fold_history(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Fold new listings into stored history; returns the whole history after the load.

    The result carries a boolean column ``_inserted`` marking the new versions.

    For a product with an open version, runs at or before its start are
    ignored and the remaining runs are compared in time order, the first one
    with the open version.  The first change closes every current row of the
    product at that run; each change opens a new version.  Products without
    an open version get versions as in a first load.  Nothing is deleted.
    """
    # Attributes rarely change, so listings are first reduced to one row per
    # product and attributes with all its runs; these and the stored versions
    # are then placed by product once, for all windows.  There each run takes
    # the attributes with the least hash, as in ``observations``.
    seen = (listings.where(F.col("run_timestamp").isNotNull()).groupBy("asin", *TRACKED)
            .agg(F.collect_set("run_timestamp").alias("_runs")))
    by_product = history.select(*PRODUCT_COLUMNS).unionByName(seen, allowMissingColumns=True).repartition("asin")
    shown = by_product.select(
        *[c for c in PRODUCT_COLUMNS if c != "hash_value"], F.explode_outer("_runs").alias("_run"),
        F.when(F.col("_runs").isNull(), F.col("hash_value")).otherwise(keys.change_hash(*TRACKED)).alias("hash_value"))
    least = F.row_number().over(Window.partitionBy("asin", "_run").orderBy("hash_value", *TRACKED))
    rows = shown.withColumn("_least", least).where(F.col("_run").isNull() | (F.col("_least") == 1)).drop("_least")
    product = Window.partitionBy("asin")
    runs = Window.partitionBy("asin", "_new").orderBy("_run")
    is_open = F.col("_run").isNull() & F.col("is_current") & F.col("asin").isNotNull()
    latest = F.max(F.when(is_open, F.struct("valid_from", "hash_value"))).over(product)
    candidates = (rows.withColumns({"_new": F.col("_run").isNotNull(), "_open": latest})
                  .where(~F.col("_new") | F.col("_open").isNull() | (F.col("_run") > F.col("_open.valid_from"))))
    before = F.coalesce(F.lag("hash_value").over(runs), F.col("_open.hash_value"))
    changes = (candidates.withColumn("_before", before)
               .where(~F.col("_new") | F.col("_before").isNull() | (F.col("_before") != F.col("hash_value"))))
    placed = changes.withColumns({"_next": F.lead("_run").over(runs), "_closed_at": F.min("_run").over(product)})
    closes = F.coalesce(is_open, F.lit(False)) & F.col("_closed_at").isNotNull()
    after = {
        "product_key": F.when(F.col("_new"), keys.hash_key("asin", "_run")).otherwise(F.col("product_key")),
        "valid_from": F.coalesce("_run", "valid_from"),
        "valid_upto": F.when(F.col("_new"), F.col("_next")).when(closes, F.col("_closed_at")).otherwise(F.col("valid_upto")),
        "is_current": F.when(F.col("_new"), F.col("_next").isNull()).when(closes, F.lit(False)).otherwise(F.col("is_current")),
    }
    return placed.select(*[after.get(c, F.col(c)).alias(c) for c in PRODUCT_COLUMNS], F.col("_new").alias(INSERTED))


def consistency_report(history: DataFrame) -> DataFrame:
    """Per product: versions, current rows, overlapping pairs and gaps; only rule breakers.

    Overlapping pairs are counted with a sweep over interval starts and ends
    (ends sort before starts at the same instant, as intervals are half-open),
    so no pairs are formed.  A gap is an end that no version of the product
    starts at.
    """
    base = history.select("asin", "product_key", "valid_from", "valid_upto", "is_current")
    nonempty = base.where(F.col("valid_upto").isNull() | (F.col("valid_upto") > F.col("valid_from")))
    starts = nonempty.select("asin", F.col("valid_from").alias("_at"), F.lit(1).alias("_order"),
                             "product_key", F.lit(1).alias("_delta"))
    ends = (nonempty.where(F.col("valid_upto").isNotNull())
            .select("asin", F.col("valid_upto").alias("_at"), F.lit(0).alias("_order"),
                    "product_key", F.lit(-1).alias("_delta")))
    sweep = Window.partitionBy("asin").orderBy("_at", "_order", "product_key").rowsBetween(
        Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).withColumn(
        "_active", F.coalesce(F.sum("_delta").over(sweep), F.lit(0)))
    overlaps = (events.where(F.col("_order") == 1).groupBy("asin")
                .agg(F.sum("_active").cast("bigint").alias("overlaps")))
    ends_at = base.where(F.col("valid_upto").isNotNull()).select("asin", F.col("valid_upto").alias("_t"))
    starts_at = base.select("asin", F.col("valid_from").alias("_t")).distinct()
    gaps = (ends_at.join(starts_at, ["asin", "_t"], "left_anti").groupBy("asin")
            .agg(F.count(F.lit(1)).alias("gaps")))
    counts = base.groupBy("asin").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current") == F.lit(True), 1)).alias("current_rows"))
    report = (counts.join(overlaps, "asin", "left").join(gaps, "asin", "left")
              .select("asin", "versions", "current_rows",
                      F.coalesce("overlaps", F.lit(0)).cast("bigint").alias("overlaps"),
                      F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps")))
    return report.where((F.col("current_rows") != 1) | (F.col("overlaps") > 0) | (F.col("gaps") > 0))


#: Days of one period in which closed versions are looked up.
PERIOD_DAYS = 30
OPEN = -1


def _period(time: str):
    """Number of the period that a time lies in, from 1970 on; earlier times count as the first."""
    return F.greatest(F.floor(F.datediff(F.col(time), F.lit("1970-01-01")) / PERIOD_DAYS), F.lit(0)).cast("int")


def versions_by_period(history: DataFrame) -> DataFrame:
    """(asin, _versions): each product's versions by the periods that they were valid in, open ones apart under ``OPEN``."""
    periods = F.when(F.col("valid_upto").isNull(), F.array(F.lit(OPEN))).when(
        F.col("valid_from") < F.col("valid_upto"), F.sequence(_period("valid_from"), _period("valid_upto")))
    version = F.struct("valid_from", "valid_upto", "product_key").alias("_version")
    return (history.select("asin", version, F.explode(periods).alias("_period")).repartition("asin")
            .groupBy("asin", "_period").agg(F.collect_list("_version").alias("_held"))
            .groupBy("asin").agg(F.map_from_entries(F.collect_list(F.struct("_period", "_held"))).alias("_versions")))


def point_in_time(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the product key of every version in force at each listing's run (left join).

    Listings are shuffled once, to their product, which has all its versions in
    one row.  A run is compared with the versions of its own period and the
    open ones, not with the product's whole history.  A listing matching two
    versions appears twice; one matching none keeps a NULL key.
    """
    run, versions, none = F.col("run_timestamp"), F.col("_versions"), F.array()
    near = F.concat(*[F.coalesce(F.try_element_at(versions, period), none) for period in (_period("run_timestamp"), F.lit(OPEN))])
    in_force = F.filter(near, lambda v: (v["valid_from"] <= run) & (v["valid_upto"].isNull() | (run < v["valid_upto"])))
    return (listings.join(versions_by_period(history), "asin", "left")
            .select(*listings.columns, F.explode_outer(in_force["product_key"]).alias("product_key")))
