"""Repairs of stored tables: captures that loads have skipped, and amounts from wrong rates.

A repair compares what is stored with what should be, and rewrites only the
partitions that hold a difference.  Run again, it finds none and writes
nothing; run again after it stopped midway, it finishes.  Load marks stay.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope import schemas, settings
from shelfscope.operators import cleaning, facts, listings, reshape
from shelfscope.plans.loads import Deployment, days_of
from shelfscope.session import stored
from shelfscope.sources import catalog, tables
from shelfscope.sources.tables import BATCH_COLUMN

#: Each stored table's amounts and the dollar amounts that follow from them.
DOLLARS = {
    "fact_product_snapshot": {"product_price": "product_price_usd", "min_offer_price": "min_offer_price_usd",
                              "product_original_price": "product_original_price_usd"},
    "product_visibility_daily": {"product_price": "product_price_usd",
                                 "product_original_price": "product_original_price_usd"},
}


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """A join condition on equal columns, NULL being a value."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns])


def renamed(keys: DataFrame) -> DataFrame:
    return keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])


def in_partitions(found: list) -> Column:
    """A filter on partition columns with the values as literals, so that only these partitions are read."""
    return reduce(Column.__or__, [
        reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(v)) for c, v in row.asDict().items()])
        for row in found], F.lit(False))


def replace_partitions(dep: Deployment, name: str, rows: DataFrame, touched: list, placed: bool = False) -> None:
    """Replace the touched partitions of a stored table by the given rows; those without rows become empty.

    The rows may be computed from the table itself, so they are stored before
    anything is replaced.  ``placed`` rows lie as the table's files held them
    and are not shuffled again.
    """
    columns = catalog.partition_columns(name)
    staged = stored(rows, f"{name}-restated")
    tables.replace_partitions(staged, dep.path(name), columns, placed=placed)
    filled = {tuple(r) for r in staged.select(*columns).distinct().collect()}
    for row in touched:
        if tuple(row) not in filled:
            folder = "/".join(f"{c}={catalog.NO_VALUE if v is None else v}" for c, v in row.asDict().items())
            tables.replace_rows(staged.drop(*columns).limit(0), f"{dep.path(name)}/{folder}")
    dep.publish(name)


def landed_listings(dep: Deployment) -> DataFrame:
    """All captured listings with a product and a run, typed, with their landing day."""
    raw = reshape.union_sources(reshape.flatten_api_pages(dep.sources.pages), dep.sources.csv_rows)
    return cleaning.type_listings(cleaning.drop_keyless(raw)).where(F.col("run_timestamp").isNotNull())


def backfill_late_captures(dep: Deployment) -> DataFrame:
    """Fold captures that silver loads have skipped, as they landed too late, into the stored silver listings.

    Every capture (term and run) with a late row is deduplicated and ranked
    anew from all rows landed, and replaces its stored rows.  Returns the
    stored rows of these captures afterwards.
    """
    landed = landed_listings(dep)
    late = listings.landed_late(landed)
    captures = stored(late.where("late").select(*settings.CAPTURE_KEY).distinct(), "late-captures")
    keys = renamed(captures)
    right = stored(listings.silver_from_clean(
        landed.join(keys, same(landed, keys, settings.CAPTURE_KEY), "left_semi").select(*schemas.CLEAN_COLUMNS)),
        "late-silver")

    silver = dep.logged_batches("silver_products")
    held = silver.join(keys, same(silver, keys, settings.CAPTURE_KEY), "left_semi")
    kept = held.select(*schemas.SILVER_COLUMNS)
    if right.exceptAll(kept).isEmpty() and kept.exceptAll(right).isEmpty():
        return kept
    # A capture belongs to the load that started from the last mark before its run.
    batches = sorted(r[0] for r in silver.select(BATCH_COLUMN).distinct().collect())
    own = F.date_format("run_timestamp", "'from-'yyyyMMdd'T'HHmmss")
    batch = F.coalesce(F.array_max(F.filter(F.lit(batches), lambda b: b < own)), F.lit(batches[0]))
    right = right.withColumn(BATCH_COLUMN, batch)
    columns = catalog.partition_columns("silver_products")
    touched = held.select(*columns).union(right.select(*columns)).distinct().collect()
    others = silver.where(in_partitions(touched))
    others = others.join(keys, same(others, keys, settings.CAPTURE_KEY), "left_anti")
    replace_partitions(dep, "silver_products", others.unionByName(right), touched)
    silver = dep.silver()
    return silver.join(keys, same(silver, keys, settings.CAPTURE_KEY), "left_semi")


def correct_rates(dep: Deployment, rates: dict[str, float]) -> None:
    """Store corrected currency rates and restate the dollar amounts that were computed with the wrong ones.

    ``rates`` has dollars per unit by currency code.  Stored fact and reporting
    rows with exactly such a code get new dollar amounts from their original
    amounts; then both daily reports are recomputed for the days of these rows.
    """
    days = set()
    for name, amounts in DOLLARS.items():
        columns = catalog.partition_columns(name)
        rows = dep.logged_batches(name)
        restated = facts.restated_dollars(rows, rates, amounts)
        wrong = restated.where("restated").select(*columns).distinct().collect()
        if wrong:
            replace_partitions(dep, name, restated.where(in_partitions(wrong)).drop("restated"), wrong, placed=True)
        if name == "product_visibility_daily":
            affected = dep.logged_batches(name).where(F.col("actual_currency").isin(list(rates)))
            days = days_of(affected)
    dep.refresh_reports(days)
    known = dep.sources.currency_rates
    corrected = F.coalesce(F.try_element_at(facts.rate_map(rates), F.col("currency_code")), F.col("usd_rate"))
    dep.sources = replace(dep.sources, currency_rates=known.withColumn("usd_rate", corrected))
    dep.store_dimensions()
