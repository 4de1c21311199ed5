"""Building a deployment over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import schemas, session
from shelfscope.plans.loads import Deployment, Sources
from shelfscope.sources import tables


def read(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    return session.read_table(session.prepare(spark), tables_dir, name, schema)


def sources(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources(
        pages=read(spark, tables_dir, "search_pages", schemas.SEARCH_PAGES),
        csv_rows=read(spark, tables_dir, "listing_rows", schemas.LISTING_ROWS),
        product_versions=read(spark, tables_dir, "product_versions", schemas.PRODUCT_VERSIONS),
        known_terms=read(spark, tables_dir, "known_terms", schemas.KNOWN_TERMS),
        currency_rates=read(spark, tables_dir, "currency_rates", schemas.CURRENCY_RATES),
        load_ledger=read(spark, tables_dir, "load_ledger", schemas.LOAD_LEDGER),
    )


def deployment(spark: SparkSession, tables_dir: str, name: str) -> Deployment:
    """A fresh deployment under the shared folder, starting from the given tables."""
    return Deployment(spark, session.new_store(spark, name), sources(spark, tables_dir), fresh=True)


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "load_ledger", schemas.LOAD_LEDGER)


def seed_silver(dep: Deployment, silver: DataFrame) -> None:
    """Store silver rows in a deployment, as earlier silver loads would have."""
    dep.seed_silver(silver)
