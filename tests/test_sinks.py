"""Export and warehouse round trips equal the reporting rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.sources import tables


def days(spark, *rows):
    """Reporting rows as (day of January, asin, price); everything else is NULL."""
    return spark.createDataFrame([tuple({"date": dt.date(2026, 1, d), "asin": a, "product_price_usd": p, "is_prime": True,
                                         "snapshot_timestamp": dt.datetime(2026, 1, d, 6)}.get(c)
                                        for c in schemas.REPORTING_COLUMNS) for d, a, p in rows], schemas.REPORTING)


def test_partitioned_write_makes_few_files(spark, tmp_path):
    df = spark.range(20000).select((F.col("id") % 5).alias("d"), F.col("id")).repartition(8)
    path = str(tmp_path / "t")
    tables.replace_rows(df, path, partition_by=["d"])
    files = spark.read.parquet(path).inputFiles()
    assert len(files) <= 10
