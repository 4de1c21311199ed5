"""Numbering rows in order without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import stored


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Number the rows of each group 0, 1, 2 and so on in ascending order.

    Adds ``number`` and ``group_rows``, the size of the group.  ``group`` must
    not be null.  Rows that tie in ``order`` are numbered as they are stored.
    Spark sorts all rows by range, so a large group or a frequent value is
    spread over many tasks; only the counts of each task are brought together.
    """
    placed = stored(
        rows.withColumn("_row", F.monotonically_increasing_id()).orderBy(group, *order, "_row").drop("_row")
        .withColumns({"_task": F.spark_partition_id(),
                      "_place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), "placed")
    tasks = placed.groupBy(group, "_task").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = tasks.select(group, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                          F.sum("_n").over(whole).alias("group_rows"))
    return placed.join(starts, [group, "_task"]).withColumn(
        "number", F.col("_place") + F.col("_shift")).drop("_task", "_place", "_shift")
