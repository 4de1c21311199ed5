"""The run ledger: one row per write attempt of a load stage, and the marks it yields.

A stage's mark is the greatest ``logged_at`` of its successful attempts and,
independently, the greatest ``mark_date``; failed attempts never count.  The
marks are two scalars read from a one-row aggregate, then used as literals
so that filters on them reach the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas, settings

SILVER_STAGES = {settings.STAGE_SILVER}


def layer_of(stage: str) -> str:
    return "silver" if stage in SILVER_STAGES else "gold"


@dataclass(frozen=True)
class Mark:
    """Where a stage's last successful load ended; both parts may be None."""
    ts: dt.datetime | None
    day: dt.date | None


def high_water_marks(ledger: DataFrame) -> DataFrame:
    """Per stage present: greatest successful ``logged_at`` and, separately, ``mark_date``."""
    ok = F.col("status") == F.lit(settings.STATUS_SUCCESS)
    return ledger.groupBy("stage").agg(
        F.max(F.when(ok, F.col("logged_at"))).alias("mark_ts"),
        F.max(F.when(ok, F.col("mark_date"))).alias("mark_date"),
    )


def stage_mark(ledger: DataFrame, stage: str) -> Mark:
    ok = (F.col("stage") == F.lit(stage)) & (F.col("status") == F.lit(settings.STATUS_SUCCESS))
    row = ledger.where(ok).agg(F.max("logged_at").alias("ts"), F.max("mark_date").alias("day")).first()
    return Mark(row["ts"], row["day"])


def after_mark(rows: DataFrame, mark: Mark, ts_column: str = "run_timestamp",
               day_column: str | None = "date") -> DataFrame:
    """Rows strictly after the mark's time and on or after its day; everything without a mark."""
    if mark.ts is None:
        return rows
    cond = F.col(ts_column) > F.lit(mark.ts)
    if day_column is not None and mark.day is not None:
        cond = cond & (F.col(day_column) >= F.lit(mark.day))
    return rows.where(cond)


def ledger_entry(spark: SparkSession, stage: str, status: str, logged_at: dt.datetime | None,
                 mark_date: dt.date | None, total_records: int) -> DataFrame:
    return spark.createDataFrame(
        [(stage, layer_of(stage), status, logged_at, mark_date, int(total_records))],
        schemas.LOAD_LEDGER)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
