"""Audited writes: write a batch, then log the attempt in the run ledger.

The ledger is an append-only Parquet table.  A successful write logs the
batch's row count and its new mark (greatest run time, and for silver the
greatest landing day); an empty batch logs success with 0 rows and keeps the
previous mark; a failing write logs ``failed`` with 0 rows and re-raises.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas, settings
from shelfscope.plans import ledger as L
from shelfscope.sources import tables

log = logging.getLogger(__name__)


@dataclass
class Ledger:
    """Run ledger: rows recorded before (read-only) plus rows this deployment appends.

    The rows of each layer lie in a folder of their own, so that they can be a table each.
    """
    spark: SparkSession
    path: str
    earlier: DataFrame | None = None
    written: bool = False
    _marks: dict | None = None

    def rows(self) -> DataFrame:
        if not self.written:
            own = self.spark.createDataFrame([], schemas.LOAD_LEDGER)
        else:
            own = tables.read_store(self.spark, self.path, schemas.LOAD_LEDGER)
        return own if self.earlier is None else self.earlier.unionByName(own)

    def mark(self, stage: str) -> L.Mark:
        """The stage's mark; those of all stages are read together, once per ledger change."""
        if self._marks is None:
            self._marks = {r["stage"]: L.Mark(r["mark_ts"], r["mark_date"])
                           for r in L.high_water_marks(self.rows()).collect()}
        return self._marks.get(stage, L.Mark(None, None))

    def append(self, entry: DataFrame) -> None:
        (entry.withColumn("ledger", F.col("layer")).coalesce(1)
         .write.mode("append").partitionBy("ledger").parquet(self.path))
        self.written = True
        self._marks = None

    def appended(self) -> DataFrame:
        if not self.written:
            return self.spark.createDataFrame([], schemas.LOAD_LEDGER)
        return tables.read_store(self.spark, self.path, schemas.LOAD_LEDGER)


def audited_write(ledger: Ledger, stage: str, write: Callable[[], dict],
                  previous: L.Mark) -> DataFrame:
    """Run ``write`` (returning rows written and maxima) and log the attempt.

    ``write`` returns ``rows`` (rows written) and ``max_run_timestamp`` (the
    latest run it processed, None when it processed nothing); the mark moves
    only when something was processed.  Returns the appended ledger row.
    On error the ``failed`` row is logged and the error re-raised, so no
    mark moves.
    """
    spark = ledger.spark
    try:
        stats = write()
    except Exception:
        now = L.now_utc()
        ledger.append(L.ledger_entry(spark, stage, settings.STATUS_FAILED, now, now.date(), 0))
        log.exception("load stage %s failed", stage)
        raise
    rows = int(stats.get("rows") or 0)
    logged_at = stats.get("max_run_timestamp")
    if logged_at is None:
        # Nothing was processed: keep the previous mark.
        logged_at, mark_date = previous.ts, previous.day
    elif stage == settings.STAGE_SILVER:
        mark_date = stats.get("max_date")
    else:
        mark_date = logged_at.date()
    entry = L.ledger_entry(spark, stage, settings.STATUS_SUCCESS, logged_at, mark_date, rows)
    ledger.append(entry)
    return entry
