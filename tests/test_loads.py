"""Incremental loads: marks, audited writes, reruns, restarts and the whole chain."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfscope import schemas, session
from shelfscope.jobs import common, loads
from shelfscope.plans import ledger as L
from shelfscope.plans.loads import Deployment
from tests.compare import rows_of_spark


def ledger_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LOAD_LEDGER)


def test_marks_ignore_failures_and_are_independent(spark):
    d = dt.datetime
    rows = [("s", "silver", "success", d(2026, 1, 2), dt.date(2026, 1, 5), 3),
            ("s", "silver", "success", d(2026, 1, 3), dt.date(2026, 1, 4), 3),
            ("s", "silver", "success", d(2026, 1, 3), dt.date(2026, 1, 4), 3),
            ("s", "silver", "failed", d(2026, 2, 1), dt.date(2026, 2, 1), 0),
            ("s", "silver", "Success", d(2026, 3, 1), dt.date(2026, 3, 1), 0),
            ("f", "gold", "failed", d(2026, 2, 1), dt.date(2026, 2, 1), 0)]
    marks = {r.stage: (r.mark_ts, r.mark_date) for r in L.high_water_marks(ledger_df(spark, rows)).collect()}
    assert marks == {"s": (d(2026, 1, 3), dt.date(2026, 1, 5)), "f": (None, None)}
    assert L.stage_mark(ledger_df(spark, rows), "f") == L.Mark(None, None)


def test_silver_load_rerun_and_restart(spark, sf001):
    dep = common.deployment(spark, sf001, "silver-test")
    mark, name, batch = dep.silver_batch()
    dep.write_silver(name, batch)          # data written, ledger row never logged
    first = dep.load_silver().count()
    again = dep.load_silver().count()
    assert again == 0 and first > 0
    stored = dep.silver().where(F.col("run_timestamp") > F.lit(mark.ts)).count()
    assert stored == first
    ledger = dep.ledger.appended().orderBy(F.col("total_records").desc()).collect()
    assert [(r.status, r.total_records) for r in ledger] == [("success", first), ("success", 0)]
    assert ledger[0].logged_at == ledger[1].logged_at and ledger[0].mark_date == ledger[1].mark_date


def test_declare_tables_rerun_keeps_rows(spark, sf001):
    from shelfscope.sources import catalog
    dep = common.deployment(spark, sf001, "declare-test")
    names = catalog.Namespaces.unique(dep.root)
    catalog.declare(spark, names)
    assert spark.table(f"{names.gold}.fact_product_snapshot").count() == 0
    catalog.load_ledgers(spark, names, common.ledger(spark, sf001))
    catalog.declare(spark, names)
    ledger = common.ledger(spark, sf001)
    for layer, ns in (("silver", names.silver), ("gold", names.gold)):
        table = f"{ns}.{layer}_ledger"
        assert Counter(map(tuple, spark.table(table).collect())) == \
            Counter(map(tuple, ledger.where(F.col("layer") == layer).collect()))
    cols = loads.declare_tables(spark, sf001).collect()
    silver_date = [c for c in cols if c.table_name == "silver_products" and c.column_name == "date"][0]
    assert silver_date.is_partition and silver_date.ordinal == 22


def test_calendar_refuses_captures_outside_span(spark, sf001):
    with pytest.raises(ValueError):
        loads.date_dimension(spark, sf001, start=dt.date(2026, 2, 1))


def test_scheduled_root_resumes_from_its_own_ledger(spark, sf001, tmp_path):
    from shelfscope.plans.loads import Deployment
    root = str(tmp_path / "deployment")
    loads.run_chain(Deployment(spark, root, common.sources(spark, sf001)))
    again = Deployment(spark, root, common.sources(spark, sf001))
    before = again.silver().count()
    loads.run_chain(again)
    rows = again.ledger.appended().collect()
    assert len(rows) == 10
    assert sorted(r.total_records for r in rows)[:5] == [0] * 5
    assert again.silver().count() == before


class Stopped(Exception):
    """Stands for a process that ends before it can log a load."""


def _stop_before_logging(dep, monkeypatch, load):
    def stop(entry):
        raise Stopped
    with monkeypatch.context() as patch:
        patch.setattr(dep.ledger, "append", stop)
        with pytest.raises(Stopped):
            load()


def _until(sources, run):
    """The sources as they were when only captures up to a run had landed."""
    return replace(sources, pages=sources.pages.where(F.col("metadata.run_timestamp") <= run),
                   csv_rows=sources.csv_rows.where(F.col("run") <= run))


def test_silver_retry_after_another_page_landed(spark, sf001, monkeypatch):
    """The later page moves a listing to another day; no row of the first attempt stays."""
    everything = common.sources(spark, sf001)
    late = F.col("ingestion_date") > F.to_date(F.substring("metadata.run_timestamp", 1, 10))
    dep = Deployment(spark, session.new_store(spark, "late-page"),
                     replace(everything, pages=everything.pages.where(late), csv_rows=everything.csv_rows.limit(0)),
                     fresh=True)
    _stop_before_logging(dep, monkeypatch, dep.load_silver)
    dep.sources = everything
    dep.load_silver()
    clean = Deployment(spark, session.new_store(spark, "clean"), everything, fresh=True)
    clean.load_silver()
    assert Counter(rows_of_spark(dep.silver())) == Counter(rows_of_spark(clean.silver()))
    assert dep.silver().groupBy("asin", "search_term", "run_timestamp").count().where("count > 1").count() == 0
