"""Landed files: headers that differ between files, and lines that are not readable JSON."""

import datetime as dt

import pytest
from shelfscope.sources import captures

DAY = dt.date(2026, 1, 2)


def land(root, day, name, text):
    folder = root / f"ingestion_date={day}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)


def test_csv_values_follow_the_header_of_their_file(spark, tmp_path):
    # Made-up listings, for the test only.
    land(tmp_path, DAY, "a.csv", '"asin","product_title","page"\n"A1","Mug, ""blue""\nlarge","1"\n')
    land(tmp_path, DAY, "b.csv", '"shelf_note","page","asin"\n"x","2","A2"\n"x",,"A3"\n')
    land(tmp_path, dt.date(2026, 1, 3), "c.csv", '"page","asin"\n"","A4"\n')
    rows = captures.read_csv_listings(spark, str(tmp_path))
    got = {r.asin: (r.page, r.product_title, r.ingestion_date.day) for r in rows.collect()}
    assert got == {"A1": ("1", 'Mug, "blue"\nlarge', 2), "A2": ("2", None, 2), "A3": (None, None, 2),
                   "A4": ("", None, 3)}
    assert "shelf_note" not in rows.columns
    assert [r.asin for r in captures.read_csv_listings(spark, str(tmp_path), start=dt.date(2026, 1, 3)).collect()] \
        == ["A4"]


def test_no_csv_files_give_no_rows(spark, tmp_path):
    assert captures.read_csv_listings(spark, str(tmp_path)).count() == 0
