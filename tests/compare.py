"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    """Rows ordered with floats coarsened, so rows equal up to rounding sit together."""
    return tuple((0, "") if v is None else
                 (1, float(f"{v:.6g}")) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def same_rows(got: list[tuple], expected: list[tuple]) -> tuple[list, list]:
    """Rows of each side without a counterpart on the other (floats compared with tolerance)."""
    a, b = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    if len(a) == len(b) and all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
                                for x, y in zip(a, b)):
        return [], []
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements()), list((cb - ca).elements())


def assert_same(df, tables_dir: str, sql: str, max_show: int = 5) -> None:
    cols, expected = rows_of_sql(tables_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df)
    only_spark, only_sql = same_rows(got, expected)
    if only_spark or only_sql:
        raise AssertionError(
            f"{len(got)} spark rows vs {len(expected)} sql rows\n"
            f"only in spark: {only_spark[:max_show]}\nonly in sql: {only_sql[:max_show]}")
