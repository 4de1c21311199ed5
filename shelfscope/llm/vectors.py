"""Vectors as whole numbers, and their exact inner products."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.sequences import numbered

SCALE = 256
#: Larger components count as not finite: their squares would not fit a double.
LARGEST = 1e100
LONG = np.iinfo(np.int64)


def finite(vectors: DataFrame, *columns: str) -> DataFrame:
    """(vec_id, *columns, v) of the rows with an id and a vector of finite numbers, v in double."""
    named = vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), *columns, F.col("embedding").cast("array<double>").alias("v"))
    return named.where(F.forall("v", lambda x: F.coalesce((F.abs(x) < LARGEST) & ~F.isnan(x), F.lit(False))))


def by_length(vectors: DataFrame, compare: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Apply a comparison to the vectors of each length; those of different lengths have no product."""
    lengths = [r[0] for r in vectors.select(F.size("v")).distinct().collect()]
    found = [compare(vectors.where(F.size("v") == n)) for n in sorted(lengths)]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], schema)


def whole(vectors: list | pa.Array) -> np.ndarray:
    """Each component x as floor(256 * x), one row for each vector of the same length."""
    flat = np.array(vectors if isinstance(vectors, list) else vectors.flatten().to_numpy(zero_copy_only=False), float)
    return np.floor(SCALE * flat.reshape(len(vectors), -1))


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors kept as binary doubles, one a row."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray, longest: float | None = None) -> np.ndarray:
    """Inner products of rows that hold whole numbers, exact; those beyond a long are the nearest long.

    ``longest`` is the greatest product of two of their lengths, if known.
    """
    if longest is None:
        longest = float(((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0)) ** 0.5)
    if longest < 2 ** 52:
        return (a @ b.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(a) @ exact(b).T, LONG.min, LONG.max).astype(np.int64)


def sample(vectors: DataFrame, rows: int, *columns: str) -> tuple[np.ndarray, ...]:
    """Whole-number vectors of at most so many rows, drawn by a hash of their id, their ids and other columns."""
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("v", "vec_id", *columns).toArrow()
    return whole(drawn["v"].to_pylist()), *(drawn[c].to_numpy() for c in ("vec_id", *columns))


def far_apart(rows: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` of the rows, each the furthest from those before it."""
    chosen, gaps = [0], np.linalg.norm(rows - rows[0], axis=1)
    while len(chosen) < count and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
    return rows[chosen]


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(rows - p, axis=1) for p in points], 1)


def angles(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles between rows and directions of length one; a right angle for a zero row."""
    lengths = np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
    return np.arccos(np.clip(rows / lengths @ directions.T, -1, 1))


def in_order(vectors: DataFrame, points: np.ndarray, measure: Callable, rows: int, name: str,
             columns: Sequence[str] = ()) -> DataFrame:
    """Sort vectors by their nearest point and how far it is, and cut the sequence every ``rows`` vectors.

    Returns (vec_id, *columns, v, pivot, distance) and the part's number as
    ``name``: v holds the whole numbers as binary, pivot is the number of the
    point that is nearest by ``measure``.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = whole(batch["v"])
                far = measure(found, points)
                yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("vec_id", *columns)} | {
                    "v": [r.tobytes() for r in found], "pivot": far.argmin(1), "distance": far.min(1)})

    kept = "".join(f"{c} {vectors.schema[c].dataType.simpleString()}, " for c in columns)
    placed = vectors.mapInArrow(place, f"vec_id long, {kept}v binary, pivot long, distance double")
    return numbered(placed.withColumn("all", F.lit(0)), "all", ["pivot", "distance", "vec_id"]).withColumn(
        name, F.floor(F.col("number") / rows))
