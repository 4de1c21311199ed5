"""Near-duplicate vectors by cosine similarity, with an epsilon grid order join.

Vectors of length one whose cosine is at least c lie within the distance
epsilon = sqrt(2 - 2c).  They are sorted by the cells that they fall in on a
grid of that width over their leading principal directions, and the sequence
is cut into intervals.  Two intervals are joined by splitting them into halves
again and again; halves whose bounding boxes lie further apart than epsilon
are skipped, and the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.vectors import by_length
from shelfscope.session import read_table, stored

MIN_COSINE = 0.9
#: Leading principal directions that order the vectors and bound the intervals.
DIRECTIONS = 8
#: Vectors, drawn by a hash of their id, from which the directions are found.
FIT_ROWS = 4096
INTERVAL_ROWS = 4096
LEAF_ROWS = 512
LINKS = "vec_id long, n long, other long"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of the vectors that have a cosine with others.

    Left out are null and zero vectors and those with null or non-finite
    components.
    """
    named = vectors.where("vec_id is not null and embedding is not null").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v"))
    return named.where(
        F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, count: int, fit_rows: int) -> np.ndarray:
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).select("v").toPandas()["v"]
    rows = unit(np.array(drawn.tolist()))
    return np.linalg.svd(rows - rows.mean(0), full_matrices=False)[2][:count].T


def intervals(vectors: DataFrame, directions: np.ndarray, epsilon: float, rows: int) -> DataFrame:
    """Sort vectors in epsilon grid order and cut the sequence every ``rows`` vectors.

    Returns (interval, ids, vectors, low, high): ids and unit vectors as
    binary, and the bounds of the interval along each direction.
    """
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = unit(np.array(batch["v"].tolist()))
                yield pd.DataFrame({"vec_id": batch["vec_id"], "unit": [v.tobytes() for v in found],
                                    "cells": np.floor(found @ directions / epsilon).astype(int).tolist()})

    ordered = stored(
        vectors.mapInPandas(cells, "vec_id long, unit binary, cells array<int>").orderBy("cells", "vec_id")
        .select("vec_id", "unit", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "ordered")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("before"))

    def block(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(group["unit"]))
        along = found.reshape(len(group), -1) @ directions
        return pd.DataFrame({"interval": [key[0]], "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [found.tobytes()], "low": [along.min(0)], "high": [along.max(0)]})

    numbered = ordered.join(starts, "part").select(
        ((F.col("before") + F.col("place")) / rows).cast("long").alias("interval"), "vec_id", "unit")
    return stored(numbered.groupBy("interval").applyInPandas(
        block, "interval long, ids binary, vectors binary, low array<double>, high array<double>"), "intervals")


def near_intervals(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b), a <= b, of intervals whose bounding boxes come within epsilon.

    They are found by the grid cells that they cover in the first direction.
    """
    def covering(name: str, reach: int) -> DataFrame:
        first, last = (F.floor(F.col(c)[0] / epsilon) for c in ("low", "high"))
        return blocks.select(F.col("interval").alias(name), F.col("low").alias(f"low_{name}"),
                             F.col("high").alias(f"high_{name}"),
                             F.explode(F.sequence(first - reach, last + reach)).alias("cell"))

    apart = F.aggregate(F.zip_with(
        F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x * x)
    return covering("a", 0).join(covering("b", 1), "cell").where(
        (F.col("a") <= F.col("b")) & (apart <= epsilon ** 2 + 1e-9)).select("a", "b").distinct()


class IntervalJoin:
    """All links between two intervals, kept as counts and a few connecting links."""

    def __init__(self, ids: tuple, vectors: tuple, directions: np.ndarray, min_cosine: float):
        self.ids, self.vectors, self.min_cosine = ids, vectors, min_cosine
        self.along = [v @ directions for v in vectors]
        self.reach = 2 - 2 * min_cosine + 1e-9
        self.counts = [np.zeros(len(i), np.int64) for i in ids]
        self.labels = [i.copy() for i in ids]
        self.links: list[np.ndarray] = []

    def join(self, a: slice, b: slice, same: bool) -> None:
        """Join rows ``a`` of the first interval with rows ``b`` of the second."""
        if not same:
            x, y = self.along[0][a], self.along[1][b]
            gaps = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
            if gaps @ gaps > self.reach:
                return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF_ROWS:
            self.compare(a, b, same)
            return
        halves = [[s] if s.stop - s.start <= LEAF_ROWS else
                  [slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)] for s in (a, b)]
        for i, x in enumerate(halves[0]):
            for j, y in enumerate(halves[1]):
                if not same or i <= j:
                    self.join(x, y, same and i == j)

    def compare(self, a: slice, b: slice, same: bool) -> None:
        near = self.vectors[0][a] @ self.vectors[1][b].T >= self.min_cosine
        if same:
            near = np.triu(near, 1)
        rows, columns = near.sum(1), near.sum(0)
        if not rows.any():
            return
        self.counts[0][a] += rows
        self.counts[1][b] += columns
        i, j = np.flatnonzero(rows) + a.start, np.flatnonzero(columns) + b.start
        near = near[np.ix_(i - a.start, j - b.start)]
        while True:
            # The smallest label spreads along the links; each change is kept as a link.
            left = np.minimum(self.labels[0][i], np.where(near, self.labels[1][j], np.iinfo(np.int64).max).min(1))
            self.relabel(0, i, left)
            right = np.minimum(self.labels[1][j], np.where(near, left[:, None], np.iinfo(np.int64).max).min(0))
            if not self.relabel(1, j, right):
                return

    def relabel(self, side: int, rows: np.ndarray, new: np.ndarray) -> bool:
        old = self.labels[side][rows]
        changed = old != new
        self.links.append(np.unique(np.column_stack([old, new])[changed], axis=0))
        self.labels[side][rows] = new
        return bool(changed.any())


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, interval_rows: int = INTERVAL_ROWS) -> DataFrame:
    """Compare all vectors with each other and group those that are linked.

    ``vectors`` has vec_id and embedding, an array of numbers; other columns
    are ignored.  Returns (vec_id, n_links, component_id) for every row: how
    many other vectors have a cosine of at least ``min_cosine`` with it, and
    the smallest vec_id reachable by such links, itself included.  Vectors
    without a cosine (see ``usable``) and rows without a vec_id have no links.
    Equal vectors are linked; those of different lengths are not compared.  vec_id should be unique; the links of rows that
    share one are added up.
    """
    everything = vectors.select("vec_id")
    found = by_length(usable(vectors), lambda valid: links(valid, min_cosine, interval_rows), LINKS)
    counts = stored(found.groupBy("vec_id").agg(F.sum("n").alias("n")), "link_counts")
    groups = connected_components(found.where("other is not null"), "vec_id", "other")
    return everything.join(counts, "vec_id", "left").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def links(valid: DataFrame, min_cosine: float, interval_rows: int) -> DataFrame:
    """For vectors of one length: how many links each has, and links that connect each group (other)."""
    epsilon = float(np.sqrt(2 - 2 * min_cosine))
    directions = principal_directions(valid, DIRECTIONS, FIT_ROWS)
    blocks = intervals(valid, directions, epsilon, interval_rows)

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = tuple(np.frombuffer(x, np.int64) for x in (row.ids_a, row.ids_b))
                found = IntervalJoin(ids, tuple(
                    np.frombuffer(x).reshape(len(i), -1) for x, i in zip((row.vectors_a, row.vectors_b), ids)),
                    directions, min_cosine)
                found.join(slice(0, len(ids[0])), slice(0, len(ids[1])), row.a == row.b)
                for side in (0, 1):
                    linked = found.counts[side] > 0
                    yield pd.DataFrame({"vec_id": ids[side][linked], "n": found.counts[side][linked], "other": None})
                if found.links:
                    links = np.unique(np.concatenate(found.links), axis=0)
                    yield pd.DataFrame({"vec_id": links[:, 0], "n": 0, "other": links[:, 1]})

    sides = [blocks.select(F.col("interval").alias(s), F.col("ids").alias(f"ids_{s}"),
                           F.col("vectors").alias(f"vectors_{s}")) for s in ("a", "b")]
    pairs = stored(near_intervals(blocks, epsilon), "near_intervals")
    return stored(pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(joined, LINKS), "near_vectors")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, and whether it is its group's first."""
    return near_vectors(read_table(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
