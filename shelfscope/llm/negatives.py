"""Hard negatives: vectors of another label that are near an anchor, but not as near as its positives.

Every vector is stored with its angles to a few reference directions.  The
angle between two vectors lies between the difference and the sum of their
angles to any such direction.  This gives an interval for the cosine and, with
the lengths, for the score.  Only where that interval meets the window of
scores that is asked for are the whole-number scores computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm import vectors as V
from shelfscope.session import stored

DIRECTIONS = 8
SAMPLE_ROWS = 4096
#: Neighbouring vectors whose scores are bounded together.
WINDOW_ROWS = 512
SHARD_ROWS = 16384
TARGET_ROWS = 1024
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
TARGET = ["anchor_id", "positive_id", "positive_score", "label", "low", "high"]


def highest(lengths, gap):
    """The greatest score of vectors with these lengths (multiplied) whose angle is at least ``gap``.

    Like ``lowest`` it leaves room for rounding.
    """
    return lengths * np.cos(np.minimum(gap, np.pi)) + 1e-6 * lengths + 1


def lowest(lengths, reach):
    """The least score of such vectors whose angle is at most ``reach``."""
    return lengths * np.cos(np.minimum(reach, np.pi)) - 1e-6 * lengths - 1


def windows(candidates: DataFrame, directions: np.ndarray) -> DataFrame:
    """Candidates in windows of neighbours, one a row, with their angles to the directions."""
    def build(shard: pa.Table) -> pa.Table:
        rows, nearest, found = V.unpacked(shard["v"]), shard["pivot"].to_numpy(), []
        ids, labels = shard["vec_id"].to_numpy(), shard["label"].to_numpy()
        order = np.lexsort([shard["number"].to_numpy(), nearest])
        for pivot in np.unique(nearest):
            members = order[nearest[order] == pivot]
            for part in np.array_split(members, -(-len(members) // WINDOW_ROWS)):
                angles = V.angles(rows[part], directions)
                found.append({"shard": shard["shard"][0].as_py(), "number": len(found), "pivot": int(pivot),
                              "ids": ids[part].tobytes(), "labels": labels[part].tobytes(),
                              "vectors": rows[part].tobytes(), "angles": angles.tobytes(),
                              "near": angles[:, pivot].min(), "far": angles[:, pivot].max(),
                              "longest": np.linalg.norm(rows[part], axis=1).max()})
        return pa.Table.from_pylist(found)

    return stored(V.in_order(candidates, directions, V.angles, SHARD_ROWS, "shard", ["label"]).groupBy("shard")
                  .applyInArrow(build, "shard long, number long, pivot long, ids binary, labels binary, "
                                       "vectors binary, angles binary, near double, far double, longest double"),
                  "windows")


def first_of_each(target: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each target: highest score, then smallest id."""
    order = np.lexsort([ids, -scores, target])
    starts = np.searchsorted(target[order], target[order])
    return order[np.arange(len(order)) - starts < k]


def target_blocks(targets: DataFrame, directions: np.ndarray, known: tuple, same_label: bool, k: int) -> DataFrame:
    """Targets in blocks of neighbours; the sample raises the least score that can be among a target's first k."""
    def block(group: pa.Table) -> pa.Table:
        rows = V.unpacked(group["v"])
        columns = {c: group[c].to_numpy() for c in TARGET}
        scores = V.products(rows, known[0])
        fits = ((columns["label"][:, None] == known[2]) == same_label) & (columns["anchor_id"][:, None] != known[1])
        fits &= (scores >= columns["low"][:, None]) & (scores <= columns["high"][:, None])
        if scores.shape[1] >= k:
            columns["low"] = np.maximum(columns["low"], np.sort(np.where(fits, scores, V.LONG.min), 1)[:, -k])
        angles = V.angles(rows, directions)
        return pa.table({"block": group["block"][:1], "vectors": [rows.tobytes()],
                         **{c: [x.tobytes()] for c, x in columns.items()}, "least": [float(columns["low"].min())],
                         "reach": [np.linalg.norm(rows, axis=1).max()], "from": [angles.min(0)], "to": [angles.max(0)]})

    binary = ", ".join(f"{c} binary" for c in ("vectors", *TARGET))
    return stored(V.in_order(targets, directions, V.angles, TARGET_ROWS, "block", TARGET).groupBy("block").applyInArrow(
        block, f"block long, {binary}, least double, reach double, `from` array<double>, `to` array<double>"), "targets")


class Targets:
    """A block of targets, each with the first k vectors found for it so far."""

    def __init__(self, block: pa.Table, directions: np.ndarray, same_label: bool, k: int):
        self.anchor, self.positive, self.positive_score, self.label, self.low, self.high = (
            np.frombuffer(block[c][0].as_py(), np.int64) for c in TARGET)
        rows = np.frombuffer(block["vectors"][0].as_py()).reshape(len(self.anchor), -1)
        # An anchor has several targets, but is scored once.
        _, first, self.own = np.unique(self.anchor, return_index=True, return_inverse=True)
        self.rows, self.lengths = rows[first], np.linalg.norm(rows[first], axis=1)
        self.angles = V.angles(self.rows, directions)
        self.same_label, self.k = same_label, k
        self.low, self.last = self.low.copy(), np.full(len(self.anchor), V.LONG.max)
        self.found = tuple(np.empty(0, np.int64) for _ in range(3))

    def add(self, window: dict) -> None:
        ids, labels = (np.frombuffer(window[c], np.int64) for c in ("ids", "labels"))
        rows = np.frombuffer(window["vectors"]).reshape(len(ids), -1)
        angles, lengths = np.frombuffer(window["angles"]).reshape(len(ids), -1), np.linalg.norm(rows, axis=1)
        # First the window as a whole, then each of its vectors.
        apart = np.maximum(angles.min(0) - self.angles, self.angles - angles.max(0)).max(1)
        bound = np.maximum(highest(self.lengths * lengths.max(), np.maximum(apart, 0)), 1)
        some = np.flatnonzero(bound[self.own] >= self.low)
        if not len(some):
            return
        anchors, own = np.unique(self.own[some], return_inverse=True)
        mine, products = self.angles[anchors][:, None], self.lengths[anchors][:, None] * lengths
        gap, total = np.abs(mine - angles).max(2), mine + angles
        most = highest(products, gap)
        least = lowest(products, np.minimum(total, 2 * np.pi - total).min(2))
        fits = (most[own] >= self.low[some, None]) & (least[own] <= self.high[some, None])
        fits &= ((self.label[some, None] == labels) == self.same_label) & (self.anchor[some, None] != ids)
        if not fits.any():
            return
        scored = np.flatnonzero(fits.any(0))
        scores, fits = V.products(self.rows[anchors], rows[scored])[own], fits[:, scored]
        low = self.low[some, None]
        fits &= ((scores > low) | (scores == low) & (ids[scored] <= self.last[some, None])) & (
            scores <= self.high[some, None])
        i, j = np.nonzero(fits)
        target, others, values = (np.concatenate(x) for x in zip(self.found, (some[i], ids[scored][j], scores[i, j])))
        best = first_of_each(target, others, values, self.k)
        self.found = target, others, values = target[best], others[best], values[best]
        full = np.flatnonzero(np.bincount(target, minlength=len(self.anchor)) == self.k)
        ends = np.searchsorted(target, full, side="right") - 1
        self.low[full], self.last[full] = values[ends], others[ends]


def first_matches(targets: DataFrame, candidates: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each target the k best candidates with a score from low to high and the same, or another, label.

    ``targets`` has vec_id, v and the columns of TARGET.  Returns FOUND, with
    the k best of each part of the candidates.
    """
    known = V.sample(candidates, SAMPLE_ROWS, "label")
    directions = V.far_apart(known[0] / np.maximum(np.linalg.norm(known[0], axis=1, keepdims=True), 1), DIRECTIONS)
    parts, blocks = windows(candidates, directions), target_blocks(targets, directions, known, same_label, k)
    ways = blocks.select("block", "least", "reach", F.posexplode(F.arrays_zip("from", "to")).alias("pivot", "way"))
    gap = F.greatest(F.lit(0.0), F.col("near") - F.col("way.to"), F.col("way.from") - F.col("far"))
    lengths = F.col("longest") * F.col("reach")
    bound = lengths * F.greatest(F.cos(F.least(gap, F.lit(np.pi))), F.lit(0.0)) + 1e-6 * lengths + 1
    pairs = stored(parts.join(ways, "pivot").where(bound >= F.col("least")).select("block", "shard", "number"), "pairs")

    def find(block: pa.Table, table: pa.Table) -> pa.Table:
        found = Targets(block, directions, same_label, k)
        for window in table.to_pylist():
            found.add(window)
        target, ids, scores = found.found
        return pa.table({"anchor_id": found.anchor[target], "positive_id": found.positive[target],
                         "positive_score": found.positive_score[target], "vec_id": ids, "score": scores})

    near = pairs.join(parts, ["shard", "number"])
    steps = pairs.select("block", F.col("shard").alias("to_shard")).distinct()
    asked = steps.join(blocks.select("block", "vectors", *TARGET), "block").withColumnRenamed("block", "asked")
    return asked.groupBy("asked", "to_shard").cogroup(near.groupBy("block", "shard")).applyInArrow(find, FOUND)


def ranked(found: DataFrame, k: int, *target: str) -> DataFrame:
    order = Window.partitionBy(*target).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Both tables have vec_id, embedding, an array of numbers, and label, a whole
    number; each component x counts as floor(256 * x), and a score is an inner
    product.  An anchor's positives are the ``positives`` best candidates of
    its label.  The negatives of a positive are the best ``negatives``
    candidates of other labels that score from ``percent[0]`` to ``percent[1]``
    percent of what the positive scores.  Ties go to the smaller vec_id, and a
    row with the anchor's vec_id is neither.  Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score), rank from 1.

    Left out are rows with a null id, label or vector and those with null or
    non-finite components.  Vectors of different lengths are not compared.
    """
    offered = V.finite(candidates.where("label is not null"), F.col("label").cast("long").alias("label"))
    asked = V.finite(anchors.where("label is not null"), F.col("label").cast("long").alias("label"))
    any_score = [F.lit(int(x)).alias(name) for name, x in (("low", V.LONG.min), ("high", V.LONG.max))]

    def mined(own: DataFrame) -> DataFrame:
        others = offered.where(F.size("v") == own.select(F.size("v")).first()[0])
        if others.isEmpty():
            return own.sparkSession.createDataFrame([], FOUND)
        zero = F.lit(0).cast("long")
        targets = own.select("vec_id", "v", F.col("vec_id").alias("anchor_id"), zero.alias("positive_id"),
                             zero.alias("positive_score"), "label", *any_score)
        best = stored(ranked(first_matches(targets, others, positives, True), positives, "anchor_id").select(
            F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score")), "positives")
        low, high = (F.col("positive_score").cast("decimal(38,0)") * p / 100 for p in percent)
        targets = best.join(own, "vec_id").select(
            "vec_id", "v", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score", "label",
            F.ceil(low).cast("long").alias("low"), F.floor(high).cast("long").alias("high")).where("low <= high")
        return first_matches(targets, others, negatives, False)

    found = stored(V.by_length(asked, mined, FOUND), "negatives")
    return ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
