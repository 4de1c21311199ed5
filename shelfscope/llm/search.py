"""Exact search for the vectors with the highest inner products, in an M-tree.

The tree's upper nodes are pivots, its lower ones are pages of neighbouring
vectors, stored with a centre, a covering radius, the centre's distance to its
pivot, and the distance of each vector to the centre.  By the triangle
inequality these distances bound how near a query can come to a page or a
vector, and with the norms this bounds the inner product.  Each query takes its
pages in the order of their bounds and stops when no bound reaches its best
results; most distances are never computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm import vectors as V
from shelfscope.session import read_table, stored

PIVOTS = 64
#: Vectors from which the pivots and the first bound of each query are taken.
SAMPLE_ROWS = 4096
PAGE_ROWS = 512
#: Vectors whose pages are built, and later searched, in one step.
SHARD_ROWS = 16384
QUERY_ROWS = 512
RESULT = "query_id long, vec_id long, score long"


def reach(squares, gap):
    """The highest inner product of vectors whose squared lengths sum to ``squares``, ``gap`` apart.

    A little is added, so that rounding never hides a result.
    """
    return (squares - gap * gap) / 2 + 1e-9 * squares + 0.5


def halves(rows: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
    """Split rows between two that lie far apart, again and again, into pages."""
    if len(members) <= PAGE_ROWS:
        yield members
        return
    own = rows[members]
    one = own[np.linalg.norm(own - own.mean(0), axis=1).argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    order = np.argsort(own @ (other - one), kind="stable")
    for part in np.array_split(order, 2):
        yield from halves(rows, members[part])


def tree_pages(candidates: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The pages of the tree, one a row."""
    def build(shard: pa.Table) -> pa.Table:
        rows, ids, nearest = V.unpacked(shard["v"]), shard["vec_id"].to_numpy(), shard["pivot"].to_numpy()
        pages = []
        parts = (part for p in np.unique(nearest) for part in halves(rows, np.flatnonzero(nearest == p)))
        for members in parts:
            own, pivot = rows[members], int(nearest[members[0]])
            centre = own[np.linalg.norm(own - own.mean(0), axis=1).argmin()]
            apart = np.linalg.norm(own - centre, axis=1)
            pages.append({
                "pivot": pivot, "shard": shard["shard"][0].as_py(), "page": len(pages), "ids": ids[members].tobytes(),
                "vectors": own.tobytes(), "centre": centre.tobytes(), "apart": apart.tobytes(),
                "radius": apart.max(), "parent": np.linalg.norm(centre - pivots[pivot]),
                "square": (own * own).sum(1).max()})
        return pa.Table.from_pylist(pages)

    return stored(V.in_order(candidates, pivots, V.distances, SHARD_ROWS, "shard").groupBy("shard").applyInArrow(
        build, "pivot long, shard long, page long, ids binary, vectors binary, centre binary, apart binary, "
               "radius double, parent double, square double"), "tree_pages")


def query_blocks(queries: DataFrame, pivots: np.ndarray, known: tuple[np.ndarray, np.ndarray], k: int) -> DataFrame:
    """Queries that lie near each other, in blocks.

    ``least`` is what each query's results score at least, judging by the
    sample; near and far bound the distances of the block to each pivot.
    """
    def block(group: pa.Table) -> pa.Table:
        rows, ids = V.unpacked(group["v"]), group["vec_id"].to_numpy()
        scores = np.where(ids[:, None] == known[1], V.LONG.min, V.products(rows, known[0]))
        least = np.sort(scores, 1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), V.LONG.min)
        far = V.distances(rows, pivots)
        return pa.table({
            "block": group["block"][:1], "ids": [ids.tobytes()],
            "vectors": [rows.tobytes()], "least": [least.tobytes()], "lowest": [float(least.min())],
            "square": [(rows * rows).sum(1).max()], "near": [far.min(0)], "far": [far.max(0)]})

    return stored(V.in_order(queries, pivots, V.distances, QUERY_ROWS, "block").groupBy("block").applyInArrow(
        block, "block long, ids binary, vectors binary, least binary, lowest double, square double, "
               "near array<double>, far array<double>"), "query_blocks")


class Pages:
    """Some pages of the tree, searched for one query at a time."""

    def __init__(self, table: pa.Table, pivots: np.ndarray):
        self.pivots = pivots
        self.pivot, self.parent, self.radius, self.square = (
            table[c].to_numpy() for c in ("pivot", "parent", "radius", "square"))
        self.centres = V.unpacked(table["centre"])
        self.ids = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
        self.rows = [np.frombuffer(x).reshape(len(i), -1) for x, i in zip(table["vectors"].to_pylist(), self.ids)]
        self.apart = [np.frombuffer(x) for x in table["apart"].to_pylist()]
        self.squares = [(r * r).sum(1) for r in self.rows]

    def best(self, own: int, query: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than ``own`` that score ``least`` or more."""
        square, ids, scores = query @ query, np.empty(0, np.int64), np.empty(0, np.int64)
        to_pivot = np.linalg.norm(self.pivots - query, axis=1)[self.pivot]
        gaps = np.maximum(np.abs(to_pivot - self.parent) - self.radius, 0)
        queue = [(-bound, page, -1.0) for page, bound in enumerate(reach(square + self.square, gaps).tolist())]
        heapify(queue)
        while queue and -queue[0][0] >= least:
            bound, page, to_centre = heappop(queue)
            if to_centre < 0:
                # So far only bounded by its parent: look again with its own distance.
                to_centre = float(np.linalg.norm(self.centres[page] - query))
                closer = reach(square + self.square[page], max(to_centre - self.radius[page], 0.0))
                heappush(queue, (max(bound, -closer), page, to_centre))
                continue
            near = reach(square + self.squares[page], to_centre - self.apart[page]) >= least
            near &= self.ids[page] != own
            ids = np.concatenate([ids, self.ids[page][near]])
            longest = (square * self.square[page]) ** 0.5
            scores = np.concatenate([scores, V.products(query[None], self.rows[page][near], longest)[0]])
            order = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[order], scores[order]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
        return ids[scores >= least], scores[scores >= least]


def search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``best_vectors`` for vectors of one length."""
    known = V.sample(candidates, SAMPLE_ROWS)
    if not len(known[1]):
        return queries.sparkSession.createDataFrame([], RESULT)
    pivots = V.far_apart(known[0], PIVOTS)
    pages, blocks = tree_pages(candidates, pivots), query_blocks(queries, pivots, known, k)

    ways = blocks.select("block", "lowest", F.col("square").alias("longest"),
                         F.posexplode(F.arrays_zip("near", "far")).alias("pivot", "way"))
    gap = F.greatest(F.lit(0.0), F.col("way.near") - F.col("parent") - F.col("radius"),
                     F.col("parent") - F.col("radius") - F.col("way.far"))
    pairs = stored(pages.join(ways, "pivot").where(
        reach(F.col("longest") + F.col("square"), gap) >= F.col("lowest")).select(
        "block", "shard", "page"), "near_pages")

    def find(key: tuple, block: pa.Table, table: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if len(block) and len(table):
            part = Pages(table, pivots)
            ids, least = (np.frombuffer(block[c][0].as_py(), np.int64) for c in ("ids", "least"))
            rows = np.frombuffer(block["vectors"][0].as_py()).reshape(len(ids), -1)
            for own, row, bound in zip(ids.tolist(), rows, least.tolist()):
                others, scores = part.best(own, row, bound, k)
                found.append((np.full(len(others), own), others, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    near = pairs.join(pages, ["shard", "page"])
    steps = pairs.select("block", F.col("shard").alias("to_shard")).distinct()
    asked = steps.join(blocks.select("block", "ids", "vectors", "least"), "block").withColumnRenamed("block", "asked")
    return asked.groupBy("asked", "to_shard").cogroup(near.groupBy("block", "shard")).applyInArrow(find, RESULT)


def best_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the k candidates with the highest inner product, exactly.

    Both tables have vec_id and embedding, an array of numbers; each component
    x counts as floor(256 * x).  A row is no result of a query with its own
    vec_id.  Returns (query_id, rank, vec_id, score), rank from 1, ties to the
    smaller vec_id; fewer rows if there are fewer candidates.  Left out are
    rows without an id, null vectors and those with null or non-finite
    components.  Vectors of different lengths are not compared.  A vec_id that
    repeats among the candidates can take several ranks; queries that share one
    are searched together.
    """
    asked, offered = V.finite(queries), V.finite(candidates)
    found = stored(V.by_length(asked, lambda rows: search(
        rows, offered.where(F.size("v") == rows.select(F.size("v")).first()[0]), k), RESULT), "found")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return best_vectors(embeddings.where("vec_id % 50 = 0"), embeddings)
