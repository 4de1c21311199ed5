"""A manifest of a dataset: Merkle trees over its rows, with a proof for each row.

Rows are the leaves of one tree per group, and the roots of these trees are the
leaves of a last one, whose root stands for the whole dataset.  Each run of two
nodes becomes the SHA-256 of their joined hex digests; a last node without a
partner is hashed alone.

The nodes are kept in a log in postorder.  A builder takes an aligned run of
leaves and writes each node when it is complete.  Where a node stands then
follows from the sizes of the subtrees before it, so a proof finds its siblings
by their positions.  The roots of one tier of runs are the leaves of the next.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.sequences import numbered
from shelfscope.session import stored

#: A builder takes 2 ** RUN_HEIGHT leaves.
RUN_HEIGHT = 9
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_STEP = "array<struct<before string, after string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values, each as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def position(level: int, node: int, leaves: int) -> int:
    """Place in the log of a node: ``level`` steps above the leaves, the ``node``-th there from 0."""
    first = node << level
    below = min(1 << level, leaves - first)
    own = sum(-(-below >> step) for step in range(level + 1))
    return 2 * first - first.bit_count() + own - 1


def run_log(digests: list[str], height: int) -> list[str]:
    """The nodes over a run of leaves up to ``height``, in the order in which they are complete."""
    log: list[str] = []
    for number, digest in enumerate(digests):
        log.append(digest)
        for level in range(height):
            node = number >> level
            if node % 2 == 0 and number < len(digests) - 1:
                break
            before = log[position(level, node - 1, len(digests))] if node % 2 else ""
            log.append(sha256((before + log[-1]).encode()).hexdigest())
    return log


def run_height(leaves: int) -> int:
    """Levels above a run's leaves, in a tree of so many leaves."""
    return min(RUN_HEIGHT, (leaves - 1).bit_length())


def tree_log(leaves: DataFrame) -> list[DataFrame]:
    """Build the trees over (tree, number, group_rows, digest); returns the log's tiers, lowest first.

    Each tier has a row for each run: (tree, number, group_rows, nodes, digest),
    where nodes is the run's log and digest its root, a leaf of the next tier.
    """
    def build(run: pa.Table) -> pa.Table:
        run = run.sort_by("number")
        size = run["group_rows"][0].as_py()
        log = run_log(run["digest"].to_pylist(), run_height(size))
        return pa.table({"tree": run["tree"][:1], "number": [run["number"][0].as_py() >> RUN_HEIGHT],
                         "group_rows": [-(-size >> RUN_HEIGHT)], "nodes": [log], "digest": [log[-1]]})

    tiers: list[DataFrame] = []
    while not tiers or (tiers[-1].agg(F.max("group_rows")).first()[0] or 0) > 1:
        runs = (tiers[-1] if tiers else leaves).select("tree", "number", "group_rows", "digest")
        tiers.append(stored(runs.groupBy("tree", F.shiftright("number", RUN_HEIGHT).alias("run")).applyInArrow(
            build, "tree string, number long, group_rows long, nodes array<string>, digest string"), "tree_log"))
    return tiers


def with_paths(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add to leaves the siblings on their way to the root, read from the log.

    ``above`` has a row for each tree: (tree, above), a struct with what all its
    leaves share: the path above the tree's root, and other values.
    """
    first, *rest = tiers
    runs = with_paths(first, rest, above) if rest else first.join(above, "tree")
    runs = runs.select("tree", "number", "group_rows", "nodes", "above")

    def read(run: pa.Table, log: pa.Table) -> pa.Table:
        nodes, shared = log["nodes"][0].as_py(), log["above"][0].as_py()
        size, first_leaf = run["group_rows"][0].as_py(), log["number"][0].as_py() << RUN_HEIGHT
        count = min(size - first_leaf, 1 << RUN_HEIGHT)
        number = run["number"].to_numpy() - first_leaf
        steps = {"before": [], "after": []}
        for level in range(run_height(size)):
            ends = range(-(-count >> level))
            siblings = [nodes[position(level, n ^ 1, count)] if n ^ 1 in ends else "" for n in ends]
            own, right = np.array(siblings, object)[number >> level], (number >> level) % 2 == 1
            steps["before"].append(np.where(right, own, ""))
            steps["after"].append(np.where(right, "", own))
        for side, found in steps.items():
            found += [np.full(len(number), step[side], object) for step in shared["path"]]
        height = len(steps["before"])
        path = pa.ListArray.from_arrays(
            pa.array(np.arange(len(number) + 1) * height, pa.int32()),
            pa.StructArray.from_arrays([pa.array(np.stack(f, 1).ravel() if f else [], pa.string())
                                        for f in steps.values()], list(steps)))
        constants = [pa.array([shared[name]] * len(number), pa.string()) for name in ("subroot", "root")]
        return run.drop(["run"]).append_column("above", pa.StructArray.from_arrays(
            [path, *constants], ["path", "subroot", "root"]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return leaves.withColumn("run", F.shiftright("number", RUN_HEIGHT)).groupBy("tree", "run").cogroup(
        runs.groupBy("tree", "number")).applyInArrow(
        read, f"{schema}, above struct<path {_STEP}, subroot string, root string>")


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Prove each row's place in a dataset.

    ``leaf`` names the column with a row's digest (see ``row_digest``).  The
    rows of each value of ``group`` (null is one) form a tree, ascending by
    ``order``, nulls first, then by digest; the trees ascend by group, null
    first, by UTF-8 bytes.  Keeps all columns and adds subroot, the root of the
    row's tree; root, that of the dataset; and path, for each step up to the
    root the siblings before and after the node (empty text: none).  Columns of
    these names are replaced.  Repeated rows are leaves of their own.
    """
    kept = [f"row.`{c}`" for c in rows.columns if c not in ("subroot", "root", "path")]
    named = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                        F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    leaves = stored(numbered(named, "tree", ["place", "digest"]).drop("place"), "leaves")
    tiers = tree_log(leaves)
    trees = numbered(tiers[-1].select("tree", "digest", F.lit("").alias("all")), "all", ["tree"])
    trees = stored(trees.select(F.col("all").alias("tree"), F.col("tree").alias("name"), "number", "group_rows",
                                "digest"), "subroots")
    last = tree_log(trees)
    top = last[-1].select("tree", F.struct(F.lit([]).cast(_STEP).alias("path"), F.lit("").alias("subroot"),
                                           F.col("digest").alias("root")).alias("above"))
    above = with_paths(trees, last, top).select(F.col("name").alias("tree"), F.struct(
        "above.path", F.col("digest").alias("subroot"), "above.root").alias("above"))
    return with_paths(leaves, tiers, stored(above, "above")).select(*kept, "above.subroot", "above.root", "above.path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verified_documents(docs: DataFrame) -> DataFrame:
    """Check documents as they were received against the manifest of the originals.

    ``docs`` has doc_id, source, lang, n_chars and text, all of which may be
    null, and ``received``, a struct of the same fields.  There is a tree for
    each language.  Returns (doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified): folded_root follows from the received document and
    the siblings of the original, and verified tells if it is the root.
    """
    leaves = stored(docs.select(
        "doc_id", "lang", row_digest(*[F.col(c) for c in DOCUMENT_FIELDS]).alias("leaf"),
        row_digest(*[F.col(f"received.{c}") for c in DOCUMENT_FIELDS]).alias("received")), "digests")
    return manifest(leaves, "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
