from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, paths):
    """Join runs of two until one node remains; notes each member's siblings on the way."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for run in runs:
            for i, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
        nodes = [(digest("".join(d for d, _ in run)), [m for _, ms in run for m in ms]) for run in runs]
    return nodes[0]


def proofs(rows):
    """Sorted (leaf, subroot, root, path) of all rows, by plain recursion."""
    trees, paths, subroots = {}, [[] for _ in rows], []
    for i, row in enumerate(rows):
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row), i))
    for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode())):
        subroots.append(climb([(d, [i]) for _, _, d, i in sorted(trees[lang])], paths))
    root = climb(subroots, paths)[0]
    return sorted((leaf(rows[i]), subroot, root, paths[i]) for subroot, members in subroots for i in members)


def found(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({
        "leaf": manifest.row_digest(*[F.col(c) for c in manifest.DOCUMENT_FIELDS]),
        "root": F.lit(5), "tree": F.lit(None).cast("double"), "run": F.lit("x"), "number": F.lit(1)})
    proven = manifest.manifest(frame, "lang", "doc_id")
    assert set(frame.columns) <= set(proven.columns)
    return sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in proven.collect())


ODD = [(None, "a", None, None, None), (None, "a", None, None, None), (4, None, "", 0, ""), (5, "b", "é", 1, "ü—\n"),
       (5, "b", "é", 1, "ü—\n"), (5, "b", "é", 2, "x"), (-6, "b", "é", 2, "x" * 300_000), (7, "c", "z", 1, "-")]


@pytest.mark.parametrize("rows", [
    ODD, ODD[:1], ODD[2:4], [(i * 7 % 1500, "s", "en" if i % 9 else "de", i, f"t{i}") for i in range(1500)]])
def test_proofs_equal_plain_recursion(spark, rows):
    assert found(spark, rows) == proofs(rows)


def test_no_rows(spark):
    assert found(spark, []) == []


def test_changed_documents_fail(spark):
    rows = [(i, "s", "en", None if i == 3 else 10, "text") for i in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    received = F.struct("doc_id", "source", "lang", (F.col("n_chars") + (F.col("doc_id") % 3 == 0).cast("int"))
                        .alias("n_chars"), "text")
    checked = {r.doc_id: r for r in manifest.verified_documents(docs.withColumn("received", received)).collect()}
    assert {i for i, r in checked.items() if not r.verified} == {0}
    siblings = [a + b for a, b in next(p for d, _, _, p in proofs(rows) if d == checked[4].leaf)]
    assert checked[4].proof_sha256 == digest("".join(siblings)) and checked[4].folded_root == checked[4].root


def test_positions_are_the_order_of_completion():
    for leaves in range(1, 40):
        height = (leaves - 1).bit_length()
        nodes = [(level, n) for level in range(height + 1) for n in range(-(-leaves >> level))]
        ends = {(level, n): min((n + 1) << level, leaves) for level, n in nodes}
        order = sorted(nodes, key=lambda x: (ends[x], x[0]))
        assert [manifest.position(*x, leaves) for x in order] == list(range(len(nodes)))
