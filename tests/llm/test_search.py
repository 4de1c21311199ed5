import numpy as np
import pytest

from shelfscope.llm import negatives, search

NAN, INF = float("nan"), float("inf")


def rows(count, dim, seed=3):
    """Clustered vectors with many exact copies and ties, ids in no order."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, dim))
    found = centres[rng.integers(0, 20, count) ** 2 // 20] + rng.normal(size=(count, dim)) * rng.choice([0, .01, .5], (count, 1))
    return list(zip((rng.permutation(count) * 3).tolist(), found.tolist(), rng.integers(0, 3, count).tolist()))


ODD = [(1, [0.5, -0.25], 1), (2, [0.5, -0.25], 2), (3, None, 1), (4, [0.0, 0.0], 1), (5, [1.0, None], 1),
       (6, [NAN, 1.0], 1), (7, [INF, 1.0], 1), (8, [1.0], 1), (9, [2.0], 2), (None, [1.0, 0.0], 1), (10, [], 1),
       (11, [1.0, 0.3], None), (12, [-0.4, 0.001], 1), (13, [0.3, -0.3], 2), (14, [0.5, -0.25], 1), (15, [1e9, 1e9], 1)]


def usable(given):
    found = [(i, tuple(int(np.floor(256 * x)) for x in v), n) for i, v, n in given
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    return found


def order(own, others):
    """(score, id) of all other vectors of the same length, best first."""
    return sorted(((-sum(a * b for a, b in zip(own[1], o[1])), o[0]) for o in others
                   if o[0] != own[0] and len(o[1]) == len(own[1])))


def frame(spark, given):
    return spark.createDataFrame([(i, v, n, "x") for i, v, n in given],
                                 "vec_id long, embedding array<double>, label int, score string")


@pytest.mark.parametrize("given, k", [(rows(2600, 6), 5), (ODD, 5), (rows(30, 4), 50), (ODD[2:3], 2), ([], 5)])
def test_best_vectors_equal_brute_force(spark, given, k):
    table, known = frame(spark, given), usable(given)
    found = search.best_vectors(table.where("vec_id % 2 = 0"), table, k).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (q[0], rank, i, -s) for q in known if q[0] % 2 == 0 for rank, (s, i) in enumerate(order(q, known)[:k], 1))


@pytest.mark.parametrize("given", [rows(1500, 6), ODD, ODD[2:3], []])
def test_hard_negatives_equal_brute_force(spark, given):
    table, known = frame(spark, given), [r for r in usable(given) if r[2] is not None]
    label = {i: n for i, _, n in known}
    expected = []
    for own in (r for r in known if r[0] % 5 == 0 or len(given) < 20):
        ranked = order(own, known)
        for p, positive in [x for x in ranked if label[x[1]] == own[2]][:3]:
            hard = [(s, i) for s, i in ranked if label[i] != own[2] and 30 * -p <= 100 * -s <= 90 * -p]
            expected += [(own[0], positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard[:4], 1)]
    anchors = table if len(given) < 20 else table.where("vec_id % 5 = 0")
    found = negatives.hard_negatives(anchors, table, positives=3, negatives=4).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected)
