import numpy as np
import pytest

from shelfscope.llm import embeddings
from tests.llm.test_simhash import reachable


@pytest.mark.parametrize("interval_rows", [50, 4096])
def test_links_equal_brute_force(spark, interval_rows, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    rows = centres[rng.integers(0, 40, 700) ** 2 // 40] + rng.normal(size=(700, 12)) * rng.choice([.05, .3, .6], (700, 1))
    rows[5] = rows[6]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = reachable(range(700), np.argwhere(near).tolist())
    frame = spark.createDataFrame([(i, (v * 7).tolist(), i % 3) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, n long")
    found = {r.vec_id: (r.n_links, r.component_id)
             for r in embeddings.near_vectors(frame, interval_rows=interval_rows).collect()}
    assert found == {i: (int(near[i].sum()), label[i]) for i in range(700)}


def test_vectors_without_a_cosine(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [1.0]), (None, [1.0, 0.0]), (9, []), (10, [0.0, -2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(frame).collect()}
    assert found == {i: (1, 1) if i in (1, 2) else (0, i) for i in (*range(1, 11), None)}
    rarer = frame.union(spark.createDataFrame([(20, [0.5, 0.5, 1.0]), (21, [0.5, 0.5, 1.0]), (22, [2.0])], frame.schema))
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(rarer).collect()}
    assert [found[i] for i in (1, 8, 20, 21, 22)] == [(1, 1), (1, 8), (1, 20), (1, 20), (1, 8)]
    assert embeddings.near_vectors(frame.limit(0)).count() == 0
    assert embeddings.near_vectors(frame.where("vec_id = 4")).collect()[0].n_links == 0
