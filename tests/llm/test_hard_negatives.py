"""Hard negatives against all scores."""

from __future__ import annotations

import numpy as np
import pytest

from rollkeeper.llm import hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>, score string"


def direct_search(rows: list, anchors: set[int]) -> set[tuple]:
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    found = set()
    for i in np.flatnonzero(np.isin(ids, list(anchors))):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            close = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            found |= {(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(close[:3], 1)}
    return found


def test_matches_all_scores_over_several_shards(spark):
    rng = np.random.default_rng(0)
    centres = rng.integers(-9, 10, (6, 8))
    rows = [(i, "abc"[int(rng.integers(3))], (centres[i % 6] + rng.integers(-2, 3, 8)).astype(float).tolist(), "x") for i in range(900)]
    rows += [(1000 + i, "a", rows[0][2], "x") for i in range(20)]  # ties
    vectors = spark.createDataFrame(rows + rows[:50], SCHEMA)
    got = hard_negatives.mine(vectors, vectors.where("vec_id % 7 = 0"), shard_rows=200, block_rows=16)
    expected = direct_search(rows, {r[0] for r in rows if r[0] % 7 == 0})
    assert len(expected) > 300 and {tuple(r) for r in got.collect()} == expected


def test_bounds_spare_scores():
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(10, 16)) * 5, 100, axis=0) + rng.normal(size=(1000, 16)) * 0.1
    order, parent, edge = hard_negatives.spanning_tree(x[::20])
    anchors, scored = x[::20][order], 0
    for k, rows, scores in hard_negatives.scores_within(anchors, parent, edge, x, lambda k: np.ones(1000, dtype=bool), lambda k: (300, np.inf)):
        exact = x @ anchors[k]
        assert np.allclose(scores, exact[rows]) and set(np.flatnonzero(exact >= 300)) <= set(rows.tolist())
        scored += len(rows)
    assert scored < 0.3 * len(anchors) * len(x)


def test_odd_rows(spark):
    odd = [(1, "a", [1.0, 0.0], "x"), (2, "a", [1.0, 0.0], "x"), (3, "b", [0.9, 0.0], "x"), (4, None, [1.0, 0.0], "x"),
           (5, "b", None, "x"), (6, "b", [None, 0.9], "x"), (7, "b", [float("nan"), 0.9], "x"), (None, "b", [0.9, 0.0], "x"),
           (8, "b", [float("inf"), 0.0], "x"), (9, "b", [], "x"), (10, "b", [0.0, 0.0], "x")]
    vectors = spark.createDataFrame(odd, SCHEMA)
    assert {tuple(r)[:4] for r in hard_negatives.mine(vectors, vectors).collect()} == {
        (1, 2, 1, 3), (2, 1, 1, 3), (10, 3, 1, 1), (10, 3, 2, 2)}
    assert hard_negatives.mine(vectors.where("false"), vectors).count() == 0
    assert hard_negatives.mine(vectors, vectors.where("false")).count() == 0
    with pytest.raises(Exception, match="one length"):
        hard_negatives.mine(spark.createDataFrame([*odd[:2], (3, "b", [1.0], "x")], SCHEMA), vectors).collect()
