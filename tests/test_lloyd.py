"""Repeatable k-means rounds on a hand-worked case."""

from __future__ import annotations

import numpy as np
import pytest

from clusterlens.operators.clustering import lloyd


def test_two_rounds_by_hand(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (11.0,)], "x double")
    res = lloyd(df, ["x"], {1: np.array([[0.0], [1.0]])}, max_iter=2, tol=0.0)[1]
    assert res.rounds == 2
    # Round 1 moves the centres to 0 and 22/3; round 2 to 0.5 and 10.5.
    assert res.centres[:, 0] == pytest.approx([0.5, 10.5])
    assert res.costs[0] == pytest.approx(0 + 0 + 81 + 100)
    assert res.costs[1] == pytest.approx(0 + 1 + (10 - 22 / 3) ** 2 + (11 - 22 / 3) ** 2)


def test_converges_and_empty_centre_stays(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (11.0,)], "x double")
    res = lloyd(df, ["x"], {7: np.array([[0.0], [1.0], [100.0]])}, max_iter=20, tol=1e-4)[7]
    assert res.moves[-1] <= 1e-4
    assert res.centres[2, 0] == 100.0 and res.sizes[2] == 0
    assert sorted(res.centres[:2, 0]) == pytest.approx([0.5, 10.5])
    assert all(a >= b for a, b in zip(res.costs, res.costs[1:]))
    final = sum(min((v - c) ** 2 for c in res.centres[:, 0]) for v in [0.0, 1.0, 10.0, 11.0])
    assert final == pytest.approx(1.0)
