"""Mixed features against dense arithmetic, and the jobs around the saved detector."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from clusterlens.operators.features import fit_features
from clusterlens.operators.periods import daily_summaries, period_thresholds

ROWS = [(1.0, "a", "x"), (2.0, "b", "x"), (4.0, "a", "x"), (8.0, "c", "x"), (8.0, "it's", "x")]


@pytest.fixture(scope="module")
def mixed(spark):
    df = spark.createDataFrame(ROWS, "n double, kind string, same string")
    return df, fit_features(df, ["n"], ["kind", "same"])


def test_sparse_vectors_hold_the_dense_values(mixed):
    df, model = mixed
    dense = sorted(r[0] for r in df.select(model.array_column()).collect())
    assert np.allclose(sorted(r[0].toArray().tolist() for r in model.vectors(df).collect()), dense)


def test_day_without_distances(spark):
    day = [dt.date(2026, 5, d) for d in (1, 2, 4)]
    rows = [(day[0], None), (None, 9.0), *[(day[1], 2.0)] * 3, (day[1], 1.0), (day[2], 3.0), (day[2], None)]
    found = period_thresholds(daily_summaries(spark.createDataFrame(rows, "day date, sq_distance double"), 2), 2).collect()
    assert {(r[0].day, r[1].day): tuple(r)[2:] for r in found} == {
        (1, 1): (0, None, 0), (1, 2): (4, 2.0, 3), (1, 4): (5, 2.0, 4), (2, 2): (4, 2.0, 3), (2, 4): (5, 2.0, 4), (4, 4): (1, 3.0, 1)
    }
    assert period_thresholds(daily_summaries(spark.createDataFrame([], "day date, sq_distance double"))).collect() == []
