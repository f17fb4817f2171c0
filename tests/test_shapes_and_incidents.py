"""Distances in a cluster's own spread, and incidents, against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlens.operators.incidents import incidents


@pytest.fixture(scope="module")
def related():
    """Made-up rows: in cluster 0 the second feature follows the first, but for five rows near the centre."""
    draw = np.random.default_rng(3)
    a = draw.normal(0, 3, 400)
    x = np.column_stack([a, a + draw.normal(0, 0.05, 400), draw.normal(0, 1, 400)])
    x[:5] = [[1.5, -1.5, 0], [-1.5, 1.5, 0], [1, -1.6, 0], [2, -1, 0], [-1, 2, 0]]
    return x


def test_incidents_equal_a_walk_in_time_order(spark):
    draw, start = np.random.default_rng(5), dt.datetime(2026, 3, 29, 0, 0)
    events = [(int(h), start + dt.timedelta(minutes=int(m))) for h, m in zip(draw.integers(0, 4, 300), draw.integers(0, 3000, 300))]
    events += [(9, start), (9, start + dt.timedelta(minutes=30)), (9, start + dt.timedelta(minutes=60, seconds=1)), (9, None), (None, start)]
    events += events[:20]
    df = spark.createDataFrame(events, "host int, ts timestamp_ntz").repartition(4)
    found = incidents(df, "host", "ts", "30 minutes").agg(F.min("ts").alias("a"), F.max("ts").alias("b"), F.count("*").alias("n")).collect()
    want, last = [], {}
    for host, ts in sorted(events, key=lambda e: (e[0] is None, e[0] or 0, e[1] is not None, e[1] or start)):
        at = last.get(host)
        if at is None or at[1] is None or ts - at[1] > dt.timedelta(minutes=30):
            if at is None or ts is not None:
                at = last[host] = [ts, ts, 0]
                want.append((host, at))
        at[1], at[2] = ts, at[2] + 1
    key = repr
    assert sorted([(r["host"], r["a"], r["b"], r["n"]) for r in found], key=key) == sorted([(h, *a) for h, a in want], key=key)
    assert all(r["incident"] == r["a"] for r in found)
