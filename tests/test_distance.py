"""Nearest-centre assignment: tie rule, unscorable rows, both code paths, brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlens.functions import distance as D
from clusterlens.functions.nearest import nearest_rows
from clusterlens.operators import centres as C
from clusterlens.operators import scoring as S
from clusterlens.schema import NUMERIC


def test_tie_goes_to_lower_id(spark):
    df = spark.createDataFrame([(1, 5.0)], "id int, x double")
    out = S.assign_clusters(df, np.array([[0.0], [10.0]]), ["x"]).first()
    assert out["cluster"] == 0
    assert out["sq_distance"] == 25.0


def test_null_and_nan_are_unscored(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, float("nan"), 1.0), (3, 1.0, 1.0)], "id int, x double, y double")
    rows = {r["id"]: r for r in S.assign_clusters(df, np.array([[0.0, 0.0], [1.0, 1.0]]), ["x", "y"]).collect()}
    assert rows[1]["cluster"] is None and rows[1]["sq_distance"] is None
    assert rows[2]["cluster"] is None and rows[2]["sq_distance"] is None
    assert rows[3]["cluster"] == 1 and rows[3]["sq_distance"] == 0.0


def test_vectorised_matches_unrolled(spark, monkeypatch):
    rng = np.random.default_rng(7)
    pts = rng.integers(0, 5, size=(300, 6)).astype(float)
    centres = rng.integers(0, 5, size=(9, 6)).astype(float)
    centres[4] = centres[2]  # duplicate centres force exact ties
    names = [f"c{i}" for i in range(6)]
    df = spark.createDataFrame([tuple([i, *map(float, p)]) for i, p in enumerate(pts)], ["id", *names])
    a = {r["id"]: (r["cluster"], r["sq_distance"]) for r in S.assign_clusters(df, centres, names).collect()}
    monkeypatch.setattr(S, "MAX_UNROLLED_TERMS", 0)
    b = {r["id"]: (r["cluster"], r["sq_distance"]) for r in S.assign_clusters(df, centres, names).collect()}
    assert a == b
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    for i in range(len(pts)):
        assert a[i][0] == int(np.argmin(d[i]))
        assert a[i][1] == pytest.approx(d[i].min())


def test_nearest_rows_large_magnitudes():
    x = np.array([[6.9e8, 0.0], [1.0, 2.0], [np.nan, 1.0]])
    c = np.array([[0.0, 0.0], [6.9e8 - 1, 0.0]])
    cl, di, ok = nearest_rows(x, c)
    assert list(ok) == [True, True, False]
    assert cl[0] == 1 and di[0] == 1.0
    assert cl[1] == 0 and di[1] == 5.0


def test_double_literal_round_trips(spark):
    vals = [0.1, 1e-300, 6.9337564e8, -2.5, 1 / 3]
    row = spark.range(1).select(*[F.expr(D.double_literal(v)).alias(f"v{i}") for i, v in enumerate(vals)]).first()
    assert [row[f"v{i}"] for i in range(len(vals))] == vals
    assert math.isnan(spark.range(1).select(F.expr(D.double_literal(float("nan"))).alias("v")).first()["v"])


def test_given_centres_against_brute_force(spark, tiny):
    """Every stored row of the smallest table, every usable set, checked with NumPy."""
    records = spark.read.parquet(os.path.join(tiny, "conn_records.parquet"))
    sets = C.load_centre_sets(spark.read.parquet(os.path.join(tiny, "centroid_sets.parquet")))
    assert sorted(sets) == [101, 102, 103]
    scored = S.score_sets(records.withColumn("rid", F.monotonically_increasing_id()), sets, ["rid", *NUMERIC])
    rows = scored.collect()
    assert len(rows) == records.count() * 3
    for r in rows:
        x = np.array([np.nan if r[f] is None else float(r[f]) for f in NUMERIC])
        if not np.isfinite(x).all():
            assert r["cluster"] is None and r["sq_distance"] is None
            continue
        c = sets[r["set_id"]]
        d = np.array([sum((xi - ci) * (xi - ci) for xi, ci in zip(x, row)) for row in c])
        assert r["cluster"] == int(np.flatnonzero(d == d.min())[0])
        assert r["sq_distance"] == pytest.approx(d.min(), rel=1e-12)


def test_large_models_are_scored_in_blocks(spark, monkeypatch):
    """A model in many blocks gives the clusters and distances that it gives in one piece, ties included."""
    draw = np.random.default_rng(4)
    centres = draw.integers(0, 4, (300, 3)).astype(float)
    df = spark.createDataFrame([(i, *map(float, draw.integers(0, 5, 3))) for i in range(200)] + [(200, None, 1.0, 1.0)], "id long, a double, b double, c double")
    whole = S.assign_clusters(df, centres, ["a", "b", "c"]).orderBy("id").collect()
    monkeypatch.setattr(S, "BLOCK_VALUES", 70)
    assert S.assign_clusters(df, centres, ["a", "b", "c"]).orderBy("id").collect() == whole
