"""Fitted models checked by their laws: sizes, nearest-centre assignment, entropy bounds,
thresholds and saved-detector scoring, on the smallest tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from clusterlens.operators.tables import complete_condition
from clusterlens.plans import fitted
from clusterlens.schema import NUMERIC


def _matrix(rows, cols):
    return np.array([[np.nan if r[c] is None else float(r[c]) for c in cols] for r in rows])


def test_first_look_laws(spark, tiny):
    records = spark.read.parquet(os.path.join(tiny, "conn_records.parquet"))
    complete = records.filter(complete_condition(NUMERIC))
    table = fitted.first_numeric_clustering(spark, tiny)
    assert table.agg(F.sum("n_rows")).first()[0] == complete.count()
    centres = fitted.first_clustering_centres(spark, tiny)
    assert centres.count() == 76
    zero = centres.filter(F.col("feature").isin("num_outbound_cmds", "is_host_login")).select("value").collect()
    assert all(r["value"] == 0.0 for r in zero)
    model = fitted.first_numeric_model(spark, tiny)
    x = _matrix(complete.select(*NUMERIC).collect(), NUMERIC)
    lo, hi = x.min(axis=0), x.max(axis=0)
    assert np.all(model.centres >= lo - 1e-6 * np.abs(lo)) and np.all(model.centres <= hi + 1e-6 * np.abs(hi))
    d = ((x[:, None, :] - model.centres[None, :, :]) ** 2).sum(-1)
    want = np.bincount(np.argmin(d, axis=1), minlength=model.centres.shape[0])
    got = {r["cluster"]: r["n"] for r in table.groupBy("cluster").agg(F.sum("n_rows").alias("n")).collect()}
    assert [got.get(i, 0) for i in range(len(want))] == list(want)


def test_live_scoring_flags_unplaceable(spark, tiny):
    det = fitted.saved_detector(spark, tiny)
    out = fitted.score_live_batch(spark, tiny)
    live = spark.read.parquet(os.path.join(tiny, "live_conns.parquet"))
    assert out.count() == live.count()
    bad = out.filter(~(F.col("is_anomaly") == (F.col("sq_distance").isNull() | (F.col("sq_distance") >= det.threshold))))
    assert bad.count() == 0
    known = det.features.known_values()
    unseen = out.filter(~F.col("service").isin(known["service"]) & F.col("service").isNotNull())
    assert unseen.filter(F.col("sq_distance").isNotNull()).count() == 0
    assert unseen.filter(~F.col("is_anomaly")).count() == 0


def test_flags_by_threshold_rank(spark, tiny):
    det = fitted.saved_detector(spark, tiny)
    rows = {r["n"]: r for r in fitted.detector_threshold_sensitivity(spark, tiny).collect()}
    assert sorted(rows) == [10, 100, 1000]
    assert rows[100]["threshold"] == det.threshold
    flagged = fitted.score_live_batch(spark, tiny).filter("is_anomaly").count()
    assert rows[100]["live_flagged"] + rows[100]["live_unscorable"] == flagged
    assert all(r["train_flagged"] >= n for n, r in rows.items())
    assert rows[10]["threshold"] >= rows[100]["threshold"] >= rows[1000]["threshold"]


def test_embedding_laws(spark, tiny):
    r = fitted.embedding_clusters_entropy(spark, tiny).first()
    assert 0 <= r["weighted_entropy"] <= math.log(10) + 1e-9
    assert 0 <= r["total_cost"] <= 4 * r["n_rows"]


def test_formula_sizes_laws(spark, tiny):
    records = spark.read.parquet(os.path.join(tiny, "conn_records.parquet"))
    sizes = fitted.formula_cluster_sizes_k100(spark, tiny)
    assert sizes.count() <= 100
    assert sizes.agg(F.sum("n_rows")).first()[0] == records.filter(complete_condition(NUMERIC)).count()
    assert sizes.filter(F.col("n_rows") <= 0).count() == 0
