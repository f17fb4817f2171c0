"""What is derived from a table is kept until the table changes; results of long jobs are stored."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clusterlens.functions.distance import argmin, distance_array
from clusterlens.functions.nearest import nearest_rows
from clusterlens.operators import scoring as S
from clusterlens.operators.features import numeric_features
from clusterlens.plans import fitted, given_centres
from clusterlens.session import input_tag, saved_table


def _grown_copy(spark, tiny, folder, times):
    """conn_records repeated, at the same path."""
    rows = spark.read.parquet(os.path.join(tiny, "conn_records.parquet"))
    for _ in range(times):
        rows.withColumn("src_bytes", F.col("src_bytes") + 1000).write.mode("append").parquet(f"{folder}/conn_records.parquet")


def test_fit_follows_its_table(spark, tiny, scratch):
    _grown_copy(spark, tiny, scratch, 1)
    tag = input_tag(spark, scratch)
    assert tag == input_tag(spark, scratch) != input_tag(spark, scratch, setting=2)
    before = fitted.first_numeric_clustering(spark, scratch).agg(F.sum("n_rows")).first()[0]
    _grown_copy(spark, tiny, scratch, 1)
    assert input_tag(spark, scratch) != tag
    assert fitted.first_numeric_clustering(spark, scratch).agg(F.sum("n_rows")).first()[0] == 2 * before


def test_only_a_missing_path_counts_as_not_saved(spark, scratch):
    assert saved_table(spark, f"{scratch}/none") is None
    os.makedirs(f"{scratch}/broken")
    with pytest.raises(Exception):
        saved_table(spark, f"{scratch}/broken")


def test_sweep_resumes_and_report_keeps_both_tables(spark, tiny, scratch, monkeypatch):
    monkeypatch.setattr(fitted, "WIDE_KS", [3, 5])
    fitted_ks = []
    real = fitted.sweep
    monkeypatch.setattr(fitted, "sweep", lambda t, n, ks, *a, **b: fitted_ks.extend(ks) or real(t, n, ks, *a, **b))
    spark.createDataFrame([(3, 10, 0.5)], "k int, n_rows bigint, weighted_entropy double").write.parquet(f"{scratch}/sweep")
    rows = fitted.resumable_entropy_sweep(spark, tiny, f"{scratch}/sweep")
    assert sorted(r["k"] for r in rows.collect()) == [3, 5] and fitted_ks == [5]
    monkeypatch.setattr(fitted, "resumable_k_sweep", lambda *_: rows)
    fitted.clustering_report(spark, tiny, 4, f"{scratch}/report")
    assert spark.read.parquet(f"{scratch}/report/entropy_by_k").count() == 2
    assert spark.read.parquet(f"{scratch}/report/labels_by_cluster").select("cluster").distinct().count() <= 4


def test_ranks_with_ties_beyond_a_thousand(spark):
    df = spark.range(5000).repartition(7).select(F.lit(1).alias("set_id"), (F.col("id") % 2500).cast("double").alias("sq_distance"))
    r = S.thresholds(df, 1501).first()
    assert (r["threshold"], r["n_flagged"]) == (1749.0, 1502)


def test_flagged_records_match_thresholds(spark, tiny):
    limits = {r["set_id"]: (r["threshold"], r["n_flagged"]) for r in given_centres.threshold_given_centres(spark, tiny).collect()}
    flagged = given_centres.anomalies_given_centres(spark, tiny).groupBy("set_id").agg(F.count("*"), F.min("sq_distance")).collect()
    assert {r[0]: (r[2], r[1]) for r in flagged} == limits
    far = given_centres.farthest_connections(spark, tiny)
    assert far.groupBy("set_id").agg(F.max("rank"), F.count("*")).filter("count(1) <> 100 or max(rank) <> 100").count() == 0


def test_both_scoring_paths_agree_on_infinite_values(spark):
    import numpy as np

    centres = np.array([[0.0, 1.0], [5.0, 5.0]])
    rows = np.array([[np.inf, 0.0], [6.0, 6.0], [np.nan, 1.0]])
    cluster, distance, ok = nearest_rows(rows, centres)
    assert ok.tolist() == [True, True, False] and cluster[:2].tolist() == [0, 1] and distance[:2].tolist() == [np.inf, 2.0]
    df = spark.createDataFrame(rows[:2].tolist(), "a double, b double").select(distance_array(["a", "b"], centres.tolist()).alias("d"))
    c, d = argmin(F.col("d"))
    assert [tuple(r) for r in df.select(c, d).collect()] == [(0, np.inf), (1, 2.0)]


def test_features_by_exclusion(spark):
    df = spark.createDataFrame([(1, 2.0, "x", 3)], "id bigint, a double, label string, new_column int")
    assert numeric_features(df, exclude=["id"]) == ["a", "new_column"]
