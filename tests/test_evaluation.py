"""Entropy, contingency, thresholds and costs on hand-worked cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clusterlens.functions.stats import entropy_of_counts
from clusterlens.operators import evaluation as E
from clusterlens.operators import scoring as S


@pytest.mark.parametrize(
    "counts, expected",
    [([1, 1], 0.693147), ([3, 1], 0.562335), ([2, 1, 1], 1.039721), ([5, 0], 0.0), ([], 0.0)],
)
def test_entropy_of_counts(spark, counts, expected):
    df = spark.createDataFrame([(c,) for c in counts], "c bigint") if counts else spark.createDataFrame([], "c bigint")
    got = df.agg(entropy_of_counts(F.col("c")).alias("h")).first()["h"]
    assert got == pytest.approx(expected, abs=1e-6)
    assert got >= 0.0 and math.copysign(1.0, got) == 1.0


def test_weighted_entropy_hand_case(spark):
    rows = [(0, "a"), (0, "a"), (0, "a"), (0, "b"), (1, "b"), (1, "b")]
    df = spark.createDataFrame(rows, "cluster int, label string")
    got = E.conditional_entropy(df).first()
    assert got["n_rows"] == 6
    assert got["weighted_entropy"] == pytest.approx(0.374890, abs=1e-6)


def test_recorded_label_counts_entropy(spark):
    """Label counts recorded for the full public connection dataset (23 classes)."""
    counts = [2807886, 1072017, 972781, 15892, 12481, 10413, 2316, 2203, 1020, 979, 264, 53, 30, 21, 20, 12, 10, 9, 8, 7, 4, 3, 2]
    df = spark.createDataFrame([(f"l{i}.", c) for i, c in enumerate(counts)], "label string, c bigint")
    h = df.agg(entropy_of_counts(F.col("c")).alias("h")).first()["h"]
    assert sum(counts) == 4898431
    assert h == pytest.approx(1.0309505863, abs=1e-9)


def test_null_labels_and_clusters_left_out(spark):
    rows = [(0, "a"), (0, None), (None, "a"), (1, "b")]
    df = spark.createDataFrame(rows, "cluster int, label string")
    per = {r["cluster"]: r for r in E.cluster_entropy(df).collect()}
    assert set(per) == {0, 1}
    assert per[0]["n_rows"] == 1 and per[0]["entropy"] == 0.0


def test_purity_ties_to_smallest_label(spark):
    rows = [(0, "b"), (0, "a"), (0, "c"), (0, "c"), (0, "a")]
    df = spark.createDataFrame(rows, "cluster int, label string")
    r = E.cluster_purity(df).first()
    assert (r["n_labelled"], r["top_label"], r["top_rows"]) == (5, "a", 2)
    assert r["purity"] == pytest.approx(0.4)


@pytest.mark.parametrize("n, threshold, flagged", [(2, 4.0, 3), (100, 1.0, 4)])
def test_threshold_by_rank(spark, n, threshold, flagged):
    df = spark.createDataFrame([(1, 9.0), (1, 4.0), (1, 4.0), (1, 1.0), (1, None)], "set_id bigint, sq_distance double")
    r = S.thresholds(df, n).first()
    assert r["threshold"] == threshold and r["n_flagged"] == flagged
    assert S.threshold_value(df, n) == threshold
    assert S.distance_ranks(df, n).count() == flagged


def test_threshold_plan_limits_before_shuffle(spark):
    df = spark.range(1000).select(F.lit(1).cast("bigint").alias("set_id"), F.col("id").cast("double").alias("sq_distance"))
    plan = S.distance_ranks(df, 100)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cost_counts_unscored(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (1, None)], "set_id bigint, sq_distance double")
    r = E.cost(df, ["set_id"]).first()
    assert (r["n_scored"], r["n_unscored"], r["total_cost"], r["mean_cost"]) == (2, 1, 4.0, 2.0)


def test_fit_summary_by_hand(spark):
    rows = [(1, 0, "a", 1.0)] * 3 + [(1, 0, "b", 2.0), (1, 1, "b", 0.0), (1, 1, "b", 4.0), (1, 1, None, 5.0), (2, 0, None, 1.0)]
    df = spark.createDataFrame(rows, "set_id bigint, cluster int, label string, sq_distance double")
    got = {r["set_id"]: tuple(r)[1:] for r in E.fit_summary(df, ["set_id"]).collect()}
    assert got[1] == (7, 14.0, 2, 6, pytest.approx(0.374890, abs=1e-6))
    assert got[2] == (1, 1.0, 1, 0, 0.0)
    assert tuple(E.fit_summary(df.limit(0)).first()) == (0, 0.0, 0, 0, 0.0)
