"""The k curve of one fit and the stability of k, recomputed from rows and on planted clusters."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from clusterlens.operators import merging
from clusterlens.operators.centres import load_centre_sets
from clusterlens.operators.clustering import KMeansFit
from clusterlens.operators.coreset import weighted_coreset
from clusterlens.operators.features import fit_features
from clusterlens.operators.scoring import score_sets


def entropy(labels):
    counts = np.unique(labels, return_counts=True)[1]
    return float(-(counts / counts.sum() * np.log(counts / counts.sum())).sum()) if len(labels) else 0.0


@pytest.fixture(scope="module")
def blobs(spark):
    """Made-up points around six far corners, each with a category and mostly one label."""
    draw = np.random.default_rng(7)
    corners = np.array([[0, 0], [90, 0], [0, 90], [90, 90], [180, 0], [0, 180]])
    rows = []
    for i in range(900):
        x, y = corners[i % 6] + draw.normal(0, 3, 2)
        rows.append((i, float(x), float(y), "abc"[i % 3], None if i % 10 == 0 else f"l{i % 6 if i % 7 else 0}"))
    return spark.createDataFrame(rows, "id long, x double, y double, kind string, label string").repartition(4).cache()


def test_merged_clusters_equal_a_recomputation(spark, blobs, scratch):
    space = fit_features(blobs, ["x", "y"], ["kind"])
    rows = blobs.select("label", space.array_column().alias("v"), *"xy", "kind", "id").orderBy("id").collect()
    x = np.array([r["v"] for r in rows])
    centres = np.vstack([x[:9], np.full((1, x.shape[1]), 1e6)])  # the last one gets no row
    merges = merging.merge_all(merging.cluster_sums(blobs, space, KMeansFit(centres)))
    assert [m.k for m in merges] == list(range(9, 0, -1))
    merging.save_merges(spark, merges, f"{scratch}/merges")
    merges = merging.load_merges(spark, f"{scratch}/merges")
    placed = blobs.select("id", space.nearest(centres)["cluster"].alias("cluster"))
    before = None
    for m in merges:
        own = np.array([r[0] for r in placed.orderBy("id").select(merging.merged_into(merges, m.k)).collect()])
        groups = [np.flatnonzero(own == c) for c in np.unique(own)]
        assert len(groups) == m.k
        assert m.total_cost == pytest.approx(sum(((x[g] - x[g].mean(axis=0)) ** 2).sum() for g in groups))
        known = [[rows[i]["label"] for i in g if rows[i]["label"]] for g in groups]
        assert m.weighted_entropy == pytest.approx(sum(len(g) * entropy(g) for g in known) / sum(map(len, known)))
        if before is not None:  # no other pair would have cost less
            costs = []
            for a, b in itertools.combinations(before, 2):
                u = np.concatenate([a, b])
                costs.append(sum(s * ((x[g] - x[g].mean(axis=0)) ** 2).sum() for s, g in ((1, u), (-1, a), (-1, b))))
            assert m.total_cost - last == pytest.approx(min(costs), abs=1e-6)
        before, last = groups, m.total_cost


def test_small_tables_are_their_own_coreset(spark, blobs):
    drawn = weighted_coreset(blobs, ["x", "y"], ["id"], size=900).collect()
    assert {r["id"] for r in drawn} == set(range(900)) and {r["weight"] for r in drawn} == {1.0}
