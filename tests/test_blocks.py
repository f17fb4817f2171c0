"""k-means over blocks of near rows agrees with comparing every row with every centre."""

from __future__ import annotations

from collections import Counter

import numpy as np

from clusterlens.functions.nearest import nearest_rows
from clusterlens.operators import blocks


def test_a_pass_over_blocks_adds_up_every_row(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 16)
    random = np.random.default_rng(1)
    x = np.column_stack([random.normal(size=600).round(1) * 3, random.integers(0, 3, 600) * 1e6, np.full(600, 7.0)])
    kinds = random.choice(["", "a", "b", "c"], 600)  # made-up category values
    df = spark.createDataFrame([(*map(float, r), str(c)) for r, c in zip(x, kinds)], "x double, y double, z double, kind string")
    full = np.column_stack([x, *[(kinds == v) * 2.0 for v in ("a", "", "c")]])
    models = {m: full[rows] + random.normal(size=(len(rows), 6)) / 10 for m, rows in ((1, range(9)), (5, range(20, 22)))}  # no ties
    packed = blocks.packed(df, ["x", "y", "z"], {"kind": ["a", "", "c", "b"]}, [1.0] * 3 + [2.0] * 3)
    found = blocks.totals(packed, models)
    for m, centres in models.items():
        near, dist, _ = nearest_rows(full, centres)
        n, cost, sums = found[m]
        assert n.tolist() == np.bincount(near, minlength=len(centres)).tolist()
        assert np.isclose(cost, dist.sum(), rtol=1e-9)
        assert np.allclose(sums, [full[near == c].sum(axis=0) for c in range(len(centres))], atol=1e-6)


def test_labels_and_shared_rows_are_counted_for_every_row(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 16)
    monkeypatch.setattr(blocks, "HELD_CELLS", 5)
    random = np.random.default_rng(4)
    x = random.integers(0, 9, (500, 2)) / 4  # made-up points, many of them as near to two centres
    labels = random.choice(["a", "b", None, ""], 500)
    df = spark.createDataFrame([(*map(float, r), s) for r, s in zip(x, labels)], "x double, y double, label string")
    packed = blocks.packed(df, ["x", "y"], {}, [1.0, 1.0], "label")
    models = {3: random.integers(0, 5, (12, 2)) / 2, 8: random.integers(0, 5, (7, 2)) / 2}
    near = {m: nearest_rows(x, c)[0].tolist() for m, c in models.items()}
    found = {(r["fit"], r["cluster"], r["label"]): r["n_rows"] for r in blocks.label_cells(packed, models).collect()}
    assert found == Counter((m, c, s) for m in models for c, s in zip(near[m], labels))
    shared = blocks.shared_rows(packed, {1: (models[3], models[8])})[1]
    assert {(a, b): shared[a, b] for a, b in zip(*np.nonzero(shared))} == Counter(zip(near[3], near[8]))
