"""Vocabularies, layout and scaling on the four-row case."""

from __future__ import annotations

import pytest

from clusterlens.operators.features import FeatureModel, fit_features


@pytest.fixture()
def four(spark):
    rows = [("udp", 1.0, 5.0), ("tcp", 2.0, 5.0), ("tcp", 3.0, 5.0), ("icmp", 6.0, 5.0)]
    return spark.createDataFrame(rows, "p string, x double, c double")


def test_index_and_layout(four):
    m = fit_features(four, ["x", "c"], ["p"])
    assert [(c, v, i, n, s) for c, v, i, n, s in m.index_rows()] == [
        ("p", "tcp", 0, 2, True),
        ("p", "icmp", 1, 1, True),
        ("p", "udp", 2, 1, False),
    ]
    assert [f for f, _, _ in m.slots()] == ["x", "c", "p=tcp", "p=icmp"]


def test_scaled_vectors(four):
    m = fit_features(four, ["x", "c"], ["p"])
    got = [r["v"] for r in four.select(m.array_column(True).alias("v")).collect()]
    want = [[0.462910, 0, 0, 0], [0.925820, 0, 1.732051, 0], [1.388730, 0, 1.732051, 0], [2.777460, 0, 0, 2]]
    for g, w in zip(got, want):
        assert g == pytest.approx(w, abs=1e-6)
    raw = [r["v"] for r in four.select(m.array_column(False).alias("v")).collect()]
    assert raw[3] == [6.0, 5.0, 0.0, 1.0]


def test_variants_are_distinct_values(spark):
    rows = [("tcp", 1.0), ("TCP", 2.0), (" tcp", 3.0), ("tcp", 4.0), (None, 5.0)]
    m = fit_features(spark.createDataFrame(rows, "p string, x double"), ["x"], ["p"])
    assert [v for v, _ in m.vocab["p"]] == ["tcp", " tcp", "TCP"]
    assert m.n_rows == 4


def test_model_round_trip(four):
    m = fit_features(four, ["x", "c"], ["p"])
    back = FeatureModel.from_json(m.to_json())
    assert back.slots() == m.slots() and back.scales() == m.scales()


def test_single_value_categorical_gets_no_slot(spark):
    m = fit_features(spark.createDataFrame([("a", 1.0), ("a", 2.0)], "p string, x double"), ["x"], ["p"])
    assert [f for f, _, _ in m.slots()] == ["x"]


def test_an_empty_value_is_a_value_of_its_own(spark):
    rows = spark.createDataFrame([("", 1.0), ("", 2.0), ("tcp", 3.0), ("udp", 4.0)], "p string, x double")
    m = fit_features(rows, ["x"], ["p"], scaled=False)
    assert [r["features"].toArray().tolist() for r in m.vectors(rows).collect()] == [[1, 1, 0], [2, 1, 0], [3, 0, 1], [4, 0, 0]]
