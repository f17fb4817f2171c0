"""Components and prototypes of mixed features against dense arithmetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlens.operators.components import mixed_components
from clusterlens.operators.features import fit_features


def dense_components(x, dims):
    variances, loadings = np.linalg.eigh(np.cov(x.T))
    return variances[::-1][:dims], loadings[:, ::-1][:, :dims]


def test_components_of_more_slots_than_a_pass_takes(spark):
    """Made-up rows with 400 category values; two numerics follow the category's group."""
    group = F.col("id") % 400 % 7
    df = spark.range(4000).select(group.alias("a"), (group + F.col("id") % 3).alias("b"), F.concat(F.lit("v"), F.col("id") % 400).alias("kind")).cache()
    space = fit_features(df, ["a", "b"], ["kind"])
    want, _ = dense_components(np.array([r[0] for r in df.select(space.array_column()).collect()]), 3)
    assert np.allclose(mixed_components(df, space, 3)[0], want)


def test_few_slots(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, b double")
    variances, loadings = mixed_components(df, fit_features(df, ["a", "b"], []), 20)
    assert np.allclose(variances, [1, 0]) and np.allclose(np.abs(loadings), np.eye(2))
