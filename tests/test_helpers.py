"""Small public helpers: CSV reading, naming, previews, farthest rows, sampling, formula fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlens.operators import clustering as K
from clusterlens.operators import scoring as S
from clusterlens.operators import tables as T


def test_row_count_preview_and_farthest(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(50)], "conn_id bigint, sq_distance double")
    assert T.row_count(df) == 50
    top = [r["conn_id"] for r in T.sorted_preview(df, [F.col("sq_distance").desc(), "conn_id"], 3).collect()]
    assert top == [4, 9, 14]
    far = [r["conn_id"] for r in S.farthest_rows(df.withColumn("ingest_ts", F.lit(0)), 4).collect()]
    assert far == [4, 9, 14, 19]


def test_sampling(spark):
    df = spark.range(20000).withColumnRenamed("id", "conn_id")
    bern = T.sample_rows(df, 0.1, 7).count()
    assert 1500 < bern < 2500
    keyed = T.sample_rows(df, 0.1, 42, key="conn_id")
    assert keyed.count() == T.keyed_sample(df, "conn_id", 0.1, 42).count()


def test_formula_fit_recovers_planted_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(float(cx + rng.normal()), float(cy + rng.normal()), "a" if cx else "b") for cx, cy in [(0, 0), (100, 100)] for _ in range(50)]
    df = spark.createDataFrame(rows, "x double, y double, p string")
    fit = K.fit_kmeans_formula(df, "~ x + y", k=2, max_iter=20)
    centres = sorted(map(tuple, np.round(fit.centres, -1)))
    assert centres == [(0.0, 0.0), (100.0, 100.0)]


def test_cached_block(spark):
    df = spark.range(10)
    with T.cached(df) as c:
        assert c.storageLevel.useMemory
        assert c.count() == 10
    assert not df.storageLevel.useMemory
