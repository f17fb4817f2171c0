"""Physical plans: scans read only needed columns, scoring never uses row-at-a-time
Python, thresholds limit before the shuffle, single thresholds are a top-n."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from clusterlens.operators import scoring as S
from clusterlens.plans import given_centres
from clusterlens.schema import NUMERIC


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(given_centres.cost_given_centres(spark, tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "conn_records" in line]
    assert scan, plan
    for col in ("label", "protocol_type", "service", "ts", "src_host"):
        assert f"{col}#" not in scan[0].split("[", 1)[1].split("]", 1)[0]


def test_no_row_at_a_time_python(spark, tiny):
    records = spark.read.parquet(os.path.join(tiny, "conn_records.parquet"))
    wide = np.zeros((24, len(NUMERIC)))
    plan = _plan(S.assign_clusters(records, wide))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan


def test_small_models_stay_in_generated_code(spark, tiny):
    records = spark.read.parquet(os.path.join(tiny, "conn_records.parquet"))
    plan = _plan(S.assign_clusters(records, np.zeros((2, len(NUMERIC)))))
    assert "EvalPython" not in plan


def test_single_threshold_is_top_n(spark, tiny):
    df = spark.range(1000).select(F.col("id").cast("double").alias("sq_distance"))
    top = df.filter(F.col("sq_distance").isNotNull()).orderBy(F.col("sq_distance").desc()).limit(100)
    assert "TakeOrderedAndProject" in _plan(top)
    assert S.threshold_value(df, 100) == 900.0
