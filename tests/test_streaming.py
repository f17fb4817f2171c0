"""Streaming jobs: first arrival per key across batches and restarts, batch equals stream."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from clusterlens.operators import scoring as S
from clusterlens.streaming import jobs

SCHEMA = "conn_id bigint, ingest_ts timestamp_ntz, ts timestamp_ntz, x double"


def _land(spark, folder: str, name: str, rows) -> None:
    df = spark.createDataFrame(rows, "conn_id bigint, ingest_ts string, ts string, x double").select(
        "conn_id", F.to_timestamp_ntz("ingest_ts").alias("ingest_ts"), F.to_timestamp_ntz("ts").alias("ts"), "x"
    )
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_hours_in_a_half_hour_zone(spark, scratch):
    rows = [(1, "2026-05-04 10:00:00", "2026-05-04 09:10:00", 1.0), (2, "2026-05-04 10:00:00", "2026-05-04 09:50:00", 1.0)]
    _land(spark, scratch, "b0", rows)
    scored = S.flag_anomalies(S.assign_clusters(spark.read.parquet(f"{scratch}/b0"), np.array([[0.0]]), ["x"]), 50.0)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = [(str(r["window_start"]), r["n_rows"]) for r in jobs.hourly_counts(scored).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("2026-05-04 09:00:00", 2)]
