"""Table jobs: profiles, de-duplication, keyed samples, vocabulary drift, quantiles."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from clusterlens.operators import tables as T
from clusterlens.schema import STORED_COLUMNS


@pytest.fixture()
def records(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "conn_records.parquet"))


def test_dedupe_keeps_earliest_and_is_idempotent(spark, records):
    once = T.dedupe_first_arrival(records.select(*STORED_COLUMNS))
    assert once.count() == records.select("conn_id").distinct().count()
    earliest = records.groupBy("conn_id").agg(F.min("ingest_ts").alias("m"))
    assert once.join(earliest, "conn_id").filter(F.col("ingest_ts") != F.col("m")).count() == 0
    twice = T.dedupe_first_arrival(once)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_keyed_sample_is_keyed(spark, records):
    kept = T.keyed_sample(records, "conn_id", 0.01, 42)
    ids = {r["conn_id"] for r in kept.select("conn_id").distinct().collect()}

    def keep(cid: int) -> bool:
        return int(hashlib.md5(f"42:{cid}".encode()).hexdigest()[:8], 16) < 42949673

    all_ids = [r["conn_id"] for r in records.select("conn_id").distinct().collect()]
    assert ids == {c for c in all_ids if keep(c)}
    copies = records.join(kept.select("conn_id").distinct(), "conn_id", "left_semi").count()
    assert kept.count() == copies
    assert kept.count() == T.keyed_sample(records.repartition(7), "conn_id", 0.01, 42).count()


def test_profile_counts(spark, records):
    prof = {r["column_name"]: r for r in T.profile_columns(records).collect()}
    assert len(prof) == len(records.columns)
    n = records.count()
    assert all(r["n_rows"] == n for r in prof.values())
    assert prof["count"]["data_type"] == "int" and prof["ts"]["data_type"] == "timestamp_ntz"
    assert prof["protocol_type"]["min_num"] is None
    rate = records.select("serror_rate").collect()
    nan = sum(1 for r in rate if r[0] is not None and r[0] != r[0])
    assert prof["serror_rate"]["n_nan"] == nan


def test_unfit_reasons(spark):
    df = spark.createDataFrame([(None, float("nan"), "tcp"), (1, 2.0, None), (1, 2.0, "tcp")], "a bigint, b double, p string")
    first, n_bad = T.unfit_reasons(["a", "b"], ["p"])
    got = [(r[0], r[1]) for r in df.select(first, n_bad).collect()]
    assert got == [("a", 2), ("p", 1), (None, 0)]


def test_unseen_values(spark):
    old = spark.createDataFrame([("tcp", "http"), ("udp", None)], "protocol_type string, service string")
    new = spark.createDataFrame(
        [("sctp", "quic", "2026-01-01 00:00:00"), ("tcp", "quic", "2025-12-31 00:00:00"), ("TCP", None, "2026-01-02 00:00:00")],
        "protocol_type string, service string, ts string",
    ).withColumn("ts", F.to_timestamp_ntz("ts"))
    got = {(r["column_name"], r["value"]): (r["n_rows"], str(r["first_ts"])) for r in T.unseen_values(new, old, ["protocol_type", "service"]).collect()}
    assert got == {
        ("protocol_type", "sctp"): (1, "2026-01-01 00:00:00"),
        ("protocol_type", "TCP"): (1, "2026-01-02 00:00:00"),
        ("service", "quic"): (2, "2025-12-31 00:00:00"),
    }


def test_quantile_rank_error(spark):
    df = spark.range(10000).select((F.col("id") % 997).cast("double").alias("v"))
    r = T.approx_quantiles(df, ["v"], (0.5, 0.99), 0.001).first()
    values = sorted(float(i % 997) for i in range(10000))
    for f, got in ((0.5, r["p50"]), (0.99, r["p99"])):
        lo = values.index(got)
        hi = len(values) - 1 - values[::-1].index(got)
        target = f * len(values)
        assert lo - 10 <= target <= hi + 10
