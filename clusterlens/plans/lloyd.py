"""Repeatable k-means from saved starting centres.

Lloyd's algorithm from fixed starts has no randomness, so the same input gives
the same centres on any cluster layout; use it where results must be
reproducible.  Complete records (all 38 numerics finite) are clustered on the
raw numeric features; repeats count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.operators import centres as C
from clusterlens.operators import evaluation as E
from clusterlens.operators import scoring as S
from clusterlens.operators.clustering import lloyd
from clusterlens.operators.tables import complete_condition
from clusterlens.schema import NUMERIC
from clusterlens.session import read_table

START_SET = 102
MAX_ROUNDS = 20
TOLERANCE = 1e-4


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_records").filter(complete_condition(NUMERIC))


def _run(spark: SparkSession, data_dir: str, set_ids=None):
    starts = C.load_centre_sets(read_table(spark, data_dir, "centroid_sets"), set_ids=set_ids)
    if set_ids is not None and not all(s in starts for s in set_ids):
        raise ValueError(f"centre sets {set_ids} are not all usable")
    return starts, lloyd(_complete(spark, data_dir), NUMERIC, starts, MAX_ROUNDS, TOLERANCE)


def lloyd_kmeans_from_given_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centres of Lloyd rounds from saved set 102, with sizes and the round count."""
    _, res = _run(spark, data_dir, [START_SET])
    r = res[START_SET]
    rows = [
        (int(i), int(j), NUMERIC[j], float(r.centres[i, j]), int(r.sizes[i]), int(r.rounds))
        for i in range(r.centres.shape[0])
        for j in range(r.centres.shape[1])
    ]
    return spark.createDataFrame(
        rows, "cluster int, position int, feature string, value double, n_rows bigint, rounds int"
    )


def lloyd_cost_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost at the start of each Lloyd round and the largest centre movement in it."""
    _, res = _run(spark, data_dir, [START_SET])
    r = res[START_SET]
    rows = [(i + 1, float(c), float(m)) for i, (c, m) in enumerate(zip(r.costs, r.moves))]
    return spark.createDataFrame(rows, "round int, cost double, max_move double")


def lloyd_sweep_given_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd from every usable saved set: final cost, empty centres and label entropy per k."""
    starts, res = _run(spark, data_dir)
    finals = {s: r.centres for s, r in res.items()}
    scored = S.score_sets(_complete(spark, data_dir), finals, ["label"])
    summary = E.fit_summary(scored, ["set_id"])
    meta = spark.createDataFrame(
        [(int(s), int(starts[s].shape[0]), int(res[s].rounds)) for s in sorted(res)],
        "set_id bigint, k int, rounds int",
    )
    return (
        meta.join(summary, "set_id", "left")
        .select(
            "set_id",
            "k",
            "rounds",
            F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"),
            (F.col("k") - F.coalesce("n_used", F.lit(0))).cast("int").alias("n_empty"),
            F.coalesce("weighted_entropy", F.lit(0.0)).alias("weighted_entropy"),
        )
    )
