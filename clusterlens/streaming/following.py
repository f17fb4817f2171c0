"""Cluster centres that follow a stream of records, day by day.

A day's records join the nearest centre as the centres stood before that day.
Each centre then moves to the weighted mean of where it was and what joined it,
with its earlier weight multiplied by ``keep``.  So old traffic fades out, and
with ``keep`` 1 a centre is the running mean of all it ever got.

The state after each micro-batch is one small table: the centres before and
after every day that the batch touched, and the sums of the open day.  It is
written under the batch's id.  The next batch starts from it, a batch that runs
again replaces its own, and all of them together are the history of the centres.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterlens.functions.distance import quote
from clusterlens.operators.clustering import round_sums
from clusterlens.operators.tables import complete_condition
from clusterlens.schema import NUMERIC
from clusterlens.streaming.jobs import read_versioned

VERSION = "day date, cluster int, n_rows bigint, weight double, center array<double>"
STATE = VERSION + ", total array<double>, weight_before double, center_before array<double>"


def joined(df: DataFrame, centres: np.ndarray, features=NUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """Complete rows nearest to each centre, and the sums of their features."""
    rows = df.where(complete_condition(features)).select(*[F.col(quote(f)).cast("double") for f in features])
    counts, _, totals = round_sums(rows, {0: centres}, len(features))[0]
    return counts, totals


def moved(weight: np.ndarray, centres: np.ndarray, n: np.ndarray, total: np.ndarray, keep: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and centres after a day that added ``n`` rows with these feature sums."""
    after = keep * weight + n
    filled = after > 0
    out = centres.copy()
    out[filled] = (keep * weight[filled, None] * centres[filled] + total[filled]) / after[filled, None]
    return after, out


class _Day:
    """Centres before a day, and what has joined them so far."""

    def __init__(self, day, weight: np.ndarray, centres: np.ndarray, n: np.ndarray | None = None, total: np.ndarray | None = None):
        self.day, self.weight, self.centres = day, weight, centres
        self.n = np.zeros(len(centres)) if n is None else n
        self.total = np.zeros(centres.shape) if total is None else total

    def rows(self, keep: float) -> list[tuple]:
        weight, centres = moved(self.weight, self.centres, self.n, self.total, keep)
        lists = [a.tolist() for a in (weight, centres, self.total, self.weight, self.centres)]
        return [(self.day, i, int(n), *own) for i, (n, *own) in enumerate(zip(self.n, *lists))]

    @classmethod
    def last(cls, spark: SparkSession, path: str) -> _Day | None:
        """The latest day of a stored state."""
        state = spark.read.schema(STATE).parquet(path)
        rows = state.join(state.agg(F.max("day").alias("day")), "day").orderBy("cluster").collect()
        if not rows:
            return None
        columns = ("weight_before", "center_before", "n_rows", "total")
        return cls(rows[0]["day"], *(np.array([r[c] for r in rows], np.float64) for c in columns))


def start_following(
    stream: DataFrame,
    centres: np.ndarray,
    weights: np.ndarray,
    sink: str,
    checkpoint: str,
    keep: float = 0.5,
    time: str = "ingest_ts",
    features=NUMERIC,
) -> StreamingQuery:
    """Let ``centres`` follow ``stream``; :func:`centre_versions` reads how they stood after each day.

    Records must come in the order of ``time``, up to any order within a day;
    one that comes after its day was closed counts to the open day.  A day with
    records that all lack a feature still makes the weights fade.
    """

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        open_day = _Day.last(spark, f"{sink}/batch_id={batch_id - 1}") if batch_id else None
        dated = batch.select(F.to_date(time).alias("__day"), *[quote(f) for f in features]).persist()
        try:
            touched = [open_day] if open_day else []
            for (day,) in sorted(dated.where("__day IS NOT NULL").select("__day").distinct().collect()):
                if open_day is None:
                    open_day = _Day(day, np.asarray(weights, np.float64), np.asarray(centres, np.float64))
                    touched.append(open_day)
                elif day > open_day.day:
                    open_day = _Day(day, *moved(open_day.weight, open_day.centres, open_day.n, open_day.total, keep))
                    touched.append(open_day)
                n, total = joined(dated.where(F.col("__day") == day), open_day.centres, features)
                open_day.n, open_day.total = open_day.n + n, open_day.total + total
        finally:
            dated.unpersist()
        rows = [r for day in touched for r in day.rows(keep)]
        spark.createDataFrame(rows, STATE).coalesce(1).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(follow).start()


def centre_versions(spark: SparkSession, sink: str) -> DataFrame:
    """(day, cluster, n_rows, weight, center): the centres after every day, the open one included."""
    return read_versioned(spark, sink, ["day", "cluster"]).select("day", "cluster", "n_rows", "weight", "center")
