"""Anomaly thresholds for any span of days, from one small summary per day.

A day's summary holds how many rows have a distance, and its largest distances
with their counts: all those at or past the day's nth largest.  Summaries add up,
so a period's nth largest distance, and the rows that reach it, are exact
without reading a row again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.operators.scoring import distance_ranks

PERIODS = "first_day date, last_day date, n_scored bigint, threshold double, n_flagged bigint"


def daily_summaries(scored: DataFrame, n: int = 100, day: str = "day", dist: str = "sq_distance") -> DataFrame:
    """(day, n_scored, farthest) for each day of ``scored``; ``farthest`` lists distances and how many rows have them.

    Rows without a day are left out; a day without distances has an empty list.
    """
    rows = scored.where(F.col(day).isNotNull()).select(F.col(day).alias("day"), F.col(dist).alias("sq_distance"))
    far = distance_ranks(rows, n, ["day"]).groupBy("day", "sq_distance").agg(F.count("*").alias("n"))
    far = far.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("sq_distance", "n")), asc=False).alias("farthest"))
    counts = rows.groupBy("day").agg(F.count("sq_distance").alias("n_scored"))
    return counts.join(far, "day", "left").withColumn("farthest", F.coalesce("farthest", F.array().cast(far.schema["farthest"].dataType)))


def period_thresholds(summaries: DataFrame, n: int = 100) -> DataFrame:
    """(first_day, last_day, n_scored, threshold, n_flagged) for every pair of days, both included.

    ``threshold`` is the ``n``-th largest distance counting repeats, the smallest
    if there are fewer, or null.  Summaries made with the same or a larger ``n``
    can come from several tables and name a day more than once.
    """
    days: dict = {}
    for r in summaries.toLocalIterator():
        count, far = days.get(r["day"], (0, []))
        days[r["day"]] = (count + r["n_scored"], far + [tuple(x) for x in r["farthest"]])
    order = sorted(days)
    held = [(days[d][0], np.array(days[d][1], np.float64).reshape(-1, 2)) for d in order]

    def from_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in batch["first"]:
                scored, values, counts, out = 0, np.empty(0), np.empty(0), []
                for last in range(first, len(order)):
                    scored += held[last][0]
                    far = held[last][1]
                    values, place = np.unique(np.concatenate([values, far[:, 0]]), return_inverse=True)
                    counts = np.bincount(place, weights=np.concatenate([counts, far[:, 1]]), minlength=len(values))
                    reach = np.cumsum(counts[::-1])[::-1]  # rows at or past each distance
                    cut = max(int(np.count_nonzero(reach >= n)) - 1, 0)
                    values, counts = values[cut:], counts[cut:]
                    out.append((order[first], order[last], scored, values[0] if len(values) else None, int(counts.sum())))
                yield pd.DataFrame(out, columns=["first_day", "last_day", "n_scored", "threshold", "n_flagged"])

    spark = summaries.sparkSession
    starts = spark.range(len(order)).select(F.col("id").alias("first"))
    return starts.mapInPandas(from_each, PERIODS)
