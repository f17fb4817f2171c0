"""A small weighted set of rows on which any clustering costs about the same as on all.

A few extreme rows can make up most of a clustering's cost, and an even sample
misses them.  So a rough clustering first shows how much each row could matter
to any set of centres: far rows, rows of costly clusters and rows of small ones
matter more.  Rows are drawn by that, and weighted by how many they stand for.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.functions.distance import quote
from clusterlens.operators.clustering import fit_kmeans
from clusterlens.operators.scoring import assign_clusters
from clusterlens.operators.sweeps import prepared, vector_sql
from clusterlens.session import fresh_work_path


def even_hash(key: Sequence[str], seed: int) -> Column:
    """A number in (0, 1) that depends only on the key and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[quote(k) for k in key]), 11).cast("double") + 0.5) / float(1 << 53)


def weighted_coreset(
    df: DataFrame, features: Sequence[str], key: Sequence[str], size: int = 5000, rough_k: int = 50, seed: int = 42
) -> DataFrame:
    """At most ``size`` rows of ``df`` as (key..., features, weight), with their features as an array of doubles.

    ``df`` holds rows whose features are all finite.  The draw depends on the
    keys, not on partitions.  A row's weight is 1 if it is sure to be drawn and
    the inverse of its chance otherwise; all rows are kept, with weight 1, if
    there are no more than ``size``.  The result is stored in the work folder.
    """
    data = prepared(df.select(*[quote(k) for k in key], *[F.col(quote(f)).cast("double").alias(f) for f in features]))
    path = fresh_work_path(df.sparkSession, "coreset")
    try:
        rough = fit_kmeans(data, vector_sql(features), rough_k, seed, max_iter=5).centres
        placed = assign_clusters(data, rough, features)
        clusters = placed.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("sq_distance").alias("cost")).collect()
        rows, cost = sum(r["n"] for r in clusters), sum(r["cost"] for r in clusters) or 1.0
        share = np.zeros(len(rough))
        for r in clusters:  # what each row of a cluster counts, whatever its own distance
            share[r["cluster"]] = r["cost"] / (r["n"] * cost) + 1 / (len(clusters) * r["n"]) + 1 / rows
        matter = F.col("sq_distance") / cost + F.lit(share.tolist())[F.col("cluster")]
        ranked = placed.withColumn("matter", matter).withColumn("priority", F.col("matter") / even_hash(key, seed))
        columns = [*[quote(k) for k in key], F.expr(vector_sql(features)).alias("features"), "matter", "priority"]
        ranked.select(*columns).orderBy(F.desc("priority")).limit(size + 1).write.parquet(path)
    finally:
        data.unpersist()
    drawn = df.sparkSession.read.parquet(path)
    found = drawn.agg(F.count("*").alias("n"), F.min("priority").alias("bar")).first()
    bar = found["bar"] if found["n"] > size else 0.0
    weight = F.greatest(F.lit(1.0), F.lit(bar) / F.col("matter"))
    return drawn.where(F.col("priority") > bar).select(*[quote(k) for k in key], "features", weight.alias("weight"))
