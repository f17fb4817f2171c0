"""Clusterings for every k from one fit, by merging its clusters.

Each fine cluster is kept as a few sums over its rows: how many there are, their
mean, their squared distances to it and their labels.  Such sums add up when
clusters merge, so the cost and the label entropy of every coarser clustering
follow without reading a row again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.functions.distance import quote
from clusterlens.operators.clustering import KMeansFit
from clusterlens.operators.features import FeatureModel


@dataclass
class ClusterSums:
    """Sums over the rows of each cluster that has any.

    ``cost`` is the summed squared distance to the cluster's own ``mean``;
    ``labels`` counts its labelled rows, one column for each label.
    """

    ids: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    cost: np.ndarray
    labels: np.ndarray


def cluster_sums(df: DataFrame, space: FeatureModel, model: KMeansFit, label: str = "label") -> ClusterSums:
    """Sums of the clusters that the rows of ``df`` form around the model's centres.

    Each row is placed once.  Category values and labels are counted by cluster,
    so no row is ever spread over its slots.
    """
    columns = [*space.numeric, *space.categorical, label]
    near = df.select(*[quote(c) for c in dict.fromkeys(columns)], space.nearest(model.centres).alias("__near"))
    placed = near.withColumn("__cluster", F.col("__near.cluster")).where("__cluster IS NOT NULL").persist()
    try:
        averages = [F.avg(F.col(quote(c)).cast("double")).alias(f"m{i}") for i, c in enumerate(space.numeric)]
        rows = placed.groupBy("__cluster").agg(F.count("*").alias("n"), F.sum("__near.sq_distance").alias("cost"), *averages)
        rows = rows.orderBy("__cluster").collect()
        ids = np.array([r["__cluster"] for r in rows], np.int64)
        at = {c: i for i, c in enumerate(ids.tolist())}
        n, cost = (np.array([r[c] for r in rows], np.float64) for c in ("n", "cost"))
        mean = np.zeros((len(ids), space.width))
        mean[:, : len(space.numeric)] = [[r[f"m{i}"] for i in range(len(space.numeric))] for r in rows]
        slots = {(source, value): i for i, (_, source, value) in enumerate(space.slots())}
        found: dict[str, int] = {}
        counts = []
        pairs = [F.struct(F.lit(c).alias("c"), F.col(quote(c)).cast("string").alias("v")) for c in (*space.categorical, label)]
        for r in placed.select("__cluster", F.posexplode(F.array(*pairs)).alias("i", "x")).groupBy("__cluster", "i", "x").count().toLocalIterator():
            if r["i"] == len(space.categorical):
                if r["x"]["v"] is not None:
                    counts.append((at[r["__cluster"]], found.setdefault(r["x"]["v"], len(found)), r["count"]))
            elif (r["x"]["c"], r["x"]["v"]) in slots:
                mean[at[r["__cluster"]], slots[r["x"]["c"], r["x"]["v"]]] = r["count"] / n[at[r["__cluster"]]]
    finally:
        placed.unpersist()
    labels = np.zeros((len(ids), len(found)))
    for cluster, name, count in counts:
        labels[cluster, name] = count
    mean *= np.asarray(space.scales())
    moved = ((mean - model.centres[ids]) ** 2).sum(axis=1) if len(ids) else np.empty(0)
    return ClusterSums(ids, n, mean, np.maximum(cost - n * moved, 0), labels)


@dataclass
class Merge:
    """At ``k`` clusters, ``gone`` has just joined ``kept``; the first entry merges nothing."""

    k: int
    kept: int | None
    gone: int | None
    total_cost: float
    weighted_entropy: float


def _surprise(labels: np.ndarray) -> np.ndarray:
    """Labelled rows times label entropy, for each row of counts."""
    total = labels.sum(axis=-1)
    each = np.where(labels > 0, labels * np.log(np.maximum(labels, 1)), 0).sum(axis=-1)
    return np.where(total > 0, total * np.log(np.maximum(total, 1)), 0) - each


def merge_all(sums: ClusterSums) -> list[Merge]:
    """Merge two clusters at a time, always those whose union costs least, until one is left."""
    n, mean, labels = sums.n.copy(), sums.mean.copy(), sums.labels.copy()
    k, known = len(n), max(labels.sum(), 1.0)
    alive = np.ones(k, bool)

    def union_costs(i: int) -> np.ndarray:
        costs = n[i] * n / (n[i] + n) * ((mean - mean[i]) ** 2).sum(axis=1)
        return np.where(alive & (np.arange(k) != i), costs, np.inf)

    price = np.array([union_costs(i) for i in range(k)]).reshape(k, k)
    surprise, total = _surprise(labels), float(sums.cost.sum())
    out = [Merge(k, None, None, total, float(surprise.sum() / known))] if k else []
    for left in range(k - 1, 0, -1):
        a, b = sorted(divmod(int(np.argmin(price)), k))
        total += float(price[a, b])
        mean[a] = (n[a] * mean[a] + n[b] * mean[b]) / (n[a] + n[b])
        n[a] += n[b]
        labels[a] += labels[b]
        alive[b], surprise[a], surprise[b] = False, _surprise(labels[a]), 0.0
        price[b], price[:, b] = np.inf, np.inf
        price[a] = price[:, a] = union_costs(a)
        entropy = max(out[-1].weighted_entropy, float(surprise.sum() / known))
        out.append(Merge(left, int(sums.ids[a]), int(sums.ids[b]), total, entropy))
    return out


MERGES = "k int, kept int, gone int, total_cost double, weighted_entropy double"


def save_merges(spark: SparkSession, merges: Sequence[Merge], path: str) -> None:
    rows = [(m.k, m.kept, m.gone, m.total_cost, m.weighted_entropy) for m in merges]
    spark.createDataFrame(rows, MERGES).coalesce(1).write.mode("overwrite").parquet(path)


def load_merges(spark: SparkSession, path: str) -> list[Merge]:
    return [Merge(*r) for r in spark.read.schema(MERGES).parquet(path).orderBy(F.desc("k")).collect()]


def merged_into(merges: Sequence[Merge], k: int, cluster: str = "cluster") -> Column:
    """The cluster among ``k`` that the fine cluster in column ``cluster`` belongs to."""
    leads: dict[int, int] = {}
    for m in reversed([m for m in merges if m.k >= k and m.gone is not None]):
        leads[m.gone] = leads.get(m.kept, m.kept)
    if not leads:
        return F.col(cluster)
    pairs = F.create_map(*[F.lit(x) for pair in leads.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, F.col(cluster)), F.col(cluster))
