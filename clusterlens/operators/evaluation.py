"""Cluster evaluation: sizes, costs, contingency tables and label entropy.

All of these are hash aggregations with a partial (map-side) phase, so even a
cluster that holds most rows is reduced to one row per partition before the
shuffle.  Entropy is computed from (cluster, label) counts, never by gathering a
cluster's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions.stats import entropy_of_counts


def label_counts(df: DataFrame, label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Rows per label (null label is its own row), with ``n_rows`` and ``share``."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(*by)) if by else F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_rows") / total)


def label_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, largest first, then by label with null last."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return counts.select(
        label,
        "n_rows",
        (F.col("n_rows") / F.lit(float(total))).alias("share"),
    ).orderBy(F.col("n_rows").desc(), F.col(label).asc_nulls_last())


def label_entropy(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: n_rows and n_labels over non-null labels, and their entropy in nats."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_labels"),
        entropy_of_counts(F.col("c")).alias("entropy"),
    )


def contingency(df: DataFrame, by: Sequence[str] = (), cluster: str = "cluster", label: str = "label") -> DataFrame:
    """(by..., cluster, label, n_rows) with no zero cells."""
    return df.groupBy(*by, cluster, label).agg(F.count(F.lit(1)).alias("n_rows"))


def cluster_entropy(
    df: DataFrame, by: Sequence[str] = (), cluster: str = "cluster", label: str = "label"
) -> DataFrame:
    """Per cluster: n_rows, label entropy and their product ``weighted``.

    Rows with a null cluster or a null label are left out.
    """
    return entropy_of_cells(contingency(df, by, cluster, label), by, cluster, label)


def entropy_of_cells(
    cells: DataFrame, by: Sequence[str] = (), cluster: str = "cluster", label: str = "label"
) -> DataFrame:
    """:func:`cluster_entropy` from a contingency table."""
    labelled = cells.filter(F.col(cluster).isNotNull() & F.col(label).isNotNull())
    per = labelled.groupBy(*by, cluster).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        entropy_of_counts(F.col("n_rows")).alias("entropy"),
    )
    return per.withColumn("weighted", F.col("n_rows").cast("double") * F.col("entropy"))


def conditional_entropy(
    df: DataFrame, by: Sequence[str] = (), cluster: str = "cluster", label: str = "label"
) -> DataFrame:
    """Per group: n_rows labelled and clustered, and H(label | cluster) in nats."""
    return mean_entropy(cluster_entropy(df, by, cluster, label), by)


def mean_entropy(per: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: the rows of its clusters and their entropies' mean, weighted by rows."""
    return per.groupBy(*by).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.coalesce(
            F.greatest(F.sum("weighted") / F.sum("n_rows"), F.lit(0.0)),
            F.lit(0.0),
        ).alias("weighted_entropy"),
    )


def cluster_purity(
    df: DataFrame, by: Sequence[str] = (), cluster: str = "cluster", label: str = "label"
) -> DataFrame:
    """Per cluster: n_labelled, the majority label (ties to the smallest), its count, purity."""
    labelled = df.filter(F.col(cluster).isNotNull() & F.col(label).isNotNull())
    cells = contingency(labelled, by, cluster, label)
    return cells.groupBy(*by, cluster).agg(
        F.sum("n_rows").cast("bigint").alias("n_labelled"),
        F.min_by(F.col(label), F.struct(-F.col("n_rows"), F.col(label))).alias("top_label"),
        F.max("n_rows").cast("bigint").alias("top_rows"),
    ).withColumn("purity", F.col("top_rows") / F.col("n_labelled"))


def cost(df: DataFrame, by: Sequence[str] = (), dist: str = "sq_distance") -> DataFrame:
    """Per group: n_scored, n_unscored, total_cost and mean_cost of squared distances."""
    return df.groupBy(*by).agg(
        F.count(dist).alias("n_scored"),
        F.sum(F.when(F.col(dist).isNull(), 1).otherwise(0)).cast("bigint").alias("n_unscored"),
        F.sum(dist).alias("total_cost"),
    ).withColumn(
        "mean_cost",
        F.when(F.col("n_scored") > 0, F.col("total_cost") / F.col("n_scored")),
    )


def cluster_sizes(df: DataFrame, by: Sequence[str] = (), cluster: str = "cluster") -> DataFrame:
    """Rows per cluster (null cluster is the unscorable rows)."""
    return df.groupBy(*by, cluster).agg(F.count(F.lit(1)).alias("n_rows"))


def fit_summary(
    df: DataFrame, by: Sequence[str] = (), cluster: str = "cluster", label: str = "label", dist: str = "sq_distance"
) -> DataFrame:
    """Per group: cost, clusters in use and label entropy given the cluster, with each row scored once.

    Every figure follows from one aggregate per cluster and label.  ``n_rows``
    and ``total_cost`` take all rows; ``n_labelled`` and ``weighted_entropy``
    only those with a cluster and a label.
    """
    cells = df.groupBy(*by, cluster, label).agg(F.count(F.lit(1)).alias("n"), F.sum(dist).alias("cost"))
    labelled = F.when(F.col(cluster).isNotNull() & F.col(label).isNotNull(), F.col("n"))
    per = cells.groupBy(*by, cluster).agg(
        F.sum("n").alias("n"),
        F.sum("cost").alias("cost"),
        F.coalesce(F.sum(labelled), F.lit(0)).alias("known"),
        entropy_of_counts(labelled).alias("entropy"),
    )
    mean = F.sum(F.col("known") * F.col("entropy")) / F.nullif(F.sum("known"), F.lit(0))
    return per.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_cost"),
        F.count(cluster).alias("n_used"),
        F.coalesce(F.sum("known"), F.lit(0)).alias("n_labelled"),
        F.coalesce(F.greatest(mean, F.lit(0.0)), F.lit(0.0)).alias("weighted_entropy"),
    )
