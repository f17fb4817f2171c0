"""Saved centre sets: validation, loading and long-form listing.

A centre set is a table ``(set_id, cluster, center ARRAY<DOUBLE>)``.  Before a
set scores anything it must pass :func:`check_centre_sets`; only usable sets
are ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.schema import NUMERIC


def check_centre_sets(centre_sets: DataFrame, dim: int = len(NUMERIC)) -> DataFrame:
    """One row per set: k, min_len, max_len, n_same, usable.

    ``n_same`` counts centres equal in every value to a lower-id centre of the
    same set (k minus the number of distinct centres).  A set is usable when
    every centre has exactly ``dim`` finite values and the cluster ids are
    exactly 0 to k-1.
    """
    c = centre_sets.select("set_id", "cluster", "center")
    good_values = F.forall("center", lambda v: v.isNotNull() & ~F.isnan(v))
    per_set = c.groupBy("set_id").agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.min(F.size("center")).cast("int").alias("min_len"),
        F.max(F.size("center")).cast("int").alias("max_len"),
        F.countDistinct("cluster").alias("n_ids"),
        F.min("cluster").alias("min_id"),
        F.max("cluster").alias("max_id"),
        F.bool_and(F.coalesce(good_values & (F.size("center") == dim), F.lit(False))).alias("good"),
    )
    distinct = c.groupBy("set_id", "center").agg(F.count(F.lit(1)).alias("copies"))
    same = distinct.groupBy("set_id").agg(F.sum(F.col("copies") - 1).cast("int").alias("n_same"))
    return (
        per_set.join(same, "set_id", "left")
        .select(
            "set_id",
            "k",
            "min_len",
            "max_len",
            F.coalesce("n_same", F.lit(0)).cast("int").alias("n_same"),
            (
                F.col("good")
                & (F.col("min_id") == 0)
                & (F.col("max_id") == F.col("k") - 1)
                & (F.col("n_ids") == F.col("k"))
            ).alias("usable"),
        )
    )


def usable_centre_rows(centre_sets: DataFrame, dim: int = len(NUMERIC)) -> DataFrame:
    """The rows of usable centre sets only."""
    usable = check_centre_sets(centre_sets, dim).filter("usable").select("set_id")
    return centre_sets.join(usable, "set_id", "left_semi")


def load_centre_sets(
    centre_sets: DataFrame, dim: int = len(NUMERIC), set_ids: Sequence[int] | None = None
) -> dict[int, np.ndarray]:
    """Collect usable centre sets to the driver as ``{set_id: k x dim array}``.

    Sets of any size are read whole; scoring sends large ones to the executors
    in blocks.
    """
    rows = usable_centre_rows(centre_sets, dim)
    if set_ids is not None:
        rows = rows.filter(F.col("set_id").isin([int(s) for s in set_ids]))
    out: dict[int, list[tuple[int, np.ndarray]]] = {}
    for r in rows.select("set_id", "cluster", "center").toLocalIterator():
        out.setdefault(int(r["set_id"]), []).append((int(r["cluster"]), np.asarray(r["center"], dtype=np.float64)))
    return {s: np.vstack([c for _, c in sorted(v, key=lambda t: t[0])]) for s, v in sorted(out.items())}


def centre_table(centre_sets: DataFrame, features: Sequence[str] = NUMERIC) -> DataFrame:
    """Usable centres in long form: (set_id, cluster, position, feature, value)."""
    names = F.array(*[F.lit(f) for f in features])
    rows = usable_centre_rows(centre_sets, len(features))
    return rows.select(
        "set_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.posexplode("center").alias("position", "value"),
    ).select(
        "set_id",
        "cluster",
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position") + 1).alias("feature"),
        F.col("value").cast("double").alias("value"),
    )
