"""Scoring rows against fixed centres, and distance thresholds.

Scoring is a map-only projection: the centres are literals (or a small array in
the task closure), so no shuffle is needed and filters and column pruning reach
the scan.  Several centre sets are scored in the same pass and the result is
one row per (input row, set).

Thresholds use a ranked window with a ``rank() <= n`` filter.  Spark plans that
as a per-partition group limit before the shuffle, so only the top n rows (plus
ties) of each partition and set travel, however large a set is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions.distance import (
    MAX_UNROLLED_TERMS,
    all_finite_sql,
    argmin,
    as_double,
    distance_array,
    quote,
)
from clusterlens.functions.nearest import nearest_centre_vectorised
from clusterlens.schema import NUMERIC
from clusterlens.session import spread

#: Parts of a group that are ranked on their own before the group as a whole.
RANKED_PARTS = 256
#: Centre coordinates that travel to the executors in one piece (8 MB of doubles).
BLOCK_VALUES = 1_000_000


def stage_doubles(
    df: DataFrame, keep: Sequence[str], features: Sequence[str | Column], fill: bool = False
) -> tuple[list[str], DataFrame]:
    """Select the kept columns plus the features as doubles named ``__f0, __f1, ...``.

    With ``fill``, the staged values are never null (a null or NaN becomes 0)
    and a ``__ok`` column records whether all were finite.  Non-nullable inputs
    let code generation drop a null branch per arithmetic step, which keeps
    the generated code of wide distance sums small.
    """
    if all(isinstance(f, str) for f in features):
        cast = [f"CAST({quote(f)} AS DOUBLE)" for f in features]
    else:
        vals = as_double(features)
        staged = df.select(*keep, *[v.alias(f"__v{i}") for i, v in enumerate(vals)])
        return stage_doubles(staged, keep, [f"__v{i}" for i in range(len(vals))], fill)
    fcols = [f"__f{i}" for i in range(len(features))]
    if not fill:
        return fcols, df.select(*keep, *[F.expr(c).alias(n) for c, n in zip(cast, fcols)])
    ok = " AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))" for c in cast)
    filled = [f"nanvl(coalesce({c}, 0D), 0D)" for c in cast]
    packed = "struct(" + ", ".join(f"{c} AS `{n}`" for c, n in zip(filled, fcols)) + f", coalesce({ok}, false) AS `__ok`)"
    return fcols, df.select(*keep, F.expr(packed).alias("__fs")).select(*keep, "__fs.*")


def _with_nearest(
    df: DataFrame,
    keep: Sequence[str],
    models: Mapping[int, np.ndarray],
    features: Sequence[str | Column],
    vectorised: bool = False,
) -> tuple[DataFrame, dict[int, tuple[str, str]]]:
    """Append, per model, a cluster and a distance column; returns their names.

    The work is laid out as stacked projections: finite-checked doubles, then
    one distance array per model, then its arg-min.  Each array is named so the
    optimizer keeps it as one computed value instead of repeating it.

    ``vectorised`` sends every model to the NumPy path.  Iterative callers use
    it: their centres change each round, and centres inlined as literals would
    make every round compile new code.
    """
    limit = -1 if vectorised else MAX_UNROLLED_TERMS
    small = {m: c for m, c in models.items() if c.shape[0] * len(features) <= limit}
    # The NumPy path finds nulls and NaN by itself; filling them here would take longer than its distances.
    fcols, base = stage_doubles(spread(df), keep, features, fill=bool(small))
    wide = {m: c for m, c in models.items() if m not in small}
    arrays = [distance_array(fcols, c.tolist()).alias(f"__d{m}") for m, c in small.items()]
    structs = [nearest_of_blocks(fcols, c).alias(f"__w{m}") for m, c in wide.items()]
    staged = base.select(*keep, *(["__ok"] if small else []), *arrays, *structs)
    out_cols = []
    names: dict[int, tuple[str, str]] = {}
    for m in models:
        cl, di = f"__cluster{m}", f"__dist{m}"
        if m in small:
            c, d = argmin(F.col(f"__d{m}"))
        else:
            c, d = F.col(f"__w{m}.cluster"), F.col(f"__w{m}.sq_distance")
        if small:
            c, d = (F.when(F.col("__ok"), x) for x in (c, d))
        out_cols += [c.alias(cl), d.alias(di)]
        names[m] = (cl, di)
    return staged.select(*keep, *out_cols), names


def nearest_of_blocks(values: Sequence[str], centres: np.ndarray) -> Column:
    """Struct (cluster, sq_distance) of the nearest centre, with a large model scored block by block."""
    rows = max(1, BLOCK_VALUES // max(1, len(values)))
    blocks = [(at, nearest_centre_vectorised(values, centres[at : at + rows])) for at in range(0, len(centres), rows)]
    if len(blocks) == 1:
        return blocks[0][1]
    found = F.array(*[F.struct(b["sq_distance"].alias("d"), (b["cluster"] + at).alias("c")) for at, b in blocks])
    return F.transform(F.array(F.array_min(found)), lambda x: F.struct(x["c"].alias("cluster"), x["d"].alias("sq_distance")))[0]


def assign_clusters(
    df: DataFrame,
    centres: np.ndarray,
    features: Sequence[str | Column] = NUMERIC,
) -> DataFrame:
    """Append ``cluster`` and ``sq_distance`` (null for rows with a null or NaN feature)."""
    keep = [c for c in df.columns if c not in ("cluster", "sq_distance")]
    out, names = _with_nearest(df, keep, {0: np.asarray(centres, dtype=np.float64)}, features)
    cl, di = names[0]
    return out.withColumnRenamed(cl, "cluster").withColumnRenamed(di, "sq_distance")


def score_sets(
    df: DataFrame,
    sets: Mapping[int, np.ndarray],
    keep: Sequence[str],
    features: Sequence[str] = NUMERIC,
    set_col: str = "set_id",
) -> DataFrame:
    """One row per input row and centre set: ``set_id``, the kept columns, cluster, sq_distance."""
    if not sets:
        raise ValueError("no usable centre sets")
    out, names = _with_nearest(df, list(keep), {int(s): np.asarray(c) for s, c in sets.items()}, features)
    parts = [
        F.struct(
            F.lit(int(s)).cast("bigint").alias(set_col),
            F.col(cl).alias("cluster"),
            F.col(di).alias("sq_distance"),
        )
        for s, (cl, di) in names.items()
    ]
    exploded = out.select(*keep, F.inline(F.array(*parts)))
    return exploded.select(set_col, *keep, "cluster", "sq_distance")


def distance_ranks(scored: DataFrame, n: int, by: Sequence[str] = ("set_id",)) -> DataFrame:
    """Rows whose distance ranks in the top ``n`` of their group, with ``dist_rank``.

    ``rank()`` gives tied distances the same rank, so the kept rows are exactly
    those with a distance at least the n-th largest (all rows when fewer than n
    are scored).  Null distances never rank.
    """
    first = F.rank().over(Window.partitionBy(*by, "__part").orderBy(F.col("sq_distance").desc()))
    last = F.rank().over(Window.partitionBy(*by).orderBy(F.col("sq_distance").desc()))
    few = in_parts(scored.filter(F.col("sq_distance").isNotNull())).withColumn("dist_rank", first).filter(F.col("dist_rank") <= n)
    return few.drop("__part").withColumn("dist_rank", last).filter(F.col("dist_rank") <= n)


def in_parts(scored: DataFrame) -> DataFrame:
    """Rows with a ``__part`` number, to rank within parts of a group before the whole group.

    The last task then sees the best of at most RANKED_PARTS parts, however
    many input partitions there are.
    """
    return scored.withColumn("__part", F.pmod(F.spark_partition_id(), F.lit(RANKED_PARTS)))


def reaching(scored: DataFrame, limits: Mapping[int, float], set_col: str = "set_id") -> DataFrame:
    """Rows whose distance reaches their set's threshold, filtered in place."""
    limit = F.lit(None).cast("double")
    for s, value in limits.items():
        limit = F.when(F.col(set_col) == F.lit(int(s)), F.lit(value)).otherwise(limit)
    return scored.filter(F.col("sq_distance") >= limit)


def thresholds(scored: DataFrame, n: int = 100, by: Sequence[str] = ("set_id",)) -> DataFrame:
    """Per group: ``threshold``, the n-th largest non-null distance counting repeats
    (the smallest if fewer exist), and ``n_flagged``, the rows reaching it."""
    top = distance_ranks(scored.select(*by, "sq_distance"), n, by)
    return top.groupBy(*by).agg(
        F.min("sq_distance").alias("threshold"),
        F.count(F.lit(1)).alias("n_flagged"),
    )


def threshold_value(scored: DataFrame, n: int = 100) -> float | None:
    """The n-th largest non-null distance of one scored table, as a driver scalar.

    A plain top-n: each partition keeps its n largest and one task merges them.
    """
    top = (
        scored.filter(F.col("sq_distance").isNotNull())
        .select("sq_distance")
        .orderBy(F.col("sq_distance").desc())
        .limit(n)
    )
    row = top.agg(F.min("sq_distance").alias("t")).first()
    return None if row is None else row["t"]


def flag_anomalies(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Append ``is_anomaly``: the distance is null (unscorable) or reaches the threshold."""
    t = F.lit(threshold).cast("double")
    return scored.withColumn(
        "is_anomaly",
        F.coalesce(F.col("sq_distance").isNull() | (F.col("sq_distance") >= t), F.lit(True)),
    )


def farthest_rows(scored: DataFrame, n: int = 100, key: Sequence[str] = ("conn_id", "ingest_ts")) -> DataFrame:
    """The ``n`` rows with the largest distance, ties broken by ``key``.

    Planned as a top-n (each partition keeps its n best, one task merges them).
    """
    return (
        scored.filter(F.col("sq_distance").isNotNull())
        .orderBy(F.col("sq_distance").desc(), *[F.col(k).asc() for k in key])
        .limit(n)
    )
