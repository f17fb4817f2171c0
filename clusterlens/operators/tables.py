"""Table-level operators: profiling, de-duplication, quarantine, sampling.

These are single-pass scans with built-in aggregates (partial aggregation,
codegen), or one keyed shuffle where rows must meet their copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterlens.functions.stats import keyed_sample_condition
from clusterlens.schema import CATEGORICAL, NUMERIC

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position; a wrong count is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, nulls, NaN, distinct values and numeric range.

    Counts and ranges come from one aggregation pass.  Distinct counts are
    exact: every value becomes a (column, value) pair, with the value in a
    slot of its own type (integral, floating or text) so nothing is formatted
    as a string that need not be.  Pairs are de-duplicated with partial
    aggregation and counted per column, so the shuffle carries each
    partition's distinct pairs once.  Grouping keys treat every NaN as one
    value and -0.0 as 0.0.
    """
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    pairs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        is_num = isinstance(f.dataType, _NUMERIC_TYPES)
        is_float = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        aggs.append((F.count(F.when(F.isnan(c), 1)) if is_float else F.lit(0)).alias(f"a{i}"))
        if is_num:
            v = c.cast("double")
            finite = F.when(~F.isnan(v), v) if is_float else v
            aggs.append(F.min(finite).alias(f"lo{i}"))
            aggs.append(F.max(finite).alias(f"hi{i}"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"lo{i}"))
            aggs.append(F.lit(None).cast("double").alias(f"hi{i}"))
        is_integral = isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        pairs.append(
            F.struct(
                F.lit(i).alias("col"),
                (c.cast("bigint") if is_integral else F.lit(None).cast("bigint")).alias("l"),
                (c.cast("double") if is_float else F.lit(None).cast("double")).alias("d"),
                (F.lit(None).cast("string") if is_integral or is_float else c.cast("string")).alias("s"),
            )
        )
    one = df.agg(*aggs)
    distinct = (
        df.select(F.inline(F.array(*pairs)))
        .filter(F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull())
        .groupBy("col", "l", "d", "s")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("col")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("col"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("__rows").cast("bigint").alias("n_rows"),
                F.col(f"n{i}").cast("bigint").alias("n_null"),
                F.col(f"a{i}").cast("bigint").alias("n_nan"),
                F.col(f"lo{i}").cast("double").alias("min_num"),
                F.col(f"hi{i}").cast("double").alias("max_num"),
            )
            for i, f in enumerate(fields)
        ]
    )
    stats = one.select(F.inline(rows))
    return stats.join(F.broadcast(distinct), "col", "left").select(
        "column_name",
        "data_type",
        "n_rows",
        "n_null",
        "n_nan",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_num",
        "max_num",
    )


def dedupe_first_arrival(df: DataFrame, key: str = "conn_id", order: str = "ingest_ts") -> DataFrame:
    """One row per key, the copy with the smallest ``order`` value.

    A ``min_by`` aggregate over the whole row: partial aggregation keeps one
    candidate per key and partition before the shuffle, so a key with many
    copies costs no more than one with a single copy.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    best = df.groupBy(key).agg(F.min_by(packed, F.col(order)).alias("__row"))
    return best.select(*[F.col(f"__row.`{c}`").alias(c) for c in cols])


def dedupe_latest(df: DataFrame, key: str = "conn_id", order: str = "ingest_ts") -> DataFrame:
    """One row per key, the copy with the largest ``order`` value."""
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    best = df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("__row"))
    return best.select(*[F.col(f"__row.`{c}`").alias(c) for c in cols])


def unfit_reasons(features: Sequence[str] = NUMERIC, categorical: Sequence[str] = CATEGORICAL, order: Sequence[str] | None = None) -> tuple[Column, Column]:
    """(first_bad_column, n_bad) over numeric features that are null or NaN and
    categoricals that are null, in ``order`` (table order by default)."""
    checks = {}
    for f in features:
        v = F.col(f"`{f}`").cast("double")
        checks[f] = v.isNull() | F.isnan(v)
    for c in categorical:
        checks[c] = F.col(f"`{c}`").isNull()
    names = list(order) if order is not None else list(checks)
    names = [n for n in names if n in checks]
    first = None
    for n in reversed(names):
        first = F.when(checks[n], F.lit(n)).otherwise(first) if first is not None else F.when(checks[n], F.lit(n))
    n_bad = sum((F.when(checks[n], 1).otherwise(0) for n in names), F.lit(0))
    return first, n_bad.cast("int")


def fit_condition(features: Sequence[str] = NUMERIC, categorical: Sequence[str] = CATEGORICAL) -> Column:
    """True for rows clustering can use: finite numerics and non-null categoricals."""
    parts = [f"(CAST(`{f}` AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(`{f}` AS DOUBLE)))" for f in features]
    parts += [f"(`{c}` IS NOT NULL)" for c in categorical]
    return F.expr(" AND ".join(parts))


def complete_condition(features: Sequence[str] = NUMERIC) -> Column:
    """True for rows whose numeric features are all non-null and not NaN."""
    return fit_condition(features, [])


def keyed_sample(df: DataFrame, key: str = "conn_id", fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows whose key hashes under ``fraction``: repeatable, partition-independent,
    and all copies of a key kept or dropped together."""
    return df.filter(keyed_sample_condition(F.col(key), fraction, seed))


def unseen_values(new: DataFrame, old: DataFrame, columns: Sequence[str] = CATEGORICAL, ts: str = "ts") -> DataFrame:
    """(column_name, value, n_rows, first_ts) for values of ``new`` absent from ``old``.

    The training side is reduced to its distinct (column, value) pairs first,
    so the anti-join shuffles a vocabulary, not the training table.
    """
    def long(df: DataFrame, with_ts: bool) -> DataFrame:
        parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])
        cols = [F.inline(parts)] + ([F.col(ts).alias("__ts")] if with_ts else [])
        out = df.select(*cols) if not with_ts else df.select(F.col(ts).alias("__ts"), F.inline(parts))
        return out.filter(F.col("value").isNotNull())

    seen = long(old, False).distinct()
    fresh = long(new, True).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("__ts").alias("first_ts")
    )
    return fresh.join(seen, ["column_name", "value"], "left_anti")


def approx_quantiles(
    df: DataFrame, features: Sequence[str] = NUMERIC, fractions: Sequence[float] = (0.5, 0.99), rank_error: float = 0.001
) -> DataFrame:
    """Per feature: exact n_values and approximate quantiles in one pass.

    ``percentile_approx`` with accuracy ``A`` returns values whose rank is within
    ``n / A`` of the requested one; ``A`` is ten times ``1 / rank_error``.
    Null and NaN values are left out.
    """
    accuracy = int(round(10.0 / rank_error))
    aggs = []
    for i, f in enumerate(features):
        v = F.col(f"`{f}`").cast("double")
        v = F.when(~F.isnan(v), v)
        aggs.append(F.count(v).alias(f"n{i}"))
        aggs.append(F.percentile_approx(v, list(fractions), accuracy).alias(f"q{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"n{i}").cast("bigint").alias("n_values"),
                *[F.element_at(F.col(f"q{i}"), j + 1).cast("double").alias(f"p{int(round(q * 100))}") for j, q in enumerate(fractions)],
            )
            for i, f in enumerate(features)
        ]
    )
    return one.select(F.inline(rows))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str | None = None) -> DataFrame:
    """A Bernoulli sample without replacement; with ``key``, a keyed sample that
    does not depend on partitioning (see :func:`keyed_sample`)."""
    if key is not None:
        return keyed_sample(df, key, fraction, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def row_count(df: DataFrame) -> int:
    """Rows of ``df``: the denominator of the mean scores."""
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def sorted_preview(df: DataFrame, by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by several keys in mixed directions (a top-n, not a full sort)."""
    return df.orderBy(*by).limit(n)


class cached:
    """Context manager that keeps a DataFrame persisted for a block of repeated passes.

    >>> with cached(features) as f:
    ...     for k in ks: fit(f, k)
    """

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        return self.df.persist()

    def __exit__(self, *exc) -> None:
        self.df.unpersist()
