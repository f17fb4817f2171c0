"""Column expressions for squared distances, nearest centres and projections.

Everything here builds plain Catalyst expressions, so the work stays inside
whole-stage code generation and runs where the data is.  Centres and
projection matrices are small driver-side arrays; they become literals in the
plan, which is how a fixed model is shipped to every task.

Long sums are written as SQL text and parsed once: building thousands of
Column objects one call at a time costs far more than the query itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of centre coordinates unrolled into generated JVM code.  Whole-stage
# code generation puts a projection in one method; at a few hundred terms (k=8 over
# 38 features) that method passes the 64 KB limit and the stage falls back to
# interpreted evaluation, slower than one Arrow batch through NumPy.  Larger models
# use the vectorised assignment in ``functions.nearest``.
MAX_UNROLLED_TERMS = 128


def as_double(cols: Sequence[str | Column]) -> list[Column]:
    """The given columns cast to double."""
    return [(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols]


def all_finite(values: Sequence[Column]) -> Column:
    """True when every value is non-null and not NaN; never null itself."""
    cond = F.lit(True)
    for v in values:
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return F.coalesce(cond, F.lit(False))


def all_finite_sql(names: Sequence[str]) -> Column:
    """:func:`all_finite` over named columns, built as one SQL expression."""
    parts = [f"({quote(n)} IS NOT NULL AND NOT isnan({quote(n)}))" for n in names]
    return F.expr(f"coalesce({' AND '.join(parts)}, false)")


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(x: float) -> str:
    """A double as SQL text that parses back to the same value."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({repr(x)}D)"


def sq_distance_sql(names: Sequence[str], centre: Sequence[float]) -> str:
    """SQL for the squared Euclidean distance of named columns to one centre.

    The sum runs over the coordinates in order; the difference is taken before
    squaring so that large magnitudes (byte counts near 1e9) keep precision.
    """
    if len(names) != len(centre):
        raise ValueError(f"centre has {len(centre)} values, the row has {len(names)}")
    terms = []
    for n, c in zip(names, centre):
        diff = f"({quote(n)} - {double_literal(c)})"
        terms.append(f"{diff} * {diff}")
    return " + ".join(terms)


def sq_distance(names: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of the named double columns to one centre."""
    return F.expr(sq_distance_sql(names, centre))


def distance_array(names: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Array of squared distances to each centre; element i is cluster i."""
    k = len(centres)
    if k == 0:
        raise ValueError("no centres")
    if k * len(names) > MAX_UNROLLED_TERMS:
        raise ValueError(
            f"{k} centres of {len(names)} values are too many to unroll; "
            "use clusterlens.functions.nearest.nearest_centre_vectorised"
        )
    return F.expr("array(" + ", ".join(sq_distance_sql(names, c) for c in centres) + ")")


def argmin(distances: Column) -> tuple[Column, Column]:
    """(cluster, distance) of the smallest element of a distance array.

    ``array_position`` finds the first occurrence, so ties go to the lowest id.
    Reference ``distances`` by name: it is used twice.
    """
    best = F.array_min(distances)
    return (F.array_position(distances, best) - 1).cast("int"), best.cast("double")


def dot_sql(names: Sequence[str], weights: Sequence[float]) -> str:
    """SQL for the sum of value times weight over named columns, in order."""
    if len(names) != len(weights):
        raise ValueError(f"{len(weights)} weights for {len(names)} values")
    return " + ".join(f"{quote(n)} * {double_literal(w)}" for n, w in zip(names, weights))


def dot(names: Sequence[str], weights: Sequence[float]) -> Column:
    """Sum of value times weight over the named columns, in order."""
    return F.expr(dot_sql(names, weights))
