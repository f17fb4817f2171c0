"""Vectorised nearest-centre assignment for models too wide to unroll.

A model with k centres in d dimensions needs k*d terms per row.  Up to a few
thousand terms, ``functions.distance.nearest_centre`` keeps the work in
generated JVM code.  Beyond that (k=180 on ~100 mixed features), rows travel to
Python in Arrow batches and NumPy does the arithmetic:

1. a matrix product ranks all centres by the expanded form
   ``|c|^2 - 2 x.c``, short of ``|x|^2`` (fast, but inexact in the last bits);
2. every centre within the rounding bound of the best is re-scored exactly as
   the sum, in coordinate order, of ``(x - c)^2``;
3. the exact minimum wins, ties to the lowest cluster id.

Step 2 uses the same operation order as the unrolled expression, so both paths
give bit-identical distances.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from clusterlens.functions.distance import quote

_EPS = np.finfo(np.float64).eps
#: Rows compared with all centres at a time, so that their distances stay in the processor's cache.
CHUNK = 1000


def _ship_by_value() -> None:
    """Send this module's code with the task, so executors need not have the
    package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()


def nearest_rows(x: np.ndarray, centres: np.ndarray, rest: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centre of each row of ``x``.

    ``rest`` (rows x centres) holds squared distances over further coordinates.

    Returns (cluster, sq_distance, ok) where ``ok`` marks rows without NaN;
    cluster and distance are undefined elsewhere.  A row with an infinite value
    is infinitely far from every centre, so the first one is its nearest.
    """
    n, d = x.shape
    if n > CHUNK:
        parts = [nearest_rows(x[i : i + CHUNK], centres, None if rest is None else rest[i : i + CHUNK]) for i in range(0, n, CHUNK)]
        return tuple(np.concatenate(p) for p in zip(*parts))
    ok = ~np.isnan(x).any(axis=1)
    finite = np.isfinite(x).all(axis=1)
    cluster = np.zeros(n, dtype=np.int64)
    dist = np.where(finite, 0.0, np.inf)
    if not finite.any():
        return cluster, dist, ok
    xs = x[finite]
    xx = np.einsum("ij,ij->i", xs, xs)
    cc = np.einsum("ij,ij->i", centres, centres)
    approx = xs @ (-2.0 * centres.T)  # |x|^2 is the same for all centres
    approx += cc
    margin = 8.0 * (d + 2) * _EPS * (xx + cc.max()) + 1e-300
    if rest is not None:
        rest = rest[finite]
        approx += rest
    best = approx.min(axis=1)
    if rest is not None:
        margin += 4.0 * _EPS * (np.abs(best) + xx)
    cand_r, cand_c = np.nonzero(approx <= (best + 2.0 * margin)[:, None])
    exact = np.zeros(len(cand_r), dtype=np.float64)
    for j in range(d):
        diff = xs[cand_r, j] - centres[cand_c, j]
        exact += diff * diff
    if rest is not None:
        exact += rest[cand_r, cand_c]
    order = np.lexsort((cand_c, exact, cand_r))
    first = np.ones(len(order), dtype=bool)
    first[1:] = cand_r[order][1:] != cand_r[order][:-1]
    pick = order[first]
    cluster[finite] = cand_c[pick]
    dist[finite] = exact[pick]
    return cluster, dist, ok


def nearest_centre_vectorised(values: Sequence[str | Column], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (cluster int, sq_distance double) of the nearest centre.

    Values must be doubles; null fields when any value is null or NaN.  ``centres`` is a small k x d
    array captured in the task closure.
    """
    c = np.asarray(centres, dtype=np.float64)
    if c.ndim != 2 or c.shape[1] != len(values):
        raise ValueError(f"centres of shape {c.shape} do not match {len(values)} values")
    names = [f"v{i}" for i in range(len(values))]

    @F.pandas_udf("cluster int, sq_distance double")
    def _nearest(batch: pd.DataFrame) -> pd.DataFrame:
        x = batch.to_numpy(dtype=np.float64, na_value=np.nan)
        cluster, dist, ok = nearest_rows(x, c)
        cl = pd.Series(cluster.astype(np.int32), dtype="Int32")
        di = pd.Series(dist, dtype="Float64")
        cl[~ok] = pd.NA
        di[~ok] = pd.NA
        return pd.DataFrame({"cluster": cl, "sq_distance": di})

    # Declared non-deterministic only so the optimizer never copies this call into a
    # pushed-down filter: it would then run twice per row, once before any repartition.
    nearest = _nearest.asNondeterministic()
    if all(isinstance(v, str) for v in values):
        packed = F.expr("struct(" + ", ".join(f"{quote(v)} AS {nm}" for v, nm in zip(values, names)) + ")")
    else:
        cols = [(F.col(v) if isinstance(v, str) else v) for v in values]
        packed = F.struct(*[v.alias(nm) for v, nm in zip(cols, names)])
    return nearest(packed)


def category_distances(centres: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Squared distance from each category value's one-hot code to each centre (values + 1 rows).

    ``centres`` (k x slots) and ``scales`` cover the slots of one column; the
    last row is the value without a slot, which encodes as all zeros.
    """
    square, edge = centres**2, np.zeros((centres.shape[0], 1))
    before = np.hstack([edge, np.cumsum(square, axis=1)])
    after = np.hstack([np.cumsum(square[:, ::-1], axis=1)[:, ::-1], edge])
    return np.hstack([before[:, :-1] + after[:, 1:] + (scales - centres) ** 2, before[:, -1:]]).T


def nearest_mixed_centre(
    numeric: Sequence[str], vocabularies: Mapping[str, Sequence[str]], scales: Sequence[float], centres: np.ndarray
) -> Column:
    """Struct (cluster int, sq_distance double) of the nearest centre of a row with categories.

    Only the numerics and the category values travel: what a value adds to each
    centre's distance is looked up.  Null fields when a numeric is null or NaN,
    or a category is null or not in its vocabulary.
    """
    d, factors, own = len(numeric), np.asarray(scales)[: len(numeric)], np.ascontiguousarray(centres[:, : len(numeric)])
    tables = _category_tables(d, vocabularies, np.asarray(scales), centres)

    @F.pandas_udf("cluster int, sq_distance double")
    def _nearest(batch: pd.DataFrame) -> pd.DataFrame:
        x = batch.iloc[:, :d].to_numpy(dtype=np.float64, na_value=np.nan) * factors
        rest, known = np.zeros((len(batch), len(own))), np.ones(len(batch), dtype=bool)
        for j, (values, table) in enumerate(tables):
            code = values.get_indexer(batch.iloc[:, d + j])
            known &= code >= 0
            rest += table[code]
        cluster, dist, ok = nearest_rows(x, own, rest)
        out = pd.DataFrame({"cluster": pd.Series(cluster, dtype="Int32"), "sq_distance": pd.Series(dist, dtype="Float64")})
        out[~(ok & known)] = pd.NA
        return out

    return _nearest.asNondeterministic()(_packed(numeric, vocabularies))  # see nearest_centre_vectorised


def distance_parts(
    numeric: Sequence[str], vocabularies: Mapping[str, Sequence[str]], scales: Sequence[float], centres: np.ndarray, cluster: str
) -> Column:
    """What each source column adds to a row's squared distance to the centre in column ``cluster``.

    An array in the order of the columns, numerics first.  NaN or null marks a
    value that cannot be placed; the other values of such a row mean nothing.
    """
    d, factors, own = len(numeric), np.asarray(scales)[: len(numeric)], np.ascontiguousarray(centres[:, : len(numeric)])
    tables = _category_tables(d, vocabularies, np.asarray(scales), centres)

    @F.pandas_udf("array<double>")
    def _parts(batch: pd.DataFrame, cluster: pd.Series) -> pd.Series:
        near = cluster.fillna(0).to_numpy(dtype=np.int64)
        out = np.empty((len(batch), d + len(tables)))
        out[:, :d] = (batch.iloc[:, :d].to_numpy(dtype=np.float64, na_value=np.nan) * factors - own[near]) ** 2
        for j, (values, table) in enumerate(tables):
            code = values.get_indexer(batch.iloc[:, d + j])
            out[:, d + j] = np.where(code < 0, np.nan, table[code, near])
        return pd.Series(list(out))

    return _parts(_packed(numeric, vocabularies), F.col(cluster))


def _category_tables(
    at: int, vocabularies: Mapping[str, Sequence[str]], scales: np.ndarray, centres: np.ndarray
) -> list[tuple[pd.Index, np.ndarray]]:
    """Per categorical column, whose slots start at ``at``: its values and their distances to every centre."""
    tables = []
    for values in vocabularies.values():
        end = at + len(values) - 1
        tables.append((pd.Index(values), category_distances(centres[:, at:end], scales[at:end])))
        at = end
    if at != centres.shape[1]:
        raise ValueError(f"centres of shape {centres.shape} do not match {at} slots")
    return tables


def _packed(numeric: Sequence[str], categorical: Iterable[str]) -> Column:
    fields = [F.col(quote(n)).cast("double").alias(f"v{i}") for i, n in enumerate(numeric)]
    return F.struct(*fields, *(F.col(quote(n)).alias(f"c{i}") for i, n in enumerate(categorical)))
