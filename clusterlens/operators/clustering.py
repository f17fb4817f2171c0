"""k-means fitting: MLlib's k-means|| and a repeatable Lloyd loop.

MLlib's ``KMeans`` fits weighted rows and R formulas; ``operators.blocks`` fits the rest.  Its seeding depends on the
partitioning, so two runs on differently split data may differ; results are
therefore checked by properties (sizes, nearest-centre law), not by value.

:func:`lloyd` is the repeatable fitter for given starting centres.  Each round
is one distributed pass: rows are assigned to the nearest centre (centres are
literals in the plan), then a grouped ``avg`` per cluster with partial
aggregation produces the new centres, so a cluster holding most rows is
reduced map-side.  Only k x d numbers come back to the driver per round and
each round's plan is rebuilt from the same input, so lineage does not grow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions.nearest import nearest_rows
from clusterlens.session import spread


@dataclass
class KMeansFit:
    """A fitted k-means model: centres (k x d) and fit diagnostics."""

    centres: np.ndarray
    iterations: int | None = None
    training_cost: float | None = None
    n_rows: int | None = None
    #: Total squared distance of the fitted rows to the final centres.
    cost: float | None = None


def fit_kmeans(
    df: DataFrame,
    vector_sql: str,
    k: int,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    init_mode: str = "k-means||",
) -> KMeansFit:
    """Fit MLlib k-means on the vector given by ``vector_sql`` (an array expression).

    The caller passes only fitting rows.  MLlib caches its own input when the
    input is not cached; ``k`` larger than the number of distinct points gives
    fewer centres, which is kept as is.
    """
    from pyspark.ml.functions import array_to_vector

    vectors = df.select(array_to_vector(F.expr(vector_sql)).alias("features"))
    return fit_vectors(vectors, k, seed, max_iter, tol, init_mode)


def fit_vectors(
    vectors: DataFrame,
    k: int,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    init_mode: str = "k-means||",
    weight: str | None = None,
) -> KMeansFit:
    """Fit MLlib k-means on the vector column ``features``, dense or sparse; ``weight`` names a column of row weights."""
    from pyspark.ml.clustering import KMeans

    if k < 2:
        raise ValueError("k-means needs k >= 2")
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode=init_mode, featuresCol="features")
    model = (km.setWeightCol(weight) if weight else km).fit(vectors)
    centres = np.asarray([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()], dtype=np.float64)
    summary = model.summary if model.hasSummary else None
    return KMeansFit(
        centres=centres,
        iterations=None if summary is None else int(summary.numIter),
        training_cost=None if summary is None else float(summary.trainingCost),
    )


@dataclass
class LloydResult:
    """Outcome of a Lloyd run from one starting set."""

    centres: np.ndarray
    rounds: int
    costs: list[float]
    moves: list[float]
    sizes: np.ndarray


def lloyd(
    df: DataFrame,
    features: Sequence[str],
    starts: Mapping[int, np.ndarray],
    max_iter: int = 20,
    tol: float = 1e-4,
) -> dict[int, LloydResult]:
    """Run Lloyd's algorithm from each starting centre set, all sets per pass.

    Each round assigns every row to its nearest centre (ties to the lowest
    id), then moves each centre to the mean of its rows; a centre without rows
    stays.  A set stops after the first round in which no centre moves more
    than ``tol`` (Euclidean), or after ``max_iter`` rounds.  ``costs[r]`` is the
    total squared distance at the start of round r+1.  ``df`` holds only
    complete rows; it is cached for the length of the run.

    A round is one pass: each partition assigns its rows in NumPy and keeps,
    per (set, cluster), the row count, the sum of squared distances and the
    coordinate sums; those partial sums (k rows per set and partition) are
    added up with a grouped aggregate.
    """
    d = len(features)
    data = spread(df.select(*[F.col(f"`{f}`").cast("double").alias(f"__f{i}") for i, f in enumerate(features)])).persist()
    try:
        current = {s: np.asarray(c, dtype=np.float64).copy() for s, c in starts.items()}
        state = {s: LloydResult(c.copy(), 0, [], [], np.zeros(c.shape[0], dtype=np.int64)) for s, c in current.items()}
        active = set(current)
        while active:
            models = {int(s): current[s].copy() for s in sorted(active)}
            sums = round_sums(data, models, d)
            for s in list(active):
                st = state[s]
                k = current[s].shape[0]
                counts, cost, coords = sums.get(s, (np.zeros(k), 0.0, np.zeros((k, d))))
                new = current[s].copy()
                filled = counts > 0
                new[filled] = coords[filled] / counts[filled, None]
                move = float(np.sqrt(((new - current[s]) ** 2).sum(axis=1)).max()) if new.size else 0.0
                st.costs.append(float(cost))
                st.moves.append(move)
                st.rounds += 1
                st.sizes = counts.astype(np.int64)
                current[s] = new
                st.centres = new
                if move <= tol or st.rounds >= max_iter:
                    active.discard(s)
        return state
    finally:
        data.unpersist()


def round_sums(data: DataFrame, models: dict[int, np.ndarray], d: int) -> dict[int, tuple[np.ndarray, float, np.ndarray]]:
    """Per model: (rows per cluster, total squared distance, coordinate sums per cluster).

    Partials leave each partition in long form, one value per (model, cluster,
    slot): slot -1 is the row count, -2 the squared distance, 0..d-1 the
    coordinate sums.  A grouped sum with partial aggregation adds them up.
    """

    def partial(batches):
        acc = {m: np.zeros((c.shape[0], d + 2)) for m, c in models.items()}
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64)
            for m, c in models.items():
                cluster, dist, _ = nearest_rows(x, c)
                a = acc[m]
                a[:, d] += np.bincount(cluster, minlength=c.shape[0])
                a[:, d + 1] += np.bincount(cluster, weights=dist, minlength=c.shape[0])
                np.add.at(a[:, :d], cluster, x)
        for m, a in acc.items():
            k = a.shape[0]
            slots = np.concatenate([np.arange(d), [-1, -2]])
            yield pd.DataFrame(
                {
                    "m": np.full(k * (d + 2), m, dtype=np.int64),
                    "cluster": np.repeat(np.arange(k, dtype=np.int32), d + 2),
                    "slot": np.tile(slots, k).astype(np.int32),
                    "v": a.reshape(-1),
                }
            )

    parts = data.mapInPandas(partial, "m bigint, cluster int, slot int, v double")
    summed = parts.groupBy("m", "cluster", "slot").agg(F.sum("v").alias("v")).collect()
    out = {m: np.zeros((c.shape[0], d + 2)) for m, c in models.items()}
    for r in summed:
        j = int(r["slot"])
        out[int(r["m"])][int(r["cluster"]), d if j == -1 else d + 1 if j == -2 else j] = r["v"]
    return {m: (a[:, d], float(a[:, d + 1].sum()), a[:, :d]) for m, a in out.items()}


def fit_kmeans_formula(
    df: DataFrame, formula: str = "~ .", k: int = 100, max_iter: int = 40, seed: int = 42, tol: float = 1e-4
) -> KMeansFit:
    """k-means on the features an R formula names (``~ .`` means every column).

    ``RFormula`` one-hot encodes string columns and assembles the vector; the
    fit is MLlib's k-means||.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import RFormula

    rf = RFormula(formula=formula, featuresCol="features", handleInvalid="error")
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features")
    model = Pipeline(stages=[rf, km]).fit(df)
    centres = np.asarray([np.asarray(c, dtype=np.float64) for c in model.stages[-1].clusterCenters()], dtype=np.float64)
    return KMeansFit(centres=centres)
