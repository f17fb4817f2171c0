"""Principal components of numeric and categorical features without their covariance matrix.

One-hot slots can number many thousands, and their covariance matrix the square
of that.  So rows stay as they are stored, and each pass over them multiplies
the unseen matrix by a few dozen directions.  The first directions are random,
later ones are what the products add to them.  The best combinations of all
directions so far are the components, once another product leaves them in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions.distance import quote
from clusterlens.operators.features import FeatureModel

#: Directions multiplied in a pass beyond the components asked for.
SPARE = 20
#: How far a product may still turn a component, relative to the largest variance.
TURN = 1e-8


def covariance_times(rows: DataFrame, space: FeatureModel, means: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The slots' sample covariance matrix times ``directions`` (slots x some), in one pass."""
    d, numbers = space.width, len(space.numeric)
    scales = np.array([*space.scales(), 0.0])  # the last slot stands for values without one
    padded = np.vstack([directions, np.zeros((1, directions.shape[1]))])
    shift = means[numbers:] @ directions[numbers:]
    slots, at = [], numbers
    for c in space.categorical:
        values = pd.Index([v for v, _ in space.vocab[c][:-1]], dtype=object)
        slots.append((at, values))
        at += len(values)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(padded)
        for batch in batches:
            x = batch.iloc[:, :numbers].to_numpy(float) * scales[:numbers] - means[:numbers]
            codes = [values.get_indexer(batch.iloc[:, numbers + j]) for j, (_, values) in enumerate(slots)]
            codes = [np.where(code < 0, d, code + start) for code, (start, _) in zip(codes, slots)]
            along = x @ padded[:numbers] - shift + sum(scales[code, None] * padded[code] for code in codes)
            total[:numbers] += x.T @ along
            for code in codes:
                own = pd.DataFrame(along * scales[code, None]).groupby(code).sum()
                total[own.index] += own.to_numpy()
            total[d] += along.sum(axis=0)
        slot, column = np.nonzero(total)
        yield pd.DataFrame({"slot": slot.astype("int32"), "direction": column.astype("int32"), "v": total[slot, column]})

    columns = [*(F.col(quote(c)).cast("double") for c in space.numeric), *(F.col(quote(c)) for c in space.categorical)]
    sent = rows.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)])
    cells = sent.mapInPandas(products, "slot int, direction int, v double").groupBy("slot", "direction").agg(F.sum("v").alias("v"))
    total = np.zeros_like(padded)
    for r in cells.toLocalIterator():
        total[r["slot"], r["direction"]] = r["v"]
    centred = np.concatenate([np.zeros(numbers), means[numbers:]])
    return (total[:d] - np.outer(centred, total[d])) / max(1, space.n_rows - 1)


def slot_means(rows: DataFrame, space: FeatureModel) -> np.ndarray:
    """Mean of every scaled slot; those of categories follow from their counts."""
    found = rows.agg(*[F.avg(F.col(quote(c)).cast("double")).alias(f"m{i}") for i, c in enumerate(space.numeric)]).first() if space.numeric else []
    shares = [n / space.n_rows for c in space.categorical for _, n in space.vocab[c][:-1]]
    return np.array([*found, *shares], float) * space.scales()


def mixed_components(rows: DataFrame, space: FeatureModel, dims: int = 20, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Variances (descending) and unit loadings (as columns) of the first ``dims`` components of the fitted rows.

    ``rows`` is read once for each pass, so cache it.  Each column of loadings is
    signed so that its element of largest magnitude is positive.
    """
    d = space.width
    dims, means = min(dims, d), slot_means(rows, space)
    fresh = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, min(d, dims + SPARE))))[0]
    basis, images = np.zeros((d, 0)), np.zeros((d, 0))
    while True:
        product = covariance_times(rows, space, means, fresh)
        basis, images = np.hstack([basis, fresh]), np.hstack([images, product])
        small = basis.T @ images
        variances, turn = np.linalg.eigh((small + small.T) / 2)
        variances, turn = variances[::-1][:dims], turn[:, ::-1][:, :dims]
        loadings = basis @ turn
        off = np.linalg.norm(images @ turn - loadings * variances, axis=0).max(initial=0.0)
        rest = product
        for _ in range(2):  # once more for what rounding left
            rest = rest - basis @ (basis.T @ rest)
        left, size, _ = np.linalg.svd(rest, full_matrices=False)
        fresh = left[:, size > 1e-12 * max(1.0, variances.max(initial=0.0))][:, : d - basis.shape[1]]
        if off <= TURN * variances.max(initial=0.0) or not fresh.shape[1]:
            break
        fresh = np.linalg.qr(fresh - basis @ (basis.T @ fresh))[0]
    signs = np.sign(loadings[np.abs(loadings).argmax(axis=0), np.arange(dims)])
    return np.maximum(variances, 0.0), loadings * signs
