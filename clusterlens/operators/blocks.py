"""k-means fits over blocks of near rows, several fits in each pass.

Rows are packed once into blocks of rows that lie close together.  A round
compares a block's mean with all centres; by the triangle inequality only those
about as near as the nearest one can be nearest to any of its rows.  Those that
lose to it at every point of the box around the block are ruled out too, and only
the others are compared row by row.  What a round adds up is the same as if every row
had been compared with every centre, so a fit leaves out no row and no centre.

Seeding is k-means||: two steps that each draw about 2k rows with a chance in
proportion to their squared distance from the rows drawn so far, which are then
weighted by the rows nearest to them and clustered on the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions.distance import quote
from clusterlens.functions.nearest import nearest_rows
from clusterlens.operators.clustering import KMeansFit

#: Rows that are split into blocks together, and the most rows of a block whose rows differ.
PACKED_ROWS, BLOCK_ROWS = 100_000, 1024
#: Steps of the seeding, and rounds of clustering the drawn rows.
SEED_STEPS, SEED_ROUNDS = 2, 30

_EPS = np.finfo(np.float64).eps
#: ``values`` has the slots ``moving`` of each row; in all other slots the rows equal the mean.
#: ``label`` numbers each row's value in ``labels``; both are empty if no label is kept.
BLOCKS = "n int, slots array<int>, mean array<double>, moving array<int>, values binary, radius double, labels array<string>, label binary"
CELLS = "fit int, cluster int, label string, n_rows bigint"
#: Counts that a task holds before it passes them on.
HELD_CELLS = 200_000
SUMS = "fit int, cluster int, n double, cost double, sums binary"


def near_rows(x: np.ndarray, codes: np.ndarray, scales: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Row numbers of each block, found by splitting at the mean of the column that varies most.

    A categorical column (``codes``; ``scales`` of its values' slots) is split
    into its most frequent value and the others.
    """
    waiting = [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= BLOCK_ROWS:
            yield rows
            continue
        part = x[rows]
        spread = [*part.var(axis=0)]
        shares = [np.bincount(codes[rows, j], minlength=len(s)) / len(rows) for j, s in enumerate(scales)]
        spread += [float((s**2 * p * (1 - p)).sum()) for s, p in zip(scales, shares)]
        widest = int(np.argmax(spread))
        j = widest - x.shape[1]
        first = part[:, widest] <= part[:, widest].mean() if j < 0 else codes[rows, j] == shares[j].argmax()
        if first.all() or not first.any():
            yield rows
        else:
            waiting += [rows[first], rows[~first]]


def packed(
    df: DataFrame, numeric: Sequence[str], vocabularies: Mapping[str, Sequence[str]], scales: Sequence[float], label: str | None = None
) -> DataFrame:
    """``df`` as blocks of near rows; slots are the numerics, then each category value but its column's last.

    Rows keep their value in the column ``label``, which has no part in the blocks.
    """
    d, known = len(numeric), [pd.Index(v) for v in vocabularies.values()]
    factors, at, starts, weights = np.asarray(scales, dtype=np.float64), d, [], []
    for values in known:
        starts.append(at)
        weights.append(np.append(factors[at : at + len(values) - 1], 0.0))
        at += len(values) - 1

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACKED_ROWS:
                yield blocks_of(held)
                held, size = [], 0
        if size:
            yield blocks_of(held)

    def blocks_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        x = np.column_stack([table.column(i).to_numpy() for i in range(d)]) * factors[:d] if d else np.zeros((table.num_rows, 0))
        codes = np.zeros((table.num_rows, len(known)), np.int64)
        for j, values in enumerate(known):
            codes[:, j] = values.get_indexer(table.column(d + j).to_pandas())
        if (codes < 0).any():
            raise ValueError("a category value is not in the feature model")
        marks = table["label"].combine_chunks().dictionary_encode("encode") if label else None
        marked = marks.indices.to_numpy() if label else None
        out = []
        for rows in near_rows(x, codes, weights):
            here, own = np.unique(marked[rows], return_inverse=True) if label else ([], np.zeros(0))
            labels = (marks.dictionary.take(pa.array(here)).to_pylist() if label else [], own.astype(np.int32).tobytes())
            slots, columns = [np.arange(d)], [x[rows]]
            for j, (start, weight) in enumerate(zip(starts, weights)):
                here = np.unique(codes[rows, j])
                here = here[here < len(weight) - 1]
                slots.append(start + here)
                columns.append((codes[rows, j][:, None] == here) * weight[here])
            points, slot = np.hstack(columns), np.concatenate(slots)
            moving = np.flatnonzero(points.min(axis=0) != points.max(axis=0))
            mean = points[0].copy()
            mean[moving] = points[:, moving].mean(axis=0)
            radius = float(np.sqrt(((points[:, moving] - mean[moving]) ** 2).sum(axis=1).max()))
            out.append((len(rows), slot, mean, moving, points[:, moving].tobytes(), radius, *labels))
        types = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.binary(), pa.float64(), pa.list_(pa.string()), pa.binary()]
        names = ["n", "slots", "mean", "moving", "values", "radius", "labels", "label"]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*out), types)], names=names)

    fields = [F.col(quote(c)).cast("double").alias(f"v{i}") for i, c in enumerate(numeric)]
    fields += [F.col(quote(c)).alias(f"c{i}") for i, c in enumerate(vocabularies)]
    return df.select(*fields, *([F.col(quote(label)).cast("string").alias("label")] if label else [])).mapInArrow(pack, BLOCKS)


class Block:
    """A block's rows, as a task reads them."""

    def __init__(self, n: int, slots: list[int], mean: list[float], moving: list[int], values: bytes, radius: float, labels: list[str | None], label: bytes):
        self.n, self.radius = n, radius
        self.labels, self.label = labels, np.frombuffer(label, np.int32)
        self.slots, self.mean, self.moving = np.asarray(slots), np.asarray(mean), np.asarray(moving, dtype=np.int64)
        self.values = np.frombuffer(values).reshape(n, len(moving))
        self.moves = self.values - self.mean[self.moving]
        self.low, self.high = self.moves.min(axis=0), self.moves.max(axis=0)
        self.scatter = float(np.einsum("ij,ij->", self.moves, self.moves))

    def rows(self, which: np.ndarray, width: int) -> np.ndarray:
        out = np.zeros((len(which), width))
        out[:, self.slots] = self.mean
        out[:, self.slots[self.moving]] = self.values[which]
        return out


def blocks_in(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[list[Block], np.ndarray]]:
    """Some blocks at a time, with their means over all slots."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            some = [Block(*r.values()) for r in batch.slice(at, 256).to_pylist()]
            means = np.zeros((len(some), width))
            for i, b in enumerate(some):
                means[i, b.slots] = b.mean
            yield some, means


def near_centres(some: list[Block], means: np.ndarray, centres: np.ndarray) -> Iterator[tuple[Block, np.ndarray, np.ndarray, float]]:
    """Each block with the centres that can be nearest to its rows, how far they lie from its mean, and the rounding error of squares."""
    cc, mm = (np.einsum("ij,ij->i", a, a) for a in (centres, means))
    square = means @ (-2.0 * centres.T) + cc + mm[:, None]
    error = 8.0 * (centres.shape[1] + 2) * _EPS * (mm + cc.max())
    reach = (np.sqrt(np.maximum(square.min(axis=1), 0) + error) + 2 * np.array([b.radius for b in some])) ** 2 * (1 + 1e-9) + error
    near = square <= reach[:, None]
    for i, b in enumerate(some):
        few = np.flatnonzero(near[i])
        if not len(few):  # an infinite value is as far from all centres
            few = np.arange(len(centres))
        away = centres[few] - means[i]
        if len(few) > 1:  # no row of the block's box may be as near to a centre as to the one nearest to its mean
            apart = np.einsum("ij,ij->i", away, away)
            first = apart.argmin()
            aside = (away - away[first])[:, b.slots[b.moving]]
            most = 2.0 * (np.maximum(aside, 0.0) @ b.high + np.minimum(aside, 0.0) @ b.low)
            can_win = ~(most < apart - apart[first] - error[i])
            few, away = few[can_win], away[can_win]
        yield b, few, away, error[i]


def ranked(b: Block, away: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centre, short of what is the same for all centres."""
    found = b.moves @ (-2.0 * away[:, b.slots[b.moving]].T)
    found += np.einsum("ij,ij->i", away, away)
    return found


def placed(b: Block, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, which of the centres ``away`` from the block's mean is nearest, and its squared distance."""
    which = ranked(b, away).argmin(axis=1) if len(away) > 1 else np.zeros(b.n, np.int64)
    moving = b.slots[b.moving]
    still = away.copy()
    still[:, moving] = 0.0
    still = np.einsum("ij,ij->i", still, still)
    return which, still[which] + ((b.moves - away[:, moving][which]) ** 2).sum(axis=1)


def places(some: list[Block], means: np.ndarray, centres: np.ndarray) -> Iterator[tuple[Block, np.ndarray]]:
    """Each block with the number of each row's nearest centre; ties go to the lower number."""
    for b, few, away, error in near_centres(some, means, centres):
        if len(few) == 1:
            yield b, np.repeat(few, b.n)
            continue
        found = ranked(b, away)
        which = found.argmin(axis=1)
        best = found[np.arange(b.n), which] + 2 * error
        close = np.flatnonzero(np.count_nonzero(found <= best[:, None], axis=1) != 1)
        if len(close):  # rounding may have decided
            which[close] = nearest_rows(b.rows(close, centres.shape[1]), centres[few])[0]
        yield b, few[which]


def totals(
    blocks: DataFrame, models: Mapping[int, np.ndarray], means: bool = True, costs: bool = True
) -> dict[int, tuple[np.ndarray, float, np.ndarray]]:
    """Per model: rows of each cluster, with ``costs`` the total squared distance, and with ``means`` the sums of each cluster's rows."""
    width = next(iter(models.values())).shape[1]

    def table(rows: Iterable[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.binary()]
        cols = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names=["fit", "cluster", "n", "cost", "sums"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, cost = ({m: np.zeros(len(c)) for m, c in models.items()} for _ in range(2))
        sums = {m: np.zeros((len(c), width if means else 0)) for m, c in models.items()}
        for some, middle in blocks_in(batches, width):
            for m, centres in models.items():
                for b, few, away, _ in near_centres(some, middle, centres):
                    if len(few) == 1:  # the mean and the scatter around it stand for all rows
                        n[m][few] += b.n
                        cost[m][few] += b.n * (away**2).sum() + b.scatter
                        if means:
                            sums[m][few[0], b.slots] += b.n * b.mean
                        continue
                    which, dist = placed(b, away) if costs else (ranked(b, away).argmin(axis=1), None)
                    count = np.bincount(which, minlength=len(few))
                    n[m][few] += count
                    if costs:
                        cost[m][few] += np.bincount(which, weights=dist, minlength=len(few))
                    if means:
                        own = np.flatnonzero(count)
                        sums[m][np.ix_(few[own], b.slots)] += count[own, None] * b.mean
                        if len(own) > 1:
                            starts = np.cumsum(count[own]) - count[own]
                            sums[m][np.ix_(few[own], b.slots[b.moving])] += np.add.reduceat(b.moves[np.argsort(which, kind="stable")], starts, axis=0)
        yield table((m, c, n[m][c], cost[m][c], sums[m][c].tobytes()) for m in models for c in np.flatnonzero(n[m]).tolist())

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list] = {}
        for batch in batches:
            for r in batch.to_pylist():
                have = found.setdefault((r["fit"], r["cluster"]), [0.0, 0.0, 0.0])
                for i, v in enumerate((r["n"], r["cost"], np.frombuffer(r["sums"]))):
                    have[i] = have[i] + v
        yield table((*key, n, cost, sums.tobytes()) for key, (n, cost, sums) in found.items())

    out = {m: (np.zeros(len(c)), np.zeros(len(c)), np.zeros((len(c), width if means else 0))) for m, c in models.items()}
    for r in blocks.mapInArrow(add, SUMS).repartition("fit", "cluster").mapInArrow(merge, SUMS).collect():
        n, cost, sums = out[r["fit"]]
        n[r["cluster"]], cost[r["cluster"]], sums[r["cluster"]] = r["n"], r["cost"], np.frombuffer(r["sums"])
    return {m: (n, float(cost.sum()), sums) for m, (n, cost, sums) in out.items()}


def label_cells(blocks: DataFrame, models: Mapping[int, np.ndarray]) -> DataFrame:
    """(fit, cluster, label, n_rows): the rows that each model places in each cluster, by their label."""
    width = next(iter(models.values())).shape[1]
    types = [pa.int32(), pa.int32(), pa.string(), pa.int64()]

    def table(found: Counter) -> pa.RecordBatch:
        cols = list(zip(*((*cell, n) for cell, n in found.items()))) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names=["fit", "cluster", "label", "n_rows"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for some, middle in blocks_in(batches, width):
            for m, centres in models.items():
                for b, cluster in places(some, middle, centres):
                    cells, n = np.unique(cluster * len(b.labels) + b.label, return_counts=True)
                    for cell, rows in zip(cells.tolist(), n.tolist()):
                        found[m, cell // len(b.labels), b.labels[cell % len(b.labels)]] += rows
                if len(found) > HELD_CELLS:
                    yield table(found)
                    found.clear()
        yield table(found)

    return blocks.mapInArrow(count, CELLS).groupBy("fit", "cluster", "label").agg(F.sum("n_rows").alias("n_rows"))


def shared_rows(blocks: DataFrame, pairs: Mapping[int, tuple[np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each pair of models, how many rows each cluster of one has in common with each cluster of the other."""
    width = next(iter(pairs.values()))[0].shape[1]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {m: np.zeros(len(a) * len(b), np.int64) for m, (a, b) in pairs.items()}
        for some, middle in blocks_in(batches, width):
            for m, (a, b) in pairs.items():
                for (_, one), (_, other) in zip(places(some, middle, a), places(some, middle, b)):
                    found[m] += np.bincount(one * len(b) + other, minlength=len(found[m]))
        for m, rows in found.items():
            cells = np.flatnonzero(rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), m)), pa.array(cells), pa.array(rows[cells])], names=["pair", "cell", "n_rows"])

    out = {m: np.zeros((len(a), len(b))) for m, (a, b) in pairs.items()}
    cells = blocks.mapInArrow(count, "pair bigint, cell bigint, n_rows bigint").groupBy("pair", "cell").agg(F.sum("n_rows").alias("n_rows"))
    for r in cells.collect():
        out[r["pair"]].flat[r["cell"]] = r["n_rows"]
    return out


def drawn(blocks: DataFrame, models: Mapping[int, np.ndarray], rates: Mapping[int, float], seeds: Mapping[int, tuple[int, int]], step: int) -> dict[int, np.ndarray]:
    """Per model, rows drawn with the chance ``rate`` times their squared distance from its centres."""
    width = next(iter(models.values())).shape[1]

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        random = {m: np.random.default_rng([*seeds[m], step, part]) for m in models}
        for some, middle in blocks_in(batches, width):
            fits, rows = [], []
            for m, centres in models.items():
                for b, _, away, _ in near_centres(some, middle, centres):
                    taken = np.flatnonzero(random[m].random(b.n) < rates[m] * placed(b, away)[1])
                    if len(taken):
                        fits += [m] * len(taken)
                        rows += [r.tobytes() for r in b.rows(taken, width)]
            yield pa.RecordBatch.from_arrays([pa.array(fits, pa.int32()), pa.array(rows, pa.binary())], names=["fit", "row"])

    found: dict[int, list[np.ndarray]] = {m: [] for m in models}
    for r in blocks.mapInArrow(draw, "fit int, row binary").collect():
        found[r["fit"]].append(np.frombuffer(r["row"]))
    return {m: np.array(rows).reshape(-1, width) for m, rows in found.items()}


def chosen(points: np.ndarray, weights: np.ndarray, k: int, seed: Sequence[int]) -> np.ndarray:
    """k centres of a few weighted points: k-means++, then rounds of moving them to their points' means."""
    if len(points) <= k:
        return points
    random = np.random.default_rng(seed)
    weights = np.maximum(weights, 1e-9)  # a drawn row with an equal one before it has no rows of its own
    centres = [points[random.choice(len(points), p=weights / weights.sum())]]
    dist = ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and (dist * weights).sum() > 0:
        chance = dist * weights
        centres.append(points[random.choice(len(points), p=chance / chance.sum())])
        dist = np.minimum(dist, ((points - centres[-1]) ** 2).sum(axis=1))
    out, last = np.array(centres), None
    for _ in range(SEED_ROUNDS):
        near = ((out**2).sum(axis=1) - 2.0 * points @ out.T).argmin(axis=1)
        if last is not None and (near == last).all():
            break
        last = near
        for c in np.unique(near):
            out[c] = np.average(points[near == c], axis=0, weights=weights[near == c])
    return out


def seeded(blocks: DataFrame, width: int, ks: Mapping[int, int], seeds: Mapping[int, tuple[int, int]]) -> dict[int, np.ndarray]:
    """Starting centres of each fit by k-means||; fewer than k if there are fewer different rows."""
    first = {}
    for seed in {seed for seed, _ in seeds.values()}:
        row = blocks.orderBy(-F.log(1.0 - F.rand(seed)) / F.col("n")).first()
        if row is None:
            raise ValueError("no rows to fit on")
        first[seed] = Block(*row).rows(np.random.default_rng(seed).integers(row["n"], size=1), width)
    models = {m: first[seeds[m][0]] for m in ks}
    for step in range(SEED_STEPS):
        cost = {m: c for m, (_, c, _) in totals(blocks, models, means=False).items()}
        rates = {m: 2.0 * ks[m] / c if c > 0 else 0.0 for m, c in cost.items()}
        more = drawn(blocks, models, rates, seeds, step)
        models = {m: np.unique(np.vstack([c, more[m]]), axis=0) for m, c in models.items()}
    weights = totals(blocks, models, means=False)
    return {m: chosen(c, weights[m][0], ks[m], seeds[m][::-1]) for m, c in models.items()}


def fit_blocks(
    blocks: DataFrame, width: int, ks: Mapping[int, int], seeds: Mapping[int, tuple[int, int]], max_iter: int, tol: float
) -> dict[int, KMeansFit]:
    """Fit k-means for each entry of ``ks`` by itself; a pass over the cached ``blocks`` serves all of them.

    ``seeds`` has a seed and a number for each fit; fits with equal seeds but other numbers draw apart.
    A fit ends after the first round that moves no centre by more than ``tol``,
    or after ``max_iter`` rounds.  A centre without rows stays where it is.  A last
    pass finds what the centres cost before they last moved, and what the final ones cost.
    """
    fits = {m: KMeansFit(c, 0) for m, c in seeded(blocks, width, ks, seeds).items()}
    before, active = {}, set(fits)
    while active:
        for m, (n, _, sums) in totals(blocks, {m: fits[m].centres for m in sorted(active)}, costs=False).items():
            before[m], new = fits[m].centres, fits[m].centres.copy()
            new[n > 0] = sums[n > 0] / n[n > 0, None]
            moved = np.sqrt(((new - before[m]) ** 2).sum(axis=1)).max()
            fits[m] = KMeansFit(new, fits[m].iterations + 1)
            if moved <= tol or fits[m].iterations >= max_iter:
                active.discard(m)
    ends = {2 * m: before[m] for m in fits} | {2 * m + 1: f.centres for m, f in fits.items()}
    found = totals(blocks, ends, means=False)
    for m, fitted in fits.items():
        n, fitted.cost, _ = found[2 * m + 1]
        fitted.n_rows, fitted.training_cost = int(n.sum()), found[2 * m][1]
    return fits
