"""Exact largest inner products by KD-trees.

Every task builds a tree over each shard of its rows: median splits on the
widest dimension, and a tight box around the rows of every node.  A query
visits nodes by the largest product that their boxes allow and stops at the
first that cannot reach its kth score.  That score starts from the best rows
among the queries themselves and is handed on from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are broadcast at once, rows under one tree, and rows in a leaf.
QUERIES, SHARD, LEAF = 4096, 65_536, 256


class Tree:
    """KD-tree whose nodes hold a range of the reordered rows and its box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.nodes, boxes = np.arange(len(ids)), [], []
        todo = [(0, len(ids), -1)]
        while todo:
            a, b, parent = todo.pop()
            rows = vectors[order[a:b]]
            low, high = rows.min(axis=0), rows.max(axis=0)
            self.nodes.append([a, b, []])
            boxes.append((low, high))
            if parent >= 0:
                self.nodes[parent][2].append(len(self.nodes) - 1)
            if b - a > LEAF and (high > low).any():
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(rows[:, np.argmax(high - low)], middle)]
                todo += [(a, a + middle, len(self.nodes) - 1), (a + middle, b, len(self.nodes) - 1)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = (np.array(x) for x in zip(*boxes))

    def search(self, own: int, query: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) among ``best`` and the rows of this tree that reach ``bound``; each id counts once."""
        limits = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        heap = [(-limits[0], 0)]
        scores, ids = best
        while heap and -heap[0][0] >= bound:
            a, b, below = self.nodes[heappop(heap)[1]]
            for node in below:
                heappush(heap, (-limits[node], node))
            if not below:
                found = self.vectors[a:b] @ query
                here = np.flatnonzero((found >= bound) & (self.ids[a:b] != own))
                if not len(here):
                    continue
                scores, ids = np.concatenate([scores, found[here]]), np.concatenate([ids, self.ids[a:b][here]])
                order = np.lexsort((ids, -scores))
                order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
                scores, ids = scores[order], ids[order]
                if len(ids) == k:
                    bound = max(bound, scores[-1])
        return scores, ids


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Keys and vectors as doubles, without nulls and non-finite components."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & finite)


def top_products(vectors: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, key, score): each query's k largest inner products with rows of other keys.

    Components become ``floor(scale * x)``, so products are exact integers as
    long as they stay below 2**53; scores beyond the range of a long are cut to
    it.  ``is_query`` is an SQL condition over the columns of ``vectors``.  Ties
    go to the smaller key.  Vectors with null or non-finite components, and rows
    without a key, take no part; only vectors of equal length are compared.
    Repeated rows count once: a neighbour by its largest product, and a query,
    should its rows differ, by the smallest of its vectors of each length.

    Queries are broadcast in blocks of bounded size; each block is one pass over
    the rows without a shuffle of vectors.
    """
    spark = vectors.sparkSession
    scaled = F.transform("vector", lambda v: F.floor(v * scale).cast("double") if scale == 1 else F.expr("1.0D") * F.floor(v * scale))
    rows = usable(vectors, key, vector).withColumn("vector", scaled)
    asked = usable(vectors.where(is_query), key, vector).withColumn("vector", scaled)
    asked = asked.groupBy("id", F.size("vector").alias("size")).agg(F.min("vector").alias("vector"))
    sizes = asked.groupBy("size").count().orderBy("size").collect()
    schema = f"query_id long, `{key}` long, score long"
    found = spark.createDataFrame([], schema) if not sizes else None
    for size, count in sizes:
        blocks = -(-count // QUERIES)
        for block in range(blocks):
            here = (F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
            part = asked.where(here).toArrow()
            queries = part["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            ids = part["id"].to_numpy()
            bounds = np.full(len(ids), -np.inf)
            if len(ids) > k:
                for i, query in enumerate(queries):
                    others = np.delete(queries @ query, i)
                    bounds[i] = np.partition(others, -k)[-k]
            shared = spark.sparkContext.broadcast((ids, queries, bounds))
            hits = rows.where(F.size("vector") == size).mapInArrow(searcher(shared, k, key), schema)
            found = hits if found is None else found.union(hits)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    found = found.groupBy("query_id", key).agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def searcher(shared, k: int, key: str):
    """The function that answers the broadcast queries over one task's rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, bounds = shared.value
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]
        for rows in shards(batches):
            tree = Tree(*rows)
            for i, own in enumerate(ids):
                kth = best[i][0][-1] if len(best[i][0]) == k else -np.inf
                best[i] = tree.search(own, queries[i], best[i], k, max(kth, bounds[i]))
        limit = float(2**63 - 1024)
        scores = np.clip(np.concatenate([np.empty(0), *(s for s, _ in best)]), -limit, limit).astype(np.int64)
        found = np.concatenate([np.empty(0, np.int64), *(n for _, n in best)])
        owners = np.repeat(ids, [len(n) for _, n in best]) if len(ids) else found
        yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(found), pa.array(scores)], names=["query_id", key, "score"])

    return search


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of up to SHARD rows at a time."""
    held, count = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append((batch["id"].to_numpy(), batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)))
            count += batch.num_rows
        if count >= SHARD:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, count = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))
