"""Best documents for each query by weighted terms.

Each task indexes its documents in blocks and answers every query on a block
before it reads on.  Short posting lists are summed into accumulators first.
The accumulators then count as one more list with a known largest score, and
documents are scored across it and the long lists: only documents in lists that
could lift them to the query's kth score are looked at, and a document is
dropped once the lists left to look up cannot lift it there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clusterlens.llm.columns import slices
from clusterlens.llm.decontamination import words

#: Characters of query text answered in one pass over the documents.
QUERY_CHARS = 4_000_000
#: Bytes of document text that a task indexes at once.
BLOCK_BYTES = 32 << 20
#: A list is short if it holds at most one in SHORT documents of the block.
SHORT = 16
#: Parts of a query's finds that are ranked on their own before all of them.
RANKED_PARTS = 256


class Postings:
    """The documents of a block by term: (document, occurrences) for each of ``terms``, and document lengths."""

    def __init__(self, texts: Iterator[list[bytes | None]], terms: dict[bytes, int]):
        lengths, keys = [], []
        for part in texts:
            split = [words(t) for t in part]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            term = np.fromiter(map(terms.get, chain.from_iterable(split), repeat(-1)), np.int64, sizes.sum())
            doc = np.repeat(np.arange(len(split)) + sum(map(len, lengths)), sizes)
            keys.append(np.unique((term << 32 | doc)[term >= 0], return_counts=True))
            lengths.append(sizes)
        self.lengths = np.concatenate([np.empty(0, np.int64), *lengths])
        key = np.concatenate([np.empty(0, np.int64), *(k for k, _ in keys)])
        order = np.argsort(key, kind="stable")
        self.times = np.concatenate([np.empty(0, np.int64), *(n for _, n in keys)])[order]
        self.term, self.doc = key[order] >> 32, key[order] & 0xFFFFFFFF
        self.starts = np.searchsorted(self.term, np.arange(len(terms) + 1))


def blocks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[list[pa.RecordBatch]]:
    """Slices of the input, about BLOCK_BYTES of text at a time."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, text):
            held.append(part)
            size += part.column(text).nbytes
            if size >= BLOCK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def indexed(block: list[pa.RecordBatch], text: int, terms: dict[bytes, int]) -> Postings:
    return Postings((part.column(text).cast(pa.binary()).to_pylist() for part in block), terms)


def top_documents(
    lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all that can be among the ``k`` best and reach ``least``.

    ``lists`` holds the documents and the scores of each term, documents rising
    and scores positive.  Ties with the kth score are all returned.
    """
    lists = [x for x in lists if len(x[0])]
    short = [x for x in lists if len(x[0]) * SHORT <= n_docs]
    streams = [x for x in lists if len(x[0]) * SHORT > n_docs]
    if short:
        docs, place = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, place, np.concatenate([s for _, s in short]))
        streams.append((docs, sums))
        least = max(least, kth(sums, k))
    streams.sort(key=lambda x: x[1].max())
    bounds = np.cumsum([0] + [int(s.max()) for _, s in streams])
    needed = int(np.searchsorted(bounds, least, "left")) - 1  # documents in the lists below this one alone stay under ``least``
    if needed >= len(streams):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    total = np.zeros(n_docs, np.int64)
    for docs, scores in streams[needed:]:
        total[docs] += scores
    found = np.flatnonzero(total)
    total = total[found]
    for i in range(needed - 1, -1, -1):
        least = max(least, kth(total, k))
        able = total + bounds[i + 1] >= least
        found, total = found[able], total[able]
        docs, scores = streams[i]
        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        total = total + np.where(docs[at] == found, scores[at], 0)
    best = total >= max(least, kth(total, k))
    return found[best], total[best]


def kth(scores: np.ndarray, k: int) -> int:
    """The kth largest score, 0 if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def statistics(documents: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of ``terms`` (a broadcast map)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(terms.value), np.int64), 0, 0
        for block in blocks(batches, 0):
            found = indexed(block, 0, terms.value)
            holding += np.diff(found.starts)
            filled += np.count_nonzero(found.lengths)
            total += int(found.lengths.sum())
        used = np.flatnonzero(holding)
        number, n = np.concatenate([[-2, -1], used]), np.concatenate([[filled, total], holding[used]])
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(n, pa.int64())], names=["term", "n"])

    rows = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(rows["term"].to_pylist(), rows["n"].to_pylist()))
    holding = np.array([found.get(i, 0) for i in range(len(terms.value))], np.int64)
    return found.get(-2, 0), found.get(-1, 0), holding


def searcher(shared, n_docs: int, n_terms: int, weights: np.ndarray, k: int):
    """The function that answers all queries of a block over one task's documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, queries = shared.value
        best: list[list[tuple]] = [[] for _ in queries]
        types = None
        for block in blocks(batches, 1):
            index = indexed(block, 1, terms)
            ids = pa.chunked_array([part.column(0) for part in block]).combine_chunks()
            types = ids.type
            by_id = np.empty(len(ids), np.int64)
            by_id[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
            length = 10 + 90 * index.lengths * n_docs // max(n_terms, 1)
            part = 1_000_000_000 * index.times // (1000 * index.times + 8 * length[index.doc])
            score = weights[index.term] * part
            for q, (_, asked) in enumerate(queries):
                lists = [(index.doc[a:b], score[a:b]) for a, b in zip(index.starts[asked], index.starts[asked + 1])]
                least = best[q][-1][0] if len(best[q]) == k else 1
                docs, found = top_documents(lists, len(ids), k, least)
                order = np.lexsort((by_id[docs], -found))[:k]
                new = zip(found[order].tolist(), ids.take(pa.array(docs[order])).to_pylist())
                best[q] = sorted([*best[q], *new], key=lambda x: (-x[0], x[1] is None, 0 if x[1] is None else x[1]))[:k]
        if types is not None:
            owners = pa.array(np.repeat(np.arange(len(queries)), [len(b) for b in best]), pa.int64())
            ids = pa.array([i for b in best for _, i in b], types)
            yield pa.RecordBatch.from_arrays([owners, ids, pa.array([s for b in best for s, _ in b], pa.int64())], names=["query", "key", "score"])

    return search


def best_documents(
    documents: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    query: str = "item_id",
    query_text: str = "text",
    k: int = 10,
) -> DataFrame:
    """(query, rank, key, score): the ``k`` best documents for each query, ties to the smaller key.

    A term's weight falls with the number of documents that hold it, and its
    part of a score grows with its occurrences and falls with the document's
    length.  A query's terms count once each; rows of ``queries`` with the same
    id, null included, are one query.  Every row of ``documents`` is a document
    of its own, null keys last among equals.  Texts without terms match nothing.

    Queries are broadcast in blocks of bounded size; each block takes two
    passes over the documents, without a shuffle of texts.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    asked = queries.select(F.col(f"`{query}`").alias("query"), F.col(f"`{query_text}`").cast("string").alias("body"))
    count = 1 + (asked.agg(F.sum(F.length("body"))).first()[0] or 0) // QUERY_CHARS
    made = StructType([StructField("query", LongType()), rows.schema["key"], StructField("score", LongType())])
    out = None
    for block in range(count):
        terms: dict[bytes, int] = {}
        held: dict[object, set[int]] = {}
        for row in asked.where(F.pmod(F.xxhash64("query"), F.lit(count)) == block).toLocalIterator():
            numbers = (terms.setdefault(w, len(terms)) for w in words(row["body"] and row["body"].encode()))
            held.setdefault(row["query"], set()).update(numbers)
        n_docs, n_terms, holding = statistics(rows, spark.sparkContext.broadcast(terms))
        weights = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * holding + 1))).astype(np.int64)
        shared = spark.sparkContext.broadcast((terms, [(q, np.array(sorted(t), np.int64)) for q, t in held.items()]))
        names = spark.createDataFrame(list(enumerate(held)), StructType([StructField("number", LongType()), asked.schema["query"]]))
        found = rows.mapInArrow(searcher(shared, n_docs, n_terms, weights, k), made).withColumnRenamed("query", "number")
        found = best_of(best_of(found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(RANKED_PARTS))), ["number", "part"], k), ["number"], k)
        found = found.join(names, "number").select("query", "rank", "key", "score")
        out = found if out is None else out.union(found)
    return out.select(F.col("query").alias(query), F.col("rank").cast(IntegerType()).alias("rank"), F.col("key").alias(key), "score")


def best_of(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each group, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
