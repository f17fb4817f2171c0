"""Draw documents that resemble target texts, by importance resampling.

Every text counts as a bag of hashed word n-grams.  A bucket's gain says how
much more often it occurs in the target than in the corpus; the sum of gains
over a document, plus noise that only depends on its key, is its score, and the
highest scores are drawn.  The n-grams are built with Arrow: words become
dictionary indices, shifted indices form n-grams, and each distinct pair of an
n-gram and its next word is hashed once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clusterlens.llm.columns import slices
from clusterlens.llm.components import stored

#: Everything but ASCII letters (lower-cased before), digits and other scripts separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def grams(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the text that each n-gram belongs to, and its bucket."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SEPARATORS)
    flat = pc.list_flatten(lists)
    filled = pc.not_equal(flat, "")
    owner = pc.list_parent_indices(lists).filter(filled).to_numpy()
    coded = flat.filter(filled).dictionary_encode()
    vocabulary = coded.dictionary.cast(pa.binary()).to_pylist()
    word, following = coded.indices.to_numpy().astype(np.int64), np.array([b" " + w for w in vocabulary], object)
    gram, hashes = word, np.fromiter(map(crc32, vocabulary), np.int64, len(vocabulary))
    yield owner, hashes[gram] % buckets
    for more in range(1, longest):
        pairs = pa.array(gram[:-1] * len(vocabulary) + word[more:]).dictionary_encode()
        if not len(pairs):
            return
        before, last = np.divmod(pairs.dictionary.to_numpy(), len(vocabulary))
        hashes = np.fromiter(map(crc32, following[last], hashes[before].tolist()), np.int64, len(last))
        gram = pairs.indices.to_numpy().astype(np.int64)
        whole = owner[more:] == owner[:-more]
        yield owner[more:][whole], hashes[gram[whole]] % buckets


def bucket_counts(df: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                for _, bucket in grams(part.column(0), longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = df.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def summed(gain: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that replaces the last column, a text, by its words, its n-grams and the sum of their gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                n_words, n_grams, weight = None, np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for owner, bucket in grams(part.columns[-1], longest, len(gain)):
                    found = np.bincount(owner, minlength=part.num_rows)
                    n_words = found if n_words is None else n_words
                    n_grams += found
                    if len(owner):
                        first = np.flatnonzero(np.diff(owner, prepend=-1))
                        weight[owner[first]] += np.add.reduceat(gain[bucket], first)
                made = [pa.array(x) for x in (n_words, n_grams, weight)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=["key", "n_words", "n_features", "weight"])

    return weigh


def resampled(
    documents: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 5,
    least_words: int = 20,
    longest: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """(key, n_features, weight, score, rank) of every document; only drawn ones have a rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn:
    those with the highest scores, ties to the smaller key, a null key last.
    Every row counts as a document, so repeated rows get ranks of their own.  A
    null or empty text has no features and weight 0.  Other columns are ignored.

    Two passes read the texts: one counts buckets, one sums gains.  Keys and
    scores alone are then sorted by range, so no task ever sees all of them.
    """
    gain = gains(bucket_counts(documents, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    numbers = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
    weighed = source.mapInArrow(summed(gain, longest), StructType([source.schema["key"], *numbers]))
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    return ranked(stored(scored, "weights"), F.col("n_words") >= least_words, percent).withColumnRenamed("key", key)


def ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """(key, n_features, weight, score, rank): ranks for ``percent`` of the eligible rows, by falling score."""
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("key")]
    rows = scored.withColumn("eligible", eligible)
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = stored(rows, "scored").withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("size"), F.count_if("eligible").alias("able"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.withColumn("before", F.coalesce(before, F.lit(0))), "parts")
    drawn = (parts.agg(F.sum("able")).first()[0] or 0) * percent // 100
    rank = F.col("place") - F.col("first") + F.col("before") + 1
    found = rows.join(parts.select("part", "first", "before"), "part")
    return found.select("key", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
