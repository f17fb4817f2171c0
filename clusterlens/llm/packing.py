"""Pack tokenized documents into as few fixed-length training sequences as possible.

Large items (over a third of a sequence) fit at most twice into one; they are
matched greedily, the largest with the largest that still fits.  Smaller items
then go, by falling size, where they leave the smallest gap.  All of this is
decided on the counts per length, of which there are no more than a sequence has
tokens.  Documents take their places by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.columns import with_text_columns
from clusterlens.llm.components import stored
from clusterlens.llm.tokens import KNOWN_WORDS, encoder

#: Pieces of one length that are ranked in one group, about; with their ids they are at most 16 KB each.
RANKED_TOGETHER = 5_000

#: (length, first rank, first sequence, offset): from that rank on, pieces of the length take one sequence each.
Run = tuple[int, int, int, int]


class Plan:
    """Places for all pieces, from the number of pieces of each length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.runs = capacity, dict(counts), []
        self.placed = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.gaps: list[int] = []
        self.bins: dict[int, list[tuple[int, int]]] = {}
        large = sorted(length for length in counts if 3 * length > capacity)
        for length in reversed(large):
            self.match(length, large)
        for length in sorted(set(counts) - set(large), reverse=True):
            self.fill(length)

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.placed[length], sequence, offset))
        self.placed[length] += count
        self.left[length] -= count

    def leave(self, gap: int, sequence: int, count: int) -> None:
        """``count`` sequences from ``sequence`` on have ``gap`` free tokens at their end."""
        if gap not in self.bins:
            insort(self.gaps, gap)
        self.bins.setdefault(gap, []).append((sequence, count))

    def match(self, length: int, large: list[int]) -> None:
        while count := self.left[length]:
            at = bisect_left(large, min(length, self.capacity - length) + 1) - 1
            while at >= 0 and self.left[large[at]] < 1 + (large[at] == length):
                at -= 1
            other = large[at] if at >= 0 else 0
            if other:
                count = count // 2 if other == length else min(count, self.left[other])
            self.place(length, count, self.sequences, 0)
            if other:
                self.place(other, count, self.sequences, length)
            self.leave(self.capacity - length - other, self.sequences, count)
            self.sequences += count

    def fill(self, length: int) -> None:
        while count := self.left[length]:
            at = bisect_left(self.gaps, length)
            gap = self.gaps[at] if at < len(self.gaps) else self.capacity
            each = min(count, gap // length)
            if at < len(self.gaps):
                sequence, free = self.bins[gap].pop()
                used = min(free, count // each)
                if used < free:
                    self.bins[gap].append((sequence + used, free - used))
                elif not self.bins[gap]:
                    del self.bins[gap], self.gaps[at]
            else:
                sequence, used = self.sequences, count // each
                self.sequences += used
            for k in range(each):
                self.place(length, used, sequence, self.capacity - gap + k * length)
            self.leave(gap - each * length, sequence, used)


def pieces(
    df: DataFrame, key: str, text: str, tokenizer: str, blanks: str, end: int, capacity: int, ids: bool, known_words: int
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of each document."""
    part = "length:int,ids_crc32:long" + (",ids:array<int>" if ids else "")
    last = np.array([end], "<u4").tobytes()

    def prepare():
        encode = encoder(tokenizer, blanks, known_words).encode

        def compute(texts):
            out = []
            for text in texts:
                whole = encode(text) + last
                cuts = [whole[i : i + 4 * capacity] for i in range(0, len(whole), 4 * capacity)]
                out.append([
                    {"length": len(c) // 4, "ids_crc32": zlib.crc32(c)} | ({"ids": np.frombuffer(c, "<i4")} if ids else {})
                    for c in cuts
                ])
            return [out]

        return compute

    source = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    cut = with_text_columns(source, "text", f"pieces array<struct<{part}>>", prepare)
    return cut.select("key", F.posexplode("pieces").alias("piece", "p")).select("key", "piece", "p.*")


def pack(
    df: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    blanks: str = "dropped",
    end: int = 1,
    capacity: int = 4096,
    ids: bool = False,
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """Where each piece of each document goes.

    Every text (null: empty) becomes its token ids and then ``end``; only a
    document longer than ``capacity`` is cut.  Columns: the key, ``piece``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; with ``ids`` also the token ids.  Rows with
    equal or null keys are packed like any others.  ``known_words`` bounds the
    words that a worker process remembers the ids of.
    """
    made = stored(pieces(df, key, text, tokenizer, blanks, end, capacity, ids, known_words), "pieces")
    counts = {r.length: r["count"] for r in made.groupBy("length").count().collect()}
    plan = Plan(counts, capacity)
    parts = np.ones(capacity + 1, np.int64)  # groups that the pieces of a length are dealt over
    for length, count in counts.items():
        parts[length] += count // RANKED_TOGETHER
    base = np.cumsum(parts) - parts
    part = F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(parts.tolist())[F.col("length")])
    salted = made.withColumn("salt", part.cast("int"))
    sizes = np.zeros(parts.sum(), np.int64)
    for r in salted.groupBy("length", "salt").count().collect() if parts.max() > 1 else []:
        sizes[base[r.length] + r.salt] = r["count"]
    first = np.cumsum(sizes) - sizes
    first -= np.repeat(first[base], parts)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    shared = df.sparkSession.sparkContext.broadcast((base, first, runs, (runs[:, 0] << 44) + runs[:, 1]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, salt: pd.Series, row: pd.Series) -> pd.DataFrame:
        base, first, runs, starts = shared.value
        rank = first[base[length] + salt] + row.to_numpy() - 1
        run = runs[np.searchsorted(starts, (length.to_numpy().astype(np.int64) << 44) + rank, "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + rank - run[:, 1], "offset": run[:, 3]})

    ranked = salted.withColumn("row", F.row_number().over(Window.partitionBy("length", "salt").orderBy("key", "piece")))
    placed = ranked.withColumn("at", place("length", "salt", "row"))  # token ids stay with Spark
    return placed.select(
        F.col("key").alias(key),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        "at.sequence_id",
        "at.offset",
        *(["ids"] if ids else []),
    )
