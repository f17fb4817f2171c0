"""Find and remove benchmark passages in training documents.

Words are runs of ASCII letters and digits (lower-cased) and of non-ASCII
characters.  The benchmark's n-grams form a hash set that is broadcast; each
task scans the word windows of its documents against it and compares the words
of every hit, so a hash collision never counts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.columns import with_text_columns

#: Maps upper-case ASCII letters to lower case and every separator to a blank.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)
#: Characters of benchmark text in one broadcast set; a larger benchmark is scanned in several blocks.
BLOCK_CHARS = 20_000_000
#: Words of documents that are hashed together.
SLAB_WORDS = 1 << 20
FILTER_BITS = 22
FACTOR, SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def words(text: bytes | None) -> list[bytes]:
    """The normalised words of a text (none for null)."""
    return text.translate(WORD_BYTES).split() if text else []


class GramSet:
    """Hash set of the n-grams of benchmark items.

    All items' words lie in one array of word numbers, and an n-gram is kept as
    its hash and its place there, so the set takes a few times the memory of
    the texts.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], n: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [item for item, _ in items]
        parts = []
        for _, text in items:
            own = words(text)
            parts.append(np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in own), np.uint32, len(own)))
        sizes = np.array([len(p) for p in parts], np.int64)
        self.ids = np.concatenate([np.empty(0, np.uint32), *parts])
        first = np.cumsum(sizes) - sizes
        self.by_length = {}
        for length in np.unique(np.minimum(sizes[sizes > 0], n)).tolist():
            having = np.flatnonzero(np.minimum(sizes, n) == length)
            counts = sizes[having] - length + 1
            owners = np.repeat(having.astype(np.int32), counts)
            starts = np.arange(counts.sum()) + np.repeat(first[having] - np.cumsum(counts) + counts, counts)
            self.by_length[length] = self.grouped(self.rolling(self.ids, length)[starts], starts, owners, length)

    def grouped(self, hashes: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Hash and place of each different n-gram, where its owners begin, all owners, and a filter of hashes."""
        order = np.lexsort((owners, hashes))
        hashes, starts, owners = hashes[order], starts[order], owners[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        for j in range(length):
            held = self.ids[starts + j]
            new[1:] |= held[1:] != held[:-1]
        kept = new.copy()  # an item that holds an n-gram twice owns it once
        kept[1:] |= owners[1:] != owners[:-1]
        table = np.zeros(1 << FILTER_BITS, bool)
        table[self.slot(hashes)] = True
        begins = np.append(np.flatnonzero(new[kept]), np.count_nonzero(kept))
        return hashes[new], starts[new], begins, owners[kept], table

    @staticmethod
    def slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * SPREAD) >> np.uint64(64 - FILTER_BITS)

    @staticmethod
    def rolling(ids: np.ndarray, length: int) -> np.ndarray:
        """The hash of every window of ``length`` numbers."""
        out = np.zeros(max(0, len(ids) - length + 1), np.uint64)
        for j in range(length):
            out = out * np.uint64(FACTOR) + ids[j : j + len(out)]
        return out

    def find(self, ids: np.ndarray) -> list[tuple[int, int, list[str]]]:
        """(start, length, items) of every window of ``ids`` that is in the set."""
        out = []
        for length, (hashes, starts, begins, owners, table) in self.by_length.items():
            seen = self.rolling(ids, length)
            at = np.flatnonzero(table[self.slot(seen)])
            first = np.searchsorted(hashes, seen[at], "left")
            last = np.searchsorted(hashes, seen[at], "right")
            for start, a, b in zip(at[last > first], first[last > first], last[last > first]):
                window = ids[start : start + length]
                for k in range(a, b):
                    if np.array_equal(self.ids[starts[k] : starts[k] + length], window):
                        names = [self.names[i] for i in owners[begins[k] : begins[k + 1]]]
                        out.append((int(start), length, [x for x in names if x is not None]))
        return out


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def scan(grams: GramSet, texts: list[bytes | None]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """(number of words, hit word spans, hit items) of each text."""
    out, slab, starts = [], [], []

    def flush():
        if not starts:
            return
        ids = np.fromiter(map(grams.vocabulary.get, slab, repeat(0)), np.uint64, len(slab))
        found: dict[int, tuple[list, set]] = {}
        for start, length, items in grams.find(ids):
            doc = int(np.searchsorted(starts, start, "right")) - 1
            spans, names = found.setdefault(doc, ([], set()))
            spans.append((start - starts[doc], start - starts[doc] + length))
            names.update(items)
        ends = [*starts[1:], len(slab)]
        for doc, (start, end) in enumerate(zip(starts, ends)):
            spans, names = found.get(doc, ((), ()))
            out.append((end - start - 1, merged(spans), sorted(names)))
        slab.clear()
        starts.clear()

    for text in texts:
        starts.append(len(slab))
        slab += words(text)
        slab.append(b" ")  # in no vocabulary: windows never run on into the next text
        if len(slab) > SLAB_WORDS:
            flush()
    flush()
    return out


def word_cuts(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of ``spans`` and what stands between them."""
    spaced = np.frombuffer(text.translate(WORD_BYTES), np.uint8) == 32
    edges = np.diff(np.concatenate([[True], spaced, [True]]).astype(np.int8))
    first, last = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at : first[a]])
        at = last[b - 1]
    return b"".join([*kept, text[at:]])


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    n: int = 13,
) -> DataFrame:
    """``documents`` with the benchmark passages that each text holds.

    Adds ``n_words`` (long), ``hits`` (array of word spans, end exclusive) and
    ``hit_items`` (array of item ids as strings, sorted).  An item shorter than
    ``n`` words counts as one window.  A null text has no words; an item with a
    null id marks words but is not listed.  Columns of these names are replaced.

    The benchmark reaches the executors in blocks of bounded size, each of
    which is scanned in one more pass over the same rows, without a shuffle.
    """
    spark = documents.sparkSession
    source = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("body"))
    chars = source.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    marked = documents
    for block in range(blocks):
        rows = source.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        grams = spark.sparkContext.broadcast(GramSet([(r.item, r.body and r.body.encode()) for r in rows], n))
        names = ("n_words", "hits", "hit_items") if not block else ("n_words", "__hits", "__items")
        fields = f"{names[0]} long, {names[1]} array<struct<start:int,end:int>>, {names[2]} array<string>"

        def prepare(grams=grams):
            def compute(texts):
                found = scan(grams.value, texts)
                spans = [[{"start": a, "end": b} for a, b in x[1]] for x in found]
                return [x[0] for x in found], spans, [x[2] for x in found]

            return compute

        marked = with_text_columns(marked, text, fields, prepare)
        if block:
            marked = (
                marked.withColumn("hits", joined_spans(F.concat("hits", "__hits")))
                .withColumn("hit_items", F.array_sort(F.array_union("hit_items", "__items")))
                .drop("__hits", "__items")
            )
    return marked


def joined_spans(spans: Column) -> Column:
    """Array of spans with overlapping and touching ones joined."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(out: Column, x: Column) -> Column:
        last = F.element_at(out, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        touches = (F.size(out) > 0) & (x["start"] <= F.try_element_at(out, F.lit(-1))["end"])
        return F.when(touches, F.concat(F.slice(out, 1, F.size(out) - 1), F.array(longer))).otherwise(
            F.concat(out, F.array(x))
        )

    return F.aggregate(F.array_sort(spans), empty, add)


def hit_words() -> Column:
    """Number of words inside hits."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` stands in a benchmark passage."""
    return (hit_words() > 0) & (share * hit_words() >= F.col("n_words"))


def without_hits(marked: DataFrame, text: str = "text") -> DataFrame:
    """Rows of :func:`benchmark_hits` with the passages cut out of their texts."""

    paired = marked.withColumn("__body", F.struct(F.col(text).cast("binary").alias("t"), F.col("hits").alias("h")))
    cut = F.udf(lambda x: None if x.t is None else word_cuts(bytes(x.t), [(s.start, s.end) for s in x.h]), "binary")
    changed = F.when(F.size("hits") > 0, F.decode(cut("__body"), "UTF-8")).otherwise(F.col(text))
    return paired.withColumn(text, changed).drop("__body")
