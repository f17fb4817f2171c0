"""Remove passages that repeat an earlier document, by partitioned suffix trees.

A window of 50 words is repeated if the same words start in a document with a
smaller key.  Sending every suffix of the corpus to a tree would take hundreds
of times its size, so suffixes travel together:

1. Each window is filed under its rarest-looking phrase of 8 words (the one with
   the smallest hash).  Equal windows have the same phrase, wherever they stand.
   Neighbouring windows mostly share it and form a segment.
2. Phrases that only one document has need no more work.  Of equal segments, all
   but those in the first document are repeated as a whole.
3. What is left are different segments around one phrase, and each phrase is the
   prefix that puts them in one group.  A phrase with more segments than fit is
   lengthened by the 16 words before or after it, whichever lie in the window.
4. Each group's task builds the suffix tree of its segments.  An internal node
   stands for words that occur more than once, and its depth is their number.
   The nodes at least 50 words deep give the maximal repeats: every suffix takes
   its deepest node that an earlier document is under as well.

Windows that agree in the longer prefix too (a passage that many documents
quote) can still be too many.  They are dealt over several groups, each of
which reports the first document of its nodes, and the smallest one counts.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.columns import text_rows, with_text_columns
from clusterlens.llm.components import stored
from clusterlens.llm.decontamination import merged

WINDOW, PHRASE = 50, 8
FACTOR, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Words before or after a frequent phrase that lengthen it; two phrases long.
CONTEXT = 2 * PHRASE
#: Segments of one prefix in a group, and words under one tree.
GROUP, TREE_WORDS = 20_000, 2_000_000


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value (the first of equals) in every run of ``width`` values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        shift = min(span, width - span)
        left, right = at[:-shift], at[shift:]
        at = np.where(values[right] < values[left], right, left)
        span += shift
    return at


def segments(texts: list[bytes | None]) -> tuple[np.ndarray, list]:
    """Segments of each text: first window, number of windows, place of the phrase, and as hashes the
    phrase, the words before and after it, and the content."""
    words = [t.split() if t else [] for t in texts]
    sizes = np.array([len(w) for w in words])
    numbers = word_numbers([w for part in words for w in part])
    if len(numbers) < WINDOW:
        return np.empty(0, int), [[] for _ in range(7)]
    doc = np.repeat(np.arange(len(texts)), sizes)
    phrases = np.zeros(len(numbers) - PHRASE + 1, np.uint64)
    for j in range(PHRASE):
        phrases = phrases * FACTOR + numbers[j : j + len(phrases)]
    phrases = (phrases ^ (phrases >> np.uint64(29))) * SPREAD
    owner = smallest(phrases, WINDOW - PHRASE + 1)
    starts = np.flatnonzero(doc[: len(owner)] == doc[WINDOW - 1 :])
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (np.diff(owner[starts]) != 0) | (np.diff(doc[starts]) != 0)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    raw = numbers.tobytes()
    content = [xxhash.xxh3_64_intdigest(raw[8 * a : 8 * (a + n + WINDOW - 1)]) for a, n in zip(begin.tolist(), count.tolist())]
    offset = np.cumsum(sizes) - sizes
    place = owner[begin]
    phrase, around = phrases[place], lambda shift: phrases[np.clip(place + shift, 0, len(phrases) - 1)]
    before = (phrase * FACTOR + around(-CONTEXT)) * FACTOR + around(-PHRASE)
    after = (phrase * SPREAD + around(PHRASE)) * FACTOR + around(CONTEXT)
    hashes = [h.view(np.int64) for h in (phrase, before, after, np.array(content, np.uint64))]
    return doc[begin], [begin - offset[doc[begin]], count, place - offset[doc[begin]], *hashes]


def segment_words(texts: list[bytes | None], wanted: list[list]) -> tuple[np.ndarray, list]:
    """The word hashes of the wanted segments of each text."""
    owners, rows = [], []
    for i, (text, spans) in enumerate(zip(texts, wanted)):
        numbers = word_numbers(text.split() if text else [])
        owners += [i] * len(spans)
        rows += [(s["prefix"], s["salts"], s["start"], numbers[s["start"] : s["start"] + s["windows"] + WINDOW - 1].tobytes()) for s in spans]
    return np.array(owners, int), list(zip(*rows)) if rows else [[], [], [], []]


def suffix_tree(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of the words' suffix tree in order, and the depth of the node that joins each to the leaf before it.

    The last word occurs nowhere else.  Doubling the length of the compared
    prefix sorts all suffixes in a few steps, whose ranks then give the depths.
    """
    ranks, length = [np.unique(words, return_inverse=True)[1]], 1
    while ranks[-1].max() + 1 < len(words):
        after = np.pad(ranks[-1][length:], (0, min(length, len(words))))
        ranks.append(np.unique(ranks[-1] * len(words) + after, return_inverse=True)[1])
        length *= 2
    order = np.argsort(ranks[-1])
    depth = np.zeros(len(order), np.int64)
    left, right = order[:-1], order[1:]
    for rank in reversed(ranks[:-1]):
        length //= 2
        depth[1:] += length * (rank[left + depth[1:]] == rank[right + depth[1:]])
    return order, depth


def earlier_nodes(keys: list[int], depth: list[int], least: int) -> list[int]:
    """For leaves in order, the depth of the deepest node that a smaller key is under too; 0 if less than ``least``."""
    found = [0] * len(keys)
    for step in (1, -1):
        open_leaves: list[tuple[int, int]] = []  # keys rise; with each, the depth of the node that joins it to the one below
        for i in range(len(keys))[::step]:
            joint = depth[i] if step == 1 else depth[i + 1] if i + 1 < len(keys) else 0
            if joint < least:
                open_leaves.clear()
            while open_leaves and open_leaves[-1][0] >= keys[i]:
                joint = min(joint, open_leaves.pop()[1])
            if open_leaves:
                found[i] = max(found[i], joint)
            open_leaves.append((keys[i], joint))
    return found


def tree_repeats(rows: list[tuple]) -> list[tuple[int, int, int, int, bytes | None]]:
    """(key, version, start, end, label) of the maximal repeats that one group's tree shows.

    ``rows`` holds the key, version, prefix, salts, start and words of segments.
    With a label, the group holds only a part of the prefix's segments, and the
    window is the first in this part: it is repeated if another part has the
    label with a smaller key.
    """
    arrays = [np.frombuffer(r[5], np.uint64) for r in rows]
    sizes = np.array([len(a) + 1 for a in arrays])
    numbers = np.unique(np.concatenate(arrays), return_inverse=True)[1]
    ends = np.cumsum(sizes) - 1
    words = np.empty(sizes.sum(), np.int64)
    inner = np.ones(len(words), bool)
    inner[ends] = False
    words[inner], words[ends] = numbers, len(numbers) + np.arange(len(rows))  # no repeat goes on into the next segment
    order, depth = suffix_tree(words)
    deep = np.flatnonzero((depth >= WINDOW) | (np.append(depth[1:], 0) >= WINDOW))
    of = np.repeat(np.arange(len(rows)), sizes)
    keys = np.array([r[0] for r in rows])
    length = np.zeros(len(words) + 1, np.int64)
    length[order[deep]] = earlier_nodes(keys[of[order[deep]]].tolist(), np.where(depth[deep] >= WINDOW, depth[deep], 0).tolist(), WINDOW)
    within = np.arange(len(words)) - (ends - sizes + 1)[of]
    out = []
    for at in np.flatnonzero((length[:-1] > 0) & (length[:-1] >= np.roll(length, 1)[:-1])):  # else the repeat starts further left
        r, start = rows[of[at]], rows[of[at]][4] + int(within[at])
        out.append((r[0], r[1], start, start + int(length[at]), None))
    parted = np.array([r[3] > 1 for r in rows])
    if parted.any():
        node = np.cumsum(depth < WINDOW) - 1
        lowest = np.minimum.reduceat(keys[of[order]], np.flatnonzero(np.diff(node, prepend=-1)))[node]
        whole = within + WINDOW < sizes[of]
        for at in order[whole[order] & parted[of[order]] & (keys[of[order]] == lowest)]:
            r, start = rows[of[at]], rows[of[at]][4] + int(within[at])
            window = arrays[of[at]][within[at] : within[at] + WINDOW]
            out.append((r[0], r[1], start, start + WINDOW, xxhash.xxh3_128_digest(window.tobytes())))
    return out


def grow_trees(batches):
    """Collect whole groups up to the size of a tree, and report each tree's repeats."""
    import pyarrow as pa

    names = ["key", "version", "start", "end", "label"]
    types = [pa.int64()] * 4 + [pa.binary()]

    def report(rows):
        found = tree_repeats(rows)
        columns = list(zip(*found)) if found else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    held, size, last = [], 0, None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "version", "prefix", "salts", "start", "words", "salt"))):
            if size > TREE_WORDS and (row[2], row[6]) != last:
                yield report(held)
                held, size = [], 0
            last = (row[2], row[6])
            held.append(row)
            size += len(row[5]) // 8
    if held:
        yield report(held)


def by_prefix(segments: DataFrame) -> DataFrame:
    """(key, version, prefix, start, windows, salts) of segments that share a phrase with different ones.

    The prefix is the phrase or, if it has more than GROUP segments, the phrase
    with the words before it for windows that hold them, and with those after it
    for the others.
    """
    columns = ["key", "version", "prefix", "start", "windows"]
    short = segments.where(F.col("n") <= GROUP).withColumn("prefix", F.col("phrase")).select(*columns, F.lit(1).cast("long").alias("salts"))
    last = F.greatest(F.least(F.col("start") + F.col("windows"), F.col("place") - CONTEXT + 1), F.col("start"))
    halves = F.array(
        F.struct(F.col("before").alias("prefix"), F.col("start").alias("from"), last.alias("to")),
        F.struct(F.col("after").alias("prefix"), last.alias("from"), (F.col("start") + F.col("windows")).alias("to")),
    )
    long = segments.where(F.col("n") > GROUP).select("key", "version", F.inline(halves)).where("from < to")
    long = stored(long.select("key", "version", "prefix", F.col("from").alias("start"), (F.col("to") - F.col("from")).alias("windows")), "long-prefixes")
    salts = stored(long.groupBy("prefix").agg((1 + F.floor(F.count("*") / GROUP)).alias("salts")), "salts")
    return short.union(long.join(salts, "prefix").select(*columns, "salts"))


def repeated_spans(df: DataFrame) -> DataFrame:
    """(key, version, start, end): words of each document inside windows that an earlier one has.

    ``df`` has a long ``key``, a long ``version`` that tells texts of one key
    apart, and a ``text``.  Spans of a document may overlap.
    """
    fields = "start long, windows long, place long, phrase long, before long, after long, content long"
    found = stored(text_rows(df.where("key is not null"), "text", fields, segments), "segments")
    shared = found.groupBy("phrase").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("varied"), (F.min("key") != F.max("key")).alias("spread")
    )
    # Written first, so that each join shuffles both of its sides and Spark can split a frequent phrase.
    phrases = stored(shared.where("spread").drop("spread"), "phrases")
    shared = stored(found.join(phrases, "phrase"), "shared-segments")
    first = stored(shared.groupBy("phrase", "content").agg(F.min("key").alias("first")), "first-segments")
    placed = stored(shared.join(first, ["phrase", "content"]), "placed-segments")
    copies = placed.where("key > first").select("key", "version", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))

    wanted = F.collect_list(F.struct("prefix", "start", "windows", "salts")).alias("wanted")
    open_ones = by_prefix(placed.where("key = first and varied")).groupBy("key", "version").agg(wanted)
    fields = "prefix long, salts long, start long, words binary"
    words = text_rows(df.join(open_ones, ["key", "version"]), "text", fields, segment_words, ["wanted"])
    salted = words.withColumn("salt", F.pmod(F.xxhash64("key", "start"), "salts"))
    grouped = salted.repartition("prefix", "salt").sortWithinPartitions("prefix", "salt")
    nodes = stored(grouped.mapInArrow(grow_trees, "key long, version long, start long, end long, label binary"), "repeats")
    parts = nodes.where("label is not null")
    least = parts.groupBy("label").agg(F.min("key").alias("least"))
    late = parts.join(least, "label").where("key > least")
    return copies.union(nodes.where("label is null").drop("label")).union(late.select("key", "version", "start", "end"))


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with repeated passages cut from its texts.

    The text becomes the kept words, joined by blanks; words are what ASCII
    white space separates.  Adds ``n_words`` and ``n_removed`` (long).  A null
    text stays null and has no words.  Rows without a key are kept whole.  Keys
    are integers.  Rows with the same key, whether their texts are equal or not,
    do not count as earlier than each other.
    """
    version = F.xxhash64(F.col(f"`{text}`"))
    source = df.select(F.col(f"`{key}`").cast("long").alias("key"), version.alias("version"), F.col(f"`{text}`").alias("text"))
    spans = repeated_spans(source).groupBy("key", "version").agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    spans = spans.select(F.struct("key", "version").alias("__row"), "__spans")
    row = F.struct(F.col(f"`{key}`").cast("long").alias("key"), version.alias("version"))
    joined = df.withColumn("__row", row).join(spans, "__row", "left").drop("__row")

    def cut(texts, spans):
        kept, totals, removed = [], [], []
        for body, found in zip(texts, spans):
            words = body.split() if body else []
            parts, at = [], 0
            for a, b in merged([(s["start"], s["end"]) for s in found or []]):
                parts += words[at:a]
                at = b
            parts += words[at:]
            kept.append(None if body is None else b" ".join(parts).decode("utf-8", "replace"))
            totals.append(len(words))
            removed.append(len(words) - len(parts))
        return [kept, totals, removed]

    changed = with_text_columns(joined, text, f"`{text}` string, n_words long, n_removed long", lambda: cut, ["__spans"])
    return changed.select(*[f"`{c}`" for c in df.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
