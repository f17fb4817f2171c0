"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints that differ in at most ``2 * radius`` bits have a common
variant within ``radius`` flips of each.  So every fingerprint takes part with
all its variants of up to ``radius`` flips, and equal variants show the links.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.columns import with_text_columns
from clusterlens.llm.components import connected_components, stored

#: Maps upper-case ASCII letters to lower case.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Variants that one group of the shuffle holds on average, and that a task sorts at once.
GROUP_VARIANTS, SORTED_VARIANTS = 4_000_000, 4_000_000
#: A group with more than this many times its share of variants is split by so many further bits, down to the last depth.
UNEVEN, FURTHER, DEEPEST = 4, 6, 56
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Shingles whose bits are counted together.
COUNTED = 1 << 15


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of a text: a bit is set if over half of the shingles' hashes have it."""
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - width + 1)
    stops = ends[min(width, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED):
        part = [digest(joined[a:b], 42) for a, b in zip(starts[i : min(n, i + COUNTED)].tolist(), stops[i:].tolist())]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprint(df: DataFrame, text: str = "text", width: int = 4) -> DataFrame:
    """``df`` with the SimHash of each text in column ``fingerprint`` (a 64-bit long).

    Words are separated by ASCII white space and lower-cased A to Z; a text
    with fewer than ``width`` words is one shingle, one without words gives 0.
    """

    def compute(texts):
        return [np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64)]

    return with_text_columns(df, text, "fingerprint long", lambda: compute)


def flips(positions: list[int], most: int) -> list[np.ndarray]:
    """For each count from 0 to ``most``: the masks that flip so many of the bits."""
    return [
        np.array([sum(1 << p for p in c) for c in combinations(positions, k)], np.uint64) for k in range(most + 1)
    ]


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of n nodes reaches over the edges (a, b)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def linked_in_group(prints: np.ndarray, ids: np.ndarray, route: int, routing: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smallest linked id) that the variants with these leading bits show.

    ``prints`` are distinct fingerprints whose first ``routing`` bits differ
    from ``route`` in at most ``radius`` places; the flips left to each are
    spent on the other bits.
    """
    order = np.argsort(ids)
    prints, ids = prints[order], ids[order]
    low = np.uint64((1 << (64 - routing)) - 1)
    base = (prints & low) | np.uint64(route << (64 - routing) if routing else 0)
    spent = np.bitwise_count(prints ^ base).astype(int)
    masks = flips(list(range(64 - routing)), radius)
    sets = [(np.flatnonzero(spent == s), np.concatenate(masks[: radius - s + 1])) for s in range(radius + 1)]
    total = sum(len(rows) * len(m) for rows, m in sets)
    parts = np.uint64(1 + total // SORTED_VARIANTS)
    edges = []
    for part in range(int(parts)):
        made, owners = [], []
        for rows, mask in sets:
            step = max(1, SORTED_VARIANTS // len(mask))
            for i in range(0, len(rows), step):
                own = rows[i : i + step]
                variants = (base[own][:, None] ^ mask).ravel()
                owner = np.repeat(own.astype(np.int32), len(mask))
                if parts > 1:
                    here = ((variants * SPREAD) >> np.uint64(33)) % parts == part
                    variants, owner = variants[here], owner[here]
                made.append(variants)
                owners.append(owner)
        variants, owner = np.concatenate(made), np.concatenate(owners)
        ordered = np.sort(variants)
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(again):
            continue
        table = np.zeros(1 << 20, bool)
        table[(again * SPREAD) >> np.uint64(44)] = True
        near = table[(variants * SPREAD) >> np.uint64(44)]
        variants, owner = variants[near], owner[near]
        order = np.lexsort((owner, variants))
        variants, owner = variants[order], owner[order]
        first = np.concatenate([[True], variants[1:] != variants[:-1]])
        least = owner[np.flatnonzero(first)][np.cumsum(first) - 1]
        pairs = np.unique(np.stack([owner, least])[:, owner != least], axis=1)
        edges.append(pairs)
    if not edges:
        return ids[:0], ids[:0]
    a, b = np.concatenate(edges, axis=1)
    near = np.bitwise_count(prints[a] ^ prints[b]) <= 2 * radius
    root = roots(len(ids), a[near], b[near])
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def masks_within(bits: int, most: int) -> Column:
    """Array of all masks of ``bits`` bits with at most ``most`` of them set."""
    return F.lit([int(m) for m in np.concatenate(flips(list(range(bits)), most))]).cast("array<long>")


def routed(distinct: DataFrame, routing: int, radius: int) -> DataFrame:
    """``distinct`` with the groups that its fingerprints' variants fall into (``depth``, ``route``).

    A group takes the variants that begin with the same bits: ``routing`` of
    them at first.  Copies of one document have fingerprints close together and
    crowd a few groups.  Those are split by further bits until none is far
    larger than planned, so that a large family is spread over many tasks.
    """
    prefix = lambda depth: F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    depth, settled = routing, []
    rows = distinct.select("*", F.explode(F.transform(masks_within(depth, radius), lambda m: prefix(routing).bitwiseXOR(m))).alias("route"))
    while True:
        spent = F.bit_count(prefix(depth).bitwiseXOR(F.col("route")))
        left = np.cumsum([comb(64 - depth, k) for k in range(radius + 1)])[::-1].tolist()
        filed = rows.withColumn("depth", F.lit(depth))
        if depth >= DEEPEST:
            return reduce(DataFrame.union, settled, filed)
        sizes = rows.groupBy("route").agg(F.sum(F.lit(left)[spent]).alias("variants"))
        crowded = stored(sizes.where(F.col("variants") > UNEVEN * GROUP_VARIANTS).select("route"), "crowded-routes")
        if crowded.isEmpty():
            return reduce(DataFrame.union, settled, filed)
        settled.append(filed.join(crowded, "route", "left_anti").select(filed.columns))
        more = min(FURTHER, DEEPEST - depth)
        within = F.filter(masks_within(more, radius), lambda m: F.bit_count(m) + spent <= radius)
        own = F.shiftleft("route", more).bitwiseOR(prefix(depth + more).bitwiseAND(F.lit((1 << more) - 1)))
        split = rows.join(crowded, "route", "left_semi").withColumn("route", F.explode(F.transform(within, lambda m: own.bitwiseXOR(m))))
        rows, depth = stored(split.select(rows.columns), "split-routes"), depth + more


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the keys ``first`` of fingerprints at most ``2 * radius`` bits apart.

    They need not name every close pair, but join all fingerprints that close
    pairs connect.  ``distinct`` holds each fingerprint once.
    """
    variants = sum(comb(64, k) for k in range(radius + 1)) * distinct.count()
    routing = max(0, (variants // GROUP_VARIANTS).bit_length())

    def link(key: tuple, group: pa.Table) -> pa.Table:
        depth, route = (k.as_py() for k in key)
        values = group["fingerprint"].to_numpy().view(np.uint64)
        a, b = linked_in_group(values, group["first"].to_numpy(), route, depth, radius)
        return pa.table({"a": a, "b": b})

    return routed(distinct, routing, radius).groupBy("depth", "route").applyInArrow(link, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, radius: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``df``.

    Fingerprints link when they differ in at most ``2 * radius`` bits.  The
    component is named by the smallest key that can be reached over links.  A
    null key never names a component.  Empty input gives an empty result.

    Equal fingerprints are merged first.  The shuffle deals variants by their
    leading bits: a fingerprint goes once to each group that any of its
    variants falls into, and the group's task writes those variants out, so a
    few dozen small rows move instead of thousands.  The number of leading bits
    follows the number of fingerprints, and crowded groups are split by further
    bits, so groups keep their size.
    """
    prints = stored(with_fingerprint(df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), "text", width).drop("text"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    links = close_fingerprints(distinct.where("first is not null"), radius)
    components = connected_components(links)
    named = distinct.join(components, distinct["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
