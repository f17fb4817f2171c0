"""The corpus jobs over the smallest stored tables, digests included, against plain Python."""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from hashlib import sha256

import pytest
import xxhash
from tokenizers import Tokenizer

from clusterlens.llm import queries, sharding
from clusterlens.llm.tokens import tokenizer_file

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def found(df) -> dict:
    rows = df.collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def texts(spark, tiny) -> dict:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}


def test_repeated_passages(spark, tiny, texts):
    words, first = {k: SPACED.findall(texts[k] or "") for k in sorted(texts)}, {}
    for key, w in words.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), key)
    rows = found(queries.repeated_passages(spark, tiny))
    assert rows.keys() == words.keys()
    for key, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < key for j in range(i, i + 50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert tuple(rows[key])[1:4] == (len(w), len(gone), digest(kept))


def test_secrets(spark, tiny, texts):
    forms = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    rows = found(queries.secrets_in_documents(spark, tiny))
    for key, text in texts.items():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (form, fits)) in enumerate(forms.items()) for m in re.finditer(form, text or "") if fits(m)]
        counts = tuple(sum(i == n for _, i, _ in spans) for n in range(3))
        assert tuple(rows[key])[1:5] == (*counts, digest(",".join(s for *_, s in sorted(spans))))
        assert {s for *_, s in spans} <= set(rows[key]["spans"].split(","))


def test_benchmark_overlap(spark, tiny, texts):
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{tiny}/benchmark.parquet").collect():
        w = PLAIN.findall(lowered(r["text"]))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(r["item_id"]))
    sizes = {len(w) for w in windows}
    rows = found(queries.benchmark_overlap(spark, tiny))
    for key, text in texts.items():
        w, hit, items = PLAIN.findall(lowered(text)), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items |= windows[tuple(w[i : i + size])]
        want = (len(w), len(hit), len(items), digest(",".join(sorted(items))), len(hit) > 0 and 20 * len(hit) >= len(w))
        assert tuple(rows[key])[1:6] == want


def test_fingerprints(spark, tiny, texts):
    rows = found(queries.near_duplicate_components(spark, tiny))
    prints = {}
    for key, text in texts.items():
        w = SPACED.findall(lowered(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {k: r["fingerprint"] for k, r in rows.items()} == {k: f"{v:016x}" for k, v in prints.items()}


def test_shards(spark, tiny, texts):
    """Shards claim slots in turn; every document lies in the shard that owns its slot."""
    for names, slots in ((["a", "b", "c"], 11), (["one"], 5), ([f"s{i}" for i in range(7)], 7)):
        wishes, owner = [], {}
        for name in names:
            raw = sha256(name.encode()).digest()
            start, step = int.from_bytes(raw[:8], "big") % slots, 1 + int.from_bytes(raw[8:16], "big") % (slots - 1)
            wishes.append([(start + i * step) % slots for i in range(slots)])
        while len(owner) < slots:
            for shard, wish in enumerate(wishes):
                if len(owner) < slots:
                    owner[next(s for s in wish if s not in owner)] = shard
        assert sharding.slot_owners(names, slots) == [owner[s] for s in range(slots)]
    owners = sharding.slot_owners([f"shard-{i:03d}" for i in range(256)])
    rows = found(queries.document_shards(spark, tiny))
    assert rows.keys() == texts.keys()
    for key, r in rows.items():
        slot = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        slot = (slot - (1 << 64) if slot >> 63 else slot) % sharding.SLOTS
        assert (r["slot"], r["shard"]) == (slot, f"shard-{owners[slot]:03d}")


def encoded(name: str, texts: dict, end: int) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {k: [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, end] for k in sorted(texts)}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(array("I", ids).tobytes())


def test_token_files(spark, tiny, texts):
    rows, at = found(queries.tokenized_documents(spark, tiny)), 0
    for key, ids in encoded("byte_bpe_50k.json", texts, 0).items():
        assert tuple(rows[key])[1:4] == (at, len(ids), checksum(ids))
        at += len(ids)


def test_packed_documents(spark, tiny, texts):
    ids, sequences, pieces = encoded("word_bpe_49k.json", texts, 1), defaultdict(list), 0
    for r in queries.packed_documents(spark, tiny).collect():
        own = ids[r["doc_id"]][r["start"] : r["start"] + 4096]
        assert (r["start"], r["length"], r["ids_crc32"]) == (4096 * r["piece"], len(own), checksum(own))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces += 1
    assert pieces == sum(-(-len(x) // 4096) for x in ids.values())
    for placed in sequences.values():
        placed.sort()
        assert [a for a, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))] and sum(placed[-1]) <= 4096
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 4096 + 1


def test_languages(spark, tiny, texts):
    rows = found(queries.document_languages(spark, tiny))
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tiny}/documents.parquet").where("lang IS NOT NULL").collect()}
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for k, r in rows.items())
    apart = [rows[k]["lang_pred"] == lang for k, lang in known.items() if rows[k]["held_out"] and rows[k]["lang_pred"] != "und"]
    assert rows.keys() == texts.keys() and sum(apart) >= 0.95 * len(apart) > 0
