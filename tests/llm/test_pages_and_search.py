"""Page texts, importance resampling and lexical search against plain computations on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from clusterlens.llm import lexical_search, pages, queries, resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]


FRAME = "<html><body class='has-sidebar'><div>Visit the old mill and buy our fine bread today</div>{}<p>Made by hand in the valley since the year 1900</body>"
# Made-up pages of sites that do not exist.
PAGES = [
    (1, "https://A.example.com/x", FRAME.format("<p>One story about a river&#33;<p>with   two <b>parts</b>"), "x"),
    (2, "https://a.example.com/y", FRAME.format("<p>Another story about a hill"), "x"),
    (2, "https://a.example.com/y", FRAME.format("<p>Another story about a hill"), "x"),
    (3, "https://b.example.com/", FRAME.format("<p>The only page here"), None),
    (4, "https://b.example.com/a", "<article><header><h1>Title</h1></header>Some<br>text<span class=ad>Buy!</span> &amp; more<nav>Home</nav><p>End<aside>x</aside></article><div>left</div>", "y"),
    (5, None, None, None),
    (6, "", "", "z"),
    (None, "no address", "<script>var t='</p>';</script><p title='a>b'>a < b<table><tr><td>1<td>2</table><!-- gone", "z"),
    (7, "https://c.example.com", "<main>" + "long " * 50_000 + "</main><svg/><p>outside", "z"),
]


def test_main_text(spark):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string, repeated string").repartition(3)
    rows = pages.with_main_text(df).collect()
    assert rows[0].asDict().keys() == {"page_id", "url", "repeated", "text"}
    found = sorted((r["page_id"] or 0, r["text"]) for r in rows)
    frame = ["Visit the old mill and buy our fine bread today", "Made by hand in the valley since the year 1900"]
    assert found == [
        (0, "a < b\n1\n2"),
        (1, "One story about a river!\nwith two parts"),
        (2, "Another story about a hill"),
        (2, "Another story about a hill"),
        (3, "\n".join([frame[0], "The only page here", frame[1]])),
        (4, "Title\nSome text\n& more\nEnd"),
        (5, ""),
        (6, ""),
        (7, " ".join(["long"] * 50_000)),
    ]
    assert pages.with_main_text(df.limit(0)).collect() == []


def test_repeated_blocks_equal_brute_force():
    draw = np.random.default_rng(5)
    site = [[" ".join(draw.choice(list("abc"), size)) for size in draw.integers(1, 12, 4)] for _ in range(6)]
    run = 5
    flat = [[(w, b) for b, block in enumerate(page) for w in block.split()] for page in site]
    windows = [{tuple(w for w, _ in page[i : i + run]) for i in range(len(page) - run + 1)} for page in flat]
    expected = []
    for p, page in enumerate(flat):
        others = set().union(*(w for i, w in enumerate(windows) if i != p))
        hit = {j for i in range(len(page) - run + 1) if tuple(w for w, _ in page[i : i + run]) in others for j in range(i, i + run)}
        covered = Counter(page[j][1] for j in hit)
        expected.append([b for b, block in enumerate(site[p]) if covered[b] == len(block.split())])
    assert any(expected)
    assert pages.repeated_blocks(site, run) == expected


def test_large_sites_are_dealt_over_groups(spark, monkeypatch):
    monkeypatch.setattr(pages, "GROUP_CHARS", 2_000)
    rows = [(i, "https://a.example.com/", FRAME.format(f"<p>Story number {i}"), None) for i in range(60)]
    found = pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story number {i}" for i in range(60)}


def test_a_notice_on_two_pages_is_left_out_however_large_the_site(spark, monkeypatch):
    notice = "<p>The bridge behind the old mill stays closed on day {} of every month"
    rows = [(i, "https://a.example.com/", FRAME.format(f"<p>Story number {i}{notice.format(i % 30)}")) for i in range(60)]
    rows.append((60, "https://a.example.com/", FRAME.format("<p>Last story<p>The only notice that no other page of the site shows")))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = {i: f"Story number {i}" for i in range(60)} | {60: "Last story\nThe only notice that no other page of the site shows"}
    for chars in (pages.GROUP_CHARS, 1_000):
        monkeypatch.setattr(pages, "GROUP_CHARS", chars)
        assert {r["page_id"]: r["text"] for r in pages.with_main_text(df).collect()} == expected


def expected_draw(documents, target, percent, least):
    """(n_features, weight, score, rank) by key, for texts with different keys."""

    def buckets(text):
        words = terms(text)
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    held = {k: buckets(t) for k, t in documents}
    corpus, wanted = Counter(b for x in held.values() for b in x), Counter(b for t in target for b in buckets(t))
    size, goal = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    out = {}
    for key, found in held.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * goal))) for b in found)
        chance = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance / 2**32))), None]
    able = sorted((k for k, t in documents if len(terms(t)) >= least), key=lambda k: (-out[k][2], k is None, k or 0))
    for rank, key in enumerate(able[: percent * len(able) // 100], 1):
        out[key][3] = rank
    return out


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents of few different words, with odd texts among them."""
    draw = np.random.default_rng(3)
    vocabulary = ["The", "tide", "élan", "ROSE", "x1", "mill", "of", "old"]
    rows = [(i, " ".join(draw.choice(vocabulary, draw.integers(1, 60)))) for i in range(80)]
    return [*rows, (80, None), (81, ""), (82, " .,! "), (83, "one"), (84, "tide, " * 20_000), (85, rows[3][1]), (None, rows[4][1])]


def test_importance_resampling(spark, corpus):
    target = ["The tide of old", None, "", "x1 x1 mill"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in corpus], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resampled(docs, wanted, percent=30, least_words=5)
    assert {r[0]: list(r[1:]) for r in found.collect()} == expected_draw(corpus, target, 30, 5)
    assert resampling.resampled(docs.limit(0), wanted).collect() == []
    twice = resampling.resampled(docs.union(docs), wanted, percent=30, least_words=5).where("rank is not null").collect()
    assert sorted(r["rank"] for r in twice) == list(range(1, len(twice) + 1))


def expected_best(documents, items, k=10):
    held = [(key, Counter(terms(t))) for key, t in documents]
    held = [(key, c) for key, c in held if c]
    total, holding = sum(sum(c.values()) for _, c in held), Counter(w for _, c in held for w in c)
    weight = {w: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * n + 1))) for w, n in holding.items()}
    out = set()
    for item in {i for i, _ in items}:
        asked = {w for i, t in items if i == item for w in terms(t)}
        scores = []
        for key, c in held:
            m = 10 + 90 * c.total() * len(held) // total
            scores.append((-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in asked & c.keys()), key is None, key or 0))
        out |= {(item, rank, None if none else key, -s) for rank, (s, none, key) in enumerate(sorted(x for x in scores if x[0])[:k], 1)}
    return out


def test_lexical_search(spark, corpus, monkeypatch):
    items = [(1, "tide OLD"), (2, "élan; x1 x1"), (2, "one"), (None, "rose"), (3, None), (4, "unknown"), (5, "the tide of old mill x1 one")]
    docs = spark.createDataFrame([(k, t, 1) for k, t in corpus], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = expected_best(corpus, items)
    assert {tuple(r) for r in lexical_search.best_documents(docs, asked).collect()} == expected
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 20)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)
    assert {tuple(r) for r in lexical_search.best_documents(docs, asked).collect()} == expected
    assert lexical_search.best_documents(docs.limit(0), asked).collect() == []
    assert lexical_search.best_documents(docs, asked.limit(0)).collect() == []


@pytest.mark.parametrize("short", [1, 4, 1000])
def test_skipping_loses_no_document(short, monkeypatch):
    """Whatever counts as a short list, the best documents are those of the full sums."""
    monkeypatch.setattr(lexical_search, "SHORT", short)
    draw = np.random.default_rng(11)
    for _ in range(200):
        lists = []
        for size in draw.integers(0, 50, draw.integers(0, 7)):
            lists.append((np.sort(draw.choice(50, size, replace=False)), draw.integers(1, draw.choice([3, 100]), size)))
        total = np.zeros(50, np.int64)
        for docs, scores in lists:
            total[docs] += scores
        docs, scores = lexical_search.top_documents(lists, 50, 5)
        least = max(1, np.sort(total)[-5])
        assert docs.tolist() == np.flatnonzero(total >= least).tolist() and scores.tolist() == total[docs].tolist()


def test_jobs(spark, tiny):
    """The jobs over the stored tables, compared with plain computations."""
    read = {name: spark.read.parquet(f"{tiny}/{name}.parquet").collect() for name in ("documents", "benchmark", "pages")}
    documents = [(r["doc_id"], r["text"]) for r in read["documents"]]
    drawn = queries.benchmark_like_documents(spark, tiny).collect()
    assert {r[0]: list(r[1:]) for r in drawn} == expected_draw(documents, [r["text"] for r in read["benchmark"]], 5, 20)
    best = queries.documents_for_items(spark, tiny).collect()
    assert {tuple(r) for r in best} == expected_best(documents, [(r["item_id"], r["text"]) for r in read["benchmark"]])
    found = {r["page_id"]: r for r in queries.page_texts(spark, tiny).collect()}
    assert len(found) == len(read["pages"]) and all(r["n_chars"] == len(r["text"]) for r in found.values())
