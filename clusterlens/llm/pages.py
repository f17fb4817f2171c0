"""Main text of web pages, without the parts that a site repeats.

The text outside the element that a page marks as its article is collected per
host, the pages' words are put end to end and their suffixes sorted.  Runs of
words that occur on different pages of the host are the site's template; blocks
they cover are left out, and blocks of their own stay.  A last look at the
elements' names removes menus, adverts and the like that only one page shows.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.columns import with_text_columns

#: Words that a run must have to count as repeated.
RUN_WORDS = 8
#: Characters of a host's pages whose words are sorted together; pages of a larger host are dealt over several such groups.
GROUP_CHARS = 8_000_000

#: Attributes of a tag; a quoted value can hold a closing bracket.
ATTRIBUTES = r"""(?:[^>"'=]|=\s*+(?:"[^"]*"|'[^']*')?|["'])*+"""
#: A comment, an element whose content is no text, or a tag with its name and attributes; the page can end within each.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>|<[!?/][^>]*>|</?[a-z][^>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements inside a block of text; every other tag starts or ends a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the main text, and elements that never do.
MAIN = {"article", "main"}
ASIDE = set("nav aside footer form dialog menu noscript template svg math iframe object select button".split())
#: Words in the class, id or role of elements that hold no main text.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: The same, but only outside the article: an article can have a header with its own title.
OUTER_NAMES = {"header", "head"}

#: What a page's elements say about a block.
OPEN, ARTICLE, BESIDE = 0, 1, 2


def blocks(page: str) -> list[tuple[str, int]]:
    """The blocks of text of a page in order, and what its elements say about each."""
    out: list[tuple[str, int]] = []
    held: list[str] = []
    path: list[tuple[str, int]] = []  # open elements, and what held before each
    is_open: dict[str, int] = {}
    kind, at = OPEN, 0

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        if text:
            out.append((text, kind))
        held.clear()

    def enter(new: int) -> None:
        nonlocal kind
        if new != kind:
            flush()
            kind = new

    def close(name: str) -> None:
        last = None
        while last != name:
            last, before = path.pop()
            is_open[last] -= 1
        enter(before)

    for tag in MARKUP.finditer(page):
        held.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            held.append(" ")
        if not name or name in INLINE and not is_open.get(name) and not NAMES.search(tag[4]):
            continue
        if name not in INLINE:
            flush()
            if not tag[2] and is_open.get("p"):
                close("p")
        if tag[2]:
            if is_open.get(name):
                close(name)
        elif name not in VOID and not tag[4].endswith("/"):
            path.append((name, kind))
            is_open[name] = is_open.get(name, 0) + 1
            enter(described(name, tag[4], kind))
    held.append(page[at:])
    flush()
    return out


def described(name: str, attributes: str, around: int) -> int:
    """What an element says about its text, given what the element around it says."""
    if around == BESIDE or name in ASIDE or name == "header" and around != ARTICLE:
        return BESIDE
    if name in MAIN:
        return ARTICLE
    if name in ("html", "body"):
        return around
    words = {w for names in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(names).lower())}
    if words & ASIDE_NAMES or around != ARTICLE and words & OUTER_NAMES:
        return BESIDE
    return around


def repeated_runs(pages: list[list[str]], run: int, shared: bool = False) -> tuple[list[list[int]], list[tuple[int, int | None, int]]]:
    """For each page, where the words begin and end that stand in a run which another page has too.

    All suffixes of the pages, put end to end, are sorted by their first
    ``run`` words, doubling the depth in each step.  Neighbours that agree so
    far and start on different pages are repeats.  With ``shared``, each different
    run is listed too, to be compared with those of further pages: a key of its
    words, its page (None if several have it) and its place there.
    """
    numbers: dict[str, int] = {}
    ids, begins = [], []
    for i, page in enumerate(pages):
        begins.append(len(ids))
        ids += [numbers.setdefault(w, len(numbers)) for block in page for w in block.split()]
        ids.append(-1 - i)  # no run goes on into the next page
    words, begin = np.array(ids, np.int64), np.array(begins, np.int64)
    rank = np.unique(words, return_inverse=True)[1]
    owner = np.repeat(np.arange(len(pages)), np.diff(begin, append=len(words)))
    depth = 1
    while depth < run:
        step = min(depth, run - depth)
        after = np.pad(rank[step:], (0, min(step, len(rank))))[: len(rank)]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        depth += step
    suffixes = np.argsort(rank, kind="stable")
    first = np.flatnonzero(np.diff(rank[suffixes], prepend=-1))
    low, high = (f.reduceat(owner[suffixes], first) for f in (np.minimum, np.maximum))
    starts = (low < high)[rank]
    change = np.zeros(len(rank) + run + 1, np.int64)
    change[: len(rank)] += starts
    change[run : run + len(rank)] -= starts
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    spans: list[list[int]] = [[] for _ in pages]
    for start, end in edges.reshape(-1, 2).tolist():
        spans[owner[start]] += [start - begins[owner[start]], end - begins[owner[start]]]
    if not shared:
        return spans, []
    ends = np.concatenate([[0], np.cumsum(words < 0)])
    one = suffixes[first]
    one = one[one + run <= len(words)]
    one = one[ends[one + run] == ends[one]]
    codes = np.array([int.from_bytes(blake2b(w.encode("utf-8", "replace"), digest_size=8).digest(), "little") for w in numbers], np.uint64)
    keys = np.zeros(len(one), np.uint64)
    for j in range(run):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[words[one + j]]
    alone = [None if several else page for several, page in zip(starts[one].tolist(), owner[one].tolist())]
    return spans, list(zip(keys.view(np.int64).tolist(), alone, (one - begin[owner[one]]).tolist()))


def blocks_within(sizes: list[int], spans: list[int]) -> list[int]:
    """The blocks, given by their numbers of words, whose every word lies in one of the spans (begin, end, begin, end...)."""
    inside = np.zeros(sum(sizes) + 1, np.int64)
    for start, end in zip(spans[::2], spans[1::2]):
        inside[start + 1 : end + 1] = 1
    ends = np.cumsum([0, *sizes])
    return np.flatnonzero(np.diff(np.cumsum(inside)[ends]) == sizes).tolist()


def repeated_blocks(pages: list[list[str]], run: int = RUN_WORDS) -> list[list[int]]:
    """For each page, the blocks whose every word stands in a run that another page has too."""
    return [blocks_within([len(b.split()) for b in page], spans) for page, spans in zip(pages, repeated_runs(pages, run)[0])]


def main_text(page: str, repeated: list[int]) -> str:
    """The page's main blocks, one a line; ``repeated`` has the spans of words outside its article that the site repeats."""
    found = blocks(page)
    outside = [i for i, (_, kind) in enumerate(found) if kind != ARTICLE] if repeated else []
    gone = {outside[i] for i in blocks_within([len(found[i][0].split()) for i in outside], repeated)}
    kept = [(text, kind) for i, (text, kind) in enumerate(found) if i not in gone and kind != BESIDE]
    if any(kind == ARTICLE for _, kind in found):
        kept = [x for x in kept if x[1] == ARTICLE]
    return "\n".join(text for text, _ in kept)


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def repeats_of_sites(pages: DataFrame) -> DataFrame:
    """(page, host, spans) for each different page of (page, host, html) with words that another page of its host repeats.

    Pages of a host with more than GROUP_CHARS characters are dealt over groups.
    What repeats within a group is found there.  Each group also lists its
    different runs once, so that runs on pages of different groups meet as well.
    A page can have several rows.
    """

    def outside(texts: list[bytes | None]) -> list[list[list[str]]]:
        return [[[text for text, kind in blocks((t or b"").decode("utf-8", "replace")) if kind != ARTICLE] for t in texts]]

    streams = with_text_columns(pages, "html", "html array<string>", lambda: outside).withColumnRenamed("html", "blocks")
    streams = streams.where(F.size("blocks") > 0).groupBy("host", "page").agg(F.first("blocks").alias("blocks"))
    large = pages.groupBy("host").agg(F.sum(F.length("html")).alias("chars")).where(F.col("chars") > GROUP_CHARS)
    large = large.select("host", F.ceil(F.col("chars") / GROUP_CHARS).alias("groups"))
    groups = F.coalesce("groups", F.lit(1))
    group = F.pmod(F.xxhash64("page"), groups).alias("group")
    dealt = streams.join(large, "host", "left").select("host", "page", "blocks", group, (groups > 1).alias("shared"))

    def find(table: pa.Table) -> pa.Table:
        names, host = table["page"].to_pylist(), table["host"][0].as_py()
        spans, runs = repeated_runs(table["blocks"].to_pylist(), RUN_WORDS, table["shared"][0].as_py())
        rows = [(None, page, own) for page, own in zip(names, spans) if own]
        rows += [(key, None if page is None else names[page], [at, at + RUN_WORDS]) for key, page, at in runs]
        run, page, own = zip(*rows) if rows else ((),) * 3
        columns = [pa.array([host] * len(rows), pa.string()), pa.array(run, pa.int64()), pa.array(page, pa.binary()), pa.array(own, pa.list_(pa.int32()))]
        return pa.table(columns, names=["host", "run", "page", "spans"])

    found = dealt.groupBy("host", "group").applyInArrow(find, "host string, run bigint, page binary, spans array<int>")
    place = F.when(F.col("page").isNotNull(), F.struct("page", "spans"))
    met = found.groupBy("host", "run", F.when(F.col("run").isNull(), F.col("page")).alias("known"))
    met = met.agg(F.count("*").alias("groups"), F.collect_list(place).alias("places")).where("run IS NULL OR groups > 1")
    return met.select("host", F.inline("places"))


def with_main_text(pages: DataFrame, html: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each in the column ``text``, in place of the column ``html``.

    White space within a block becomes one blank and blocks stand on lines of
    their own.  The main text is what the page's article or main element holds
    or, without one, all that neither repeats on other pages of the host nor
    lies in a menu, advert or the like.  Null and empty pages give an empty
    text.  Equal pages of a host count as one, so a copy never turns a page into
    a repeat; pages without a host are compared with each other.  A column that
    is already named ``text`` is replaced, all others stay.
    """
    page, host = F.unhex(F.md5(F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary"))), host_of(F.col(f"`{url}`"))
    found = repeats_of_sites(pages.select(page.alias("page"), host.alias("host"), F.col(f"`{html}`").alias("html")))
    found = found.groupBy(F.struct("page", "host").alias("__page")).agg(F.flatten(F.collect_list("spans")).alias("__repeated"))
    others = [f"`{c}`" for c in pages.columns if c not in (html, text)]
    keyed = pages.select(*others, F.col(f"`{html}`").alias(text), F.struct(page.alias("page"), host.alias("host")).alias("__page"))

    def extract(texts: list[bytes | None], repeated: list[list[int] | None]) -> list[list[str]]:
        return [[main_text((t or b"").decode("utf-8", "replace"), gone or []) for t, gone in zip(texts, repeated)]]

    source = keyed.join(found, "__page", "left").drop("__page")
    return with_text_columns(source, text, f"`{text}` string", lambda: extract, using=["__repeated"]).drop("__repeated")
