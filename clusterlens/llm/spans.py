"""Find and cut spans of texts with built-in functions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive) and
what the caller adds to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches whose positions are summed up together, so that long lists take linear time.
BLOCK = 512
#: Characters before a match that are kept as its context.
CONTEXT = 48


def running(values: Column) -> Column:
    """For each number of a short array, the sum of those before it."""
    start = F.struct(F.array().cast("array<long>").alias("sums"), F.lit(0).cast("long").alias("total"))
    step = lambda s, v: F.struct(F.array_append(s["sums"], s["total"]).alias("sums"), (s["total"] + v).alias("total"))
    return F.aggregate(values, start, step, lambda s: s["sums"])


def sums_before(values: Column) -> Column:
    """The same for an array of any length."""
    count = F.ceil(F.size(values) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice(values, i * BLOCK + 1, BLOCK))
    total = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda s, v: s + v)
    within = lambda block, before: F.transform(running(block), lambda s: s + before)
    return F.flatten(F.zip_with(blocks, running(F.transform(blocks, total)), within))


def with_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """``df`` with an array of matches for each (column, pattern), leftmost and non-overlapping.

    A match has ``start``, ``end``, ``value``, the text ``before`` it (up to
    CONTEXT characters, back to the match before) and the character ``after``
    it.  A null text has none.  Positions follow from the lengths of the
    matches and of the parts between them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = df.withColumns({n: F.regexp_extract_all(body, F.lit(p), F.lit(0)) for n, p in patterns.items()})
    parted = found.withColumns({f"__{n}_parts": F.when(F.size(n) > 0, F.split(body, p, -1)) for n, p in patterns.items()})
    lengths = {
        f"__{n}_ends": F.when(F.size(n) > 0, sums_before(F.zip_with(F.slice(f"__{n}_parts", 1, F.size(n)), F.col(n), lambda p, m: (F.length(p) + F.length(m)).cast("long"))))
        for n in patterns
    }

    def match(name: str) -> Column:
        parts, ends = F.col(f"__{name}_parts"), F.col(f"__{name}_ends")

        def one(value: Column, i: Column) -> Column:
            start = ends[i] + F.length(parts[i])
            return F.struct(
                start.alias("start"),
                (start + F.length(value)).alias("end"),
                value.alias("value"),
                F.right(parts[i], F.lit(CONTEXT)).alias("before"),
                F.left(parts[i + 1], F.lit(1)).alias("after"),
            )

        return F.transform(F.col(name), one)

    placed = parted.withColumns(lengths).withColumns({n: match(n) for n in patterns})
    return placed.drop(*[f"__{n}_{x}" for n in patterns for x in ("parts", "ends")])


def labelled(spans: Column, kind: str, order: int) -> Column:
    """Spans as (start, kind's place in the order of kinds, end, kind)."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def count_of(kind: str, spans: str = "known") -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with ``mask`` in the place of each span; overlapping spans give one."""
    empty = F.struct(F.lit(1).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(s: Column, span: Column) -> Column:
        before = F.substring(text, s["at"].cast("int"), (span["start"] + 1 - s["at"]).cast("int"))
        longer = F.when(span["start"] + 1 >= s["at"], F.concat(s["parts"], F.array(before, F.lit(mask)))).otherwise(s["parts"])
        return F.struct(F.greatest(s["at"], span["end"] + 1).alias("at"), longer.alias("parts"))

    whole = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"].cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), empty, add, whole)).otherwise(text)
