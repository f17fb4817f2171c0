"""Type inference of landing fields against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from clusterlens.plans.landing import infer_landing_types
from clusterlens.schema import RECORD_NAMES
from clusterlens.sources import inference as I


def narrowest(value: str) -> int:
    if re.fullmatch(r"[+-]?[0-9]+", value):
        return 0 if -(2**31) <= int(value) < 2**31 else 1 if -(2**63) <= int(value) < 2**63 else 2
    return 2 if re.fullmatch(r"[+-]?[0-9]+\.[0-9]+", value) else 3


def expected(lines, names, percent=99):
    """(report rows, breaking values) of (source_file, line_no, line) rows."""
    values = []
    for file, number, line in lines:
        line = line.removeprefix("﻿")
        fields = line.removesuffix("\r").split(",")
        if len(fields) == len(names) and fields != list(names) and re.search(r"[^ \t\n\x0b\f\r]", line):
            values += [(file, number, i, v, narrowest(v)) for i, v in enumerate(fields, 1) if v]
    report, breaking = [], set()
    for i, name in enumerate(names, 1):
        own = [v for v in values if v[2] == i]
        levels = Counter(v[4] for v in own)
        fits = [sum(n for level, n in levels.items() if level <= t) for t in range(4)]
        usual = next(t for t in range(4) if 100 * fits[t] >= percent * len(own)) if own else 3
        report.append((i, name, len(own), I.TYPES[max(levels, default=3)], I.TYPES[usual], len(own) - fits[usual]))
        breaking |= {(f, n, i, name, v) for f, n, _, v, level in own if level > usual}
    return report, breaking


# Made-up lines of three fields with every kind of odd number.
ODD = [
    "1,2.5,a", "+7,-3,b", "2147483648,4,", "-2147483648,1.,c", " 5,9223372036854775808,d", "x,.5,e", "1e5,0x1F,f", "٣,1\n,g",
    "one,two,three", "1,2", "1,2,3,4", "", " \t", "﻿8,9,h\r", "12\r,5,i", ",,", "007,00.10,j",
]


def test_narrowest_types(spark):
    names = ["one", "two", "three"]
    lines = [("f", i, line) for i, line in enumerate(ODD)]
    df = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    for percent in (50, 80, 99):
        report, breaking = expected(lines, names, percent)
        values = I.field_values(df, names)
        types = I.types_of_counts(I.type_counts(values), names, percent)
        assert [tuple(r) for r in types.orderBy("position").collect()] == report
        assert {tuple(r) for r in I.breaking_values(values, types).collect()} == breaking
    empty = I.types_of_counts(I.type_counts(I.field_values(df.limit(0), names)), names)
    assert {tuple(r)[2:] for r in empty.collect()} == {(0, "string", "string", 0)}


def test_counts_of_parts_add_up(spark):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(ODD)], "source_file string, line_no long, line string")
    values = I.field_values(df, ["one", "two", "three"])
    parts = I.type_counts(values.where("line_no % 2 = 0")).union(I.type_counts(values.where("line_no % 2 = 1")))
    assert sorted(I.types_of_counts(parts, ["one", "two", "three"]).collect()) == sorted(I.types_of_counts(I.type_counts(values), ["one", "two", "three"]).collect())


def test_landing_types(spark, tiny, scratch):
    stored = spark.read.parquet(f"{tiny}/conn_lines.parquet")
    lines = [tuple(r) for r in stored.select("source_file", "line_no", "line").collect()]
    report, breaking = expected(lines, RECORD_NAMES)
    assert sorted(tuple(r) for r in infer_landing_types(spark, tiny, f"{scratch}/types").collect()) == report
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/types/breaking_values").collect()} == breaking
