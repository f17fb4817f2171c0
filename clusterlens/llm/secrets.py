"""Find secrets in texts: known forms, and strings that pass for random.

Known forms are assignments to words like ``password``, access key ids and long
hexadecimal strings.  Other long strings face a battery of randomness tests in
the alphabet of their likely encoding (hexadecimal, base 32 or base 64):

* chi-squared: in base 64, are the characters much more evenly spread than those
  of text?  In the small alphabets, where keys are too short to show that, do
  they fit an even spread?
* likelihood, in the small alphabets: how much more likely are the characters
  under an even spread than in ordinary text or numbers?  Longer strings carry
  more evidence in both tests.
* runs: do characters change between the two halves of the alphabet as often
  as chance would have it?
* serial correlation: the same for odd and even places of the alphabet.

All strings of a document form one family.  A step-up procedure over p-values,
weighted by length, bounds the share of false finds among them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.spans import apart, count_of, labelled, masked, with_matches, written

NAMES = "password|passwd|secret|token|api_?key"
VALUE = "[A-Za-z0-9+/_.=-]+"
PATTERNS = {
    "assign": rf"""(?i:{NAMES})["']?\x20*[:=]\x20*["']?{VALUE}""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "[A-Za-z0-9+/_-]{24,}",
}
#: Name and characters of each alphabet in order.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: How often each character of a small alphabet, in that order, stands in a thousand of ordinary strings: numbers
#: for hexadecimal; for base 32 the words of English, French, German and Spanish texts, with few digits inside.
ORDINARY = {
    "hex": [97] * 10 + [5] * 6,
    "base32": [91, 15, 33, 44, 152, 13, 18, 27, 73, 4, 6, 45, 28, 77, 58, 23, 6, 66, 72, 69, 45, 14, 10, 3, 7, 5] + [6] * 6,
}
#: How often two characters of an ordinary base-64 string agree.
AGREE = 0.065
#: Accepted share of false finds; largest deviation of runs and serial correlation from chance, in deviations.
FALSE_FINDS, ODD_ORDER = 0.01, 3.3
#: Deviations from an even spread that one in a hundred random strings exceeds.
UNEVEN = 2.326


def below(z: Column) -> Column:
    """Probability that a normal deviate is below z (a logistic approximation)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def fits_even_spread(size: int, chi_squared: Column) -> Column:
    """Whether random characters of an alphabet of this size would be as uneven in over one of 100 strings."""
    part = 2 / (9 * (size - 1))
    return chi_squared <= (size - 1) * (1 - part + UNEVEN * part**0.5) ** 3  # Wilson and Hilferty's approximation


def chance_in_text(counts: Column, ordinary: list[int]) -> Column:
    """Probability that an ordinary string looks as evenly drawn as one with these counts of characters."""
    share = [n / sum(ordinary) for n in ordinary]
    gain = [-math.log(p * len(share)) for p in share]
    mean = sum(p * g for p, g in zip(share, gain))
    spread = sum(p * g * g for p, g in zip(share, gain)) - mean * mean
    n = F.aggregate(counts, F.lit(0), lambda s, c: s + c)
    total = F.aggregate(F.zip_with(counts, F.lit(gain), lambda c, g: c * g), F.lit(0.0), lambda s, x: s + x)
    return F.when(n > 0, below((n * mean - total) / F.sqrt(n * spread))).otherwise(1.0)


def swaps(text: Column, ones: str, zeros: str) -> Column:
    """How often neighbouring characters lie in different ones of two classes."""
    marks = F.translate(text, ones + zeros, "1" * len(ones) + "0" * len(zeros))
    count = lambda pair: (F.length(marks) - F.length(F.replace(marks, F.lit(pair), F.lit("")))) / 2
    return count("01") + count("10")


def tested(span: Column) -> Column:
    """Battery of one string: p-value of its characters under ordinary strings, and whether their order looks random."""

    def counted(value: Column, letters: str) -> Column:
        return F.transform(F.split(F.lit(letters), ""), lambda c: F.length(value) - F.length(F.replace(value, c, F.lit(""))))

    def battery(value: Column, alphabet: str) -> Column:
        letters = ALPHABETS[alphabet]
        n, k = F.length(value), len(letters)
        squares = F.aggregate(counted(value, letters), F.lit(0.0), lambda s, c: s + c.cast("double") * c)
        chi_squared = squares * k / n - n
        if alphabet in ORDINARY:
            inner = F.regexp_replace(value, "[0-9]+$", "") if alphabet == "base32" else value  # words often end in a number
            p = F.when(fits_even_spread(k, chi_squared), chance_in_text(counted(inner, letters), ORDINARY[alphabet])).otherwise(1.0)
        else:
            excess = n * (k * AGREE - 1)
            p = below((chi_squared - (k - 1 + excess)) / F.sqrt(2 * (k - 1 + 2 * excess)))
        order = lambda ones, zeros: F.abs(swaps(value, ones, zeros) - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        halves, parity = order(letters[: k // 2], letters[k // 2 :]), order(letters[::2], letters[1::2])
        return F.struct(p.alias("p"), (F.greatest(halves, parity) < ODD_ORDER).alias("ordered"))

    value = span["value"]
    return (
        F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), battery(F.lower(value), "hex"))
        .when(value.rlike("^[A-Z2-7]+$"), battery(value, "base32"))
        .otherwise(battery(F.translate(value, "-_", "+/"), "base64"))
    )


def random_strings(found: DataFrame) -> DataFrame:
    """``found`` with only those matches in ``random`` that the battery and the family's limit let pass."""
    spans = F.col("random")
    total = F.aggregate(spans, F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])

    def judged(span: Column) -> Column:
        test, weight = tested(span), (span["end"] - span["start"]) * F.size(spans) / total
        p = F.when(test["ordered"], test["p"] / weight).otherwise(1.0)
        return F.struct(p.alias("p"), span["start"].alias("start"), span["end"].alias("end"))

    ranked = found.withColumn("random", F.array_sort(F.transform(spans, judged)))
    passing = F.transform("random", lambda x, i: F.when(x["p"] <= FALSE_FINDS * (i + 1) / F.size("random"), i + 1).otherwise(0))
    last = ranked.withColumn("__last", F.coalesce(F.array_max(passing), F.lit(0)))
    return last.withColumn("random", F.slice("random", F.lit(1), F.col("__last"))).drop("__last")


def with_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with arrays of spans ``known`` and ``secrets`` (known ones and random strings apart from them).

    Spans are ordered by start, then by kind: assign, access, hex, random.  A
    null or empty text has none.  Columns of these names, and of the kinds'
    names, are replaced.
    """
    found = with_matches(df.drop("known", "secrets", *PATTERNS), text, PATTERNS)
    value = lambda s: F.regexp_extract(s["value"], rf"""^(?i:{NAMES})["']?\x20*[:=]\x20*["']?({VALUE})$""", 1)
    found = found.withColumn("assign", F.filter("assign", lambda s: F.length(value(s)) >= 6))
    known = F.array_sort(F.concat(*(labelled(F.col(k), k, i) for i, k in enumerate(("assign", "access", "hex")))))
    found = random_strings(found.withColumn("known", known).withColumn("random", apart(F.col("random"), F.col("known"))))
    both = F.array_sort(F.concat("known", labelled(F.col("random"), "random", 3)))
    return found.withColumn("secrets", both).drop(*PATTERNS)


def without_secrets(df: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``df`` with every secret in its texts replaced by ``mask``; no row is dropped."""
    own = df.columns
    return with_secrets(df, text).withColumn(text, masked(F.col(text), F.col("secrets"), mask)).select(*own)


def spans_and_digest(df: DataFrame, text: str = "text") -> DataFrame:
    """Counts of known kinds, a digest of the known spans, and all spans as text."""
    found = with_secrets(df, text)
    kinds = {f"n_{k}": count_of(k) for k in ("assign", "access", "hex")}
    return found.select(
        *[c for c in df.columns if c != text],
        *[c.alias(n) for n, c in kinds.items()],
        F.sha2(written(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
