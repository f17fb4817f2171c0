"""Aggregate expressions: entropy from counts and keyed hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entropy_of_counts(count: Column) -> Column:
    """Aggregate: Shannon entropy in nats of the distribution given by ``count``.

    Over the group's positive counts c with total n,
    ``-sum(c/n * ln(c/n)) = ln(n) - sum(c * ln c) / n``; 0 when there are none.
    Clamped at 0 so rounding never yields a tiny negative value or -0.0.
    """
    c = F.when(count > 0, count.cast("double"))
    n = F.sum(c)
    s = F.sum(c * F.ln(c))
    h = F.ln(n) - s / n
    return F.coalesce(F.greatest(h, F.lit(0.0)), F.lit(0.0))


def keyed_hash_fraction(key: Column, seed: int = 42) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5('<seed>:<key>').

    It depends only on the key, so a sample by ``value < fraction * 2^32`` keeps
    or drops every copy of a key together and does not depend on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_sample_condition(key: Column, fraction: float = 0.01, seed: int = 42) -> Column:
    """True for the rows kept by a repeatable keyed sample of ``fraction``."""
    bound = int(round(fraction * 2**32))
    return keyed_hash_fraction(key, seed) < F.lit(bound)
