"""Place rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, and each claims its first slot that is still
free.  Shards so get equal shares, and when one is added or removed few rows
move between the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, at least a hundred for each shard.
SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must be distinct, at least one and at most as many as slots")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        start, step = (int.from_bytes(x, "big") for x in (digest[:8], digest[8:16]))
        steps.append([start % slots, 1 + step % (slots - 1)])
    owner, free = [-1] * slots, slots
    while True:
        for shard, preference in enumerate(steps):
            while owner[preference[0]] >= 0:
                preference[0] = (preference[0] + preference[1]) % slots
            owner[preference[0]] = shard
            free -= 1
            if not free:
                return owner


def with_shard(df: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``df`` with columns ``slot`` (int) and ``shard`` (its name).

    Rows with equal keys, null included, share a shard; so take a key that is
    (nearly) unique, not one that a large part of the rows have in common.
    Columns named ``slot`` or ``shard`` are replaced.  The broadcast table has
    ``slots`` rows, however many rows ``df`` has.
    """
    owners = ",".join(map(str, slot_owners(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(f"`{key}`"), F.lit(slots)).cast("int")
    return df.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *[f"`{c}`" for c in df.columns if c not in ("slot", "shard")], "slot", "shard"
    )


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write rows of :func:`with_shard` to one sub-folder for each shard."""
    placed.repartition("shard", F.pmod(F.col("slot"), F.lit(8))).write.partitionBy("shard").parquet(folder)
