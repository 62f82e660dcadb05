"""Shard placement by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The shards
take turns: each claims the first slot in its order that is still free, until the table is full.
All shards then own the same number of slots, give or take one, and when a shard is added or
removed most slots keep their owner. A row's shard is the owner of the slot that its key hashes
to. The table depends on the shard names alone; it is broadcast, so placing rows needs no shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A prime, over 100 slots for each of up to 600 shards.
SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot. ``slots`` is prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    hashes = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(h[:8], "big") % slots for h in hashes]
    skip = [int.from_bytes(h[8:16], "big") % (slots - 1) + 1 for h in hashes]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(
    rows: DataFrame, shards: Sequence[str], key: Column, slots: int = SLOTS, shard: str = "shard"
) -> DataFrame:
    """``rows`` with a column ``shard``: the name of the shard that each row belongs to.

    Rows with equal keys share a shard; a null key is a key like any other. So that a frequent
    source or group doesn't fill one shard, pass a key that is (nearly) unique, such as the id.
    An existing column named as ``shard`` is replaced; all other columns are kept.
    """
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    owners = F.from_json(F.lit(json.dumps(slot_owners(shards, slots))), "array<int>")
    table = rows.sparkSession.range(1, numPartitions=1).select(F.posexplode(owners).alias("__slot", "__owner"))
    table = table.select("__slot", F.element_at(names, F.col("__owner") + 1).alias("__shard"))
    placed = rows.drop(shard).withColumn("__slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "__slot").withColumnRenamed("__shard", shard).drop("__slot")
