"""Sharding: place documents on shards by a lookup table that changes little.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the first free slot of its order,
until the table is full; so all hold equally many slots, and when a shard comes
or goes, most slots keep their shard. The table has ``slots`` rows, whatever
the data, and is broadcast; a document's slot is a hash of its id.

A null id hashes like a value, so such rows share a shard. Repeated ids go to
the same shard. Placement follows ids, not sources, so a source that holds a
third of the rows spreads over all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot, the index of its shard; ``slots`` must be a prime above the number of shards."""
    if not shards or slots <= len(shards) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards, and there must be a shard")
    starts = [xxh64_intdigest(name, 1) % slots for name in shards]
    steps = [xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    table, taken, free = np.full(slots, -1, np.int32), [0] * len(shards), slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[slot := (starts[shard] + taken[shard] * steps[shard]) % slots] >= 0:
                taken[shard] += 1
            table[slot] = shard
        free = int((table < 0).sum()) if free <= len(shards) else free - len(shards)
    return table


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The rows with their ``slot`` and ``shard``, an index into ``shards``; they replace columns of these names."""
    docs = docs.drop("slot", "shard")
    table = pa.table({"_slot": np.arange(slots, dtype="int32"), "_shard": lookup_table(shards, slots)})
    lookup = F.broadcast(docs.sparkSession.createDataFrame(table))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")
    placed = docs.join(lookup, slot == lookup["_slot"])
    return placed.select(*[docs[c] for c in docs.columns], lookup["_slot"].alias("slot"), lookup["_shard"].alias("shard"))
