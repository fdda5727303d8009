"""Assign documents to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the lookup table's slots, and shards claim their next free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a
shard moves few documents between the other shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, posexplode, split

from marginloom.functions.expressions import named_columns
from marginloom.llm.documents import unnest_document, nest_document

# Limits the broadcast size. The lookup table should have at least 100 slots per shard.
MAX_SLOTS = 2**22


def build_lookup_table(shards: Iterable[int], slots: int = 65537) -> list[int]:
    """Map each slot to a shard, independent of the order of ``shards``. ``slots`` must be prime."""
    shard_ids = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % d == 0 for d in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime below {MAX_SLOTS}")
    if not 0 < len(shard_ids) <= slots:
        raise ValueError(f"there must be between 1 and {slots} shards")
    preferences = {shard: _preferences(shard, slots) for shard in shard_ids}
    owners: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), slots):
        owners[next(slot for slot in preferences[shard] if slot not in owners)] = shard
    return [owners[slot] for slot in range(slots)]


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. Any stride covers all slots as ``slots`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in count(offset, stride))


def assign_shards(
    docs: DataFrame, shards: Iterable[int], key: str = "doc_id", slots: int = 65537
) -> DataFrame:
    """Add or overwrite the ``slot`` and ``shard`` columns of ``docs`` without a shuffle.

    Rows with the same ``key``, including null, go to the same shard. Duplicate texts have distinct
    IDs, so with the default key neither they nor a dominant source cause skew.
    """
    owners = split(
        lit(",".join(map(str, build_lookup_table(shards, slots)))), ","
    ).cast("array<int>")
    lookup_df = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(owners).alias("slot", "shard")
    )
    hashed = nest_document(docs, slot=f"CAST(pmod(xxhash64({key}), {slots}) AS int)")
    return unnest_document(
        hashed.join(broadcast(lookup_df), "slot"), slot="slot", shard="shard"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to new ``shard=<n>`` partitions and return a shard manifest.

    Large shards are written by multiple tasks. The checksum is independent of row order.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.groupBy("shard").agg(
        *named_columns(
            documents="count(*)",
            text_bytes="coalesce(sum(octet_length(text)), 0)",
            checksum="sum(CAST(xxhash64(doc_id, text) AS decimal(28, 0)))",
        )
    )
