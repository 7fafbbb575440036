"""Even, stable placement of documents on shards by a permutation-filled lookup table."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.sources.tables import read_table

#: Slots of the lookup table, a prime, and shards that a corpus is dealt to.
TABLE_SLOTS = 65_537
SHARDS = 256


def lookup_table(shards: list[str], slots: int = TABLE_SLOTS) -> np.ndarray:
    """For every slot, the position in ``shards`` of the shard that owns it.

    Every shard has an order of preference over all slots: a start and a step
    drawn from its name. Shards take turns, each claiming its next free slot.
    All own almost the same number of slots, and when a shard joins or leaves,
    few slots change between the others. ``slots`` must be prime, so that every
    step visits all slots, and no less than the number of shards.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shards must have different names, at least one and at most as many as slots")
    if any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)) or slots < 3:
        raise ValueError(f"{slots} slots: the number must be a prime above 2")
    at = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner = np.full(slots, -1, dtype=np.int32)
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def place(docs: DataFrame, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Columns ``doc_id``, ``slot`` and ``shard`` (a name of ``shards``), one row per document.

    The slot is a hash of the doc_id, so repeated rows share a shard; documents
    without an id are placed by their text, and those without either share one
    slot. The table has a fixed number of slots and is broadcast: the documents
    are not shuffled. Other columns are not read.
    """
    owner = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame([(slot, shards[i]) for slot, i in enumerate(owner.tolist())], "slot int, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return (docs.select("doc_id", F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
            .join(F.broadcast(table), "slot").select("doc_id", "slot", "shard"))


def shard_names(count: int = SHARDS) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every row of ``documents``."""
    return place(read_table(spark, root, "documents"), shard_names())
