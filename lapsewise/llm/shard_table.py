"""Steady placement of documents on output shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns claiming their next free slot until the table is full, so
each gets an equal share, and a change of the shard list moves few slots
besides those of the shards that left or came. A document's slot is a hash of its
key; the table is broadcast, so placing a document costs one lookup whatever the
number of shards, and no key can crowd a shard with unlike documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.workspace import new_folder

TABLE_SLOTS = 65_537
SHARDS = 256


def _preferences(name: str, slots: int) -> tuple[int, int]:
    digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "little") % slots, int.from_bytes(digest[8:], "little") % (slots - 1) + 1


def lookup_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The number of the shard that owns each slot; ``slots`` is a prime of at least the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be unlike names, at least one and at most one a slot")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number")
    table, left = [-1] * slots, slots
    at, step = map(list, zip(*(_preferences(name, slots) for name in shards)))
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            left -= 1
            if not left:
                return table


def with_shards(documents: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name of ``shards``) to every row, replacing columns of those names.

    Rows of one key go to one shard. A null key is replaced by the row's text, so
    rows without keys spread as well; rows with neither share a slot.
    """
    spark = documents.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key))
    if "text" in documents.columns:
        hashed = F.coalesce(hashed, F.xxhash64("text"))
    placed = documents.drop("slot", "shard").withColumn("slot", F.pmod(F.coalesce(hashed, F.lit(0)), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def write_shards(documents: DataFrame, folder: str, shards: Sequence[str], key: str = "doc_id") -> DataFrame:
    """Writes whole documents into one subfolder of ``folder`` for each shard; returns the table read back.

    Rows are gathered by shard first, so a shard gets few files; Spark splits a shard that is too large for one task.
    """
    placed = with_shards(documents, shards, key)
    placed.hint("rebalance", "shard").write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    return documents.sparkSession.read.schema(placed.schema).parquet(folder)


def document_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, slot, shard and the characters of the text (0 for null) of every document, as found in newly written shards."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    stored = write_shards(documents.select("doc_id", "text"), new_folder(documents.sparkSession, "document-shards"), names)
    return stored.select("doc_id", "slot", "shard", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
