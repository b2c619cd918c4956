"""Shards of near equal size by way of a fixed number of virtual slots.

A record's slot is a hash of its id and never changes. Only the small map from
slots to shards is decided, by the bytes each slot holds, and kept under a
version number. Rebalancing edits that map, so only the edited slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.session import checkpoint_root
from tickvault.sources.tables import exists

SLOTS = 4096
RECORD_BYTES = 16          # stored beside each text
MAP_SCHEMA = "version int, slot int, shard int"


def with_slots(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row.

    A null text is empty. Rows without an id are placed by their text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        F.pmod(F.when(F.col(id_column).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(F.col(id_column))),
               F.lit(SLOTS)).cast("int").alias("virtual_slot"))


def slot_bytes(placed: DataFrame) -> dict[int, int]:
    """Bytes per slot; at most ``SLOTS`` rows reach the driver, whatever the input."""
    return {r["virtual_slot"]: r["bytes"] for r in
            placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def balanced_map(weights: dict[int, int], shards: int) -> dict[int, int]:
    """Give each slot, largest first, to the shard that holds least so far."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-weights.get(s, 0), s)):
        held, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (held + weights.get(slot, 0), shard))
    return placed


def rebalanced_map(old: dict[int, int], weights: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for new weights or another number of shards, moving few slots.

    Slots of shards that no longer exist go where least is held. Others only
    leave the fullest shard, and only for the one that holds least, as long as
    the move brings the two closer.
    """
    new, held = dict(old), [0] * shards
    members: dict[int, list[int]] = {s: [] for s in range(shards)}
    for slot in sorted(old, key=lambda s: (old[s] >= shards, -weights.get(s, 0), s)):
        if old[slot] >= shards:
            new[slot] = min(range(shards), key=held.__getitem__)
        held[new[slot]] += weights.get(slot, 0)
        members[new[slot]].append(slot)
    for own in members.values():
        own.sort(key=lambda s: (weights.get(s, 0), s))
    while True:
        full, free = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        gap = held[full] - held[free]
        slot = next((s for s in reversed(members[full]) if 0 < weights.get(s, 0) < gap), None)
        if slot is None or gap <= sum(held) / shards / 100:
            return new
        members[full].remove(slot)
        members[free].append(slot)
        members[free].sort(key=lambda s: (weights.get(s, 0), s))
        held[full] -= weights[slot]
        held[free] += weights[slot]
        new[slot] = free


def save_map(spark: SparkSession, slot_map: dict[int, int], version: int, path: str) -> None:
    """Add a version of the map to the table at ``path``; earlier versions stay."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """A stored version of the map, by default the latest."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    return {r["slot"]: r["shard"] for r in stored.filter(F.col("version") == version).collect()}


def current_map(spark: SparkSession, weights: dict[int, int], shards: int, path: str) -> dict[int, int]:
    """The map kept at ``path``, as it stands after this call.

    The first call stores a balanced map as version 1. Later ones edit the
    latest version where shards have become uneven or their number has changed,
    and store the result as the next version; an unchanged map is not stored again.
    """
    if not exists(spark, path):
        save_map(spark, balanced_map(weights, shards), 1, path)
        return load_map(spark, path)
    version = spark.read.schema(MAP_SCHEMA).parquet(path).agg(F.max("version")).first()[0]
    old = load_map(spark, path, version)
    new = rebalanced_map(old, weights, shards)
    if new != old:
        save_map(spark, new, version + 1, path)
    return new


def assign_shards(docs: DataFrame, shards: int, map_path: str,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every row into a shard and number the rows of each shard from 0.

    Returns ``doc_id, size, text_crc32, virtual_slot, shard, position``. The map
    from slots to shards is kept at ``map_path`` and used again by later calls, so
    rows move only where ``current_map`` edits it. Rows are numbered slot by slot,
    so no task ever holds more than a slot. Nulls and repeated rows are kept. Texts
    are read once; ids and sizes are checkpointed for the steps that follow.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    placed = with_slots(docs, id_column, text_column).checkpoint()
    slot_map = current_map(spark, slot_bytes(placed), shards, map_path)
    where = spark.createDataFrame(list(slot_map.items()), "virtual_slot int, shard int")
    before = (placed.groupBy("virtual_slot").count().join(F.broadcast(where), "virtual_slot")
              .withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("count"))
              .select("virtual_slot", "shard", "before"))
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("rank", F.row_number().over(order) - 1).join(F.broadcast(before), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("before") + F.col("rank")).cast("long").alias("position")))
