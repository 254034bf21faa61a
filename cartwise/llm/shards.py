"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Each row hashes into one of thousands of slots and never leaves it. Only the
map from slots to shards is edited, so a rebalance moves few rows. The map is
chosen from the bytes of each slot, one number per slot, so the shards' sizes
come out nearly equal.

A null text counts as empty. Rows with the same id and text share a slot. An
empty table gives no placements. Extra columns are not read.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
ROW_OVERHEAD = 8  # bytes that a row's id adds to its text


def slot_rows(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every document."""
    body = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
                        F.crc32(body.cast("binary")).alias("text_crc32"))
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_bytes(rows: DataFrame) -> dict[int, int]:
    """Bytes of each slot that has rows: at most one number per slot."""
    return {r.virtual_slot: r.b for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("b")).collect()}


def balance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None,
            slots: int = SLOTS) -> dict[int, int]:
    """The slot-to-shard map for these slot sizes, changing ``current`` as little as balance allows.

    Overfull shards give up slots until none can go without leaving them under
    the mean. Freed and new slots go, largest first, to the emptiest shard; single
    slots then move from the fullest to the emptiest.
    """
    mean = sum(sizes.values()) / shards
    held: list[list[int]] = [[] for _ in range(shards)]
    free = []
    for slot in range(slots):
        shard = (current or {}).get(slot, shards)
        (held[shard] if shard < shards else free).append(slot)
    loads = []
    for shard, own in enumerate(held):
        load, kept = sum(sizes.get(s, 0) for s in own), []
        for slot in sorted(own, key=lambda s: (-sizes.get(s, 0), s)):
            size = sizes.get(slot, 0)
            if size and load - size >= mean:
                load -= size
                free.append(slot)
            else:
                kept.append(slot)
        held[shard] = kept
        loads.append((load, len(kept), shard))
    heapq.heapify(loads)
    for slot in sorted(free, key=lambda s: (-sizes.get(s, 0), s)):
        load, count, shard = heapq.heappop(loads)
        held[shard].append(slot)
        heapq.heappush(loads, (load + sizes.get(slot, 0), count + 1, shard))
    _even_out([load for load, _, _ in sorted(loads, key=lambda x: x[2])], held, sizes)
    return {slot: shard for shard, own in enumerate(held) for slot in own}


def _even_out(loads: list[int], held: list[list[int]], sizes: dict[int, int]) -> None:
    """Move single slots from the fullest to the emptiest shard while that brings the two closer."""
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        fitting = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if not fitting:
            return
        slot = min(fitting, key=lambda s: abs(2 * sizes[s] - gap))
        held[full].remove(slot)
        held[empty].append(slot)
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]


def save_map(spark: SparkSession, folder: str, version: int, placed: dict[int, int]) -> DataFrame:
    """Write one version of the map beside the earlier ones and return it read back."""
    pairs = json.dumps([{"virtual_slot": k, "shard": v} for k, v in sorted(placed.items())])
    rows = spark.range(1).select(F.inline(F.from_json(F.lit(pairs), "array<struct<virtual_slot:int,shard:int>>")))
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")
    return load_map(spark, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def place(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each row's shard and its position there, gapless from 0.

    A position is the rows of the shard's earlier slots plus the place inside
    the slot, so no task orders a whole shard.
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("inside", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # one row per slot at most
            .withColumn("position", F.col("first") + F.col("inside")).drop("first", "inside"))
