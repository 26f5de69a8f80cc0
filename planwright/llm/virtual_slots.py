"""Spread records over shards through fixed virtual slots.

A record's slot is a hash of its key and never changes. A small map, stored as a table with
one version per edit, says which shard holds each slot. To rebalance, or to add shards,
slots are moved in the map; records of other slots stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwright.session import cut_lineage

SLOTS = 4096
PARTS_PER_SHARD = 8  # a slot with more than this fraction of a shard's share is split by record


@dataclass(frozen=True)
class SlotShare:
    """One slot, or one part of a split slot, with its load and its shard (-1: none yet)."""

    slot: int
    part: int
    bytes: int
    rows: int
    shard: int = -1


def slot_column(key: Column) -> Column:
    """The virtual slot of a key; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def with_slots(
    records: DataFrame, id_col: str, key: Column, size: Column, shards: int, keep: tuple[str, ...] = (),
    current: dict[tuple[int, int], int] | None = None,
) -> DataFrame:
    """(<id_col>, <keep>, size, slot, part) of every record, without its other columns.

    Records with equal keys share a slot. Where one slot would outweigh the others, as when
    one key holds a third of all rows, its records are spread over parts by their ids. The
    number of parts is a power of two and never falls below that of the `current` map, so
    a slot that grows has each of its parts halved, and its records are not dealt out anew.
    """
    sized = cut_lineage(records.select(id_col, *keep, size.alias("size"), slot_column(key).alias("slot")))
    loads = sized.groupBy("slot").agg(F.sum("size").alias("load"))
    most = loads.agg(F.sum("load")).first()[0] or 0
    limit = max(1, most // (shards * PARTS_PER_SHARD))
    needed = F.pow(F.lit(2), F.ceil(F.log2(F.col("load") / limit))).cast("int")
    split = records.sparkSession.createDataFrame(list(_parts(current or {}).items()), "slot int, parts int")
    heavy = loads.where(F.col("load") > limit).select("slot", needed.alias("parts")).unionByName(split)
    heavy = heavy.groupBy("slot").agg(F.max("parts").alias("parts"))
    part = F.pmod(F.xxhash64(F.lit(1), F.col(id_col)), F.coalesce("parts", F.lit(1))).cast("int")
    # at most SLOTS rows on the right
    return sized.join(F.broadcast(heavy), "slot", "left").withColumn("part", part).drop("parts")


def _parts(current: dict[tuple[int, int], int]) -> dict[int, int]:
    """Slot -> number of parts, for the slots that a map splits."""
    last: dict[int, int] = {}
    for slot, part in current:
        last[slot] = max(part, last.get(slot, 0))
    return {slot: 1 << part.bit_length() for slot, part in last.items() if part}


def _shard_before(current: dict[tuple[int, int], int], slot: int, part: int) -> int:
    """The shard that held these records: that of the part, or of the one it was halved from; -1 if none."""
    while part and (slot, part) not in current:
        part -= 1 << (part.bit_length() - 1)
    return current.get((slot, part), -1)


def slot_shares(slotted: DataFrame) -> list[SlotShare]:
    """Bytes and rows per slot and part: at most SLOTS plus a few hundred entries, whatever the input."""
    loads = slotted.groupBy("slot", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return [SlotShare(*row) for row in loads.orderBy("slot", "part").collect()]


def edit_map(shares: list[SlotShare], shards: int, current: dict[tuple[int, int], int] | None = None) -> list[SlotShare]:
    """Give every share a shard so that the bytes per shard come out nearly equal.

    Shares that `current` places on an existing shard stay there while the shard is not over
    its part of the bytes; the rest go, largest first, to the shard with the least bytes.
    """
    fair = sum(s.bytes for s in shares) / shards
    load = [0] * shards
    placed, moving = [], []
    for share in sorted(shares, key=lambda s: (-s.bytes, s.slot, s.part)):
        shard = _shard_before(current or {}, share.slot, share.part)
        if 0 <= shard < shards and load[shard] + share.bytes <= fair:
            load[shard] += share.bytes
            placed.append(replace(share, shard=shard))
        else:
            moving.append(share)
    for share in moving:
        shard = load.index(min(load))
        load[shard] += share.bytes
        placed.append(replace(share, shard=shard))
    return placed


def store_map(spark: SparkSession, placed: list[SlotShare], folder: str, version: int) -> DataFrame:
    """Write one version of the map under `folder` and read it back; earlier versions stay."""
    first_row: dict[int, int] = {}
    rows = []
    for s in sorted(placed, key=lambda s: (s.shard, s.slot, s.part)):
        rows.append((s.slot, s.part, s.shard, s.bytes, s.rows, first_row.get(s.shard, 0)))
        first_row[s.shard] = first_row.get(s.shard, 0) + s.rows
    columns = "slot int, part int, shard int, bytes bigint, rows bigint, first_position bigint"
    location = f"{folder}/version={version}"
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("overwrite").parquet(location)
    return spark.read.schema(columns).parquet(location)


def read_map(spark: SparkSession, folder: str, version: int) -> dict[tuple[int, int], int]:
    """The shard of every slot and part in a stored version."""
    rows = spark.read.parquet(f"{folder}/version={version}").select("slot", "part", "shard").collect()
    return {(row.slot, row.part): row.shard for row in rows}


def place_records(slotted: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add each record's shard and its position in the shard, counted from 0 without gaps.

    Positions follow slot, part and the columns of `order`; records that tie in all of them
    are interchangeable. No shard is gathered in one task: a position is the slot's first
    position in the map plus the record's place in its slot.
    """
    place = F.row_number().over(Window.partitionBy("slot", "part").orderBy(*order))
    return (
        slotted.withColumn("place", place)
        .join(F.broadcast(slot_map.select("slot", "part", "shard", "first_position")), ["slot", "part"])
        .withColumn("position", F.col("first_position") + F.col("place") - 1)
        .drop("place", "first_position")
    )
