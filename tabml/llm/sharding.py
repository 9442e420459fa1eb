"""Rendezvous hashing of record keys over weighted shards.

Every (key, shard) pair draws an exponential waiting time from a hash, divided
by the shard's weight; the key goes to the shard with the shortest time.  A
shard's share is proportional to its weight, and a new shard only takes the
keys for which its own time is the shortest: no key moves between old shards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.sources.tables import read_table

SHARDS = 24


def _draw(key: Column, shard: int, weight: float) -> Column:
    if not weight > 0:
        raise ValueError(f"shard {shard} needs a weight above 0, not {weight}")
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
    wait = -F.log((bits + 1) / F.lit(2.0 ** 53)) / F.lit(float(weight))
    return F.struct(wait.alias("wait"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key, from the key's text form and the weights alone.

    Null keys all go to one shard; equal times (a hash collision) go to the
    smaller shard number.  The result is a plain expression: it needs no
    shuffle and keeps every row."""
    draws = [_draw(key, shard, w) for shard, w in weights.items()]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, group: str, slot: str = "slot") -> DataFrame:
    """Add each row's position within its group: 0, 1, 2, ... without gaps.

    Rows are counted per (group, input partition), the counts become offsets,
    and rows are numbered inside each such piece, so a group of any size is
    spread over as many tasks as the input has partitions.  The rows with their
    partition numbers are checkpointed once, hence counts and numbers agree
    after a lost executor.  A column already named like ``slot`` is replaced.
    Null groups are numbered like any other; an empty input stays empty."""
    part, row, before = "_slot_part", "_slot_row", "_slot_before"
    rows = (rows.drop(slot).withColumns({part: F.spark_partition_id(),
                                         row: F.monotonically_increasing_id()})
            .checkpoint())
    earlier = (Window.partitionBy(group).orderBy(part)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy(group, part).count()
               .select(F.col(group).alias("_slot_group"), F.col(part).alias("_slot_piece"),
                       F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before)))
    same = (F.col(group).eqNullSafe(F.col("_slot_group"))) & (F.col(part) == F.col("_slot_piece"))
    within = Window.partitionBy(group, part).orderBy(row)
    return (rows.join(offsets, same)
            .withColumn(slot, F.col(before) + F.row_number().over(within) - 1)
            .drop(part, row, before, "_slot_group", "_slot_piece"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 24 equal shards by its id, with its slot
    in the shard and the shard it would have if there were one more."""
    text = F.coalesce("text", F.lit(""))
    even = {shard: 1.0 for shard in range(SHARDS)}
    placed = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), even).alias("shard"),
        rendezvous_shard(F.col("doc_id"), {**even, SHARDS: 1.0}).alias("grown_shard"))
    return with_slots(placed, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
