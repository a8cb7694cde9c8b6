"""Shards by jump consistent hashing of a stable key.

A key's shard follows from the key and the number of shards alone, without a
table of the ring.  With one more shard, each key either stays where it is or
moves to the new shard, and about one in ``shards + 1`` does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.ranks import number_rows, scattered

# Multiplier of the 64-bit linear congruential generator that picks the jumps.
STEP = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each unsigned 64-bit key."""
    state = keys.astype("u8")
    shard = np.zeros(len(keys), dtype="i8")
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * STEP + np.uint64(1)
        chance = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype("f8")
        ahead = ((shard[moving] + 1) * (float(1 << 31) / chance)).astype("i8")
        jumps = ahead < shards
        moving = moving[jumps]
        shard[moving] = ahead[jumps]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def place(hashes: pa.Array) -> pa.Array:
        return pa.array(jump(hashes.to_numpy(zero_copy_only=False).view("u8"), shards).astype("i4"))

    return place(F.xxhash64(key))


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id",
                  bucket: Column | None = None, order: list[Column] | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is the shard once one more has been added.  Slots follow
    ``bucket`` and ``order`` where given, else a repeatable shuffle.  Every row
    gets a place: rows that repeat a key share its shard and have slots of their
    own, rows with a null key share a shard, and an empty table stays empty.
    Columns of these names in ``rows`` are replaced.
    """
    if bucket is None or order is None:
        bucket, by = scattered(rows)
        order = [by]
    chosen = rows.select(F.struct("*").alias("row"), shard_of(F.col(key), shards).alias("shard"),
                         shard_of(F.col(key), shards + 1).alias("grown"), bucket.alias("bucket"), F.struct(*order).alias("order"))
    placed = number_rows(chosen, F.col("shard"), F.col("bucket"), [F.col("order")], "slot")
    given = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    return placed.select(*given, "shard", "slot", F.col("grown").alias("grown_shard"))
