"""Shards by jump consistent hashing: a row's shard depends on its key and the shard count
alone, and adding a shard moves only the rows that the new shard takes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of a shard that are numbered side by side.
SLICES = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in [0, shards) of every 64-bit key. A key jumps from shard count to shard count at
    which it moves, with steps drawn by a linear congruential generator; the last one before
    ``shards`` is its shard."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_column(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null is a key like others."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return shard(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """``docs`` with an int column ``shard``, which replaces one of that name. No shuffle."""
    return docs.withColumn("shard", shard_column(F.col(key_col), shards))


def number_slots(rows: DataFrame, key_col: str) -> DataFrame:
    """Add ``slot``: positions 0, 1, 2, ... without gaps in each ``shard``.

    A shard is cut into slices by a hash of the whole row; slices are numbered in parallel and
    start where the earlier slices of the shard end. ``rows`` is read twice: pass a written table.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES)))
    sizes = sliced.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy(key_col))
    return (sliced.withColumn("place", place).join(starts, ["shard", "slice"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("slice", "start", "place"))
