"""Stable assignment of rows to shards by jump consistent hashing.

Jump consistent hashing (Lamping and Veach, 2014) needs no ring or lookup
table: a row's shard follows from its key and the number of shards alone.
When one shard is appended, a row either keeps its shard or moves to the
new one, so a grown corpus moves only the necessary 1/(n+1) of its rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MULTIPLIER = np.uint64(2862933555777941757)  # of the generator in the paper


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards - 1`` of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    with np.errstate(over="ignore"):
        while len(moving):
            state[moving] = state[moving] * _MULTIPLIER + np.uint64(1)
            spread = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
            jump = ((shard[moving] + 1) * (2.0 ** 31 / spread)).astype(np.int64)
            inside = jump < shards
            moving = moving[inside]
            shard[moving] = jump[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a 64-bit key column; keys are never null."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards))

    return assign(key)


def assign_shards(df: DataFrame, id_col: str, shards: int, cells: int = 256) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps.  A shard is
    never sorted as a whole: its rows fall into ``cells`` cells, each cell
    is numbered on its own, and the row counts of the cells before it are
    added.  The table of cell counts has at most ``shards * cells`` rows.

    Rows with equal ids share a shard, a null id counts as one more id, and
    equal rows get different slots.  An empty table gives no rows.  Columns
    of ``df`` named like an added one are replaced.
    """
    plain = df.drop("shard", "grown_shard", "slot")
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in plain.columns])
    rows = (plain.withColumn("_key", F.xxhash64(F.col(f"`{id_col}`")))
            .withColumn("_row", row_hash)
            .withColumn("_cell", F.pmod(F.col("_row"), F.lit(cells)))
            .withColumn("shard", shard_of(F.col("_key"), shards))
            .withColumn("grown_shard", shard_of(F.col("_key"), shards + 1)))
    before = F.sum("_rows").over(
        Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy("shard", "_cell").agg(F.count("*").alias("_rows"))
               .select("shard", "_cell", F.coalesce(before, F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_row")) - 1
    return (rows.withColumn("_within", within)
            .join(F.broadcast(offsets), ["shard", "_cell"])
            .withColumn("slot", (F.col("_before") + F.col("_within")).cast("long"))
            .select(*plain.columns, "shard", "grown_shard", "slot"))

