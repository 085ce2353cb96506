"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. Growing from
n to n + 1 shards moves 1 / (n + 1) of the keys, all to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from wickwork.llm.rows import (
    SHUFFLE_ORDER,
    shuffle_order_columns,
    unpack_row,
    row_struct,
)
from wickwork.llm.tables import stash
from wickwork.operators.ordered import RowOrder, preceding_sum

# Multiplier of the linear congruential generator used in the paper.
LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized: each key advances until its next jump is out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Null is treated like any other key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving each shard a shuffled but reproducible order. Rows with equal
    or null keys share a shard and get adjacent slots. Each shard is numbered in parallel slices, so
    neither a shard nor a hot key has to fit in one task. ``df`` is evaluated only once.
    """
    keyed = stash(
        df.select(
            row_struct(),
            *shuffle_order_columns(df, key),
            shard_for_key(key, num_shards).alias("shard")
        ),
        "keys",
    )
    numbered = RowOrder.fit(keyed, ["shard"], SHUFFLE_ORDER).scan(
        keyed, slot=preceding_sum(lit(1))
    )
    return unpack_row(numbered, shard=col("shard"), slot=coalesce("slot", lit(0)))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    assignments = df.select(
        row_struct(),
        shard_for_key(key, num_shards).alias("old"),
        shard_for_key(key, new_num_shards).alias("new"),
    )
    return unpack_row(
        assignments.filter(col("old") != col("new")),
        shard=col("old"),
        new_shard=col("new"),
    )
