"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so there is no hash ring to store.
Growing from n to m shards moves (m - n) / m of the keys, all of them into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from contractlake.functions.columns import column, unique_column_name
from contractlake.sources.scratch import materialize

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key, using about ln(n_shards) jumps per key."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while active_indices.size:
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def compute_shard_id(key: str, n_shards: int) -> Column:
    """Return the shard ID, from 0 to `n_shards` - 1, for a key column.

    Keys are hashed as strings, so widening an integer column does not change shard assignments.
    Null is treated as a regular key.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive integer, not {n_shards}"
        )

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return arrow_udf(jump_hash_batch, "int")(_key_hash(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based, contiguous index within its shard.

    Slots are ordered by key hash, which shuffles each shard deterministically. Rows with the same
    key, including null, share a shard and get consecutive slots in unspecified order. All rows and
    columns are preserved, except that existing `shard` and `slot` columns are overwritten. Empty
    input produces empty output.

    No task needs to hold an entire shard or all rows of a key: rows are sorted globally and
    numbered within each partition, and only the per-partition counts are accumulated.
    """
    partition_col = unique_column_name(df, "origin")
    row_id_col = unique_column_name(df, "serial")
    sort_key_col = unique_column_name(df, "order")
    sort_cols = ["shard", sort_key_col, partition_col]
    numbered_df = materialize(
        df.withColumn(sort_key_col, struct(_key_hash(key), column(key).cast("string")))
        .withColumns(
            {
                "shard": compute_shard_id(key, n_shards),
                partition_col: spark_partition_id(),
            }
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(row_id_col, monotonically_increasing_id())
        .drop(sort_key_col, partition_col)
    ).withColumn(partition_col, shiftright(row_id_col, _ROW_BITS))

    offset_col = unique_column_name(df, "shift")
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(partition_col)
    )
    offsets_df = (
        numbered_df.groupBy("shard", partition_col)
        .agg(count("*").alias("rows"), F.min(row_id_col).alias("first"))
        .select(
            "shard",
            partition_col,
            (cumulative_rows - col("rows") - col("first")).alias(offset_col),
        )
    )
    # Safe to broadcast: sorted data yields at most one offset per partition plus one per shard.
    return (
        numbered_df.join(broadcast(offsets_df), ["shard", partition_col])
        .withColumn("slot", col(row_id_col) + col(offset_col))
        .select(*map(column, df.drop("shard", "slot").columns), "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard.

    Each shard gets one Parquet file per task that holds its rows, and each file is sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _key_hash(key: str) -> Column:
    return xxhash64(column(key).cast("string"))
