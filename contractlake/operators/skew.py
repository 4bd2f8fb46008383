"""Salted joins between skewed data and its per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from contractlake.functions.columns import any_of, column, unique_column_name

# Column holding each group's size, in rows or bytes.
LOAD_COLUMN = "_load"
ROWS_PER_TASK = 1 << 20
BYTES_PER_TASK = 1 << 27

# Maximum number of hot keys to broadcast. Any other key has less than 1 / _HOT_KEYS of the load.
_HOT_KEYS = 10_000


def join_salted(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run an inner or left join, salting each key into buckets with a load of about `per_task`.

    `groups_df` has one row per key and is read twice, so it should be materialized. Its
    `LOAD_COLUMN` only controls the salting: the result equals a plain join without that column.
    Rows with a null key match nothing and are also salted. Salting requires neither adaptive query
    execution nor a small `groups_df`, though Spark still broadcasts it if it is small enough.
    """
    num_salts_col = unique_column_name(df, "parts")
    salt_col = unique_column_name(df, "salt")
    key_cols = list(map(column, keys))
    num_salts = greatest(ceil(col(LOAD_COLUMN) / per_task), lit(1)).cast("int")
    groups_df = groups_df.withColumn(num_salts_col, num_salts).drop(LOAD_COLUMN)
    hot_keys_df = (
        groups_df.filter(col(num_salts_col) > 1)
        .select(*key_cols, num_salts_col)
        .orderBy(desc(num_salts_col), *key_cols)
    )
    replicated_df = groups_df.withColumn(
        salt_col, explode(sequence(lit(0), col(num_salts_col) - 1))
    ).drop(num_salts_col)

    # Salt by partition ID, which spreads even identical rows and is stable across task retries.
    partition_id = spark_partition_id()
    has_null_key = any_of(key.isNull() for key in key_cols)
    salted_df = df.join(
        broadcast(hot_keys_df.limit(_HOT_KEYS)), list(keys), "left"
    ).withColumn(
        salt_col,
        when(has_null_key, partition_id).otherwise(
            partition_id % coalesce(num_salts_col, lit(1))
        ),
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df, [*keys, salt_col], how)
        .drop(salt_col)
    )
