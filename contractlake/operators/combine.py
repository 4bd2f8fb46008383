"""Helpers for joins, unions and building small report DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import StructType

from contractlake.functions.columns import column


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_to_rows(
    df: DataFrame, agg_structs: list[Column], schema: str | None = None
) -> DataFrame:
    """Evaluate structs of aggregates in a single pass over `df`, returning one row per struct.

    `schema` gives the field names and types, and is required if `agg_structs` may be empty.
    """
    struct_array = (
        array(*agg_structs).cast(f"array<struct<{schema}>>")
        if schema
        else array(*agg_structs)
    )
    return df.agg(struct_array.alias("rows")).select(inline("rows"))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.read.schema(schema).parquet().limit(0)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()
