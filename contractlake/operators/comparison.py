"""Compare the rows of two DataFrames by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from contractlake.functions.columns import column


def compare_rows(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Add an `outcome` to each left row: "same", "different" or "left_only". Nulls compare equal.

    `right_df` must have one row per key. Unless `how` is "left", keys found only in `right_df` are
    also returned, as "right_only" with nulls in all other columns.
    """
    value_struct = struct(*map(column, value_columns))
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    aliased_right_df = right_df.select(
        *[column(key).alias(alias) for key, alias in key_aliases.items()],
        value_struct.alias("_right"),
    )
    join_conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    outcome = (
        when(col("_right").isNull(), "left_only")
        .when(col("_in_left").isNull(), "right_only")
        .when(value_struct == col("_right"), "same")
        .otherwise("different")
    )
    return (
        left_df.withColumn("_in_left", lit(True))
        .join(aliased_right_df, join_conditions, how)
        .withColumns(
            {key: coalesce(column(key), alias) for key, alias in key_aliases.items()}
        )
        .select(*map(column, left_df.columns), outcome.alias("outcome"))
    )
