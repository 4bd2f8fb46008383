"""Build an SCD Type 2 history, with revision numbers and validity periods, from a change log.

A skewed key may have too many records for a window partitioned by key alone, so the log is
range-partitioned into evenly sized slices. Changes are detected within each slice. For the few keys
that span slices, one summary row per slice keeps the revision numbers consecutive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from contractlake.operators.cleaning import ARRIVAL_ORDER_COLUMNS
from contractlake.operators.combine import join_null_safe


def range_partition_log(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the log and add a `slice` ID that is non-decreasing in each key's arrival order.

    Range boundaries are sampled and vary between runs, so materialize the result before using it.
    """
    partitioned_df = log_df.distinct().repartitionByRange(*keys, *ARRIVAL_ORDER_COLUMNS)
    return partitioned_df.withColumn("slice", spark_partition_id())


def build_revision_history(
    log_df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the records that change a key's `tracked_cols`, with revision, valid_from and valid_to.

    `log_df` is the materialized output of `range_partition_log`. Null arrival times sort first.
    """
    # A key that crosses a boundary sorts first in the next slice. Each slice therefore has at most
    # one such key and two boundary rows, so both DataFrames are small enough to broadcast.
    first_keys_df = (
        log_df.groupBy("slice").agg(F.min(struct(*keys)).alias("key")).select("key.*")
    )
    boundary_log_df = join_null_safe(
        log_df, broadcast(first_keys_df), keys, "left_semi"
    )
    boundaries_df = _reconcile_slice_boundaries(
        _detect_changes(boundary_log_df, keys, tracked_cols), keys
    )
    row_number = col("place")
    return (
        join_null_safe(
            _detect_changes(log_df, keys, tracked_cols),
            broadcast(boundaries_df),
            [*keys, "slice"],
            "left",
        )
        .fillna({"skipped": 0, "earlier": 0})
        .filter(row_number > col("skipped"))
        .select(
            *keys,
            "figures.*",
            (col("earlier") + row_number - col("skipped"))
            .cast("int")
            .alias("revision"),
            col("received_at").alias("valid_from"),
            coalesce("next_change", "next_opening").alias("valid_to"),
        )
    )


def _detect_changes(
    log_df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep the first record per key and slice, plus any that differ from the preceding record."""
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*ARRIVAL_ORDER_COLUMNS)
    return (
        log_df.withColumn("figures", struct(*tracked_cols))
        .withColumn("previous", lag("figures").over(slice_window))
        .filter(~col("figures").eqNullSafe(col("previous")))
        .select(
            "*",
            F.row_number().over(slice_window).alias("place"),
            lead("received_at").over(slice_window).alias("next_change"),
        )
    )


def _reconcile_slice_boundaries(
    changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the adjustments needed to continue each key's history across slices.

    `skipped` is 1 if the slice's first record repeats the last values of the previous slice.
    `earlier` counts the revisions in preceding slices, and `next_opening` is the arrival time of
    the first revision in any later slice.
    """
    slice_summary_df = changes_df.groupBy(*keys, "slice").agg(
        count("*").alias("entries"),
        min_by("figures", "place").alias("opens_with"),
        max_by("figures", "place").alias("closes_with"),
        F.min("received_at").alias("first_at"),
        F.min("next_change").alias("second_at"),
    )
    key_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("slice"))
    starts_unchanged = col("opens_with").eqNullSafe(lag("closes_with").over(key_window))
    first_revision_at = when(col("skipped") == 0, col("first_at")).otherwise(
        col("second_at")
    )
    revision_count = col("entries") - col("skipped")
    return slice_summary_df.withColumn("skipped", starts_unchanged.cast("int")).select(
        *keys,
        "slice",
        "skipped",
        coalesce(F.sum(revision_count).over(preceding_window), lit(0)).alias("earlier"),
        F.min(first_revision_at).over(following_window).alias("next_opening"),
    )
