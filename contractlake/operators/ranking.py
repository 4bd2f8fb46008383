"""Exact ranks and quantiles for groups that are too large for a single task.

Spark's `percentile` collects a group's values in one buffer, and a window sorts a group in one
task. This module instead counts each distinct value and assigns it to a narrow bucket. Buckets are
ranked independently, and only their totals are combined across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, least, lit, log1p, when

from contractlake.operators.combine import join_null_safe

# Buckets (bands) have equal width on a log scale, so they suit values of any magnitude. A bucket's
# relative width is about 1 / BAND_RESOLUTION.
BAND_RESOLUTION = 4096


def with_running_totals(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str] = ("count",),
) -> DataFrame:
    """Add running totals per group, ordered by value. `counts_df` has one row per group and value.

    For each weight column w, `w_through` is the cumulative sum up to and including the row's value,
    and `w_total` is the group total.
    """
    magnitude = floor(log1p(least(F.abs(value_col), lit(1e308))) * BAND_RESOLUTION)
    bucketed_df = counts_df.withColumn(
        "_band", when(col(value_col) < 0, -magnitude).otherwise(magnitude)
    )

    group_window = Window.partitionBy(*group_cols).orderBy("_band")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(*[F.sum(w).alias(w) for w in weight_cols])
        .select(
            *group_cols,
            "_band",
            *[
                coalesce(F.sum(w).over(preceding_window), lit(0)).alias(f"{w}_through")
                for w in weight_cols
            ],
            *[F.sum(w).over(full_window).alias(f"{w}_total") for w in weight_cols],
        )
    )

    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    partial_sums_df = bucketed_df.withColumns(
        {f"_{w}_within": F.sum(w).over(running_window) for w in weight_cols}
    )
    running_totals = {
        f"{w}_through": col(f"{w}_through") + col(f"_{w}_within") for w in weight_cols
    }
    joined_df = join_null_safe(partial_sums_df, offsets_df, [*group_cols, "_band"])
    return joined_df.withColumns(running_totals).drop(
        "_band", *[f"_{w}_within" for w in weight_cols]
    )


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with `count`, `count_through` and `count_total`."""
    counts_df = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    return with_running_totals(counts_df, group_cols, value_col)


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate cumulative counts to the interpolated value at position (n - 1) * quantile."""
    position = (col("count_total") - 1) * quantile
    lower = F.min(when(col("count_through") > floor(position), col(value_col)))
    upper = F.min(when(col("count_through") > ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Aggregate cumulative counts to the smallest value whose cumulative share reaches `percent`."""
    meets_threshold = col("count_through") * 100 >= col("count_total") * percent
    return F.min(when(meets_threshold, col(value_col)))
