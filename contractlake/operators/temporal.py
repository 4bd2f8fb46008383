"""Temporal joins between dated events and a daily time series, without a per-key cross join.

A series has at most one row per key and day, so its date range bounds a task's rows per key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    floor,
    inline,
    isnull,
    last,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from contractlake.functions.columns import build_struct
from contractlake.operators.combine import union_all


def join_lookback_window(
    events_df: DataFrame,
    event_date_col: str,
    series_df: DataFrame,
    series_date_col: str,
    key: str,
    days: int,
) -> DataFrame:
    """Join each distinct key and event date to the series rows of the preceding `days` days.

    The event date is excluded. Dates are binned by the window length, so a window spans at most two
    bins. The range join becomes an equi-join that pairs each series row only with nearby events.
    """
    event_day = unix_date(event_date_col)
    series_day = unix_date(series_date_col)
    bins = sequence(floor((event_day - days) / days), floor((event_day - 1) / days))
    event_bins_df = (
        events_df.select(key, event_date_col)
        .distinct()
        .withColumn("_block", explode(bins))
    )
    candidates_df = series_df.withColumn("_block", floor(series_day / days)).join(
        event_bins_df, [key, "_block"]
    )
    return candidates_df.filter((event_day - series_day).between(1, days)).drop(
        "_block"
    )


def sum_lookback_window(
    events_df: DataFrame,
    event_date_col: str,
    series_df: DataFrame,
    series_date_col: str,
    key: str,
    days: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum the series' `measures` over the `days` days before each distinct key and event date.

    Each sum is the difference of two running totals, so the cost is independent of window length.
    Measures must be integers for the result to be exact. An empty window yields zeros.
    """
    window_bounds = array(
        build_struct(_sign=1, _day=date_sub(event_date_col, 1)),
        build_struct(_sign=-1, _day=date_sub(event_date_col, days + 1)),
    )
    bounds_df = (
        events_df.select(key, event_date_col)
        .distinct()
        .select("*", inline(window_bounds))
    )
    timeline_df = union_all(
        [series_df.withColumnRenamed(series_date_col, "_day"), bounds_df]
    ).dropna(subset=key)
    # Pre-aggregate between consecutive bounds so the running totals cover only a few partial sums.
    preceding_window = Window.partitionBy(key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    segment_id = count("_sign").over(preceding_window.orderBy("_day", "_sign"))
    partial_sums = [
        F.sum(when(isnull("_sign"), value)).alias(name)
        for name, value in measures.items()
    ]
    running_window = preceding_window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        timeline_df.withColumn("_stretch", segment_id)
        .groupBy(key, "_stretch")
        .agg(
            F.max("_sign").alias("_sign"),
            F.max(event_date_col).alias(event_date_col),
            *partial_sums
        )
        .filter(col("_sign").isNotNull())
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .groupBy(key, event_date_col)
        .agg(*[F.sum(zeroifnull(name) * col("_sign")).alias(name) for name in measures])
    )


def as_of_join(
    events_df: DataFrame,
    event_date_col: str,
    series_df: DataFrame,
    series_date_col: str,
    key: str,
) -> DataFrame:
    """Left-join each event to its key's latest series row on or before the event date.

    Distinct event dates are unioned with the series, sorted and forward-filled.
    """
    series_row = struct(*[name for name in series_df.columns if name != key])
    timeline_df = union_all(
        [
            series_df.select(
                key,
                col(series_date_col).alias(event_date_col),
                series_row.alias("_row"),
            ),
            events_df.select(key, event_date_col).distinct(),
        ]
    )
    is_event = col("_row").isNull()
    key_window = Window.partitionBy(key).orderBy(event_date_col, is_event)
    latest_row = last("_row", ignorenulls=True).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matches_df = timeline_df.withColumn("_latest", latest_row).filter(is_event)
    return events_df.join(
        matches_df.select(key, event_date_col, "_latest.*"),
        [key, event_date_col],
        "left",
    )
