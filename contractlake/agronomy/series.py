"""Monthly summaries, rolling metrics and gap filling for each lot's daily weather.

The input has one row per lot and day within the contract's date range, so each window partition
holds at most a few thousand rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    first,
    last,
    lead,
    month,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from contractlake.functions.columns import build_struct
from contractlake.functions.exact import (
    MICRO,
    NANO,
    exact_mean,
    exact_sum,
    in_units,
    rounded_ratio,
)

TEMPERATURE_COLUMNS = ("temp_max", "temp_min")


def summarize_monthly_weather(weather: DataFrame) -> DataFrame:
    """Compute weather averages and total precipitation by lot and month.

    Normal daily precipitation is the lot's mean for that calendar month across all years.
    """
    monthly = weather.groupBy("lote", trunc("fecha", "month").alias("month_start")).agg(
        count("*").alias("weather_days"),
        exact_mean("temp_max").alias("avg_temp_max"),
        exact_mean("temp_min").alias("avg_temp_min"),
        exact_mean("humedad_pct").alias("avg_humedad_pct"),
        exact_sum("precipitacion_mm").alias("total_precip_mm"),
        exact_mean("precipitacion_mm").alias("daily_precip_mm"),
        count("precipitacion_mm").alias("rain_readings"),
    )
    calendar_month_window = (
        Window.partitionBy("lote", month("month_start"))
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    total_precip, reading_count = (
        F.sum(name).over(calendar_month_window)
        for name in ("total_precip_mm", "rain_readings")
    )
    normal_precip = try_divide(total_precip, reading_count)
    return monthly.withColumn("normal_daily_precip_mm", normal_precip).drop(
        "rain_readings"
    )


def compute_rolling_weather(weather: DataFrame) -> DataFrame:
    """Compute rolling weather metrics for each lot and day, using calendar-day windows.

    Returns 7-day, 30-day and year-to-date precipitation, the 7-day mean maximum temperature, and
    the number of days with data in the 30-day window.
    """
    daily = weather.select(
        "fecha",
        "lote",
        unix_date("fecha").alias("day"),
        in_units(col("precipitacion_mm")).alias("rain"),
        in_units(col("temp_max")).alias("heat"),
    )
    lot_window = Window.partitionBy("lote").orderBy("day")
    window_7d = lot_window.rangeBetween(-6, 0)
    window_30d = lot_window.rangeBetween(-29, 0)
    window_ytd = lot_window.partitionBy("lote", year("fecha")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    avg_temp_max = try_divide(
        F.sum("heat").over(window_7d), count("heat").over(window_7d) * MICRO
    )
    return daily.select(
        "fecha",
        "lote",
        (F.sum("rain").over(window_7d) / MICRO).alias("precip_7d_mm"),
        (F.sum("rain").over(window_30d) / MICRO).alias("precip_30d_mm"),
        (F.sum("rain").over(window_ytd) / MICRO).alias("precip_year_mm"),
        avg_temp_max.alias("avg_temp_max_7d"),
        count("*").over(window_30d).alias("days_30d"),
    )


def fill_gaps(
    weather: DataFrame,
    measures: Sequence[str] = TEMPERATURE_COLUMNS,
    max_gap_days: int = 7,
) -> DataFrame:
    """Return one row per day from each lot's first date to its last, interpolating short gaps.

    `observed` flags days present in the input, and `filled_values` counts the interpolated values.
    Gaps longer than `max_gap_days` stay entirely null, and no values are extrapolated.
    """
    lot_window = Window.partitionBy("lote").orderBy("fecha")
    lookback_window = lot_window.rowsBetween(Window.unboundedPreceding, 0)
    # Bound the lookahead: any later value is too far away to use for interpolation.
    lookahead_window = lot_window.rowsBetween(1, max_gap_days + 1)
    helper_columns = {
        "_until": coalesce(date_sub(lead("fecha").over(lot_window), 1), "fecha")
    }
    for name in measures:
        readings = when(
            col(name).isNotNull(), build_struct(day=col("fecha"), value=col(name))
        )
        helper_columns[f"_before_{name}"] = last(readings, ignorenulls=True).over(
            lookback_window
        )
        helper_columns[f"_after_{name}"] = first(readings, ignorenulls=True).over(
            lookahead_window
        )

    # Explode each row into its own date plus any missing dates before the next row.
    exploded_dates = explode(sequence("fecha", "_until"))
    daily = weather.withColumns(helper_columns).withColumn("day", exploded_dates)
    is_observed = col("day") == col("fecha")
    readings = {name: when(is_observed, col(name)) for name in measures}
    interpolated = daily.withColumns(
        {
            f"_estimate_{name}": when(value.isNull(), _interpolate(name, max_gap_days))
            for name, value in readings.items()
        }
    )
    filled_count = sum(
        col(f"_estimate_{name}").isNotNull().cast("int") for name in measures
    )
    return interpolated.select(
        col("day").alias("fecha"),
        "lote",
        is_observed.alias("observed"),
        *[
            coalesce(value, f"_estimate_{name}").alias(name)
            for name, value in readings.items()
        ],
        filled_count.alias("filled_values"),
    )


def _interpolate(measure: str, max_gap_days: int) -> Column:
    prev_reading = col(f"_before_{measure}")
    next_reading = col(f"_after_{measure}")
    days_since_prev = datediff("day", prev_reading["day"])
    days_to_next = datediff(next_reading["day"], "day")
    weighted_sum = (
        in_units(prev_reading["value"], NANO) * days_to_next
        + in_units(next_reading["value"], NANO) * days_since_prev
    )
    span_days = (days_since_prev + days_to_next).cast("long")
    return when(
        span_days <= max_gap_days + 1,
        rounded_ratio(weighted_sum, span_days * NANO, digits=6),
    )
