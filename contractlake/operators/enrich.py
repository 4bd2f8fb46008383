"""Aggregate weather data and join it to harvests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DoubleType, LongType, StructField

from contractlake.contracts import MEASURES
from contractlake.functions.columns import column
from contractlake.functions.exact import (
    rounded_ratio,
    rounded_mean_from_parts,
    split_for_exact_sum,
)
from contractlake.operators.combine import union_all

# Columns added to each harvest in the gold layer.
WEATHER_FIELDS = (
    StructField("avg_temp_max", DoubleType()),
    StructField("avg_temp_min", DoubleType()),
    StructField("total_precip_mm", DoubleType()),
    StructField("avg_humedad_pct", DoubleType()),
    StructField("dias_con_datos_clima", LongType()),
    StructField("rinde_por_mm_precip", DoubleType()),
)

LOT_KEYS = ("lote",)

_TOTAL_COLUMNS = (
    "days",
    *[f"{name}_{suffix}" for name in MEASURES for suffix in ("bulk", "sum", "count")],
)


def build_gold_rows(harvests_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Enrich cleaned harvests with a summary of their lot's cleaned weather across all dates."""
    return join_weather_summary(harvests_df, summarize_weather(weather_df))


def summarize_weather(
    weather_df: DataFrame, group_keys: Sequence[str] = LOT_KEYS
) -> DataFrame:
    """Compute mean temperatures, mean humidity and total rain to one decimal, plus a day count."""
    return summarize_totals(weather_totals(weather_df, group_keys), group_keys)


def join_weather_summary(
    harvests_df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str] = LOT_KEYS
) -> DataFrame:
    """Left-join harvests to the weather summary and add yield per millimetre of rain.

    The summary grows with the number of lots, so there is no broadcast hint: Spark broadcasts it
    if its runtime size is small, and otherwise shuffles and splits skewed partitions.
    """
    yield_kg_ha = col("rinde_kg_ha")
    rain = col("total_precip_mm")
    yield_per_mm = coalesce(
        rounded_ratio(
            yield_kg_ha.try_cast("decimal(30,18)"), rain.try_cast("decimal(14,1)"), 2
        ),
        # Fall back to doubles on decimal overflow, which only a contract without bounds allows.
        when(rain > 0, F.round(yield_kg_ha / rain, 2)),
    )
    return harvests_df.join(summary_df, list(join_keys), "left").select(
        *map(column, harvests_df.columns),
        *[name for name in summary_df.columns if name not in join_keys],
        yield_per_mm.alias("rinde_por_mm_precip"),
    )


def weather_totals(
    weather_df: DataFrame, group_keys: Sequence[str] = LOT_KEYS
) -> DataFrame:
    """Aggregate `days` and each measure's count and summed `split_for_exact_sum` parts per group.

    All totals are integers, so they can be added and subtracted without rounding error.
    """
    agg_exprs = [
        F.sum(expr).alias(name) for name, expr in daily_contributions().items()
    ]
    return weather_df.groupBy(*group_keys).agg(*agg_exprs)


def daily_contributions() -> dict[str, Column]:
    """Return the per-row expressions summed by `weather_totals`, keyed by column name."""
    exprs = [lit(1)]
    for measure in map(col, MEASURES):
        exprs += [*split_for_exact_sum(measure), measure.isNotNull().cast("int")]
    return dict(zip(_TOTAL_COLUMNS, exprs))


def update_weather_totals(
    totals_df: DataFrame, removed_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Incrementally update each lot's totals by subtracting `removed_df` and adding `added_df`."""
    retractions_df = removed_df.withColumns(
        {name: -col(name) for name in _TOTAL_COLUMNS}
    )
    grouped = union_all([totals_df, retractions_df, added_df]).groupBy(*LOT_KEYS)
    return grouped.agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])


def summarize_totals(
    totals_df: DataFrame, group_keys: Sequence[str] = LOT_KEYS
) -> DataFrame:
    """Compute the weather summary from aggregated totals, rounding half away from zero."""

    def divide_total(measure: str, divisor: Column) -> Column:
        return rounded_mean_from_parts(
            col(f"{measure}_bulk"), col(f"{measure}_sum"), divisor, digits=1
        )

    def compute_mean(measure: str) -> Column:
        return divide_total(measure, col(f"{measure}_count"))

    total_rain = divide_total("precipitacion_mm", lit(1))
    return totals_df.select(
        *group_keys,
        compute_mean("temp_max").alias("avg_temp_max"),
        compute_mean("temp_min").alias("avg_temp_min"),
        when(col("precipitacion_mm_count") > 0, total_rain).alias("total_precip_mm"),
        compute_mean("humedad_pct").alias("avg_humedad_pct"),
        col("days").alias("dias_con_datos_clima"),
    )
