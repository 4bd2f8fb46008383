"""Checks on clean harvests that the contract does not cover: unmatched lots and yield outliers."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, translate, trim, when

from contractlake.functions.exact import NANO, in_units
from contractlake.operators.combine import union_all
from contractlake.operators.ranking import (
    interpolated_quantile,
    compute_cumulative_counts,
)
from contractlake.operators.skew import LOAD_COLUMN, join_salted
from contractlake.sources.scratch import materialize


def match_lots(harvests: DataFrame, weather: DataFrame) -> DataFrame:
    """Report whether each lot has harvests, weather or both, and suggest codes for unmatched lots.

    `likely_lot` is the other dataset's most frequent code among those that differ only in
    surrounding spaces and ASCII letter case.
    """
    tagged_dfs = [
        harvests.select("lote", lit(True).alias("is_harvest")),
        weather.select("lote", lit(False).alias("is_harvest")),
    ]
    normalized_code = translate(
        trim("lote"), string.ascii_uppercase, string.ascii_lowercase
    )
    lots = (
        union_all(tagged_dfs)
        .filter(col("lote").isNotNull())
        .groupBy("lote")
        .agg(
            count_if(col("is_harvest")).alias("harvests"),
            count_if(~col("is_harvest")).alias("weather_days"),
        )
        .withColumn("spelling", normalized_code)
    )
    candidates = lots.groupBy("spelling").agg(
        _most_frequent_lot("harvests").alias("yield_lot"),
        _most_frequent_lot("weather_days").alias("weather_lot"),
    )
    no_weather = col("weather_days") == 0
    no_harvests = col("harvests") == 0
    return lots.join(candidates, "spelling").select(
        "lote",
        "harvests",
        "weather_days",
        when(no_weather, "yield_only")
        .when(no_harvests, "weather_only")
        .otherwise("both")
        .alias("coverage"),
        when(no_weather, col("weather_lot"))
        .when(no_harvests, col("yield_lot"))
        .alias("likely_lot"),
    )


def find_outliers(harvests: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find yields more than `iqr_multiplier` IQRs below Q1 or above Q3 of their season and crop."""
    group_keys = ["campana", "cultivo"]
    # Integer billionths keep the IQR bounds exact, so a yield on a bound is never flagged.
    scaled_yields = harvests.dropna(subset=["cultivo", "rinde_kg_ha"]).withColumn(
        "units", in_units(col("rinde_kg_ha"), NANO)
    )
    quartiles = materialize(
        compute_cumulative_counts(scaled_yields, group_keys, "units")
        .groupBy(*group_keys)
        .agg(
            interpolated_quantile("units", 0.25).alias("q1"),
            interpolated_quantile("units", 0.75).alias("q3"),
            F.max("count_total").alias(LOAD_COLUMN),
        )
    )
    units = col("units")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = when(units < q1 - margin, "low").when(units > q3 + margin, "high")
    return (
        join_salted(scaled_yields, quartiles, group_keys)
        .select(
            "campana",
            "lote",
            "fecha_cosecha",
            "cultivo",
            "rinde_kg_ha",
            (q1 / NANO).alias("q1"),
            (q3 / NANO).alias("q3"),
            side.alias("side"),
        )
        .filter(col("side").isNotNull())
    )


def _most_frequent_lot(count_column: str) -> Column:
    """Aggregate to the lot with the highest positive count, with ties going to the lowest code."""
    return F.min(when(col(count_column) > 0, struct(-col(count_column), "lote")))[
        "lote"
    ]
