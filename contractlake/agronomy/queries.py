"""Queries that run the agronomic analyses on a folder of delivered tables."""

from pyspark.sql import DataFrame, SparkSession

from contractlake.agronomy import growing_period, production, series
from contractlake.contracts import WEATHER, YIELD
from contractlake.operators.enrich import build_gold_rows, summarize_weather
from contractlake.sources.deliveries import Deliveries
from contractlake.sources.scratch import materialize


def lot_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gold weather summary for each lot in either extract, with nulls if no weather."""
    deliveries = Deliveries(spark, folder)
    harvested_lots = deliveries.clean(YIELD).select("lote").distinct()
    lot_summaries = summarize_weather(deliveries.clean(WEATHER)).join(
        harvested_lots, "lote", "full"
    )
    return lot_summaries.dropna(subset="lote")


def gold_preharvest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each harvest with weather aggregated over its growing period."""
    deliveries = Deliveries(spark, folder)
    return growing_period.build_preharvest_gold(
        _load_clean_harvests(deliveries), deliveries.clean(WEATHER)
    )


def harvest_day_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join each harvest to its lot's latest weather reading as of the harvest date."""
    deliveries = Deliveries(spark, folder)
    return growing_period.join_weather_as_of_harvest(
        _load_clean_harvests(deliveries), deliveries.weather_series()
    )


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the longest dry spell in each harvest's growing period."""
    deliveries = Deliveries(spark, folder)
    return growing_period.find_longest_dry_spells(
        _load_clean_harvests(deliveries), deliveries.clean(WEATHER)
    )


def yield_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each crop's yield with growing-period weather."""
    return growing_period.correlate_yield(gold_preharvest_weather(spark, folder))


def production_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate area, production and yield by season and crop, with all subtotals."""
    return production.aggregate_production(Deliveries(spark, folder).clean(YIELD))


def top_lots_by_rain_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten lots by yield per millimetre of rain for each season and crop."""
    deliveries = Deliveries(spark, folder)
    gold = build_gold_rows(deliveries.clean(YIELD), deliveries.clean(WEATHER))
    return production.get_top_lots_by_rain_efficiency(gold)


def yield_season_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each lot's yield of a crop with the previous season in which it grew that crop."""
    return production.compute_seasonal_yield_change(
        Deliveries(spark, folder).clean(YIELD)
    )


def lot_yield_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each lot's yield against all lots with the same crop and season."""
    return production.benchmark_lots(Deliveries(spark, folder).clean(YIELD))


def monthly_weather_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize weather by lot and month, with the lot's normal precipitation for that month."""
    return series.summarize_monthly_weather(Deliveries(spark, folder).weather_series())


def rolling_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling precipitation and temperature metrics for each lot and day."""
    return series.compute_rolling_weather(Deliveries(spark, folder).weather_series())


def weather_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each lot's temperatures to a daily series and interpolate short gaps."""
    return series.fill_gaps(Deliveries(spark, folder).weather_series())


def _load_clean_harvests(deliveries: Deliveries) -> DataFrame:
    """Materialize cleaned yield data, since both the weather lookup and the final join read it."""
    return materialize(deliveries.clean(YIELD))
