"""Run the streaming jobs over all data currently available in a directory of input tables.

Each function creates a new lake in the session's shared directory, runs its stream to completion
and returns the stored result. `files_per_batch` splits a large backlog into smaller micro-batches
without affecting the result.
"""

from pyspark.sql import DataFrame, SparkSession

from contractlake.contracts import WEATHER, YIELD
from contractlake.operators.enrich import summarize_weather
from contractlake.plans.intake import uploads_table
from contractlake.plans.queries import load_silver
from contractlake.sources.deliveries import Deliveries
from contractlake.sources.lake import Lake
from contractlake.sources.merge import read_with_envelope
from contractlake.sources.scratch import staged
from contractlake.streaming import layers
from contractlake.streaming.quality_windows import stream_window_checks, windows_table
from contractlake.streaming.silences import silences_table, stream_silences

RUNNING_SEASON = "2025"


def stream_csv_to_bronze_yield(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load each uploaded yield file exactly once and return the well-formed records."""
    lake = Lake.scratch(spark)
    deliveries = Deliveries(spark, folder, files_per_batch)
    layers.stream_uploads(lake, "yield", deliveries.upload_stream()).awaitTermination()
    return uploads_table(lake, "yield").read().select("file_id", *YIELD.columns)


def stream_silver_weather(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Build silver weather from the stream alone, keeping the latest valid message per key."""
    lake = Lake.scratch(spark, lot_folders=False)
    deliveries = Deliveries(spark, folder, files_per_batch)
    layers.stream_silver(
        lake, "weather", deliveries.feed_stream(WEATHER)
    ).awaitTermination()
    return read_with_envelope(lake.silver("weather"))


def stream_yield_enrich(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Enrich each valid yield message with its lot's weather summary and yield per millimetre."""
    lake = Lake.scratch(spark)
    deliveries = Deliveries(spark, folder, files_per_batch)
    with staged(summarize_weather(deliveries.clean(WEATHER))) as summary:
        messages = deliveries.feed_stream(YIELD)
        layers.stream_enriched_reports(lake, messages, summary).awaitTermination()
    return layers.enriched_reports_table(lake).read_declared()


def stream_gold_refresh(
    spark: SparkSession,
    folder: str,
    season: str = RUNNING_SEASON,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream both feeds on top of the clean extracts and return gold for the current season."""
    lake = Lake.scratch(spark, lot_folders=False)
    deliveries = Deliveries(spark, folder, files_per_batch)
    load_silver(lake, deliveries)
    feeds = deliveries.feed_stream(YIELD), deliveries.feed_stream(WEATHER)
    layers.stream_gold(lake, season, *feeds).awaitTermination()
    return lake.gold().read()


def stream_quality_windows(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the weather stream's data quality metrics and null check result per daily window."""
    lake = Lake.scratch(spark)
    deliveries = Deliveries(spark, folder, files_per_batch)
    stream_window_checks(
        lake, "weather", deliveries.feed_stream(WEATHER)
    ).awaitTermination()
    return windows_table(lake, "weather").read()


def stream_silent_lots(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the periods when a lot's station sent no messages for longer than its SLA allows."""
    lake = Lake.scratch(spark)
    deliveries = Deliveries(spark, folder, files_per_batch)
    stream_silences(lake, "weather", deliveries.feed_stream(WEATHER)).awaitTermination()
    return silences_table(lake, "weather").read_declared()
