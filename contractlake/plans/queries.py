"""Entry points that run the batch jobs directly on a folder of delivered tables.

Each function creates a scratch lake in the session's shared folder, loads the job's input layer,
runs the job and returns the stored result. This previews a delivery's output without modifying a
live lake. Jobs that span seasons or merge messages use a lake that is not partitioned by lot,
which suits their access pattern.

Queries that read raw files take `multiline`. It is enabled by default because extract values may
contain line breaks. Disabling it, as the built-in contracts do, lets Spark split a large file
across tasks.
"""

import uuid
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from contractlake.contracts import DATASETS, RELAXED_WEATHER, WEATHER, YIELD, Contract
from contractlake.operators.cleaning import ARRIVAL_ORDER_COLUMNS, clean
from contractlake.operators.combine import union_all
from contractlake.operators.enrich import summarize_weather
from contractlake.plans import corrections, intake, layers
from contractlake.plans.layers import filter_seasons
from contractlake.plans.lot_codes import merge_lot_codes
from contractlake.plans.staleness import audit_gold
from contractlake.session import run_concurrently
from contractlake.sources.deliveries import Deliveries
from contractlake.sources.lake import Lake
from contractlake.sources.merge import read_with_envelope
from contractlake.sources.scratch import materialize, staged
from contractlake.sources.table import Table, partition_discovery_settings

SEASON = "2024"
PREVIOUS_SEASON = "2023"


def load_silver(lake: Lake, deliveries: Deliveries) -> None:
    """Clean all seasons of both extracts and write them directly to the silver tables."""
    loads = [
        partial(layers.write_silver, lake, c.name, deliveries.extract(c))
        for c in DATASETS
    ]
    run_concurrently(lake.spark, *loads)


def silver_clean_yield(
    spark: SparkSession, folder: str, season: str = SEASON
) -> DataFrame:
    """Cast, filter and deduplicate one season of bronze yield into silver."""
    lake = Lake.scratch(spark)
    layers.write_bronze(lake, "yield", Deliveries(spark, folder).extract(YIELD))
    return layers.clean_silver(lake, "yield", season).read()


def silver_clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Cast, filter and deduplicate all bronze weather into silver."""
    lake = Lake.scratch(spark)
    layers.write_bronze(lake, "weather", Deliveries(spark, folder).extract(WEATHER))
    return layers.clean_silver(lake, "weather", SEASON).read()


def gold_yield_weather(
    spark: SparkSession, folder: str, season: str = SEASON
) -> DataFrame:
    """Enrich a season's harvests with lot weather summaries and yield per millimetre of rain."""
    lake = Lake.scratch(spark)
    load_silver(
        replace(lake, lot_folders=False, period="year"), Deliveries(spark, folder)
    )
    return layers.build_gold(lake, season).read()


def gold_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild gold for all seasons in a single pass over each extract."""
    lake = Lake.scratch(spark, lot_folders=False)
    deliveries = Deliveries(spark, folder)
    summary = summarize_weather(deliveries.clean(WEATHER))
    return layers.replace_gold(lake, deliveries.clean(YIELD), summary).read()


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild gold and merge in the yield feed; `message_id` marks the upserted rows."""
    lake = Lake.scratch(spark, lot_folders=False)
    deliveries = Deliveries(spark, folder)
    with staged(summarize_weather(deliveries.clean(WEATHER))) as summary:
        layers.replace_gold(lake, deliveries.clean(YIELD), summary)
        gold = corrections.merge_into_gold(lake, deliveries.feed(YIELD), summary)
    return read_with_envelope(gold).drop("received_at")


def gold_refresh_diff(
    spark: SparkSession, folder: str, season: str = SEASON
) -> DataFrame:
    """Return the season's gold rows that the two feeds would insert or update."""
    deliveries = Deliveries(spark, folder)
    return corrections.preview_gold_changes(
        filter_seasons(deliveries.extract(YIELD), season),
        deliveries.extract(WEATHER),
        filter_seasons(deliveries.feed(YIELD), season),
        deliveries.feed(WEATHER),
    )


def gold_staleness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report gold staleness per season after merging both feeds into silver."""
    lake = Lake.scratch(spark, lot_folders=False)
    deliveries = Deliveries(spark, folder)
    load_silver(lake, deliveries)
    layers.rebuild_gold(lake)
    merge = corrections.merge_into_silver
    run_concurrently(
        spark, *[partial(merge, lake, c.name, deliveries.feed(c)) for c in DATASETS]
    )
    return audit_gold(lake)


def lot_code_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge mistyped lot codes into their canonical codes and return gold for all seasons."""
    lake = Lake.scratch(spark, lot_folders=False)
    load_silver(lake, Deliveries(spark, folder))
    layers.rebuild_gold(lake)
    merge_lot_codes(lake)
    return lake.gold().read_declared()


def silver_partition_overwrite(
    spark: SparkSession, folder: str, season: str = SEASON
) -> DataFrame:
    """Treat the yield feed as a redelivery and overwrite the silver partitions of its lots."""
    lake = Lake.scratch(spark)
    deliveries = Deliveries(spark, folder)
    layers.write_silver(
        lake, "yield", filter_seasons(deliveries.extract(YIELD), season)
    )
    redelivery = filter_seasons(deliveries.feed(YIELD), season).drop(
        *ARRIVAL_ORDER_COLUMNS
    )
    return layers.write_silver(lake, "yield", redelivery).read()


def silver_weather_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the weather feed into silver; `message_id` marks the upserted rows."""
    lake = Lake.scratch(spark, lot_folders=False)
    deliveries = Deliveries(spark, folder)
    layers.write_silver(lake, "weather", deliveries.extract(WEATHER))
    silver = corrections.merge_into_silver(lake, "weather", deliveries.feed(WEATHER))
    return read_with_envelope(silver).drop("received_at")


def yield_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every revision of each harvest with its validity period."""
    deliveries = Deliveries(spark, folder)
    extract = deliveries.extract(YIELD)
    messages = deliveries.feed(YIELD)
    return corrections.write_history(
        Lake.scratch(spark), "yield", extract, messages
    ).read()


def csv_files_to_bronze_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploaded weather files into one bronze table."""
    uploads = Deliveries(spark, folder).uploads()
    bronze = intake.load_uploads(Lake.scratch(spark), "weather", uploads)
    return bronze.read().select("file_id", *WEATHER.columns, "malformed")


def csv_file_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load or quarantine each uploaded file and return its validation result."""
    return intake.validate_and_load_uploads(
        Lake.scratch(spark), Deliveries(spark, folder).uploads()
    )


def _row_count(table: Table) -> Column:
    return lit(table.read_declared().count()).cast("long")


def _new_namespace() -> str:
    return f"lake_{uuid.uuid4().hex}"
