"""Streaming jobs for the bronze, silver and gold layers."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contractlake.functions.columns import column
from contractlake.operators.cleaning import ENVELOPE_FIELDS, filter_valid_rows
from contractlake.operators.combine import union_all
from contractlake.operators.enrich import join_weather_summary
from contractlake.plans.corrections import merge_into_silver
from contractlake.plans.intake import load_wellformed_uploads
from contractlake.plans.refresh import rebuild_if_stale, refresh_season
from contractlake.sources.lake import Lake
from contractlake.sources.merge import insert_new
from contractlake.sources.scratch import staged
from contractlake.sources.table import Table
from contractlake.streaming.runner import start_stream


def stream_uploads(
    lake: Lake, dataset: str, uploads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming file to bronze exactly once, and quarantine its malformed lines."""

    def load_batch(batch_df: DataFrame) -> None:
        load_wellformed_uploads(lake, dataset, batch_df)

    return start_stream(lake, f"{dataset}_uploads", uploads, load_batch, interval)


def stream_silver(
    lake: Lake, dataset: str, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert messages into silver. An out-of-order message never replaces a newer one."""

    def merge_batch(batch_df: DataFrame) -> None:
        merge_into_silver(lake, dataset, batch_df)

    return start_stream(lake, f"silver_{dataset}", messages, merge_batch, interval)


def stream_enriched_reports(
    lake: Lake,
    yield_messages: DataFrame,
    weather_summary: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid yield message once, including corrections, joined to its lot's weather.

    `weather_summary` is read for every batch, so it should be materialized. Duplicates share the
    same arrival time, so deduplication by message ID only checks rows stored for that time.
    """

    def append_batch(batch_df: DataFrame) -> None:
        reports = join_weather_summary(batch_df.distinct(), weather_summary)
        insert_new(enriched_reports_table(lake), reports, ["message_id"])

    valid_df = filter_valid_rows(yield_messages, lake.harvests)
    return start_stream(
        lake, f"{lake.harvests.name}_reports", valid_df, append_batch, interval
    )


def enriched_reports_table(lake: Lake) -> Table:
    schema = StructType([*ENVELOPE_FIELDS, *lake.gold().schema])
    return lake.growing_table("gold", f"{lake.harvests.name}_reports", schema)


def stream_gold(
    lake: Lake,
    season: str,
    yield_messages: DataFrame,
    weather_messages: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge both feeds into silver and refresh one season of gold; see `refresh_season`.

    The season is first built from silver, so it exists before any message arrives. The feeds are
    unioned into one stream, so gold has a single writer.
    """
    rebuild_if_stale(lake, season)
    feeds = {"yield": yield_messages, "weather": weather_messages}

    def select_feed(messages: DataFrame, feed: str) -> DataFrame:
        return messages.filter(col("_feed") == feed).select(
            *map(column, feeds[feed].columns)
        )

    def refresh_gold(batch_df: DataFrame) -> None:
        with staged(batch_df) as df:
            refresh_season(
                lake, season, select_feed(df, "yield"), select_feed(df, "weather")
            )

    combined_df = union_all(
        feed.withColumn("_feed", lit(name)) for name, feed in feeds.items()
    )
    return start_stream(
        lake, f"gold_{quote(season, safe='')}", combined_df, refresh_gold, interval
    )
