"""Incrementally refresh a season of gold from messages, without rescanning the weather history."""

from functools import partial

from pyspark.sql import DataFrame

from contractlake.operators.cleaning import filter_valid_rows
from contractlake.operators.combine import create_empty_df, join_null_safe, union_all
from contractlake.operators.enrich import (
    update_weather_totals,
    summarize_totals,
    weather_totals,
)
from contractlake.plans.layers import read_silver_harvests, write_gold
from contractlake.session import run_concurrently
from contractlake.sources.lake import Lake
from contractlake.sources.merge import upsert
from contractlake.sources.scratch import staged
from contractlake.sources.table import Table

_SYNCED_LABEL_PREFIX = "in step for season "


def refresh_season(
    lake: Lake, season: str, yield_messages: DataFrame, weather_messages: DataFrame
) -> Table:
    """Upsert yield and weather messages into silver and recompute the season's gold for their lots.

    Weather totals are stored per lot. A refresh subtracts the old totals of the affected silver
    partitions and adds the new ones, so its cost scales with the messages rather than the history.
    The last step labels all tables involved as synced. If a label is missing (first refresh,
    interrupted run or a write by another job), the totals and the season are fully rebuilt.
    """
    is_synced = _is_synced(lake, season)
    reports = filter_valid_rows(yield_messages, lake.harvests)
    readings = filter_valid_rows(weather_messages, lake.weather)
    run_concurrently(
        lake.spark,
        partial(
            upsert, lake.silver(lake.harvests.name), reports, lake.harvests.unique_keys
        ),
        partial(
            _upsert_weather_and_update_totals if is_synced else _upsert_weather,
            lake,
            readings,
        ),
    )
    if not is_synced:
        return rebuild_if_stale(lake, season)
    lots = union_all(
        messages.select("lote") for messages in (reports, readings)
    ).distinct()
    harvests = join_null_safe(
        read_silver_harvests(lake, season), lots, ["lote"], "left_semi"
    )
    return _publish_gold(lake, season, harvests)


def rebuild_if_stale(lake: Lake, season: str) -> Table:
    """Rebuild the totals and the season's gold from silver, unless they are already in sync."""
    if _is_synced(lake, season) or lake.silver(lake.harvests.name).is_new():
        return lake.gold()
    totals_table(lake).overwrite(weather_totals(lake.silver(lake.weather.name).read()))
    return _publish_gold(lake, season, read_silver_harvests(lake, season))


def totals_table(lake: Lake) -> Table:
    """Each lot's totals over all of silver weather, as of the last refresh."""
    schema = weather_totals(
        create_empty_df(lake.spark, lake.weather.typed_schema)
    ).schema
    return lake.table("gold", f"{lake.weather.name}_totals", schema)


def _refresh_targets(lake: Lake) -> list[Table]:
    silver = [lake.silver(contract.name) for contract in (lake.harvests, lake.weather)]
    return [*silver, totals_table(lake), lake.gold()]


def _is_synced(lake: Lake, season: str) -> bool:
    return all(
        table.label() == _SYNCED_LABEL_PREFIX + season
        for table in _refresh_targets(lake)
    )


def _publish_gold(lake: Lake, season: str, harvests: DataFrame) -> Table:
    gold = write_gold(lake, harvests, summarize_totals(totals_table(lake).read()))
    for table in _refresh_targets(lake):
        table.set_label(_SYNCED_LABEL_PREFIX + season)
    return gold


def _upsert_weather(lake: Lake, readings: DataFrame) -> None:
    upsert(lake.silver(lake.weather.name), readings, lake.weather.unique_keys)


def _upsert_weather_and_update_totals(lake: Lake, readings: DataFrame) -> None:
    silver = lake.silver(lake.weather.name)
    totals = totals_table(lake)
    affected_partitions = silver.partitions_of(readings)
    if not affected_partitions:
        return
    with staged(
        weather_totals(silver.read_partitions(affected_partitions))
    ) as old_totals:
        _upsert_weather(lake, readings)
        new_totals = weather_totals(silver.read_partitions(affected_partitions))
        totals.rewrite(update_weather_totals(totals.read(), old_totals, new_totals))
