"""Medallion layer jobs: raw CSV to bronze, bronze to silver, and silver to gold.

Each job processes one or more seasons, is idempotent and leaves other seasons unchanged.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from contractlake.contracts.model import season_column
from contractlake.functions.columns import column
from contractlake.operators.cleaning import ARRIVAL_ORDER_COLUMNS, clean
from contractlake.operators.combine import create_empty_df
from contractlake.operators.enrich import join_weather_summary, summarize_weather
from contractlake.operators.validation import require_columns
from contractlake.plans.placement import clean_for
from contractlake.sources.lake import Lake
from contractlake.sources.merge import replace_groups, replace_where_in
from contractlake.sources.raw import WRONG_WIDTH, read_csv
from contractlake.sources.table import Table

logger = logging.getLogger(__name__)

Seasons = str | Iterable[str]


def ingest_bronze(lake: Lake, dataset: str, seasons: Seasons) -> Table:
    """Convert the given seasons of a raw CSV file to Parquet, without cleaning or shuffling.

    A file without a season column overwrites the entire bronze table. A dataset without a contract
    is ingested with an inferred schema. With a contract, records whose field count differs from the
    header's are also written to `malformed_records_table`, and a warning is logged.
    """
    contract = lake.find_contract(dataset)
    raw = read_csv(lake.raw(dataset), contract, flag=True)
    if contract is None:
        return write_bronze(lake, dataset, filter_seasons(raw, seasons))
    observation = Observation()
    observed_df = raw.observe(observation, count(WRONG_WIDTH).alias("faulty")).drop(
        WRONG_WIDTH
    )
    bronze = write_bronze(lake, dataset, filter_seasons(observed_df, seasons))
    quarantine = malformed_records_table(lake, dataset)
    if malformed_count := observation.get["faulty"]:
        logger.warning(
            "%d records have the wrong width; see %s",
            malformed_count,
            quarantine.location.path,
        )
        malformed_df = raw.filter(col(WRONG_WIDTH).isNotNull())
        quarantine.overwrite(
            malformed_df.withColumn("record", col(WRONG_WIDTH)).drop(WRONG_WIDTH)
        )
    elif quarantine.location.exists():
        quarantine.overwrite(create_empty_df(lake.spark, quarantine.schema))
    return bronze


def clean_silver(
    lake: Lake, dataset: str, seasons: Seasons, overwrite_seasons: bool = False
) -> Table:
    """Cast, filter and deduplicate the given bronze seasons (all rows if there is no season column).

    Existing silver lots with no valid input rows are kept unless `overwrite_seasons` is set.
    """
    raw = read_bronze(lake, dataset, seasons)
    if overwrite_seasons:
        return replace_seasons(
            lake.silver(dataset), clean(raw, lake.contract(dataset)), seasons
        )
    return write_silver(lake, dataset, raw)


def build_gold(lake: Lake, seasons: Seasons, overwrite_seasons: bool = False) -> Table:
    """Join the seasons of silver yield to a summary of all silver weather.

    Stored lots that silver lacks stay, unless the seasons are to be replaced `whole`.
    """
    harvests_df = read_silver_harvests(lake, seasons)
    summary_df = summarize_silver_weather(lake)
    if overwrite_seasons:
        return replace_seasons(
            lake.gold(), join_weather_summary(harvests_df, summary_df), seasons
        )
    return write_gold(lake, harvests_df, summary_df)


def replace_seasons(table: Table, df: DataFrame, seasons: Seasons) -> Table:
    """Overwrite the given seasons with `df`, or the entire table if it has no season column."""
    if season_col := season_column(table.schema.names):
        replace_where_in(table, df, season_col, to_season_list(seasons))
    else:
        table.rewrite(df)
    return table


def malformed_records_table(lake: Lake, dataset: str) -> Table:
    """Return the table of the last ingestion's records with a wrong field count, parsed and raw."""
    schema = lake.contract(dataset).text_schema.add("record", "string")
    return lake.table("quarantine", f"{dataset}_wrong_width", schema)


def rebuild_silver(lake: Lake, dataset: str) -> Table:
    """Fully refresh silver from all of bronze, e.g. after a rule change.

    Unlike `clean_silver`, this also removes lots that no longer have valid bronze rows. All merged
    messages are discarded too; merge the feed again to restore them.
    """
    silver = lake.silver(dataset)
    silver.rewrite(clean(read_bronze(lake, dataset), lake.contract(dataset)))
    return silver


def rebuild_gold(lake: Lake) -> Table:
    """Fully refresh gold from every season in silver, e.g. after a rule change."""
    return replace_gold(
        lake, read_silver_harvests(lake), summarize_silver_weather(lake)
    )


def write_bronze(lake: Lake, dataset: str, raw: DataFrame) -> Table:
    """Overwrite the bronze season partitions present in `raw`."""
    if contract := lake.find_contract(dataset):
        require_columns(raw, contract)
        bronze = lake.bronze(dataset)
    else:
        season_col = season_column(raw.columns)
        bronze = Table(
            lake.folder("bronze", dataset),
            raw.schema,
            (season_col,) if season_col else (),
        )
    bronze.overwrite_partitions(raw)
    return bronze


def write_silver(lake: Lake, dataset: str, raw: DataFrame) -> Table:
    """Clean raw rows and overwrite the matching silver partitions.

    This also handles partial redeliveries: all other seasons and lots keep their rows.
    """
    contract = lake.contract(dataset)
    silver = lake.silver(dataset)
    require_columns(raw, contract)
    sized_table = silver.sized_for(raw)
    replace_groups(
        sized_table, clean_for(sized_table, raw, contract), contract.replaced_by
    )
    return silver


def write_gold(
    lake: Lake, harvests_df: DataFrame, weather_summary_df: DataFrame
) -> Table:
    """Enrich cleaned harvests and overwrite the matching gold partitions."""
    gold = lake.gold()
    replace_groups(
        gold,
        join_weather_summary(harvests_df, weather_summary_df),
        lake.harvests.replaced_by,
    )
    return gold


def replace_gold(
    lake: Lake, harvests_df: DataFrame, weather_summary_df: DataFrame
) -> Table:
    """Like `write_gold`, but replace the entire table. Old data remains until the write completes."""
    gold = lake.gold()
    gold.rewrite(join_weather_summary(harvests_df, weather_summary_df))
    return gold


def read_bronze(lake: Lake, dataset: str, seasons: Seasons | None = None) -> DataFrame:
    """Read the dataset's bronze rows for the given seasons (all by default)."""
    return _read_layer(lake.bronze(dataset), seasons)


def read_silver_harvests(lake: Lake, seasons: Seasons | None = None) -> DataFrame:
    """Read the silver harvests for the given seasons (all by default)."""
    return _read_layer(lake.silver(lake.harvests.name), seasons).drop(
        *ARRIVAL_ORDER_COLUMNS
    )


def summarize_silver_weather(lake: Lake) -> DataFrame:
    """Aggregate all silver weather data per lot."""
    return summarize_weather(_read_layer(lake.silver(lake.weather.name)))


def filter_seasons(df: DataFrame, seasons: Seasons) -> DataFrame:
    """Filter `df` to the given seasons, or return it unchanged if it has no season column."""
    season_col = season_column(df.columns)
    season_list = to_season_list(seasons)
    return (
        df.filter(column(season_col).cast("string").isin(season_list))
        if season_col
        else df
    )


def to_season_list(seasons: Seasons) -> list[str]:
    season_list = [seasons] if isinstance(seasons, str) else sorted(set(seasons))
    if not season_list or not all(
        isinstance(season, str) and season for season in season_list
    ):
        raise ValueError(
            f"Name one or more seasons as text, such as '2024', not {seasons!r}"
        )
    return season_list


def _read_layer(table: Table, seasons: Seasons | None = None) -> DataFrame:
    """Read a job's input table. An upstream job must have written it, though it may be empty."""
    if table.is_new() and not table.location.exists():
        raise FileNotFoundError(f"{table.location.path} has not been written yet")
    season_col = season_column(table.schema.names)
    if season_col is None or seasons is None:
        return table.read()
    return table.read_where(season_col, to_season_list(seasons))
