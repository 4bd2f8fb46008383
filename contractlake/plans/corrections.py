"""Merge late-arriving and corrected messages, preview their effect and track their history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, struct, when

from contractlake.contracts import WEATHER, YIELD, Contract
from contractlake.functions.columns import join_with_commas, matching_labels
from contractlake.operators.cleaning import (
    ARRIVAL_ORDER_COLUMNS,
    best_row_struct,
    clean,
    group_by_key,
    filter_valid_rows,
)
from contractlake.operators.combine import union_all
from contractlake.operators.enrich import join_weather_summary, summarize_weather
from contractlake.operators.history import build_revision_history, range_partition_log
from contractlake.sources.lake import Lake
from contractlake.sources.merge import upsert
from contractlake.sources.scratch import staged
from contractlake.sources.table import Table


def merge_into_silver(lake: Lake, dataset: str, messages: DataFrame) -> Table:
    """Upsert the latest valid message per key into silver. Nulls overwrite existing values."""
    contract = lake.contract(dataset)
    silver = lake.silver(dataset)
    upsert(silver, filter_valid_rows(messages, contract), contract.unique_keys)
    return silver


def merge_into_gold(
    lake: Lake, yield_messages_df: DataFrame, weather_summary_df: DataFrame
) -> Table:
    """Upsert yield corrections into gold without rewriting unchanged partitions."""
    contract, gold = lake.harvests, lake.gold()
    updates_df = join_weather_summary(
        filter_valid_rows(yield_messages_df, contract), weather_summary_df
    )
    upsert(gold, updates_df, contract.unique_keys)
    return gold


def write_history(
    lake: Lake, dataset: str, extract_df: DataFrame, messages: DataFrame
) -> Table:
    """Write every revision of each key's values with its validity period (SCD Type 2).

    The cleaned extract row is the first revision and has no valid_from; the last has no valid_to.
    """
    contract = lake.contract(dataset)
    keys = contract.unique_keys
    records_df = union_all(
        [clean(extract_df, contract), filter_valid_rows(messages, contract)]
    )
    with staged(
        range_partition_log(
            records_df.select(*contract.columns, *ARRIVAL_ORDER_COLUMNS), keys
        )
    ) as log_df:
        revisions_df = build_revision_history(
            log_df, keys, contract.value_columns
        ).select(*contract.columns, "revision", "valid_from", "valid_to")
        history = lake.table("silver", f"{dataset}_history", revisions_df.schema)
        history.overwrite(revisions_df)
    return history


def preview_gold_changes(
    harvests_df: DataFrame,
    weather_df: DataFrame,
    yield_messages_df: DataFrame,
    weather_messages_df: DataFrame,
) -> DataFrame:
    """Return the gold rows that pending messages would insert or update, with the changed columns.

    `harvests_df` and `weather_df` are the raw inputs of the published table. The old and new
    versions are computed in one pass, so the weather history is scanned and shuffled only once.
    """
    join_keys = ("lote", "version")
    summary_df = summarize_weather(
        _old_and_new_versions(weather_df, weather_messages_df, WEATHER), join_keys
    )
    gold_df = join_weather_summary(
        _old_and_new_versions(harvests_df, yield_messages_df, YIELD),
        summary_df,
        join_keys,
    )

    compare_cols = sorted(set(gold_df.columns) - {*YIELD.unique_keys, "version"})
    versions_df = gold_df.groupBy(*YIELD.unique_keys).agg(
        *[
            F.max(when(col("version") == version, struct(*compare_cols))).alias(version)
            for version in ("old", "new")
        ]
    )
    old, new = col("old"), col("new")
    changed_cols = matching_labels(
        (name, ~old[name].eqNullSafe(new[name])) for name in compare_cols
    )
    return versions_df.filter(~old.eqNullSafe(new)).select(
        *YIELD.unique_keys,
        when(old.isNull(), "added").otherwise("changed").alias("change_type"),
        when(old.isNotNull(), join_with_commas(changed_cols)).alias("changed_columns"),
        old["rinde_kg_ha"].alias("old_yield"),
        new["rinde_kg_ha"].alias("new_yield"),
        old["rinde_por_mm_precip"].alias("old_ratio"),
        new["rinde_por_mm_precip"].alias("new_ratio"),
    )


def _old_and_new_versions(
    extract_df: DataFrame, messages: DataFrame, contract: Contract
) -> DataFrame:
    """Return the cleaned rows before (`version` "old") and after ("new") merging the messages."""
    keys = contract.unique_keys
    value_cols = contract.value_columns
    is_message = col("message_id").isNotNull()
    valid_df = filter_valid_rows(union_all([extract_df, messages]), contract)
    deduplicated_df = group_by_key(valid_df, keys).agg(
        best_row_struct(valid_df, value_cols, among=~is_message).alias("stored"),
        F.max(when(is_message, struct(*ARRIVAL_ORDER_COLUMNS, *value_cols))).alias(
            "latest"
        ),
    )
    stored = col("stored")
    latest = col("latest").dropFields(*ARRIVAL_ORDER_COLUMNS)
    versions = stack(lit(2), lit("old"), stored, lit("new"), coalesce(latest, stored))
    versions_df = deduplicated_df.select(*keys, versions.alias("version", "row"))
    return versions_df.filter(col("row").isNotNull()).select(*keys, "version", "row.*")
