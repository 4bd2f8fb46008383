"""Validate a message stream against its contract in daily windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contractlake.contracts import Contract
from contractlake.functions.clock import add_hours, utc_day, utc_midnight
from contractlake.functions.columns import any_of, column
from contractlake.functions.exact import exceeds_percentage, percentage
from contractlake.operators.rules import ParsedTable
from contractlake.sources.lake import Lake
from contractlake.sources.merge import insert_new, replace_groups
from contractlake.sources.table import Table
from contractlake.streaming.runner import start_stream

# Window boundaries are aligned with the daily run.
WINDOW_START_HOUR_UTC = 6

WINDOW_SCHEMA = (
    "window_start timestamp, messages bigint, invalid_messages bigint, dropped_messages bigint, "
    "worst_null_pct double, null_check_passed boolean"
)


def stream_window_checks(
    lake: Lake, dataset: str, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain total, invalid and dropped message counts and the null check result per window.

    A flags table stores one row per message ID, so duplicates count once however late they arrive.
    Each batch recomputes only the affected windows.
    """
    contract = lake.contract(dataset)
    windows = windows_table(lake, dataset)
    window_day = utc_day(add_hours(col("received_at"), -WINDOW_START_HOUR_UTC))
    messages = messages.withColumn("window_day", window_day)
    # Windows are recomputed individually, so partition by window regardless of the lake's period.
    flags_table = Table(
        lake.folder("reports", f"{dataset}_messages"),
        _flag_messages(messages, contract).schema,
        partition_by=("window_day",),
        sort_by=("message_id",),
    )

    def recompute_windows(batch_df: DataFrame) -> None:
        insert_new(
            flags_table, _flag_messages(batch_df, contract).distinct(), ["message_id"]
        )
        affected_df = flags_table.read_partitions(flags_table.partitions_of(batch_df))
        replace_groups(
            windows, _aggregate_windows(affected_df, contract), ["window_start"]
        )

    return start_stream(
        lake, f"{dataset}_windows", messages, recompute_windows, interval
    )


def windows_table(lake: Lake, dataset: str) -> Table:
    return lake.table(
        "reports", f"{dataset}_windows", StructType.fromDDL(WINDOW_SCHEMA)
    )


def _flag_messages(messages: DataFrame, contract: Contract) -> DataFrame:
    parsed = ParsedTable(messages, contract.fields)
    return parsed.rows.select(
        "message_id",
        "window_day",
        any_of(rule.broken for rule in parsed.row_rules()).alias("invalid"),
        any_of(rule.broken for rule in parsed.drop_rules(contract)).alias("dropped"),
        *[column(name).isNull().alias(f"{name}_is_null") for name in contract.columns],
    )


def _aggregate_windows(flags: DataFrame, contract: Contract) -> DataFrame:
    message_count = count("*")
    null_counts = [count_if(column(f"{name}_is_null")) for name in contract.columns]
    max_null_count = array_max(array(*null_counts))
    threshold = 100 if contract.max_null_pct is None else contract.max_null_pct
    window_start = add_hours(utc_midnight(col("window_day")), WINDOW_START_HOUR_UTC)
    return flags.groupBy(window_start.alias("window_start")).agg(
        message_count.alias("messages"),
        count_if("invalid").alias("invalid_messages"),
        count_if("dropped").alias("dropped_messages"),
        percentage(max_null_count, message_count).alias("worst_null_pct"),
        (~exceeds_percentage(max_null_count, message_count, threshold)).alias(
            "null_check_passed"
        ),
    )
