"""Detect silences: gaps in a lot's messages that exceed its delivery SLA."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    lead,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contractlake.functions.clock import hours_between, utc_day
from contractlake.functions.parsing import null_if_empty
from contractlake.operators.combine import union_all
from contractlake.sources.lake import Lake
from contractlake.sources.merge import delete_and_insert
from contractlake.sources.partitions import list_partition_values
from contractlake.sources.scratch import staged
from contractlake.sources.table import Table, period_column_name
from contractlake.streaming.runner import start_stream

ACTIVITY_SCHEMA = "lote string, first_seen timestamp, last_seen timestamp"
SILENCE_SCHEMA = (
    "lote string, silent_from timestamp, resumed_at timestamp, silent_hours double"
)

_SILENCE_KEY = ["lote", "silent_from"]


def stream_silences(
    lake: Lake, dataset: str, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per silence longer than the contract's period plus its allowed delay.

    A late message can shorten, split or remove a silence, but only one that ends after it. A batch
    therefore skips daily partitions before its oldest message and rewrites only those it changes.
    A separate activity table tracks when each lot was first and last seen.
    """
    contract = lake.contract(dataset)
    sla_hours = 24 * contract.period_days + (contract.max_delay_hours or 0)
    activity = lake.table(
        "reports", f"{dataset}_seen", StructType.fromDDL(ACTIVITY_SCHEMA)
    )

    def process_batch(batch_df: DataFrame) -> None:
        with staged(_extract_heartbeats(batch_df)) as heartbeats:
            _update_silences(
                heartbeats, activity, silences_table(lake, dataset), sla_hours
            )

    return start_stream(lake, f"{dataset}_silences", messages, process_batch, interval)


def silences_table(lake: Lake, dataset: str) -> Table:
    """Return the silences table, partitioned by end date.

    An ongoing silence has a null `resumed_at` and is measured up to the feed's latest message.
    """
    return Table(
        lake.folder("reports", f"{dataset}_silences"),
        StructType.fromDDL(SILENCE_SCHEMA),
        partition_by=(period_column_name("resumed_at", "day"),),
        sort_by=("lote",),
        dated_by="resumed_at",
    )


def _extract_heartbeats(messages: DataFrame) -> DataFrame:
    """Keep only each lot's first and last arrival per day, since no silence fits within a day."""
    lot = null_if_empty(col("lote")).alias("lote")
    received_at = col("received_at")
    bounds = array_distinct(array(F.min(received_at), F.max(received_at))).alias("ends")
    daily = (
        messages.filter(received_at.isNotNull())
        .groupBy(lot, utc_day(received_at))
        .agg(bounds)
    )
    return daily.select("lote", explode("ends").alias("heard_at"))


def _update_silences(
    heartbeats: DataFrame, activity: Table, silences: Table, sla_hours: int
) -> None:
    """Merge silences by key before updating `activity`, so a failed batch is safe to replay."""
    min_day = heartbeats.agg(F.min(utc_day(col("heard_at"))).cast("string")).first()[0]
    if min_day is None:
        return
    activity.finish_rewrites()
    silences.finish_rewrites()
    partitions = [
        (day,)
        for day in list_partition_values(silences.location)
        if day is None or day >= min_day
    ]
    stored = silences.read_partitions(partitions)
    previous_activity = activity.read_declared()
    updated_activity = (
        previous_activity.union(heartbeats.select("lote", "heard_at", "heard_at"))
        .groupBy("lote")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    is_open = col("resumed_at").isNull()
    with staged(
        _find_heartbeats_in_gaps(heartbeats, stored.filter(~is_open), previous_activity)
    ) as gap_heartbeats:
        gaps = union_all(
            [_split_gaps(gap_heartbeats), _ongoing_silences(updated_activity)]
        )
        with staged(gaps.filter(col("silent_hours") > sla_hours)) as incoming:
            changed_keys = union_all(
                df.select(*_SILENCE_KEY)
                for df in (gap_heartbeats, incoming, stored[is_open])
            )
            delete_and_insert(
                silences,
                stored,
                stored.join(changed_keys, _SILENCE_KEY, "left_semi"),
                _SILENCE_KEY,
                incoming,
            )
    activity.rewrite(updated_activity)


def _find_heartbeats_in_gaps(
    heartbeats: DataFrame, closed_gaps: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return heartbeats inside a gap, with its bounds. Leading and trailing gaps are open-ended."""
    heartbeats = heartbeats.dropna(subset="lote")
    heard_at = col("heard_at")
    in_closed_gaps = heartbeats.join(closed_gaps, "lote").filter(
        "silent_from < heard_at AND heard_at < resumed_at"
    )
    outside_seen_range = heartbeats.join(activity, "lote", "left").filter(
        "first_seen IS NULL OR heard_at < first_seen OR last_seen < heard_at"
    )
    bounds = {
        "silent_from": when(heard_at > col("last_seen"), col("last_seen")),
        "resumed_at": when(heard_at < col("first_seen"), col("first_seen")),
    }
    gaps = [in_closed_gaps, outside_seen_range.withColumns(bounds)]
    return union_all(df.select("lote", *bounds, heard_at) for df in gaps)


def _split_gaps(gap_heartbeats: DataFrame) -> DataFrame:
    """Split each gap into intervals at the heartbeats it contains."""
    times = explode(array_compact(array("silent_from", "heard_at", "resumed_at")))
    boundaries = gap_heartbeats.select(*_SILENCE_KEY, times).toDF(
        "lote", "gap", "silent_from"
    )
    next_time = lead("silent_from").over(
        Window.partitionBy("lote", "gap").orderBy("silent_from")
    )
    gaps = boundaries.select(*_SILENCE_KEY, next_time.alias("resumed_at"))
    return gaps.withColumn(
        "silent_hours", hours_between(gaps.silent_from, gaps.resumed_at)
    )


def _ongoing_silences(activity: DataFrame) -> DataFrame:
    # Messages with a null lot are not heartbeats, but still advance the feed's latest timestamp.
    hours = hours_between(col("last_seen"), activity.agg(F.max("last_seen")).scalar())
    lots = activity.filter(col("lote").isNotNull())
    return lots.select(
        "lote", col("last_seen").alias("silent_from"), hours.alias("silent_hours")
    )
