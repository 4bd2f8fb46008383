"""Check data timeliness against the contract's SLA.

The contract's freshness setting defines the periods: UTC days, or weeks starting on Monday. A
period's data is due when the period ends, and late once the allowed delay has passed.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    unix_date,
    unix_micros,
    when,
)

from contractlake.contracts import Contract
from contractlake.functions.clock import (
    MICROS_PER_HOUR,
    add_hours,
    hours_between,
    utc_day,
    utc_midnight,
)
from contractlake.functions.columns import column
from contractlake.functions.exact import truncating_divide
from contractlake.operators.combine import create_single_row_df, union_all
from contractlake.operators.ranking import interpolated_quantile, with_running_totals
from contractlake.operators.rules import ParsedTable
from contractlake.sources.scratch import materialize

# Period indexes start at the first Monday after the Unix epoch, in days since 1970-01-01.
_FIRST_MONDAY_EPOCH_DAY = 4


def freshness(
    df: DataFrame, contract: Contract, as_of: datetime, also_by: str | None = None
) -> DataFrame:
    """Return the latest date with data at `as_of` and the whole hours the next period is overdue.

    One row covers the whole table. With `also_by`, the same scan adds a row for each non-null
    value of that column. Future dates are ignored, and the check fails if there are no dates.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=UTC)
    parsed = ParsedTable(df, [contract.date_field])
    event_date = parsed.value(contract.date_field)
    latest_date = F.max(
        when(event_date <= as_of.astimezone(UTC).date(), event_date)
    ).alias("latest_date")
    if also_by is None:
        latest_df = parsed.rows.agg(latest_date)
    else:
        # Roll up each group into a null-keyed total row, which exists even for an empty table.
        per_group_df = union_all(
            [
                parsed.rows.groupBy(also_by).agg(latest_date),
                create_single_row_df(df.sparkSession),
            ]
        )
        exploded_df = per_group_df.withColumn(
            also_by, explode(array(also_by, lit(None)))
        )
        latest_df = exploded_df.groupBy(also_by).agg(
            F.max("latest_date").alias("latest_date")
        )

    next_due_at = add_hours(
        _period_end(col("latest_date"), contract), 24 * contract.period_days
    )
    delay_hours = floor(_overdue_hours(next_due_at, lit(as_of)))
    passed = (col("delay_hours") <= _max_delay_hours(contract)).eqNullSafe(True)
    return latest_df.withColumn("delay_hours", delay_hours).withColumn("passed", passed)


def delivery_delays(messages_df: DataFrame, contract: Contract) -> DataFrame:
    """Return total, undated and late message counts and delays in hours for each arrival date.

    Duplicate messages count once. The median is exact and does not require a day's data to fit in
    a single task.
    """
    parsed = ParsedTable(messages_df, [contract.date_field])
    due_at = _period_end(parsed.value(contract.date_field), contract)
    deduplicated_df = parsed.rows.select(
        "message_id",
        utc_day(col("received_at")).alias("received_day"),
        _overdue_hours(due_at, col("received_at")).alias("delay"),
    ).distinct()
    counts_df = deduplicated_df.groupBy("received_day", "delay").agg(
        count("*").alias("messages"), count("delay").alias("count")
    )
    is_late = col("delay") > _max_delay_hours(contract)
    return (
        with_running_totals(counts_df, ["received_day"], "delay")
        .groupBy("received_day")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(col("messages") - col("count")).alias("undated"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_messages"),
            interpolated_quantile("delay", 0.5).alias("median_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def cadence_compliance(
    messages_df: DataFrame, contract: Contract, also_by: str | None = None
) -> DataFrame:
    """Count the due periods that were delivered on time, delivered late or missed.

    A period is due if its start and deadline fall between the feed's first and last arrival. Its
    delivery time is the earliest arrival of any message dated within it. One row covers the whole
    feed, even if it is empty; `also_by` adds a row for each non-null value of that column. Missed
    periods are counted without being enumerated, so cost depends on message count, not time span.
    """
    parsed = ParsedTable(messages_df, [contract.date_field])
    sender = column(also_by) if also_by else lit(None).cast("string")
    event_period = _period_index(parsed.value(contract.date_field), contract)
    grouped = parsed.rows.groupBy(sender.alias("sender"), event_period.alias("period"))
    arrivals_df = materialize(
        grouped.agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last")
        )
    )
    period_micros = 24 * contract.period_days * MICROS_PER_HOUR
    max_delay_micros = _max_delay_hours(contract) * MICROS_PER_HOUR

    def to_offset_micros(timestamp: Column) -> Column:
        return unix_micros(timestamp) - 24 * _FIRST_MONDAY_EPOCH_DAY * MICROS_PER_HOUR

    def floor_to_periods(micros: Column) -> Column:
        return truncating_divide(
            micros - pmod(micros, lit(period_micros)), lit(period_micros)
        )

    first_due_period = arrivals_df.agg(
        -floor_to_periods(-to_offset_micros(F.min("first")))
    ).scalar()
    last_due_period = arrivals_df.agg(
        floor_to_periods(to_offset_micros(F.max("last")) - max_delay_micros) - 1
    ).scalar()
    is_due = col("period").between(first_due_period, last_due_period)
    # Roll up each sender into a null-keyed total row, which exists even for an empty feed.
    delivered_df = (
        union_all([arrivals_df, create_single_row_df(messages_df.sparkSession)])
        .withColumn("sender", explode(array("sender", lit(None))))
        .groupBy("sender", "period")
        .agg(
            (
                to_offset_micros(F.min("first"))
                <= (col("period") + 1) * period_micros + max_delay_micros
            ).alias("on_time")
        )
        .withColumn("on_time", when(is_due, col("on_time")))
    )
    due_count, on_time_count, late_count = (
        col(f"{status}_periods") for status in ("due", "on_time", "late")
    )
    return (
        delivered_df.groupBy("sender")
        .agg(
            count_if("on_time").alias("on_time_periods"),
            count_if(~col("on_time")).alias("late_periods"),
        )
        .withColumn(
            "due_periods", greatest(last_due_period - first_due_period + 1, lit(0))
        )
        .select(
            *([col("sender").alias(also_by)] if also_by else []),
            due_count,
            on_time_count,
            late_count,
            (due_count - on_time_count - late_count).alias("missed_periods"),
            (due_count == on_time_count).alias("passed"),
        )
    )


def _period_index(date: Column, contract: Contract) -> Column:
    return floor((unix_date(date) - _FIRST_MONDAY_EPOCH_DAY) / contract.period_days)


def _period_end(date: Column, contract: Contract) -> Column:
    next_period_start = (
        _period_index(date, contract) + 1
    ) * contract.period_days + _FIRST_MONDAY_EPOCH_DAY
    return utc_midnight(date_from_unix_date(next_period_start.cast("int")))


def _overdue_hours(due_at: Column, timestamp: Column) -> Column:
    hours = hours_between(due_at, timestamp)
    return when(hours < 0, 0.0).otherwise(hours)


def _max_delay_hours(contract: Contract) -> int:
    if contract.max_delay_hours is None:
        raise ValueError(f"The {contract.name} contract sets no sla.max_delay_hours")
    return contract.max_delay_hours
