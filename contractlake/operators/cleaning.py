"""Cast, filter and deduplicate rows according to their contract.

Deduplication uses an aggregation rather than a window by default. Partial aggregation then removes
duplicates before the shuffle, so even a heavily skewed key shuffles only one row per task.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    nanvl,
    shiftleft,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import LongType, StructField, TimestampType

from contractlake.contracts import Contract
from contractlake.functions.columns import (
    any_of,
    column,
    join_with_commas,
    matching_labels,
    build_struct,
    unique_column_name,
)
from contractlake.operators.rules import ParsedTable

# Message metadata added to a raw row. Messages with the same ID are exact duplicates.
ENVELOPE_FIELDS = (
    StructField("message_id", LongType()),
    StructField("received_at", TimestampType()),
)

# Sort key for message arrival order; greater values mean a later arrival.
ARRIVAL_ORDER_COLUMNS = ("received_at", "message_id")


def clean(
    df: DataFrame,
    contract: Contract,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one valid, typed row per unique key. Invalid rows are dropped before deduplication.

    Instead of shuffling and sorting the result, callers can pass `repartition_fn` (applied to the
    valid rows) and `sort_columns`, so that `deduplicate` reuses the same shuffle and sort.
    """
    valid_df = filter_valid_rows(df, contract)
    return deduplicate(
        repartition_fn(valid_df) if repartition_fn else valid_df, contract, sort_columns
    )


def filter_valid_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Return the rows that pass all drop rules, cast to the contract's types.

    Invalid values become null, and undeclared columns are preserved.
    """
    parsed = ParsedTable(df, contract.fields)
    should_drop = any_of(rule.broken for rule in parsed.drop_rules(contract))
    return parsed.rows.filter(~should_drop).select(*parsed.typed_columns())


def with_drop_reason(df: DataFrame, contract: Contract) -> DataFrame:
    """Add `failed_column` and `reason` for each raw row's first failed drop rule; null if valid."""
    parsed = ParsedTable(df, contract.fields)
    violations = [
        when(rule.broken, build_struct(failed_column=rule.column, reason=rule.name))
        for rule in parsed.drop_rules(contract)
    ]
    first_violation = coalesce(
        *violations, lit(None).cast("struct<failed_column: string, reason: string>")
    )
    return parsed.rows.withColumn("_fault", first_violation).select(
        *map(column, parsed.columns), "_fault.*"
    )


def with_rule_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Add `reasons` to each raw row: its sorted violations as `rule:column`, or null if none."""
    parsed = ParsedTable(df, contract.fields)
    rules = parsed.row_rules() + parsed.date_range_rules(contract.date_range)
    violations = {f"{rule.name}:{rule.column}": rule.broken for rule in rules}
    reasons = when(
        any_of(violations.values()),
        join_with_commas(matching_labels(sorted(violations.items()))),
    )
    return parsed.rows.select(*map(column, parsed.columns), reasons.alias("reasons"))


def deduplicate(
    df: DataFrame, contract: Contract, sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep one typed row per unique key, ranked by `best_row_struct` regardless of input order.

    Deduplication is sort-based. `sort_columns` must be functionally dependent on the unique key.
    Pass it only if the input is already partitioned so that no task has too many duplicates.
    """
    if not contract.unique_keys:
        return df
    keys = list(dict.fromkeys([*sort_columns, *contract.unique_keys]))
    value_columns = [name for name in contract.value_columns if name in df.columns]
    extra_columns = [
        name for name in df.columns if name not in contract.columns and name not in keys
    ]
    if sort_columns and len(keys) > 1 and dict(df.dtypes)[keys[-1]] == "date":
        return _deduplicate_by_window(df, keys, value_columns, extra_columns)
    best_row = best_row_struct(df, value_columns, tie_breakers=extra_columns)
    return _deduplicate_by_aggregation(df, keys, best_row, in_order=bool(sort_columns))


def get_latest_per_key(messages_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently received message for each key."""
    value_columns = [
        name
        for name in messages_df.columns
        if name not in (*keys, *ARRIVAL_ORDER_COLUMNS)
    ]
    return _deduplicate_by_aggregation(
        messages_df,
        keys,
        F.max(struct(*ARRIVAL_ORDER_COLUMNS, *map(column, value_columns))),
    )


def best_row_struct(
    df: DataFrame,
    columns: Sequence[str],
    tie_breakers: Sequence[str] = (),
    among: Column | None = None,
) -> Column:
    """Build an aggregate returning `columns` and `tie_breakers` of a group's best row as a struct.

    Rows are ranked by fewest nulls in `columns`, then by each value ascending with nulls last. If
    `among` is given, only rows matching it are considered, and the struct is null if none match.
    """
    names = [*columns, *tie_breakers]
    # Parsed numbers are never NaN, and NaN sorts last, so it is a safe sentinel for null.
    double_columns = {
        name for name, dtype in df.dtypes if dtype == "double" and name in columns
    }
    sort_keys = [_null_count(columns).alias("_nulls")]
    for index, name in enumerate(names):
        if name in double_columns:
            sort_keys.append(coalesce(column(name), lit(math.nan)).alias(name))
        else:
            sort_keys += [column(name).isNull().alias(f"_null_{index}"), column(name)]
    best_row = F.min(
        struct(*sort_keys) if among is None else when(among, struct(*sort_keys))
    )
    values = [
        nanvl(best_row[name], lit(None)) if name in double_columns else best_row[name]
        for name in names
    ]
    return when(best_row.isNotNull(), build_struct(**dict(zip(names, values))))


def group_by_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys`, with a sort prefix that speeds up min/max aggregation over structs.

    Spark uses sort-based aggregation for structs, and only the first eight bytes compare cheaply.
    The leading grouping column is therefore a long that is nearly unique per key: a hash of the
    non-date keys, followed by the epoch day. It also clusters a lot's rows, which improves shuffle
    compression.
    """
    date_keys = [name for name, dtype in df.dtypes if dtype == "date" and name in keys]
    key_hash = F.hash(lit(0), *[column(name) for name in keys if name not in date_keys])
    epoch_days = [unix_date(column(name)) for name in date_keys]
    sort_prefix = sum(epoch_days, shiftleft(key_hash.cast("long"), 24))
    return df.groupBy(sort_prefix.alias("_position"), *map(column, keys))


def _null_count(columns: Sequence[str]) -> Column:
    return sum((column(name).isNull().cast("int") for name in columns), lit(0))


def _deduplicate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Select the same rows as `best_row_struct` in one window pass. The last key must be a date.

    Rows are sorted by date and rank, and a row is kept if its date differs from the previous row's.
    An aggregation would build and copy a struct twice per key, although most keys have one row.
    """
    *partition_keys, date_key = map(column, keys)
    sort_keys = [column(name).asc_nulls_last() for name in (*columns, *tie_breakers)]
    window = Window.partitionBy(*partition_keys).orderBy(
        date_key, _null_count(columns), *sort_keys
    )
    # Map null dates to an out-of-range sentinel, so lag is null only on a partition's first row.
    epoch_day = coalesce(unix_date(date_key).cast("long"), lit(2**32))
    prev_day_column = unique_column_name(df, "before")
    lagged_df = df.withColumn(prev_day_column, lag(epoch_day).over(window))
    return lagged_df.filter(~epoch_day.eqNullSafe(col(prev_day_column))).drop(
        prev_day_column
    )


def _deduplicate_by_aggregation(
    df: DataFrame, keys: Sequence[str], agg_expr: Column, in_order: bool = False
) -> DataFrame:
    grouped = df.groupBy(*map(column, keys)) if in_order else group_by_key(df, keys)
    deduplicated_df = grouped.agg(agg_expr.alias("_winner"))
    return deduplicated_df.select(*map(column, keys), "_winner.*").select(
        *map(column, df.columns)
    )
