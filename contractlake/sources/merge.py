"""Merge operations that update a table while rewriting as few files as possible.

Only partitions that incoming rows belong to are read. Of those, only partitions with updated or
deleted rows are rewritten, writing each retained row once; the others get an appended file. All
operations are idempotent, even when retried after a partial failure.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from contractlake.functions.columns import column
from contractlake.operators import sieve
from contractlake.operators.cleaning import (
    ARRIVAL_ORDER_COLUMNS,
    ENVELOPE_FIELDS,
    get_latest_per_key,
)
from contractlake.operators.combine import join_null_safe, union_all
from contractlake.operators.sieve import split_by_bloom_filter
from contractlake.sources.partitions import in_partitions
from contractlake.sources.scratch import staged
from contractlake.sources.table import FILE_NUMBER, Table


def upsert(table: Table, messages: DataFrame, keys: Sequence[str]) -> None:
    """Upsert the latest message for each key, unless the existing row arrived later.

    Arrival time and message ID are stored with each row, so messages can be processed out of order.
    Rows that did not come from a message have nulls there, so any matching message replaces them.
    """
    if not keys or not table.is_placed_by(keys):
        raise ValueError(
            f"Merging into {table.location.path} needs a key that fixes the partition"
        )
    latest = table.with_partition_columns(get_latest_per_key(messages, keys))
    if table.is_new():
        table.append(latest)
        return
    with staged(latest) as incoming:
        existing = _read_affected_partitions(_with_envelope(table), incoming)
        candidates = _find_match_candidates(table, existing, incoming, keys)
        versions = candidates.select(
            *map(column, keys), struct(*ARRIVAL_ORDER_COLUMNS).alias("_stored")
        )
        is_new = col("_stored").isNull()
        upserts = join_null_safe(incoming, versions, keys, "left").filter(
            is_new | (struct(*ARRIVAL_ORDER_COLUMNS) > col("_stored"))
        )
        with staged(
            upserts.withColumn("_displaces", ~is_new).drop("_stored")
        ) as changes:
            updates = changes.filter("_displaces")
            delete_and_insert(
                table, existing, updates, keys, changes.drop("_displaces")
            )


def read_with_envelope(table: Table) -> DataFrame:
    """Read the declared columns plus the `message_id` and `received_at` written by `upsert`."""
    return _with_envelope(table).read_declared()


def replace_groups(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Replace each group of existing rows whose `keys` occur in `rows`, leaving others unchanged.

    When `keys` are the partition columns, this is Spark's dynamic partition overwrite.
    """
    if set(keys) == set(table.partition_columns()) or table.is_new():
        table.overwrite_partitions(rows)
        return
    if not keys:
        table.overwrite(rows)
        return
    with staged(table.with_partition_columns(rows.drop(FILE_NUMBER))) as incoming:
        if table.is_placed_by(keys):
            existing = _read_affected_partitions(table, incoming)
        else:
            # Scan the full table: a group can span any partitions, e.g. a lot spans every month.
            table.finish_rewrites()
            existing = table.read(all_columns=True)
        group_keys = incoming.select(*map(column, keys)).distinct()
        to_delete, retained = (
            join_null_safe(existing, group_keys, keys, how) for how in ("semi", "anti")
        )
        _write_changes(table, incoming, to_delete, retained)


def replace_where_in(
    table: Table, rows: DataFrame, column_name: str, values: Collection[str]
) -> None:
    """Replace all rows whose `column_name` is in `values` (e.g. a set of seasons) with `rows`."""
    if table.is_new():
        table.append(rows)
        return
    table.finish_rewrites()
    with staged(table.with_partition_columns(rows)) as incoming:
        to_delete, retained = table.read_where(column_name, values), None
        if column_name not in table.partition_columns():
            retained = table.read(all_columns=True).filter(
                ~in_partitions([column_name], [(v,) for v in values])
            )
        _write_changes(table, incoming, to_delete, retained)


def delete_and_insert(
    table: Table,
    existing: DataFrame,
    to_delete: DataFrame,
    keys: Sequence[str],
    incoming: DataFrame,
) -> None:
    """Delete the rows that match `to_delete` on `keys`, and insert `incoming`.

    `existing` must hold all rows of the affected partitions, read after pending rewrites finished.
    `incoming` must not read from the table. For large files, only deletion candidates are shuffled.
    """
    delete_keys = to_delete.select(*map(column, keys)).distinct()
    passthrough = None
    candidates, unmatched = split_by_bloom_filter(existing, delete_keys, keys)
    if (is_large := table.in_large_file(existing)) is not None:
        passthrough, unmatched = (
            split_by_bloom_filter(existing.filter(condition), delete_keys, keys)[1]
            for condition in (is_large, ~is_large)
        )
    retained = union_all(
        [unmatched, join_null_safe(candidates, delete_keys, keys, "left_anti")]
    )
    _write_changes(table, incoming, to_delete, retained, passthrough)


def insert_new(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table.

    Keys must be unique within `rows`. A redelivered key must map to the same partition and, if the
    table is dated by arrival, have the same `received_at`, since only that time range is searched.
    """
    if table.is_new():
        table.append(rows)
        return
    with staged(table.with_partition_columns(rows)) as incoming:
        existing = _read_affected_partitions(table, incoming, all_columns=False)
        if table.dated_by == "received_at":
            received_at = col("received_at")
            bounds = incoming.agg(
                *[unix_micros(agg_fn(received_at)) for agg_fn in (F.min, F.max)]
            ).first()
            start, end = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
            existing = existing.filter(
                received_at.between(start, end) | received_at.isNull()
            )
        table.append(
            join_null_safe(
                incoming, existing.select(*map(column, keys)), keys, "left_anti"
            )
        )


def _with_envelope(table: Table) -> Table:
    return replace(table, schema=StructType([*table.schema, *ENVELOPE_FIELDS]))


def _read_affected_partitions(
    table: Table, incoming: DataFrame, all_columns: bool = True
) -> DataFrame:
    """Finish pending rewrites, then read the partitions that the incoming rows belong to."""
    table.finish_rewrites()
    return table.read_partitions(table.partitions_of(incoming), all_columns=all_columns)


def _find_match_candidates(
    table: Table, existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows that may share a key with an incoming row.

    Most messages tend to be for new periods and would saturate the Bloom filter. A partition with
    at least as many incoming as existing rows therefore bypasses the filter and is returned in full.
    """
    partition_cols = table.partition_columns()
    if (
        not partition_cols
        or table.is_by_series()
        or incoming.count() <= sieve.BLOOM_FILTER_WORDS
    ):
        return split_by_bloom_filter(existing, incoming, keys)[0]
    partition_exprs = list(map(column, partition_cols))
    signed_inputs = (incoming, 1), (existing, -1)
    signed_rows = union_all(
        df.select(*partition_exprs, lit(sign).alias("_sign"))
        for df, sign in signed_inputs
    )
    count_diffs = signed_rows.groupBy(*partition_exprs).agg(
        F.sum("_sign").alias("_surplus")
    )
    bypass_filter = in_partitions(
        partition_cols, table.partitions_of(count_diffs.filter(col("_surplus") >= 0))
    )
    candidates, _ = split_by_bloom_filter(
        existing.filter(~bypass_filter), incoming.filter(~bypass_filter), keys
    )
    return union_all([existing.filter(bypass_filter), candidates])


def _write_changes(
    table: Table,
    incoming: DataFrame,
    to_delete: DataFrame,
    retained: DataFrame | None,
    passthrough: DataFrame | None = None,
) -> None:
    """Write `incoming`, rewriting the partitions of `to_delete` and appending to the others.

    Both happen in a single rewrite, so a failure cannot delete a row without writing its
    replacement. `passthrough` holds additional retained rows that do not need a shuffle.
    """
    if partitions_to_rewrite := table.partitions_of(to_delete):
        needs_rewrite = in_partitions(table.partition_columns(), partitions_to_rewrite)
        incoming = table.with_partition_columns(incoming)
        additional_dfs = [
            incoming.filter(~needs_rewrite),
            *([] if retained is None else [retained.filter(needs_rewrite)]),
        ]
        if passthrough is not None:
            passthrough = union_all(
                [incoming.limit(0), passthrough.filter(needs_rewrite)]
            )
        table.rewrite_partitions(
            partitions_to_rewrite,
            incoming.filter(needs_rewrite),
            union_all(additional_dfs),
            passthrough,
        )
    elif not incoming.isEmpty():
        table.append(incoming)
