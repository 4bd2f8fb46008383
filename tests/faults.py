"""Fault injection for testing the state a job leaves behind after a partial write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from contractlake.sources.table import Table


class InjectedFailure(RuntimeError):
    """An error raised deliberately by a test."""


@contextmanager
def stop_while_writing(layer: str, name: str) -> Iterator[None]:
    """Make each write to the given table fail after writing one row per partition."""
    original_write = Table._write

    def failing_write(table: Table, df: DataFrame, extent: str | None) -> None:
        if not table.location.path.endswith(f"/{layer}/{name}"):
            return original_write(table, df, extent)
        partition_cols = list(table.partition_columns())
        df = table.with_partition_columns(df)
        original_write(
            table,
            df.dropDuplicates(partition_cols) if partition_cols else df.limit(1),
            extent,
        )
        raise InjectedFailure(f"stopped while writing {layer} {name}")

    with patch.object(Table, "_write", failing_write):
        yield
