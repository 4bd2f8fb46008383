"""Helpers for comparing query results with DuckDB reference SQL and inspecting query plans."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from contractlake.sources import small_files


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of `sql`.

    Row order is ignored, and floats are compared with a small tolerance.
    """
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the block and assert that it scales."""
    plans = []
    write_parquet = DataFrameWriter.parquet
    write_folders = small_files.write_folders

    def checked_write_parquet(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(get_executed_plan(writer._df))
        assert_plan_scales(writer._df)
        write_parquet(writer, *args, **kwargs)

    def checked_write_folders(df: DataFrame, *args: object) -> None:
        plans.append(get_executed_plan(df))
        assert_plan_scales(df)
        write_folders(df, *args)

    with (
        patch.object(DataFrameWriter, "parquet", checked_write_parquet),
        patch.object(small_files, "write_folders", checked_write_folders),
    ):
        yield plans


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_executed_plan(df)
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
