"""Helpers for building test data and inspecting output rows and files."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contractlake import Lake
from contractlake.sources.table import Table

YIELD_HEADER = "campana,lote,cultivo,rinde_kg_ha,superficie_ha,fecha_cosecha"
WEATHER_HEADER = "fecha,lote,temp_max,temp_min,precipitacion_mm,humedad_pct"

_COLUMN_TYPES = {
    "message_id": "bigint",
    "file_id": "bigint",
    "received_at": "timestamp",
}


def make_harvest(**overrides: str | None) -> dict:
    """Build a raw yield row from contract-compliant defaults and the given overrides."""
    defaults = ["2024", "A", "soja", "3000", "10", "2024-03-15"]
    return dict(zip(YIELD_HEADER.split(","), defaults)) | overrides


def make_reading(**overrides: str | None) -> dict:
    """Build a raw weather row from contract-compliant defaults and the given overrides."""
    defaults = ["2024-03-01", "A", "30", "15", "2", "60"]
    return dict(zip(WEATHER_HEADER.split(","), defaults)) | overrides


def make_reading_on_day(offset: int, **overrides: str | None) -> dict:
    """Build a raw weather row dated `offset` days after 2024-01-01."""
    return make_reading(fecha=str(day(offset)), **overrides)


def make_message(message_id: int, hours: float, row: dict) -> dict:
    return {"message_id": message_id, "received_at": timestamp_at(hours)} | row


def make_upload(
    file_id: int, dataset: str | None, content: str | None, hours: float = 0
) -> dict:
    metadata = {"file_id": file_id, "dataset": dataset, "file_name": "upload.csv"}
    return metadata | {"received_at": timestamp_at(hours), "content": content}


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def day(offset: int) -> date:
    """Return the date `offset` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset)


def make_df(
    rows: list[dict] | list[tuple], schema: StructType | str | None = None
) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema))


def make_arrow_table(
    rows: list[dict] | list[tuple], schema: StructType | str | None = None
) -> pa.Table:
    """Build an Arrow table. Without a schema, columns not in `_COLUMN_TYPES` default to string."""
    schema = schema or ", ".join(
        f"`{name}` {_COLUMN_TYPES.get(name, 'string')}" for name in rows[0]
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    arrow_table = df.toArrow()
    rows = zip(
        *[arrow_table[name].to_pylist() for name in columns or arrow_table.column_names]
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def get_file_mtimes(table: Table, subdir: str = "") -> dict[str, int]:
    """Map the table's Parquet file paths to their modification times in nanoseconds."""
    data_dir = Path(table.location.path, subdir)
    return {str(file): file.stat().st_mtime_ns for file in data_dir.rglob("*.parquet")}


def write_raw(lake: Lake, dataset: str, *lines: str) -> None:
    path = Path(lake.raw(dataset).path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def append_delivery_file(delivery_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = delivery_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
