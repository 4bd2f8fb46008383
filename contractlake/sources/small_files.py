"""Arrow-based Parquet I/O for tables with many small partitions on a local or mounted file system.

Without its native library, Hadoop spawns a `chmod` process for every file and folder it creates
there, which takes far longer than writing one lot's rows. Spark therefore shuffles and sorts as
usual, and each task writes its own rows with Arrow. Spark's per-file reader setup also costs more
than reading one lot's rows, so tasks read with Arrow too when there are many files.
"""

import os
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial, reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from contractlake.functions.columns import column
from contractlake.sources import partitions
from contractlake.sources.files import Location
from contractlake.sources.partitions import (
    validate_partition_value,
    folder_name,
    parse_partition_value,
)

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(partitions)

# Types and codecs that round-trip unchanged when written by Arrow and read by Spark.
_SUPPORTED_TYPES = {
    "boolean",
    "int",
    "bigint",
    "float",
    "double",
    "string",
    "date",
    "timestamp",
}
_SUPPORTED_CODECS = {"snappy", "gzip", "zstd", "none"}

_BATCHES_PER_ROW_GROUP = 50
_BATCH_ROWS = 10_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Below this file count, Python worker startup costs more than reading with Arrow saves.
MANY_FILES_THRESHOLD = 500

# Spark sets this key on files whose early dates use the Julian calendar. Arrow does not rebase them.
_LEGACY_DATETIME_KEY = b"org.apache.spark.legacyDateTime"


def can_write(rows: DataFrame, layout: Sequence[str], target: Location) -> bool:
    """Return whether `write_folders` can access `target` and write `rows` as Spark would."""
    return (
        target.absolute.local_path is not None
        and set(layout) < set(rows.columns)
        and all(dtype in _SUPPORTED_TYPES for _, dtype in rows.dtypes)
        and _get_codec(rows) in _SUPPORTED_CODECS
        and int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")) <= 0
    )


def write_folders(rows: DataFrame, layout: Sequence[str], target: Location) -> None:
    """Write `rows`, partitioned by the `layout` columns, to a new folder that has no readers yet.

    Rows must be sorted by `layout` within each task. A retried task writes the same files under the
    same names, so retries do not create duplicates.
    """
    partition_exprs = [validate_partition_value(name) for name in layout]
    data_exprs = [column(name) for name in rows.columns if name not in layout]
    output_df = rows.withColumns(
        {name: column(name).cast("string") for name in layout}
    ).select(
        *[
            coalesce(expr, lit("")).alias(name)
            for name, expr in zip(layout, partition_exprs)
        ],
        *data_exprs,
    )
    root = target.absolute.local_path
    write = partial(
        _write_task, root, tuple(layout), str(uuid.uuid4()), _get_codec(rows)
    )
    has_string_cols = any(
        dtype == "string" for name, dtype in rows.dtypes if name not in layout
    )
    with nullcontext() if has_string_cols else _batches_by_row_count(rows.sparkSession):
        output_df.mapInArrow(write, "files bigint").collect()


def read_folders(
    root: Location,
    layout: Sequence[str],
    locations: Iterable[Location],
    reader: DataFrameReader,
    all_columns: bool,
) -> DataFrame | None:
    """Read `locations` with Arrow as `reader` would, or return None to fall back to `reader`."""
    spark, base = root.spark, root.absolute.local_path
    if base is None:
        return None
    paths = (
        os.path.normpath(location.local_path or location.absolute.local_path)
        for location in locations
    )
    relative_paths = (path.removeprefix(base) for path in paths)
    files = sorted(
        file
        for folder in relative_paths
        for file in _list_data_files(base, folder, len(layout))
    )
    if len(files) < MANY_FILES_THRESHOLD:
        return None
    files_df, sample_files = _distribute_files(spark, files), files[:1]
    if all_columns:
        schema_samples = files_df.mapInArrow(
            partial(_first_file_per_schema, base), "file string"
        ).collect()
        sample_files = [file for (file,) in schema_samples]
    sample_df = reader.parquet(
        *[Location(spark, f"file:{base}{file}").pattern for file in sample_files]
    )
    data_df = sample_df.drop(*layout)
    has_supported_types = all(dtype in _SUPPORTED_TYPES for _, dtype in data_df.dtypes)
    if not has_supported_types or _LEGACY_DATETIME_KEY in (
        pq.read_metadata(base + files[0]).metadata or {}
    ):
        return None
    schema = StructType(
        [*data_df.schema, *(StructField(name, StringType()) for name in layout)]
    )
    return files_df.mapInArrow(
        partial(_read_task, base, to_arrow_schema(schema)), schema
    )


@contextmanager
def _batches_by_row_count(spark: SparkSession) -> Iterator[None]:
    """Skip the per-row Arrow batch size check for tasks submitted from this thread.

    The row limit is enough for bounded-width rows. A byte limit set on the session still applies.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_CONF)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > 0:
        sc.setLocalProperty(_BATCH_BYTES_CONF, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_CONF, previous_limit)


def _list_data_files(base: str, folder: str, partition_depth: int) -> Iterator[str]:
    """Yield the data files in leaf partitions at or under `folder`, as paths relative to `base`."""
    is_leaf = folder.count("/") == partition_depth
    for entry in list(os.scandir(base + folder)):
        name = entry.name
        if (
            name[0] == "."
            or (name[0] == "_" and "=" not in name)
            or name.endswith("._COPYING_")
        ):
            continue
        if is_leaf and entry.is_file():
            yield f"{folder}/{name}"
        elif not is_leaf and "=" in name and entry.is_dir():
            yield from _list_data_files(base, f"{folder}/{name}", partition_depth)


def _distribute_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Distribute file paths across tasks. An RDD has no size estimate, so Spark assumes it is large."""
    sc = spark.sparkContext
    num_waves = -(-len(files) // (1000 * sc.defaultParallelism))
    files_rdd = sc.parallelize(list(zip(files)), num_waves * sc.defaultParallelism)
    return spark.createDataFrame(files_rdd, "file string")


def _open_parquet_files(
    base: str, names: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, pq.ParquetFile]]:
    for name in (name for batch in names for name in batch["file"].to_pylist()):
        with pa.OSFile(base + name) as source:
            if source.size():
                yield name, pq.ParquetFile(source, coerce_int96_timestamp_unit="us")


def _first_file_per_schema(
    base: str, names: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_schemas = []
    for name, file in _open_parquet_files(base, names):
        if (schema := file.schema_arrow) not in seen_schemas:
            seen_schemas.append(schema)
            yield pa.record_batch({"file": [name]})


def _read_task(
    base: str, schema: pa.Schema, names: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fields = [(field.name.lower(), field.type) for field in schema]
    buffer = []
    buffered_rows = 0
    for name, file in _open_parquet_files(base, names):
        if _LEGACY_DATETIME_KEY in (file.metadata.metadata or {}):
            raise ValueError(
                f"{base}{name} has legacy dates, unlike the table's other files"
            )
        partition_values = [
            pa.scalar(parse_partition_value(part), pa.string())
            for part in name.split("/")[1:-1]
        ]
        for batch in file.iter_batches(_BATCH_ROWS, use_threads=False):
            columns_by_name, num_rows = dict(
                zip(map(str.lower, batch.schema.names), batch.columns)
            ), len(batch)
            columns = [
                (
                    columns_by_name[field_name]
                    if field_name in columns_by_name
                    else pa.nulls(num_rows, dtype)
                )
                for field_name, dtype in fields[: -len(partition_values)]
            ]
            columns += [pa.repeat(value, num_rows) for value in partition_values]
            buffer.append(pa.RecordBatch.from_arrays(columns, schema=schema))
            buffered_rows += num_rows
            if buffered_rows >= _BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _write_task(
    root: str,
    layout: tuple[str, ...],
    write_id: str,
    codec: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    task_context, file_count = TaskContext.get(), 0
    for partition, slices in groupby(
        _split_by_partition(batches, len(layout)), itemgetter(0)
    ):
        folder = os.path.join(root, *map(folder_name, layout, partition))
        os.makedirs(folder, exist_ok=True)
        name = f"part-{task_context.partitionId():05}-{write_id}.c{file_count:03}.{codec}.parquet"
        temp_path = f"{folder}/.{name}.{task_context.taskAttemptId()}"
        _write_file(temp_path, map(itemgetter(1), slices), codec)
        os.rename(temp_path, f"{folder}/{name}")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], partition_depth: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (partition values, data columns) for each run of rows in the same partition.

    The first `partition_depth` columns of each batch are the partition columns.
    """
    for batch in filter(len, batches):
        keys, data = batch.columns[:partition_depth], batch.select(
            range(partition_depth, batch.num_columns)
        )
        is_boundary = reduce(pc.or_, [pc.not_equal(key[1:], key[:-1]) for key in keys])
        starts = [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
        ]
        for start, end in pairwise([*starts, len(batch)]):
            yield tuple(key[start].as_py() for key in keys), data[start:end]


def _write_file(path: str, batches: Iterator[pa.RecordBatch], codec: str) -> None:
    row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))
    with (
        open(path, "wb") as file,
        pq.ParquetWriter(
            file, row_group[0].schema, compression=codec, store_schema=False
        ) as writer,
    ):
        while row_group:
            writer.write_table(pa.Table.from_batches(row_group))
            row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))


def _get_codec(rows: DataFrame) -> str:
    return rows.sparkSession.conf.get("spark.sql.parquet.compression.codec").lower()
