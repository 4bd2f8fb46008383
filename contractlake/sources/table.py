"""A lake table, stored as a plain directory of Parquet files that any engine can read.

Reads and writes use native Spark I/O, except for `small_files`. Stored files are only ever deleted
by a Spark overwrite. A table supports one writer at a time.
"""

import json
import secrets
from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from contractlake.functions.clock import PERIODS, format_period, utc_day
from contractlake.functions.columns import column
from contractlake.operators.combine import create_empty_df, union_all
from contractlake.operators.skew import ROWS_PER_TASK
from contractlake.session import settings, run_concurrently
from contractlake.sources import partitions as folders
from contractlake.sources import small_files
from contractlake.sources.files import PARQUET_OPTIONS, Location, UniqueFolder
from contractlake.sources.local_disk import direct_writer_options
from contractlake.sources.partitions import Partition, discover_partition_columns
from contractlake.sources.scratch import materialize

# Optional column that assigns each row to a file within its partition. Dropped before writing.
FILE_NUMBER = "_file_number"

# Files of at least this size are rewritten without a shuffle; smaller ones are shuffled together.
LARGE_FILE_BYTES = 256 * 1024

# A Parquet split of this size holds a few million rows, which a task can sort without spilling.
_SORTABLE_SPLIT = {"spark.sql.files.maxPartitionBytes": "16m"}

# Spark's partition overwrite modes: replace the whole table, or only the incoming partitions.
_WHOLE, _PARTITIONS = "static", "dynamic"

# Like `_PARTITIONS`, for writes that are likely to cover every stored lot, such as reruns.
_RERUN_MARKER = "rerun"

_LABEL, _SUCCESS = "_LABEL", "_SUCCESS"

# Rewrite marker files: rewrite in progress; manifest of replaced partitions; old files deleted.
_PENDING = "_PENDING"
_COVERED = "_COVERED"
_OVERWRITTEN = "_OVERWRITTEN"


def partition_discovery_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that configures partition discovery.

    Type inference is disabled so that lot 007 is not read as 7. Listing uses a few tasks per
    core; Spark's default of one task per directory takes ten times as long.
    """
    num_tasks = max(
        2 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return settings(
        spark,
        {
            "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        },
    )


def period_column_name(date_col: str, period: str) -> str:
    """Return the name of the partition column for the year, month or day of `date_col`."""
    return f"{date_col}_{period}"


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a declared schema. Undeclared columns are also stored and read.

    Attributes:
        partition_by: Partition columns for a new table; one with data keeps its partitioning.
            May include a period column derived from `dated_by` (see `period_column_name`).
        sort_by: Sort order within each file, which enables data skipping.
        dated_by: The date or timestamp column that gives a row's date. Timestamps use UTC.
        daily_series: Columns that identify a time series with at most one row per day.
        expected_rows: Estimated row count of the next write, if known. Only sizes the shuffle.
    """

    location: Location
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    dated_by: str | None = None
    daily_series: tuple[str, ...] = ()
    expected_rows: int = 0

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def is_new(self) -> bool:
        """Return whether no data files have been written yet."""
        return (
            discover_partition_columns(self.location) is None
            and not self._unfinished_rewrites()
        )

    def partition_columns(self) -> tuple[str, ...]:
        discovered_cols = discover_partition_columns(self.location)
        return self.partition_by if discovered_cols is None else discovered_cols

    def with_partition_columns(self, df: DataFrame) -> DataFrame:
        """Add any missing year, month or day partition columns, derived from `dated_by`."""
        for name in self.partition_columns():
            if name in self._periods and name not in df.columns:
                day = column(self.dated_by)
                if self.schema[self.dated_by].dataType.typeName() == "timestamp":
                    day = utc_day(day)
                df = df.withColumn(name, format_period(day, self._periods[name]))
        return df

    def is_placed_by(self, keys: Collection[str]) -> bool:
        """Return whether rows with the same `keys` always belong to the same partition."""
        partition_cols = self.partition_columns()
        return all(
            (self.dated_by if c in self._periods else c) in keys for c in partition_cols
        )

    def is_by_series(self) -> bool:
        """Return whether the table is partitioned by daily series, giving many small files."""
        return bool(self.daily_series) and set(self.daily_series) <= set(
            self.partition_columns()
        )

    def read(self, *, all_columns: bool = False) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it has no data.

        Undeclared columns are inferred from one file. Set `all_columns` to merge the schemas of
        all files, which is required for jobs that rewrite rows.
        """
        return self._read([self.location], self.spark.read, all_columns)

    def read_declared(self) -> DataFrame:
        """Just the declared columns, which takes no look at any file's own schema."""
        df = self._read([self.location], self.spark.read.schema(self.schema))
        return df.select(*map(column, self.schema.names))

    def read_where(
        self,
        col_name: str,
        values: Collection[str | None],
        *,
        all_columns: bool = False,
    ) -> DataFrame:
        """Read the rows where `col_name` matches one of `values`, given as strings.

        If it is the first partition column, other partitions are pruned before listing.
        """
        value_tuples = {(value,) for value in values}
        locations = [self.location]
        if self.partition_columns()[:1] == (col_name,):
            locations = self._folders(value_tuples)
        df = self._read(locations, self.spark.read, all_columns)
        return df.filter(folders.in_partitions([col_name], value_tuples))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the table partitions in `df`; no more than Spark lists to read or write it."""
        string_cols = [column(name).cast("string") for name in self.partition_columns()]
        partitions = (
            self.with_partition_columns(df).select(*string_cols).distinct().collect()
        )
        return {tuple(value or None for value in partition) for partition in partitions}

    def read_partitions(
        self, partitions: Collection[Partition], *, all_columns: bool = False
    ) -> DataFrame:
        """Read any number of partitions without listing other directories."""
        df = self._read(self._folders(partitions), self.spark.read, all_columns)
        if not self._unfinished_rewrites():
            return df
        return df.filter(folders.in_partitions(self.partition_columns(), partitions))

    def files(self, partitions: Collection[Partition] = ((),)) -> DataFrame:
        """List each data file's partition values, as strings, and `bytes`, without opening it.

        If `partitions` is given, only those directories are listed.
        """
        partition_cols = [
            column(name).cast("string") for name in self.partition_columns()
        ]
        locations = self._folders(partitions)
        if all(discover_partition_columns(location) is None for location in locations):
            files_df = self.read_partitions(()).withColumn(
                "length", lit(0).cast("long")
            )
        else:
            reader = self.spark.read.format("binaryFile").option(
                "basePath", self.location.path
            )
            with partition_discovery_settings(self.spark):
                files_df = reader.load([location.pattern for location in locations])
        return self._bundled(
            files_df.select(*partition_cols, col("length").alias("bytes"))
        )

    def sized_for(self, df: DataFrame) -> "Table":
        """Return a copy of this table with `write_tasks` sized for the row count of `df`."""
        return replace(self, expected_rows=df.count())

    def write_tasks(self) -> int:
        """Return the session's shuffle partition count, increased if needed to sort in memory."""
        target_tasks = self.expected_rows // ROWS_PER_TASK
        # Above 200 partitions Spark adds a map-side sort, so let tasks grow to 4x their size first.
        return max(
            get_shuffle_partitions(self.spark),
            min(target_tasks, 200),
            target_tasks // 4,
        )

    def in_large_file(self, stored_df: DataFrame) -> Column | None:
        """Return a predicate for stored rows that need no shuffle to rewrite, or None if all do.

        Spark evaluates it against the file listing, so the filter only opens matching files.
        """
        is_shuffled = (
            self.partition_columns() and self.sort_by and not self.is_by_series()
        )
        if not is_shuffled or stored_df.isEmpty():
            return None
        is_large = (
            stored_df.metadataColumn("_metadata")["file_size"] >= LARGE_FILE_BYTES
        )
        return None if stored_df.filter(is_large).isEmpty() else is_large

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to write few files per partition without overloading any task.

        Applied on every write; Spark skips the shuffle if `df` is already hashed this way.
        """
        partition_cols = list(map(column, self.partition_columns()))
        num_tasks = self.write_tasks()
        if FILE_NUMBER in df.columns:
            return df.repartition(num_tasks, *partition_cols, FILE_NUMBER)
        if self.is_by_series():
            # Each partition has at most one row per day, so one task can write it as one file.
            return df.repartition(num_tasks, *partition_cols)
        if partition_cols and self.sort_by:
            # Rebalancing coalesces small partitions and splits large ones across tasks.
            # It needs a few dozen shuffle partitions to balance even a small number of tasks.
            return df.hint("rebalance", max(num_tasks, 64), *partition_cols)
        return df

    def append(self, df: DataFrame) -> None:
        self.finish_rewrites()
        self._write(df, extent=None)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. `df` must be recomputable in case the write fails."""
        self.finish_rewrites()
        self._write(df, _WHOLE)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned."""
        self.finish_rewrites()
        # Append to a new table to avoid moving each partition into place individually.
        self._write(df, None if self.is_new() else _RERUN_MARKER)

    def rewrite(self, df: DataFrame) -> None:
        """Run a crash-safe `overwrite`, for data that is read from this table or must stay present.

        Spark deletes old files before moving the new ones in, so a crash in between would lose the
        only copy. The data is therefore staged next to the table first. Until the commit completes,
        `read` uses the staged data, and the next write starts by finishing the commit.
        """
        if self.is_new():
            self.overwrite(df)
        else:
            self._save_and_write(df, _WHOLE, ())

    def rewrite_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        append_df: DataFrame | None = None,
        bulk_df: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`, then append `append_df`. Crash-safe like `rewrite`.

        `append_df` carries most of a merge: retained rows and inserts into other partitions. It is
        written once, to staging with the table's partitioning, and the files are then moved in.
        `bulk_df` is appended the same way but without a shuffle, for rows matching `in_large_file`.
        """
        extent = _PARTITIONS if self.partition_columns() else _WHOLE
        self._save_and_write(df, extent, partitions, append_df, bulk_df)

    def finish_rewrites(self) -> None:
        """Commit any interrupted rewrites. Call this before reading data to write back."""
        for staging, extent in self._unfinished_rewrites():
            self._put_in_place(
                staging, self.spark.read.parquet((staging / "rows").pattern), extent
            )

    def label(self) -> str:
        """Return the content label from `set_label`. Any later write resets it to empty."""
        return (self.location / _LABEL).read_text()

    def set_label(self, label: str) -> None:
        if label != self.label():
            (self.location / _LABEL).write_text(label)

    @property
    def _saved_rewrites(self) -> Location:
        return self.location.parent / "_rewrites" / self.location.name

    def _save_and_write(
        self,
        df: DataFrame,
        extent: str,
        partitions: Collection[Partition],
        append_df: DataFrame | None = None,
        bulk_df: DataFrame | None = None,
    ) -> None:
        self.finish_rewrites()
        staging = UniqueFolder(self._saved_rewrites, "rows")
        partition_cols = self.partition_columns()
        staging_table = replace(
            self, location=staging / "added", partition_by=partition_cols
        )
        if bulk_df is not None:
            with settings(self.spark, _SORTABLE_SPLIT):
                staging_table._write_with_spark(bulk_df, None, shuffle=False)
        write_jobs = [
            partial(materialize, self.with_partition_columns(df), staging / "rows")
        ]
        if append_df is not None:
            write_jobs.append(partial(staging_table._write_with_spark, append_df, None))
        df, *_ = run_concurrently(self.spark, *write_jobs)
        self._write_saved(staging, df, extent, partitions)

    def _write_saved(
        self,
        staging: UniqueFolder,
        df: DataFrame,
        extent: str,
        partitions: Collection[Partition],
    ) -> None:
        self.set_label("")
        (staging / _COVERED).write_text(
            json.dumps([self.partition_columns(), *partitions])
        )
        (staging / _PENDING).write_text(extent)
        self._put_in_place(staging, df, extent)
        staging.discard()

    def _put_in_place(self, staging: Location, df: DataFrame, extent: str) -> None:
        if not (staging / _OVERWRITTEN).exists():
            partition_cols, *partitions = _read_rewrite_manifest(staging)
            replace(self, partition_by=partition_cols)._write(df, extent)
            if extent == _PARTITIONS:
                # Dynamic overwrite skips partitions with no incoming rows, so clear them here.
                stale_dirs = self._folders(set(partitions) - self.partitions_of(df))
                run_concurrently(
                    self.spark,
                    *[partial(_write_empty_partition, d) for d in stale_dirs],
                )
            (staging / _OVERWRITTEN).write_text("")
        (staging / "added").move_files_into(self.location)
        (staging / _PENDING).write_text("")

    def _unfinished_rewrites(self) -> list[tuple[Location, str]]:
        return [
            (staging, extent)
            for staging in self._saved_rewrites.children()
            if (extent := (staging / _PENDING).read_text())
        ]

    @property
    def _periods(self) -> dict[str, str]:
        return {
            period_column_name(self.dated_by, period): period
            for period in PERIODS
            if self.dated_by
        }

    def _folders(self, partitions: Collection[Partition]) -> list[Location]:
        root = self.location.absolute
        partition_cols = self.partition_columns()
        return folders.filter_existing(
            folders.partition_path(root, partition_cols, p) for p in partitions
        )

    def _bundled(self, df: DataFrame) -> DataFrame:
        """Coalesce small-file scans; Spark would start a task per few dozen files, however tiny."""
        num_tasks = max(
            4 * self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        return df.coalesce(num_tasks) if self.is_by_series() else df

    def _read(
        self,
        locations: list[Location],
        reader: DataFrameReader,
        all_columns: bool = False,
    ) -> DataFrame:
        partition_cols = self.partition_columns()
        if any(
            discover_partition_columns(location) is not None for location in locations
        ):
            df = self._conform(
                self._scan(locations, reader, all_columns), partition_cols
            )
        else:
            df = self.with_partition_columns(create_empty_df(self.spark, self.schema))
        for staging, extent in self._unfinished_rewrites():
            manifest_cols, *partitions = _read_rewrite_manifest(staging)
            if not (staging / _OVERWRITTEN).exists():
                staged_df = self.spark.read.parquet((staging / "rows").pattern).drop(
                    FILE_NUMBER
                )
                is_replaced = folders.in_partitions(manifest_cols, partitions) | lit(
                    extent == _WHOLE
                )
                df = union_all(
                    [df.filter(~is_replaced), self._conform(staged_df, partition_cols)]
                )
            staging_table = replace(
                self, location=staging / "added", partition_by=manifest_cols
            )
            df = union_all([df, staging_table.read(all_columns=True)])
        return df

    def _scan(
        self, locations: list[Location], reader: DataFrameReader, all_columns: bool
    ) -> DataFrame:
        reader.options(basePath=self.location.path, mergeSchema=all_columns)
        with partition_discovery_settings(self.spark):
            if self.is_by_series():
                partition_cols = self.partition_columns()
                df = small_files.read_folders(
                    self.location, partition_cols, locations, reader, all_columns
                )
                if df is not None:
                    return df
            return self._bundled(
                reader.parquet(*[location.pattern for location in locations])
            )

    def _conform(self, df: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
        """Put the declared columns first, typing those that are folder names or in no file."""
        declared_cols = []
        for field in self.schema:
            value = column(field.name) if field.name in df.columns else lit(None)
            if field.name in partition_cols or field.name not in df.columns:
                value = value.cast(field.dataType).alias(field.name)
            declared_cols.append(value)
        extra_cols = [
            column(name) for name in df.columns if name not in self.schema.names
        ]
        return df.select(*declared_cols, *extra_cols)

    def _write(self, df: DataFrame, extent: str | None) -> None:
        self.set_label("")
        partition_cols = self.partition_columns()
        data_df = df.drop(FILE_NUMBER)
        use_small_files = self.is_by_series() and small_files.can_write(
            data_df, partition_cols, self.location
        )
        if not use_small_files or extent == _PARTITIONS:
            self._write_with_spark(
                df, _PARTITIONS if extent == _RERUN_MARKER else extent
            )
        elif extent == _RERUN_MARKER:
            self._replace_small_files(df)
        else:
            self._write_small_files(df, extent)

    def _replace_small_files(self, df: DataFrame) -> None:
        """Overwrite a whole season, or a table without seasons, if `df` covers all of its lots.

        Falls back to Spark's writer and dynamic overwrite if any stored lot must be preserved.
        """
        staging = self._save_small_files(df)
        parent_cols = self.partition_columns()[:-1]
        parents = folders.list_partitions(staging / "added", parent_cols)

        def is_fully_replaced(parent: Partition) -> bool:
            lots = set(
                folders.partition_path(
                    staging / "added", parent_cols, parent
                ).entry_names()
            )
            return _contains_only(
                folders.partition_path(self.location.absolute, parent_cols, parent),
                lots,
            )

        if all(map(is_fully_replaced, parents)):
            empty_df = materialize(df.limit(0), staging / "rows")
            self._write_saved(staging, empty_df, _PARTITIONS, parents)
        else:
            overwrite = partial(self._write_with_spark, df, _PARTITIONS)
            run_concurrently(self.spark, overwrite, staging.discard)

    def _write_small_files(self, df: DataFrame, extent: str | None) -> None:
        """Stage all files next to the table, then move them into place."""
        staging = self._save_small_files(df)
        try:
            if extent == _WHOLE:
                _write_empty_partition(self.location)
            self.location.make_folder()
            (staging / "added").move_files_into(self.location)
            (self.location / _SUCCESS).write_text("")
        finally:
            staging.discard()

    def _save_small_files(self, df: DataFrame) -> UniqueFolder:
        staging = UniqueFolder(self._saved_rewrites, "rows")
        partition_cols = self.partition_columns()
        try:
            with folders.plain_refusals():
                small_files.write_folders(
                    self._arrange(df, partition_cols), partition_cols, staging / "added"
                )
        except Exception:
            staging.discard()
            raise
        return staging

    def _write_with_spark(
        self, df: DataFrame, extent: str | None, shuffle: bool = True
    ) -> None:
        partition_cols = self.partition_columns()
        non_period_cols = set(partition_cols) - set(self._periods)
        string_cols = [
            c for c, dtype in df.dtypes if c in non_period_cols and dtype == "string"
        ]
        df = df.withColumns(
            {name: folders.validate_partition_value(name) for name in string_cols}
        )
        prepare = self._arrange if shuffle else self._sorted
        output_df = prepare(self.with_partition_columns(df), partition_cols)
        write_direct = self.is_by_series() and self.location.absolute.local_path
        options = (
            direct_writer_options(output_df.sparkSession)
            if write_direct
            else PARQUET_OPTIONS
        )
        writer = output_df.write.options(**options).partitionBy(*partition_cols)
        if extent:
            writer.option("partitionOverwriteMode", extent)
        if FILE_NUMBER in df.columns:
            writer.option("maxRecordsPerFile", 0)
        # A unique attempt ID prevents this write from committing files left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        with folders.plain_refusals():
            writer.parquet(self.location.path, mode="overwrite" if extent else "append")

    def _arrange(self, df: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
        return self._sorted(self.distribute(df).drop(FILE_NUMBER), partition_cols)

    def _sorted(self, df: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
        sort_cols = [
            column(name) for name in dict.fromkeys(partition_cols + self.sort_by)
        ]
        return df.sortWithinPartitions(*sort_cols) if self.sort_by else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _read_rewrite_manifest(staging: Location) -> list[tuple]:
    """Return a staged rewrite's partition columns, followed by each partition it replaces."""
    return list(map(tuple, json.loads((staging / _COVERED).read_text())))


def _contains_only(folder: Location, names: Collection[str]) -> bool:
    """Return whether `folder` contains only `names`, marker files and empty partitions."""
    return all(
        name in names
        or name.removeprefix(".").removesuffix(".crc") in (_LABEL, _SUCCESS)
        or (
            "=" in name
            and (folder / name).is_folder()
            and _contains_only(folder / name, ())
        )
        for name in folder.entry_names()
    )


def _write_empty_partition(partition: Location) -> None:
    """Truncate a partition by overwriting it. Using `partitionBy` avoids writing an empty file."""
    empty_df = create_empty_df(partition.spark, "folder string, value string")
    empty_df.write.partitionBy("folder").option(
        "partitionOverwriteMode", _WHOLE
    ).parquet(partition.path, mode="overwrite")
