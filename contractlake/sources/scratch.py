"""Intermediate DataFrames, materialized to shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from contractlake.sources.files import PARQUET_OPTIONS, Location, UniqueFolder

_TEMPORARY_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> Location:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave that unset; it then gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return Location(spark, checkpoint_dir)
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return driver_folder(spark)


def driver_folder(spark: SparkSession) -> Location:
    """Return a temporary folder on the driver that is deleted on process exit."""
    with _TEMPORARY_LOCK:
        return Location(spark, f"file:{_temporary_folder().name}")


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write `rows` to a new folder, under the shared folder by default, and read them back.

    Unlike caching, this truncates the lineage, gives the optimizer accurate size statistics for
    choosing a join strategy, and allows column pruning.
    """
    spark = rows.sparkSession
    folder = folder or UniqueFolder(shared_folder(spark), "rows")
    rows.write.options(**PARQUET_OPTIONS).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.pattern)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the `with` block, then delete the staged copy."""
    folder = UniqueFolder(shared_folder(rows.sparkSession), "staged")
    try:
        yield materialize(rows, folder)
    finally:
        folder.discard()


class IterationCheckpoints:
    """Checkpoints for an iterative computation. Only the latest is kept in the shared folder."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._latest: UniqueFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, and delete the previous checkpoint once the write succeeds."""
        folder = UniqueFolder(shared_folder(rows.sparkSession), self._purpose)
        checkpointed = materialize(rows, folder)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return checkpointed


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="contractlake-", ignore_cleanup_errors=True
    )
