"""Helpers for naming Hive-style partition folders and locating them without a full listing."""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    when,
)

from contractlake.functions.columns import column, quoted
from contractlake.sources.files import PARALLEL_CALLS, Location

# String values of a table's partition columns, or of a prefix of those columns.
Partition = tuple[str | None, ...]

# Spark's partition path encoding: the characters it escapes as %XX, and its null placeholder.
_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum length of a path component on local file systems and HDFS.
_MAX_NAME_BYTES = 255
_INVALID_NAME_MESSAGE = (
    "cannot name a folder; correct it, or store the lake without lot folders"
)


def folder_name(name: str, value: str | None) -> str:
    return f"{_escape_path_name(name)}={_escape_path_name(value or NULL_PARTITION)}"


def parse_partition_value(name: str) -> str | None:
    escaped_value = name.partition("=")[2]
    return None if escaped_value == NULL_PARTITION else unquote(escaped_value)


def partition_path(
    root: Location, partition_cols: Sequence[str], partition: Partition
) -> Location:
    for name, value in zip(partition_cols, partition):
        root /= folder_name(name, value)
    return root


def filter_existing(folders: Iterable[Location]) -> list[Location]:
    folders = list(folders)
    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        return list(compress(folders, pool.map(Location.exists, folders)))


def list_partition_values(folder: Location) -> list[str | None]:
    """List the values of the partition folders directly under `folder`."""
    return [
        parse_partition_value(child.name)
        for child in folder.children()
        if "=" in child.name
    ]


def list_partitions(folder: Location, partition_cols: Sequence[str]) -> list[Partition]:
    """Recursively list the partitions under `folder`, down to the last of `partition_cols`."""
    if not partition_cols:
        return [()]
    return [
        (value, *subpartition)
        for value in list_partition_values(folder)
        for subpartition in list_partitions(
            folder / folder_name(partition_cols[0], value), partition_cols[1:]
        )
    ]


def discover_partition_columns(folder: Location) -> tuple[str, ...] | None:
    """Infer the partition columns from a data file's path, or return None if there are no files."""
    partition_cols = None
    for child in folder.children():
        if child.is_folder():
            if (
                "=" in child.name
                and (child_cols := discover_partition_columns(child)) is not None
            ):
                return (unquote(child.name.partition("=")[0]), *child_cols)
        elif child.name.endswith(".parquet"):
            return ()
        else:
            # Some engines write data files with no extension. Ignore them next to partition folders.
            partition_cols = ()
    return partition_cols


def in_partitions(
    partition_cols: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate that matches rows in any of `partitions` and never evaluates to null."""
    partition_cols = partition_cols[: max(map(len, partitions), default=0)]
    if not partition_cols:
        return lit(bool(partitions))
    # A SQL string sends thousands of values to the JVM in one call. Hex encoding avoids escaping.
    key_sql = " || '/' || ".join(
        f"coalesce(hex(string({quoted(name)})), '')" for name in partition_cols
    )
    keys = (
        "/".join((value or "").encode().hex().upper() for value in p)
        for p in partitions
    )
    return expr(f"{key_sql} IN ({', '.join(map(repr, keys))})")


def validate_partition_value(name: str) -> Column:
    """Return the string column `name`, failing the job on values that are invalid in folder names."""
    value = column(name)
    max_value_bytes = _MAX_NAME_BYTES - len(f"{_escape_path_name(name)}=".encode())
    num_bytes = octet_length(value)
    too_long = (3 * num_bytes > max_value_bytes) & (
        num_bytes + 2 * regexp_count(value, lit(_ESCAPE_PATTERN)) > max_value_bytes
    )
    error_expr = raise_error(
        concat(lit(f"The {name} '"), value, lit(f"' {_INVALID_NAME_MESSAGE}"))
    )
    return when(too_long | value.contains("\0"), error_expr).otherwise(value)


@contextmanager
def plain_refusals() -> Iterator[None]:
    """Re-raise `validate_partition_value` failures as ValueError, since they are not retryable."""
    try:
        yield
    except Exception as error:
        pattern = rf"\[USER_RAISED_EXCEPTION\] (The .*? {_INVALID_NAME_MESSAGE})"
        if match := re.search(pattern, str(error), re.DOTALL):
            raise ValueError(match[1]) from error
        raise


def _escape_path_name(text: str) -> str:
    return re.sub(_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", text)
