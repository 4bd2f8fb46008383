"""Helpers for naming columns and building report rows."""

from collections.abc import Iterable
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    lit,
    nullif,
    struct,
    when,
)


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )


def build_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return reduce(or_, conditions, lit(False)).eqNullSafe(True)


def matching_labels(labelled_conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = array(
        *[when(condition, label) for label, condition in labelled_conditions]
    )
    return array_compact(labels.cast("array<string>"))


def join_with_commas(items: Column) -> Column:
    """Join a string array with commas, returning null if the result is empty."""
    return nullif(array_join(items, ","), lit(""))
