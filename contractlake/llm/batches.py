"""Helpers for applying vectorized functions to a text column in size-limited batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from contractlake.functions.columns import column, unique_column_name

# Intermediate arrays use tens of bytes per byte of text, so this determines per-task memory usage.
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def as_utf8_text(name: str) -> Column:
    """Cast the column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already sets a byte limit.

    The default batch is 10,000 full documents, held in both JVM and Python memory at once.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(SLICE_BYTES))


def slices(texts: pa.Array, max_rows: int | None = None) -> Iterator[pa.Array]:
    """Yield consecutive batches of complete texts, each at most `SLICE_BYTES` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    sizes = np.maximum(sizes, -(-SLICE_BYTES // max_rows) if max_rows else 1)
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    )
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end]


def annotate(
    df: DataFrame,
    text: Column,
    batch_fn: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add the columns in `schema`, which `batch_fn` returns by name per batch of non-null texts.

    Only the text is sent to Python, and there is no shuffle. Existing columns are preserved,
    unless a new column with the same name overwrites them.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def to_struct(outputs: Mapping[str, object]) -> pa.Array:
        arrays = [pa.array(outputs[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct(batch_fn(batch)) for batch in slices(texts, max_rows)]
        )

    # Mark as nondeterministic, or a filter on the result would make the optimizer run the UDF twice.
    annotate_udf = arrow_udf(process_texts, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, annotate_udf(text))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def build_struct_lists(
    parent_indices: np.ndarray, size: int, **fields: object
) -> pa.Array:
    """Build `size` lists of structs. The ascending `parent_indices` map each struct to its list."""
    list_offsets = np.searchsorted(parent_indices, np.arange(size + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(list_offsets, structs)
