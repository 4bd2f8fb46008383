"""Pre-load checks on uploaded files: headers, types, duplicates and overlap with existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    bool_and,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from contractlake.contracts import Contract
from contractlake.functions.columns import column, join_with_commas
from contractlake.functions.parsing import null_if_empty, parse_date
from contractlake.operators.cleaning import filter_valid_rows
from contractlake.operators.combine import join_null_safe, union_all
from contractlake.operators.comparison import compare_rows
from contractlake.sources.uploads import (
    read_records,
    split_records,
    with_declared_columns,
    with_header,
)

_INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"
_DOUBLE_PATTERN = r"\A(?:\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+|NaN)\z"

# Output count column for each outcome of comparing an uploaded record with existing rows.
_COUNT_COLUMN_BY_STATUS = {
    "left_only": "new_records",
    "same": "confirming_records",
    "different": "conflicting_records",
}


def check_headers(uploads: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Report missing and extra columns per file of a known dataset; extras are only a warning."""
    files = with_declared_columns(with_header(uploads), contracts)
    missing = array_except("declared", "header")
    extra = array_except(array_remove("header", ""), "declared")
    return files.filter(col("declared").isNotNull()).select(
        "file_id",
        "dataset",
        join_with_commas(sort_array(missing)).alias("missing_columns"),
        join_with_commas(sort_array(extra)).alias("extra_columns"),
        (size(missing) == 0).alias("header_valid"),
    )


def infer_schemas(uploads: DataFrame) -> DataFrame:
    """For each column of each file, infer the narrowest type that fits all of its values."""
    files = with_header(uploads)
    headers = files.select("file_id", posexplode("header").alias("position", "name"))
    records = split_records(files)
    fields = records.select(
        "file_id", posexplode_outer("fields").alias("position", "text")
    )
    text = col("text")
    value_type = (
        when(
            text.rlike(_DOUBLE_PATTERN),
            when(text.rlike(_INTEGER_PATTERN), "integer").otherwise("double"),
        )
        .when(parse_date(text).isNotNull(), "date")
        .otherwise("string")
    )
    kind = col("kind")
    grouped = (
        fields.filter(text != "")
        .withColumn("kind", value_type)
        .groupBy("file_id", "position")
    )
    column_types = grouped.agg(
        count("*").alias("filled_values"),
        when(bool_and(kind == "integer"), "integer")
        .when(bool_and(kind.isin("integer", "double")), "double")
        .when(bool_and(kind == "date"), "date")
        .alias("inferred_type"),
    )
    return headers.join(column_types, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        null_if_empty(col("name")).alias("column_name"),
        coalesce("filled_values", lit(0)).alias("filled_values"),
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
    )


def find_duplicate_files(uploads: DataFrame) -> DataFrame:
    """Find files whose content is identical to an earlier upload for the same dataset.

    Bronze ingests every upload, so these create duplicate rows. Only content digests are shuffled.
    """
    files = uploads.filter(col("content") != "").select(
        "file_id", "dataset", "received_at", sha2("content", 256).alias("digest")
    )
    digest_counts = files.groupBy("dataset", "digest").agg(
        F.min(struct("received_at", "file_id"))["file_id"].alias("first_file_id"),
        count("*").alias("uploads"),
    )
    return (
        join_null_safe(
            files, digest_counts.filter(col("uploads") > 1), ["dataset", "digest"]
        )
        .filter(col("file_id") != col("first_file_id"))
        .select("file_id", "dataset", "first_file_id", "uploads")
    )


def compare_with_existing(
    uploads: DataFrame, existing: DataFrame, contract: Contract
) -> DataFrame:
    """Count each file's new, matching and conflicting records against the `existing` clean rows.

    Only well-formed records that pass cleaning are counted; a file with none gets zero counts.
    """
    keys = contract.unique_keys
    value_columns = contract.value_columns
    records = filter_valid_rows(
        read_records(uploads, contract).filter(~col("malformed")), contract
    )
    distinct_records = records.groupBy(
        "file_id", *map(column, contract.columns)
    ).count()
    counts = [
        F.sum(when(col("outcome") == status, col("count")).otherwise(0)).alias(name)
        for status, name in _COUNT_COLUMN_BY_STATUS.items()
    ]
    compared = compare_rows(distinct_records, existing, keys, value_columns, "left")
    all_file_ids = uploads.filter(col("dataset") == contract.name).select("file_id")
    outcomes = union_all([compared.select("file_id", "outcome", "count"), all_file_ids])
    return outcomes.groupBy("file_id").agg(*counts)
