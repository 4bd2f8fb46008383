"""Parse uploaded CSV files, stored one per row, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from contractlake.contracts import Contract
from contractlake.functions.csv_text import first_line, split_fields, split_lines
from contractlake.functions.parsing import null_if_empty

UPLOAD_SCHEMA = "file_id bigint, dataset string, file_name string, received_at timestamp, content string"
_FILE_COLUMNS = ("file_id", "dataset", "received_at")


def with_header(uploads: DataFrame) -> DataFrame:
    """Add each file's `lines` and parsed `header` fields. Both are empty if it has no lines."""
    content = coalesce("content", lit(""))
    files = uploads.withColumns(
        {"lines": split_lines(content), "header": first_line(content)}
    )
    return files.withColumn("header", coalesce(split_fields(col("header")), array()))


def split_records(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the `lines` after the header into rows with `record_no`, `line` and `fields`.

    With `keep_empty`, a file without records yields one row with nulls in those columns.
    """
    explode = posexplode_outer if keep_empty else posexplode
    data_lines = explode(F.slice("lines", 2, size("lines"))).alias("record_no", "line")
    return files.select("*", data_lines).withColumns(
        {"record_no": col("record_no") + 1, "fields": split_fields(col("line"))}
    )


def with_declared_columns(
    uploads: DataFrame, contracts: Sequence[Contract]
) -> DataFrame:
    """Add the `declared` column names of each file's dataset; null for an unknown dataset."""
    cases = [when(col("dataset") == c.name, lit(c.columns)) for c in contracts]
    return uploads.withColumn("declared", coalesce(*cases))


def parse_files(uploads: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Parse all files in one pass without a shuffle. A file with no records yields one row.

    `places` holds the index in `fields` of each declared column of the file's dataset, or -1 if the
    header lacks it. The array is null for an unknown dataset. A record is `malformed` if its field
    count differs from the header's, and the raw `line` is kept only for malformed records.
    """
    files = with_declared_columns(with_header(uploads), contracts).select(
        *_FILE_COLUMNS,
        "lines",
        size("header").alias("width"),
        transform("declared", lambda name: array_position("header", name) - 1).alias(
            "places"
        ),
    )
    is_malformed = col("line").isNotNull() & (size("fields") != col("width"))
    return split_records(files, keep_empty=True).select(
        *_FILE_COLUMNS,
        "places",
        "record_no",
        "fields",
        is_malformed.alias("malformed"),
        when(is_malformed, col("line")).alias("line"),
    )


def select_dataset_records(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Select one dataset from `parse_files` output, with `file_id` and `record_no` for lineage.

    Declared columns are untrimmed strings, taken from the first header field that matches their
    name exactly. Missing and empty fields are null.
    """
    declared_cols = [
        null_if_empty(get("fields", get("places", index).cast("int"))).alias(name)
        for index, name in enumerate(contract.columns)
    ]
    records = parsed.filter(
        (col("dataset") == contract.name) & col("record_no").isNotNull()
    )
    return records.select(
        "file_id", "record_no", "received_at", *declared_cols, "malformed", "line"
    )


def read_records(uploads: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per record of the contract's dataset. Other datasets' files are not parsed."""
    return select_dataset_records(parse_files(uploads, [contract]), contract)
