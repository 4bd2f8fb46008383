"""Load uploaded CSV files into bronze.

Uploaded records go to `bronze/<dataset>_uploads`, separate from the table that raw file ingestion
overwrites. Records are keyed by file ID and record number, so loading a file is idempotent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from contractlake.contracts import Contract
from contractlake.functions.columns import column
from contractlake.operators.checks import check_groups
from contractlake.operators.combine import union_all
from contractlake.session import run_concurrently
from contractlake.sources.lake import Lake
from contractlake.sources.merge import insert_new
from contractlake.sources.scratch import materialize, staged
from contractlake.sources.table import Table
from contractlake.sources.uploads import (
    UPLOAD_SCHEMA,
    parse_files,
    read_records,
    select_dataset_records,
)

RECORD_KEY = ("file_id", "record_no")
ACCEPTED = "accepted"


def load_uploads(lake: Lake, dataset: str, uploads_df: DataFrame) -> Table:
    """Load all of the dataset's uploaded records, flagging malformed ones without failing the job."""
    bronze = uploads_table(lake, dataset)
    _insert_records(bronze, read_records(uploads_df, lake.contract(dataset)))
    return bronze


def load_wellformed_uploads(lake: Lake, dataset: str, uploads_df: DataFrame) -> Table:
    """Like `load_uploads`, but quarantine malformed records with their raw line."""
    bronze = uploads_table(lake, dataset)
    quarantine = malformed_table(lake, dataset)
    with staged(read_records(uploads_df, lake.contract(dataset))) as records:
        run_concurrently(
            lake.spark,
            partial(_insert_records, bronze, records.filter(~col("malformed"))),
            partial(_insert_records, quarantine, records.filter(col("malformed"))),
        )
    return bronze


def validate_and_load_uploads(lake: Lake, uploads_df: DataFrame) -> DataFrame:
    """Load files that satisfy their contract, quarantine the rest in full and return the results.

    The uploads are read twice: once to parse them and once to copy the rejected files.
    """
    with staged(parse_files(uploads_df, lake.contracts)) as parsed_df:
        results_df = materialize(validate_files(parsed_df, lake.contracts))
        is_accepted = col("verdict") == ACCEPTED
        accepted_df = parsed_df.join(
            results_df.filter(is_accepted), "file_id", "left_semi"
        )
        rejected_df = uploads_df.join(
            results_df.filter(~is_accepted).drop("record_count"), "file_id"
        )
        load_tasks = [
            partial(
                _insert_records,
                uploads_table(lake, c.name),
                select_dataset_records(accepted_df, c),
            )
            for c in lake.contracts
        ]
        quarantine_task = partial(
            insert_new, rejected_files_table(lake), rejected_df, ["file_id"]
        )
        run_concurrently(lake.spark, *load_tasks, quarantine_task)
    return results_df


def validate_files(parsed_df: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Return each parsed file's `record_count` and `verdict` (its first error, or "accepted")."""
    header_error = when(col("places").isNull(), "unknown_dataset")
    header_error = header_error.when(array_contains("places", -1), "missing_columns")
    files_df = parsed_df.groupBy("file_id", header_error.alias("header_fault")).agg(
        count("record_no").alias("record_count")
    )
    errors_df = union_all(
        _record_errors(select_dataset_records(parsed_df, c), c) for c in contracts
    )
    status = coalesce("header_fault", "record_fault", lit(ACCEPTED))
    return files_df.join(errors_df, "file_id", "left").select(
        "file_id", "record_count", status.alias("verdict")
    )


def uploads_table(lake: Lake, dataset: str) -> Table:
    """Return the bronze table of uploaded records, stored as raw strings with lineage columns."""
    schema = _schema_with_lineage(*lake.contract(dataset).text_schema).add(
        "malformed", "boolean"
    )
    return lake.growing_table("bronze", f"{dataset}_uploads", schema)


def malformed_table(lake: Lake, dataset: str) -> Table:
    """Return the quarantine table for uploaded lines whose field count differs from the header's."""
    schema = _schema_with_lineage().add("line", "string")
    return lake.growing_table("quarantine", f"{dataset}_lines", schema)


def rejected_files_table(lake: Lake) -> Table:
    """Return the quarantine table holding each rejected file in full, with its rejection reason."""
    schema = StructType.fromDDL(f"{UPLOAD_SCHEMA}, verdict string")
    return lake.growing_table("quarantine", "files", schema)


def _schema_with_lineage(*fields: StructField) -> StructType:
    lineage_schema = StructType.fromDDL(
        "file_id bigint, record_no int, received_at timestamp"
    )
    return StructType([*lineage_schema, *fields])


def _insert_records(table: Table, records: DataFrame) -> None:
    insert_new(table, records.select(*map(column, table.schema.names)), RECORD_KEY)


def _record_errors(records: DataFrame, contract: Contract) -> DataFrame:
    checks_df = check_groups(
        records, contract, ["file_id"], {"malformed": bool_or("malformed")}
    )
    error = when(col("malformed"), "malformed")
    error = error.when(col("invalid_rows") > 0, "invalid_records")
    for check in ("null_percentage", "unique_keys", "date_range"):
        error = error.when(array_contains("failed_checks", check), check)
    return checks_df.select("file_id", error.alias("record_fault"))
