"""Validate a table against all stored versions of its contract at once.

The rules of all versions are compiled into a single aggregation that parses each column once, so
each additional version adds a few counters but no extra scan.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, forall, inline, lit

from contractlake.contracts import Contract, Field
from contractlake.contracts.registry import StoredContract
from contractlake.functions.columns import any_of, column, build_struct
from contractlake.functions.exact import exceeds_percentage
from contractlake.operators.checks import count_duplicates
from contractlake.operators.combine import aggregate_to_rows, create_empty_df, union_all
from contractlake.operators.rules import ParsedTable
from contractlake.operators.validation import diff_columns, severity

FINDINGS_TYPE = "array<struct<column_id bigint, column_name string, rule_name string, violations bigint>>"
QUALITY_SCHEMA = (
    "contract_id bigint, null_failures bigint, key_column_missing boolean, "
    "dates_out_of_range bigint, key_set int"
)
IMPACT_SCHEMA = (
    "contract_id bigint, previous_id bigint, accepted_rows bigint, rejected_rows bigint, "
    "newly_rejected bigint, newly_accepted bigint"
)


def validate_versions(
    table: DataFrame, versions: Sequence[StoredContract]
) -> DataFrame:
    """Return one row per version and violated rule.

    `contract_valid` is true if the version has no error-level violations.
    """
    parsed = _parse_for_versions(table, versions)
    aggregates = [
        build_struct(
            contract_id=version.contract_id,
            findings=array(*_findings_aggregates(table, parsed, version)).cast(
                FINDINGS_TYPE
            ),
        )
        for version in versions
    ]
    schema = f"contract_id bigint, findings {FINDINGS_TYPE}"
    violated_rules = F.filter("findings", lambda finding: finding.violations > 0)
    is_valid = forall(
        violated_rules, lambda finding: severity(finding.rule_name) == "warning"
    )
    return (
        aggregate_to_rows(parsed.rows, aggregates, schema)
        .select("contract_id", is_valid.alias("contract_valid"), inline(violated_rules))
        .select(
            "contract_id",
            "column_id",
            "column_name",
            "rule_name",
            severity(col("rule_name")).alias("severity"),
            "violations",
            "contract_valid",
        )
    )


def check_versions(table: DataFrame, versions: Sequence[StoredContract]) -> DataFrame:
    """Return one row of quality check results per version, with null for unconfigured checks.

    Dates are parsed as yyyy-MM-dd, so a version's date range is checked independently of its date
    format. Versions with the same unique key share one shuffle for the duplicate check.
    """
    declared_keys = (frozenset(version.contract.unique_keys) for version in versions)
    key_sets = [
        keys
        for keys in dict.fromkeys(declared_keys)
        if keys and keys <= {*table.columns}
    ]
    parsed = ParsedTable(
        table, [field for v in versions for field in _iso_date_fields(v.contract)]
    )

    aggregates = []
    for version in versions:
        contract, keys = version.contract, frozenset(version.contract.unique_keys)
        aggregates.append(
            build_struct(
                contract_id=version.contract_id,
                null_failures=_count_null_failures(parsed, contract),
                key_column_missing=not keys <= {*table.columns},
                dates_out_of_range=_count_dates_out_of_range(parsed, contract),
                key_set=key_sets.index(keys) if keys in key_sets else None,
            )
        )
    duplicate_count_dfs = [
        create_empty_df(table.sparkSession, "key_set int, duplicate_rows bigint")
    ]
    for index, keys in enumerate(key_sets):
        count_df = count_duplicates(table, sorted(keys))
        duplicate_count_dfs.append(count_df.withColumn("key_set", lit(index)))

    check_columns = [
        "null_failures",
        "key_column_missing",
        "duplicate_rows",
        "dates_out_of_range",
    ]
    any_failed = any_of(col(name).cast("boolean") for name in check_columns)
    return (
        aggregate_to_rows(parsed.rows, aggregates, QUALITY_SCHEMA)
        .join(union_all(duplicate_count_dfs), "key_set", "left")
        .select("contract_id", *check_columns, (~any_failed).alias("all_passed"))
    )


def compare_versions(table: DataFrame, versions: Sequence[StoredContract]) -> DataFrame:
    """Count accepted and rejected rows per version, and the changes from the previous version."""
    parsed = _parse_for_versions(table, versions)
    rejection_flags = {
        f"_rejected_by_{index}": any_of(
            rule.broken
            for field in version.contract.fields
            if field.name in table.columns
            for rule in parsed.rules_of(field)
        )
        for index, version in enumerate(versions)
    }
    aggregates = []
    previous_id = None
    was_rejected = None
    for version, is_rejected in zip(versions, map(col, rejection_flags)):
        aggregates.append(
            build_struct(
                contract_id=version.contract_id,
                previous_id=previous_id,
                accepted_rows=count_if(~is_rejected),
                rejected_rows=count_if(is_rejected),
                newly_rejected=(
                    None
                    if was_rejected is None
                    else count_if(is_rejected & ~was_rejected)
                ),
                newly_accepted=(
                    None
                    if was_rejected is None
                    else count_if(was_rejected & ~is_rejected)
                ),
            )
        )
        previous_id = version.contract_id
        was_rejected = is_rejected
    return aggregate_to_rows(
        parsed.rows.withColumns(rejection_flags), aggregates, IMPACT_SCHEMA
    )


def _parse_for_versions(
    table: DataFrame, versions: Sequence[StoredContract]
) -> ParsedTable:
    return ParsedTable(
        table, [field for version in versions for field in version.contract.fields]
    )


def _findings_aggregates(
    table: DataFrame, parsed: ParsedTable, version: StoredContract
) -> list[Column]:
    """Build one aggregate per rule of a version with its violation count, which may be zero."""
    extra_columns = diff_columns(table, version.contract)["extra_columns"]
    counts = [(None, name, "extra_columns", 1) for name in extra_columns]
    for column_id, field in zip(version.column_ids, version.contract.fields):
        if field.name in table.columns:
            rules = parsed.rules_of(field)
            counts += [
                (column_id, field.name, r.name, count_if(r.broken)) for r in rules
            ]
        else:
            counts.append((column_id, field.name, "missing_columns", 1))
    return [
        build_struct(id=i, column=name, rule=rule, violations=n)
        for i, name, rule, n in counts
    ]


def _count_null_failures(parsed: ParsedTable, contract: Contract) -> Column | None:
    if contract.max_null_pct is None:
        return None
    row_count = count("*")
    return _sum_columns(
        exceeds_percentage(
            row_count - count(column(name)), row_count, contract.max_null_pct
        ).cast("int")
        for name in parsed.columns
    )


def _count_dates_out_of_range(parsed: ParsedTable, contract: Contract) -> Column | None:
    if contract.date_range is None:
        return None
    return _sum_columns(
        count_if(~parsed.value(field).between(*contract.date_range))
        for field in _iso_date_fields(contract)
        if field.name in parsed.columns
    )


def _iso_date_fields(contract: Contract) -> list[Field]:
    names = dict.fromkeys(field.name for field in contract.fields_of_type("date"))
    return [Field(name, "date") for name in names]


def _sum_columns(columns: Iterable[Column]) -> Column:
    return sum(columns, lit(0))
