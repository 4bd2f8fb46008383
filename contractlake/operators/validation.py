"""Validate a DataFrame against its contract's columns and row-level rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from contractlake.contracts import Contract, Field
from contractlake.functions.columns import build_struct
from contractlake.operators.combine import aggregate_to_rows, create_single_row_df
from contractlake.operators.rules import ParsedTable

TABLE_LEVEL = "*"


def validate(df: DataFrame, contract: Contract) -> DataFrame:
    """Return one pass/fail result per rule and column, in a single scan without a data shuffle.

    Columns: rule_name, column_name, severity, violations, passed and dataset_valid, which is true
    on every row if all rules of severity "error" passed. Undeclared columns are only a warning.
    """
    return add_dataset_validity(count_violations(df, contract))


def count_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Return rule_name, column_name, violations and passed. Schema rules count columns, not rows."""
    parsed = ParsedTable(df, contract.fields)
    counts = {
        (name, TABLE_LEVEL): lit(len(columns)).cast("long")
        for name, columns in diff_columns(df, contract).items()
    }
    counts |= {
        (rule.name, rule.column): count_if(rule.broken) for rule in parsed.row_rules()
    }
    result_structs = [
        build_struct(rule_name=rule, column_name=name, violations=count)
        for (rule, name), count in counts.items()
    ]
    return aggregate_to_rows(parsed.rows, result_structs).withColumn(
        "passed", col("violations") == 0
    )


def diff_columns(df: DataFrame, contract: Contract) -> dict[str, list[str]]:
    """Compare column names with the contract; return sorted "missing_columns" and "extra_columns"."""
    declared = set(contract.columns)
    actual = set(df.columns)
    return {
        "missing_columns": sorted(declared - actual),
        "extra_columns": sorted(actual - declared),
    }


def require_columns(df: DataFrame, contract: Contract) -> None:
    """Raise ValueError on missing declared columns, which would otherwise be treated as nulls."""
    if missing := diff_columns(df, contract)["missing_columns"]:
        raise ValueError(
            f"The {contract.name} rows lack the declared columns {missing}"
        )


def explain_failures(df: DataFrame, contract: Contract, examples: int = 5) -> DataFrame:
    """Return one row per failed rule, with what was `expected` and the most frequent invalid values.

    For missing and extra columns, the `examples` column lists all their names.
    """
    parsed = ParsedTable(df, contract.fields)
    rule_keys = ["rule_name", "column_name"]
    value_counts_df = (
        parsed.offences(parsed.row_rules()).groupBy(*rule_keys, "bad_value").count()
    )
    rank = row_number().over(
        Window.partitionBy(*rule_keys).orderBy(desc("count"), "bad_value")
    )
    top_values_df = (
        value_counts_df.withColumn("place", rank)
        .filter(col("place") <= examples)
        .groupBy(*rule_keys)
        .agg(sort_array(collect_list(struct("place", "bad_value"))).alias("ranked"))
        .select(*rule_keys, array_compact("ranked.bad_value").alias("examples"))
    )
    row_failures_df = (
        value_counts_df.groupBy(*rule_keys)
        .agg(F.sum("count").alias("violations"))
        .join(top_values_df, rule_keys)
    )
    column_diffs = [
        build_struct(
            rule_name=name,
            column_name=TABLE_LEVEL,
            violations=len(columns),
            examples=columns,
        )
        for name, columns in diff_columns(df, contract).items()
    ]
    schema_results_df = create_single_row_df(df.sparkSession).select(
        inline(array(*column_diffs))
    )
    expectations = [
        when(
            (col("column_name") == field.name) & (col("rule_name") == name), description
        )
        for field in parsed.fields
        for name, description in _rule_expectations(field).items()
    ]
    return (
        schema_results_df.filter(col("violations") > 0)
        .unionByName(row_failures_df)
        .select(
            *rule_keys,
            severity(col("rule_name")).alias("severity"),
            "violations",
            coalesce(*expectations, lit("the declared columns")).alias("expected"),
            to_json("examples").alias("examples"),
        )
    )


def severity(rule_name: Column) -> Column:
    return when(rule_name == "extra_columns", "warning").otherwise("error")


def add_dataset_validity(report_df: DataFrame) -> DataFrame:
    """Add each rule's severity and the overall `dataset_valid` flag to the violation counts."""
    severity_col = severity(col("rule_name")).alias("severity")
    with_severity_df = report_df.select(
        "rule_name", "column_name", severity_col, "violations", "passed"
    )
    return add_overall_result(
        with_severity_df, "dataset_valid", col("passed") | (col("severity") != "error")
    )


def add_overall_result(
    report_df: DataFrame, output_col: str, pass_condition: Column
) -> DataFrame:
    """Add a column to a per-rule report indicating whether all rows satisfy `pass_condition`."""
    summary_df = report_df.agg(
        collect_list(struct(*report_df.columns)).alias("rows"),
        bool_and(pass_condition).alias(output_col),
    )
    return summary_df.select(inline("rows"), output_col)


def _rule_expectations(field: Field) -> dict[str, str]:
    return {
        "unexpected_nulls": "a value",
        "invalid_type": "a number",
        "below_min": f"at least {field.minimum}",
        "above_max": f"at most {field.maximum}",
        "invalid_date": f"a date as {field.date_format}",
        "invalid_values": "one of "
        + ", ".join(sorted(map(str, field.allowed_values or ()))),
    }
