"""Drill down from a failed check to the lots, keys, values and rows that caused it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    row_number,
    size,
    when,
    xxhash64,
)

from contractlake.contracts import Contract
from contractlake.functions.columns import (
    any_of,
    column,
    join_with_commas,
    matching_labels,
    build_struct,
)
from contractlake.functions.exact import percentage
from contractlake.operators.checks import check_groups
from contractlake.operators.combine import aggregate_to_rows
from contractlake.operators.rules import ParsedTable

# Reconciliation column that counts the rows dropped by each rule.
_COUNT_COLUMN_BY_DROP_REASON = {
    "no_season": "no_season_rows",
    "missing_date": "bad_date_rows",
    "invalid_date": "bad_date_rows",
    "out_of_bounds": "out_of_bounds_rows",
}


def reconcile_row_counts(raw: DataFrame, contract: Contract, by: str) -> DataFrame:
    """Count raw rows as dropped, duplicate or retained, grouped by the key column `by`."""
    parsed = ParsedTable(raw, contract.fields)
    drop_reasons = [
        when(rule.broken, _COUNT_COLUMN_BY_DROP_REASON[rule.name])
        for rule in parsed.drop_rules(contract)
    ]
    keys = [
        parsed.value(contract.field(name)).alias(name) for name in contract.unique_keys
    ]
    key_counts = parsed.rows.groupBy(
        *keys, coalesce(*drop_reasons).alias("dropped_as")
    ).count()

    row_count = col("count")
    is_valid = col("dropped_as").isNull()
    return key_counts.groupBy(by).agg(
        F.sum(row_count).alias("raw_rows"),
        *[
            F.sum(when(col("dropped_as") == name, row_count).otherwise(0)).alias(name)
            for name in dict.fromkeys(_COUNT_COLUMN_BY_DROP_REASON.values())
        ],
        F.sum(when(is_valid, row_count - 1).otherwise(0)).alias("duplicate_rows"),
        count_if(is_valid).alias("silver_rows"),
    )


def find_duplicate_keys(raw: DataFrame, contract: Contract) -> DataFrame:
    """Find duplicate keys in raw data, distinguishing exact duplicates from conflicting rows.

    Values are compared after casting, so "12.0" equals " 12 ". `variants` counts a key's distinct
    rows, and `conflicting_columns` lists the columns in which their non-null values differ.
    """
    keys = contract.unique_keys
    value_columns = contract.value_columns
    parsed = ParsedTable(raw, map(contract.field, value_columns))
    variants = (
        parsed.rows.select(*parsed.typed_columns())
        .groupBy(*keys, *value_columns)
        .count()
    )
    conflicts = matching_labels(
        (name, F.min(name) < F.max(name)) for name in value_columns
    )
    key_counts = variants.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("variants"),
        when(count("*") > 1, join_with_commas(conflicts)).alias("conflicting_columns"),
    )
    return key_counts.filter(col("row_count") > 1)


def invalid_values(
    raw: DataFrame, contract: Contract, source: str | None = None
) -> DataFrame:
    """Return each distinct invalid value, untruncated, with the violated rule and its row count.

    If a `source` column such as the lot is given, `source_count` is the number of distinct sources
    that contain the value.
    """
    parsed = ParsedTable(raw, contract.fields)
    rules = parsed.value_rules() + parsed.date_range_rules(contract.date_range)
    grouped = parsed.offences(rules).groupBy("column_name", "bad_value", "rule_name")
    source_aggs = (
        [count_distinct(column(source)).alias("source_count")] if source else []
    )
    return grouped.agg(count("*").alias("row_count"), *source_aggs)


def build_scorecard(raw: DataFrame, contract: Contract, by: str) -> DataFrame:
    """Run all contract checks for each value of `by` to identify failing sources."""
    return check_groups(raw, contract, [by]).select(
        by,
        "row_count",
        "invalid_rows",
        "duplicate_rows",
        "dates_out_of_range",
        "worst_null_column",
        "worst_null_pct",
        (size("failed_checks") == 0).alias("passed"),
    )


def sample_violations(
    raw: DataFrame, contract: Contract, samples_per_rule: int = 5
) -> DataFrame:
    """Sample distinct failing rows for each violated rule, with its total violation count.

    Rows are selected by hash, so the sample is varied but independent of input order.
    """
    parsed = ParsedTable(raw, contract.fields)
    violations = parsed.offences(
        parsed.row_rules() + parsed.date_range_rules(contract.date_range)
    )
    rule_keys = ["rule_name", "column_name"]
    raw_cols = list(map(column, raw.columns))
    distinct_rows = violations.groupBy(*rule_keys, *raw_cols).count()
    totals = distinct_rows.groupBy(*rule_keys).agg(F.sum("count").alias("violations"))
    # Spark applies the per-rule limit within each task before shuffling for the window.
    window = Window.partitionBy(*rule_keys).orderBy(
        xxhash64(*raw_cols), *raw_cols, "count"
    )
    ranked = distinct_rows.withColumn("sample_no", row_number().over(window))
    return (
        ranked.filter(col("sample_no") <= samples_per_rule)
        .join(totals, rule_keys)
        .select(*rule_keys, "sample_no", "violations", *raw_cols)
    )


def estimate_error_rates(
    raw: DataFrame, contract: Contract, sample_size: int = 50_000, seed: int = 0
) -> DataFrame:
    """Estimate each column's null and invalid percentages from a uniform random sample.

    Tables with at most `sample_size` rows are not sampled, so their rates are exact.
    """
    total_rows = raw.count()
    sample = (
        raw.sample(sample_size / total_rows, seed) if total_rows > sample_size else raw
    )
    parsed = ParsedTable(sample, contract.fields)
    rules = parsed.value_rules()
    sampled_rows = count("*")
    rates = [
        build_struct(
            column_name=name,
            sampled_rows=sampled_rows,
            null_pct=percentage(sampled_rows - count(column(name)), sampled_rows),
            invalid_pct=percentage(
                count_if(any_of(rule.broken for rule in rules if rule.column == name)),
                sampled_rows,
            ),
        )
        for name in raw.columns
    ]
    return aggregate_to_rows(parsed.rows, rates)
