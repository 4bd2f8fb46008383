"""Profile raw columns from their values alone, as a starting point for writing a contract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    length,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from contractlake.functions.columns import column, join_with_commas
from contractlake.functions.parsing import parse_date, to_number
from contractlake.operators.combine import create_single_row_df
from contractlake.operators.ranking import discrete_percentile, with_running_totals
from contractlake.operators.rules import normalize_nulls
from contractlake.sources.scratch import materialize

# Percentage thresholds that make contract inference tolerant of dirty data.
TYPE_THRESHOLD_PCT = 90
NULL_THRESHOLD_PCT = 1
BOUND_PERCENTILES = (1, 99)
COMMON_VALUE_THRESHOLD_PCT = 5
ALLOWED_VALUES_COVERAGE_PCT = 90


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute each column's null and distinct counts, mode, max length and numeric statistics."""
    value = col("value")
    number = col("number")
    count = col("count")
    mode = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value, count))
    )
    number_count = _count_rows_where(number.isNotNull())
    return (
        value_counts(raw)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_values"),
            mode["value"].alias("top_value"),
            mode["count"].alias("top_count"),
            F.max(length(value)).alias("max_length"),
            number_count.alias("number_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            try_divide(F.sum(number * count), number_count).alias("mean_number"),
        )
    )


def draft_contract(raw: DataFrame) -> DataFrame:
    """Propose a type, nullability, bounds and allowed values for each column of dirty data."""
    counts = materialize(value_counts(raw))
    column_types = _infer_types(counts)
    # One row per column is small enough to broadcast, and a shuffle join would have too few keys.
    values = counts.join(broadcast(column_types), "column_name")
    bounds = _infer_bounds(values.filter(col("column_type") == "numeric"))
    allowed = _infer_allowed_values(values.filter(col("column_type") == "string"))
    draft = column_types.join(bounds, "column_name", "left").join(
        allowed, "column_name", "left"
    )
    return draft.drop("filled")


def value_counts(raw: DataFrame) -> DataFrame:
    """Count each distinct string value per column, and parse it into `number` where possible.

    Counting first means that only distinct values are shuffled and parsed. Every column gets a row
    for null, even if its count is zero, so an empty table still lists its columns.
    """
    string_df = normalize_nulls(raw).select(
        *[column(name).cast("string") for name in raw.columns]
    )
    unpivoted = string_df.unpivot(
        [], list(map(column, raw.columns)), "column_name", "value"
    )
    null_placeholders = create_single_row_df(raw.sparkSession).select(
        explode(lit(raw.columns)), lit(None), lit(0)
    )
    weighted = unpivoted.withColumn("count", lit(1)).union(null_placeholders)
    counts = weighted.groupBy("column_name", "value").agg(F.sum("count").alias("count"))
    return counts.withColumn("number", to_number(col("value")))


def _infer_types(counts: DataFrame) -> DataFrame:
    non_null_count = _count_rows_where(col("value").isNotNull())

    def meets_type_threshold(parsed: Column) -> Column:
        return (non_null_count > 0) & (
            _count_rows_where(parsed.isNotNull()) * 100
            >= non_null_count * TYPE_THRESHOLD_PCT
        )

    return counts.groupBy("column_name").agg(
        when(meets_type_threshold(parse_date(col("value"))), "date")
        .when(meets_type_threshold(col("number")), "numeric")
        .otherwise("string")
        .alias("column_type"),
        (
            (F.sum("count") - non_null_count) * 100
            > F.sum("count") * NULL_THRESHOLD_PCT
        ).alias("is_nullable"),
        non_null_count.alias("filled"),
    )


def _infer_bounds(values: DataFrame) -> DataFrame:
    grouped = values.filter(col("number").isNotNull()).groupBy("column_name", "number")
    counts = grouped.agg(F.sum("count").alias("count"))
    ranked = with_running_totals(counts, ["column_name"], "number")
    low, high = (
        discrete_percentile("number", percent) for percent in BOUND_PERCENTILES
    )
    return ranked.groupBy("column_name").agg(
        low.alias("min_value"), high.alias("max_value")
    )


def _infer_allowed_values(values: DataFrame) -> DataFrame:
    # The 5% threshold limits collect_list to twenty values per column.
    is_common = col("count") * 100 >= col("filled") * COMMON_VALUE_THRESHOLD_PCT
    meets_coverage = (
        F.sum("count") * 100 >= F.max("filled") * ALLOWED_VALUES_COVERAGE_PCT
    )
    allowed = join_with_commas(sort_array(collect_list("value")))
    common = values.filter(col("value").isNotNull() & is_common)
    return common.groupBy("column_name").agg(
        when(meets_coverage, allowed).alias("allowed_values")
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
