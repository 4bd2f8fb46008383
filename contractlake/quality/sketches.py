"""Approximate data profiling with memory and shuffle size independent of data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from contractlake.contracts import Contract
from contractlake.functions.clock import format_period
from contractlake.functions.columns import column, build_struct
from contractlake.operators.rules import ParsedTable
from contractlake.sources.lake import Lake
from contractlake.sources.merge import replace_groups
from contractlake.sources.table import Table

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that many distinct values and
# has a 0.8% standard error above that. Unlike HyperLogLog's estimator, it is row-order independent.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def store_monthly_sketches(
    lake: Lake, dataset: str, raw_df: DataFrame, lot_column: str = "lote"
) -> Table:
    """Upsert the row count and the lot and key sketches for each month in the contract's range.

    `lot_column` identifies the source of each row.
    """
    contract = lake.contract(dataset)
    parsed = ParsedTable(raw_df, [contract.date_field])
    event_date = parsed.value(contract.date_field)
    has_valid_date = (
        event_date.between(*contract.date_range)
        if contract.date_range
        else event_date.isNotNull()
    )
    # xxhash64 skips nulls, so keys with nulls in different columns could otherwise collide.
    key_hash = xxhash64(*[concat_ws("", column(name)) for name in contract.unique_keys])
    monthly_df = (
        parsed.rows.filter(has_valid_date)
        .groupBy(trunc(event_date, "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(column(lot_column).cast("string"), SKETCH_SIZE_LOG2).alias(
                "lots"
            ),
            theta_sketch_agg(key_hash, SKETCH_SIZE_LOG2).alias("keys"),
        )
    )
    sketch_table = lake.table("reports", f"{dataset}_sketches", monthly_df.schema)
    replace_groups(sketch_table, monthly_df, ["month"])
    return sketch_table


def estimate_distinct_by_period(monthly_sketches_df: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct lots and keys per month, per year and overall."""
    month = col("month")
    periods = array(
        format_period(month, "month"), format_period(month, "year"), lit("all")
    )
    lot_sketch, key_sketch = (
        theta_union_agg(name, SKETCH_SIZE_LOG2) for name in ("lots", "keys")
    )
    return (
        monthly_sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            theta_sketch_estimate(lot_sketch).alias("approx_lots"),
            theta_sketch_estimate(key_sketch).alias("approx_keys"),
        )
    )


def seasonal_percentiles(
    raw_df: DataFrame,
    contract: Contract,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of each numeric column by month of the year.

    Values outside the contract's bounds are included, since the result is used to assess them.
    """
    numeric_fields = contract.fields_of_type("numeric")
    parsed = ParsedTable(raw_df, [contract.date_field, *numeric_fields])
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        build_struct(
            measure=field.name,
            value_count=count(parsed.value(field)),
            values=percentile_approx(
                parsed.value(field), quantiles, PERCENTILE_ACCURACY
            ),
        )
        for field in numeric_fields
    ]
    event_date = parsed.value(contract.date_field)
    percentile_map = map_from_arrays(lit(list(percentiles)), "values")
    return (
        parsed.rows.filter(event_date.isNotNull())
        .groupBy(F.month(event_date).alias("month_no"))
        .agg(array(*summaries).alias("summaries"))
        .select("month_no", inline("summaries"))
        .select("*", explode(percentile_map).alias("pct", "approx_value"))
        .select("measure", "month_no", "pct", "value_count", "approx_value")
    )
