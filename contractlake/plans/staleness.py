"""Find gold seasons that are stale relative to silver and need a rebuild.

Gold is written one season at a time but summarises all weather, so new readings make seasons stale
until they are rerun. A lot whose harvests were all withdrawn also keeps its old gold rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if

from contractlake.functions.columns import column
from contractlake.operators.comparison import compare_rows
from contractlake.operators.enrich import join_weather_summary
from contractlake.plans.layers import read_silver_harvests, summarize_silver_weather
from contractlake.sources.lake import Lake

# Output count column for each outcome of comparing stored gold with recomputed gold.
_COUNT_COLUMN_BY_STATUS = {
    "same": "current_rows",
    "different": "outdated_rows",
    "right_only": "missing_rows",
    "left_only": "orphaned_rows",
}


def audit_gold(lake: Lake) -> DataFrame:
    """Count current, outdated, missing and orphaned gold rows per season. Read-only."""
    gold = lake.gold()
    keys = lake.harvests.unique_keys
    expected = join_weather_summary(
        read_silver_harvests(lake), summarize_silver_weather(lake)
    )
    value_columns = [name for name in gold.schema.names if name not in keys]
    outcome = col("outcome")
    return (
        compare_rows(gold.read(), expected, keys, value_columns)
        .groupBy(column(lake.harvests.season_column))
        .agg(
            *[
                count_if(outcome == status).alias(name)
                for status, name in _COUNT_COLUMN_BY_STATUS.items()
            ],
            bool_and(outcome == "same").alias("up_to_date"),
        )
    )
