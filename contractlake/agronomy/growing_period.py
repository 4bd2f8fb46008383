"""Weather metrics over the growing period before each harvest, not the lot's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    date_add,
    datediff,
    length,
    lit,
    lpad,
    position,
    split,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from contractlake.contracts import MEASURES, YIELD
from contractlake.operators.enrich import (
    join_weather_summary,
    daily_contributions,
    summarize_totals,
)
from contractlake.operators.temporal import (
    as_of_join,
    join_lookback_window,
    sum_lookback_window,
)

GROWING_DAYS = 120
DRY_DAY_THRESHOLD_MM = 1

LOT_HARVEST_KEYS = ("lote", "fecha_cosecha")
METRICS = ("avg_temp_max", "avg_temp_min", "total_precip_mm", "avg_humedad_pct")

_DAYS_PER_BITMASK = 60


def get_growing_period_weather(
    harvests: DataFrame, weather: DataFrame, days: int = GROWING_DAYS
) -> DataFrame:
    """Return the weather rows in the `days` days before each lot's harvest dates."""
    return join_lookback_window(
        harvests, "fecha_cosecha", weather, "fecha", "lote", days
    )


def build_preharvest_gold(
    harvests: DataFrame, weather: DataFrame, days: int = GROWING_DAYS
) -> DataFrame:
    """Build gold rows with weather aggregated over the `days` days before each harvest."""
    contributions = daily_contributions()
    totals = sum_lookback_window(
        harvests, "fecha_cosecha", weather, "fecha", "lote", days, contributions
    )
    summary = summarize_totals(totals.filter("days > 0"), LOT_HARVEST_KEYS)
    return join_weather_summary(harvests, summary, LOT_HARVEST_KEYS)


def join_weather_as_of_harvest(harvests: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each harvest to its lot's latest reading on or before that date, with no age limit."""
    return as_of_join(harvests, "fecha_cosecha", weather, "fecha", "lote").select(
        *YIELD.unique_keys,
        col("fecha").alias("weather_date"),
        datediff("fecha_cosecha", "fecha").alias("age_days"),
        *MEASURES,
    )


def find_longest_dry_spells(
    harvests: DataFrame, weather: DataFrame, days: int = GROWING_DAYS
) -> DataFrame:
    """Find the longest run of dry days before each harvest, breaking ties by earliest start.

    A day without a precipitation reading ends a run. To avoid a sort, each period's dry days are
    aggregated into bitmasks, earliest day first. The longest spell is then the longest run of
    ones in the concatenated binary string.
    """
    observed = get_growing_period_weather(
        harvests, weather.filter(col("precipitacion_mm").isNotNull()), days
    )
    day_offset = days - datediff("fecha_cosecha", "fecha")
    bit_offset = day_offset % _DAYS_PER_BITMASK
    bit = call_function(
        "shiftleft", lit(1).cast("long"), _DAYS_PER_BITMASK - 1 - bit_offset
    )
    is_dry = col("precipitacion_mm") < DRY_DAY_THRESHOLD_MM
    bitmasks = [
        bit_or(when(is_dry & (day_offset - bit_offset == mask_start), bit).otherwise(0))
        for mask_start in range(0, days, _DAYS_PER_BITMASK)
    ]
    periods = observed.groupBy(*LOT_HARVEST_KEYS).agg(
        count("*").cast("int").alias("observed_days"),
        concat(*[lpad(F.bin(mask), _DAYS_PER_BITMASK, "0") for mask in bitmasks]).alias(
            "dry_days"
        ),
    )
    longest_spell = array_max(split("dry_days", "0"))
    spell_start = date_add(
        "fecha_cosecha", position(longest_spell, col("dry_days")) - 1 - days
    )
    return harvests.join(periods, list(LOT_HARVEST_KEYS), "left").select(
        *YIELD.unique_keys,
        coalesce("observed_days", lit(0)).alias("observed_days"),
        length(longest_spell).alias("longest_dry_days"),
        when(longest_spell != "", spell_start).alias("spell_start"),
    )


def correlate_yield(preharvest: DataFrame, min_weather_days: int = 100) -> DataFrame:
    """Compute the Pearson correlation and least-squares fit of yield by crop and weather metric."""
    pairs = (
        preharvest.filter(col("dias_con_datos_clima") >= min_weather_days)
        .unpivot(
            ["cultivo", col("rinde_kg_ha").alias("y")], list(METRICS), "metric", "x"
        )
        .dropna()
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("x", "y"))
    covariance = when(y_varies, covar_pop("x", "y")).otherwise(0.0)
    stddev_product = stddev_pop("x") * stddev_pop("y")
    slope = when(x_varies, try_divide(covariance, var_pop("x")))
    return pairs.groupBy("cultivo", "metric").agg(
        count("*").alias("pairs"),
        when(x_varies & y_varies, try_divide(covariance, stddev_product)).alias(
            "correlation"
        ),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
    )
