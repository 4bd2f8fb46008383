"""Production totals, lot rankings and season-over-season yield comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from contractlake.functions.exact import in_units, rounded_weighted_mean

SEASON_CROP_KEYS = ["campana", "cultivo"]

# Grain labels for the season and crop cube, indexed by grouping ID.
_GRAINS = ["season_crop", "season", "crop", "total"]


def aggregate_production(harvests: DataFrame) -> DataFrame:
    """Aggregate harvests, lots, area, production and yield by season and crop, with subtotals."""
    # Pre-aggregate by lot to reduce the rows that the cube expands for each grouping set.
    lot_totals = (
        _filter_measured_harvests(harvests)
        .groupBy(*SEASON_CROP_KEYS, "lote")
        .agg(
            count("*").alias("harvests"),
            _total_area_ha().alias("area"),
            _total_production_kg().alias("kilograms"),
        )
    )
    cube = lot_totals.cube(*SEASON_CROP_KEYS).agg(
        get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
        F.sum("harvests").alias("harvests"),
        count_distinct("lote").alias("lots"),
        F.sum("area").alias("area_ha"),
        (F.sum("kilograms") / 1000).alias("production_t"),
        (F.sum("kilograms") / F.sum("area")).alias("yield_kg_ha"),
    )
    return cube.select("grain", *[name for name in cube.columns if name != "grain"])


def get_top_lots_by_rain_efficiency(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` lots per season and crop, ranked by best yield per millimetre of rain."""
    output_columns = [
        "fecha_cosecha",
        "rinde_kg_ha",
        "total_precip_mm",
        "rinde_por_mm_precip",
    ]
    best_per_lot = (
        gold.filter(col("cultivo").isNotNull() & col("rinde_por_mm_precip").isNotNull())
        .groupBy(*SEASON_CROP_KEYS, "lote")
        .agg(F.min(struct(-col("rinde_por_mm_precip"), *output_columns)).alias("best"))
        .select(*SEASON_CROP_KEYS, "lote", *[f"best.{name}" for name in output_columns])
    )
    # Spark applies the `top_n` limit within each task before shuffling for the window.
    rank_window = Window.partitionBy(*SEASON_CROP_KEYS).orderBy(
        desc("rinde_por_mm_precip"), "lote"
    )
    rank = row_number().over(rank_window).alias("lot_rank")
    return best_per_lot.select(*SEASON_CROP_KEYS, rank, "lote", *output_columns).filter(
        col("lot_rank") <= top_n
    )


def compute_seasonal_yield_change(harvests: DataFrame) -> DataFrame:
    """Compare each lot's mean yield of a crop with the previous season in which it grew that crop.

    Only seasons labelled with a four-digit year are included, since others cannot be ordered.
    """
    seasonal_yields = (
        _filter_measured_with_lot_and_crop(harvests)
        .filter(col("campana").rlike(r"\A\d{4}\z"))
        .groupBy("lote", "cultivo", "campana")
        .agg((_total_production_kg() / _total_area_ha()).alias("yield_kg_ha"))
    )
    season_window = Window.partitionBy("lote", "cultivo").orderBy("campana")
    return seasonal_yields.select(
        "*",
        lag("campana").over(season_window).alias("previous_campana"),
        lag("yield_kg_ha").over(season_window).alias("previous_yield_kg_ha"),
    ).withColumn("yield_ratio", try_divide("yield_kg_ha", "previous_yield_kg_ha"))


def benchmark_lots(harvests: DataFrame) -> DataFrame:
    """Compute each lot's mean yield, its rank among peers and its ratio to the peer median.

    Peers are lots with the same crop and season. Equal yields share a rank.
    """
    mean_yield = rounded_weighted_mean("rinde_kg_ha", "superficie_ha", digits=1)
    lot_yields = (
        _filter_measured_with_lot_and_crop(harvests)
        .groupBy(*SEASON_CROP_KEYS, "lote")
        .agg(mean_yield.alias("yield_kg_ha"))
    )

    # Rounded yields are bounded: at most 250,001 distinct values per group, for any number of lots.
    yield_counts = lot_yields.groupBy(*SEASON_CROP_KEYS, "yield_kg_ha").count()
    cumulative_window = Window.partitionBy(*SEASON_CROP_KEYS).orderBy("yield_kg_ha")
    peer_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = yield_counts.select(
        "*",
        F.sum("count").over(cumulative_window).alias("at_or_below"),
        F.sum("count").over(peer_window).alias("peer_count"),
    )
    yield_tenths = in_units(col("yield_kg_ha"), 10)
    midpoint_offset = col("at_or_below") * 2 - col("peer_count")
    median_low = F.min(when(midpoint_offset >= 0, yield_tenths)).over(peer_window)
    median_high = F.min(when(midpoint_offset > 0, yield_tenths)).over(peer_window)
    peer_stats = cumulative_counts.select(
        *SEASON_CROP_KEYS,
        "yield_kg_ha",
        "peer_count",
        ((median_low + median_high) / 20).alias("peer_median"),
        (col("peer_count") - col("at_or_below") + 1).alias("lot_rank"),
    )
    return lot_yields.join(peer_stats, [*SEASON_CROP_KEYS, "yield_kg_ha"]).select(
        *lot_yields.columns,
        "peer_count",
        "peer_median",
        "lot_rank",
        try_divide("yield_kg_ha", "peer_median").alias("yield_index"),
    )


def _filter_measured_harvests(harvests: DataFrame) -> DataFrame:
    return harvests.filter(col("rinde_kg_ha").isNotNull() & (col("superficie_ha") > 0))


def _filter_measured_with_lot_and_crop(harvests: DataFrame) -> DataFrame:
    return _filter_measured_harvests(harvests).filter(
        col("lote").isNotNull() & col("cultivo").isNotNull()
    )


def _total_area_ha() -> Column:
    return F.sum("superficie_ha")


def _total_production_kg() -> Column:
    return F.sum(col("rinde_kg_ha") * col("superficie_ha"))
