"""Predict a season's yields from crop, lot history and growing-period weather.

A ridge regression models the log ratio of a yield to its crop's mean. Lots are target-encoded with
leave-one-season-out means, so the model has a dozen or two coefficients regardless of the number
of lots, and a training row's own yield never leaks into its lot features.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    try_divide,
    when,
)

from contractlake.agronomy.growing_period import (
    LOT_HARVEST_KEYS,
    get_growing_period_weather,
)
from contractlake.contracts import YIELD
from contractlake.sources.scratch import materialize

CROPS = YIELD.field("cultivo").allowed_values
YIELD_FIELD = YIELD.field("rinde_kg_ha")

# Minimum number of readings for a growing-period mean to be representative.
MIN_READINGS = 30

# Yield rises with rain and then plateaus, so fit a linear spline with these knots (mean mm/day).
RAIN_KNOTS = (1.5, 3.0, 4.5, 6.0)

# Training yields are clamped to within this factor of the crop mean, which limits the influence
# of outliers caused by data entry errors.
MAX_RATIO = 3.0


def predict_yields(
    harvests_df: DataFrame,
    weather_df: DataFrame,
    training_seasons: Sequence[str],
    season: str,
) -> DataFrame:
    """Return `predicted_kg_ha` for each harvest of a known crop in the held-out `season`.

    `baseline_kg_ha`, the crop's mean training yield, is included as a benchmark.
    """
    if season in training_seasons:
        raise ValueError(f"Season {season!r} cannot be both learned from and predicted")
    harvests_df = harvests_df.filter(
        col("cultivo").isin(*CROPS) & col("campana").isin(*training_seasons, season)
    )
    is_training = col("campana") != season
    df = materialize(
        harvests_df.join(
            _compute_growing_period_means(harvests_df, weather_df),
            list(LOT_HARVEST_KEYS),
            "left",
        )
    ).withColumn("known_yield", when(is_training, col("rinde_kg_ha")))

    weather_features = _build_weather_features()
    known_yield = col("known_yield")
    train_means = (
        df.filter(is_training)
        .agg(
            avg(known_yield).alias("any_crop"),
            *[
                avg(when(col("cultivo") == crop, known_yield)).alias(crop)
                for crop in CROPS
            ],
            *[avg(feature).alias(name) for name, feature in weather_features.items()],
        )
        .first()
    )
    baseline = coalesce(
        *[when(col("cultivo") == crop, train_means[crop]) for crop in CROPS]
    )
    df = df.withColumn("baseline_kg_ha", baseline.cast("double"))
    mean_yield = coalesce("baseline_kg_ha", lit(train_means.any_crop))

    predicted_yield = mean_yield
    if train_means.any_crop:
        centered_features = {
            name: coalesce(feature - train_means[name], lit(0.0))
            for name, feature in weather_features.items()
        }
        ratio = _clamp(try_divide(known_yield, mean_yield), 1 / MAX_RATIO, MAX_RATIO)
        df = _fit_predict(
            df.withColumns({"label": log(ratio), **centered_features}),
            list(centered_features),
        )
        predicted_yield = mean_yield * exp("prediction")
    return df.filter(~is_training).select(
        *YIELD.unique_keys,
        "cultivo",
        "rinde_kg_ha",
        "baseline_kg_ha",
        _clamp(predicted_yield, YIELD_FIELD.minimum, YIELD_FIELD.maximum).alias(
            "predicted_kg_ha"
        ),
    )


def _compute_growing_period_means(
    harvests_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    means = [
        when(count(name) >= MIN_READINGS, avg(name)).alias(name)
        for name in ("precipitacion_mm", "temp_max", "humedad_pct")
    ]
    return (
        get_growing_period_weather(harvests_df, weather_df)
        .groupBy(*LOT_HARVEST_KEYS)
        .agg(*means)
    )


def _build_weather_features() -> dict[str, Column]:
    """Build the growing-period weather features, which are null if there are too few readings."""
    rain = col("precipitacion_mm")
    rain_features = {
        f"rain_{index}": _clamp(rain, 0, knot) for index, knot in enumerate(RAIN_KNOTS)
    }
    return {**rain_features, "heat": col("temp_max"), "humidity": col("humedad_pct")}


def _fit_predict(df: DataFrame, weather_columns: list[str]) -> DataFrame:
    """Fit on the rows that have a `label`, and add a `prediction` to every row."""
    # Include a lot's historical weather to control for its effect on the lot's historical yield.
    history_columns = ["label", *weather_columns]
    features = [
        *[col("cultivo") == crop for crop in CROPS],
        *map(col, weather_columns),
        *[coalesce(f"past_{name}", lit(0.0)) for name in history_columns],
    ]
    feature_vector = array_to_vector(
        array(*[feature.cast("double") for feature in features])
    )
    df = df.join(
        _compute_leave_one_season_out_means(df, history_columns),
        ["lote", "campana"],
        "left",
    )
    df = df.withColumn("features", feature_vector)
    model = LinearRegression(solver="normal", regParam=0.002).fit(
        df.dropna(subset=["label"])
    )
    return model.transform(df)


def _compute_leave_one_season_out_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute `past_<name>` per lot and season: the mean over the lot's other labelled seasons.

    Smoothing with a pseudo-count of half a season shrinks short histories towards zero, which
    represents an average lot.
    """
    has_label = col("label").isNotNull()
    season_means_df = df.groupBy("lote", "campana").agg(
        *[avg(when(has_label, col(name))).alias(name) for name in columns]
    )
    lot_window = Window.partitionBy("lote")
    smoothed_count = count("label").over(lot_window) - has_label.cast("int") + 0.5
    history_means = [
        (
            (F.sum(name).over(lot_window) - coalesce(name, lit(0.0))) / smoothed_count
        ).alias(f"past_{name}")
        for name in columns
    ]
    return season_means_df.select("lote", "campana", *history_means)


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
