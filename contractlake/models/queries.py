"""Queries that fit the models on a folder of delivered tables."""

from pyspark.sql import DataFrame, SparkSession

from contractlake.contracts import WEATHER, YIELD
from contractlake.models.effects import fit_effects
from contractlake.models.prediction import predict_yields
from contractlake.sources.deliveries import Deliveries

TRAINING_SEASONS = ("2020", "2021", "2022", "2023")
PREDICTED_SEASON = "2024"


def lot_season_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each lot's long-term productivity and the yield level of each season and crop."""
    return fit_effects(Deliveries(spark, folder).clean(YIELD))


def yield_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict yields for `PREDICTED_SEASON`, training on the four preceding seasons."""
    deliveries = Deliveries(spark, folder)
    harvests_df = deliveries.clean(YIELD)
    weather_df = deliveries.clean(WEATHER)
    return predict_yields(harvests_df, weather_df, TRAINING_SEASONS, PREDICTED_SEASON)
