"""Named queries that run the models on a dataset directory.

The trip models are trained on all months except the latest, saved to a scratch directory on shared
storage, and loaded from there to score the latest month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.models import anomalies, duration, fare, forecast, tips, zone_types
from fareflow.schema import PICKUP, ROUTE_KEY, TRIP_KEY
from fareflow.sources.dataset import silver
from fareflow.workspace import scratch_folder


def hold_out_latest_month(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set (all earlier months) and a holdout set (the latest month)."""
    (latest_month,) = (
        trips.select("ingest_month").distinct().agg(F.max("ingest_month")).first()
    )
    return trips.filter(F.col("ingest_month") < latest_month), trips.filter(
        F.col("ingest_month") == latest_month
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an upfront fare quote for each trip in the latest month."""
    train_df, holdout_df = hold_out_latest_month(silver(spark, data_dir))
    path = scratch_folder(spark, "fare_model")
    fare.train_fare_model(train_df, path)
    return fare.quote_fares(
        holdout_df.select(
            PICKUP, *ROUTE_KEY, "ratecodeid", "trip_distance", "fare_amount"
        ),
        path,
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip in the latest month, with a prediction interval."""
    train_df, holdout_df = hold_out_latest_month(silver(spark, data_dir))
    path = scratch_folder(spark, "duration_model")
    duration.train_duration_model(train_df, path)
    return duration.predict_durations(
        holdout_df.select(PICKUP, *ROUTE_KEY, "trip_distance", "trip_duration_minutes"),
        path,
    )


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a generous tip for each card trip in the latest month."""
    train_df, holdout_df = hold_out_latest_month(silver(spark, data_dir))
    path = scratch_folder(spark, "tip_model")
    tips.train_tip_model(train_df, path)
    scored = tips.predict_tips(tips.label_card_trips(holdout_df), path)
    return scored.select(*TRIP_KEY, "fare_amount", "generous", "generous_probability")


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last two weeks, returning forecast and actual hourly pickups per zone."""
    return forecast.backtest_forecast(silver(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into five clusters by hourly pickup profile."""
    return zone_types.cluster_zones(silver(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for every Silver trip, relative to comparable trips."""
    trips = silver(spark, data_dir)
    path = scratch_folder(spark, "anomaly_model")
    anomalies.train_anomaly_model(trips, path)
    measures = ("trip_distance", "trip_duration_minutes", "fare_amount", "tip_amount")
    scored = anomalies.score_anomalies(trips, path)
    return scored.select(
        *TRIP_KEY, *measures, "anomaly_score", "anomaly_reason", "is_anomaly"
    )
