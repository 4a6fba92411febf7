"""Clustering of zones into types, such as commuter, nightlife or airport, by hourly pickup profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.schema import PICKUP
from fareflow.workspace import materialize


def build_hourly_profiles(silver: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return `trip_count` and a `profile` of 24 hourly pickup shares for zones with at least `min_trips` trips."""
    hourly_counts = (
        silver.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
    )
    zone_counts = hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trip_count"),
        F.expr("map_from_entries(collect_list((hour, count)))").alias("by_hour"),
    )
    return zone_counts.filter(F.col("trip_count") >= min_trips).selectExpr(
        "pulocationid",
        "trip_count",
        "transform(sequence(0, 23), hour -> zeroifnull(by_hour[hour]) / trip_count) AS profile",
    )


def cluster_zones(
    silver: DataFrame,
    clusters: int = 5,
    min_trips: int = 20,
    starts: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return each zone's `cluster_id` (the smallest zone id in its cluster) and `centre_distance`.

    K-means runs until the assignments stop changing. It can converge to a poor local optimum or
    produce an empty cluster, so the best of `starts` random initializations is used.
    """
    profiles = build_hourly_profiles(silver, min_trips).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    # Sort for reproducibility: random initialization depends on row order.
    profiles = materialize(profiles.sortWithinPartitions("pulocationid"))
    clusters = profiles.select("profile").distinct().limit(clusters).count()
    if clusters < 2:
        assignments = profiles.withColumns(
            {"prediction": F.lit(0), "centre": F.col("profile")}
        )
    else:
        models = (
            KMeans(k=clusters, tol=1e-12, maxIter=1000, seed=seed + run).fit(profiles)
            for run in range(starts)
        )
        model = min(models, key=_model_selection_key)
        centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
        assignments = model.transform(profiles).withColumn(
            "centre", centroids[F.col("prediction")]
        )
    squared_diffs = "zip_with(profile, centre, (share, mean) -> power(share - mean, 2))"
    return assignments.select(
        "pulocationid",
        "trip_count",
        F.min("pulocationid")
        .over(Window.partitionBy("prediction"))
        .alias("cluster_id"),
        F.expr(
            f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
        ).alias("centre_distance"),
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
