"""Traffic reports by route, defined as an ordered (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.money import to_cents, to_dollars
from fareflow.operators.quantiles import MEDIAN, discrete_quantiles
from fareflow.schema import ROUTE_KEY


def origin_destination_matrix(silver: DataFrame) -> DataFrame:
    """Compute trip count, revenue, mean distance and median duration by route and month."""
    group_keys = ["ingest_month", *ROUTE_KEY]
    sum_exprs = {
        "cents": to_cents("total_amount"),
        "hundredths": F.rint(F.col("trip_distance") * 100),
    }
    route_stats = discrete_quantiles(
        silver.dropna(subset=ROUTE_KEY),
        group_keys,
        "trip_duration_minutes",
        {"median_minutes": MEDIAN},
        sum_exprs,
    )
    origin_trip_count = F.sum("row_count").over(
        Window.partitionBy("ingest_month", "pulocationid")
    )
    return route_stats.select(
        *group_keys,
        F.col("row_count").alias("trip_count"),
        to_dollars("cents").alias("total_amount"),
        F.expr("hundredths / (100 * row_count)").alias("avg_trip_distance"),
        "median_minutes",
        (F.col("row_count") / origin_trip_count).alias("share_of_origin"),
    )


def busiest_routes(silver: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least `min_share` of their month's trips.

    `estimated_trips` is an exact count. A frequent-items sketch would not help here: each task's
    partial aggregate is already bounded by the number of zone pairs and, unlike sketches, the
    partial counts are merged in parallel.
    """
    routes = (
        silver.dropna(subset=ROUTE_KEY)
        .groupBy("ingest_month", *ROUTE_KEY)
        .agg(F.count("*").alias("estimated_trips"))
    )
    routes = routes.withColumn(
        "month_trips", F.sum("estimated_trips").over(Window.partitionBy("ingest_month"))
    )
    return routes.filter(F.col("estimated_trips") / F.col("month_trips") >= min_share)
