"""Fare-per-mile percentiles and fare outlier detection."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.money import to_cents
from fareflow.operators.joins import broadcast_if_small
from fareflow.operators.quantiles import continuous_quantiles, discrete_quantiles
from fareflow.operators.zones import with_zone_names
from fareflow.schema import ROUTE_KEY, TRIP_KEY
from fareflow.workspace import materialize

# Lower bound on the interquartile range, which would otherwise be zero on flat-rate routes.
MIN_SPREAD_CENTS = 100


def fare_per_mile_percentiles(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and p99 of the unrounded fare per mile by month and pickup borough."""
    trips = with_zone_names(silver, zones).withColumn(
        "rate", F.try_divide("fare_amount", "trip_distance")
    )
    probabilities = {
        f"p{percent}_fare_per_mile": Fraction(percent, 100) for percent in (50, 95, 99)
    }
    percentiles = continuous_quantiles(
        trips, ["ingest_month", "pu_borough"], "rate", probabilities
    )
    return percentiles.withColumnRenamed("row_count", "trip_count")


def route_fare_outliers(
    silver: DataFrame, min_trips: int = 8, spreads: int = 3
) -> DataFrame:
    """Return trips with a fare more than `spreads` interquartile ranges below their route's Q1 or above its Q3."""
    trips = silver.dropna(subset=ROUTE_KEY)
    quartiles = {"route_q1": Fraction(1, 4), "route_q3": Fraction(3, 4)}
    route_stats = discrete_quantiles(trips, ROUTE_KEY, "fare_amount", quartiles)
    route_stats = materialize(
        route_stats.filter(F.col("row_count") >= min_trips).drop("row_count")
    )
    fare = to_cents("fare_amount")
    q1 = to_cents("route_q1")
    q3 = to_cents("route_q3")
    tolerance = F.greatest(q3 - q1, F.lit(MIN_SPREAD_CENTS)) * spreads
    direction = F.when(fare < q1 - tolerance, "low").when(fare > q3 + tolerance, "high")
    return (
        trips.join(broadcast_if_small(route_stats), list(ROUTE_KEY))
        .select(
            *TRIP_KEY,
            "trip_distance",
            "fare_amount",
            *quartiles,
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )
