"""Post-load inspection of table schemas, latest rows and Silver summary statistics."""

import logging
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.operators.quantiles import MEDIAN, discrete_quantiles
from fareflow.schema import DROPOFF, GOLD_ZONE_SCHEMA, PICKUP, PICKUP_NAMES

log = logging.getLogger(__name__)

LATEST_TRIPS = 10
LATEST_GOLD_ROWS = 20


def log_schema(name: str, df: DataFrame) -> str:
    """Log the table's schema as a tree and return the logged message."""
    message = f"Schema of {name}:\n{df.schema.treeString()}"
    log.info(message)
    return message


def get_latest_trips(silver: DataFrame, limit: int = LATEST_TRIPS) -> DataFrame:
    """Return the latest trips, breaking ties deterministically."""
    sort_order = map(
        F.desc, ("event_date", PICKUP, DROPOFF, "trip_distance", "fare_amount")
    )
    measures = (
        "trip_duration_minutes",
        "trip_distance",
        "fare_amount",
        "fare_per_mile",
    )
    preview = silver.select(PICKUP, DROPOFF, *measures, "event_date", "ingest_month")
    return preview.orderBy(*sort_order).limit(limit)


def get_latest_gold_rows(
    daily: DataFrame, by_zone: DataFrame, limit: int = LATEST_GOLD_ROWS
) -> DataFrame:
    """Union the latest rows of both Gold tables, tagged by `gold_table`. Daily rows have null zone names."""
    latest_daily = (
        daily.orderBy(F.desc("event_date"))
        .limit(limit)
        .withColumn("gold_table", F.lit("daily"))
    )
    latest_by_zone = (
        by_zone.orderBy(F.desc("event_date"), *PICKUP_NAMES)
        .limit(limit)
        .withColumn("gold_table", F.lit("zone"))
    )
    return latest_daily.unionByName(latest_by_zone, allowMissingColumns=True).select(
        "gold_table", *GOLD_ZONE_SCHEMA.names
    )


def compute_summary_stats(silver: DataFrame) -> DataFrame:
    """Return one row with the min and max trip duration, and the p50 and p99 of duration and fare per mile.

    A percentile sketch over the whole table would send one sketch per input split to a single
    task. Counting trips per value distributes the work and gives exact results.
    """
    measures = silver.selectExpr(
        "stack(2, true, CAST(trip_duration_minutes AS DOUBLE), false, fare_per_mile) AS (is_duration, value)"
    )
    probabilities = {
        "min": Fraction(0),
        "p50": MEDIAN,
        "p99": Fraction(99, 100),
        "max": Fraction(1),
    }
    quantiles = discrete_quantiles(measures, ["is_duration"], "value", probabilities)

    def get_quantile(name: str, is_duration: bool) -> Column:
        return F.max(F.when(F.col("is_duration") == is_duration, F.col(name)))

    return quantiles.agg(
        *(
            get_quantile(name, True).cast("bigint").alias(f"{name}_duration")
            for name in probabilities
        ),
        *(
            get_quantile(name, False).alias(f"{name}_fare_per_mile")
            for name in ("p50", "p99")
        ),
    )
