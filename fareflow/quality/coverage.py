"""Completeness checks that find days, hours and vendors without trips."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.clock import (
    explode_date_range,
    elapsed_micros,
    elapsed_minutes,
    floor_micros,
    month_start,
    to_micros,
)
from fareflow.schema import PICKUP


def find_hours_without_trips(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Report the Silver trip count and hours without trips for every date in Bronze's months."""
    first_day = month_start("ingest_month")
    months = bronze.select("ingest_month").distinct()
    calendar = months.select(
        explode_date_range(first_day, F.last_day(first_day)).alias("event_date")
    )
    daily_stats = silver.groupBy("event_date").agg(
        F.count("*").alias("trip_count"),
        F.expr(f"bit_or(shiftleft(1, hour({PICKUP})))").alias("busy_hours"),
    )
    empty_hours = F.expr(
        "filter(sequence(0, 23), hour -> bit_get(busy_hours, hour) = 0)"
    )
    return (
        calendar.join(daily_stats, "event_date", "left")
        .fillna(0)
        .select(
            "event_date",
            "trip_count",
            F.size(empty_hours).alias("empty_hours"),
            F.get(empty_hours, 0).alias("first_empty_hour"),
        )
    )


def feed_gaps(
    silver: DataFrame, longer_than: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find gaps exceeding `longer_than` between each vendor's consecutive pickups.

    Such a gap cannot fit within a time bucket of that length, so only each bucket's first and last pickup
    are needed. This limits the window to a few rows per vendor and day, even with heavy vendor skew.
    """
    threshold_micros = longer_than // timedelta(microseconds=1)
    buckets = (
        silver.filter("vendorid IS NOT NULL")
        .groupBy(
            "vendorid", floor_micros(to_micros(PICKUP), threshold_micros).alias("slot")
        )
        .agg(F.min(PICKUP).alias("gap_end"), F.max(PICKUP).alias("last_pickup"))
    )
    gaps = buckets.withColumn(
        "gap_start",
        F.lag("last_pickup").over(Window.partitionBy("vendorid").orderBy("slot")),
    )
    return gaps.filter(
        elapsed_micros("gap_start", "gap_end") > threshold_micros
    ).select(
        "vendorid",
        "gap_start",
        "gap_end",
        elapsed_minutes("gap_start", "gap_end").alias("gap_minutes"),
    )
