"""Fleet activity reports: concurrent trips, net flow by zone and wait times.

These metrics depend on event order. To avoid skew from a busy zone or day, events with the same
timestamp are pre-aggregated and the timeline is split into hourly buckets that are processed
independently.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.clock import (
    HOUR,
    SECOND,
    date_literal,
    explode_date_range,
    floor_micros,
    from_micros,
    to_micros,
)
from fareflow.operators.span import get_date_span
from fareflow.schema import DROPOFF, PICKUP
from fareflow.workspace import materialize

DAY = 24 * HOUR


def _build_trip_events(silver: DataFrame) -> DataFrame:
    """Unpivot each trip into two events: `locationid`, `time` in microseconds, and a 1 in `pickups` or `dropoffs`."""
    trips = silver.withColumns({"start": to_micros(PICKUP), "stop": to_micros(DROPOFF)})
    return trips.selectExpr(
        "stack(2, pulocationid, start, 1, 0, dolocationid, stop, 0, 1) AS (locationid, time, pickups, dropoffs)"
    )


def _event_count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("pickups", "dropoffs")]


def hourly_flow(silver: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per zone and hour, with a running total since midnight."""
    hourly_counts = (
        _build_trip_events(silver)
        .filter("locationid IS NOT NULL")
        .groupBy("locationid", floor_micros("time", HOUR).alias("hour_start"))
        .agg(*_event_count_aggs())
        .withColumns(
            {
                "hour_start": from_micros("hour_start"),
                "net_inflow": F.expr("dropoffs - pickups"),
            }
        )
    )
    day_window = Window.partitionBy(
        "locationid", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return hourly_counts.withColumn(
        "net_since_midnight", F.sum("net_inflow").over(day_window)
    )


def daily_peaks(silver: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per date and the time it was first reached.

    A trip is active over the half-open interval [pickup, dropoff). The peak is the number of trips
    carried over at midnight plus the day's maximum cumulative net pickups.
    """
    daily_stats = _count_active_trips_at_midnight(silver).join(
        _get_daily_peak_net_pickups(silver), "event_date", "left"
    )
    return daily_stats.selectExpr(
        "event_date",
        "carried_over + greatest(rise, 0) AS peak_trips",
        "if(rise > 0, risen_at, CAST(event_date AS TIMESTAMP_NTZ)) AS peak_at",
        "carried_over",
    )


def _count_active_trips_at_midnight(silver: DataFrame) -> DataFrame:
    """Count the earlier trips still active at the start of each date, from the first pickup date to the last."""
    last_date = from_micros(to_micros(DROPOFF) - 1).cast("date")
    interval_counts = materialize(
        silver.groupBy("event_date", last_date.alias("last_date")).count()
    )
    span = get_date_span(interval_counts)
    carryover_dates = explode_date_range(
        F.date_add("event_date", 1), F.least("last_date", date_literal(span.last))
    )
    carryover_counts = interval_counts.select(
        carryover_dates.alias("event_date"), "count"
    )
    date_spine = silver.sparkSession.range(span.day_count()).select(
        F.date_add(date_literal(span.first), F.col("id").cast("int")), F.lit(0)
    )
    return (
        carryover_counts.union(date_spine)
        .groupBy("event_date")
        .agg(F.sum("count").alias("carried_over"))
    )


def _get_daily_peak_net_pickups(silver: DataFrame) -> DataFrame:
    """Return each date's maximum running total of pickups minus dropoffs and the time it was first reached."""
    # Exclude dropoffs at exactly midnight, since those trips are not in the carryover count.
    events = _build_trip_events(silver).filter(f"pickups = 1 OR pmod(time, {DAY}) != 0")
    deltas = events.groupBy("time").agg(
        F.expr("sum(pickups - dropoffs)").alias("change")
    )
    hourly_peaks = (
        deltas.withColumn("hour", floor_micros("time", HOUR))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("time"))
        )
        .groupBy("hour")
        .agg(F.sum("change").alias("change"), *_peak_net_pickup_aggs())
    )
    day_window = Window.partitionBy("event_date").orderBy("hour")
    return (
        hourly_peaks.withColumn("event_date", from_micros("hour").cast("date"))
        .withColumn(
            "rise", F.col("rise") + F.sum("change").over(day_window) - F.col("change")
        )
        .groupBy("event_date")
        .agg(*_peak_net_pickup_aggs())
        .withColumn("risen_at", from_micros("time"))
    )


def _peak_net_pickup_aggs() -> list[Column]:
    return [
        F.max("rise").alias("rise"),
        F.expr("max_by(time, (rise, -time))").alias("time"),
    ]


def wait_for_next_pickup(
    silver: DataFrame, max_wait: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count dropoffs followed by a pickup in the same zone, with the average wait, by zone and hour of day.

    This is an as-of join that avoids generating dropoff-pickup pairs. With time buckets of size `max_wait`,
    a dropoff's matching pickup is either later in the same bucket or the first pickup in the next one.
    """
    max_wait_micros = max_wait // timedelta(microseconds=1)
    partition_keys = ["locationid", "slot"]
    events = (
        _build_trip_events(silver)
        .filter("locationid IS NOT NULL")
        .groupBy("locationid", "time")
        .agg(*_event_count_aggs())
    )
    events = events.withColumn("slot", floor_micros("time", max_wait_micros))
    # Copy each bucket's first pickup to the end of the previous bucket.
    lookahead = (
        silver.filter("pulocationid IS NOT NULL")
        .select(
            F.col("pulocationid").alias("locationid"), to_micros(PICKUP).alias("time")
        )
        .groupBy(
            "locationid",
            (floor_micros("time", max_wait_micros) - max_wait_micros).alias("slot"),
        )
        .agg(
            F.min("time").alias("time"),
            F.lit(1).alias("pickups"),
            F.lit(0).alias("dropoffs"),
        )
    )
    asof_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(F.desc("time"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    wait_micros = F.min(F.expr("if(pickups > 0, time, NULL)")).over(
        asof_window
    ) - F.col("time")
    dropoffs = (
        events.unionByName(lookahead)
        .withColumn("wait", wait_micros)
        .filter("dropoffs > 0")
        .withColumn("followed", F.expr(f"if(wait <= {max_wait_micros}, dropoffs, 0)"))
    )
    total_wait_seconds = F.sum(F.col("followed") * (F.col("wait") / SECOND))
    return dropoffs.groupBy(
        F.col("locationid").alias("dolocationid"),
        F.hour(from_micros("time")).alias("dropoff_hour"),
    ).agg(
        F.sum("dropoffs").alias("dropoffs"),
        F.sum("followed").alias("followed"),
        F.try_divide(total_wait_seconds, F.sum("followed")).alias("avg_wait_seconds"),
    )
