"""Daily, weekly and monthly demand trends by zone."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.clock import (
    HOUR,
    date_literal,
    elapsed_micros,
    month_label,
    month_start,
)
from fareflow.functions.money import to_cents, to_dollars
from fareflow.operators.quantiles import MEDIAN, continuous_quantiles
from fareflow.operators.span import get_date_span
from fareflow.operators.zones import with_zone_names
from fareflow.schema import DROPOFF, PICKUP
from fareflow.workspace import materialize


def rolling_week(silver: DataFrame) -> DataFrame:
    """Compute trips and revenue per zone over the trailing seven calendar days and the month to date."""
    daily_totals = (
        silver.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", "event_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.zeroifnull(F.sum(to_cents("total_amount"))).alias("cents"),
        )
    )
    week_window = (
        Window.partitionBy("pulocationid")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    month_window = Window.partitionBy(
        "pulocationid", F.trunc("event_date", "month")
    ).orderBy("event_date")
    return daily_totals.select(
        "pulocationid",
        "event_date",
        "trip_count",
        F.sum("trip_count").over(week_window).alias("trips_7d"),
        to_dollars(F.sum("cents").over(week_window)).alias("amount_7d"),
        F.sum("trip_count").over(month_window).alias("trips_month_to_date"),
        to_dollars(F.sum("cents").over(month_window)).alias("amount_month_to_date"),
    )


def month_over_month(silver: DataFrame) -> DataFrame:
    """Compute month-over-month demand growth and rank change per zone, including months with no trips."""
    trips_with_zone = silver.filter("pulocationid IS NOT NULL")
    counts = trips_with_zone.groupBy("pulocationid", "ingest_month").count()
    counts = materialize(
        counts.select(
            "pulocationid", month_start("ingest_month").alias("month"), "count"
        )
    )
    months = [day for day in get_date_span(counts, "month").days() if day.day == 1]
    grid = (
        counts.select("pulocationid")
        .distinct()
        .withColumn("month", F.explode(F.lit(months).cast("array<date>")))
    )
    filled = grid.join(counts, ["pulocationid", "month"], "left").withColumn(
        "trip_count", F.zeroifnull("count")
    )
    ranked = filled.withColumns(
        {
            "trips_per_day": F.col("trip_count") / F.dayofmonth(F.last_day("month")),
            "place": F.rank().over(
                Window.partitionBy("month").orderBy(F.desc("trip_count"))
            ),
        }
    )
    zone_window = Window.partitionBy("pulocationid").orderBy("month")
    return ranked.select(
        "pulocationid",
        month_label("month").alias("ingest_month"),
        "trip_count",
        "trips_per_day",
        F.try_divide("trips_per_day", F.lag("trips_per_day").over(zone_window)).alias(
            "growth"
        ),
        "place",
        (F.lag("place").over(zone_window) - F.col("place")).alias("places_gained"),
    )


def volume_anomalies(
    silver: DataFrame, weeks: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Find days when a zone's trip count deviates from its same-weekday mean over the preceding weeks.

    The score is the deviation in Poisson standard deviations. Each count is exploded onto the later
    dates whose baseline includes it, which also generates rows for dates when a zone had no trips.
    """
    counts = materialize(silver.groupBy("pulocationid", "event_date").count())
    span = get_date_span(counts)
    shifted_counts = (
        counts.filter("pulocationid IS NOT NULL")
        .withColumn("ahead", F.explode(F.expr(f"sequence(0, {7 * weeks}, 7)")))
        .withColumn("event_date", F.date_add("event_date", "ahead"))
        .filter(
            F.col("event_date").between(
                F.date_add(date_literal(span.first), 7 * weeks), date_literal(span.last)
            )
        )
    )
    daily_counts = shifted_counts.groupBy("pulocationid", "event_date").agg(
        F.expr("sum(if(ahead = 0, count, 0))").alias("trip_count"),
        F.expr(f"sum(if(ahead > 0, count, 0)) / {weeks}").alias("expected_trips"),
    )
    scored = daily_counts.withColumn(
        "score", F.expr("(trip_count - expected_trips) / sqrt(expected_trips + 1)")
    )
    return scored.filter(F.abs("score") >= threshold)


def weekly_rhythm(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips per day and exact median speed by borough, weekday (1 is Monday) and hour."""
    group_keys = ["pu_borough", "pickup_weekday", "pickup_hour"]
    speeds = with_zone_names(silver, zones).select(
        "pu_borough",
        "event_date",
        (F.weekday("event_date") + 1).alias("pickup_weekday"),
        F.hour(PICKUP).alias("pickup_hour"),
        F.try_divide("trip_distance", elapsed_micros(PICKUP, DROPOFF) / HOUR).alias(
            "mph"
        ),
    )
    medians = materialize(
        continuous_quantiles(
            speeds, group_keys, "mph", {"median_mph": MEDIAN}, ["event_date"]
        )
    )
    span = get_date_span(
        medians.selectExpr(
            "explode(array(min_event_date, max_event_date)) AS event_date"
        )
    )
    weekday_counts = Counter(day.isoweekday() for day in span.days())
    num_days = F.element_at(
        F.lit([weekday_counts[weekday] for weekday in range(1, 8)]),
        F.col("pickup_weekday"),
    )
    return medians.select(
        *group_keys,
        F.col("row_count").alias("trip_count"),
        (F.col("row_count") / num_days).alias("trips_per_day"),
        "median_mph",
    )
