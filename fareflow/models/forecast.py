"""Hourly pickup forecasts per zone, based on weekly seasonality.

A zone's mean for a given hour of the week is based on few observations and is noisy in low-volume
zones. The forecast therefore uses the citywide seasonal profile, scaled to the zone's volume, as a prior
and updates it with the zone's observed counts (a gamma-Poisson model): first by hour and day type
(working day or weekend), then by hour and day of week.
"""

from collections import Counter
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.clock import date_literal, explode_date_range
from fareflow.operators.span import get_date_span
from fareflow.schema import PICKUP
from fareflow.slices import DateSlice
from fareflow.workspace import materialize

# Prior strengths: the expected trip count at which a zone's observed counts get half the weight. Hourly
# profiles differ widely between zones, while day-of-week effects differ little.
HOUR_PRIOR_TRIPS = 4
WEEKDAY_PRIOR_TRIPS = 30

_HOUR_START = (
    "CAST(event_date AS TIMESTAMP_NTZ) + make_dt_interval(0, hour) AS hour_start"
)


def hourly_pickups(silver: DataFrame) -> DataFrame:
    """Count `trips` per `pulocationid`, `event_date` and `hour`, and checkpoint the result. Empty hours are omitted."""
    grouped = silver.groupBy("pulocationid", "event_date", F.hour(PICKUP).alias("hour"))
    return materialize(grouped.agg(F.count("*").alias("trips")))


def forecast_pickups(
    pickups: DataFrame, history: DateSlice, horizon: DateSlice
) -> DataFrame:
    """Return `predicted_trips` for every hour of `horizon` and every zone with pickups in `history`."""
    grid_keys = ["pulocationid", "weekday", "hour"]
    history_df = pickups.filter(history.covers() & F.col("pulocationid").isNotNull())
    observed_counts = (
        history_df.withColumn("weekday", F.weekday("event_date"))
        .groupBy(*grid_keys)
        .agg(F.sum("trips").alias("trips"))
    )
    grid = (
        history_df.select("pulocationid")
        .distinct()
        .withColumn("weekday", F.expr("explode(sequence(0, 6))"))
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .join(observed_counts, grid_keys, "left")
        .fillna(0, ["trips"])
    )

    def sum_over(column: str, *partition_keys: Column | str) -> Column:
        return F.sum(column).over(Window.partitionBy(*partition_keys))

    def compute_posterior_mean(
        observed: Column, expected: Column, prior_trips: int
    ) -> Column:
        return F.col("expected") * (observed + prior_trips) / (expected + prior_trips)

    day_type_keys = ("pulocationid", "hour", F.col("weekday") >= 5)
    weekday_counts = Counter(day.weekday() for day in history.days())
    n_weeks = F.lit([weekday_counts[weekday] for weekday in range(7)])[F.col("weekday")]
    # For days of the week missing from the history, fall back to the zone's mean for that hour.
    hourly_mean = F.try_divide(
        sum_over("trips", "pulocationid", "hour"), F.lit(history.day_count())
    )
    rates = (
        grid.withColumn("city", sum_over("trips", "weekday", "hour"))
        .withColumn(
            "expected",
            F.col("city")
            / sum_over("city", "pulocationid")
            * sum_over("trips", "pulocationid"),
        )
        .withColumn(
            "expected",
            compute_posterior_mean(
                sum_over("trips", *day_type_keys),
                sum_over("expected", *day_type_keys),
                HOUR_PRIOR_TRIPS,
            ),
        )
        .withColumn(
            "expected",
            compute_posterior_mean(
                F.col("trips"), F.col("expected"), WEEKDAY_PRIOR_TRIPS
            ),
        )
        .withColumn(
            "predicted_trips",
            F.coalesce(F.try_divide("expected", n_weeks), hourly_mean),
        )
    )
    rates_by_date = rates.withColumn(
        "event_date",
        explode_date_range(date_literal(horizon.first), date_literal(horizon.last)),
    )
    return rates_by_date.filter("weekday(event_date) = weekday").select(
        "pulocationid", "event_date", "hour", "predicted_trips"
    )


def forecast_ahead(silver: DataFrame, days: int = 14) -> DataFrame:
    """Forecast `days` days beyond the latest pickup date, using the full history."""
    pickups = hourly_pickups(silver)
    history = get_date_span(pickups)
    horizon = DateSlice(
        history.last + timedelta(days=1), history.last + timedelta(days=days)
    )
    return forecast_pickups(pickups, history, horizon).selectExpr(
        "pulocationid", _HOUR_START, "predicted_trips"
    )


def backtest_forecast(silver: DataFrame, days: int = 14) -> DataFrame:
    """Hold out the last `days` days, forecast them from earlier data, and return actual and predicted trips."""
    pickups = hourly_pickups(silver)
    span = get_date_span(pickups)
    history = DateSlice(span.first, span.last - timedelta(days=days))
    horizon = DateSlice(history.last + timedelta(days=1), span.last)
    forecast = forecast_pickups(pickups, history, horizon)
    with_actuals = forecast.join(
        pickups.filter(horizon.covers()), ["pulocationid", "event_date", "hour"], "left"
    )
    return with_actuals.selectExpr(
        "pulocationid",
        _HOUR_START,
        "zeroifnull(trips) AS actual_trips",
        "predicted_trips",
    )
