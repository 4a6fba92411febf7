"""CLI commands for trip audits, reports, sketches and models."""

from pyspark.sql import SparkSession

from fareflow.analytics import demand, fares, fleet, revenue, routes, sample
from fareflow.cli.common import write_or_show, load_required_zones
from fareflow.models import anomalies, duration, fare, forecast, tips, zone_types
from fareflow.network import communities, rank, travel_times
from fareflow.operators.lineage import load_history
from fareflow.operators.metrics import charge_components, daily_metrics
from fareflow.operators.versions import deduplicate_trips, net_refunds
from fareflow.operators.zones import with_zone_names
from fareflow.plans import summaries
from fareflow.quality import audits, clock_changes, coverage, profiles
from fareflow.slices import Dates, normalize_months
from fareflow.sources.layers import bronze_table, silver_table
from fareflow.sources.zone_lookup import read_zones

# Audits run on the Bronze table.
AUDITS = {
    "loads": load_history,
    "files": audits.file_yield,
    "columns": profiles.column_profile,
    "rules": audits.rule_impact,
    "misdated": audits.misdated_trips,
    "totals": audits.total_amount_gaps,
    "refunds": net_refunds,
    "endings": audits.rows_by_file_ending,
    "clock-changes": clock_changes.trips_across_clock_changes,
}

# Reports run on the Silver table. ZONE_REPORTS also require the zone dimension.
REPORTS = {
    "charge-components": lambda trips: charge_components(daily_metrics(trips)),
    "rolling-week": demand.rolling_week,
    "month-over-month": demand.month_over_month,
    "volume-anomalies": demand.volume_anomalies,
    "route-matrix": routes.origin_destination_matrix,
    "busiest-routes": routes.busiest_routes,
    "fare-outliers": fares.route_fare_outliers,
    "hourly-flow": fleet.hourly_flow,
    "daily-peaks": fleet.daily_peaks,
    "pickup-waits": fleet.wait_for_next_pickup,
    "distinct-trips": deduplicate_trips,
    "repeats": audits.repeat_inflation,
    "feed-gaps": coverage.feed_gaps,
    "drift": profiles.distribution_drift,
    "zone-rank": rank.rank_zones,
    "zone-communities": communities.find_communities,
    "travel-times": travel_times.shortest_travel_times,
    "zone-types": zone_types.cluster_zones,
    "demand-forecast": forecast.forecast_ahead,
    "demand-backtest": forecast.backtest_forecast,
}
ZONE_REPORTS = {
    "named-trips": lambda trips, zones: with_zone_names(
        trips, zones, ends=("pu", "do")
    ),
    "monthly-rollup": revenue.monthly_rollup,
    "top-zones": revenue.top_zones,
    "payment-mix": revenue.payment_mix,
    "airports": revenue.airport_trips,
    "weekly-rhythm": demand.weekly_rhythm,
    "fare-percentiles": fares.fare_per_mile_percentiles,
    "sample": sample.trip_sample,
}

# Model name -> (training function, scoring function).
MODELS = {
    "fare": (fare.train_fare_model, fare.quote_fares),
    "duration": (duration.train_duration_model, duration.predict_durations),
    "tip": (tips.train_tip_model, tips.predict_tips),
    "anomaly": (anomalies.train_anomaly_model, anomalies.score_anomalies),
}

# Measure name (also its sketch subdirectory) -> rollup function.
ROLLUPS = {"routes": summaries.distinct_routes, "fares": summaries.fare_percentiles}


def audit(
    spark: SparkSession,
    subject: str,
    bronze: str,
    months: list[str] | None = None,
    output: str | None = None,
) -> None:
    """Run an audit on the Bronze table."""
    write_or_show(
        AUDITS[subject](
            bronze_table(spark, bronze).read(months and normalize_months(months))
        ),
        output,
    )


def analyse(
    spark: SparkSession,
    report: str,
    silver: str,
    dates: Dates,
    zones: str | None = None,
    output: str | None = None,
) -> None:
    """Run a report on the Silver table."""
    trips = silver_table(spark, silver).read(dates)
    if report in ZONE_REPORTS:
        write_or_show(
            ZONE_REPORTS[report](trips, load_required_zones(spark, zones)), output
        )
    else:
        write_or_show(REPORTS[report](trips), output)


def sketch(
    spark: SparkSession, silver: str, zones: str, sketches: str, dates: Dates
) -> None:
    """Write daily route and fare sketches for the `roll-up` command."""
    trips = silver_table(spark, silver).read(dates)
    summaries.store_route_sketches(trips, f"{sketches}/routes")
    summaries.store_fare_sketches(trips, read_zones(spark, zones), f"{sketches}/fares")


def roll_up(
    spark: SparkSession, measure: str, sketches: str, output: str | None = None
) -> None:
    """Estimate monthly and overall distinct routes or fare percentiles from sketches, without scanning trips."""
    write_or_show(ROLLUPS[measure](spark, f"{sketches}/{measure}"), output)


def train(
    spark: SparkSession, model: str, silver: str, model_path: str, dates: Dates
) -> None:
    """Train a model on Silver trips and save it."""
    train_model, _ = MODELS[model]
    train_model(silver_table(spark, silver).read(dates), model_path)


def score(
    spark: SparkSession,
    model: str,
    silver: str,
    model_path: str,
    dates: Dates,
    output: str | None = None,
) -> None:
    """Score Silver trips with a saved model."""
    _, score_trips = MODELS[model]
    write_or_show(
        score_trips(silver_table(spark, silver).read(dates), model_path), output
    )


COMMANDS = (audit, analyse, sketch, roll_up, train, score)
