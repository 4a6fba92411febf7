"""Named queries that run the analytics reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from fareflow.analytics import demand, fares, fleet, revenue, routes, sample
from fareflow.sources.dataset import silver, zones


def gold_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by month, borough and zone, with subtotals and a grand total."""
    return revenue.monthly_rollup(silver(spark, data_dir), zones(spark, data_dir))


def top_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones by revenue for each borough and day."""
    return revenue.top_zones(silver(spark, data_dir), zones(spark, data_dir))


def payment_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment type counts and card tip metrics by month and borough."""
    return revenue.payment_mix(silver(spark, data_dir), zones(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips, revenue and fees to and from each airport."""
    return revenue.airport_trips(silver(spark, data_dir), zones(spark, data_dir))


def zone_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing seven-day and month-to-date trips and revenue per pickup zone."""
    return demand.rolling_week(silver(spark, data_dir))


def zone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month demand growth and rank change per pickup zone."""
    return demand.month_over_month(silver(spark, data_dir))


def zone_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a zone's demand is unusually high or low compared with the previous four weeks."""
    return demand.volume_anomalies(silver(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and median speed by borough, weekday and hour."""
    return demand.weekly_rhythm(silver(spark, data_dir), zones(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly origin-destination matrix with volume, revenue, distance and median duration."""
    return routes.origin_destination_matrix(silver(spark, data_dir))


def heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of their month's trips."""
    return routes.busiest_routes(silver(spark, data_dir))


def exact_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fare-per-mile percentiles by month and borough."""
    return fares.fare_per_mile_percentiles(
        silver(spark, data_dir), zones(spark, data_dir)
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route."""
    return fares.route_fare_outliers(silver(spark, data_dir))


def zone_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net inflow (dropoffs minus pickups) per zone and hour, indicating taxi surplus or shortage."""
    return fleet.hourly_flow(silver(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent trips, a proxy for the required fleet size."""
    return fleet.daily_peaks(silver(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average wait from a dropoff to the next pickup, by dropoff zone and hour of day."""
    return fleet.wait_for_next_pickup(silver(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 20 trips per day and borough."""
    return sample.trip_sample(silver(spark, data_dir), zones(spark, data_dir))
