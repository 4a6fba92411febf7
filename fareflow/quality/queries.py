"""Data quality checks exposed as named queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.cleaning import clean_trips, with_derived_columns
from fareflow.operators.conform import union_conformed_tables
from fareflow.operators.metrics import daily_metrics, zone_metrics
from fareflow.operators.versions import select_latest_delivery
from fareflow.quality import (
    audits,
    changes,
    constraints,
    coverage,
    csv_lines,
    inspection,
    profiles,
    reconciliation,
)
from fareflow.quality.clock_changes import CITY_TIME_ZONE, trips_across_clock_changes
from fareflow.schema import (
    BIGINT,
    DOUBLE,
    DROPOFF,
    PICKUP,
    ROUTE_KEY,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from fareflow.sources import dataset, layers
from fareflow.workspace import scratch_folder


def silver_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the five Silver constraints before and after cleaning."""
    bronze = dataset.raw_trips(spark, data_dir)
    silver = clean_trips(bronze)
    inspection.log_schema("Silver", silver)
    bronze_report = constraints.build_constraint_report(
        with_derived_columns(bronze)
    ).select(F.lit("bronze").alias("layer"), "*")
    silver_report = constraints.build_constraint_report(silver).select(
        F.lit("silver").alias("layer"), "*"
    )
    return bronze_report.union(silver_report)


def silver_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and percentiles of trip duration and fare per mile over all of Silver."""
    return inspection.compute_summary_stats(dataset.silver(spark, data_dir))


def silver_latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest Silver trips."""
    return inspection.get_latest_trips(dataset.silver(spark, data_dir))


def gold_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily and zone Gold tables, then read back the twenty latest rows of each."""
    silver = dataset.silver(spark, data_dir)
    daily_table = layers.gold_daily_table(spark, scratch_folder(spark, "gold_daily"))
    zone_table = layers.gold_zone_table(spark, scratch_folder(spark, "gold_by_zone"))
    daily_table.overwrite(daily_metrics(silver))
    zone_table.overwrite(zone_metrics(silver, dataset.zones(spark, data_dir)))
    gold_daily = daily_table.read()
    gold_by_zone = zone_table.read()
    inspection.log_schema("Gold daily", gold_daily)
    inspection.log_schema("Gold by pickup zone", gold_by_zone)
    return inspection.get_latest_gold_rows(gold_daily, gold_by_zone)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Gold daily from the initial deliveries against Silver updated with reissued and new months."""
    initial_trips = dataset.raw_trips(spark, data_dir)
    current_trips = select_latest_delivery(
        initial_trips, dataset.read_reissued_trips(spark, data_dir)
    )
    current_trips = current_trips.unionByName(
        dataset.read_new_trips(spark, data_dir), allowMissingColumns=True
    )
    return reconciliation.reconcile_gold(
        clean_trips(current_trips), daily_metrics(clean_trips(initial_trips))
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines and read them back with their file, line number and reason."""
    path = scratch_folder(spark, "bad_lines")
    csv_lines.quarantine_lines(
        dataset.read_table(spark, data_dir, "trip_csv_lines"), path
    )
    return csv_lines.bad_line_table(spark, path).read()


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each column per ingest month."""
    return profiles.column_profile(dataset.raw_trips(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare, distance and duration distributions."""
    return profiles.distribution_drift(dataset.silver(spark, data_dir))


def landed_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that differ from the declared schema in each Parquet month, and the values lost as a result."""
    old_changes, standard_changes, new_changes = (
        changes.layout_changes(dataset.read_table(spark, data_dir, name))
        for name in ("raw_trips_old", "raw_trips", "raw_trips_new")
    )
    return old_changes.union(standard_changes).union(new_changes)


def zone_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zones added, removed, moved or renamed in the revised lookup, with their trips and revenue."""
    zones = dataset.zones(spark, data_dir)
    revised_zones = dataset.read_revised_zones(spark, data_dir)
    return changes.detect_zone_changes(
        zones, revised_zones, dataset.silver(spark, data_dir)
    )


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows failing each cleaning rule per month, with the trips and revenue removed by that rule alone."""
    return audits.rule_impact(dataset.raw_trips(spark, data_dir))


def clock_change_trips(
    spark: SparkSession, data_dir: str, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Find raw trips in all feeds that span a DST transition, with their wall-clock and actual durations."""
    location_types = dict.fromkeys(ROUTE_KEY, BIGINT)
    timestamp_types = dict.fromkeys((PICKUP, DROPOFF), TIMESTAMP_NTZ)
    common_schema = struct(
        vendorid=BIGINT,
        **timestamp_types,
        **location_types,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        ingest_month=STRING
    )
    feeds = ("raw_trips", "raw_trips_old", "raw_trips_new", "raw_trips_clock")
    trips = union_conformed_tables(
        dataset.read_table(spark, data_dir, name).to(common_schema) for name in feeds
    )
    return trips_across_clock_changes(trips, time_zone)


def gold_repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and resent records inflate each day's published trip count and revenue."""
    return audits.repeat_inflation(dataset.silver(spark, data_dir))


def misdated_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recorded months of trips dated outside their ingest month."""
    return audits.misdated_trips(dataset.raw_trips(spark, data_dir))


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether totals equal the sum of the itemised charges, per month and vendor."""
    return audits.total_amount_gaps(dataset.raw_trips(spark, data_dir))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone ids referenced by trips but missing from the lookup."""
    return audits.find_unmatched_zone_ids(
        dataset.raw_trips(spark, data_dir),
        dataset.read_table(spark, data_dir, "zone_lookup"),
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days and hours with no clean trips in the latest delivery of each month."""
    bronze = select_latest_delivery(
        dataset.raw_trips(spark, data_dir), dataset.read_reissued_trips(spark, data_dir)
    )
    return coverage.find_hours_without_trips(bronze, clean_trips(bronze))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in which a meter vendor reported no trips."""
    return coverage.feed_gaps(dataset.silver(spark, data_dir))
