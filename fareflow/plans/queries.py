"""Batch jobs exposed as named queries over a dataset folder.

Each query runs its job in a new scratch folder on shared storage and reads back the output tables.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.clock import month_start
from fareflow.functions.money import sum_money
from fareflow.operators.cleaning import clean_trips
from fareflow.operators.editions import get_edition_dates
from fareflow.operators.lineage import with_audit_columns
from fareflow.operators.metrics import daily_totals
from fareflow.operators.versions import get_ingest_months
from fareflow.plans import summaries
from fareflow.plans.bronze import find_pending_months
from fareflow.plans.gold import (
    build_gold_by_borough,
    build_gold_by_zone,
    build_gold_by_zone_as_of,
    build_gold_daily,
    catch_up_gold,
)
from fareflow.plans.refresh_requests import compute_request_coverage
from fareflow.plans.retraction import retract_vendor
from fareflow.plans.silver import clean_months, merge_late_trips
from fareflow.plans.trip_table import keyed_trip_table, load_trips, upsert_trips
from fareflow.plans.zone_history import merge_editions, read_zone_history
from fareflow.plans.zone_store import upsert_zones
from fareflow.quality.reconciliation import compute_partition_totals
from fareflow.schema import AUDIT_COLUMNS
from fareflow.slices import DateSlice, get_dates_in_months
from fareflow.sources import dataset, layers
from fareflow.sources.layers import Lake
from fareflow.sources.table import PartitionedTable
from fareflow.workspace import materialize, scratch_folder


def create_scratch_lake(spark: SparkSession, zones: str | None = None) -> Lake:
    return Lake.under(scratch_folder(spark, "lake"), zones=zones)


def load_bronze(spark: SparkSession, data_dir: str, lake: Lake) -> list[str]:
    """Write the dataset's initial deliveries to Bronze, and return their months."""
    bronze = layers.bronze_table(spark, lake.bronze)
    bronze.append(with_audit_columns(dataset.raw_trips(spark, data_dir)))
    return bronze.partitions()


def load_silver(spark: SparkSession, data_dir: str, lake: Lake) -> PartitionedTable:
    """Write the cleaned trips from the dataset's initial deliveries to Silver."""
    silver = layers.silver_table(spark, lake.silver)
    silver.overwrite(dataset.silver(spark, data_dir))
    return silver


def _restate_reissued_months(silver: PartitionedTable, data_dir: str) -> None:
    reissued = dataset.read_reissued_trips(silver.spark, data_dir)
    silver.restate(
        clean_trips(reissued), get_dates_in_months(get_ingest_months(reissued))
    )


def _create_lake_with_stale_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake where Gold daily reflects the initial deliveries but Silver has the reissued months."""
    lake = create_scratch_lake(spark)
    silver = load_silver(spark, data_dir, lake)
    build_gold_daily(spark, lake.silver, lake.gold_daily)
    _restate_reissued_months(silver, data_dir)
    return lake


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that have landed but are not yet in Bronze, with their file format."""
    return find_pending_months(
        dataset.read_table(spark, data_dir, "landing_files"),
        dataset.raw_trips(spark, data_dir),
    )


def silver_clean_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every Bronze month and return Silver without its audit columns."""
    lake = create_scratch_lake(spark)
    clean_months(spark, load_bronze(spark, data_dir, lake), lake.bronze, lake.silver)
    return layers.silver_table(spark, lake.silver).read().drop(*AUDIT_COLUMNS)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined during cleaning, each with the first rule it violated."""
    lake = create_scratch_lake(spark)
    quarantine_path = scratch_folder(spark, "quarantine")
    months = load_bronze(spark, data_dir, lake)
    clean_months(
        spark, months, lake.bronze, lake.silver, quarantine_path=quarantine_path
    )
    return layers.quarantine_table(spark, quarantine_path).read().drop(*AUDIT_COLUMNS)


def silver_overwrite_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's daily totals after a corrected delivery overwrites the partitions it has trips for."""
    silver = layers.silver_table(spark, create_scratch_lake(spark).silver)
    silver.overwrite(
        clean_trips(with_audit_columns(dataset.raw_trips(spark, data_dir)))
    )
    rerun_at = datetime.now(UTC)
    silver.overwrite(
        clean_trips(
            with_audit_columns(
                dataset.read_reissued_trips(spark, data_dir), loaded_at=rerun_at
            )
        )
    )
    trips_by_date = silver.read().groupBy("event_date")
    return trips_by_date.agg(
        F.count("*").alias("trip_count"),
        sum_money("fare_amount").alias("total_fare_amount"),
        sum_money("tip_amount").alias("total_tip_amount"),
        sum_money("total_amount").alias("total_amount"),
        F.every(F.col("_ingested_at") == rerun_at).alias("replaced"),
    )


def silver_from_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's daily totals when Bronze has both deliveries of a month and only the latest is cleaned."""
    lake = create_scratch_lake(spark)
    load_bronze(spark, data_dir, lake)
    bronze = layers.bronze_table(spark, lake.bronze)
    bronze.append(with_audit_columns(dataset.read_reissued_trips(spark, data_dir)))
    clean_months(
        spark, bronze.partitions(), lake.bronze, lake.silver, latest_load_only=True
    )
    return daily_totals(layers.silver_table(spark, lake.silver).read())


def silver_late_trips_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing and inserted row counts per Silver date after merging late-arriving trips."""
    lake = create_scratch_lake(spark)
    clean_months(spark, load_bronze(spark, data_dir, lake), lake.bronze, lake.silver)
    merge_late_trips(spark, lake.bronze, lake.silver)
    is_late = F.col("event_date") < month_start("ingest_month")
    trips_by_date = layers.silver_table(spark, lake.silver).read().groupBy("event_date")
    return trips_by_date.agg(
        F.count_if(~is_late).alias("existing_rows"),
        F.count_if(is_late).alias("inserted_rows"),
        sum_money("total_amount").alias("total_amount"),
    )


def trip_upsert_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reissued months and return one row per trip with its merge action."""
    path = scratch_folder(spark, "trips")
    load_trips(dataset.silver(spark, data_dir), path)
    upsert_trips(clean_trips(dataset.read_reissued_trips(spark, data_dir)), path)
    return keyed_trip_table(spark, path).read().drop("event_date")


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold daily for all of Silver: trip counts, monetary totals, means and fare-per-mile percentiles."""
    lake = create_scratch_lake(spark)
    load_silver(spark, data_dir, lake)
    build_gold_daily(spark, lake.silver, lake.gold_daily)
    return layers.gold_daily_table(spark, lake.gold_daily).read()


def gold_daily_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table of daily metrics per pickup borough."""
    lake = create_scratch_lake(spark, zones=scratch_folder(spark, "zones"))
    gold_path = scratch_folder(spark, "by_borough")
    load_silver(spark, data_dir, lake)
    upsert_zones(dataset.zones(spark, data_dir), lake.zones)
    build_gold_by_borough(spark, lake.silver, lake.zones, gold_path)
    return layers.gold_borough_table(spark, gold_path).read()


def gold_zone_names_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold by pickup zone, with zone names from the lookup edition in effect on each date."""
    lake = create_scratch_lake(spark)
    load_silver(spark, data_dir, lake)
    build_gold_by_zone_as_of(
        spark, lake.silver, f"{data_dir}/zone_editions.parquet", lake.gold_by_zone
    )
    return layers.gold_zone_table(spark, lake.gold_by_zone).read()


def zone_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone names and their validity periods after merging the latest edition into the history twice."""
    path = scratch_folder(spark, "zone_history")
    editions = dataset.read_table(spark, data_dir, "zone_editions")
    is_latest = F.col("valid_from").isin(get_edition_dates(editions)[-1:])
    for batch_filter in (~is_latest, is_latest, is_latest):
        merge_editions(editions.filter(batch_filter), path)
    return read_zone_history(spark, path)


def vendor_retraction(
    spark: SparkSession,
    data_dir: str,
    vendor: int = 4,
    start_date: str = "2024-01-25",
    end_date: str = "2024-02-07",
) -> DataFrame:
    """Return each layer's partition totals before and after retracting a vendor's records for a date range."""
    lake = create_scratch_lake(spark)
    join_keys = ["layer", "partition_value"]
    clean_months(spark, load_bronze(spark, data_dir, lake), lake.bronze, lake.silver)
    build_gold_daily(spark, lake.silver, lake.gold_daily)
    before = materialize(
        compute_partition_totals(spark, lake).selectExpr(
            *join_keys, "trips AS trips_before"
        )
    )
    retract_vendor(spark, lake, vendor, DateSlice.between(start_date, end_date))
    joined = before.join(compute_partition_totals(spark, lake), join_keys, "left")
    return joined.selectExpr(
        *before.columns,
        "zeroifnull(trips) AS trips_after",
        "total_amount AS amount_after",
    )


def gold_refresh_date(
    spark: SparkSession, data_dir: str, event_date: str = "2024-02-14"
) -> DataFrame:
    """Return Gold daily after loading the reissued months into Silver and refreshing one date."""
    lake = _create_lake_with_stale_gold(spark, data_dir)
    build_gold_daily(spark, lake.silver, lake.gold_daily, DateSlice.day(event_date))
    return layers.gold_daily_table(spark, lake.gold_daily).read()


def gold_refresh_month(
    spark: SparkSession, data_dir: str, ingest_month: str = "2024-02"
) -> DataFrame:
    """Return Gold daily after loading the reissued months into Silver and refreshing one month.

    A date in that month that no longer has trips keeps its old row.
    """
    lake = _create_lake_with_stale_gold(spark, data_dir)
    build_gold_daily(spark, lake.silver, lake.gold_daily, DateSlice.month(ingest_month))
    return layers.gold_daily_table(spark, lake.gold_daily).read()


def gold_refresh_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold daily after an incremental refresh that detects the dates changed by reissued and new months."""
    lake = _create_lake_with_stale_gold(spark, data_dir)
    layers.silver_table(spark, lake.silver).append(
        clean_trips(dataset.read_new_trips(spark, data_dir))
    )
    catch_up_gold(spark, lake)
    return layers.gold_daily_table(spark, lake.gold_daily).read()


def gold_zone_refresh_range(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-02-12",
    end_date: str = "2024-02-25",
) -> DataFrame:
    """Return Gold by zone after loading the reissued months into Silver and refreshing a date range."""
    lake = create_scratch_lake(spark, zones=scratch_folder(spark, "zones"))
    silver = load_silver(spark, data_dir, lake)
    upsert_zones(dataset.zones(spark, data_dir), lake.zones)
    build_gold_by_zone(spark, lake.silver, lake.zones, lake.gold_by_zone)
    _restate_reissued_months(silver, data_dir)
    build_gold_by_zone(
        spark,
        lake.silver,
        lake.zones,
        lake.gold_by_zone,
        DateSlice.between(start_date, end_date),
    )
    return layers.gold_zone_table(spark, lake.gold_by_zone).read()


def refresh_request_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slice that each Gold refresh request resolves to, with totals for the trips it covers."""
    return compute_request_coverage(
        dataset.read_table(spark, data_dir, "refresh_requests"),
        dataset.silver(spark, data_dir),
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per day, per month and overall from stored daily sketches."""
    path = scratch_folder(spark, "route_sketches")
    summaries.store_route_sketches(dataset.silver(spark, data_dir), path)
    return summaries.distinct_routes(spark, path)


def percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall fare-per-mile percentiles per borough from stored daily sketches."""
    path = scratch_folder(spark, "fare_sketches")
    summaries.store_fare_sketches(
        dataset.silver(spark, data_dir), dataset.zones(spark, data_dir), path
    )
    return summaries.fare_percentiles(spark, path)
