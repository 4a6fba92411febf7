"""Build the Gold tables from Silver, for all dates or for a date slice.

Each job reads only the slice's Silver partitions and fully overwrites each partition it writes. A date
in the slice that no longer has trips keeps its old rows unless `restate` is set. `zones_path` points
to either the lookup CSV file or the stored dimension.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.metrics import (
    borough_metrics,
    daily_metrics,
    zone_metrics,
    zone_metrics_as_of,
)
from fareflow.quality.constraints import validate_silver
from fareflow.slices import Dates
from fareflow.sources.layers import (
    Lake,
    gold_borough_table,
    gold_daily_table,
    gold_zone_table,
    silver_table,
)
from fareflow.sources.table import PartitionedTable
from fareflow.sources.zone_lookup import read_zones


def build_gold_daily(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    dates: Dates = None,
    *,
    restate: bool = False,
) -> None:
    """Write metrics aggregated by pickup date."""
    trips = silver_table(spark, silver_path).read(dates)
    _write_gold(
        gold_daily_table(spark, gold_path), daily_metrics(trips), dates, restate
    )


def build_gold_by_zone(
    spark: SparkSession,
    silver_path: str,
    zones_path: str,
    gold_path: str,
    dates: Dates = None,
    *,
    restate: bool = False,
) -> None:
    """Write metrics aggregated by date and pickup zone."""
    trips = silver_table(spark, silver_path).read(dates)
    metrics = zone_metrics(trips, read_zones(spark, zones_path))
    _write_gold(gold_zone_table(spark, gold_path), metrics, dates, restate)


def build_gold_by_zone_as_of(
    spark: SparkSession,
    silver_path: str,
    editions_path: str,
    gold_path: str,
    dates: Dates = None,
    *,
    restate: bool = False,
) -> None:
    """Write Gold by zone from a Parquet table of effective-dated lookups, so revisions do not affect earlier dates."""
    trips = silver_table(spark, silver_path).read(dates)
    metrics = zone_metrics_as_of(trips, spark.read.parquet(editions_path))
    _write_gold(gold_zone_table(spark, gold_path), metrics, dates, restate)


def build_gold_by_borough(
    spark: SparkSession,
    silver_path: str,
    zones_path: str,
    gold_path: str,
    dates: Dates = None,
    *,
    restate: bool = False,
) -> None:
    """Write metrics aggregated by date and pickup borough."""
    trips = silver_table(spark, silver_path).read(dates)
    metrics = borough_metrics(trips, read_zones(spark, zones_path))
    _write_gold(gold_borough_table(spark, gold_path), metrics, dates, restate)


def catch_up_gold(spark: SparkSession, lake: Lake, dates: Dates = None) -> list[date]:
    """Validate and restate the dates on which the Gold tables are stale relative to Silver, and return them.

    Affected dates are detected automatically for any change to Silver, such as late-arriving trips
    or a corrected delivery. Silver must not be written to while Gold is being built. A date removed
    from Silver by a restatement is also removed from Gold. A date whose Silver partition has only
    expired is left unchanged, so Gold retains its history.
    """
    silver = silver_table(spark, lake.silver)
    stale_daily = gold_daily_table(spark, lake.gold_daily).behind(silver, dates)
    stale_by_zone = (
        gold_zone_table(spark, lake.gold_by_zone).behind(silver, dates)
        if lake.zones
        else set()
    )
    validate_silver(silver.read(stale_daily | stale_by_zone))
    if stale_daily:
        build_gold_daily(spark, lake.silver, lake.gold_daily, stale_daily, restate=True)
    if stale_by_zone:
        build_gold_by_zone(
            spark,
            lake.silver,
            lake.zones,
            lake.gold_by_zone,
            stale_by_zone,
            restate=True,
        )
    return sorted(stale_daily | stale_by_zone)


def _write_gold(
    gold: PartitionedTable, metrics: DataFrame, dates: Dates, restate: bool
) -> None:
    if restate:
        gold.restate(metrics, dates)
    else:
        gold.overwrite(metrics)
