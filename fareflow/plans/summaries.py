"""Daily sketches for estimating distinct counts and percentiles over longer periods.

Neither measure can be rolled up from Gold, whereas sketches are mergeable and have a fixed size
regardless of trip count. A day's sketches take a few kilobytes, so each month is stored in one
file. Writes upsert by date, leaving other dates unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.clock import month_label
from fareflow.operators.joins import upsert
from fareflow.operators.zones import with_zone_names
from fareflow.schema import BIGINT, BINARY, DATE, ROUTE_KEY, STRING, struct
from fareflow.sources.table import WriteLayout, PartitionedTable
from fareflow.workspace import materialize

# HyperLogLog with 2**14 registers: a standard error of 0.8%.
ROUTE_SKETCH_BITS = 14
# KLL parameter k (top-level capacity): rank error is within 0.4% at 99% confidence.
FARE_SKETCH_SIZE = 800

_DAILY_SKETCH_SCHEMA = struct(
    event_month=STRING, event_date=DATE, trip_count=BIGINT, sketch=BINARY
)


def _route_sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, _DAILY_SKETCH_SCHEMA, "event_month", WriteLayout.SUMMARY
    )


def _fare_sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        struct(_DAILY_SKETCH_SCHEMA, pu_borough=STRING),
        "event_month",
        WriteLayout.SUMMARY,
    )


def store_route_sketches(silver: DataFrame, path: str) -> None:
    """Store an HLL sketch of routes per date. A route is an ordered pair of zone IDs."""
    route_id = F.expr("shiftleft(CAST(pulocationid AS BIGINT), 32) + dolocationid")
    daily_sketches = (
        silver.dropna(subset=ROUTE_KEY)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg(route_id, ROUTE_SKETCH_BITS).alias("sketch"),
        )
    )
    _upsert_daily_sketches(
        _route_sketch_table(silver.sparkSession, path), daily_sketches
    )


def distinct_routes(spark: SparkSession, path: str) -> DataFrame:
    """Return exact trip counts and sketch-estimated distinct routes per day, per month and overall."""
    periods = F.expr(
        "stack(3, 'day', CAST(event_date AS STRING), 'month', event_month, 'all', 'all') AS (grain, period_name)"
    )
    daily_sketches = (
        _route_sketch_table(spark, path).read().select(periods, "trip_count", "sketch")
    )
    return daily_sketches.groupBy("grain", "period_name").agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_routes"),
    )


def store_fare_sketches(silver: DataFrame, zones: DataFrame, path: str) -> None:
    """Store a KLL sketch of fare per mile for each date and pickup borough."""
    sketch = F.kll_sketch_agg_double("fare_per_mile", FARE_SKETCH_SIZE)
    daily_sketches = (
        with_zone_names(silver, zones)
        .groupBy("event_date", "pu_borough")
        .agg(F.count("*").alias("trip_count"), sketch.alias("sketch"))
    )
    _upsert_daily_sketches(
        _fare_sketch_table(silver.sparkSession, path), daily_sketches
    )


def fare_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate each borough's monthly and overall fare-per-mile percentiles from stored sketches."""
    periods = F.explode(F.array("event_month", F.lit("all")))
    daily_sketches = (
        _fare_sketch_table(spark, path).read().withColumn("period_name", periods)
    )
    merged_sketch = F.kll_merge_agg_double("sketch", FARE_SKETCH_SIZE)
    return daily_sketches.groupBy("pu_borough", "period_name").agg(
        F.sum("trip_count").alias("trip_count"),
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.5)).alias(
            "p50_fare_per_mile"
        ),
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.95)).alias(
            "p95_fare_per_mile"
        ),
    )


def _upsert_daily_sketches(table: PartitionedTable, daily_sketches: DataFrame) -> None:
    daily_sketches = materialize(
        daily_sketches.withColumn("event_month", month_label("event_date"))
    )
    existing_sketches = table.read(table.partitions_of(daily_sketches), missing_ok=True)
    table.overwrite(upsert(existing_sketches, daily_sketches, ["event_date"]))
