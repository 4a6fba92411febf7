"""Sliding-window pickup counts and fare totals per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.clock import from_event_time, to_event_time
from fareflow.functions.money import sum_money
from fareflow.operators.cleaning import clean_trips
from fareflow.schema import BIGINT, DATE, DOUBLE, INT, PICKUP, TIMESTAMP_NTZ, struct
from fareflow.sources.table import WriteLayout, PartitionedTable
from fareflow.streaming.feeds import Feed
from fareflow.streaming.runtime import StreamRun
from fareflow.streaming.sinks import write_ahead
from fareflow.workspace import materialize

WINDOW_SCHEMA = struct(
    pulocationid=INT,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    trip_count=BIGINT,
    total_fare_amount=DOUBLE,
    window_date=DATE,
)


def demand_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, WINDOW_SCHEMA, "window_date", WriteLayout.SUMMARY
    )


def stream_demand(
    bronze: Feed,
    demand_path: str,
    run: StreamRun,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain a table of window aggregates per zone, including open windows, as of the latest batch.

    The output table holds the state: each batch's totals are added to those stored for its dates.
    Windows are never finalized, so late-arriving trips are always counted.
    """
    table = demand_table(bronze.spark, demand_path)

    def merge_batch(trips: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(aggregate_demand_windows(trips, length, slide))

        def merge_with_existing() -> DataFrame:
            combined_df = batch_totals.unionByName(
                table.read(table.partitions_of(batch_totals), missing_ok=True)
            )
            return combined_df.groupBy(
                "pulocationid", "window_start", "window_end", "window_date"
            ).agg(
                F.sum("trip_count").alias("trip_count"),
                sum_money("total_fare_amount").alias("total_fare_amount"),
            )

        table.overwrite(write_ahead(merge_with_existing, table, run, batch_id))

    return bronze.follow_rows(
        clean_trips(bronze.rows()).select("pulocationid", PICKUP, "fare_amount"),
        run,
        merge_batch,
    )


def aggregate_demand_windows(trips: DataFrame, length: str, slide: str) -> DataFrame:
    """Aggregate trip counts and fares by zone and wall-clock window. Empty windows are omitted."""
    return (
        trips.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", F.window(to_event_time(PICKUP), length, slide))
        .agg(
            F.count("*").alias("trip_count"),
            sum_money("fare_amount").alias("total_fare_amount"),
        )
        .withColumns(
            {
                "window_start": from_event_time("window.start"),
                "window_end": from_event_time("window.end"),
            }
        )
        .withColumn("window_date", F.col("window_start").cast("date"))
        .drop("window")
    )
