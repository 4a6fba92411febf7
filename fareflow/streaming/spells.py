"""Sessionize each zone's pickups into periods of continuous activity (spells).

Spark's session windows emit a session only after the watermark passes it, and shuffle all of a zone's
trips to one task. Here the session table holds the state instead. Sessions can only grow or merge, so
each batch is merged into the sessions it may affect, regardless of arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.clock import floor_micros, to_micros
from fareflow.functions.money import sum_money
from fareflow.operators.cleaning import clean_trips
from fareflow.operators.span import get_date_span
from fareflow.schema import BIGINT, DATE, DOUBLE, INT, PICKUP, TIMESTAMP_NTZ, struct
from fareflow.slices import DateSlice
from fareflow.sources.table import WriteLayout, PartitionedTable
from fareflow.streaming.feeds import Feed
from fareflow.streaming.runtime import StreamRun
from fareflow.streaming.sinks import write_ahead
from fareflow.workspace import cached

SESSION_SCHEMA = struct(
    pulocationid=INT,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    trip_count=BIGINT,
    total_fare_amount=DOUBLE,
    end_date=DATE,
)

MAX_GAP = timedelta(minutes=15)


def session_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of all sessions, including single-trip ones.

    It is partitioned by end date, so open sessions are in the most recent partitions.
    """
    return PartitionedTable(
        spark, path, SESSION_SCHEMA, "end_date", WriteLayout.SUMMARY
    )


def read_busy_sessions(
    spark: SparkSession, spells_path: str, min_trips: int = 3
) -> DataFrame:
    sessions = session_table(spark, spells_path).read(missing_ok=True)
    return sessions.filter(F.col("trip_count") >= min_trips).drop("end_date")


def stream_spells(
    bronze: Feed, spells_path: str, run: StreamRun, max_gap: timedelta = MAX_GAP
) -> StreamingQuery:
    """Maintain the session table. A gap of more than `max_gap` between pickups ends a session."""
    table = session_table(bronze.spark, spells_path)

    def merge_batch(trips: DataFrame, batch_id: int) -> None:
        with cached(build_partial_sessions(trips, max_gap)) as partial_sessions:
            bounds = F.array(
                F.col("first_pickup") - max_gap, F.col("last_pickup") + max_gap
            ).cast("array<date>")
            affected_span = get_date_span(
                partial_sessions.select(F.explode(bounds).alias("reached")), "reached"
            )

            def merge_with_existing() -> DataFrame:
                # An affected session may end after the batch's date range. Partitions beyond its end are unchanged.
                candidates = table.read(
                    DateSlice(first=affected_span.first), missing_ok=True
                )
                overlapping = candidates.filter(
                    DateSlice(last=affected_span.last).covers_time("first_pickup")
                )
                existing = candidates.filter(
                    F.col("end_date")
                    <= max(
                        affected_span.last, get_date_span(overlapping, "end_date").last
                    )
                )
                return merge_sessions(
                    existing.drop("end_date").unionByName(partial_sessions), max_gap
                )

            if affected_span.day_count():
                sessions = write_ahead(merge_with_existing, table, run, batch_id)
                table.restate(
                    sessions,
                    DateSlice(
                        affected_span.first, get_date_span(sessions, "end_date").last
                    ),
                )

    return bronze.follow_rows(
        clean_trips(bronze.rows()).select("pulocationid", PICKUP, "fare_amount"),
        run,
        merge_batch,
    )


def build_partial_sessions(trips: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Pre-aggregate trips into one partial session per zone and time bucket of length `max_gap`.

    All pickups in a bucket belong to one session. This bounds the rows per zone and day, regardless of trip volume.
    """
    bucket = floor_micros(to_micros(PICKUP), max_gap // timedelta(microseconds=1))
    grouped = trips.filter("pulocationid IS NOT NULL").groupBy(
        "pulocationid", bucket.alias("slot")
    )
    return grouped.agg(
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.count("*").alias("trip_count"),
        sum_money("fare_amount").alias("total_fare_amount"),
    ).drop("slot")


def merge_sessions(
    partial_sessions: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Merge each zone's partial and existing sessions that overlap or are within `max_gap` of each other."""
    zone_window = Window.partitionBy("pulocationid").orderBy("first_pickup")
    max_prior_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions.withColumn(
        "after_pause", F.col("first_pickup") - max_prior_end > max_gap
    )
    numbered_df = flagged_df.withColumn(
        "spell_no", F.count_if("after_pause").over(zone_window)
    )
    sessions = numbered_df.groupBy("pulocationid", "spell_no").agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("trip_count").alias("trip_count"),
        sum_money("total_fare_amount").alias("total_fare_amount"),
    )
    return sessions.drop("spell_no").withColumn(
        "end_date", F.col("last_pickup").cast("date")
    )
