"""A table with one row per trip, into which corrections are upserted by trip key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareflow.operators.versions import VERSION_COLUMNS, merge_trips
from fareflow.schema import DATE, PICKUP, STRING, TRIP_KEY, TRIP_SCHEMA, struct
from fareflow.sources.table import WriteLayout, PartitionedTable

KEYED_TRIP_SCHEMA = struct(
    StructType([TRIP_SCHEMA[name] for name in (*TRIP_KEY, *VERSION_COLUMNS)]),
    merge_action=STRING,
    event_date=DATE,
)


def keyed_trip_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the trip table. `merge_action` records how the latest upsert into a partition affected each row."""
    return PartitionedTable(
        spark, path, KEYED_TRIP_SCHEMA, "event_date", WriteLayout.REBALANCED
    )


def load_trips(silver: DataFrame, path: str) -> None:
    """Deduplicate trips by key and write them as the baseline, marked `unchanged`."""
    table = keyed_trip_table(silver.sparkSession, path)
    deduplicated_trips = merge_trips(silver, table.empty())
    table.overwrite(_with_event_date(deduplicated_trips))


def upsert_trips(corrections: DataFrame, path: str) -> None:
    """Upsert cleaned trips. No rows are deleted, and rerunning leaves trip values unchanged.

    The pickup time is part of the key, so only the date partitions in `corrections` are read and rewritten.
    """
    table = keyed_trip_table(corrections.sparkSession, path)
    existing_trips = table.read(table.partitions_of(corrections), missing_ok=True)
    table.overwrite(_with_event_date(merge_trips(existing_trips, corrections)))


def _with_event_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn("event_date", F.col(PICKUP).cast("date"))
