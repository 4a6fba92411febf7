"""Readers for the named queries' dataset directory, which holds deliveries and lookups as `<table>.parquet`.

The delivery tables contain the trip columns and `ingest_month`: `raw_trips` has the initial deliveries,
`raw_trips_reissued` has full redeliveries of some months, `raw_trips_old` and `raw_trips_new` have
months with other schemas, and `raw_trips_clock` is a separate feed for DST transition weekends.
`zone_lookup` is the current lookup, and `zone_editions` has its dated versions.
"""

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.cleaning import clean_trips
from fareflow.operators.conform import conform_layout
from fareflow.operators.zones import build_zone_dimension
from fareflow.schema import DELIVERY_SCHEMA, ZONE_SCHEMA
from fareflow.sources.zone_lookup import parse_zone_lines

# An explicit schema avoids a Spark job for schema inference.
_DECLARED_SCHEMAS = {
    "raw_trips": DELIVERY_SCHEMA,
    "raw_trips_reissued": DELIVERY_SCHEMA,
    "zone_lookup": ZONE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[name])
        if name in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trips from the initial deliveries."""
    return read_table(spark, data_dir, "raw_trips")


def read_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trips from the reissued deliveries."""
    return read_table(spark, data_dir, "raw_trips_reissued")


def read_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trips from the months with the newer schema, cast to the declared types."""
    return conform_layout(read_table(spark, data_dir, "raw_trips_new"))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips from the initial deliveries."""
    return clean_trips(raw_trips(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup with one row per id."""
    return build_zone_dimension(read_table(spark, data_dir, "zone_lookup"))


def read_revised_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revised zone lookup with one row per id."""
    return parse_zone_lines(
        read_table(spark, data_dir, "zone_csv_lines").filter("line_no != 1")
    )
