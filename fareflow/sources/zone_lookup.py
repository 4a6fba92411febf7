"""Readers for the zone lookup: the published CSV file and the versioned dimension table.

The CSV has a header and the fields id, borough, zone and service zone. Every reader returns
the typed dimension, with one row per id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.csv_fields import CSV_DIALECT, parse_field
from fareflow.operators.zones import NAME_COLUMNS, build_zone_dimension
from fareflow.schema import INT, STRING, ZONE_SCHEMA, struct
from fareflow.sources.table import WriteLayout, PartitionedTable

_TEXT_SCHEMA = struct(**dict.fromkeys(ZONE_SCHEMA.names, STRING))


def zone_editions(spark: SparkSession, dimension_path: str) -> PartitionedTable:
    """Return the zone dimension table. Each edition, numbered from 1, is a full snapshot of the lookup."""
    return PartitionedTable(
        spark,
        dimension_path,
        struct(ZONE_SCHEMA, edition=INT),
        "edition",
        WriteLayout.SUMMARY,
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest edition if `path` is a dimension table; otherwise read it as CSV."""
    return (
        read_latest_edition(spark, path)
        if zone_editions(spark, path).partitions()
        else read_zone_csv(spark, path)
    )


def read_latest_edition(spark: SparkSession, dimension_path: str) -> DataFrame:
    """Read the latest edition of the dimension, or return an empty DataFrame if there is none."""
    table = zone_editions(spark, dimension_path)
    return table.read(table.partitions()[-1:], missing_ok=True).drop("edition")


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup CSV. Rows without a valid 32-bit id are dropped, and empty names become null."""
    return _parse_zone_fields(
        spark.read.options(header=True, **CSV_DIALECT).schema(_TEXT_SCHEMA).csv(path)
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV data lines in the `line_text` column, using the same rules as `read_zone_csv`."""
    fields = F.from_csv("line_text", _TEXT_SCHEMA.simpleString(), CSV_DIALECT)
    return _parse_zone_fields(lines.select(fields.alias("fields")).select("fields.*"))


def _parse_zone_fields(raw_df: DataFrame) -> DataFrame:
    name_columns = [parse_field(name, STRING).alias(name) for name in NAME_COLUMNS]
    return build_zone_dimension(
        raw_df.select(
            parse_field(F.trim("locationid"), INT).alias("locationid"), *name_columns
        )
    )
