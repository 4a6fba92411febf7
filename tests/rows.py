"""Helpers for building small test tables and files. All trips and zones are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareflow.operators.cleaning import clean_trips
from fareflow.operators.zones import build_zone_dimension
from fareflow.schema import (
    DELIVERY_SCHEMA,
    DROPOFF,
    PICKUP,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)

ZONE_CSV = (
    '"LocationID","Borough","Zone","service_zone"\r\n'
    '1,"North","Harbour","Core"\r\n'
    '2,"North","Market","Core"\r\n'
    '3,"South","Airfield","Air Terminal"\r\n'
)
CSV_HEADER = ",".join(TRIP_COLUMNS)

_TRIP_DEFAULTS = {
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.0,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.5,
    "total_amount": 13.0,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
}


def trip(
    pickup: str | datetime = "2024-01-10 08:00", seconds: float = 600, **changes: object
) -> dict:
    """Build a valid trip record ingested in its pickup month, then apply the given column overrides."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    time_fields = {
        PICKUP: start,
        DROPOFF: start + timedelta(seconds=seconds),
        "ingest_month": f"{start:%Y-%m}",
    }
    return _TRIP_DEFAULTS | time_fields | changes


def csv_line(row: dict | None = None, **fields: str) -> str:
    """Format a trip as a CSV line, overriding the given fields with raw text."""
    record = (row or trip()) | fields
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in TRIP_COLUMNS
    )


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, DELIVERY_SCHEMA), DELIVERY_SCHEMA)


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_trips(make_bronze_df(spark, rows))


def make_zones_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    lookup = arrow_table(
        (dict(zip(ZONE_SCHEMA.names, row, strict=True)) for row in rows), ZONE_SCHEMA
    )
    return build_zone_dimension(spark.createDataFrame(lookup))


def month_file(root: str, month: str, file_name: str) -> Path:
    partition_dir = Path(root, f"ingest_month={month}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    return partition_dir / file_name


def land_parquet(
    root: str,
    month: str,
    rows: Iterable[dict],
    file_name: str = "trips.parquet",
    schema=TRIP_SCHEMA,
) -> None:
    """Write one Parquet file to the month's landing partition."""
    pq.write_table(arrow_table(rows, schema), month_file(root, month, file_name))


def land_csv(
    root: str, month: str, lines: Iterable[str], file_name: str = "trips.csv"
) -> None:
    month_file(root, month, file_name).write_text(
        "\n".join([CSV_HEADER, *lines]) + "\n", encoding="utf-8"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns in sorted order, as tuples for multiple columns or scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def by_date(df: DataFrame, column: str = "trip_count") -> dict[str, object]:
    return {
        str(event_date): value for event_date, value in values(df, "event_date", column)
    }


def data_files(path: str, pattern: str = "*") -> set[tuple[Path, int]]:
    """Return (path, mtime) for each Parquet file in the matching partitions, so tests can detect rewrites."""
    return {
        (file, file.stat().st_mtime_ns)
        for file in Path(path).glob(f"{pattern}/*.parquet")
    }
