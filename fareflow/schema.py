"""Schema definitions for each layer and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*schemas: StructType, **field_types: DataType) -> StructType:
    """Concatenate `schemas` and append one nullable field per keyword argument."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The columns of a published trip file, in file order.
TRIP_SCHEMA = struct(
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    store_and_fwd_flag=STRING,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
# Columns present only in newer files. Declare each new one here so its type is consistent across months.
ADDED_COLUMNS_SCHEMA = struct(center_fee=DOUBLE)

AUDIT_SCHEMA = struct(
    _ingested_at=TIMESTAMP, _source_file=STRING, _source_system=STRING
)
DELIVERY_SCHEMA = struct(TRIP_SCHEMA, ingest_month=STRING)
BRONZE_SCHEMA = struct(DELIVERY_SCHEMA, AUDIT_SCHEMA)
SILVER_SCHEMA = struct(
    BRONZE_SCHEMA, event_date=DATE, trip_duration_minutes=BIGINT, fare_per_mile=DOUBLE
)

# The ten metrics that every Gold table publishes.
METRICS_SCHEMA = struct(
    trip_count=BIGINT,
    total_fare_amount=DOUBLE,
    total_tip_amount=DOUBLE,
    total_tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    avg_trip_distance=DOUBLE,
    avg_trip_duration_minutes=DOUBLE,
    avg_fare_per_mile=DOUBLE,
    p50_fare_per_mile=DOUBLE,
    p95_fare_per_mile=DOUBLE,
)
PICKUP_NAMES_SCHEMA = struct(pu_borough=STRING, pu_zone=STRING, pu_service_zone=STRING)
GOLD_DAILY_SCHEMA = struct(struct(event_date=DATE), METRICS_SCHEMA)
GOLD_BOROUGH_SCHEMA = struct(struct(event_date=DATE, pu_borough=STRING), METRICS_SCHEMA)
GOLD_ZONE_SCHEMA = struct(struct(event_date=DATE), PICKUP_NAMES_SCHEMA, METRICS_SCHEMA)

ZONE_SCHEMA = struct(
    locationid=INT, borough=STRING, zone_name=STRING, service_zone=STRING
)

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
AUDIT_COLUMNS = tuple(AUDIT_SCHEMA.names)
PICKUP_NAMES = tuple(PICKUP_NAMES_SCHEMA.names)
ROUTE_KEY = ("pulocationid", "dolocationid")

# Trips have no id, so these columns serve as a composite natural key.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_KEY)

# The payment_type and ratecodeid codes that have special meaning in reports.
CARD = 1
CASH = 2
FLAT_AIRPORT_RATE = 2


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns. `missing` lists their names in sorted order."""

    def __init__(self, table_name: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(
            f"{table_name} lacks required columns: {', '.join(self.missing)}"
        )


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` unless `df` has all required columns. Only the schema is inspected."""
    existing_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in required if name.lower() not in existing_columns
    ]:
        raise MissingColumnsError(table_name, missing_columns)
