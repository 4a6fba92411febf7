import math

from fareflow.quality.changes import layout_changes, detect_zone_changes
from fareflow.quality.queries import landed_layout_changes
from fareflow.schema import BIGINT, DOUBLE, TRIP_SCHEMA, struct
from fareflow.sources.landing import read_landed_by_schema
from tests.compare import sql_rows
from tests.rows import (
    make_bronze_df,
    land_parquet,
    make_silver_df,
    trip,
    values,
    make_zones_df,
)

INVALID_PASSENGER_COUNTS_SQL = """
    SELECT ingest_month, count(passenger_count),
        count(*) FILTER (isnan(passenger_count) OR passenger_count % 1 <> 0 OR abs(passenger_count) >= 2 ** 31)
    FROM raw_trips_old GROUP BY ALL ORDER BY ALL
"""


def test_reports_missing_new_and_retyped_columns_with_lost_value_counts(spark, lake):
    column_types = {
        field.name: field.dataType
        for field in TRIP_SCHEMA
        if field.name not in ("airport_fee", "vendorid")
    }
    drifted_schema = struct(
        **column_types | {"passenger_count": DOUBLE}, VendorID=BIGINT, Center_Fee=DOUBLE
    )
    rows = [
        trip(passenger_count=count, VendorID=1) for count in (1.0, 1.5, math.nan, None)
    ]
    land_parquet(
        lake.landing,
        "2024-01",
        [*rows, trip(VendorID=2**40, Center_Fee=0.75)],
        schema=drifted_schema,
    )
    assert sorted(
        layout_changes(*read_landed_by_schema(spark, lake.landing, "2024-01")).collect()
    ) == [
        ("2024-01", "airport_fee", "absent", None, "double", 0, 0, 5),
        ("2024-01", "center_fee", "new", "double", None, 1, 0, 5),
        ("2024-01", "passenger_count", "retyped", "double", "int", 4, 2, 5),
        ("2024-01", "vendorid", "retyped", "bigint", "int", 5, 1, 5),
    ]


def test_reports_no_drift_for_declared_schema(spark):
    assert layout_changes(make_bronze_df(spark, [trip()])).isEmpty()


def test_counts_values_not_representable_as_int_as_lost(spark, medium_data):
    report_df = landed_layout_changes(spark, medium_data)
    retyped_df = report_df.filter(
        "column_name = 'passenger_count' AND landed_type = 'double'"
    )
    expected = sql_rows(medium_data, INVALID_PASSENGER_COUNTS_SQL)
    assert (
        values(retyped_df, "ingest_month", "landed_values", "lost_values") == expected
    )
    assert any(lost_count for *_, lost_count in expected)
    assert set(values(report_df.filter("change_kind != 'retyped'"), "column_name")) == {
        "airport_fee",
        "center_fee",
    }


def test_classifies_zone_changes_and_excludes_unchanged_zones(spark):
    unchanged_zone = (1, "North", None, "Core")
    unnamed_zone = (5, None, None, None)
    zones_df = make_zones_df(
        spark,
        [
            unchanged_zone,
            (2, None, "Quay", "Core"),
            (3, "North", "Market", "Core"),
            (4, "A", "B", "C"),
        ],
    )
    revised_df = make_zones_df(
        spark,
        [
            unchanged_zone,
            (2, None, "quay", "Core"),
            (3, "South", "Market", "Core"),
            unnamed_zone,
        ],
    )
    trips_df = make_silver_df(
        spark, [trip(pulocationid=zone_id) for zone_id in (1, 2, 2, 5, None)]
    )
    assert values(
        detect_zone_changes(zones_df, revised_df, trips_df),
        "locationid",
        "change_kind",
        "trip_count",
        "total_amount",
    ) == [
        (2, "renamed", 2, 26.0),
        (3, "moved", 0, None),
        (4, "left_out", 0, None),
        (5, "added", 1, 13.0),
    ]
