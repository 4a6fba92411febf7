import math
from datetime import date

import pytest

from fareflow.operators.cleaning import (
    clean_trips,
    get_late_arriving_trips,
    get_rejected_trips,
)
from fareflow.schema import DELIVERY_SCHEMA, DROPOFF, PICKUP
from fareflow.sources import dataset
from tests.compare import physical_plan
from tests.rows import make_bronze_df, make_silver_df, trip, values

REJECTED_TRIPS = [
    (trip(**{PICKUP: None, DROPOFF: None}), "null_pickup"),
    (trip(**{DROPOFF: None}, trip_distance=0.0), "null_dropoff"),
    (trip(trip_distance=0.0, fare_amount=-1.0), "bad_distance"),
    (trip(trip_distance=-2.0), "bad_distance"),
    (trip(trip_distance=None), "bad_distance"),
    (trip(fare_amount=-0.01, ingest_month="2024-02"), "bad_fare"),
    (trip(fare_amount=None), "bad_fare"),
    (trip("2024-02-01 00:00", seconds=0, ingest_month="2024-01"), "wrong_month"),
    (trip("2023-01-10 08:00", ingest_month="2024-01"), "wrong_month"),
    (trip(ingest_month="soon"), "wrong_month"),
    (trip(seconds=59.999999), "short_duration"),
    (trip(seconds=-600), "short_duration"),
]
VALID_TRIPS = [
    trip(fare_amount=0.0),
    trip(seconds=60),
    trip("2024-01-31 23:59:59.999999"),
    trip(pulocationid=None),
]


def test_reject_reason_is_first_failed_rule(spark):
    invalid_rows = [
        row | {"vendorid": index} for index, (row, _) in enumerate(REJECTED_TRIPS)
    ]
    bronze = make_bronze_df(spark, invalid_rows + VALID_TRIPS)
    assert values(get_rejected_trips(bronze), "vendorid", "reject_reason") == list(
        enumerate(r for _, r in REJECTED_TRIPS)
    )
    assert clean_trips(bronze).count() == len(VALID_TRIPS)


def test_every_row_is_either_clean_or_rejected(spark, awkward_data):
    bronze = dataset.raw_trips(spark, awkward_data)
    combined = (
        clean_trips(bronze)
        .select(*DELIVERY_SCHEMA.names)
        .union(get_rejected_trips(bronze).drop("reject_reason"))
    )
    assert combined.count() == bronze.count()
    assert bronze.exceptAll(combined).isEmpty()


def test_cleaning_is_idempotent(spark, awkward_data):
    silver = dataset.silver(spark, awkward_data)
    assert clean_trips(silver).collect() == silver.collect()


def test_duration_is_truncated_to_minutes_and_uncapped(spark):
    trips = make_silver_df(
        spark, [trip(seconds=seconds) for seconds in (60, 119, 120, 400 * 86_400)]
    )
    assert values(trips, "trip_duration_minutes") == [1, 1, 2, 576_000]


@pytest.mark.parametrize(
    "pickup",
    ["2024-03-10 01:50", "2024-03-10 02:50", "2023-11-05 01:50", "2024-01-31 23:50"],
)
def test_event_date_and_duration_use_wall_clock_time(spark, pickup):
    trips = make_silver_df(spark, [trip(pickup, seconds=1200)])
    assert values(trips, "event_date", "trip_duration_minutes") == [
        (date.fromisoformat(pickup[:10]), 20)
    ]


def test_fare_per_mile_rounds_decimal_representation_half_up(spark):
    cases = [(0.0, 1.0), (0.1, 1.6), (8.2, 3.2), (10.0, 3.0)]
    trips = make_silver_df(
        spark, [trip(fare_amount=fare, trip_distance=miles) for fare, miles in cases]
    )
    assert values(trips, "fare_per_mile") == [0.0, 0.063, 2.562, 3.333]


def test_nan_rows_are_kept_unless_drop_nan_is_set(spark):
    bronze = make_bronze_df(
        spark, [trip(trip_distance=math.nan), trip(fare_amount=math.nan), trip()]
    )
    assert clean_trips(bronze).count() == 3
    assert clean_trips(bronze, drop_nan=True).count() == 1


def test_late_arriving_trips_must_be_valid_and_from_earlier_loaded_month(spark):
    rows = [
        trip("2024-01-31 23:00", vendorid=1, ingest_month="2024-02"),
        trip("2024-01-31 23:00", vendorid=2, ingest_month="2024-02", fare_amount=-1.0),
        trip("2023-12-31 23:00", vendorid=3, ingest_month="2024-01"),
        trip("2024-02-01 00:00", vendorid=4, ingest_month="2024-01"),
        trip("2024-02-01 00:00", vendorid=5),
    ]
    assert values(
        get_late_arriving_trips(make_bronze_df(spark, rows), ["2024-01", "2024-02"]),
        "vendorid",
    ) == [1]


def test_cleaning_avoids_shuffle_and_pushes_down_filters(spark, small_data):
    plan = physical_plan(dataset.silver(spark, small_data), "formatted")
    assert "Exchange" not in plan
    assert "GreaterThan(trip_distance,0.0)" in plan
    assert "GreaterThanOrEqual(fare_amount,0.0)" in plan
