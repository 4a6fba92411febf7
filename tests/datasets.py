"""Synthetic datasets with deliberately malformed rows for testing edge cases in the named queries."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from fareflow.schema import (
    BIGINT,
    DATE,
    DELIVERY_SCHEMA,
    DOUBLE,
    PICKUP,
    STRING,
    TRIP_COLUMNS,
    TIMESTAMP_NTZ,
    ZONE_SCHEMA,
    struct,
)
from tests.rows import CSV_HEADER, arrow_table, csv_line, trip

_TYPES = {field.name: field.dataType for field in DELIVERY_SCHEMA}
_OLD_TYPES = _TYPES | {
    "vendorid": BIGINT,
    "payment_type": BIGINT,
    "passenger_count": DOUBLE,
    "ratecodeid": DOUBLE,
}

SCHEMAS: dict[str, StructType] = {
    "raw_trips": DELIVERY_SCHEMA,
    "raw_trips_reissued": DELIVERY_SCHEMA,
    "raw_trips_old": struct(
        **{name: dtype for name, dtype in _OLD_TYPES.items() if name != "airport_fee"}
    ),
    "raw_trips_new": struct(**_TYPES | {"passenger_count": BIGINT}, center_fee=DOUBLE),
    "raw_trips_clock": struct(
        **_TYPES | {"vendorid": BIGINT, "pulocationid": BIGINT, "dolocationid": BIGINT}
    ),
    "trip_csv_lines": struct(
        file_name=STRING, line_no=BIGINT, line_text=STRING, ingest_month=STRING
    ),
    "zone_lookup": ZONE_SCHEMA,
    "zone_editions": struct(
        valid_from=DATE,
        locationid=BIGINT,
        borough=STRING,
        zone_name=STRING,
        service_zone=STRING,
    ),
    "zone_csv_lines": struct(line_no=BIGINT, line_text=STRING),
    "landing_files": struct(
        file_path=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP_NTZ
    ),
    "refresh_requests": struct(
        request_id=BIGINT,
        event_date=STRING,
        start_date=STRING,
        end_date=STRING,
        ingest_month=STRING,
    ),
}

# Covers month boundaries, a leap day, a DST transition and a month with no data (April).
_DAYS = (
    "01-01",
    "01-02",
    "01-31",
    "02-01",
    "02-12",
    "02-14",
    "02-20",
    "02-29",
    "03-10",
    "03-31",
    "05-01",
)
_MINUTES = (0, 0, 15, 30, 45, 60, 120, 150, 170, 180, 300, 719, 720, 1380, 1425, 1439)
_SECONDS = (
    -60,
    0,
    59.999999,
    60,
    119,
    900,
    900,
    900,
    1800,
    3600,
    3600.000001,
    86_400,
    3 * 86_400,
    400 * 86_400,
)
_ZONE_IDS = (1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 99, -1, 2**31 - 1)

_ZONES = (
    (1, "North", "Airfield", "Air Terminal"),
    (1, "North", "Airfield", "Air Terminal"),
    (2, "North", None, "Core"),
    (2, "North", "Market", "Core"),
    (3, "North", "Market", "Core"),
    (4, "north", " Market ", "air terminal"),
    (5, None, None, None),
    (6, "Île", 'The "Old" Quay, East\\', "Air Terminal"),
    (7, "unknown", "Market", "none"),
    (8, "UNKNOWN", "Zed", "Core"),
    (8, "Ünder", "Abbey", "Air Terminal"),
    (None, "North", "Nowhere", "Air Terminal"),
)
# Includes a draft edition, a one-day edition, a no-op edition, one with no valid zones and one after the last trip.
_EDITIONS = {
    None: [(1, "Draft", "Draft", "Draft")],
    date(2024, 1, 2): _ZONES,
    date(2024, 1, 31): [
        (1, "North", "Airfield ", "Air Terminal"),
        (2**32 + 2, "Far", "Off", None),
        *_ZONES[4:],
    ],
    date(2024, 2, 1): _ZONES,
    date(2024, 2, 13): _ZONES[::-1],
    date(2024, 2, 20): _ZONES[-1:],
    date(2024, 3, 1): _ZONES,
    date(2025, 1, 1): [
        (5, None, None, None),
        (3, None, "North", "Market"),
        (9, "New", "Quay", "Core"),
        *_ZONES[:2],
    ],
}
# Timestamps around both DST transitions.
_CLOCK_TIMES = [
    *(
        f"2024-03-10 {time}"
        for time in (
            "01:00",
            "01:59:59.999999",
            "02:00",
            "02:30",
            "03:00",
            "03:00:59.999999",
        )
    ),
    *(
        f"2024-11-03 {time}"
        for time in (
            "00:59:59.999999",
            "01:00",
            "01:10:00.5",
            "01:10:30",
            "01:50",
            "02:00",
        )
    ),
    "2023-07-01 12:00",
    "2002-04-07 01:30",
    "2088-11-07 01:30",
]
_REVISION = (
    '"LocationID","Borough","Zone","service_zone"',
    ' 2 ,"North","Market, Upper","Core"',
    '"0003","South","Market",""',
    '4,"B"',
    '4,"A","Z","Core","surplus"',
    '99,"New","The ""New"" Quay","Core"',
    'x7,"North","Bad","Core"',
    '7.0,"North","Bad","Core"',
    '4294967297,"North","Bad","Core"',
    ',"North","Bad","Core"',
    "",
)
_LANDED = (
    ("landing/ingest_month=2024-01/a.parquet", 5),
    ("landing/ingest_month=2023-01/a.parquet", 5),
    ("landing/ingest_month=2023-01/b.parquet", 2**33),
    ("landing/ingest_month=2023-01/a.csv", 7),
    ("landing/ingest_month=2023-02/a.parquet", 0),
    ("ingest_month=2023-02/a.csv", 7),
    ("landing/ingest_month=2023-03/_a.csv", 7),
    ("landing/ingest_month=2023-03/.csv", 7),
    ("landing/ingest_month=2023-03/a.CSV", 7),
    ("landing/ingest_month=2023-03/a.csv\n", 7),
    ("landing/ingest_month=2023-03/a.parquet.tmp", 7),
    ("landing/ingest_month=2023-03/old/a.csv", 7),
    ("landing/old_ingest_month=2023-03/a.csv", 7),
    ("landing/ingest_month=2023-13/a.csv", 7),
)
_REQUESTS = (
    (None, None, None, None),
    ("", "", "", ""),
    ("2024-02-29", "2024-01-01", "2024-03-31", "2024-01"),
    ("2023-02-29", None, None, None),
    (" 2024-02-14", None, None, None),
    ("2024-02-14\n", None, None, None),
    ("2024-02", None, None, "2024-02"),
    (None, "2024-01-31", "2024-02-01", "nonsense"),
    (None, "2024-02-01", "2024-01-31", None),
    (None, "0001-01-01", "9999-12-31", None),
    (None, "2024-01-01", "tomorrow", None),
    (None, "2024-01-31", None, "2024-03"),
    (None, None, "nonsense", None),
    (None, None, None, "2024-04"),
    (None, None, None, "2024-3"),
)
_BAD_FIELDS = (
    {"vendorid": "1.0"},
    {"vendorid": "2147483648", "extra": "x"},
    {"fare_amount": "NaN"},
    {"fare_amount": "1d"},
    {"tip_amount": '"1,50"'},
    {"tip_amount": '""'},
    {"airport_fee": "$1"},
    {"airport_fee": "1,,"},
    {"store_and_fwd_flag": '"Y, ""later"""'},
    {PICKUP: "2023-09-31 10:00:00"},
    {PICKUP: "2023-9-1 1:02:03"},
    {PICKUP: "2023-09-01"},
)


def generate_edge_case_trips(
    rng: random.Random, days: list[str], count: int
) -> list[dict]:
    """Generate trips with ties, adjacent intervals, boundary values, nulls, duplicates, resent versions and refunds."""
    rows = []
    for _ in range(count):
        offset = timedelta(
            minutes=rng.choice(_MINUTES),
            microseconds=rng.choice((0, 0, 0, 0, 1, 59_999_999)),
        )
        row = trip(
            datetime.fromisoformat(rng.choice(days)) + offset,
            rng.choice(_SECONDS),
            vendorid=rng.choice((1, 1, 1, 2)),
            pulocationid=rng.choice(_ZONE_IDS),
            dolocationid=rng.choice(_ZONE_IDS),
            trip_distance=rng.choice(
                (-1.0, 0.0, 0.01, 0.8, 1.6, 1.6, 3.2, 3.2, 7.77, 90_000.5)
            ),
            fare_amount=rng.choice(
                (
                    0.0,
                    -0.0,
                    0.01,
                    8.2,
                    8.2,
                    8.2,
                    8.2,
                    8.2,
                    8.3,
                    8.3,
                    11.3,
                    11.31,
                    6000.07,
                )
            ),
            tip_amount=rng.choice((0.0, 0.1, 0.2, 1.64, -1.0)),
            total_amount=rng.choice((9.2, 9.3, 13.0, 0.07)),
            payment_type=rng.choice((0, 1, 1, 1, 2)),
            ratecodeid=rng.choice((1, 1, 2, 99)),
            store_and_fwd_flag=rng.choice(("N", "N", "n", " N", "", "Ñ")),
        )
        row |= {name: None for name in TRIP_COLUMNS if rng.random() < 0.03}
        variants = (
            {},
            {"tip_amount": None},
            {"total_amount": 20.0},
            {"store_and_fwd_flag": "N "},
            {"fare_amount": -(row["fare_amount"] or 1.0)},
            {"ingest_month": rng.choice(days)[:7]},
            {"ingest_month": rng.choice(days)[:7], "extra": 1.0},
        )
        rows += [
            row,
            *(
                row | variant
                for variant in rng.choices(variants, k=rng.choice((0, 0, 1, 3)))
            ),
        ]
    return rows


def write_edge_case_dataset(data_dir: Path) -> str:
    rng = random.Random(7)
    trips = generate_edge_case_trips(rng, [f"2024-{day}" for day in _DAYS], 500)
    trips += [
        trip(
            "2024-01-20 10:00",
            total_amount=None,
            tip_amount=None,
            tolls_amount=None,
            airport_fee=None,
        )
    ]
    trips += [trip("2024-02-14 12:00")] * (len(trips) // 2)
    feb_rows = [
        r
        for r in trips
        if r["ingest_month"] == "2024-02" and r[PICKUP] and r[PICKUP].day != 20
    ]
    reissued = [
        r | rng.choice(({}, {}, {"tip_amount": None}, {"fare_amount": 9.0}))
        for r in rng.sample(feb_rows, 600)
    ]
    old_schema_trips = [
        row
        | {
            "passenger_count": rng.choice((1.0, 1.5, float("nan"), 3e9)),
            "payment_type": rng.choice((1, 2**40)),
        }
        for row in generate_edge_case_trips(rng, ["2023-11-05", "2023-12-31"], 30)
    ]
    new_schema_trips = [
        row | {"center_fee": 0.75}
        for row in generate_edge_case_trips(rng, ["2024-06-01"], 20)
    ]
    base_trip = trip("2023-09-05 10:00")
    lines = [
        "",
        "   ",
        ",",
        csv_line(base_trip)[:20],
        *(csv_line(base_trip, **overrides) for overrides in _BAD_FIELDS),
    ]
    lines += map(
        csv_line, generate_edge_case_trips(rng, ["2023-09-01", "2023-09-30"], 30)
    )
    csv_files = [
        ("a.csv", "2023-09", lines),
        ("b.csv", "2023-09", lines[-9:]),
        ("_c", "2023-09", lines[:20]),
    ]
    csv_files += [
        ("a.csv", "2023-10", [csv_line(trip("2023-10-01"))]),
        ("b.csv", "2023-10", []),
    ]
    tables = {
        "raw_trips": trips,
        "raw_trips_reissued": reissued
        + generate_edge_case_trips(rng, ["2024-02-15"], 20),
        "raw_trips_old": old_schema_trips,
        "raw_trips_new": new_schema_trips,
        "raw_trips_clock": [
            trip(
                pickup,
                tpep_dropoff_datetime=datetime.fromisoformat(dropoff),
                vendorid=2**40,
            )
            for pickup in _CLOCK_TIMES
            for dropoff in _CLOCK_TIMES * 2
        ],
        "trip_csv_lines": [
            (name, line_no, line, month)
            for name, month, file_lines in csv_files
            for line_no, line in enumerate([CSV_HEADER, *file_lines], 1)
        ],
        "zone_editions": [
            (valid_from, *zone)
            for valid_from, zones in _EDITIONS.items()
            for zone in zones
        ],
        "zone_lookup": _ZONES,
        "zone_csv_lines": list(enumerate(_REVISION, 1)),
        "landing_files": [(*file, datetime(2024, 6, 1)) for file in _LANDED],
        "refresh_requests": [
            (request_id, *request) for request_id, request in enumerate(_REQUESTS)
        ],
    }
    return _write(data_dir, tables)


def write_all_invalid_dataset(data_dir: Path) -> str:
    """Write a dataset that contains no valid trips or zones."""
    tables = {
        "raw_trips": [trip(trip_distance=0.0), {"ingest_month": "2024-02"}],
        "zone_csv_lines": [(1, _REVISION[0])],
        "refresh_requests": [(1, None, None, None, None)],
    }
    return _write(data_dir, tables)


def _write(data_dir: Path, tables: dict) -> str:
    for name, schema in SCHEMAS.items():
        rows = (
            r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
            for r in tables.get(name, ())
        )
        pq.write_table(arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
