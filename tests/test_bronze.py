import bz2
import gzip
import math
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from fareflow.operators.lineage import load_history
from fareflow.plans.bronze import ingest_month, find_pending_months
from fareflow.quality.audits import rows_by_file_ending
from fareflow.quality.csv_lines import bad_line_table, quarantine_landed_month
from fareflow.schema import (
    BIGINT,
    BRONZE_SCHEMA,
    DOUBLE,
    PICKUP,
    STRING,
    TRIP_COLUMNS,
    struct,
)
from fareflow.sources.landing import MonthNotLandedError, list_landing
from fareflow.sources.layers import bronze_table
from tests.rows import (
    CSV_HEADER,
    csv_line,
    data_files,
    land_parquet,
    land_csv,
    month_file,
    trip,
    values,
)

# Deliberately malformed test values; none is valid for its column's type.
UNPARSABLE_FIELDS = [
    ("vendorid", "two"),
    ("vendorid", "1.0"),
    ("payment_type", "2147483648"),
    ("fare_amount", "$9.50"),
    ("fare_amount", "NaN"),
    ("fare_amount", "1d"),
    ("fare_amount", "1e999"),
    ("tip_amount", '"1,50"'),
    (PICKUP, "2024-02-30 10:00:00"),
    (PICKUP, "2024-01-10 24:00:00"),
    (PICKUP, "2024-01-10 08:00:0"),
    (PICKUP, "2024-01-10"),
]


def read_bronze(spark, lake):
    return bronze_table(spark, lake.bronze).read()


def test_ingests_rows_unchanged_with_audit_columns(spark, lake):
    rows = [
        trip(),
        trip(),
        trip("2037-01-01", fare_amount=None, store_and_fwd_flag=" ñ"),
    ]
    land_parquet(lake.landing, "2024-01", rows[:2], "a.parquet")
    land_parquet(lake.landing, "2024-01", rows[2:], "b.parquet")
    land_parquet(lake.landing, "2024-02", [trip()])
    ingest_month(spark, "2024-01", lake.landing, lake.bronze, source_system="green_cab")

    bronze_df = read_bronze(spark, lake)
    assert bronze_df.schema == BRONZE_SCHEMA
    assert values(bronze_df, *TRIP_COLUMNS) == [
        tuple(row[name] for name in TRIP_COLUMNS) for row in rows
    ]
    assert set(values(bronze_df, "ingest_month", "_source_system")) == {
        ("2024-01", "green_cab")
    }
    assert [
        path.split("/landing/")[1] for path in values(bronze_df, "_source_file")
    ] == [f"ingest_month=2024-01/{name}.parquet" for name in "aab"]
    (ingested_at,) = set(values(bronze_df, "_ingested_at"))
    assert abs((datetime.now() - ingested_at).total_seconds()) < 600


def test_reingest_appends_by_default_and_overwrites_with_replace(spark, lake):
    land_parquet(lake.landing, "2024-01", [trip(), trip(total_amount=None)])
    ingest_month(spark, "2024-01", lake.landing, lake.bronze)
    initial_files = data_files(lake.bronze)
    ingest_month(spark, "2024-01", lake.landing, lake.bronze)
    history = values(
        load_history(read_bronze(spark, lake)),
        "load_no",
        "total_amount",
        "rows_so_far",
        "is_latest",
    )
    assert history == [(1, 13.0, 2, False), (2, 13.0, 4, True)]
    assert initial_files < data_files(lake.bronze)

    ingest_month(spark, "2024-01", lake.landing, lake.bronze, replace=True)
    assert read_bronze(spark, lake).count() == 2


@pytest.mark.parametrize("order", [1, -1])
def test_merges_schemas_across_months(spark, lake, order):
    passenger_counts = [2.0, 1.5, math.nan, math.inf, 3e9]
    old_rows = [
        {"VendorID": vendor_id, "passenger_count": count}
        for vendor_id, count in enumerate(passenger_counts)
    ]
    land_parquet(
        lake.landing,
        "2023-12",
        old_rows,
        schema=struct(VendorID=BIGINT, passenger_count=DOUBLE),
    )
    new_rows = [{"vendorid": 2**40, "Airport_fee": 1.75, "Center_Fee": 0.75}]
    land_parquet(
        lake.landing,
        "2024-05",
        new_rows,
        schema=struct(Center_Fee=DOUBLE, vendorid=BIGINT, Airport_fee=DOUBLE),
    )
    for month in ["2023-12", "2024-05"][::order]:
        ingest_month(spark, month, lake.landing, lake.bronze)

    bronze_df = read_bronze(spark, lake)
    assert bronze_df.schema == struct(BRONZE_SCHEMA, center_fee=DOUBLE)
    assert values(
        bronze_df, "vendorid", "passenger_count", "airport_fee", "center_fee"
    ) == [
        (None, None, 1.75, 0.75),
        (0, 2, None, None),
        *((vendor_id, None, None, None) for vendor_id in range(1, 5)),
    ]


def test_allows_type_change_in_added_column_and_keeps_undeclared_column(spark, lake):
    land_parquet(
        lake.landing,
        "2024-05",
        [{"center_fee": 1, "note": "x"}],
        schema=struct(center_fee=BIGINT, note=STRING),
    )
    land_parquet(
        lake.landing,
        "2024-06",
        [{"center_fee": 0.75}],
        schema=struct(center_fee=DOUBLE),
    )
    for month in ("2024-05", "2024-06"):
        ingest_month(spark, month, lake.landing, lake.bronze)
    assert values(read_bronze(spark, lake), "center_fee", "note") == [
        (0.75, None),
        (1.0, "x"),
    ]


def test_rejects_unknown_formats_and_months_without_data(spark, lake):
    for name, content in {
        "empty.parquet": "",
        "a.parquet.tmp": "x",
        "_a.parquet": "x",
        "a.csv": "x",
    }.items():
        month_file(lake.landing, "2024-01", name).write_text(content)
    with pytest.raises(ValueError, match="json"):
        ingest_month(spark, "2024-01", lake.landing, lake.bronze, "json")
    for month in ("2024-01", "2024-02"):
        with pytest.raises(MonthNotLandedError, match=month):
            ingest_month(spark, month, lake.landing, lake.bronze)


def test_skips_unrelated_files_but_fails_on_corrupt_parquet(spark, lake):
    land_parquet(lake.landing, "2024-01", [trip()])
    for name, content in {
        "empty.parquet": "",
        "a.parquet.tmp": "x",
        "a.csv": "x",
    }.items():
        month_file(lake.landing, "2024-01", name).write_text(content)
    ingest_month(spark, "2024-01", lake.landing, lake.bronze)

    month_file(lake.landing, "2024-01", "cut.parquet").write_text(
        "damaged on purpose for this test"
    )
    with pytest.raises(Py4JJavaError, match="cut.parquet"):
        ingest_month(spark, "2024-01", lake.landing, lake.bronze)
    assert read_bronze(spark, lake).count() == 1


def test_reads_all_supported_csv_variants_and_logs_skipped_files(spark, lake, caplog):
    csv_bytes = f"{CSV_HEADER}\n{csv_line()}\n".encode()
    plain_text_names = (
        "a.csv",
        "d.txt",
        "e",
        "f.csv.tmp",
        "g.parquet",
        "h.zip",
        ".hidden.csv",
        "_hidden.csv",
    )
    other_files = {
        "b [1].csv.gz": gzip.compress(csv_bytes),
        "c.csv.bz2": bz2.compress(csv_bytes),
        "empty.csv": b"",
    }
    for name, content in (
        dict.fromkeys(plain_text_names, csv_bytes) | other_files
    ).items():
        month_file(lake.landing, "2024-01", name).write_bytes(content)
    month_file(lake.landing, "2024-01", "older").mkdir()
    ingest_month(spark, "2024-01", lake.landing, lake.bronze, "csv")
    actual = values(
        rows_by_file_ending(read_bronze(spark, lake)),
        "file_ending",
        "row_count",
        "total_amount",
    )
    assert actual == [
        (extension, 1, 13.0)
        for extension in ("", ".csv", ".csv.bz2", ".csv.gz", ".txt")
    ]
    assert caplog.messages[-1].endswith(": f.csv.tmp, g.parquet, h.zip, older")


def test_unparsable_csv_field_becomes_null_and_other_fields_are_preserved(spark, lake):
    rows = [trip(passenger_count=i) for i in range(len(UNPARSABLE_FIELDS))]
    cases = list(zip(rows, UNPARSABLE_FIELDS, strict=True))
    land_csv(
        lake.landing,
        "2024-01",
        [csv_line(row, **{column: raw_value}) for row, (column, raw_value) in cases],
    )
    ingest_month(spark, "2024-01", lake.landing, lake.bronze, "csv")
    actual = (
        read_bronze(spark, lake)
        .select(*TRIP_COLUMNS, "ingest_month")
        .orderBy("passenger_count")
        .collect()
    )
    assert [row.asDict() for row in actual] == [
        row | {column: None} for row, (column, _) in cases
    ]


def test_parses_one_row_per_csv_line_regardless_of_field_count_or_quoting(spark, lake):
    lines = [
        csv_line(
            vendorid='"1"',
            store_and_fwd_flag='" Y, ""late"" "',
            **{PICKUP: "2024-03-10 02:30:00"},
        ),
        csv_line(vendorid="2", store_and_fwd_flag='""') + ",9" * 30_000,
        "3,2024-01-10 08:00:00",
        "",
        "   ",
    ]
    land_csv(lake.landing, "2024-01", lines)
    ingest_month(spark, "2024-01", lake.landing, lake.bronze, "csv")
    assert values(
        read_bronze(spark, lake),
        "vendorid",
        PICKUP,
        "store_and_fwd_flag",
        "airport_fee",
    ) == [
        (1, datetime(2024, 3, 10, 2, 30), ' Y, "late" ', 0.0),
        (2, datetime(2024, 1, 10, 8), None, 0.0),
        (3, datetime(2024, 1, 10, 8), None, None),
    ]


def test_quarantined_line_numbers_are_correct_across_file_splits(spark, lake, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines, expected = [], []
    for column, raw_value in UNPARSABLE_FIELDS:
        lines += [csv_line(fare_amount="-5")] * 17 + [
            "",
            csv_line(**{column: raw_value}),
        ]
        expected.append(("a.csv", len(lines) + 1, 19, "bad_value", column))
    land_csv(lake.landing, "2024-01", lines, "a.csv")
    land_csv(lake.landing, "2024-01", ["1,2", " ", csv_line() + ","], "b.csv")
    expected += [
        ("b.csv", 2, 2, "too_few_fields", None),
        ("b.csv", 4, 20, "too_many_fields", None),
    ]

    quarantine = bad_line_table(session, str(tmp_path / "bad_lines"))
    for _ in range(2):
        quarantine_landed_month(session, "2024-01", lake.landing, quarantine.path)
    assert (
        values(
            quarantine.read(),
            "file_name",
            "line_no",
            "field_count",
            "reject_reason",
            "bad_column",
        )
        == expected
    )


def test_month_is_pending_until_ingested(spark, lake):
    land_parquet(lake.landing, "2024-01", [trip()])
    land_parquet(lake.landing, "2024-02", [trip()])
    land_csv(lake.landing, "2024-02", [csv_line()])
    land_csv(lake.landing, "2024-03", [csv_line()])
    month_file(lake.landing, "2024-03", "empty.parquet").touch()
    month_file(lake.landing, "2024-04", "trips.parquet.tmp").write_text("x")
    ingest_month(spark, "2024-01", lake.landing, lake.bronze)
    pending_df = find_pending_months(
        list_landing(spark, lake.landing), read_bronze(spark, lake)
    )
    assert values(pending_df, "ingest_month", "file_format", "file_count") == [
        ("2024-02", "parquet", 1),
        ("2024-03", "csv", 1),
    ]
