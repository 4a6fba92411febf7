from datetime import date

import pytest

from fareflow.plans.gold import build_gold_by_zone_as_of
from fareflow.plans.zone_history import merge_editions, read_zone_history
from fareflow.slices import DateSlice
from fareflow.sources.layers import gold_zone_table, silver_table
from tests.datasets import SCHEMAS
from tests.rows import by_date, data_files, make_silver_df, trip, values


def make_editions_df(spark, *rows: tuple[int, int, str | None]):
    """Build a zone editions DataFrame from (day of January 2024, zone ID, zone name) tuples."""
    edition_rows = [
        (date(2024, 1, day), zone_id, "North", name, None)
        for day, zone_id, name in rows
    ]
    return spark.createDataFrame(edition_rows, SCHEMAS["zone_editions"])


def read_validity_periods(spark, path: str) -> list[tuple]:
    rows = values(
        read_zone_history(spark, path),
        "locationid",
        "version_no",
        "zone_name",
        "valid_from",
        "valid_to",
    )
    return [(*version, start.day, end and end.day) for *version, start, end in rows]


def test_new_edition_does_not_affect_earlier_dates(spark, lake, tmp_path):
    editions_path = str(tmp_path / "editions")
    gold = gold_zone_table(spark, lake.gold_by_zone)
    silver_table(spark, lake.silver).overwrite(
        make_silver_df(spark, [trip(f"2024-01-0{day}") for day in (1, 2, 3, 4)])
    )
    make_editions_df(spark, (2, 1, "Harbour")).write.parquet(editions_path)
    build_gold_by_zone_as_of(spark, lake.silver, editions_path, gold.path)
    earlier_date_files = data_files(gold.path) - data_files(gold.path, "*01-04")

    make_editions_df(spark, (4, 1, "Docks")).write.parquet(editions_path, "append")
    for date_slice in (DateSlice.day("2024-01-04"), None):
        assert earlier_date_files < data_files(gold.path)
        build_gold_by_zone_as_of(
            spark, lake.silver, editions_path, gold.path, date_slice
        )
        assert list(by_date(gold.read(), "pu_zone").values()) == [
            "UNKNOWN",
            "Harbour",
            "Harbour",
            "Docks",
        ]


def test_incremental_and_bulk_merges_produce_same_history(spark, tmp_path):
    rows = [
        (1, 1, "A"),
        (1, 2, None),
        (2, 1, "A"),
        (3, 1, "a"),
        (3, 2, None),
        (4, 1, "A"),
        (4, 2, None),
    ]
    bulk_path = str(tmp_path / "together")
    incremental_path = str(tmp_path / "in_turn")
    merge_editions(make_editions_df(spark, *rows), bulk_path)
    for day in (1, 2, 3, 4):
        merge_editions(
            make_editions_df(spark, *(row for row in rows if row[0] == day)),
            incremental_path,
        )
    expected = [
        (1, 1, "A", 1, 3),
        (1, 2, "a", 3, 4),
        (1, 3, "A", 4, None),
        (2, 1, None, 1, 2),
        (2, 2, None, 3, None),
    ]
    assert (
        read_validity_periods(spark, bulk_path)
        == read_validity_periods(spark, incremental_path)
        == expected
    )


def test_merge_accepts_replayed_or_corrected_latest_edition_but_rejects_older(
    spark, tmp_path
):
    path = str(tmp_path / "history")
    merge_editions(make_editions_df(spark, (1, 1, "Harbour"), (5, 1, "Typo")), path)
    files_before = data_files(path)
    merge_editions(make_editions_df(spark, (5, 1, "Typo")), path)
    with pytest.raises(ValueError, match="2024-01-05"):
        merge_editions(make_editions_df(spark, (3, 1, "Late")), path)
    assert data_files(path) == files_before

    merge_editions(make_editions_df(spark, (5, 1, "Harbour")), path)
    assert read_validity_periods(spark, path) == [(1, 1, "Harbour", 1, None)]
