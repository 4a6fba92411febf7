import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from fareflow.operators.cleaning import with_derived_columns
from fareflow.operators.metrics import GOLD_INPUTS
from fareflow.plans.gate import publish_candidates, publish_if_valid
from fareflow.plans.gold import (
    build_gold_by_borough,
    build_gold_by_zone,
    build_gold_daily,
    catch_up_gold,
)
from fareflow.plans.zone_store import restate_zone_names, upsert_zones
from fareflow.quality.constraints import ConstraintViolationError
from fareflow.schema import PICKUP, MissingColumnsError
from fareflow.slices import DateSlice
from fareflow.sources.layers import (
    gold_borough_table,
    gold_daily_table,
    gold_zone_table,
    silver_table,
)
from fareflow.sources.zone_lookup import read_zone_csv, read_zones
from tests.rows import make_bronze_df, by_date, data_files, make_silver_df, trip, values

DATES = ["2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02"]


def write_silver(spark, lake, rows: list[dict]) -> None:
    silver_table(spark, lake.silver).restate(make_silver_df(spark, rows))


@pytest.mark.parametrize(
    ("chosen", "refreshed"),
    [
        (DateSlice.day("2024-01-31"), DATES[1:2]),
        (DateSlice.between("2024-01-31", "2024-02-01"), DATES[1:3]),
        (DateSlice.month("2024-02"), DATES[2:]),
        (DateSlice.month("2023-02"), []),
        (None, DATES),
    ],
)
def test_refresh_overwrites_only_selected_partitions(spark, lake, chosen, refreshed):
    write_silver(spark, lake, [trip(day) for day in DATES])
    build_gold_daily(spark, lake.silver, lake.gold_daily)
    files_before = data_files(lake.gold_daily)

    write_silver(spark, lake, [trip(day) for day in DATES * 2])
    build_gold_daily(spark, lake.silver, lake.gold_daily, chosen)
    gold = gold_daily_table(spark, lake.gold_daily).read()
    assert gold.count() == len(DATES)
    assert by_date(gold) == {day: 2 if day in refreshed else 1 for day in DATES}
    assert len(files_before & data_files(lake.gold_daily)) == len(DATES) - len(
        refreshed
    )


def test_refresh_removes_stale_zones_and_restatement_removes_stale_dates(spark, lake):
    gold = gold_zone_table(spark, lake.gold_by_zone)
    write_silver(
        spark,
        lake,
        [
            trip(DATES[0]),
            trip(DATES[0], pulocationid=2),
            trip(DATES[1], pulocationid=3),
        ],
    )
    build_gold_by_zone(spark, lake.silver, lake.zones, gold.path)

    write_silver(spark, lake, [trip(DATES[0])])
    build_gold_by_zone(
        spark, lake.silver, lake.zones, gold.path, DateSlice.month("2024-01")
    )
    assert values(gold.read(), "pu_zone") == ["Airfield", "Harbour"]
    build_gold_by_zone(
        spark,
        lake.silver,
        lake.zones,
        gold.path,
        DateSlice.month("2024-01"),
        restate=True,
    )
    assert values(gold.read(), "pu_zone") == ["Harbour"]


def test_catch_up_refreshes_only_changed_dates(spark, lake):
    def catch_up() -> list[str]:
        return [str(day) for day in catch_up_gold(spark, lake)]

    write_silver(spark, lake, [trip(day) for day in DATES[:3]])
    assert catch_up() == DATES[:3]
    assert catch_up() == []
    unchanged_files = data_files(lake.gold_daily, f"*{DATES[0]}")

    silver = silver_table(spark, lake.silver)
    silver.append(make_silver_df(spark, [trip(DATES[1]), trip(DATES[3])]))
    silver.restate(make_silver_df(spark, []), DateSlice.day(DATES[2]))
    assert catch_up() == DATES[1:]
    for gold in (
        gold_daily_table(spark, lake.gold_daily),
        gold_zone_table(spark, lake.gold_by_zone),
    ):
        assert by_date(gold.read()) == {DATES[0]: 1, DATES[1]: 2, DATES[3]: 1}
    assert data_files(lake.gold_daily, f"*{DATES[0]}") == unchanged_files
    assert catch_up() == []


def test_catch_up_skips_date_deleted_before_reaching_gold(spark, lake):
    write_silver(spark, lake, [trip(day) for day in DATES[:2]])
    write_silver(spark, lake, [trip(DATES[0])])
    assert list(map(str, catch_up_gold(spark, lake))) == DATES[:1]
    assert catch_up_gold(spark, lake) == []


def test_catch_up_preserves_gold_history_missing_from_silver(spark, lake):
    publish_if_valid(make_silver_df(spark, [trip("2019-06-01")]), lake.gold_daily)
    write_silver(spark, lake, [trip(DATES[0])])
    catch_up_gold(spark, lake)
    assert by_date(gold_daily_table(spark, lake.gold_daily).read()) == {
        "2019-06-01": 1,
        DATES[0]: 1,
    }


def test_catch_up_preserves_history_when_emptied_then_reloaded_partition_expires(
    spark, lake, tmp_path
):
    for days in (DATES[:2], DATES[1:2], DATES[:2]):
        write_silver(spark, lake, [trip(day) for day in days])
    catch_up_gold(spark, lake)
    retained_path = shutil.copytree(
        lake.silver, tmp_path / "later", ignore=shutil.ignore_patterns(f"*={DATES[0]}")
    )
    assert catch_up_gold(spark, replace(lake, silver=str(retained_path))) == []


def test_catch_up_fails_on_silver_constraint_violation(spark, lake):
    silver_table(spark, lake.silver).overwrite(
        with_derived_columns(make_bronze_df(spark, [trip(fare_amount=-1.0)]))
    )
    with pytest.raises(ConstraintViolationError):
        catch_up_gold(spark, lake)
    assert not Path(lake.gold_daily).exists()


def test_borough_average_is_weighted_by_trip_count(spark, lake, tmp_path):
    gold = gold_borough_table(spark, str(tmp_path / "boroughs"))
    write_silver(
        spark,
        lake,
        [*[trip(trip_distance=1.0)] * 3, trip(pulocationid=2, trip_distance=5.0)],
    )
    build_gold_by_borough(spark, lake.silver, lake.zones, gold.path)
    assert values(gold.read(), "pu_borough", "trip_count", "avg_trip_distance") == [
        ("North", 4, 2.0)
    ]


def test_missing_silver_columns_are_reported_in_order(spark, lake):
    silver_table(spark, lake.silver).overwrite(
        make_silver_df(spark, [trip()]).drop("tip_amount", "fare_per_mile")
    )
    with pytest.raises(MissingColumnsError, match="fare_per_mile, tip_amount"):
        build_gold_by_zone(spark, lake.silver, lake.zones, lake.gold_by_zone)


def test_silver_column_names_are_case_insensitive(spark, lake):
    mixed_case_df = make_silver_df(spark, [trip()]).withColumnRenamed(
        "pulocationid", "PULocationID"
    )
    silver_table(spark, lake.silver).overwrite(mixed_case_df)
    build_gold_by_zone(spark, lake.silver, lake.zones, lake.gold_by_zone)
    assert values(gold_zone_table(spark, lake.gold_by_zone).read(), "pu_zone") == [
        "Harbour"
    ]


def test_quality_gate_reports_failure_reason_and_leaves_gold_unchanged(spark, lake):
    publish_if_valid(make_silver_df(spark, [trip()]), lake.gold_daily)
    published_files = data_files(lake.gold_daily)
    assert published_files

    rows = [
        trip(),
        trip(trip_distance=None),
        trip(fare_amount=-1.0, seconds=30),
        trip(**{PICKUP: None}),
    ]
    with pytest.raises(ConstraintViolationError, match="negative_fare: 1") as exc_info:
        publish_if_valid(
            with_derived_columns(make_bronze_df(spark, rows)), lake.gold_daily
        )
    assert exc_info.value.violating_rows == 2
    assert exc_info.value.violations == {
        "null_pickup": 1,
        "negative_fare": 1,
        "nonpositive_duration": 1,
    }

    fail_on_read_df = make_silver_df(spark, [trip()]).filter(
        "raise_error('a row was read') IS NULL"
    )
    with pytest.raises(MissingColumnsError, match="pulocationid"):
        publish_if_valid(fail_on_read_df.drop("pulocationid"), lake.gold_daily)
    assert data_files(lake.gold_daily) == published_files


def test_quality_gate_requires_only_gold_input_columns(spark, lake):
    publish_if_valid(
        make_silver_df(spark, [trip()]).select(*GOLD_INPUTS), lake.gold_daily
    )
    assert values(gold_daily_table(spark, lake.gold_daily).read(), "trip_count") == [1]


def test_rejected_candidate_does_not_block_next_candidate(spark, lake):
    valid_df = make_silver_df(spark, [trip(), trip()])
    results = publish_candidates(
        spark,
        {"narrow": valid_df.drop("tip_amount"), "whole": valid_df},
        lake.gold_daily,
    )
    assert sorted(results.collect()) == [
        ("narrow", "tip_amount", None, False, 0),
        ("whole", "", 0, True, 2),
    ]


def test_revised_lookup_renames_and_merges_zones_in_gold(spark, lake, tmp_path):
    dimension_path = str(tmp_path / "dimension")
    revision_path = Path(tmp_path, "revision.csv")
    revision_path.write_text(
        "id,borough,zone,service\n2,North,Harbour,Core\n9,East,Docks,Outer\n"
    )
    write_silver(spark, lake, [trip(pulocationid=zone) for zone in (1, 2, 9)])
    upsert_zones(read_zone_csv(spark, lake.zones), dimension_path)
    build_gold_by_zone(spark, lake.silver, lake.zones, lake.gold_by_zone)

    changes = restate_zone_names(
        spark, str(revision_path), dimension_path, lake.silver, lake.gold_by_zone
    )
    assert values(changes, "pu_zone", "trip_count", "previous_trip_count") == [
        ("Docks", 1, 0),
        ("Harbour", 2, 1),
    ]
    assert values(read_zones(spark, dimension_path), "locationid", "zone_name") == [
        (1, "Harbour"),
        (2, "Harbour"),
        (3, "Airfield"),
        (9, "Docks"),
    ]
