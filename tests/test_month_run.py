import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from fareflow.operators.cleaning import with_derived_columns
from fareflow.plans import month_run, silver
from fareflow.plans.bronze import ingest_month
from fareflow.plans.month_run import Stage, run_month, run_months
from fareflow.quality.constraints import ConstraintViolationError
from fareflow.quality.reconciliation import compute_layer_totals
from fareflow.sources.landing import MonthNotLandedError
from fareflow.sources.layers import gold_daily_table, gold_zone_table, silver_table
from tests.rows import (
    CSV_HEADER,
    ZONE_CSV,
    csv_line,
    data_files,
    land_parquet,
    land_csv,
    month_file,
    trip,
    values,
)

JANUARY = [trip(), trip(pulocationid=2), trip("2024-01-20"), trip(fare_amount=-10.0)]
JANUARY_TOTALS = ("2024-01", 4, 3, 2, 3, 3, 39.0)


class SimulatedCrash(Exception):
    pass


def collect_layer_totals(spark, lake) -> list[tuple]:
    return sorted(map(tuple, compute_layer_totals(spark, lake).collect()))


def list_lake_files(lake, pattern: str = "*") -> set:
    layer_paths = (lake.bronze, lake.silver, lake.gold_daily, lake.gold_by_zone)
    return {file for path in layer_paths for file in data_files(path, pattern)}


def test_run_populates_all_layers_and_rerun_is_noop(spark, lake):
    land_parquet(lake.landing, "2024-01", JANUARY)
    land_parquet(lake.landing, "2024-02", [trip("2024-02-01")])
    assert run_month(spark, lake) == {stage: ["2024-01"] for stage in Stage}
    assert collect_layer_totals(spark, lake) == [JANUARY_TOTALS]

    written_files = list_lake_files(lake)
    assert run_month(spark, lake) == {}
    assert list_lake_files(lake) == written_files


def test_noop_run_does_not_read_data_files(spark, lake):
    land_parquet(lake.landing, "2024-01", JANUARY)
    run_month(spark, lake)
    for file, _ in list_lake_files(lake):
        file.write_text("damaged on purpose for this test")
    assert run_month(spark, lake) == {}


def test_changing_or_reverting_zone_lookup_rebuilds_only_gold_by_zone(spark, lake):
    land_parquet(lake.landing, "2024-01", [trip()])
    land_parquet(lake.landing, "2024-02", [trip("2024-02-01")])
    run_months(spark, lake)
    unaffected_files = list_lake_files(lake) - data_files(
        lake.gold_by_zone, "*2024-01*"
    )
    for zone_name in ("Docks", "Harbour"):
        Path(lake.zones).write_text(ZONE_CSV.replace("Harbour", zone_name))
        assert run_month(spark, lake) == {Stage.GOLD_BY_ZONE: ["2024-01"]}
        assert values(gold_zone_table(spark, lake.gold_by_zone).read(), "pu_zone") == [
            zone_name,
            "Harbour",
        ]
    assert unaffected_files < list_lake_files(lake)


def test_new_output_paths_are_populated(spark, lake, tmp_path):
    land_parquet(lake.landing, "2024-01", JANUARY)
    run_month(spark, lake)
    lake = replace(lake, gold_daily=str(tmp_path / "moved"))
    assert run_month(spark, lake) == {Stage.GOLD_DAILY: ["2024-01"]}
    lake = replace(lake, quarantine=str(tmp_path / "rejected"))
    assert Stage.BRONZE not in run_month(spark, lake)
    assert values(spark.read.parquet(lake.quarantine), "reject_reason") == ["bad_fare"]
    assert collect_layer_totals(spark, lake) == [JANUARY_TOTALS]


def test_late_arriving_compressed_file_is_detected_as_new_delivery(spark, lake):
    for count, name in enumerate(("a.csv.gz", "b.csv.gz"), 1):
        month_file(lake.landing, "2024-01", name).write_bytes(
            gzip.compress(f"{CSV_HEADER}\n{csv_line()}\n".encode())
        )
        run_month(spark, lake, stop_after=Stage.SILVER)
        assert silver_table(spark, lake.silver).read().count() == count


def test_stopped_run_resumes_at_next_stage(spark, lake):
    land_parquet(lake.landing, "2024-01", JANUARY)
    assert list(run_month(spark, lake, stop_after=Stage.BRONZE)) == [Stage.BRONZE]
    assert list(run_month(spark, lake, stop_after=Stage.GOLD_DAILY)) == [
        Stage.SILVER,
        Stage.VALIDATE,
        Stage.GOLD_DAILY,
    ]
    assert list(run_month(spark, lake)) == [Stage.GOLD_BY_ZONE]
    assert collect_layer_totals(spark, lake) == [JANUARY_TOTALS]


@pytest.mark.parametrize(
    ("job", "after_writing", "resumes_at"),
    [
        ("ingest_months", False, Stage.BRONZE),
        ("ingest_months", True, Stage.SILVER),
        ("build_gold_daily", True, Stage.GOLD_DAILY),
    ],
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, lake, monkeypatch, job, after_writing, resumes_at
):
    land_parquet(lake.landing, "2024-01", JANUARY)
    original_job = getattr(month_run, job)

    def simulate_crash(*args, **kwargs):
        if after_writing:
            original_job(*args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(month_run, job, simulate_crash)
        with pytest.raises(SimulatedCrash):
            run_month(spark, lake)
    assert next(iter(run_month(spark, lake))) == resumes_at
    assert collect_layer_totals(spark, lake) == [JANUARY_TOTALS]


def test_silver_validation_failure_blocks_gold_until_rebuild(spark, lake, monkeypatch):
    land_parquet(lake.landing, "2024-01", JANUARY)
    with monkeypatch.context() as patch:
        patch.setattr(silver, "clean_trips", with_derived_columns)
        with pytest.raises(ConstraintViolationError):
            run_month(spark, lake)
    assert not Path(lake.gold_daily).exists()
    assert not Path(lake.gold_by_zone).exists()

    assert list(run_month(spark, lake, rebuild=True)) == list(Stage)
    assert collect_layer_totals(spark, lake) == [JANUARY_TOTALS]


def test_backfill_ingests_all_formats_and_replaces_only_republished_month(spark, lake):
    land_csv(lake.landing, "2023-12", [csv_line(trip("2023-12-05 10:00"))])
    land_parquet(lake.landing, "2024-01", JANUARY)
    run_months(spark, lake)
    december_totals = ("2023-12", 1, 1, 1, 1, 1, 13.0)
    assert collect_layer_totals(spark, lake) == [december_totals, JANUARY_TOTALS]
    december_files = list_lake_files(lake, "*2023-12*")

    land_parquet(lake.landing, "2024-01", [trip(total_amount=7.0)])
    assert run_months(spark, lake) == {stage: ["2024-01"] for stage in Stage}
    assert collect_layer_totals(spark, lake) == [
        december_totals,
        ("2024-01", 1, 1, 1, 1, 1, 7.0),
    ]
    assert list_lake_files(lake, "*2023-12*") == december_files
    for table in (
        silver_table(spark, lake.silver),
        gold_daily_table(spark, lake.gold_daily),
    ):
        assert list(map(str, table.partitions())) == ["2023-12-05", "2024-01-10"]


def test_run_recovers_from_duplicate_manual_ingest(spark, lake):
    land_parquet(lake.landing, "2024-01", JANUARY)
    run_month(spark, lake, stop_after=Stage.BRONZE)
    ingest_month(spark, "2024-01", lake.landing, lake.bronze)
    run_month(spark, lake)
    assert collect_layer_totals(spark, lake) == [JANUARY_TOTALS]


def test_month_not_landed_fails_before_any_write(spark, lake):
    land_parquet(lake.landing, "2024-01", JANUARY)
    month_file(lake.landing, "2024-02", "empty.parquet").touch()
    for missing_month in ("2024-02", "2024-03"):
        with pytest.raises(MonthNotLandedError, match=missing_month):
            run_months(spark, lake, ["2024-01", missing_month])
    assert not Path(lake.bronze).exists()
