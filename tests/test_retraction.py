from dataclasses import replace

import pytest

from fareflow.plans import retraction
from fareflow.plans.month_run import run_months
from fareflow.plans.retraction import retract_vendor
from fareflow.schema import PICKUP
from fareflow.slices import DateSlice
from fareflow.sources.layers import (
    Lake,
    bronze_table,
    gold_daily_table,
    gold_zone_table,
    silver_table,
)
from tests.rows import by_date, land_parquet, trip, values
from tests.test_month_run import list_lake_files

PERIOD = DateSlice.between("2024-01-25", "2024-01-31")
GOLD_AFTER_RETRACTION = {"2024-01-24": 1, "2024-01-25": 2, "2024-02-01": 1}


@pytest.fixture
def loaded(spark, lake, tmp_path) -> Lake:
    retracted = [
        trip(time, vendorid=4)
        for time in ("2024-01-25", "2024-01-25", "2024-01-31 23:59:59.999999")
    ]
    retained = [
        trip("2024-01-24 23:59:59.999999", vendorid=4),
        trip("2024-01-25"),
        trip("2024-01-25", vendorid=None),
    ]
    land_parquet(
        lake.landing,
        "2024-01",
        [*retracted, *retained, trip(vendorid=4, **{PICKUP: None})],
    )
    land_parquet(lake.landing, "2024-02", [trip("2024-02-01", vendorid=4)])
    land_parquet(lake.landing, "2024-03", retracted[:1])
    lake = replace(lake, quarantine=str(tmp_path / "rejected"))
    run_months(spark, lake)
    return lake


def test_retraction_deletes_only_matching_rows_from_all_layers(spark, loaded):
    bronze = bronze_table(spark, loaded.bronze)
    rows_before = bronze.read().collect()
    february_files = list_lake_files(loaded, "*2024-02*")
    assert list(map(str, retract_vendor(spark, loaded, 4, PERIOD))) == [
        "2024-01-25",
        "2024-01-31",
    ]

    rows_after = bronze.read().collect()
    assert len(rows_after) == 5
    assert set(rows_after) < set(rows_before)
    assert bronze.partitions() == ["2024-01", "2024-02"]
    assert values(spark.read.parquet(loaded.quarantine), "reject_reason") == [
        "null_pickup"
    ]
    assert list(map(str, silver_table(spark, loaded.silver).partitions())) == list(
        GOLD_AFTER_RETRACTION
    )
    for gold in (
        gold_daily_table(spark, loaded.gold_daily),
        gold_zone_table(spark, loaded.gold_by_zone),
    ):
        assert by_date(gold.read()) == GOLD_AFTER_RETRACTION
    assert list_lake_files(loaded, "*2024-02*") == february_files

    written_files = list_lake_files(loaded)
    assert retract_vendor(spark, loaded, 4, PERIOD) == []
    assert list_lake_files(loaded) == written_files


def test_rerun_completes_retraction_interrupted_before_gold(spark, loaded, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(retraction, "catch_up_gold", lambda *_: [])
        retract_vendor(spark, loaded, 4, PERIOD)
    retract_vendor(spark, loaded, 4, PERIOD)
    assert (
        by_date(gold_daily_table(spark, loaded.gold_daily).read())
        == GOLD_AFTER_RETRACTION
    )
