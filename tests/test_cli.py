import inspect
import shlex

import pytest

from fareflow import cli
from fareflow.plans.month_run import Stage, run_months
from fareflow.schema import DOUBLE, TRIP_SCHEMA, struct
from fareflow.sources.layers import gold_daily_table, silver_table
from fareflow.sources.zone_lookup import read_zones
from tests.rows import (
    ZONE_CSV,
    by_date,
    csv_line,
    land_parquet,
    land_csv,
    make_silver_df,
    trip,
    values,
)


@pytest.fixture
def fareflow(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session, checks the exit code and returns the output."""
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run(command_line: str, exit_code: int = 0) -> str:
        assert cli.main(shlex.split(command_line)) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run


def test_individual_jobs_process_month_from_landing_to_gold(
    spark, fareflow, lake, tmp_path
):
    land_csv(
        lake.landing,
        "2024-01",
        [csv_line(), csv_line(trip("2024-01-11 09:00")), "cut,short"],
    )
    assert "2024-01" in fareflow(
        f"pending --landing {lake.landing} --bronze {lake.bronze}"
    )
    fareflow(
        f"quarantine-csv --month 2024-01 --landing {lake.landing} --quarantine {tmp_path}/lines"
    )
    fareflow(
        f"ingest --month 2024-01 --landing {lake.landing} --bronze {lake.bronze} --file-format csv"
    )
    fareflow(f"clean --months 2024-01 --bronze {lake.bronze} --silver {lake.silver}")
    fareflow(
        f"gold-daily --silver {lake.silver} --gold {lake.gold_daily} --event-date 2024-01-11"
    )
    fareflow(
        f"gold-by-zone --silver {lake.silver} --zones {lake.zones} --gold {lake.gold_by_zone}"
    )

    assert by_date(gold_daily_table(spark, lake.gold_daily).read()) == {"2024-01-11": 1}
    assert values(spark.read.parquet(f"{tmp_path}/lines"), "line_no") == [4]
    assert "distinct_count" in fareflow(f"check-bronze --bronze {lake.bronze}")
    assert "nonpositive_duration" in fareflow(
        f"check-silver --silver {lake.silver} --strict"
    )
    gold_args = f"--gold-daily {lake.gold_daily} --gold-by-zone {lake.gold_by_zone}"
    output = fareflow(f"check-gold {gold_args} --silver {lake.silver}")
    assert "Harbour" in output
    assert "missing" in output


def test_pipeline_and_maintenance_commands(spark, fareflow, lake, tmp_path):
    land_parquet(lake.landing, "2024-01", [trip()])
    land_parquet(lake.landing, "2024-02", [trip("2024-02-01"), trip(vendorid=2)])
    fareflow(f"run --root {tmp_path} --zones {lake.zones} --stop-after silver")
    fareflow(f"backfill --root {tmp_path} --zones {lake.zones}")
    assert by_date(gold_daily_table(spark, lake.gold_daily).read()) == {
        "2024-01-10": 1,
        "2024-02-01": 1,
    }
    assert fareflow(
        f"merge-late --bronze {lake.bronze} --silver {lake.silver}"
    ).split() == ["2024-01-10"]
    assert fareflow(f"compact --silver {lake.silver}").split() == ["2024-01-10"]
    assert fareflow(f"catch-up --root {tmp_path} --zones {lake.zones}").split() == [
        "2024-01-10"
    ]
    assert "|2024-01|1|2|1|2|2|26.0|" in fareflow(f"status --root {tmp_path}").replace(
        " ", ""
    )

    fareflow(
        f"upsert --silver {lake.silver} --trips {tmp_path}/trips --ingest-month 2024-01"
    )
    assert values(spark.read.parquet(f"{tmp_path}/trips"), "vendorid") == [1, 2]
    fareflow(
        f"sketch --silver {lake.silver} --zones {lake.zones} --sketches {tmp_path}/sketches"
    )
    assert "North" in fareflow(
        f"roll-up --measure fares --sketches {tmp_path}/sketches"
    )
    assert "2024-01" in fareflow(
        f"audit --subject misdated --bronze {lake.bronze} --months 2024-02"
    )
    assert "2024-02-29" in fareflow(
        f"check-calendar --bronze {lake.bronze} --silver {lake.silver} --months 2024-02"
    )


def test_check_commands_preview_changes_before_loading(spark, fareflow, lake, tmp_path):
    land_parquet(lake.landing, "2024-01", [trip()])
    fareflow(f"run --root {tmp_path} --zones {lake.zones} --stop-after silver")

    land_parquet(
        lake.landing,
        "2024-01",
        [trip()] * 2,
        schema=struct(TRIP_SCHEMA, center_fee=DOUBLE),
    )
    assert "center_fee" in fareflow(
        f"check-layout --month 2024-01 --landing {lake.landing}"
    )
    assert "recounted" in fareflow(
        f"check-reissue --month 2024-01 --landing {lake.landing} --bronze {lake.bronze}"
    )

    revision_path = tmp_path / "revision.csv"
    revision_path.write_text(ZONE_CSV.replace("Harbour", "Docks"))
    assert "renamed" in fareflow(
        f"check-revision --zones {lake.zones} --revision {revision_path} --silver {lake.silver}"
    )

    request_columns = "1 AS request_id, '' AS event_date, '' AS start_date, '' AS end_date, '2024-1' AS ingest_month"
    spark.sql(f"SELECT {request_columns}").write.parquet(f"{tmp_path}/requests")
    assert "invalid" in fareflow(
        f"check-requests --requests {tmp_path}/requests --silver {lake.silver}"
    )


def test_zone_revision_applies_to_restated_and_subsequent_months(
    spark, fareflow, lake, tmp_path
):
    dimension_path = tmp_path / "dimension"
    revision_path = tmp_path / "revision.csv"
    run_command = f"run --root {tmp_path} --zones {dimension_path} --quarantine {tmp_path}/rejected"
    land_parquet(lake.landing, "2024-01", [trip()])
    fareflow(f"store-zones --zones {lake.zones} --dimension {dimension_path}")
    fareflow(run_command)

    revision_path.write_text("id,borough,zone,service\n1,North,Docks,Core\n")
    table_args = f"--dimension {dimension_path} --silver {lake.silver} --gold {lake.gold_by_zone}"
    assert "Docks" in fareflow(f"restate-zones --revision {revision_path} {table_args}")
    land_parquet(
        lake.landing,
        "2024-02",
        [trip("2024-02-01"), trip("2024-02-01", pulocationid=2), trip()],
    )
    fareflow(f"{run_command} --month 2024-02")
    assert values(spark.read.parquet(lake.gold_by_zone), "pu_zone") == [
        "Docks",
        "Docks",
        "Market",
    ]
    assert values(spark.read.parquet(f"{tmp_path}/rejected"), "reject_reason") == [
        "wrong_month"
    ]


def test_report_model_and_streaming_commands(spark, fareflow, lake, tmp_path):
    land_parquet(lake.landing, "2024-01", [trip(), trip(pulocationid=3)])
    fareflow(
        f"stream --job bronze --source {lake.landing} --output {lake.bronze} --checkpoint {tmp_path}/first"
    )
    fareflow(
        f"stream --job silver --source {lake.bronze} --output {lake.silver} --checkpoint {tmp_path}/second"
    )
    fareflow(
        f"analyse --report airports --silver {lake.silver} --zones {lake.zones} --output {tmp_path}/airports"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/airports"), "locationid", "direction"
    ) == [(3, "from")]
    fareflow(
        f"train --model anomaly --silver {lake.silver} --model-path {tmp_path}/model"
    )
    assert "anomaly_score" in fareflow(
        f"score --model anomaly --silver {lake.silver} --model-path {tmp_path}/model"
    )
    assert "counted 5 rows" in fareflow("smoke")


def test_check_commands_can_write_full_results(spark, fareflow, lake, tmp_path):
    checks = set(cli.checks.COMMANDS) - {cli.checks.smoke}
    assert all(
        "output" in inspect.signature(check).parameters
        for check in (*checks, cli.jobs.restate_zones)
    )
    for month in range(1, 8):
        land_parquet(lake.landing, f"2024-0{month}", [trip()])
    run_months(spark, lake, stop_after=Stage.BRONZE)
    fareflow(f"check-bronze --bronze {lake.bronze} --output {tmp_path}/checked")
    assert spark.read.parquet(f"{tmp_path}/checked/columns").count() == 7 * len(
        TRIP_SCHEMA
    )


def test_zone_edition_and_retraction_commands(spark, fareflow, lake, tmp_path):
    land_parquet(lake.landing, "2024-01", [trip(), trip(vendorid=4)])
    fareflow(f"run --root {tmp_path} --zones {lake.zones}")
    date_args = "--start-date 2024-01-01 --end-date 2024-01-31"
    assert fareflow(
        f"retract --root {tmp_path} --zones {lake.zones} --vendor 4 {date_args}"
    ).split() == ["2024-01-10"]

    read_zones(spark, lake.zones).selectExpr(
        "*", "DATE '2024-01-05' AS valid_from"
    ).write.parquet(f"{tmp_path}/dated")
    assert "2024-01-05" in fareflow(
        f"zone-history --editions {tmp_path}/dated --history {tmp_path}/history"
    )
    fareflow(
        f"gold-by-zone-as-of --silver {lake.silver} --editions {tmp_path}/dated --gold {tmp_path}/as_of {date_args}"
    )
    assert values(spark.read.parquet(f"{tmp_path}/as_of"), "pu_zone", "trip_count") == [
        ("Harbour", 1)
    ]


def test_invalid_input_prints_error_and_exits_nonzero(spark, fareflow, lake):
    gold_command = f"gold-daily --silver {lake.silver} --gold {lake.gold_daily}"
    assert "no table at" in fareflow(gold_command, exit_code=1)
    assert "both its start and its end" in fareflow(
        f"{gold_command} --start-date 2024-01-01", exit_code=1
    )
    silver_table(spark, lake.silver).overwrite(
        make_silver_df(spark, [trip()]).replace(10.0, -10.0)
    )
    assert "negative_fare" in fareflow(
        f"check-silver --silver {lake.silver} --strict", exit_code=1
    )
    assert "--zones" in fareflow(
        f"analyse --report airports --silver {lake.silver}", exit_code=1
    )
