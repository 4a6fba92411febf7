"""Jobs pass their rows on to the files of their partitions without gathering them first, in any session."""

import pyarrow.parquet as pq
import pytest

from fareflow.plans import queries
from fareflow.schema import DELIVERY_SCHEMA
from fareflow.sqltext import load_sql
from tests.compare import assert_matches_sql, work_of
from tests.rows import arrow_table, trip


@pytest.fixture
def mixed_months(tmp_path) -> str:
    """Made-up deliveries whose months alternate, with rejected and late trips."""
    trips = [
        trip(day, vendorid=vendor)
        for vendor in (1, 4)
        for day in ("2024-01-26", "2024-02-02", "2024-03-03")
    ]
    rejected = [row | {"fare_amount": -1.0} for row in trips]
    late = [trip(day, ingest_month="2024-03") for day in ("2024-01-05", "2024-02-05")]
    for name, rows in (
        ("raw_trips", trips + rejected + late),
        ("raw_trips_reissued", trips[:3] * 2),
    ):
        pq.write_table(arrow_table(rows, DELIVERY_SCHEMA), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def assert_right_without_sorting(session, query, data_dir: str) -> None:
    results, settings = [], session.conf.getAll
    assert (
        work_of(session, lambda: results.append(query(session, data_dir))).write_memory
        == 0
    )
    assert_matches_sql(*results, data_dir, load_sql(queries, query.__name__))
    assert session.conf.getAll == settings


def test_a_second_load_is_appended_and_cleaned_without_sorting(
    own_session, mixed_months
):
    assert_right_without_sorting(
        own_session, queries.silver_from_latest_load, mixed_months
    )


def test_late_trips_are_written_without_sorting(own_session, mixed_months):
    assert_right_without_sorting(
        own_session, queries.silver_late_trips_merge, mixed_months
    )


def test_the_quarantine_is_written_without_sorting(own_session, mixed_months):
    assert_right_without_sorting(own_session, queries.silver_quarantine, mixed_months)


def test_a_retraction_rewrites_its_layers_without_sorting(own_session, mixed_months):
    assert_right_without_sorting(own_session, queries.vendor_retraction, mixed_months)
