from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fareflow.plans.refresh_requests import resolve_requests
from fareflow.slices import DateSlice, normalize_months, get_dates_in_months
from fareflow.sources import dataset
from tests.rows import make_silver_df, trip, values


def test_option_precedence_is_date_then_range_then_month():
    assert DateSlice.from_options(
        "2024-03-05", "2024-01-01", "2024-01-09", "2024-02"
    ) == DateSlice.day("2024-03-05")
    assert (
        DateSlice.from_options("", "2024-01-01", "2024-01-09", "2024-02").day_count()
        == 9
    )
    assert DateSlice.from_options(None, "", None, "2024-02") == DateSlice(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert date(1999, 1, 1) in DateSlice.from_options()


def test_rejects_incomplete_range_unless_ignored():
    with pytest.raises(ValueError, match="both"):
        DateSlice.from_options(start_date="2024-01-01")
    assert (
        DateSlice.from_options(end_date="2024-01-01", ignore_half_range=True)
        == DateSlice()
    )


@pytest.mark.parametrize(
    "text",
    ["2024-01", "2024-1-5", "2024-02-30", " 2024-01-05", "2024-01-05\n", "20240105"],
)
def test_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="2024"):
        DateSlice.day(text)


@pytest.mark.parametrize("text", ["2024-13", "2024-1", "2024-01-01", "../2024-01", "*"])
def test_rejects_invalid_months(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        normalize_months(text)


def test_reversed_range_is_empty():
    reversed_slice = DateSlice.between("2024-01-09", "2024-01-01")
    assert reversed_slice.days() == []
    assert date(2024, 1, 5) not in reversed_slice


@given(st.dates(min_value=date(1900, 1, 1)), st.dates(min_value=date(1900, 1, 1)))
def test_month_contains_exactly_its_own_dates(day, other_day):
    dates = get_dates_in_months([f"{day:%Y-%m}"])
    assert day in dates
    assert (other_day in dates) == (other_day.replace(day=1) == day.replace(day=1))


def test_filter_bounds_are_inclusive(spark):
    times = [
        "2024-01-04 23:59:59.999999",
        "2024-01-05 00:00",
        "2024-01-06 23:59:59.999999",
        "2024-01-07 00:00",
    ]
    trips_df = make_silver_df(
        spark, [trip(time, vendorid=i) for i, time in enumerate(times)]
    )
    date_slice = DateSlice.between("2024-01-05", "2024-01-06")
    assert values(trips_df.filter(date_slice.covers()), "vendorid") == [1, 2]
    assert values(
        trips_df.filter(date_slice.covers_time("tpep_pickup_datetime")), "vendorid"
    ) == [1, 2]
    assert trips_df.filter(DateSlice().covers()).count() == 4


def test_batch_request_resolution_matches_single_requests(spark, awkward_data):
    requests_df = dataset.read_table(spark, awkward_data, "refresh_requests")
    for row in requests_df.join(resolve_requests(requests_df), "request_id").collect():
        options = (row.event_date, row.start_date, row.end_date, row.ingest_month)
        if row.slice_mode == "invalid":
            with pytest.raises(ValueError, match="expected|calendar"):
                DateSlice.from_options(*options, ignore_half_range=True)
        else:
            assert DateSlice.from_options(
                *options, ignore_half_range=True
            ) == DateSlice(row.first_date, row.last_date)
