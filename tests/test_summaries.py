from bisect import bisect_left, bisect_right

import pytest

from fareflow.plans import summaries
from fareflow.plans.queries import approx_distinct_routes, percentile_rollup
from tests.compare import sql_rows
from tests.rows import make_silver_df, trip, values, make_zones_df

DATASETS = ["medium_data", "awkward_data", "barren_data"]

EXACT_ROUTES_SQL = """
    WITH {{silver}}
    SELECT coalesce(event_date::VARCHAR, ingest_month, 'all'), count(*), count(DISTINCT (pulocationid, dolocationid))
    FROM silver WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ROLLUP (ingest_month, event_date) HAVING count(*) > 0
"""
SORTED_FARES_SQL = """
    WITH {{zoned_silver}}
    SELECT pu_borough, coalesce(ingest_month, 'all'), list_sort(list(fare_per_mile))
    FROM zoned_silver GROUP BY pu_borough, ROLLUP (ingest_month)
"""


@pytest.mark.parametrize("data", DATASETS)
def test_approx_distinct_routes_are_within_error_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row.period_name: row
        for row in approx_distinct_routes(spark, data_dir).collect()
    }
    exact_rows = sql_rows(data_dir, EXACT_ROUTES_SQL)
    assert len(estimates) == len(exact_rows)
    for period, trip_count, route_count in exact_rows:
        assert estimates[period].grain == {10: "day", 7: "month", 3: "all"}[len(period)]
        assert estimates[period].trip_count == trip_count
        assert abs(estimates[period].distinct_routes - route_count) <= max(
            2, 0.05 * route_count
        )


@pytest.mark.parametrize("data", DATASETS)
def test_percentile_rollup_is_within_rank_error_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row[:2]: row[2:] for row in percentile_rollup(spark, data_dir).collect()
    }
    exact_rows = sql_rows(data_dir, SORTED_FARES_SQL)
    assert len(estimates) == len(exact_rows)
    for borough, period, fares in exact_rows:
        count, median, p95 = estimates[borough, period]
        assert count == len(fares)
        assert fares[0] <= median <= p95 <= fares[-1]
        for quantile, estimate in ((0.5, median), (0.95, p95)):
            assert bisect_left(fares, estimate) <= (quantile + 0.02) * count + 1
            assert bisect_right(fares, estimate) >= (quantile - 0.02) * count - 1


def test_storing_sketches_overwrites_only_written_dates(spark, tmp_path):
    path = str(tmp_path / "routes")
    summaries.store_route_sketches(
        make_silver_df(spark, [trip("2024-01-01"), trip("2024-01-02", dolocationid=7)]),
        path,
    )
    round_trip_rows = [
        trip("2024-01-02"),
        trip("2024-01-02", pulocationid=2, dolocationid=1),
    ]
    summaries.store_route_sketches(make_silver_df(spark, round_trip_rows), path)
    assert values(
        summaries.distinct_routes(spark, path),
        "period_name",
        "trip_count",
        "distinct_routes",
    ) == [
        ("2024-01", 3, 2),
        ("2024-01-01", 1, 1),
        ("2024-01-02", 2, 2),
        ("all", 3, 2),
    ]


def test_sketch_size_is_bounded_for_high_volume_day(spark, tmp_path):
    trips_df = spark.range(500_000).selectExpr(
        "DATE '2024-01-01' AS event_date",
        "1 AS pulocationid",
        "CAST(id AS INT) AS dolocationid",
        "id / 7 AS fare_per_mile",
    )
    summaries.store_route_sketches(trips_df, str(tmp_path / "routes"))
    summaries.store_fare_sketches(
        trips_df, make_zones_df(spark, []), str(tmp_path / "fares")
    )
    for name in ("routes", "fares"):
        (row,) = spark.read.parquet(str(tmp_path / name)).collect()
        assert len(row.sketch) < 32_000
