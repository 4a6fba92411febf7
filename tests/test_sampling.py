from collections import Counter, defaultdict

import pytest

from fareflow.analytics.queries import stratified_trip_sample
from fareflow.operators.sampling import stratified_sample
from fareflow.schema import PICKUP, TRIP_KEY
from tests.compare import physical_plan, sql_rows


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "barren_data"])
def test_sample_is_subset_with_expected_size_and_weight_per_stratum(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    columns = ["event_date", "pu_borough", *TRIP_KEY, "trip_distance", "fare_amount"]
    trips = sql_rows(
        data_dir,
        "WITH {{zoned_silver}} SELECT " + ", ".join(columns) + " FROM zoned_silver",
    )
    sampled_rows = stratified_trip_sample(spark, data_dir).collect()
    assert Counter(
        tuple(row[name] for name in columns) for row in sampled_rows
    ) <= Counter(trips)

    rows_by_stratum = defaultdict(list)
    for row in sampled_rows:
        rows_by_stratum[row.event_date, row.pu_borough].append(
            (row.sample_no, row.stratum_trips, row.sample_weight)
        )
    assert {stratum: sorted(rows) for stratum, rows in rows_by_stratum.items()} == {
        stratum: [(i + 1, size, size / min(size, 20)) for i in range(min(size, 20))]
        for stratum, size in Counter(trip[:2] for trip in trips).items()
    }


def test_weighted_sample_estimates_population_proportion(spark, medium_data):
    ((expected,),) = sql_rows(
        medium_data,
        "WITH {{silver}} SELECT avg((hour(" + PICKUP + ") < 12)::INT) FROM silver",
    )
    sample_df = stratified_trip_sample(spark, medium_data)
    (estimate,) = sample_df.selectExpr(
        f"sum(if(hour({PICKUP}) < 12, sample_weight, 0)) / sum(sample_weight)"
    ).first()
    assert estimate == pytest.approx(expected, abs=0.03)


@pytest.fixture(scope="module")
def third_are_copies(spark):
    return spark.range(90_000).selectExpr(
        "id DIV 300 AS stratum", "if(id % 300 < 100, NULL, id) AS value"
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(third_are_copies):
    sample_df = stratified_sample(third_are_copies, ["stratum"], 20)
    duplicate_counts_df = sample_df.filter("value IS NULL").groupBy("stratum").count()
    mean, variance = duplicate_counts_df.selectExpr(
        "sum(count) / 300", "variance(count)"
    ).first()
    # Hypergeometric mean and variance: sample 20 of 300 rows without replacement, where 100 are duplicates.
    assert mean == pytest.approx(20 / 3, abs=0.4)
    assert variance == pytest.approx(20 * 2 / 9 * 280 / 299, rel=0.3)


def test_sample_depends_on_seed_but_not_partitioning(third_are_copies):
    def collect_sample(df, seed):
        return set(stratified_sample(df, ["stratum"], 3, seed).collect())

    baseline = collect_sample(third_are_copies, 1)
    assert baseline == collect_sample(third_are_copies.repartition(7), 1)
    assert baseline != collect_sample(third_are_copies, 2)


def test_applies_partial_window_group_limit_before_shuffle(third_are_copies):
    assert "row_number(), 20, Partial" in physical_plan(
        stratified_sample(third_are_copies, ["stratum"], 20)
    )
