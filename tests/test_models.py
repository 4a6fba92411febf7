import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareflow.models import anomalies, duration, fare, queries, tips
from fareflow.models.forecast import backtest_forecast, forecast_ahead
from fareflow.models.zone_types import cluster_zones
from fareflow.sources import dataset
from tests.compare import physical_plan, run_sql, sql_rows, collect_spark_metrics
from tests.rows import make_silver_df, trip, values

TRAINING_MEDIANS_SQL = """
    WITH {{silver}}
    SELECT median(fare_amount), median(trip_duration_minutes) FROM silver
    WHERE ingest_month < (SELECT max(ingest_month) FROM silver)
"""
WEEKLY_MEANS_SQL = """
    WITH {{silver}},
    dates AS (
        SELECT unnest(generate_series(min(event_date), max(event_date) - 14, INTERVAL 1 DAY)) AS event_date FROM silver
    ),
    weeks AS (SELECT *, count(*) OVER (PARTITION BY isodow(event_date)) AS weeks FROM dates)
    SELECT pulocationid, isodow(event_date) - 1 AS weekday, hour(tpep_pickup_datetime) AS hour, sum(1 / weeks) AS usual
    FROM silver JOIN weeks USING (event_date) WHERE pulocationid IS NOT NULL GROUP BY ALL
"""
PICKUP_HOURS_SQL = "WITH {{silver}} SELECT pulocationid, hour(tpep_pickup_datetime) AS hour FROM silver"

EDGE_CASE_TRIPS = [
    trip(
        pulocationid=None,
        dolocationid=None,
        ratecodeid=None,
        vendorid=None,
        passenger_count=None,
    ),
    trip(pulocationid=123_456, dolocationid=-5, ratecodeid=77, vendorid=8),
    trip(trip_distance=0.01, fare_amount=0.0),
    trip(trip_distance=1e9, fare_amount=1e9),
]


def median_absolute_error(predicted, actual) -> float:
    return (predicted - actual).abs().median()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_fare_model_beats_median_baseline_on_holdout_month(spark, small_data):
    ((baseline, _),) = sql_rows(small_data, TRAINING_MEDIANS_SQL)
    result = queries.fare_model(spark, small_data)
    assert "Exchange" not in physical_plan(result)
    scored = result.toPandas()
    assert median_absolute_error(
        scored.predicted_fare, scored.fare_amount
    ) <= 0.4 * median_absolute_error(baseline, scored.fare_amount)


def test_duration_model_beats_median_baseline_with_calibrated_intervals(
    spark, small_data
):
    ((_, baseline),) = sql_rows(small_data, TRAINING_MEDIANS_SQL)
    scored = queries.trip_duration_model(spark, small_data).toPandas()
    actual = scored.trip_duration_minutes
    assert median_absolute_error(
        scored.predicted_minutes, actual
    ) <= 0.6 * median_absolute_error(baseline, actual)
    assert scored.predicted_minutes.between(
        scored.low_minutes, scored.high_minutes
    ).all()
    assert 0.7 <= actual.between(scored.low_minutes, scored.high_minutes).mean() <= 0.9


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, small_data):
    scored = queries.tip_model(spark, small_data).toPandas()
    assert area_under_curve(scored.generous_probability, scored.generous) >= 0.68
    assert scored.generous_probability.mean() == pytest.approx(
        scored.generous.mean(), abs=0.07
    )


@pytest.fixture(scope="module")
def town(spark):
    """Return synthetic training and holdout trips with a known fare formula and injected meter faults."""
    rng = random.Random(11)

    def generate_trip(month: int) -> dict:
        miles = round(rng.lognormvariate(1, 0.7), 2)
        zone = rng.choice((1, 2, 3, None))
        hour = rng.choice((3, 8, 17))
        fare_amount = round(3 + 2.5 * miles, 2)
        row = trip(
            datetime(2024, month, rng.randint(1, 28), hour),
            seconds=60
            + miles * (120 if hour == 3 else 300) * rng.lognormvariate(0, 0.15),
            trip_distance=miles,
            pulocationid=zone,
            fare_amount=fare_amount,
            tip_amount=(
                round(fare_amount / 4, 2)
                if rng.random() < (0.9 if zone == 1 else 0.2)
                else 0.0
            ),
        )
        faults = (
            {"fare_amount": 90_000.0},
            {"trip_distance": 80_000.0},
            {"ratecodeid": None},
            {"fare_amount": 0.0},
        )
        return row | rng.choice(faults) if rng.random() < 0.02 else row

    rows = [generate_trip(month) for month in (1, 2, 3) for _ in range(600)]
    return queries.hold_out_latest_month(make_silver_df(spark, rows + rows[::50]))


def test_fare_model_learns_known_formula_despite_outliers(town, tmp_path):
    (train_df, holdout_df), path = town, str(tmp_path / "model")
    fare.train_fare_model(train_df, path)
    scored = fare.quote_fares(holdout_df, path).toPandas()
    assert (
        median_absolute_error(scored.predicted_fare, scored.fare_amount)
        <= 0.1 * scored.fare_amount.median()
    )

    long_trips = make_silver_df(
        train_df.sparkSession, [trip(trip_distance=miles) for miles in (150.0, 300.0)]
    )
    shorter_trip_fare, longer_trip_fare = values(
        fare.quote_fares(long_trips, path), "predicted_fare"
    )
    assert longer_trip_fare > 1.7 * shorter_trip_fare > 1.7 * 250


@pytest.mark.parametrize(
    "train",
    [fare.train_fare_model, duration.train_duration_model, tips.train_tip_model],
)
def test_training_avoids_shuffling_full_dataset(spark, medium_data, tmp_path, train):
    trips = dataset.silver(spark, medium_data)
    assert (
        collect_spark_metrics(
            spark, lambda: train(trips, str(tmp_path / "model"))
        ).shuffled_rows
        < 0.25 * trips.count()
    )


@pytest.mark.parametrize("copies", [0, 1200])
def test_duration_model_learns_known_speeds_despite_outliers(
    spark, town, tmp_path, copies
):
    (train_df, holdout_df), path = town, str(tmp_path / "model")
    duration.train_duration_model(
        train_df.union(make_silver_df(spark, [trip(seconds=660)] * copies)), path
    )
    scored = duration.predict_durations(holdout_df, path).toPandas()
    actual = scored.trip_duration_minutes
    assert (
        median_absolute_error(scored.predicted_minutes, actual)
        <= 0.15 * actual.median()
    )
    assert actual.between(
        scored.low_minutes, scored.high_minutes
    ).mean() == pytest.approx(0.8, abs=0.06)


def test_tip_model_identifies_high_tip_zone_despite_outliers(town, tmp_path):
    (train_df, holdout_df), path = town, str(tmp_path / "model")
    tips.train_tip_model(train_df, path)
    scored = tips.predict_tips(tips.label_card_trips(holdout_df), path).toPandas()
    mean_probabilities = scored.groupby(
        scored.pulocationid == 1
    ).generous_probability.mean()
    assert mean_probabilities.to_dict() == pytest.approx(
        {False: 0.2, True: 0.9}, abs=0.1
    )


def test_generous_label_starts_at_exactly_20_percent_of_fare(spark):
    rows = [trip(fare_amount=2.85, tip_amount=tip) for tip in (0.56, 0.57, None)] + [
        trip(payment_type=2)
    ]
    assert values(
        tips.label_card_trips(make_silver_df(spark, rows)), "tip_amount", "generous"
    ) == [(0.56, False), (0.57, True)]


@pytest.mark.parametrize(
    ("train", "predict", "unknown_in_advance"),
    [
        (
            fare.train_fare_model,
            fare.quote_fares,
            ["fare_amount", "fare_per_mile", "trip_duration_minutes"],
        ),
        (
            duration.train_duration_model,
            duration.predict_durations,
            ["trip_duration_minutes", "fare_amount"],
        ),
        (tips.train_tip_model, tips.predict_tips, []),
    ],
)
def test_saved_model_scores_edge_case_trips(
    spark, awkward_data, tmp_path, train, predict, unknown_in_advance
):
    path = str(tmp_path / "model")
    train(dataset.silver(spark, awkward_data), path)
    trips = make_silver_df(spark, EDGE_CASE_TRIPS * 2).drop(
        "tip_amount", "total_amount", *unknown_in_advance
    )
    predictions = predict(trips, path).drop(*trips.columns).collect()
    assert predictions == predictions[: len(EDGE_CASE_TRIPS)] * 2
    assert all(
        math.isfinite(value) and value >= 0
        for prediction in predictions
        for value in prediction
    )


def test_training_handles_constant_and_all_null_columns(spark, tmp_path):
    rows = [
        trip(ratecodeid=None, trip_distance=miles, fare_amount=4 * miles)
        for miles in (2.0, 4.0) * 500
    ]
    trips = make_silver_df(spark, rows)
    fare.train_fare_model(trips, str(tmp_path / "model"))
    predicted_fares = sorted(
        set(values(fare.quote_fares(trips, str(tmp_path / "model")), "predicted_fare"))
    )
    assert predicted_fares == pytest.approx([8, 16], rel=0.05)


def test_training_rejects_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="no trips"):
        fare.train_fare_model(make_silver_df(spark, []), str(tmp_path / "model"))


def test_holdout_contains_entire_latest_month(spark):
    trips = make_silver_df(
        spark,
        [
            trip("2023-12-31"),
            trip("2024-01-31"),
            trip("2024-02-01"),
            trip("2024-02-29"),
        ],
    )
    train_df, holdout_df = queries.hold_out_latest_month(trips)
    assert values(train_df, "ingest_month") == ["2023-12", "2024-01"]
    assert values(holdout_df, "ingest_month") == ["2024-02", "2024-02"]


def test_forecast_is_no_worse_than_weekly_mean_baseline(spark, medium_data):
    baseline = run_sql(medium_data, WEEKLY_MEANS_SQL).to_pandas()
    result = queries.zone_demand_forecast(spark, medium_data).toArrow().to_pandas()
    assert len(result) == 336 * baseline.pulocationid.nunique()
    assert not result.duplicated(["pulocationid", "hour_start"]).any()
    joined = result.assign(
        weekday=result.hour_start.dt.weekday, hour=result.hour_start.dt.hour
    ).merge(baseline, how="left")
    assert (joined.predicted_trips >= 0).all()
    baseline_squared_error = ((joined.usual.fillna(0) - joined.actual_trips) ** 2).sum()
    assert (
        (joined.predicted_trips - joined.actual_trips) ** 2
    ).sum() <= baseline_squared_error


@pytest.mark.parametrize("training_days", [3, 21])
def test_holdout_trips_do_not_leak_into_forecast(spark, training_days):
    pickup_times = [
        datetime(2024, 2, 20, 8) + timedelta(days=day)
        for day in range(training_days + 14)
    ]
    spike_trips = [
        trip(pickup_times[-1], pulocationid=zone) for zone in (1, 2) for _ in range(50)
    ]
    forecast = backtest_forecast(
        make_silver_df(spark, [*map(trip, pickup_times), *spike_trips])
    ).collect()
    assert len(forecast) == 336
    assert sum(row.actual_trips for row in forecast) == 14 + 50
    assert all(
        row.predicted_trips == pytest.approx(int(row.hour_start.hour == 8))
        for row in forecast
    )


def test_forecast_starts_on_day_after_last_trip(spark):
    pickup_times = [datetime(2024, 2, 16, 8) + timedelta(days=day) for day in range(14)]
    forecast = values(
        forecast_ahead(make_silver_df(spark, map(trip, pickup_times)), days=2),
        "hour_start",
        "predicted_trips",
    )
    assert forecast == [
        (
            datetime(2024, 3, 1) + timedelta(hours=hour),
            pytest.approx(int(hour % 24 == 8)),
        )
        for hour in range(48)
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_zones_are_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pickups = run_sql(data_dir, PICKUP_HOURS_SQL).to_pandas()
    counts = pd.crosstab(pickups.pulocationid, pickups.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    clusters = (
        queries.zone_profile_clusters(spark, data_dir)
        .orderBy("pulocationid")
        .toPandas()
    )
    assert (
        dict(zip(clusters.pulocationid, clusters.trip_count, strict=True))
        == counts.sum(axis=1).to_dict()
    )
    assert (
        clusters.cluster_id
        == clusters.groupby("cluster_id").pulocationid.transform("min")
    ).all()

    centroids = pd.DataFrame(profiles).groupby(clusters.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assert len(centroids) == 5
    assert clusters.centre_distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert (clusters.centre_distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [
        trip(f"2024-01-10 {10 + zone // 4}:00", pulocationid=zone)
        for zone in range(8)
        for _ in range(20)
    ]
    clusters = cluster_zones(make_silver_df(spark, [*rows, trip(pulocationid=9)]))
    assert (
        values(clusters, "cluster_id", "centre_distance")
        == [(0, 0.0)] * 4 + [(4, 0.0)] * 4
    )


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    rng = random.Random(5)

    def generate_trip(miles: float, **overrides) -> dict:
        miles = round(miles * rng.uniform(0.9, 1.1), 2)
        seconds = miles * rng.uniform(200, 400)
        defaults = {
            "seconds": seconds,
            "trip_distance": miles,
            "fare_amount": round(3 + 3 * miles),
        }
        return trip(**defaults | overrides)

    # Synthetic anomalies. The first two would be normal values on the long route.
    anomalies_by_reason = {
        "overcharged": generate_trip(2, fare_amount=57.0),
        "detour": generate_trip(18),
        "undercharged": generate_trip(18, dolocationid=3, fare_amount=4.0),
        "meter_left_running": generate_trip(2, seconds=80_000),
        "impossible_speed": generate_trip(18, dolocationid=3, seconds=120),
        "inflated_tip": generate_trip(2, tip_amount=200.0),
    }
    normal_rows = [generate_trip(2) for _ in range(900)] + [
        generate_trip(18, dolocationid=3) for _ in range(900)
    ]
    normal_rows += [
        generate_trip(
            2, pulocationid=None, ratecodeid=None, payment_type=None, tip_amount=None
        )
    ]
    injected_rows = [
        row | {"store_and_fwd_flag": reason}
        for reason, row in anomalies_by_reason.items()
    ] * 35
    trips = make_silver_df(spark, normal_rows + injected_rows)
    path = str(tmp_path / "model")
    anomalies.train_anomaly_model(trips, path)

    scored = anomalies.score_anomalies(trips, path)
    assert scored.where("anomaly_score >= 0").count() == len(
        normal_rows + injected_rows
    )
    flagged = values(scored.where("is_anomaly"), "store_and_fwd_flag", "anomaly_reason")
    assert flagged == sorted([(reason, reason) for reason in anomalies_by_reason] * 35)


def test_small_group_baseline_shrinks_toward_prior_by_distinct_trip_count(
    spark, tmp_path
):
    sizes = (1, 9, 29, 30, 31)
    short_miles = math.expm1(1)
    long_miles = math.expm1(2)
    rows = [
        trip(vendorid=vendor_id, trip_distance=short_miles) for vendor_id in range(500)
    ]
    rows += [
        trip(vendorid=n, dolocationid=-size, trip_distance=long_miles)
        for size in sizes
        for n in range(size)
    ] * 2
    anomalies.train_anomaly_model(
        make_silver_df(spark, rows), str(tmp_path / "model"), prior_trips=10
    )
    centres = values(
        spark.read.parquet(str(tmp_path / "model")).where("signal = 'length'"), "centre"
    )
    assert centres == pytest.approx([1, 1, *(1 + size / (size + 10) for size in sizes)])


def test_anomaly_rate_is_low_and_all_extreme_outliers_are_flagged(spark, medium_data):
    scored = queries.trip_anomaly_scores(spark, medium_data).toArrow().to_pandas()
    assert len(scored) == dataset.silver(spark, medium_data).count()
    assert scored.is_anomaly.mean() < 0.02
    outliers = scored[
        (scored.trip_distance > 1000)
        | (scored.fare_amount > 1000)
        | (scored.trip_duration_minutes > 2000)
    ]
    assert len(outliers) > 10
    assert outliers.is_anomaly.all()


def test_duplicate_training_trips_do_not_inflate_anomaly_rate(
    spark, small_data, tmp_path
):
    trips = dataset.silver(spark, small_data)
    path = str(tmp_path / "model")
    duplicates = (
        make_silver_df(spark, [trip()])
        .withColumn("copy", F.expr("explode(sequence(1, 10000))"))
        .drop("copy")
    )
    anomalies.train_anomaly_model(trips.union(duplicates), path)
    assert (
        anomalies.score_anomalies(trips, path).where("is_anomaly").count()
        < 0.02 * trips.count()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.zone_demand_forecast,
        queries.zone_profile_clusters,
        queries.trip_anomaly_scores,
    ],
)
def test_query_returns_empty_result_without_trips(spark, barren_data, query):
    assert query(spark, barren_data).isEmpty()
