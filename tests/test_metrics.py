import math
import re

import numpy as np
from pyspark.sql import functions as F

from fareflow.operators import joins
from fareflow.operators.metrics import (
    borough_metrics,
    charge_components,
    daily_metrics,
    zone_metrics,
)
from fareflow.operators.zones import with_zone_names
from fareflow.schema import GOLD_DAILY_SCHEMA, METRICS_SCHEMA, PICKUP_NAMES, ZONE_SCHEMA
from fareflow.sources import dataset
from fareflow.sources.zone_lookup import read_zone_csv
from tests.compare import physical_plan
from tests.rows import by_date, make_silver_df, trip, values, make_zones_df

ZONES = [
    (1, "North", "Market", "Core"),
    (2, "North", "Market", "Core"),
    (3, "unknown", None, "none"),
    (None, "North", "Nowhere", "Core"),
]


def test_daily_metrics_schema_and_values(spark):
    trips = [
        trip(
            seconds=60,
            trip_distance=1.0,
            fare_amount=0.1,
            tip_amount=None,
            tolls_amount=None,
            total_amount=0.1,
        ),
        trip(
            seconds=120,
            trip_distance=2.0,
            fare_amount=0.2,
            tip_amount=None,
            tolls_amount=1.5,
            total_amount=0.2,
        ),
        trip(
            seconds=120,
            trip_distance=0.5,
            fare_amount=9.0,
            tip_amount=None,
            tolls_amount=None,
            total_amount=None,
        ),
    ]
    gold = daily_metrics(make_silver_df(spark, trips))
    assert gold.schema.simpleString() == GOLD_DAILY_SCHEMA.simpleString()
    assert values(gold, *METRICS_SCHEMA.names) == [
        (3, 9.3, None, 1.5, 0.3, 1.167, 1.67, 6.067, 0.1, 18.0)
    ]
    assert values(charge_components(gold), "components_sum", "other_charges") == [
        (10.8, -10.5)
    ]


def test_metrics_are_independent_of_partitioning(spark, small_data):
    silver = dataset.silver(spark, small_data)
    assert sorted(daily_metrics(silver).collect()) == sorted(
        daily_metrics(silver.repartition(7)).collect()
    )


def test_extreme_and_nan_values_affect_only_their_own_date(spark):
    trips = [
        trip("2024-01-01", fare_amount=1e30),
        trip("2024-01-02", trip_distance=math.nan),
        trip("2024-01-03"),
    ]
    outlier_day, nan_day, normal_day = (
        daily_metrics(make_silver_df(spark, trips)).orderBy("event_date").collect()
    )
    assert math.isclose(outlier_day.total_fare_amount, 1e30)
    assert math.isnan(nan_day.avg_trip_distance)
    assert normal_day.avg_fare_per_mile == 5.0


def test_large_group_percentiles_stay_within_rank_error_bound(spark):
    row_count = 300_000
    base_row = make_silver_df(spark, [trip()]).first().asDict()
    rates = spark.range(row_count, numPartitions=16).selectExpr(
        "pmod(xxhash64(id), 10000000) / 1000 AS fare_per_mile"
    )
    trips = rates.withColumns(
        {
            name: F.lit(value)
            for name, value in base_row.items()
            if name != "fare_per_mile"
        }
    )
    gold = daily_metrics(trips).first()
    sorted_rates = np.sort(rates.toArrow().column(0).to_numpy())
    for quantile, value in (
        (0.5, gold.p50_fare_per_mile),
        (0.95, gold.p95_fare_per_mile),
    ):
        ranks = np.flatnonzero(sorted_rates == value) + 1
        assert np.abs(ranks - quantile * row_count).min() <= 1 + row_count / 10_000


def test_trip_counts_reconcile_across_grains(spark, awkward_data):
    silver = dataset.silver(spark, awkward_data)
    zones = dataset.zones(spark, awkward_data)
    for metrics in (zone_metrics(silver, zones), borough_metrics(silver, zones)):
        daily_totals = metrics.groupBy("event_date").agg(
            F.sum("trip_count").alias("trip_count")
        )
        assert by_date(daily_totals) == by_date(daily_metrics(silver))


def test_zones_with_same_name_merge_unless_grouped_by_id(spark):
    silver = make_silver_df(spark, [trip(pulocationid=1), trip(pulocationid=2)])
    zones = make_zones_df(spark, ZONES)
    assert values(zone_metrics(silver, zones), "pu_zone", "trip_count") == [
        ("Market", 2)
    ]
    assert values(
        zone_metrics(silver, zones, by_id=True), "pulocationid", "trip_count"
    ) == [(1, 1), (2, 1)]


def test_missing_zone_names_default_to_unknown_and_placeholders_are_preserved(spark):
    silver = make_silver_df(spark, [trip(pulocationid=zone) for zone in (None, 3, 999)])
    assert values(
        with_zone_names(silver, make_zones_df(spark, ZONES)),
        "pulocationid",
        *PICKUP_NAMES,
    ) == [
        (None, "UNKNOWN", "UNKNOWN", "UNKNOWN"),
        (3, "unknown", "UNKNOWN", "none"),
        (999, "UNKNOWN", "UNKNOWN", "UNKNOWN"),
    ]


def test_zone_metrics_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, small_data
):
    plan = physical_plan(
        zone_metrics(
            dataset.silver(spark, small_data), dataset.zones(spark, small_data)
        ),
        "formatted",
    )
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert len(re.findall(r"hashpartitioning\((?!locationid)", plan)) == 1
    assert plan.count("partial_percentile_approx") == 1
    assert "store_and_fwd_flag" not in plan


def test_dimension_above_broadcast_threshold_uses_shuffle_join(
    spark, monkeypatch, awkward_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    silver = dataset.silver(session, awkward_data)
    zones = dataset.zones(session, awkward_data)
    broadcast_result = zone_metrics(silver, zones)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffle_result = zone_metrics(silver, zones)
    assert "Broadcast" in physical_plan(broadcast_result)
    assert "Broadcast" not in physical_plan(shuffle_result)
    assert set(shuffle_result.collect()) == set(broadcast_result.collect())


def test_read_zone_csv_drops_invalid_and_duplicate_ids(spark, tmp_path):
    # Intentionally malformed CSV lines.
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        ' 007 ," Île ","Quay, East",""',
        '8,"North",,"Core"',
        '8,"North","Zed","Core","surplus"',
        '"9","North"',
        'nine,"North","Bad","Core"',
        '4294967296,"North","Bad","Core"',
        "",
    ]
    path = tmp_path / "zones.csv"
    path.write_bytes("\r\n".join(lines).encode())
    assert values(read_zone_csv(spark, str(path)), *ZONE_SCHEMA.names) == [
        (7, " Île ", "Quay, East", None),
        (8, "North", "Zed", "Core"),
        (9, "North", None, None),
    ]
