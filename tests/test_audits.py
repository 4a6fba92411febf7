from datetime import datetime

from fareflow.plans.bronze import ingest_month
from fareflow.quality.audits import file_yield, repeat_inflation, rule_impact
from fareflow.schema import PICKUP
from fareflow.sources.layers import bronze_table
from tests.rows import make_bronze_df, land_parquet, make_silver_df, trip, values


def test_row_failing_two_rules_counts_for_both_but_not_as_sole_cause(spark):
    rows = [trip(), trip(trip_distance=0.0), trip(trip_distance=None, seconds=5)]
    report_df = rule_impact(make_bronze_df(spark, rows)).filter("failing_rows > 0")
    assert values(
        report_df,
        "rule_name",
        "checked_rows",
        "failing_rows",
        "sole_cause_rows",
        "sole_cause_amount",
    ) == [
        ("bad_distance", 3, 2, 1, 13.0),
        ("short_duration", 3, 1, 0, None),
    ]


def test_attributes_invalid_rows_to_source_file(spark, lake):
    land_parquet(
        lake.landing,
        "2024-01",
        [trip(), trip(), trip("2024-01-20"), trip("2037-01-01")],
        "good.parquet",
    )
    land_parquet(
        lake.landing,
        "2024-01",
        [trip(fare_amount=None), trip(**{PICKUP: None})],
        "bad.parquet",
    )
    ingest_month(spark, "2024-01", lake.landing, lake.bronze)
    file_stats = file_yield(bronze_table(spark, lake.bronze).read()).collect()
    assert {row.source_file.rpartition("/")[2]: row[2:] for row in file_stats} == {
        "good.parquet": (4, 3, 0.75, datetime(2024, 1, 10, 8), datetime(2024, 1, 20)),
        "bad.parquet": (2, 0, 0.0, None, None),
    }


def test_counts_duplicates_as_surplus_except_highest_amount_record(spark):
    rows = [
        trip(vendorid=None, total_amount=total) for total in (13.0, 13.0, 15.5, None)
    ] + [trip()]
    report_df = repeat_inflation(make_silver_df(spark, rows))
    assert values(
        report_df, "trip_count", "surplus_trips", "total_amount", "surplus_amount"
    ) == [(5, 3, 54.5, 26.0)]
