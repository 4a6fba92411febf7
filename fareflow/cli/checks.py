"""Read-only commands for inspecting the data lake. If `output` is set, the full result is written there."""

from pyspark.sql import SparkSession

from fareflow.cli.common import write_or_show, write_or_show_all
from fareflow.operators.conform import union_conformed_tables
from fareflow.operators.lineage import load_history
from fareflow.operators.versions import diff_deliveries
from fareflow.plans.bronze import find_pending_months
from fareflow.plans.refresh_requests import compute_request_coverage
from fareflow.quality import (
    audits,
    changes,
    constraints,
    coverage,
    inspection,
    profiles,
    reconciliation,
)
from fareflow.slices import Dates, normalize_months, get_dates_in_months
from fareflow.sources.landing import (
    list_landing,
    read_landed_by_schema,
    read_landed_month,
)
from fareflow.sources.layers import (
    Lake,
    bronze_table,
    gold_daily_table,
    gold_zone_table,
    silver_table,
)
from fareflow.sources.zone_lookup import read_zones


def status(spark: SparkSession, root: str, output: str | None = None) -> None:
    """Show monthly totals for each layer."""
    write_or_show(
        reconciliation.compute_layer_totals(spark, Lake.under(root)).orderBy(
            "ingest_month"
        ),
        output,
    )


def pending(
    spark: SparkSession, landing: str, bronze: str, output: str | None = None
) -> None:
    """List months in the landing area that have not been ingested into Bronze."""
    bronze_df = bronze_table(spark, bronze).read(missing_ok=True)
    write_or_show(
        find_pending_months(
            list_landing(spark, landing), bronze_df, any_ending=True
        ).orderBy("ingest_month"),
        output,
    )


def check_layout(
    spark: SparkSession, month: str, landing: str, output: str | None = None
) -> None:
    """Show schema drift in a month's landed Parquet files and any data that ingestion would lose."""
    write_or_show(
        union_conformed_tables(
            map(changes.layout_changes, read_landed_by_schema(spark, landing, month))
        ),
        output,
    )


def check_reissue(
    spark: SparkSession,
    month: str,
    landing: str,
    bronze: str,
    file_format: str = "parquet",
    output: str | None = None,
) -> None:
    """Show row-level differences between a month's landed files and its Bronze data."""
    landed_df = read_landed_month(spark, landing, month, file_format)
    write_or_show(
        diff_deliveries(bronze_table(spark, bronze).read([month]), landed_df), output
    )


def check_revision(
    spark: SparkSession,
    zones: str,
    revision: str,
    silver: str,
    dates: Dates,
    output: str | None = None,
) -> None:
    """Show the zones changed by a revised lookup, with their trips and revenue."""
    trips = silver_table(spark, silver).read(dates)
    write_or_show(
        changes.detect_zone_changes(
            read_zones(spark, zones), read_zones(spark, revision), trips
        ),
        output,
    )


def check_requests(
    spark: SparkSession, requests: str, silver: str, output: str | None = None
) -> None:
    """Show the date range and trips that each Gold refresh request would cover."""
    write_or_show(
        compute_request_coverage(
            spark.read.parquet(requests), silver_table(spark, silver).read()
        ),
        output,
    )


def check_bronze(
    spark: SparkSession,
    bronze: str,
    months: list[str] | None = None,
    zones: str | None = None,
    output: str | None = None,
) -> None:
    """Show Bronze's load history, column profile and cleaning rule impact, plus unmatched zone ids with --zones."""
    df = bronze_table(spark, bronze).read(months and normalize_months(months))
    results = {
        "loads": load_history(df),
        "columns": profiles.column_profile(df),
        "rules": audits.rule_impact(df),
    }
    if zones:
        results["unknown_zones"] = audits.find_unmatched_zone_ids(
            df, read_zones(spark, zones)
        )
    write_or_show_all(results, output)


def check_silver(
    spark: SparkSession,
    silver: str,
    dates: Dates,
    strict: bool = False,
    output: str | None = None,
) -> None:
    """Show Silver's schema, constraint violations, summary statistics and latest trips."""
    table = silver_table(spark, silver)
    trips = table.read(dates)
    inspection.log_schema("Silver", trips)
    results = {
        "constraints": constraints.build_constraint_report(trips),
        "ranges": inspection.compute_summary_stats(trips),
        "latest": inspection.get_latest_trips(
            table.read_latest(inspection.LATEST_TRIPS, dates)
        ),
    }
    write_or_show_all(results, output)
    if strict:
        constraints.validate_silver(trips)


def check_calendar(
    spark: SparkSession,
    bronze: str,
    silver: str,
    months: list[str] | None = None,
    output: str | None = None,
) -> None:
    """Show dates in the ingested months that have at least one hour with no Silver trips."""
    bronze_df = bronze_table(spark, bronze).read(months)
    trips = silver_table(spark, silver).read(months and get_dates_in_months(months))
    write_or_show(
        coverage.find_hours_without_trips(bronze_df, trips)
        .filter("empty_hours > 0")
        .orderBy("event_date"),
        output,
    )


def check_gold(
    spark: SparkSession,
    gold_daily: str,
    gold_by_zone: str,
    silver: str | None = None,
    output: str | None = None,
) -> None:
    """Show both Gold tables' schemas and latest rows, and reconcile them with each other and optionally Silver."""
    daily = gold_daily_table(spark, gold_daily).read()
    by_zone = gold_zone_table(spark, gold_by_zone).read()
    inspection.log_schema("Gold daily", daily)
    inspection.log_schema("Gold by pickup zone", by_zone)
    counts = reconciliation.with_zone_totals(
        daily.select("event_date", "trip_count"), by_zone
    )
    results = {
        "latest": inspection.get_latest_gold_rows(daily, by_zone),
        "against_zones": counts.filter("trip_count != zone_trip_count"),
    }
    if silver:
        reconciled = reconciliation.reconcile_gold(
            silver_table(spark, silver).read(), daily
        )
        results["against_silver"] = reconciled.filter("status != 'ok'")
    write_or_show_all(results, output)


def smoke(spark: SparkSession) -> None:
    """Check that Spark starts and can run a job."""
    print(
        f"Spark {spark.version} on {spark.sparkContext.master} counted {spark.range(5).count()} rows"
    )


COMMANDS = (
    status,
    pending,
    check_layout,
    check_reissue,
    check_revision,
    check_requests,
    check_bronze,
    check_silver,
    check_calendar,
    check_gold,
    smoke,
)
