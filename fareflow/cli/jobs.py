"""Commands that write tables."""

from pyspark.sql import SparkSession

from fareflow.cli.common import write_or_show, load_required_zones
from fareflow.operators.lineage import DEFAULT_SOURCE_SYSTEM
from fareflow.plans.bronze import ingest_month
from fareflow.plans.compaction import MIN_FRAGMENTATION_RATIO, compact_silver
from fareflow.plans.gold import (
    build_gold_by_borough,
    build_gold_by_zone,
    build_gold_by_zone_as_of,
    build_gold_daily,
    catch_up_gold,
)
from fareflow.plans.month_run import DEFAULT_MONTH, Stage, run_month, run_months
from fareflow.plans.retraction import retract_vendor
from fareflow.plans.silver import clean_months, merge_late_trips
from fareflow.plans.trip_table import upsert_trips
from fareflow.plans.zone_history import merge_editions, read_zone_history
from fareflow.plans.zone_store import restate_zone_names, upsert_zones
from fareflow.quality.csv_lines import quarantine_landed_month
from fareflow.slices import Dates, DateSlice
from fareflow.sources.layers import Lake, silver_table
from fareflow.sources.zone_lookup import read_zones
from fareflow.streaming.demand import stream_demand
from fareflow.streaming.feeds import FILES_PER_BATCH, Feed
from fareflow.streaming.layers import (
    stream_distinct_trips,
    stream_to_bronze,
    stream_to_gold_by_zone,
    stream_to_silver,
)
from fareflow.streaming.monitor import stream_outcomes
from fareflow.streaming.runtime import StreamRun, await_termination
from fareflow.streaming.spells import stream_spells

STREAMS = {
    "bronze": stream_to_bronze,
    "silver": stream_to_silver,
    "gold-by-zone": stream_to_gold_by_zone,
    "distinct-trips": stream_distinct_trips,
    "demand": stream_demand,
    "spells": stream_spells,
    "outcomes": stream_outcomes,
}


def run(
    spark: SparkSession,
    root: str,
    zones: str,
    month: str = DEFAULT_MONTH,
    landing: str | None = None,
    quarantine: str | None = None,
    stop_after: Stage | None = None,
    rebuild: bool = False,
) -> None:
    """Run the pipeline for one month, from landed files to both Gold tables. Reruns are idempotent."""
    lake = Lake.under(root, landing=landing, zones=zones, quarantine=quarantine)
    run_month(spark, lake, month, stop_after=stop_after, rebuild=rebuild)


def backfill(
    spark: SparkSession,
    root: str,
    zones: str,
    months: list[str] | None = None,
    landing: str | None = None,
    quarantine: str | None = None,
    rebuild: bool = False,
) -> None:
    """Run the pipeline for multiple months. Defaults to all months in the landing area."""
    run_months(
        spark,
        Lake.under(root, landing=landing, zones=zones, quarantine=quarantine),
        months,
        rebuild=rebuild,
    )


def ingest(
    spark: SparkSession,
    month: str,
    landing: str,
    bronze: str,
    file_format: str = "parquet",
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    replace: bool = False,
) -> None:
    """Append a month's landed files to Bronze."""
    ingest_month(
        spark,
        month,
        landing,
        bronze,
        file_format,
        source_system=source_system,
        replace=replace,
    )


def quarantine_csv(
    spark: SparkSession, month: str, landing: str, quarantine: str
) -> None:
    """Quarantine a month's malformed CSV lines, recording the file, line number and reason."""
    quarantine_landed_month(spark, month, landing, quarantine)


def clean(
    spark: SparkSession,
    months: list[str],
    bronze: str,
    silver: str,
    quarantine: str | None = None,
    restate: bool = False,
    latest_load: bool = False,
) -> None:
    """Clean Bronze data for the given months and write it to Silver."""
    clean_months(
        spark,
        months,
        bronze,
        silver,
        quarantine_path=quarantine,
        restate=restate,
        latest_load_only=latest_load,
    )


def gold_daily(
    spark: SparkSession, silver: str, gold: str, dates: Dates, restate: bool = False
) -> None:
    """Build or refresh the daily metrics."""
    build_gold_daily(spark, silver, gold, dates, restate=restate)


def gold_by_zone(
    spark: SparkSession,
    silver: str,
    zones: str,
    gold: str,
    dates: Dates,
    restate: bool = False,
) -> None:
    """Build or refresh the daily metrics per pickup zone."""
    build_gold_by_zone(spark, silver, zones, gold, dates, restate=restate)


def gold_by_zone_as_of(
    spark: SparkSession,
    silver: str,
    editions: str,
    gold: str,
    dates: Dates,
    restate: bool = False,
) -> None:
    """Build or refresh the daily metrics per pickup zone, using the zone names effective on each date."""
    build_gold_by_zone_as_of(spark, silver, editions, gold, dates, restate=restate)


def gold_by_borough(
    spark: SparkSession,
    silver: str,
    zones: str,
    gold: str,
    dates: Dates,
    restate: bool = False,
) -> None:
    """Build or refresh the daily metrics per pickup borough."""
    build_gold_by_borough(spark, silver, zones, gold, dates, restate=restate)


def catch_up(spark: SparkSession, root: str, zones: str, dates: Dates) -> None:
    """Refresh the dates in both Gold tables that are stale relative to Silver, and list them."""
    print(*catch_up_gold(spark, Lake.under(root, zones=zones), dates), sep="\n")


def merge_late(
    spark: SparkSession, bronze: str, silver: str, months: list[str] | None = None
) -> None:
    """Merge late-arriving trips from later months' files into Silver, and list the affected dates."""
    print(*sorted(merge_late_trips(spark, bronze, silver, months)), sep="\n")


def retract(
    spark: SparkSession,
    root: str,
    zones: str,
    vendor: int,
    start_date: str,
    end_date: str,
    quarantine: str | None = None,
) -> None:
    """Remove a vendor's records for a date range from every layer, and list the Gold dates that changed."""
    lake = Lake.under(root, zones=zones, quarantine=quarantine)
    print(
        *retract_vendor(spark, lake, vendor, DateSlice.between(start_date, end_date)),
        sep="\n"
    )


def upsert(spark: SparkSession, silver: str, trips: str, dates: Dates) -> None:
    """Upsert Silver trips into a table with one row per trip."""
    upsert_trips(silver_table(spark, silver).read(dates), trips)


def compact(
    spark: SparkSession,
    silver: str,
    dates: Dates,
    min_scatter: float = MIN_FRAGMENTATION_RATIO,
) -> None:
    """Compact Silver date partitions that have many small files, and list them."""
    print(*compact_silver(spark, silver, dates, min_scatter=min_scatter), sep="\n")


def store_zones(spark: SparkSession, zones: str, dimension: str) -> None:
    """Upsert a zone lookup into the dimension table without updating Gold."""
    upsert_zones(read_zones(spark, zones), dimension)


def restate_zones(
    spark: SparkSession,
    revision: str,
    dimension: str,
    silver: str,
    gold: str,
    output: str | None = None,
) -> None:
    """Upsert a revised lookup into the dimension table, rebuild Gold by zone, and show the rows that changed."""
    restated = restate_zone_names(spark, revision, dimension, silver, gold)
    write_or_show(restated.filter("trip_count != previous_trip_count"), output)


def zone_history(
    spark: SparkSession, editions: str, history: str, output: str | None = None
) -> None:
    """Merge dated lookup snapshots into the zone history table, and show the result."""
    merge_editions(spark.read.parquet(editions), history)
    write_or_show(
        read_zone_history(spark, history).orderBy("locationid", "version_no"), output
    )


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    checkpoint: str,
    zones: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    feed = Feed(spark, source, files_per_batch)
    inputs = (
        [feed, load_required_zones(spark, zones)] if job == "gold-by-zone" else [feed]
    )
    await_termination(STREAMS[job](*inputs, output, StreamRun(checkpoint, interval)))


COMMANDS = (
    run,
    backfill,
    ingest,
    quarantine_csv,
    clean,
    gold_daily,
    gold_by_zone,
    gold_by_zone_as_of,
    gold_by_borough,
    catch_up,
    merge_late,
    retract,
    upsert,
    compact,
    store_zones,
    restate_zones,
    zone_history,
    stream,
)
