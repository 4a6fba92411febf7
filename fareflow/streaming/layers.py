"""Streaming jobs that update Bronze, Silver and Gold using the same operators as the batch jobs."""

from collections.abc import Iterable
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators.cleaning import clean_trips
from fareflow.operators.conform import union_conformed_tables
from fareflow.operators.lineage import DEFAULT_SOURCE_SYSTEM, with_audit_columns
from fareflow.operators.metrics import zone_metrics
from fareflow.operators.versions import anti_join_rows
from fareflow.schema import AUDIT_COLUMNS, PICKUP_NAMES
from fareflow.slices import get_dates_in_months
from fareflow.sources.landing import scan_files
from fareflow.sources.layers import bronze_table, gold_zone_table, silver_table
from fareflow.sources.table import PartitionedTable
from fareflow.streaming.feeds import Feed, FilesByMonth, MonthReplacementDetector
from fareflow.streaming.runtime import StreamRun
from fareflow.streaming.sinks import make_upsert_job


def stream_to_bronze(
    landing: Feed,
    bronze_path: str,
    run: StreamRun,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> StreamingQuery:
    """Ingest each landed Parquet file exactly once, regardless of its schema. New columns are preserved."""

    def ingest_batch(spark: SparkSession, files: FilesByMonth, batch_id: int) -> None:
        if scans := [
            scan
            for month, paths in files.items()
            for scan in scan_files(spark, paths, month)
        ]:
            df = union_conformed_tables(
                with_audit_columns(scan, source_system) for scan in scans
            )
            bronze_table(spark, bronze_path).append_once(
                df, run.stream_id(spark), batch_id
            )

    return landing.follow_files(run, ingest_batch)


def stream_to_silver(bronze: Feed, silver_path: str, run: StreamRun) -> StreamingQuery:
    """Append cleaned trips, including late arrivals, to their date partitions, keeping all Bronze columns.

    When a month is replaced in Bronze, its first batch of new files overwrites it in Silver; later ones are appended.
    """
    detector = MonthReplacementDetector(bronze, run)

    def process_batch(
        spark: SparkSession, listed_files: FilesByMonth, batch_id: int
    ) -> None:
        source = bronze_table(spark, bronze.path)
        silver = silver_table(spark, silver_path)
        files = _filter_existing_files(source, listed_files)

        def read_clean_trips(months: Iterable[str]) -> DataFrame:
            return clean_trips(
                source.read_files(
                    [path for month in months for path in files.get(month, [])]
                )
            )

        if replaced := detector.replaced(files):
            silver.restate(read_clean_trips(replaced), get_dates_in_months(replaced))
        # Append before recording new sentinel files: a replay that sees them must find the batch already appended.
        silver.append_once(
            read_clean_trips(files.keys() - replaced), run.stream_id(spark), batch_id
        )
        for month, paths in files.items():
            detector.remember(month, map(basename, paths))

    return bronze.follow_files(run, process_batch)


def stream_distinct_trips(
    bronze: Feed, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate cleaned trips and append the new ones to a table with the Silver layout.

    The output table holds the state: each batch is anti-joined against its own date partitions. A state
    store would have to retain a month of full trip records, evict them after that, and shuffle every
    duplicate of a trip to one task. With this approach duplicates are dropped before the shuffle, files
    can be redelivered at any time, and replaying a batch is idempotent.
    """

    def append_new_trips(
        spark: SparkSession, listed_files: FilesByMonth, _batch_id: int
    ) -> None:
        source = bronze_table(spark, bronze.path)
        output = silver_table(spark, output_path)
        df = source.read_files(
            [
                path
                for paths in _filter_existing_files(source, listed_files).values()
                for path in paths
            ]
        )
        trips = clean_trips(df.drop(*AUDIT_COLUMNS))
        existing_trips = output.read(output.partitions_of(trips), missing_ok=True)
        output.append(anti_join_rows(trips, existing_trips, distinct=True))

    return bronze.follow_files(run, append_new_trips)


def stream_to_gold_by_zone(
    bronze: Feed, zones: DataFrame, gold_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert each batch's changed date and zone aggregates into the Gold pickup zone table.

    There is no watermark, so late-arriving trips are always counted. The state holds a few sums and one
    bounded sketch per date and zone, so it grows with the number of dates rather than trips.
    """
    upsert_job = make_upsert_job(
        gold_zone_table(bronze.spark, gold_path), ["event_date", *PICKUP_NAMES], run
    )
    return bronze.follow_rows(
        zone_metrics(clean_trips(bronze.rows()), zones), run, upsert_job
    )


def _filter_existing_files(
    bronze: PartitionedTable, files: FilesByMonth
) -> FilesByMonth:
    """Drop files that were replaced after the batch listed them. Their replacements arrive in a later batch."""
    existing = {
        month: [path for path in paths if bronze.has_file(month, basename(path))]
        for month, paths in files.items()
    }
    return {month: paths for month, paths in existing.items() if paths}
