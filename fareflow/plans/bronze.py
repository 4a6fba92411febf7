"""Ingest landed files into Bronze, keeping every row, casting types and adding audit columns."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.conform import union_conformed_tables
from fareflow.operators.lineage import DEFAULT_SOURCE_SYSTEM, with_audit_columns
from fareflow.sources.landing import summarize_deliveries, list_landed_files, scan_files
from fareflow.sources.layers import bronze_table


def ingest_month(
    spark: SparkSession,
    month: str,
    landing_path: str,
    bronze_path: str,
    file_format: str = "parquet",
    *,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    replace: bool = False,
) -> None:
    """Append one month's landed files to Bronze, or overwrite that month's partition if `replace` is set.

    Appending keeps every delivery, so ingesting a month twice duplicates its rows. Raises if the month
    has no files in the given format, and warns about any non-hidden file that is skipped.
    """
    formats = {month: file_format}
    ingest_months(
        spark,
        formats,
        landing_path,
        bronze_path,
        source_system=source_system,
        replace=replace,
    )


def ingest_months(
    spark: SparkSession,
    formats: Mapping[str, str],
    landing_path: str,
    bronze_path: str,
    *,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    replace: bool = False,
    loaded_at: datetime | None = None,
) -> None:
    """Ingest several months in one Spark write without a shuffle; `formats` maps each month to its file format.

    Each file is read with its own schema. Columns outside the declared schema are kept, and read as
    null in the months that lack them.
    """
    bronze = bronze_table(spark, bronze_path)
    scans = [
        with_audit_columns(scan, source_system, loaded_at)
        for month, file_format in formats.items()
        for scan in scan_files(
            spark,
            list_landed_files(spark, landing_path, month, file_format),
            month,
            file_format,
        )
    ]
    raw_trips = union_conformed_tables([bronze.empty(), *scans])
    if replace:
        bronze.restate(raw_trips, formats)
    else:
        bronze.append(raw_trips)


def find_pending_months(
    listing: DataFrame, bronze: DataFrame, *, any_ending: bool = False
) -> DataFrame:
    """Return the months in a landing listing that have no rows in Bronze, with their file format.

    Only `.parquet` and `.csv` files are considered; `any_ending` includes every file that ingestion would read.
    """
    landed = summarize_deliveries(listing, any_ending=any_ending).drop("fingerprint")
    return landed.join(
        bronze.select("ingest_month").distinct(), "ingest_month", "left_anti"
    )
