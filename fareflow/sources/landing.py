"""The landing area: one folder `ingest_month=YYYY-MM` per month, holding Parquet or CSV files.

Empty and hidden files are no data. A file ending in `.parquet` is Parquet. Any other is CSV, plain or
compressed and whatever its ending, unless it is an unfinished download or an archive that Spark cannot open.
"""

import logging
import re
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.conform import (
    conform_layout,
    parse_lines,
    union_conformed_tables,
)
from fareflow.slices import MONTH_PATTERN, parse_month
from fareflow.sources.files import Folder, literal_path

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "csv")

# Extensions of files that are not read as CSV: Parquet, partial downloads, archives and checksums.
_NON_CSV_PATTERN = r"(?i)\.(parquet|tmp|part|partial|crdownload|_copying_|zip|7z|xz|tar|tar\.gz|tgz|crc|md5|sha1|sha256)$"
_MONTH_FILE_PATTERN = rf"(?:\A|/)ingest_month=({MONTH_PATTERN})/[^/._][^/]*\z"
_FILE_EXTENSION_PATTERN = rf"\.({'|'.join(FILE_FORMATS)})\z"

# Skip headers and blank lines without splitting fields: the delimiter's Unicode noncharacters never occur in text.
_RAW_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\uffff\ufffe\uffff",
    "quote": "",
    "escape": "",
}


class MonthNotLandedError(FileNotFoundError):
    """Raised when a requested month has no data files."""


def month_folder(landing_path: str, month: str) -> str:
    parse_month(month)
    return f"{landing_path}/ingest_month={month}"


def list_landed_files(
    spark: SparkSession, landing_path: str, month: str, file_format: str
) -> list[str]:
    """List a month's file paths in the given format, warning about skipped data files and subdirectories."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unsupported format {file_format!r}; expected one of {', '.join(FILE_FORMATS)}"
        )
    path = month_folder(landing_path, month)
    folder = Folder(spark, path)
    formats = {name: _infer_file_format(name) for name in sorted(folder.data_files())}
    if (
        skipped := [
            name
            for name, inferred_format in formats.items()
            if inferred_format != file_format
        ]
        + folder.subfolders()
    ):
        log.warning("not read as %s in %s: %s", file_format, path, ", ".join(skipped))
    if file_format not in formats.values():
        raise MonthNotLandedError(f"no {file_format} files in {path}")
    return [
        f"{path}/{name}"
        for name, inferred_format in formats.items()
        if inferred_format == file_format
    ]


def scan_files(
    spark: SparkSession, paths: Sequence[str], month: str, file_format: str = "parquet"
) -> list[DataFrame]:
    """Read a month's files as one DataFrame per schema-compatible group, with the declared types and `ingest_month`."""
    dfs = (
        map(conform_layout, _scan_parquet_files(spark, paths))
        if file_format == "parquet"
        else [_scan_csv_files(spark, paths)]
    )
    return [df.withColumn("ingest_month", F.lit(month)) for df in dfs]


def read_landed_month(
    spark: SparkSession, landing_path: str, month: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a month's rows, cast to the declared types, with the directory's month as `ingest_month`."""
    return union_conformed_tables(
        scan_files(
            spark,
            list_landed_files(spark, landing_path, month, file_format),
            month,
            file_format,
        )
    )


def read_landed_by_schema(
    spark: SparkSession, landing_path: str, month: str
) -> list[DataFrame]:
    """Read a month's Parquet files as one DataFrame per schema-compatible group, adding `ingest_month`."""
    dfs = _scan_parquet_files(
        spark, list_landed_files(spark, landing_path, month, "parquet")
    )
    return [df.withColumn("ingest_month", F.lit(month)) for df in dfs]


def read_landed_lines(spark: SparkSession, landing_path: str, month: str) -> DataFrame:
    """Read a month's CSV files as raw lines with `ingest_month`, `file_name`, `line_text` and their position.

    Files are read in splits. `part` is the starting byte offset of a line's split, and `position`
    increments by one per line within a split.
    """
    lines = spark.read.text(
        [
            literal_path(path)
            for path in list_landed_files(spark, landing_path, month, "csv")
        ]
    )
    return lines.selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS part",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    ).withColumn("ingest_month", F.lit(month))


def _infer_file_format(name: str) -> str | None:
    if name.endswith(".parquet"):
        return "parquet"
    return None if re.search(_NON_CSV_PATTERN, name) else "csv"


def _scan_parquet_files(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read Parquet files, bisecting `paths` until schemas merge, since conflicting types cannot share a scan."""
    try:
        return [spark.read.parquet(*map(literal_path, paths), mergeSchema=True)]
    except Py4JJavaError as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    midpoint = len(paths) // 2
    return _scan_parquet_files(spark, paths[:midpoint]) + _scan_parquet_files(
        spark, paths[midpoint:]
    )


def _scan_csv_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return parse_lines(
        spark.read.csv(
            [literal_path(path) for path in paths],
            "line_text string",
            **_RAW_LINE_CSV_OPTIONS,
        )
    )


def list_landing(
    spark: SparkSession, landing_path: str, months: Iterable[str] | None = None
) -> DataFrame:
    """List the `file_path`, `size_bytes` and `modified_at` of landed files without opening them."""
    folders = (
        [landing_path]
        if months is None
        else [month_folder(landing_path, month) for month in months]
    )
    if missing_folders := [
        folder for folder in folders if not Folder(spark, folder).exists()
    ]:
        raise MonthNotLandedError(f"no such folder: {', '.join(missing_folders)}")
    files = spark.read.load(folders, format="binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "path AS file_path", "length AS size_bytes", "modificationTime AS modified_at"
    )


def summarize_deliveries(listing: DataFrame, *, any_ending: bool = True) -> DataFrame:
    """Return `file_format`, `file_count`, `total_bytes` and `fingerprint` for each month with data files.

    Covers all files read during ingestion, or only `.parquet` and `.csv` files if `any_ending` is false.
    Parquet takes precedence when a month has both formats. The fingerprint changes whenever
    a file of the selected format is added, removed or rewritten.
    """
    path = F.col("file_path")
    file_format = F.nullif(
        F.regexp_extract(path, _FILE_EXTENSION_PATTERN, 1), F.lit("")
    )
    if any_ending:
        file_format = F.coalesce(
            file_format, F.when(~path.rlike(_NON_CSV_PATTERN), "csv")
        )
    data_files = listing.filter(
        (F.col("size_bytes") > 0)
        & path.rlike(_MONTH_FILE_PATTERN)
        & file_format.isNotNull()
    )
    stats_by_format = data_files.groupBy(
        F.regexp_extract(path, _MONTH_FILE_PATTERN, 1).alias("ingest_month"),
        file_format.alias("file_format"),
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.hex(F.bit_xor(F.xxhash64(path, "size_bytes", "modified_at"))).alias(
            "fingerprint"
        ),
    )
    delivery = F.struct("file_format", "file_count", "total_bytes", "fingerprint")
    preferred_delivery = F.max_by(delivery, F.col("file_format") == "parquet").alias(
        "delivery"
    )
    return (
        stats_by_format.groupBy("ingest_month")
        .agg(preferred_delivery)
        .select("ingest_month", "delivery.*")
    )
