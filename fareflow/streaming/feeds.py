"""Streaming sources for the Parquet files in the monthly partitions of the landing area or Bronze.

Each file is processed once, regardless of its age or the order in which months arrive.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fareflow.schema import AUDIT_SCHEMA, STRING, TRIP_SCHEMA, struct
from fareflow.slices import MONTH_PATTERN
from fareflow.sources.files import Folder
from fareflow.sources.layers import bronze_table
from fareflow.streaming.runtime import BatchJob, StreamRun

# Limits how many file paths a batch collects to the driver. Remaining files go to the next batch.
FILES_PER_BATCH = 1000

# By default Spark silently skips files that are a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = f"{1000 * 365}d"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MONTH_FILE_PATTERN = re.compile(rf"/ingest_month=({MONTH_PATTERN})/[^/]+\Z")

# Month -> file paths.
FilesByMonth = Mapping[str, list[str]]


class MonthReplacedError(ValueError):
    """Raised when Bronze no longer contains rows that a stream has already aggregated."""


@dataclass(frozen=True)
class Feed:
    """The folders `ingest_month=YYYY-MM` below `path`, which need not exist yet."""

    spark: SparkSession
    path: str
    files_per_batch: int = FILES_PER_BATCH

    def follow_files(
        self, run: StreamRun, job: Callable[[SparkSession, FilesByMonth, int], None]
    ) -> StreamingQuery:
        """Call `job` with each batch's new file paths, so it can read each file with its own schema."""

        def process_batch(listing: DataFrame, batch_id: int) -> None:
            files_by_month = defaultdict(list)
            for (path,) in sorted(listing.collect()):
                if match := _MONTH_FILE_PATTERN.search(path):
                    files_by_month[match[1]].append(path)
            job(listing.sparkSession, dict(files_by_month), batch_id)

        files = self._reader().load(
            self._folders(),
            "binaryFile",
            _FILE_LISTING_SCHEMA,
            recursiveFileLookup=True,
        )
        return run.start(files.filter("length > 0").select("path"), process_batch)

    def rows(self) -> DataFrame:
        """Return a streaming DataFrame with Bronze's declared columns. Start it with `follow_rows`."""
        schema = struct(TRIP_SCHEMA, AUDIT_SCHEMA, ingest_month=STRING)
        return self._reader().load(
            self._folders(), "parquet", schema, basePath=self.path
        )

    def follow_rows(
        self, df: DataFrame, run: StreamRun, job: BatchJob
    ) -> StreamingQuery:
        """Start a streaming aggregation. It cannot retract rows, so it fails if a month is replaced."""
        detector = MonthReplacementDetector(self, run)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            months = detector.bronze.partitions()
            if replaced := detector.replaced(months):
                raise MonthReplacedError(
                    f"{', '.join(replaced)} was replaced in {self.path} and would count twice; "
                    "start this stream again with a new checkpoint and a new output"
                )
            for month in months:
                detector.remember(month, detector.bronze.files(month))
            job(batch_df, batch_id)

        return run.start(df, process_batch)

    def _reader(self) -> DataStreamReader:
        limits = {
            "maxFileAge": _UNLIMITED_FILE_AGE,
            "maxFilesPerTrigger": self.files_per_batch,
        }
        return self.spark.readStream.options(pathGlobFilter="*.parquet", **limits)

    def _folders(self) -> str:
        return f"{self.path}/ingest_month=????-??"


class MonthReplacementDetector:
    """Detects replaced Bronze months. Replacement removes every old file, so one sentinel file per month suffices."""

    def __init__(self, feed: Feed, run: StreamRun):
        self.bronze = bronze_table(feed.spark, feed.path)
        self._witnesses = Folder(feed.spark, f"{run.checkpoint_path}/witnesses")

    def replaced(self, months: Iterable[str]) -> list[str]:
        """Return the months, among `months` and any truncated ones, whose sentinel files no longer exist."""
        candidates = sorted({*months, *self.bronze.emptied()})
        return [
            month
            for month in candidates
            if self._witnesses.exists(month) and not self._has_witness(month)
        ]

    def remember(self, month: str, file_names: Iterable[str]) -> None:
        if not self._has_witness(month):
            for name in islice(file_names, 1):
                self._witnesses.touch(f"{month}/{name}")

    def _has_witness(self, month: str) -> bool:
        return any(
            self.bronze.has_file(month, name) for name in self._witnesses.names(month)
        )
