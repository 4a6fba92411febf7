"""A Parquet table with a single partition column, and the write modes that jobs use on it."""

import hashlib
import json
import secrets
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum, auto
from functools import cached_property
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareflow.schema import BIGINT, DATE, TIMESTAMP, INT, STRING, struct
from fareflow.session import WRITE_SETTINGS, tuned
from fareflow.sources.files import Folder, map_concurrently, literal_path

Partition = date | str | int

_PARTITION_PARSERS = {DATE: date.fromisoformat, STRING: str, INT: int}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Hidden table directories: Spark's file sink log, a marker for each partition that was ever
# truncated, each schema version written, and staged batches.
_STREAM_METADATA_DIR = "_spark_metadata"
_EMPTIED_MARKER = "_emptied"
_SCHEMAS_DIR = "_schemas"
_STAGING_DIR = "_staged"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class WriteLayout(Enum):
    """How rows are distributed across output files."""

    # No shuffle. Use when each task writes to only a few partitions.
    AS_READ = auto()
    # Evenly sized files: large partitions are split across tasks and small ones are coalesced.
    REBALANCED = auto()
    # One file per partition. Use for aggregates, whose size does not grow with the number of trips.
    SUMMARY = auto()


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table with Hive-style `column=value` partitions, readable by any other tool.

    Spark stages every write and commits it only after all tasks succeed, so a failed job leaves the
    existing data intact and a job can overwrite the partitions it reads. The commit runs per directory
    and is not atomic across partitions. Concurrent writes to a partition are not supported.

    An `evolving` table supports schema evolution: reads return every column written to it, which may be
    more or fewer than `schema` declares. Written schemas are recorded so reads need not open every file first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str
    layout: WriteLayout
    evolving: bool = False

    def partitions(self, subset: Container[Partition] | None = None) -> list[Partition]:
        """Return the table's non-null partition values, sorted."""
        prefix = self._folder_name("")
        raw_values = (
            name.removeprefix(prefix)
            for name in self._root.names()
            if name.startswith(prefix)
        )
        return sorted(self._values(raw_values, subset) - self.emptied(subset))

    def emptied(self, subset: Container[Partition] | None = None) -> set[Partition]:
        """Return the partitions truncated by `restate`, excluding those whose directory has expired."""
        marked = self._values(self._root.names(_EMPTIED_MARKER), subset)
        return {
            value
            for value in marked
            if self._root.exists(self._folder_name(value))
            and not any(self.files(value))
        }

    def files(self, partition: Partition) -> Iterator[str]:
        """Lazily list a partition's data file names. Every write generates new file names."""
        return self._root.data_files(self._folder_name(partition))

    def has_file(self, partition: Partition, name: str) -> bool:
        return self._root.exists(f"{self._folder_name(partition)}/{name}")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in `df`. The result size is bounded by the date range."""
        return {
            value for (value,) in df.select(self.partition_column).distinct().collect()
        }

    def paths(self, subset: Container[Partition] | None = None) -> list[str]:
        """Return the directory paths of all partitions, or of those in `subset`."""
        return [
            f"{self.path}/{self._folder_name(value)}"
            for value in self.partitions(subset)
        ]

    def read(
        self, subset: Container[Partition] | None = None, *, missing_ok: bool = False
    ) -> DataFrame:
        """Read the whole table, or the partitions in `subset`. Files in pruned partitions are not listed."""
        if not self._root.exists():
            if missing_ok:
                return self.empty()
            raise FileNotFoundError(f"no table at {self.path}")
        if subset is None:
            has_data = self.partitions() or self._root.exists(
                self._folder_name(_NULL_PARTITION)
            )
            return self._scan([self.path] if has_data else [])
        if self._root.exists(_STREAM_METADATA_DIR):
            # Spark only uses the file sink's commit log when reading from the table root.
            return self.read().filter(
                F.col(self.partition_column).isin(self.partitions(subset))
            )
        return self._scan(self.paths(subset))

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given data files using the table's schema."""
        return self._scan([literal_path(path) for path in paths])

    def read_latest(
        self, min_rows: int, subset: Container[Partition] | None = None
    ) -> DataFrame:
        """Read enough of the latest partitions to return at least `min_rows` rows, if available."""
        partitions, count = self.partitions(subset), 1
        while (
            count < len(partitions)
            and self.read(partitions[-count:]).limit(min_rows).count() < min_rows
        ):
            count *= 8
        return self.read(partitions[-count:])

    def file_summary(self, subset: Container[Partition] | None = None) -> DataFrame:
        """Return `file_count`, `total_bytes` and `last_written` per partition without opening any files."""
        schema = struct(
            StructType([self.schema[self.partition_column]]),
            length=BIGINT,
            modificationTime=TIMESTAMP,
        )
        paths = self.paths(subset)
        files = (self._load(paths, format="binaryFile") if paths else self.empty()).to(
            schema
        )
        return files.groupBy(self.partition_column).agg(
            F.count("*").alias("file_count"),
            F.sum("length").alias("total_bytes"),
            F.max("modificationTime").alias("last_written"),
        )

    def behind(
        self, source: Self, subset: Container[Partition] | None = None
    ) -> set[Partition]:
        """Return the stale partitions: missing, no newer than in `source`, or present but truncated in `source`."""
        target_df = self.file_summary(subset).selectExpr(
            self.partition_column, "last_written AS own"
        )
        source_df = source.file_summary(subset).selectExpr(
            self.partition_column, "last_written AS theirs"
        )
        stale = self.partitions_of(
            source_df.join(target_df, self.partition_column, "left").filter(
                "(own > theirs) IS NOT TRUE"
            )
        )
        return stale.union(self.partitions(source.emptied(subset)))

    def empty(self) -> DataFrame:
        return self.spark.range(1).filter("false").to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files, leaving existing files unchanged."""
        # Appends share one staging directory by default, so a later append would also commit
        # files left behind by a crashed one.
        self._write(
            df,
            self.path,
            "append",
            {"mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))},
        )

    def append_once(self, df: DataFrame, writer_id: str, batch_id: int) -> None:
        """Idempotently append the next batch for `writer_id`. A retry only completes the remaining steps.

        The batch is written to a staging directory and marked complete, then its files are moved into place.
        """
        staging_dir = f"{_STAGING_DIR}/{writer_id}"
        if not self._root.exists(success_marker := f"{staging_dir}/_batch_{batch_id}"):
            self._write(
                df,
                f"{self.path}/{staging_dir}",
                "overwrite",
                {"partitionOverwriteMode": "static"},
            )
            self._root.touch(success_marker)
        for folder in self._root.subfolders(staging_dir):
            for name in list(self._root.data_files(f"{staging_dir}/{folder}")):
                self._root.publish(f"{staging_dir}/{folder}/{name}", f"{folder}/{name}")

    def overwrite(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `df`, leaving all others unchanged."""
        self._write(df, self.path, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def restate(self, df: DataFrame, scope: Container[Partition] | None = None) -> None:
        """Replace the contents of the partitions in `scope` (default: the whole table) with `df`.

        Unlike `overwrite`, this also truncates partitions that have no rows in `df`, after the new data
        is committed. Their directories remain, but readers ignore them because they have no data files.
        These partitions are detected by checking whether one of their old files still exists, which
        avoids a second pass over `df`.
        """
        old_files = map_concurrently(
            lambda value: next(self.files(value), None), self.partitions(scope)
        )
        self.overwrite(df)
        has_old_file = map_concurrently(
            lambda value: old_files[value] and self.has_file(value, old_files[value]),
            old_files,
        )
        # Each write gets its own copy of the caller's job group and scheduler pool, so cancellation propagates to it.
        to_truncate = filter(has_old_file.get, old_files)
        writes = {
            value: inheritable_thread_target(self.spark)(self._write_nothing)
            for value in to_truncate
        }
        map_concurrently(lambda value: writes[value](value), writes)

    def with_layout(self, layout: WriteLayout) -> Self:
        return replace(self, layout=layout)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition `df` as required by the table's write layout."""
        if self.layout is WriteLayout.REBALANCED:
            return df.hint("rebalance", self.partition_column)
        if self.layout is WriteLayout.SUMMARY:
            # Without an explicit partition count, a single task would write all the small files sequentially.
            num_tasks = self.spark.sparkContext.defaultParallelism
            return df.repartition(num_tasks, F.xxhash64(self.partition_column))
        return df

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def _folder_name(self, value: Partition) -> str:
        return f"{self.partition_column}={value}"

    def _values(
        self, raw_values: Iterable[str], subset: Container[Partition] | None
    ) -> set[Partition]:
        parse = _PARTITION_PARSERS[self.schema[self.partition_column].dataType]
        values = (
            parse(raw_value) for raw_value in raw_values if raw_value != _NULL_PARTITION
        )
        return {value for value in values if subset is None or value in subset}

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.empty()
        schema = self._noted_schema() if self.evolving else self.schema
        df = self._load(paths, format="parquet", schema=schema, mergeSchema=True)
        positions = {name: index for index, name in enumerate(self.schema.names)}
        ordered_columns = sorted(
            df.columns, key=lambda name: positions.get(name.lower(), len(positions))
        )
        return df.selectExpr(*(f"`{name}`" for name in ordered_columns))

    def _load(self, paths: list[str], **options: object) -> DataFrame:
        # By default Spark launches one listing task per directory, and task startup takes longer than the listing.
        with tuned(
            self.spark,
            {
                _LISTING_PARALLELISM_SETTING: str(
                    self.spark.sparkContext.defaultParallelism
                )
            },
        ):
            return self.spark.read.load(paths, basePath=self.path, **options)

    def _noted_schema(self) -> StructType | None:
        """Merge the recorded schemas. Return None (infer from the files) if there are none or their types conflict."""
        fields = {}
        for name in sorted(self._root.data_files(_SCHEMAS_DIR)):
            for field in StructType.fromJson(
                json.loads(self._root.read_bytes(f"{_SCHEMAS_DIR}/{name}"))
            ):
                if (
                    fields.setdefault(field.name.lower(), field).dataType
                    != field.dataType
                ):
                    return None
        return StructType(list(fields.values())) if fields else None

    def _note_schema(self, schema: StructType) -> None:
        """Record `schema`, unless the table's files predate schema tracking and the history would be incomplete."""
        schema_json = schema.toNullable().json().encode()
        schema_path = (
            f"{_SCHEMAS_DIR}/{hashlib.sha256(schema_json).hexdigest()[:24]}.json"
        )
        if not self._root.exists(schema_path) and (
            self._root.exists(_SCHEMAS_DIR) or not self.partitions()
        ):
            self._root.write_bytes(
                temp_path := f"{_SCHEMAS_DIR}/_{secrets.token_hex(8)}", schema_json
            )
            self._root.publish(temp_path, schema_path)

    def _write_nothing(self, partition: Partition) -> None:
        self._root.touch(f"{_EMPTIED_MARKER}/{partition}")
        writer = self.empty().write.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{self.path}/{self._folder_name(partition)}",
            "overwrite",
            self.partition_column,
        )

    def _write(
        self, df: DataFrame, path: str, mode: str, options: Mapping[str, str]
    ) -> None:
        if self._root.exists(_STREAM_METADATA_DIR):
            raise ValueError(
                f"{self.path} is written by a stream; readers would not see a batch write"
            )
        if self.evolving:
            self._note_schema(df.schema)
        with tuned(df.sparkSession, WRITE_SETTINGS):
            self.arranged(df).write.options(**options).parquet(
                path, mode, self.partition_column
            )
