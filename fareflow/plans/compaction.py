"""Compact Silver date partitions that appends have fragmented into many small files."""

from datetime import date
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.joins import broadcast_if_small_by_count
from fareflow.operators.metrics import daily_totals
from fareflow.session import PARTITIONS_PER_TASK
from fareflow.slices import Dates
from fareflow.sources.layers import silver_table
from fareflow.sources.table import WriteLayout
from fareflow.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024
MIN_FRAGMENTATION_RATIO = 2.0

# Rows are shuffled in contiguous runs, which keeps files compressible and shuffle blocks large. Each
# output file gets enough runs for hash distribution to balance file sizes.
_RUNS_PER_FILE = 200
_BYTES_PER_TRIP = 20
_MIN_RUN_LENGTH = 256


def compact_silver(
    spark: SparkSession,
    silver_path: str,
    dates: Dates = None,
    target_bytes: int = TARGET_FILE_BYTES,
    min_scatter: float = MIN_FRAGMENTATION_RATIO,
) -> list[date]:
    """Compact in place the partitions that have more files than their size requires, and return their dates.

    A partition with fewer than `min_scatter` times its target file count is skipped, because rewriting
    all its rows would gain little. With `min_scatter=1`, a single extra file triggers compaction.

    Each output file of a large partition gets its own task, while small partitions share one. Rows are
    assigned to files by position rather than by value, so duplicates are distributed like any
    other rows and task retries produce the same assignment.
    """
    silver = silver_table(spark, silver_path)
    file_stats = silver.file_summary(dates).withColumn(
        "needed", F.ceil(F.col("total_bytes") / target_bytes)
    )
    is_fragmented = (F.col("file_count") > F.col("needed")) & (
        F.col("file_count") >= min_scatter * F.col("needed")
    )
    fragmented = sorted(
        file_stats.filter(is_fragmented)
        .select("event_date", "needed", "total_bytes")
        .collect()
    )
    if not fragmented:
        return []

    partition_dates, file_counts, partition_bytes = map(
        list, zip(*fragmented, strict=True)
    )
    *file_offsets, total_files = accumulate(file_counts, initial=0)
    num_tasks = min(
        total_files,
        max(
            sum(partition_bytes) // target_bytes + 1,
            spark.sparkContext.defaultParallelism,
        ),
    )
    # A task writing more partitions than its open-file limit would have to sort its rows.
    num_tasks = max(num_tasks, ceil(total_files / PARTITIONS_PER_TASK))
    plan = spark.createDataFrame(
        pa.table(
            {
                "event_date": partition_dates,
                "_files": file_counts,
                "_first_file": file_offsets,
            }
        )
    )
    run_length = max(
        target_bytes // (_BYTES_PER_TRIP * _RUNS_PER_FILE), _MIN_RUN_LENGTH
    )
    repartitioned = (
        silver.read(set(partition_dates))
        .withColumn(
            "_run",
            F.expr(
                f"xxhash64(_metadata.file_name, _metadata.row_index DIV {run_length})"
            ),
        )
        .join(broadcast_if_small_by_count(plan, len(partition_dates)), "event_date")
        .repartitionById(
            num_tasks,
            F.expr(f"CAST((_first_file + pmod(_run, _files)) % {num_tasks} AS INT)"),
        )
    )
    silver.with_layout(WriteLayout.AS_READ).overwrite(
        repartitioned.drop("_run", "_files", "_first_file")
    )
    return partition_dates


def compact_and_report(
    spark: SparkSession, silver_path: str, dates: Dates = None
) -> DataFrame:
    """Compact Silver, and return each date's trip count and revenue with its `files_before` and `files_after`."""
    silver = silver_table(spark, silver_path)
    before = materialize(
        silver.file_summary(dates).selectExpr(
            "event_date", "file_count AS files_before"
        )
    )
    compact_silver(spark, silver_path, dates)
    after = silver.file_summary(dates).selectExpr(
        "event_date", "file_count AS files_after"
    )
    return (
        daily_totals(silver.read(dates))
        .join(before, "event_date")
        .join(after, "event_date")
    )
