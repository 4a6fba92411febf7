"""Compare Spark results with DuckDB reference queries over the same Parquet files."""

import contextlib
import io
import math
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fareflow.sqltext import expand_fragments


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(expand_fragments(statement)).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return as_tuples(run_sql(data_dir, statement))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that `result` matches the SQL result in column names, types and rows, including duplicates."""
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.column_names]
    for got, wanted in zip(
        as_tuples(actual.sort_by(sort_keys)),
        as_tuples(expected.sort_by(sort_keys)),
        strict=True,
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    """Compare two values, tolerating floating-point differences in how the two engines compute quotients."""
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-13)
    return got == wanted


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


class SparkMetrics(NamedTuple):
    jobs: int
    shuffled_rows: int
    shuffled_bytes: int
    # Peak execution memory (sorts, joins and aggregations) of the tasks that write files.
    write_memory: int


def collect_spark_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> SparkMetrics:
    """Run `action` and return its Spark metrics, across all sessions and threads."""
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    first_job_id = scheduler.nextJobId()
    first_stage_id = scheduler.nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, scheduler.nextStageId()),
    )
    stages = list(map(context.statusStore().lastStageAttempt, stage_ids))
    return SparkMetrics(
        scheduler.nextJobId() - first_job_id,
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.peakExecutionMemory() for stage in stages if stage.outputRecords()),
    )
