import shutil
import threading
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fareflow.schema import SILVER_SCHEMA
from fareflow.slices import DateSlice
from fareflow.sources.layers import silver_table
from fareflow.sources.table import PartitionedTable
from tests.compare import collect_spark_metrics
from tests.rows import by_date, data_files, make_silver_df, trip, values

JANUARY = DateSlice.month("2024-01")


@pytest.fixture
def table(spark, lake) -> PartitionedTable:
    table = silver_table(spark, lake.silver)
    table.overwrite(
        make_silver_df(
            spark, [trip("2024-01-01"), trip("2024-01-02"), trip("2024-02-01")]
        )
    )
    return table


def test_overwrite_replaces_only_written_partitions(spark, table):
    unaffected_files = data_files(table.path) - data_files(table.path, "*01-01")
    table.overwrite(make_silver_df(spark, [trip("2024-01-01", vendorid=9)]))
    assert by_date(table.read(), "vendorid") == {
        "2024-01-01": 9,
        "2024-01-02": 1,
        "2024-02-01": 1,
    }
    assert unaffected_files < data_files(table.path)


def test_restate_clears_stale_partitions_for_external_readers(spark, table):
    february_files = data_files(table.path, "*02-01")
    table.restate(make_silver_df(spark, [trip("2024-01-01", vendorid=9)]), JANUARY)
    assert by_date(spark.read.parquet(table.path), "vendorid") == {
        "2024-01-01": 9,
        "2024-02-01": 1,
    }
    assert february_files == data_files(table.path, "*02-01")
    assert table.partitions() == [date(2024, 1, 1), date(2024, 2, 1)]
    assert not data_files(table.path, "*01-02")


def test_restate_with_empty_input_clears_scope_and_allows_reload(spark, table):
    table.restate(make_silver_df(spark, []), JANUARY)
    assert list(by_date(table.read(), "vendorid")) == ["2024-02-01"]
    table.restate(make_silver_df(spark, [trip("2024-01-02")]), JANUARY)
    assert list(by_date(table.read(), "vendorid")) == ["2024-01-02", "2024-02-01"]


def test_restate_lists_partition_files_concurrently(spark, table, monkeypatch):
    barrier = threading.Barrier(len(table.partitions()), timeout=20)

    def wrap_with_barrier(method):
        def wrapper(*args):
            barrier.wait()
            return method(*args)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("files", "has_file"):
            patch.setattr(
                PartitionedTable,
                name,
                wrap_with_barrier(getattr(PartitionedTable, name)),
            )
        table.restate(make_silver_df(spark, [trip("2024-01-02")]))
    assert table.partitions() == [date(2024, 1, 2)]


def test_restate_clears_stale_partitions_concurrently_in_caller_job_group(
    spark, table, monkeypatch
):
    barrier = threading.Barrier(2, timeout=5)
    original_write = DataFrameWriter.parquet
    job_groups = []

    def write_with_barrier(writer, path, *args):
        if path != table.path:
            barrier.wait()
            job_groups.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
        original_write(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_barrier)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "restating")
    try:
        table.restate(make_silver_df(spark, [trip("2024-01-02")]))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["restating"] * 2
    assert table.partitions() == [date(2024, 1, 2)]


def test_table_reads_as_empty_after_all_partitions_are_cleared(spark, table):
    table.restate(make_silver_df(spark, []))
    assert table.partitions() == []
    assert table.read().isEmpty()


def test_merged_schema_is_resolved_without_scanning_data_files(spark, table):
    table.append(
        make_silver_df(spark, [trip("2024-03-01")]).withColumn("note", F.lit("x"))
    )
    assert collect_spark_metrics(spark, table.read).jobs == 0
    assert values(table.read(), "note") == [None, None, None, "x"]


def test_append_preserves_columns_of_externally_created_table(spark, lake):
    make_silver_df(spark, [trip()]).withColumn("note", F.lit("x")).write.parquet(
        lake.silver, partitionBy="event_date"
    )
    table = silver_table(spark, lake.silver)
    table.append(make_silver_df(spark, [trip()]))
    assert values(table.read(), "note") == [None, "x"]


def test_failed_write_preserves_existing_files(table):
    files_before = data_files(table.path)
    failing_df = table.read({date(2024, 1, 1)}).withColumn(
        "vendorid", F.raise_error("boom").cast("int")
    )
    with pytest.raises(SparkRuntimeException, match="boom"):
        table.restate(failing_df, JANUARY)
    assert data_files(table.path) == files_before


def test_append_does_not_commit_files_staged_by_crashed_write(spark, table):
    staging_dir = Path(
        table.path, "_temporary/0/task_202401010000_0001_m_000000/event_date=2024-01-01"
    )
    staging_dir.mkdir(parents=True)
    ((file, _),) = data_files(table.path, "*01-01")
    shutil.copyfile(file, staging_dir / "part-crashed.parquet")
    table.append(make_silver_df(spark, [trip("2024-01-03")]))
    assert table.read().count() == 4


def test_read_prunes_partitions_outside_slice(table):
    Path(table.path, "event_date=2024-02-01", "broken.parquet").write_text(
        "damaged on purpose for this test"
    )
    assert list(by_date(table.read(JANUARY), "vendorid")) == [
        "2024-01-01",
        "2024-01-02",
    ]


def test_read_latest_skips_older_and_cleared_partitions(spark, table):
    assert list(by_date(table.read_latest(1), "vendorid")) == ["2024-02-01"]
    assert list(by_date(table.read_latest(1, JANUARY), "vendorid")) == ["2024-01-02"]
    assert table.read_latest(99).count() == 3
    table.restate(make_silver_df(spark, []), DateSlice.month("2024-02"))
    assert "2024-01-02" in by_date(table.read_latest(1), "vendorid")


def test_empty_table_or_slice_preserves_schema(spark, table, tmp_path):
    empty_table = silver_table(spark, str(tmp_path / "empty"))
    empty_table.overwrite(make_silver_df(spark, []))
    for df in (empty_table.read(), table.read(DateSlice.month("1999-01"))):
        assert df.schema == SILVER_SCHEMA
        assert df.isEmpty()


def test_read_raises_on_missing_path_unless_missing_ok(spark, tmp_path):
    missing_table = silver_table(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError):
        missing_table.read()
    assert missing_table.read(missing_ok=True).isEmpty()


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    ids_df = session.range(200_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "xxhash64(id) AS noise", "DATE '2024-01-01' AS event_date"
    )
    silver_table(session, lake.silver).overwrite(skewed_df)
    assert len(data_files(lake.silver)) >= 4
