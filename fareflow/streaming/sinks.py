"""Exactly-once sinks for partitioned Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fareflow.operators.joins import upsert
from fareflow.sources.files import Folder
from fareflow.sources.table import PartitionedTable
from fareflow.streaming.runtime import BatchJob, StreamRun
from fareflow.workspace import cached


def make_upsert_job(
    table: PartitionedTable, keys: Sequence[str], run: StreamRun
) -> BatchJob:
    """Return a callback that upserts a streaming aggregation's updated groups into their partitions."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch has as many partitions as the state store, even if few groups changed; each would become a file.
        with cached(
            batch_df.coalesce(table.spark.sparkContext.defaultParallelism)
        ) as changes:
            if affected_partitions := table.partitions_of(changes):

                def merge_with_existing() -> DataFrame:
                    return upsert(
                        table.read(affected_partitions, missing_ok=True), changes, keys
                    )

                table.overwrite(write_ahead(merge_with_existing, table, run, batch_id))

    return upsert_batch


def write_ahead(
    new_content: Callable[[], DataFrame],
    table: PartitionedTable,
    run: StreamRun,
    batch_id: int,
) -> DataFrame:
    """Stage a batch's output for `table` in the checkpoint directory, unless already staged, and return it.

    A merge cannot safely be recomputed after a crash, because the table may already contain all, some
    or none of its changes. The merge is therefore computed only before the table is modified, and a
    replay republishes the staged result.
    """
    path = f"{run.checkpoint_path}/write_ahead"
    marker = f"_batch_{batch_id}"
    folder = Folder(table.spark, path)
    if not folder.exists(marker):
        new_content().to(table.schema).write.mode("overwrite").parquet(path)
        folder.touch(marker)
    return table.spark.read.schema(table.schema).parquet(path)
