"""Helpers for starting streaming queries and awaiting their termination."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareflow.session import WRITE_SETTINGS, tuned
from fareflow.sources.files import Folder

# A `foreachBatch` callback taking a micro-batch and its ID. After a failure it is replayed with the same arguments.
BatchJob = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """A stream's checkpoint location, which must be on shared storage, and trigger interval.

    With an `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    the available data and terminates, which suits scheduled jobs.
    """

    checkpoint_path: str
    interval: str | None = None

    def start(self, df: DataFrame, job: BatchJob) -> StreamingQuery:
        """Start a query that calls `job` with each batch's new rows, or the updated groups for an aggregation."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update").foreachBatch(job).trigger(**trigger)
        )
        # A streaming query retains the session config it was started with.
        with tuned(df.sparkSession, WRITE_SETTINGS):
            return writer.option("checkpointLocation", self.checkpoint_path).start()

    def stream_id(self, spark: SparkSession) -> str:
        """Return the started query's ID, which is stable across restarts from the same checkpoint."""
        return json.loads(Folder(spark, self.checkpoint_path).read_bytes("metadata"))[
            "id"
        ]


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, raising its error if it failed. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
