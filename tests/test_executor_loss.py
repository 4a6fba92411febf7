"""Test that results stay correct after an executor's shuffle files and cached blocks are lost."""

import pytest
from pyspark.sql import SparkSession

from fareflow.analytics import queries as analytics
from fareflow.quality import queries as quality
from fareflow.sqltext import load_sql
from fareflow.streaming import sinks
from fareflow.streaming.feeds import Feed
from fareflow.streaming.monitor import outcome_table, stream_outcomes
from fareflow.streaming.runtime import StreamRun, await_termination
from tests.compare import assert_matches_sql
from tests.rows import land_parquet, trip, values


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister the shuffle outputs and remove the cached RDD blocks of a local session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("module", "name"),
    [(analytics, "exact_fare_percentiles"), (quality, "monthly_distribution_drift")],
)
def test_two_pass_query_recovers_from_executor_loss_between_passes(
    spark, awkward_data, module, name
):
    result = getattr(module, name)(spark, awkward_data)
    simulate_executor_loss(spark)
    assert_matches_sql(result, awkward_data, load_sql(module, name))


def test_recomputed_micro_batch_is_counted_exactly_once(
    spark, lake, tmp_path, monkeypatch
):
    original_write_ahead = sinks.write_ahead

    def write_ahead_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_write_ahead(*args)

    monkeypatch.setattr(sinks, "write_ahead", write_ahead_after_executor_loss)
    outcomes = outcome_table(spark, str(tmp_path / "outcomes"))
    run = StreamRun(str(tmp_path / "checkpoint"))
    for filename in ("first.parquet", "second.parquet"):
        land_parquet(
            lake.bronze, "2024-01", [trip(), trip(), trip(seconds=5)], filename
        )
        await_termination(stream_outcomes(Feed(spark, lake.bronze), outcomes.path, run))
    assert values(outcomes.read(), "outcome", "row_count") == [
        ("accepted", 4),
        ("short_duration", 2),
    ]
