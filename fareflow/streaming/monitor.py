"""Running counts of accepted and rejected rows, to detect vendor data quality issues as they occur."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.rules import VALIDATION_RULES, reject_reason
from fareflow.schema import BIGINT, DOUBLE, INT, STRING, struct
from fareflow.sources.table import WriteLayout, PartitionedTable
from fareflow.streaming.feeds import Feed
from fareflow.streaming.runtime import StreamRun
from fareflow.streaming.sinks import make_upsert_job

ACCEPTED = "accepted"
OUTCOMES = (*VALIDATION_RULES, ACCEPTED)

OUTCOME_SCHEMA = struct(
    ingest_month=STRING,
    vendorid=INT,
    outcome=STRING,
    row_count=BIGINT,
    row_share=DOUBLE,
)


def outcome_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, OUTCOME_SCHEMA, "ingest_month", WriteLayout.SUMMARY
    )


def stream_outcomes(bronze: Feed, monitor_path: str, run: StreamRun) -> StreamingQuery:
    """Maintain the row count and share of each validation outcome per ingest month and vendor.

    All counts for a month and vendor are stored in one state row. A new record changes every share in
    its group, so this ensures the whole group is emitted together.
    """
    keys = ["ingest_month", "vendorid"]
    classified_df = bronze.rows().withColumn(
        "outcome", F.coalesce(reject_reason(), F.lit(ACCEPTED))
    )
    counts = classified_df.groupBy(*keys).agg(
        F.count("*").alias("all_rows"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES)
    )
    outcomes = counts.unpivot(
        [*keys, "all_rows"], list(OUTCOMES), "outcome", "row_count"
    ).filter("row_count > 0")
    shares = outcomes.withColumn(
        "row_share", F.col("row_count") / F.col("all_rows")
    ).drop("all_rows")
    upsert_job = make_upsert_job(
        outcome_table(bronze.spark, monitor_path), [*keys, "outcome"], run
    )
    return bronze.follow_rows(shares, run, upsert_job)
