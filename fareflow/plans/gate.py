"""Publish Gold daily only from a Silver table that passes validation."""

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.metrics import daily_metrics
from fareflow.quality.constraints import ConstraintViolationError, validate_silver
from fareflow.schema import MissingColumnsError
from fareflow.sources.layers import gold_daily_table

log = logging.getLogger(__name__)

_PUBLISH_RESULT_SCHEMA = pa.schema(
    {
        "candidate": pa.string(),
        "missing_columns": pa.string(),
        "violating_rows": pa.int64(),
        "published": pa.bool_(),
        "gold_trip_count": pa.int64(),
    }
)


def publish_if_valid(candidate: DataFrame, gold_path: str) -> None:
    """Write Gold daily from a candidate Silver table, or raise without writing if validation fails."""
    validate_silver(candidate)
    gold_daily_table(candidate.sparkSession, gold_path).overwrite(
        daily_metrics(candidate)
    )


def publish_candidates(
    spark: SparkSession, candidates: Mapping[str, DataFrame], gold_path: str
) -> DataFrame:
    """Try to publish each named Silver table to Gold daily in order, continuing after validation failures.

    Returns one row per candidate with its `published` status, its `missing_columns` or otherwise its
    `violating_rows`, and the `gold_trip_count` after the attempt.
    """
    gold = gold_daily_table(spark, gold_path)
    results = []
    for name, candidate in candidates.items():
        result = {
            "candidate": name,
            "missing_columns": "",
            "violating_rows": 0,
            "published": True,
        }
        try:
            publish_if_valid(candidate, gold_path)
        except MissingColumnsError as error:
            result.update(
                missing_columns=",".join(error.missing),
                violating_rows=None,
                published=False,
            )
        except ConstraintViolationError as error:
            result.update(violating_rows=error.violating_rows, published=False)
        (result["gold_trip_count"],) = (
            gold.read(missing_ok=True).agg(F.zeroifnull(F.sum("trip_count"))).first()
        )
        log.info("offer to %s: %s", gold_path, result)
        results.append(result)
    return spark.createDataFrame(pa.Table.from_pylist(results, _PUBLISH_RESULT_SCHEMA))
