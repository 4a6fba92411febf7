"""Quarantine malformed CSV lines, which ingestion accepts only by setting fields to null.

A line is malformed if it has too few fields, too many, or a field that cannot be parsed as its column's
type. Headers and blank lines are never malformed. Well-typed but implausible values are left for
cleaning to reject.
"""

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.csv_fields import (
    matches_fast_path,
    is_malformed_field,
    split_fields,
)
from fareflow.schema import BIGINT, INT, STRING, TRIP_SCHEMA, struct
from fareflow.sources.landing import read_landed_lines
from fareflow.sources.table import WriteLayout, PartitionedTable
from fareflow.workspace import materialize

_LINE_ERROR_SCHEMA = struct(
    line_text=STRING, field_count=INT, reject_reason=STRING, bad_column=STRING
)
BAD_LINE_SCHEMA = struct(
    struct(file_name=STRING, line_no=BIGINT, ingest_month=STRING), _LINE_ERROR_SCHEMA
)


def bad_line_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, BAD_LINE_SCHEMA, "ingest_month", WriteLayout.REBALANCED
    )


def quarantine_lines(
    lines: DataFrame, quarantine_path: str, months: Container[str] | None = None
) -> None:
    """Overwrite the quarantine partitions for `months` (all by default) with the malformed lines.

    `lines` must have `file_name`, `line_no`, `ingest_month` and `line_text` columns.
    """
    malformed = _validate_lines(lines.filter("line_no != 1")).filter(
        "reject_reason IS NOT NULL"
    )
    bad_line_table(lines.sparkSession, quarantine_path).restate(
        malformed.select(*BAD_LINE_SCHEMA.names), months
    )


def quarantine_landed_month(
    spark: SparkSession, month: str, landing_path: str, quarantine_path: str
) -> None:
    """Overwrite a month's quarantine partition with the malformed lines from its landed CSV files.

    Line numbers require a count of all preceding lines. Valid lines are aggregated to a count per
    file split as they are read, so the files are scanned once and in parallel.
    """
    validated = _validate_lines(read_landed_lines(spark, landing_path, month))
    line_error = F.when(
        F.col("reject_reason").isNotNull(),
        F.struct("position", *_LINE_ERROR_SCHEMA.names),
    )
    line_counts = validated.groupBy(
        "ingest_month", "file_name", "part", line_error.alias("finding")
    )
    line_counts = materialize(
        line_counts.agg(F.count("*").alias("lines"), F.min("position").alias("start"))
    )
    splits = line_counts.groupBy("file_name", "part").agg(
        F.sum("lines").alias("lines"), F.min("start").alias("start")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("part")
    ) - F.col("lines")
    offsets = splits.select(
        "file_name", "part", (lines_before - F.col("start") + 1).alias("offset")
    )
    numbered_errors = (
        line_counts.filter("finding IS NOT NULL")
        .join(offsets, ["file_name", "part"])
        .selectExpr(
            "file_name",
            "finding.position + offset AS line_no",
            "ingest_month",
            "finding.*",
        )
    )
    bad_line_table(spark, quarantine_path).restate(
        numbered_errors.filter("line_no != 1").drop("position"), [month]
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Add `field_count`, `bad_column` and `reject_reason`, which is null for valid lines.

    A fast-path regex accepts nearly all lines. Only the rest are split and validated field by field.
    """
    expected_count = len(TRIP_SCHEMA)
    field_count = F.array_size("fields")
    fields_to_validate = F.when(
        ~matches_fast_path("line_text", TRIP_SCHEMA), split_fields("line_text")
    )
    # A generator's output is not inlined into later filters, so each line is split only once.
    parsed = lines.withColumn("fields", F.explode(F.array(fields_to_validate)))
    first_malformed_column = F.coalesce(
        *(
            F.when(
                is_malformed_field(F.get("fields", index), field.dataType), field.name
            )
            for index, field in enumerate(TRIP_SCHEMA)
            if field.dataType != STRING
        )
    )
    reject_reason = (
        F.when(F.trim("line_text") == "", None)
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_value")
    )
    validated = parsed.withColumn(
        "bad_column", F.when(field_count == expected_count, first_malformed_column)
    )
    return validated.withColumns(
        {"field_count": field_count, "reject_reason": reject_reason}
    )
