"""Conform raw data with varying schemas to the declared trip schema, without dropping rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from fareflow.functions.csv_fields import extract_castable_fields
from fareflow.schema import ADDED_COLUMNS_SCHEMA, INT, TRIP_SCHEMA


def conform_layout(rows: DataFrame) -> DataFrame:
    """Select the trip columns in their declared order and types, followed by any extra columns.

    Column casing and numeric types drift between months, and Spark cannot read such files as one
    table. Column names are matched case-insensitively and lowercased. Missing trip columns become
    null, as do numbers that the declared type cannot represent exactly. Undeclared columns keep
    their source type.
    """
    source_fields = {field.name.lower(): field for field in rows.schema}
    target_fields = [
        *TRIP_SCHEMA,
        *(field for field in ADDED_COLUMNS_SCHEMA if field.name in source_fields),
    ]
    conformed_cols = [
        conform_column(source_fields.pop(field.name, None), field)
        for field in target_fields
    ]
    extra_cols = [
        F.col(f"`{field.name}`").alias(name) for name, field in source_fields.items()
    ]
    return rows.select(*conformed_cols, *extra_cols)


def union_conformed_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more conformed tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def conform_column(source: StructField | None, target: StructField) -> Column:
    """Cast and rename a source column to match `target`. A missing column (`source` is None) becomes null."""
    cast_expr = f"try_cast({source.name if source else 'NULL'} AS {target.dataType.simpleString()})"
    if (
        source
        and target.dataType == INT
        and isinstance(source.dataType, FractionalType)
    ):
        cast_expr = f"CASE WHEN {cast_expr} = {source.name} THEN {cast_expr} END"
    return F.expr(cast_expr).alias(target.name)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV in `line_text` into trip columns. Malformed fields become null and their rows are kept."""
    cast_exprs = (
        f"if(fields[{index}] = '', NULL, try_cast(fields[{index}] AS {field.dataType.simpleString()})) AS {field.name}"
        for index, field in enumerate(TRIP_SCHEMA)
    )
    return lines.select(
        extract_castable_fields("line_text", TRIP_SCHEMA).alias("fields")
    ).selectExpr(*cast_exprs)
