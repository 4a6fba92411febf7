"""Assess the impact of upstream schema and zone lookup changes before loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from fareflow.functions.money import sum_money
from fareflow.operators.conform import conform_column
from fareflow.operators.zones import NAME_COLUMNS
from fareflow.schema import BIGINT, STRING, TRIP_SCHEMA, struct

_COLUMN_CHANGE_SCHEMA = struct(
    column_name=STRING,
    change_kind=STRING,
    landed_type=STRING,
    declared_type=STRING,
    landed_values=BIGINT,
    lost_values=BIGINT,
)


def layout_changes(landed: DataFrame) -> DataFrame:
    """Report drift from the declared schema: one row per month and `absent`, `new` or `retyped` column.

    Ingestion silently nulls values that cannot be cast to the declared type. `lost_values` counts
    these among the non-null `landed_values`. Only the changed columns are read.
    """
    landed_fields = {
        field.name.lower(): field for field in landed.drop("ingest_month").schema
    }
    declared_fields = {field.name: field for field in TRIP_SCHEMA}
    changes = [
        _column_change(name, landed_fields.get(name), declared_fields.get(name))
        for name in declared_fields | landed_fields
        if _type_name(landed_fields.get(name)) != _type_name(declared_fields.get(name))
    ]
    monthly_changes = landed.groupBy("ingest_month").agg(
        F.count("*").alias("row_count"),
        F.array(*changes).cast(ArrayType(_COLUMN_CHANGE_SCHEMA)).alias("changes"),
    )
    return monthly_changes.select("ingest_month", F.inline("changes"), "row_count")


def _column_change(
    name: str, landed_field: StructField | None, declared_field: StructField | None
) -> Column:
    """Build an aggregate expression that yields a `_COLUMN_CHANGE_SCHEMA` struct for one column."""
    change_kind = (
        "retyped"
        if landed_field and declared_field
        else "new" if landed_field else "absent"
    )
    landed_count = F.count(f"`{landed_field.name}`" if landed_field else F.lit(None))
    conformed_count = (
        F.count(conform_column(landed_field, declared_field))
        if declared_field
        else landed_count
    )
    labels = (name, change_kind, _type_name(landed_field), _type_name(declared_field))
    return F.struct(
        *map(F.lit, labels), landed_count, landed_count - conformed_count
    ).cast(_COLUMN_CHANGE_SCHEMA)


def _type_name(field: StructField | None) -> str | None:
    return field.dataType.simpleString() if field else None


def detect_zone_changes(
    zones: DataFrame, revision: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return one row per zone ID whose names differ in `revision`, with the affected pickups and revenue.

    `change_kind` is `added`, `left_out`, `moved` (different borough) or `renamed` (same borough).
    Both lookups must have one row per ID. Trips are aggregated by ID before the join.
    """

    def select_names(lookup: DataFrame, edition: str) -> DataFrame:
        return lookup.select("locationid", F.struct(*NAME_COLUMNS).alias(edition))

    changed = (
        select_names(zones, "old")
        .join(select_names(revision, "new"), "locationid", "full")
        .filter("old IS DISTINCT FROM new")
    )
    pickup_totals = silver.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.count("*").alias("trip_count"),
        sum_money("total_amount").alias("total_amount"),
    )
    return changed.join(pickup_totals, "locationid", "left").selectExpr(
        "locationid",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'left_out'
                WHEN old.borough <=> new.borough THEN 'renamed'
                ELSE 'moved' END AS change_kind""",
        *(
            f"{edition}.{name} AS {edition}_{name}"
            for edition in ("old", "new")
            for name in NAME_COLUMNS
        ),
        "zeroifnull(trip_count) AS trip_count",
        "total_amount",
    )
