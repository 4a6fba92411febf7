"""Join helpers: size-checked broadcasts and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its estimated size is within `MAX_BROADCAST_BYTES`.

    Broadcasting avoids shuffling the trips, and therefore any key skew. Above the limit, adaptive
    query execution handles skew in the shuffle join. The size check evaluates `df`, so pass a
    DataFrame that is cheap to read or already materialized.
    """
    row_size_expr = " + ".join(map(_field_size_expr, df.schema))
    (size_bytes,) = df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def broadcast_if_small_by_count(numbers: DataFrame, row_count: int) -> DataFrame:
    """Like `broadcast_if_small`, but size a numeric table from its known row count. Useful in loops."""
    return (
        F.broadcast(numbers)
        if 8 * len(numbers.columns) * row_count <= MAX_BROADCAST_BYTES
        else numbers
    )


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"8L + coalesce(octet_length(to_json(`{field.name}`)), 0)"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `target`, replacing rows with matching keys and inserting the rest."""
    return join_null_safe(target, changes.select(*keys), keys, "left_anti").unionByName(
        changes
    )
