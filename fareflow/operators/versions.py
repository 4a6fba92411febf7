"""Deduplicate and reconcile resent trips: duplicates, corrections, refunds and reissued months.

Versions are compared by aggregation rather than a window or self-join, so duplicates are combined
map-side and a trip with millions of duplicates does not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareflow.functions.money import to_cents, to_dollars
from fareflow.operators.joins import broadcast_if_small, join_null_safe
from fareflow.schema import DELIVERY_SCHEMA, PICKUP, TRIP_KEY
from fareflow.workspace import materialize

# Columns that may change when a trip is resent. The greatest version in this order is kept; nulls sort lowest.
VERSION_ORDER = ("total_amount", "tip_amount", "fare_amount", "trip_distance")
VERSION_COLUMNS = VERSION_ORDER[::-1]

# In a broadcast join, each hash takes about 64 bytes on every executor.
MAX_BROADCAST_HASHES = 2_000_000


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return the highest-ranked version of each trip key, with its `copies` and `versions` counts."""
    versions = trips.groupBy(*TRIP_KEY, *VERSION_ORDER).count()
    per_trip = versions.groupBy(*TRIP_KEY).agg(
        F.max(F.struct(*VERSION_ORDER)).alias("winner"),
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
    )
    return per_trip.select(
        *TRIP_KEY, *(f"winner.{name}" for name in VERSION_COLUMNS), "copies", "versions"
    )


def anti_join_rows(
    df: DataFrame,
    seen: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Return rows with no match in `seen` on `columns` (default: all); columns missing from `seen` are null.

    A plain anti join would shuffle all of `seen`, so it is first filtered by the row hashes of `df`. This
    needs no shuffle if the hashes, at 8 bytes per row, can be broadcast. `df` is scanned three times.

    With `distinct`, `df` is deduplicated in the same step. This compares all columns, and
    scans `df` up to four times and `seen` twice.
    """
    if distinct and columns:
        raise ValueError("distinct rows are compared in all their columns")
    columns = columns or df.columns
    row_hash = F.xxhash64(*(f"`{name}`" for name in columns))
    aligned_seen = seen.to(
        StructType([df.schema[name] for name in columns]).toNullable()
    )
    if distinct:
        return _distinct_anti_join(df, aligned_seen, row_hash)
    input_hashes = broadcast_if_small(df.select(row_hash.alias("_sought")))
    candidates = aligned_seen.join(
        input_hashes, row_hash == F.col("_sought"), "left_semi"
    ).distinct()
    return join_null_safe(df, candidates, columns, "left_anti")


def _distinct_anti_join(df: DataFrame, seen: DataFrame, row_hash: Column) -> DataFrame:
    """Deduplicate and anti join, shuffling each row at most once. Hashes select candidates; equality uses values.

    For large inputs, the hashes are shuffled first. A row with a unique hash is new and skips
    the shuffle, unless there are too many duplicate hashes to broadcast.
    """

    def filter_by_hash(
        input_df: DataFrame, hashes: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return input_df.join(F.broadcast(hashes), row_hash == F.col("_hash"), how)

    def union_with_flag(new: DataFrame, old: DataFrame) -> DataFrame:
        return new.withColumn("_is_new", F.lit(True)).union(
            old.withColumn("_is_new", F.lit(False))
        )

    def except_distinct(new: DataFrame, old: DataFrame) -> DataFrame:
        grouped = union_with_flag(new, old).groupBy(
            *(f"`{name}`" for name in df.columns)
        )
        return (
            grouped.agg(F.every("_is_new").alias("_is_new"))
            .filter("_is_new")
            .drop("_is_new")
        )

    if df.count() <= MAX_BROADCAST_HASHES:
        return except_distinct(
            df, filter_by_hash(seen, df.select(row_hash.alias("_hash")))
        )
    hash_groups = union_with_flag(df, seen).groupBy(row_hash.alias("_hash"))
    is_duplicate = F.expr("count(*) > 1 AND any(_is_new)").alias("is_shared")
    dup_hashes = materialize(
        hash_groups.agg(is_duplicate).filter("is_shared").select("_hash")
    )
    if dup_hashes.count() > MAX_BROADCAST_HASHES:
        return except_distinct(df, seen)
    return filter_by_hash(df, dup_hashes, "left_anti").union(
        except_distinct(
            filter_by_hash(df, dup_hashes), filter_by_hash(seen, dup_hashes)
        )
    )


def merge_trips(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert `source` into `target`, returning one row per trip key and preferring the source version.

    `merge_action` is `inserted`, `updated` or `unchanged`. Deduplicating both sides and comparing
    them takes a single shuffle.
    """

    def pack_version(trips: DataFrame, name: str) -> DataFrame:
        return trips.select(*TRIP_KEY, F.struct(*VERSION_ORDER).alias(name))

    combined = pack_version(target, "old").unionByName(
        pack_version(source, "new"), allowMissingColumns=True
    )
    top_versions = combined.groupBy(*TRIP_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    action = F.expr(
        "CASE WHEN old IS NULL THEN 'inserted' WHEN old != new THEN 'updated' ELSE 'unchanged' END"
    )
    values = [F.coalesce("new", "old")[name].alias(name) for name in VERSION_COLUMNS]
    return top_versions.select(*TRIP_KEY, *values, action.alias("merge_action"))


def get_ingest_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct values of `ingest_month`."""
    return sorted(month for (month,) in df.select("ingest_month").distinct().collect())


def select_latest_delivery(first: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return each month's rows from `reissued` if it has that month, otherwise from `first`."""
    not_reissued = first.filter(
        ~F.col("ingest_month").isin(get_ingest_months(reissued))
    )
    return not_reissued.unionByName(reissued, allowMissingColumns=True)


def diff_deliveries(first: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the distinct rows of the reissued months whose occurrence count differs between deliveries."""
    columns = DELIVERY_SCHEMA.names
    old = first.filter(F.col("ingest_month").isin(get_ingest_months(reissued)))
    combined = old.selectExpr(*columns, "false AS is_new").union(
        reissued.selectExpr(*columns, "true AS is_new")
    )
    row_counts = combined.groupBy(*columns).agg(
        F.count_if(~F.col("is_new")).alias("old_copies"),
        F.count_if("is_new").alias("new_copies"),
    )
    change_kind = F.expr(
        "CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'recounted' END"
    )
    return row_counts.filter("old_copies != new_copies").withColumn(
        "change_kind", change_kind
    )


def net_refunds(bronze: DataFrame) -> DataFrame:
    """Compute gross and net fares per pickup date, offsetting each refund against one matching charge.

    A refund repeats the trip record with the fare negated. Charges and refunds with the same trip key
    and amount are interchangeable, so the number of matched pairs is the smaller of the two counts.
    """
    transactions = bronze.filter(f"{PICKUP} IS NOT NULL AND fare_amount != 0")
    counts = transactions.groupBy(
        *TRIP_KEY, F.abs(to_cents("fare_amount")).alias("fare")
    ).agg(
        F.expr("count_if(fare_amount > 0)").alias("charged"),
        F.expr("count_if(fare_amount < 0)").alias("refunded"),
    )
    paired = counts.withColumn("pairs", F.least("charged", "refunded"))
    return paired.groupBy(F.col(PICKUP).cast("date").alias("event_date")).agg(
        F.sum("charged").alias("charges"),
        F.sum("refunded").alias("refunds"),
        F.sum("pairs").alias("matched"),
        F.expr("sum(refunded - pairs)").alias("orphan_refunds"),
        to_dollars(F.expr("sum(fare * charged)")).alias("gross_fare_amount"),
        to_dollars(F.expr("sum(fare * (charged - pairs))")).alias("net_fare_amount"),
    )
