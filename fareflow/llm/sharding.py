"""Assigns rows to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from the hash of the row's key and the
child's path, with a rate equal to its weight, and the lowest score wins. A child is therefore selected in
proportion to its weight, and its score is independent of its siblings. When weights change, rows move only
into or out of subtrees whose weight changed, never between two siblings whose weights are unchanged.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.corpus import get_shuffle_partitions
from fareflow.operators.joins import broadcast_if_small_by_count


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0

    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, str(self.number)


def build_uniform_shard_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region also
    increases the region's weight, so some rows move to and from its other shards as well.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for `key`, based only on its string value and the tree. Null is a valid key."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must be unique")
    if not all(0 <= shard.weight < math.inf for shard in shards) or not any(
        shard.weight for shard in shards
    ):
        raise ValueError(
            "weights must be finite and not negative, and one at least must be positive"
        )

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["path"]), 12)
            + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("wait"),
            child["below"].alias("below"),
        )

    node = _build_child_nodes(
        sorted((shard for shard in shards if shard.weight), key=Shard.path), depth=1
    )
    for _ in shards[0].path():
        node = F.array_min(F.transform(node, score_child))["below"]
    return node


def assign_shards(
    df: DataFrame, shards: Sequence[Shard], key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, a zero-based index within the shard based on a hash of `row_id`.

    Existing `shard` and `slot` columns are replaced and all others are kept. Rows with equal or null keys
    share a shard. Rows with duplicate or null ids get distinct slots, ordered by a hash of their content.

    To avoid numbering a whole shard or hot key in one task, each shard's rows are split into stripes
    by id hash, and each stripe's slots are offset by the total row count of the preceding stripes.
    """
    n_stripes = get_shuffle_partitions(df)
    sharded_df = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        shard_for_key(F.col(key), shards).alias("shard"),
        F.xxhash64(row_id).alias("draw"),
        F.pmod(F.xxhash64(row_id), n_stripes).alias("stripe"),
    )
    stripe_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "stripe")
        .count()
        .select("shard", "stripe", stripe_offset.alias("first_slot"))
    )
    stripe_window = Window.partitionBy("shard", "stripe").orderBy(
        "draw", F.xxhash64(F.to_json("row"))
    )
    index_in_stripe = F.row_number().over(stripe_window) - 1
    joined_df = sharded_df.join(
        broadcast_if_small_by_count(offsets_df, len(shards) * n_stripes),
        ["shard", "stripe"],
    )
    return joined_df.select(
        "row", "shard", (F.col("first_slot") + index_in_stripe).alias("slot")
    ).select("row.*", "shard", "slot")


def _build_child_nodes(shards: list[Shard], depth: int) -> Column:
    """Build a literal array of the nodes at `depth`, each with `path`, `weight` and `below` (children or shard number)."""
    nodes = []
    for path, group in groupby(shards, lambda shard: shard.path()[:depth]):
        members = list(group)
        subtree = (
            F.lit(members[0].number)
            if path == members[0].path()
            else _build_child_nodes(members, depth + 1)
        )
        weight = math.fsum(shard.weight for shard in members)
        nodes.append(
            F.struct(
                F.lit(list(path)).alias("path"),
                F.lit(weight).alias("weight"),
                subtree.alias("below"),
            )
        )
    return F.array(*nodes)
