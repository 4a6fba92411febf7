"""Cluster near-duplicate documents and count the matches of each document.

Each document is represented by its set of distinct shingles: runs of words split on ASCII whitespace, with
A-Z lowercased. A text with too few words forms a single shingle. A null text or one without words has an
empty set and matches nothing. The threshold is inclusive. For duplicate `doc_id`s, the row with the most
shingles is used, with ties going to the text that sorts first. Rows with a null id are excluded.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.components import find_connected_components
from fareflow.llm.corpus import select_id_and_text
from fareflow.llm.jaccard.bounds import Similarity
from fareflow.llm.jaccard.bundles import (
    BUNDLE_TYPE,
    Bundle,
    build_prefix_index_entries,
    propagate_min_labels,
)
from fareflow.llm.jaccard.index import candidate_pairs
from fareflow.llm.jaccard.screen import screen_documents
from fareflow.llm.jaccard.shingles import ShingleOrder
from fareflow.llm.tasks import Batches, Columns, map_partitions, slice_batches
from fareflow.operators.joins import broadcast_if_small
from fareflow.workspace import materialize

_BUNDLE_TOKENS = 2**19
# Number of bundles regrouped at a time in a large group. New bundles hold up to half their combined capacity.
_REGROUPED = 16
# If `anchor` is not null, every member of the bundle is connected to that document.
_BUNDLE_SCHEMA = f"""
    anchor long, bundle {BUNDLE_TYPE}, entries struct<token array<long>, size array<long>, position array<long>>
"""
_BUNDLE_LABEL_EXPR = "xxhash64(bundle.doc_ids[0], 'bundle')"


@dataclass(frozen=True)
class JoinConfig:
    """Performance tuning options for the join. They never affect the result.

    `max_counters` caps the shingle frequency table, which is broadcast at one byte per counter.
    More counters keep posting lists shorter. `bundle_docs` is the maximum number of sets that share a pivot.
    """

    max_counters: int = 2**26
    bundle_docs: int = 128


def find_similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tuning: JoinConfig = JoinConfig(),
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.

    Documents already known to be connected are not compared, so a huge group of duplicates or near
    duplicates takes time linear in its size. Other columns of `docs` are ignored.
    """

    def find_connecting_edges(left: Bundle, right: Bundle) -> np.ndarray:
        min_labels = propagate_min_labels(
            left.links(right, similarity), left.roots, right.roots
        )
        edges = np.column_stack(
            [np.concatenate([left.roots, right.roots]), np.concatenate(min_labels)]
        )
        return np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0)

    sizes, bundles, first_hot_token = _bundle_corpus(docs, similarity, tuning)
    bundles = _anchor_large_groups(bundles, similarity, first_hot_token, tuning)
    labelled = bundles.withColumn(
        "label", F.expr(f"nvl2(anchor, xxhash64(anchor), {_BUNDLE_LABEL_EXPR})")
    )
    inter_bundle_edges = _compare_bundles(
        labelled, similarity, first_hot_token, find_connecting_edges
    ).toDF("left", "right")
    members = bundles.selectExpr(
        "inline(arrays_zip(bundle.doc_ids, bundle.roots)) AS (doc_id, node)"
    )
    anchor_edges = bundles.selectExpr(
        "anchor", "explode(array_distinct(bundle.roots)) AS node"
    ).filter("anchor != node")
    # An anchor is not necessarily the root of its own bundle, so also connect it to that root.
    anchors = broadcast_if_small(materialize(anchor_edges.select("anchor").distinct()))
    anchor_root_edges = members.join(anchors, F.expr("doc_id = anchor"), "left_semi")
    components = find_connected_components(
        inter_bundle_edges.union(anchor_edges).union(anchor_root_edges)
    )

    doc_components = members.join(components, "node", "left").selectExpr(
        "doc_id", "coalesce(smallest, node) AS reached"
    )
    all_docs = sizes.join(doc_components, "doc_id", "left")
    return all_docs.selectExpr(
        "doc_id", "n_shingles", "coalesce(reached, doc_id) AS component_id"
    )


def count_similarity_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tuning: JoinConfig = JoinConfig(),
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `n_links`, the number of other documents it matches.

    Document pairs are never materialized as rows, but all bundles in a near-duplicate group are compared pairwise.
    """

    def count_matches(left: Bundle, right: Bundle) -> np.ndarray:
        adjacency = left.links(right, similarity)
        counts = np.concatenate([adjacency.sum(axis=1), adjacency.sum(axis=0)])
        return np.column_stack([np.concatenate([left.doc_ids, right.doc_ids]), counts])[
            counts > 0
        ]

    sizes, bundles, first_hot_token = _bundle_corpus(docs, similarity, tuning)
    inter_bundle_counts = _compare_bundles(
        bundles.withColumn("label", F.expr(_BUNDLE_LABEL_EXPR)),
        similarity,
        first_hot_token,
        count_matches,
    )
    intra_bundle_counts = bundles.selectExpr(
        "inline(arrays_zip(bundle.doc_ids, bundle.inner_links)) AS (doc_id, links)"
    )
    totals = (
        intra_bundle_counts.union(inter_bundle_counts)
        .groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
    )
    return sizes.join(totals, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(links, 0L) AS n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """The rows whose `doc_id` is null or the smallest of its component, unchanged and with all their columns."""
    duplicate_ids = materialize(
        find_similarity_components(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(
        broadcast_if_small(duplicate_ids),
        F.col("row.doc_id") == F.col("doc_id"),
        "left_anti",
    ).select("row.*")


class _BundleMember(NamedTuple):
    doc_id: int
    tokens: np.ndarray
    share: int | None = None


def _bundle_corpus(
    docs: DataFrame, similarity: Similarity, tuning: JoinConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Return each document's set size, the bundles of candidate documents, and the first hot (high-frequency) token.

    Texts are read three times because storing their shingle sets would take twice as much space as the texts.
    """
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    sc = docs.sparkSession.sparkContext
    shingle_order = sc.broadcast(
        ShingleOrder.of_corpus(docs, similarity.shingle_words, tuning.max_counters)
    )
    screened = materialize(screen_documents(docs, shingle_order, similarity))

    # Salt each large `family` into buckets that usually fit in a single bundle.
    candidates = screened.filter("family IS NOT NULL")
    bucket_counts = candidates.groupBy("family").agg(
        F.ceil(F.count("*") / (0.75 * tuning.bundle_docs)).alias("shares")
    )
    doc_buckets = candidates.join(
        broadcast_if_small(materialize(bucket_counts.filter("shares > 1"))),
        "family",
        "left",
    ).selectExpr("doc_id", "xxhash64(family, pmod(xxhash64(doc_id), shares)) AS share")
    texts = docs.join(broadcast_if_small(doc_buckets), "doc_id").repartition("share")

    def build_bundles(batches: Batches) -> Iterator[Columns]:
        groups = _batch_members(
            _iter_members(batches, shingle_order), tuning.bundle_docs
        )
        return _to_column_batches(
            _build_bundle_row(members, similarity) for members in groups
        )

    bundles = map_partitions(
        texts.sortWithinPartitions("share", "doc_id", "text"),
        build_bundles,
        _BUNDLE_SCHEMA,
    )
    return screened.drop("family"), materialize(bundles), shingle_order.value.crowded


def _iter_members(
    batches: Batches, shingle_order: Broadcast[ShingleOrder]
) -> Iterator[_BundleMember]:
    for batch in slice_batches(batches):
        offsets, tokens = shingle_order.value.sets(batch["text"])
        sets = np.split(tokens, offsets[1:-1])
        yield from map(
            _BundleMember, batch["doc_id"].to_pylist(), sets, batch["share"].to_pylist()
        )


def _batch_members(
    members: Iterable[_BundleMember], bundle_docs: int
) -> Iterator[list[_BundleMember]]:
    group, token_count = [], 0
    for _, rows in groupby(members, lambda member: member.doc_id):
        member = max(rows, key=lambda row: len(row.tokens))
        if group and (
            member.share != group[0].share
            or len(group) >= bundle_docs
            or token_count >= _BUNDLE_TOKENS
        ):
            yield group
            group, token_count = [], 0
        group.append(member)
        token_count += len(member.tokens)
    if group:
        yield group


def _build_bundle_row(
    members: Sequence[_BundleMember], similarity: Similarity, anchor: int | None = None
) -> dict:
    doc_ids, sets, _ = zip(*members, strict=True)
    bundle = Bundle.of_sets(np.array(doc_ids, np.int64), sets, similarity)
    if anchor is None and (bundle.roots == bundle.roots[0]).all():
        anchor = bundle.roots[0]
    return {
        "anchor": anchor,
        "bundle": vars(bundle),
        "entries": build_prefix_index_entries(sets, similarity),
    }


def _to_column_batches(rows: Iterable[dict]) -> Iterator[Columns]:
    for batch in batched(rows, 16):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def _entries(bundles: DataFrame) -> DataFrame:
    explode_expr = "inline(arrays_zip(entries.token, entries.size, entries.position)) AS (token, size, position)"
    return bundles.selectExpr("label", explode_expr)


def _anchor_large_groups(
    bundles: DataFrame, similarity: Similarity, crowded: int, tuning: JoinConfig
) -> DataFrame:
    """Assign a common anchor to the bundles of each large group, to avoid comparing them pairwise.

    The anchor comes from the bundle containing the set with the fewest tokens before the hot tokens, which
    start at `crowded`. Members not connected to it go into separate bundles, which are compared as usual.
    Both kinds of bundle are made large, because every comparison shuffles both of its bundles.
    """

    def regroup_bundles(batches: Batches) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (anchor, _), bucket_rows in groupby(
            rows, lambda row: (row["root"].as_py(), row["share"].as_py())
        ):
            members_by_anchor = {anchor: [], None: []}
            for row in bucket_rows:
                bundle = Bundle.from_arrow(row["bundle"])
                centre = Bundle.of_sets(
                    np.array([anchor]), [row["pivot"].values.to_numpy()], similarity
                )
                connected_mask = np.isin(
                    bundle.roots, bundle.roots[bundle.links(centre, similarity)[:, 0]]
                )
                for member, is_connected in zip(
                    map(_BundleMember, bundle.doc_ids, bundle.sets()),
                    connected_mask,
                    strict=True,
                ):
                    members_by_anchor[anchor if is_connected else None].append(member)
            for group_anchor, members in members_by_anchor.items():
                for group in _batch_members(
                    members, _REGROUPED * tuning.bundle_docs // 2
                ):
                    yield _build_bundle_row(group, similarity, group_anchor)

    has_hot_token = F.element_at("entries.token", -1) >= crowded
    hot_bundles = bundles.filter(has_hot_token).withColumn(
        "label", F.col("bundle.doc_ids")[0]
    )
    entries = _entries(hot_bundles).filter(F.col("token") >= crowded)
    entries = entries.groupBy("token", "label").agg(F.min("position").alias("position"))
    first_entries = entries.groupBy("token").agg(
        F.min(F.struct("position", "label")).alias("holder")
    )
    centres = (
        entries.join(first_entries, "token")
        .groupBy("label")
        .agg(F.min("holder")["label"].alias("centre"))
    )
    centres = materialize(centres)
    bucket_counts = materialize(
        centres.groupBy("centre").agg(F.ceil(F.count("*") / _REGROUPED).alias("shares"))
    )
    bucket_counts = broadcast_if_small(bucket_counts)
    # Salt each group and replicate its centre to every bucket, so that a large group does not end up in one task.
    salted = centres.join(bucket_counts, "centre").selectExpr(
        "label", "centre", "pmod(xxhash64(label), shares) AS share"
    )
    pivots = hot_bundles.join(bucket_counts, F.expr("label = centre")).selectExpr(
        "centre",
        "explode(sequence(0L, shares - 1)) AS share",
        "bundle.roots[0] AS root",
        "bundle.pivot",
    )
    partitioned = (
        hot_bundles.join(salted, "label")
        .join(pivots, ["centre", "share"])
        .select("root", "share", "label", "bundle", "pivot")
        .repartition("root", "share")
        .sortWithinPartitions("root", "share", "label")
    )
    anchored = map_partitions(
        partitioned,
        lambda batches: _to_column_batches(regroup_bundles(batches)),
        _BUNDLE_SCHEMA,
    )
    return bundles.filter(~has_hot_token).union(materialize(anchored))


def _compare_bundles(
    bundles: DataFrame,
    similarity: Similarity,
    crowded: int,
    compare: Callable[[Bundle, Bundle], np.ndarray],
) -> DataFrame:
    """Apply `compare` to each candidate pair of bundles with different labels and return its two-column rows."""

    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            left_bundles, right_bundles = (
                map(Bundle.from_arrow, column) for column in batch.columns
            )
            for results in batched(map(compare, left_bundles, right_bundles), 256):
                yield dict(
                    zip(
                        ("first", "second"),
                        map(pa.array, np.concatenate(results).T),
                        strict=True,
                    )
                )

    pairs = materialize(candidate_pairs(_entries(bundles), similarity, crowded))
    candidate_labels = pairs.selectExpr("explode(array(left, right)) AS label")
    candidates = bundles.select("label", "bundle").join(
        broadcast_if_small(candidate_labels), "label", "left_semi"
    )
    bundle_pairs = pairs.join(candidates.toDF("left", "left_bundle"), "left").join(
        candidates.toDF("right", "right_bundle"), "right"
    )
    return map_partitions(
        bundle_pairs.select("left_bundle", "right_bundle"),
        verify_pairs,
        "first long, second long",
    )
