"""Generate candidate pairs by probing an inverted index of prefix tokens, with positional filtering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.arrays import slice_by_budget, run_start_mask, spread
from fareflow.llm.jaccard.bounds import Similarity
from fareflow.llm.tasks import Batches, Columns, map_partitions

# A hot token's posting list is split into chunks of about this many entries. Each pair of chunks is joined in one task.
PART_ENTRIES = 1024

_MAX_PAIRS_PER_BATCH = 2**19


def candidate_pairs(
    entries: DataFrame,
    similarity: Similarity,
    first_hot_token: int,
    part_entries: int = PART_ENTRIES,
) -> DataFrame:
    """Return the label pairs (`left` < `right`) whose sets share enough prefix tokens to be a possible match.

    Each row of `entries` has a `label`, plus the `token`, `size` and `position` for a set with that label.
    Sets with the same label are not paired.
    """

    def probe_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _align_batches_to_posting_lists(batches):
            yield from _probe_posting_lists(batch, similarity)

    rare_postings = entries.filter(F.col("token") < first_hot_token).withColumn(
        "cell", F.lit(0).cast("long")
    )
    postings = rare_postings.unionByName(
        _replicate_to_join_cells(
            entries.filter(F.col("token") >= first_hot_token), part_entries
        )
    )
    sorted_postings = postings.repartition("token", "cell").sortWithinPartitions(
        "token", "cell", "size", "position", "label"
    )
    partial_counts = map_partitions(
        sorted_postings,
        probe_partition,
        "left long, right long, witnesses long, needed long",
    )
    pairs = partial_counts.groupBy("left", "right").agg(
        (F.sum("witnesses") >= F.min("needed")).alias("enough")
    )
    return pairs.filter("enough").drop("enough")


def _replicate_to_join_cells(entries: DataFrame, part_entries: int) -> DataFrame:
    """Replicate each entry once per chunk of its posting list, with a `cell` id pairing that chunk with its own."""
    entries = entries.groupBy("token", "label", "size").agg(
        F.min("position").alias("position")
    )
    chunk_counts = entries.groupBy("token").agg(
        F.ceil(F.count("position") / part_entries).alias("parts")
    )
    replicated = entries.join(chunk_counts, "token").selectExpr(
        "*",
        "pmod(xxhash64(label), parts) AS own",
        "explode(sequence(0L, parts - 1)) AS other",
    )
    return replicated.selectExpr(
        *entries.columns, "least(own, other) * parts + greatest(own, other) AS cell"
    )


def _align_batches_to_posting_lists(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no posting list is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_list_start = np.flatnonzero(
            run_start_mask(batch["token"].to_numpy(), batch["cell"].to_numpy())
        )[-1]
        yield batch[:last_list_start]
        pending = [batch[last_list_start:]]
    yield from pending


def _probe_posting_lists(
    postings: pa.RecordBatch, similarity: Similarity
) -> Iterator[Columns]:
    """Probe each entry against earlier ones in its posting list. A block is a list's entries of one set size."""
    tokens, cells, sizes, positions, labels = (
        postings[name].to_numpy()
        for name in ("token", "cell", "size", "position", "label")
    )
    list_ids = np.cumsum(run_start_mask(tokens, cells))
    is_block_start = run_start_mask(list_ids, sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    block_keys = (list_ids << 32 | sizes)[block_starts]
    entry_keys = block_ids << 32 | positions
    first_block = block_keys.searchsorted(
        list_ids << 32 | similarity.min_partner(sizes)
    )

    for probe_slice in slice_by_budget(
        np.arange(len(postings)) + 1 - block_starts[first_block], _MAX_PAIRS_PER_BATCH
    ):
        probes, blocks = spread(
            first_block[probe_slice],
            block_ids[probe_slice] + 1 - first_block[probe_slice],
        )
        probes += probe_slice.start
        block_sizes = sizes[block_starts[blocks]]
        # Blocks are sorted by position, so entries beyond the prefix bound are skipped without being scanned.
        stops = entry_keys.searchsorted(
            blocks << 32 | similarity.reach(block_sizes, sizes[probes])
        )
        in_prefix = positions[probes] < similarity.reach(sizes[probes], block_sizes)
        probe_indices, candidates = spread(
            block_starts[blocks],
            (np.minimum(stops, probes) - block_starts[blocks]) * in_prefix,
        )
        probe_labels = labels[probes[probe_indices]]
        candidate_labels = labels[candidates]
        hits = {
            "list": list_ids[candidates],
            "left": np.minimum(probe_labels, candidate_labels),
            "right": np.maximum(probe_labels, candidate_labels),
            "needed": similarity.witnesses(sizes[candidates]),
        }
        yield _count_shared_tokens(
            pa.table(hits).filter(probe_labels != candidate_labels)
        )


def _count_shared_tokens(hits: pa.Table) -> Columns:
    by_pair = hits.group_by(["left", "right"], use_threads=False)
    pairs = by_pair.aggregate([("list", "count_distinct"), ("needed", "min")])
    column_mapping = {
        "left": "left",
        "right": "right",
        "witnesses": "list_count_distinct",
        "needed": "needed_min",
    }
    return {
        name: pairs[source].combine_chunks() for name, source in column_mapping.items()
    }
