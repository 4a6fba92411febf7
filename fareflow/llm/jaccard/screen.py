"""Finds candidate documents for the similarity join and groups related ones, without generating pairs."""

from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.arrays import spread
from fareflow.llm.jaccard.bounds import Similarity
from fareflow.llm.jaccard.shingles import ShingleOrder
from fareflow.llm.tasks import Batches, Columns, map_partitions, slice_batches


def screen_documents(
    docs: DataFrame, shingle_order: Broadcast[ShingleOrder], similarity: Similarity
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `family`, which is null if the document cannot match another.

    A prefix token can count towards a match (`is_witness`) only if it also appears in the prefix of
    another set that passes the length filter. A document with too few such tokens has no match.
    Otherwise its `family` is the most frequent of them, which near-duplicates usually share.
    `family` only determines which sets are co-located.
    """

    def extract_prefix_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            offsets, tokens = shingle_order.value.sets(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            sizes = np.diff(offsets)
            doc_indices, token_indices = spread(offsets[:-1], similarity.prefix(sizes))
            yield {
                "doc_id": doc_ids[doc_indices],
                "size": sizes[doc_indices],
                "token": tokens[token_indices],
            }
            # Emit one sentinel row per document. Its token is the required prefix overlap, negated.
            required_overlap = np.maximum(
                similarity.witnesses(similarity.min_partner(sizes)), 1
            )
            yield {"doc_id": doc_ids, "size": sizes, "token": -required_overlap}

    token, size = F.col("token"), F.col("size")
    # High-frequency tokens are assumed to match without checking, so their rows can be salted to avoid skew.
    is_sentinel = token < 0
    is_high_frequency = token >= shingle_order.value.crowded
    prefix_df = map_partitions(
        docs, extract_prefix_tokens, "doc_id long, size long, token long"
    )
    prefix_df = prefix_df.withColumn(
        "salt", F.when(is_sentinel | is_high_frequency, F.col("doc_id"))
    )
    token_window = Window.partitionBy("token", "salt").orderBy("size")
    has_smaller_candidate = (
        100 * F.lag(size).over(token_window) >= similarity.percent * size
    )
    has_larger_candidate = 100 * size >= similarity.percent * F.lead(size).over(
        token_window
    )
    doc_frequency = F.count("*").over(
        token_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged_df = prefix_df.withColumns(
        {
            "is_witness": ~is_sentinel
            & (is_high_frequency | has_smaller_candidate | has_larger_candidate),
            "popularity": F.when(is_high_frequency, token).otherwise(doc_frequency),
        }
    )
    is_candidate = F.count_if("is_witness") >= F.min(F.when(is_sentinel, -token))
    family = F.max(F.when(F.col("is_witness"), F.struct("popularity", "token")))[
        "token"
    ]
    by_document = flagged_df.filter(is_sentinel | F.col("is_witness")).groupBy("doc_id")
    return by_document.agg(
        F.max(size).alias("n_shingles"), F.when(is_candidate, family).alias("family")
    )
