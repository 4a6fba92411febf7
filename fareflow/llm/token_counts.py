"""Counts tokens per document field or section, using the tokenization of the full document.

Encoding sections separately gives different tokens from encoding the whole text. Each document is
therefore encoded once, each token is mapped to its character span, and those spans are joined to the
section spans. Both are in the same row, so no shuffle is needed.

Every count function returns one row per input row, including duplicates and rows with a null id:

- `doc_id` and `n_tokens`;
- `sections`: `name`, `start` and `end` (code points, end exclusive), `tokens` attributed to the
  section, and `crossing_tokens`, which only partially overlap it;
- `unattributed_tokens`, which are not attributed to any section.

If sections do not overlap, section tokens and unattributed tokens sum to `n_tokens`. A null or
empty text has no tokens. Extra columns are ignored.
"""

from collections.abc import Callable, Iterator, Sequence
from enum import Enum, auto
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    flatten_span_bounds,
    spread,
)
from fareflow.llm.bpe import SPLIT_PATTERN, load_codec
from fareflow.llm.corpus import select_id_and_text, or_empty, normalise_spans
from fareflow.llm.tasks import Batches, Columns, map_partitions, slice_batches

# Section patterns that cover the whole text. Each match includes its trailing whitespace or line break.
SENTENCE_PATTERN = r"(?P<sentence>[^.!?\n]*+[.!?\n]+\s*|[^.!?\n]+)"
LINE_PATTERN = r"(?P<line>[^\n]*+\n|[^\n]+)"

_SPAN_TYPE = pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
_COUNTS_SCHEMA = """
    doc_id long, n_tokens long, unattributed_tokens double,
    sections array<struct<name string, start long, end long, tokens double, crossing_tokens long>>
"""
_ENCODED_SCHEMA = (
    "doc_id long, ids binary, token_spans array<struct<start long, end long>>"
)
_JOIN_BYTES = 256 * 1024


class AttributionRule(Enum):
    """How to attribute a token that crosses a section boundary."""

    FIRST_CHARACTER = auto()
    # Suits vocabularies in which word tokens include the leading space.
    LAST_CHARACTER = auto()
    # Split the token across sections in proportion to its characters in each.
    PROPORTIONAL = auto()


def count_by_section(
    docs: DataFrame,
    ranks_path: str,
    section_pattern: str = SENTENCE_PATTERN,
    rule: AttributionRule = AttributionRule.LAST_CHARACTER,
) -> DataFrame:
    """Count tokens per match of `section_pattern`. Each section is named after the capture group that matched."""
    pattern = regex.compile(section_pattern)

    def find_spans(batch: pa.RecordBatch) -> pa.ListArray:
        matches_by_doc = (pattern.finditer(text) for text in batch["text"].to_pylist())
        return pa.array(
            [
                [(match.lastgroup, *match.span()) for match in matches]
                for matches in matches_by_doc
            ],
            pa.list_(_SPAN_TYPE),
        )

    return _count_tokens(select_id_and_text(docs), find_spans, ranks_path, rule)


def count_by_field(
    df: DataFrame,
    ranks_path: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = AttributionRule.LAST_CHARACTER,
) -> DataFrame:
    """Count tokens per column in `fields`, after concatenating them with `separator`. Nulls are treated as empty."""
    spans, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(or_empty(field))
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *map(or_empty, fields))
    docs = df.select("doc_id", text.alias("text"), F.array(*spans).alias("spans"))
    return count_by_span(docs, ranks_path, "spans", rule)


def count_by_span(
    docs: DataFrame,
    ranks_path: str,
    spans: Column | str,
    rule: AttributionRule = AttributionRule.LAST_CHARACTER,
) -> DataFrame:
    """Count tokens per span in an array of `name`, `start` and `end`. Spans may be unordered, nested or overlapping.

    Spans are clipped to the text. A span that is reversed or has a null bound is treated as empty.
    """
    return _count_tokens(
        _select_text_and_spans(docs, normalise_spans(spans, "name")),
        lambda batch: batch["spans"],
        ranks_path,
        rule,
    )


def encode_with_spans(
    docs: DataFrame, ranks_path: str, spans: Column | str
) -> DataFrame:
    """Return `doc_id`, `ids` and `token_spans`, which holds the `start` and `end` token offsets of each character span.

    A token belongs to every span it overlaps. Rows and spans are handled as in `count_by_span`.
    """
    ranks_bytes = Path(ranks_path).read_bytes()

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            codec = load_codec(ranks_bytes, SPLIT_PATTERN)
            texts = batch["text"]
            offsets, ids = codec.encode(texts.to_pylist())
            doc_indices, span_starts, span_ends = flatten_span_bounds(
                batch["spans"], pc.utf8_length(texts).to_numpy()
            )
            first_indices, counts = _find_overlapping_tokens(
                *_compute_token_spans(texts, codec.token_lengths[ids]),
                span_starts,
                span_ends
            )
            first_indices -= offsets[doc_indices]
            flat_spans = pa.StructArray.from_arrays(
                [first_indices, first_indices + counts], ["start", "end"]
            )
            token_spans = to_list_array(
                lengths_to_offsets(batch["spans"].value_lengths().to_numpy()),
                flat_spans,
            )
            yield {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(offsets, ids),
                "token_spans": token_spans,
            }

    return map_partitions(
        _select_text_and_spans(docs, normalise_spans(spans)),
        encode_partition,
        _ENCODED_SCHEMA,
    )


def _select_text_and_spans(docs: DataFrame, spans: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), or_empty().alias("text"), spans.alias("spans")
    )


def _count_tokens(
    docs: DataFrame,
    get_spans: Callable[[pa.RecordBatch], pa.ListArray],
    ranks_path: str,
    rule: AttributionRule,
) -> DataFrame:
    ranks_bytes = Path(ranks_path).read_bytes()

    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            codec = load_codec(ranks_bytes, SPLIT_PATTERN)
            offsets, ids = codec.encode(batch["text"].to_pylist())
            for chunk in slice_batches([batch], max_bytes=_JOIN_BYTES):
                chunk_offsets = offsets[: len(chunk) + 1]
                offsets = offsets[len(chunk) :]
                token_bounds = _compute_token_spans(
                    chunk["text"],
                    codec.token_lengths[ids[chunk_offsets[0] : chunk_offsets[-1]]],
                )
                yield {
                    "doc_id": chunk["doc_id"],
                    **_attribute_tokens_to_spans(
                        chunk["text"],
                        chunk_offsets - chunk_offsets[0],
                        *token_bounds,
                        get_spans(chunk),
                        rule
                    ),
                }

    return map_partitions(docs, count_partition_tokens, _COUNTS_SCHEMA)


def _compute_token_spans(
    texts: pa.Array, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end character offsets in the concatenated texts. Tokens may share a character."""
    _, utf8_bytes = from_binary_array(texts, np.dtype("u1"))
    cumulative_chars = np.cumsum(utf8_bytes & 0xC0 != 0x80)
    byte_offsets = lengths_to_offsets(token_byte_lengths)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _find_overlapping_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the index of the first overlapping token and the number of overlapping tokens for each span."""
    first_indices = token_ends.searchsorted(span_starts, "right")
    return first_indices, np.where(
        span_starts < span_ends, token_starts.searchsorted(span_ends) - first_indices, 0
    )


def _attribute_tokens_to_spans(
    texts: pa.Array,
    offsets: np.ndarray,
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    spans: pa.ListArray,
    rule: AttributionRule,
) -> Columns:
    """Join tokens to the spans they overlap and attribute them according to `rule`."""
    sections = spans.flatten()
    section_counts = spans.value_lengths().to_numpy()
    _, span_starts, span_ends = flatten_span_bounds(
        spans, pc.utf8_length(texts).to_numpy()
    )
    section_indices, token_indices = spread(
        *_find_overlapping_tokens(token_starts, token_ends, span_starts, span_ends)
    )
    chars_before = np.maximum(
        span_starts[section_indices] - token_starts[token_indices], 0
    )
    chars_after = np.maximum(token_ends[token_indices] - span_ends[section_indices], 0)
    if rule is AttributionRule.PROPORTIONAL:
        weights = (
            1
            - (chars_before + chars_after) / (token_ends - token_starts)[token_indices]
        )
    else:
        weights = (
            chars_before if rule is AttributionRule.FIRST_CHARACTER else chars_after
        ) == 0

    attributed_counts = np.bincount(section_indices, weights, len(sections)).astype(
        float
    )
    crossing_counts = np.bincount(
        section_indices[chars_before + chars_after > 0], minlength=len(sections)
    )
    unattributed_weights = np.maximum(
        1 - np.bincount(token_indices, weights, len(token_starts)), 0
    )
    field_names = [*_SPAN_TYPE.names, "tokens", "crossing_tokens"]
    section_stats = pa.StructArray.from_arrays(
        [*sections.flatten(), attributed_counts, crossing_counts], field_names
    )
    return {
        "n_tokens": np.diff(offsets),
        "unattributed_tokens": np.bincount(
            np.repeat(np.arange(len(texts)), np.diff(offsets)),
            unattributed_weights,
            len(texts),
        ),
        "sections": to_list_array(lengths_to_offsets(section_counts), section_stats),
    }
