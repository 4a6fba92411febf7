"""Document fingerprints: bottom-k sketches of word shingles, built with native Spark expressions only.

A sketch is a sorted array of the k smallest distinct hashes of a text's shingles, which is a uniform
sample of them. The k smallest hashes of a union are among those of its parts, so sketches can be
merged without the original texts. Estimates are exact for sets with fewer than k shingles; otherwise
their standard error is at most about 1 / sqrt(k).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.corpus import select_id_and_text, or_empty

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Column expressions for sketches of `k` hashes, built from shingles of `shingle_words` lowercased words."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle at least one word"
            )

    def sketch(self, text: Column | str) -> Column:
        """Build the sketch of `text`. Fewer than `shingle_words` words form one shingle; no words give an empty sketch."""

        def hash_shingles(word_hashes: Column) -> Column:
            starts = F.sequence(
                F.lit(1),
                F.greatest(F.size(word_hashes) - self.shingle_words + 1, F.lit(1)),
            )
            hashes = F.transform(
                starts,
                lambda start: _hash(F.slice(word_hashes, start, self.shingle_words)),
            )
            return F.when(F.size(word_hashes) > 0, hashes).otherwise(F.array())

        words = F.array_remove(
            F.split(F.lower(or_empty(text)), _WHITESPACE_PATTERN), ""
        )
        return self._smallest(
            _let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
        )

    def merge(self, *sketches: Column) -> Column:
        """Return the sketch of the union. Chunks that overlap by `shingle_words - 1` words give the full text's sketch."""
        return self._smallest(F.flatten(F.array_compact(F.array(*sketches))))

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the set's cardinality from the fraction of the hash range that the sketch covers."""
        estimate = (self.k - 1) * float(_MAX_HASH) / self._horizon(sketch)
        return F.when(F.array_size(sketch) >= self.k, estimate).otherwise(
            F.array_size(sketch)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two sets: 1 if both are empty, null if either sketch is null."""
        intersection_size = F.array_size(F.array_intersect(left, right))
        union_size = (
            self._comparable(left, right)
            + self._comparable(right, left)
            - intersection_size
        )
        return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of `inner`'s shingles that are also in `outer`; 1 if `inner` is empty.

        Returns null if `outer` is so much larger that all of `inner`'s hashes fall outside its sketch's range.
        """
        fraction = F.try_divide(
            F.array_size(F.array_intersect(inner, outer)),
            self._comparable(inner, outer),
        )
        return F.when(F.array_size(inner) == 0, 1.0).otherwise(fraction)

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every hash of its set."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_MAX_HASH))

    def _comparable(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in `sketch` at or below `other`'s threshold, whose membership in that set is known."""
        return _let(
            self._horizon(other),
            lambda threshold: F.array_size(F.filter(sketch, lambda x: x <= threshold)),
        )


def to_hex(sketch: Column) -> Column:
    """Serialise a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_hex(fingerprint: Column) -> Column:
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def fingerprint_documents(docs: DataFrame, bottom_k: BottomK = BottomK()) -> DataFrame:
    """Return `doc_id`, `sketch` and `distinct_shingles` for every row, including null ids and duplicates.

    Equal texts have equal sketches, and a null text has an empty sketch. Other columns are ignored.
    """
    sketches = select_id_and_text(docs).select(
        "doc_id", bottom_k.sketch("text").alias("sketch")
    )
    return sketches.withColumn(
        "distinct_shingles", bottom_k.distinct_shingles(F.col("sketch"))
    )


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], bottom_k: BottomK = BottomK()
) -> DataFrame:
    """Return `keys` and the merged `sketch` for each group, such as a book's pages or a source's documents.

    Null keys form their own group, and null sketches add no hashes. Hashes are deduplicated across the
    cluster, then each task shuffles only its k smallest per group, regardless of group size.
    """
    hashes = df.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    smallest = (
        hashes.distinct().withColumn("rank", rank).filter(F.col("rank") <= bottom_k.k)
    )
    return (
        smallest.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def _hash(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]
