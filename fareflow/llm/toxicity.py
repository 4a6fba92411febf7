"""Toxicity classifier with identity-term bias mitigation.

Frequently targeted groups are mentioned mostly in toxic texts, so a naive classifier learns to flag
the identity terms themselves. To counter this, each labelled sentence containing an identity term is paired
with variants that name other groups, and score differences are penalised (counterfactual logit pairing).

The model is a noisy-or over the presence and recurrence of words and word stems. A single feature
can flag a text as toxic, so surrounding an insult with benign text does not mask it.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.corpus import select_id_and_text, or_empty
from fareflow.llm.noisy_or import Pairs, fit_noisy_or, evidence_to_probability
from fareflow.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_batches,
    ship_package,
)
from fareflow.llm.words import ID_LIST_TYPE, WordCache, split_words
from fareflow.workspace import materialize

# Terms for demographic groups. Terms within a tuple are interchangeable in counterfactual pairs.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    (
        "black",
        "white",
        "asian",
        "latino",
        "arab",
        "african",
        "european",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "citizens", "locals"),
    ("elderly", "young"),
    ("disabled", "deaf", "blind", "autistic"),
)
THRESHOLD = 0.5

_LETTER_RUN_PATTERN = re.compile(r"([^\W\d_]+)")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
_STEM_LENGTHS = range(3, 11)
# A term is recurring if it occurs at least twice in a text and averages at least once per this many words.
_MAX_WORDS_PER_RECURRENCE = 150
_RECURRING_SUFFIX = "+"
# Bounds memory use, since all terms in a batch of text are held as Python objects.
_TERM_COUNT_BATCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    Training uses up to `max_documents` labelled documents, sampled by id hash, and the `max_terms`
    most discriminative terms. Together these bound memory use during fitting.
    `doubt` is a pseudo-count of non-toxic texts added for every term. `pairing` weights the penalty on
    the squared change in a sentence's evidence when an identity term is swapped.
    """

    max_documents: int = 30_000
    max_terms: int = 2_000
    doubt: float = 2.0
    pairing: float = 100.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. Evidence is `base` plus a text's term weights. `*` marks a stem, `+` a recurring term."""

    base: float
    weights: dict[str, float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls(**json.loads(text))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the full text of documents that have a `toxic` label (0 or 1) in `labels`.

    Labels with a null id or value are ignored. Texts and labels are deduplicated, and conflicting labels
    resolve to toxic. With no labels, the model scores every text below the threshold.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_documents
    )
    labelled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )

    terms = _select_discriminative_terms(examples, config.max_terms)
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def extract_features(batches: Batches) -> Iterator[Columns]:
        extractor = _TermExtractor(term_to_id)
        for batch in slice_batches(batches):
            row_indices, term_ids = extractor.find(batch["text"])
            split_points = row_indices.searchsorted(np.arange(1, len(batch)))
            yield {
                "toxic": batch["toxic"],
                "terms": np.split(term_ids.astype(np.int32), split_points),
            }

    features = map_partitions(
        examples, extract_features, "toxic boolean, terms array<int>"
    )
    table = features.groupBy("toxic", "terms").count().toArrow()
    base, weights = fit_noisy_or(
        table["terms"].combine_chunks(),
        table["toxic"].to_numpy(),
        table["count"].to_numpy(),
        _build_counterfactual_pairs(examples, term_to_id, config),
        len(terms),
        config.doubt,
    )
    # Round to remove floating-point noise caused by the order of the collected rows.
    rounded_weights = zip(terms, weights.round(6).tolist(), strict=True)
    return ToxicityModel(
        round(base, 6), {term: weight for term, weight in rounded_weights if weight}
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `score` (0 to 1) and `predicted` (1 if `score` >= `THRESHOLD`, else 0) columns.

    The score depends only on `text_col`; null or empty text gets the model's minimum score. All rows and
    other columns are preserved, and no shuffle is needed.
    """
    ship_package(docs.sparkSession)
    weights = np.array(list(model.weights.values()))

    @F.arrow_udf("double")
    def score(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = _TermExtractor(
            {term: term_id for term_id, term in enumerate(model.weights)}
        )
        for texts in text_arrays:
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                row_indices, term_ids = extractor.find(batch["text"])
                yield pa.array(
                    evidence_to_probability(
                        model.base
                        + np.bincount(row_indices, weights[term_ids], len(batch))
                    )
                )

    scored = docs.withColumn("score", score(or_empty(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows that the model does not take for toxic, unchanged and with all their columns, whatever their names."""
    scored = with_toxicity(docs.select(F.struct("*").alias("row")), model, "row.text")
    return scored.filter("predicted = 0").select("row.*")


def _extract_word_terms(word: str) -> list[str]:
    """Return a word's letter runs and their prefix stems, which match inflections not seen in training."""
    runs = _LETTER_RUN_PATTERN.findall(word.casefold())
    return runs + [
        run[:length] + "*"
        for run in runs
        for length in _STEM_LENGTHS
        if length <= len(run)
    ]


def _is_recurring(
    term_count: np.ndarray | int, word_count: np.ndarray | int
) -> np.ndarray | bool:
    return (term_count > 1) & (term_count * _MAX_WORDS_PER_RECURRENCE >= word_count)


def _extract_text_terms(
    text: str, extract_terms: Callable[[str], list[str]] = _extract_word_terms
) -> list[str]:
    words = text.split()
    term_counts = Counter(chain.from_iterable(map(extract_terms, words)))
    return [
        *term_counts,
        *(
            term + _RECURRING_SUFFIX
            for term, count in term_counts.items()
            if count > 1 and _is_recurring(count, len(words))
        ),
    ]


class _TermExtractor:
    """Vectorized `_extract_text_terms`, restricted to the vocabulary in `numbers` (a term-to-id mapping)."""

    def __init__(self, numbers: dict[str, int]):
        base_term_to_id = {
            term: i
            for i, term in enumerate(
                {term.removesuffix(_RECURRING_SUFFIX) for term in numbers}
            )
        }
        self._present, self._recurring = (
            np.array([numbers.get(term + suffix, -1) for term in base_term_to_id], int)
            for suffix in ("", _RECURRING_SUFFIX)
        )

        def encode_words(words: list[str]) -> pa.ListArray:
            return pa.array(
                [
                    [
                        base_term_to_id[term]
                        for term in _extract_word_terms(word)
                        if term in base_term_to_id
                    ]
                    for word in words
                ],
                ID_LIST_TYPE,
            )

        self._cache = WordCache(encode_words)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, term id) matches as two parallel arrays, in ascending order."""
        words = split_words(texts)
        offsets, base_ids = self._cache.encode(words)
        keys, counts = np.unique(
            np.repeat(np.arange(len(texts)), np.diff(offsets)) << 32 | base_ids,
            return_counts=True,
        )
        row_indices, base_ids = np.divmod(keys, 2**32)
        recurring_ids = np.where(
            _is_recurring(counts, words.value_lengths().to_numpy()[row_indices]),
            self._recurring[base_ids],
            -1,
        )
        keys = row_indices << 32 | np.array([self._present[base_ids], recurring_ids])
        return np.divmod(np.sort(keys[keys >= 0]), 2**32)


def _select_discriminative_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return the top `limit` terms overrepresented in toxic texts, by likelihood ratio. Ties prefer longer terms."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        extract_terms = lru_cache(maxsize=2**14)(_extract_word_terms)
        for batch in slice_batches(batches, max_bytes=_TERM_COUNT_BATCH_BYTES):
            doc_counts, toxic_counts = Counter(), Counter()
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True
            ):
                terms = _extract_text_terms(text, extract_terms)
                doc_counts.update(terms)
                toxic_counts.update(terms if is_toxic else ())
            yield {
                "term": list(doc_counts),
                "texts": list(doc_counts.values()),
                "toxic": [toxic_counts.get(term, 0) for term in doc_counts],
            }

    (base_rate,) = examples.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()
    counts = map_partitions(
        examples, count_terms, "term string, texts long, toxic long"
    ).groupBy("term")
    rates = counts.agg(
        F.sum("texts").alias("texts"), (F.sum("toxic") / F.sum("texts")).alias("rate")
    )
    rate = F.col("rate")
    kl_divergence = rate * F.log(rate / base_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0)
    )
    ranked_terms = rates.filter((rate > base_rate) & (F.col("texts") > 1)).orderBy(
        F.desc(F.col("texts") * kl_divergence), F.desc(F.length("term")), "term"
    )
    return [term for (term,) in ranked_terms.limit(limit).select("term").collect()]


def _build_counterfactual_pairs(
    examples: DataFrame, numbers: dict[str, int], config: TrainingConfig
) -> Pairs:
    """Return the term ids gained and lost, and the penalty weight, for identity-term swaps in labelled sentences.

    Identical deltas are aggregated before collecting to the driver, leaving a few rows per pair of identity terms.
    """
    swaps = {
        term: [other for other in group if other != term]
        for group in config.identity_terms
        for term in group
    }

    def compute_swap_costs(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            costs = Counter()
            for text in batch["text"].to_pylist():
                for sentence in _SENTENCE_END_PATTERN.split(text.casefold()):
                    for term, gained, lost in compute_swap_deltas(
                        sentence, swaps, numbers
                    ):
                        costs[gained, lost] += config.pairing / len(swaps[term])
            if costs:
                gained, lost = zip(*costs, strict=True)
                yield {"gained": gained, "lost": lost, "cost": list(costs.values())}

    swap_costs = map_partitions(
        examples.select("text"),
        compute_swap_costs,
        "gained array<int>, lost array<int>, cost double",
    )
    return sorted(
        map(tuple, swap_costs.groupBy("gained", "lost").sum("cost").collect())
    )


def compute_swap_deltas(
    sentence: str, swaps: dict[str, list[str]], numbers: dict[str, int]
) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
    """Yield (identity term, gained term ids, lost term ids) for each swap that changes a lowercase sentence's features.

    Terms are counted once and each swap adjusts only a few counts, so its cost is independent of sentence length.
    """
    if not (identity_terms := swaps.keys() & _LETTER_RUN_PATTERN.findall(sentence)):
        return
    words = sentence.split()
    term_counts = Counter(chain.from_iterable(map(_extract_word_terms, words)))

    def get_term_ids(counts: dict[str, int]) -> set[int]:
        # Treat the sentence as occurring twice, so a term cannot avoid the penalty through its recurring feature.
        recurring = (
            term + _RECURRING_SUFFIX
            for term, count in counts.items()
            if _is_recurring(2 * count, 2 * len(words))
        )
        return {
            numbers[term]
            for term in chain(filter(counts.get, counts), recurring)
            if term in numbers
        }

    for identity_term in identity_terms:
        for replacement in swaps[identity_term]:
            deltas = Counter(_extract_word_terms(replacement))
            deltas.subtract(_extract_word_terms(identity_term))
            before = get_term_ids({term: term_counts[term] for term in deltas})
            after = get_term_ids(
                {
                    term: term_counts[term] + delta * term_counts[identity_term]
                    for term, delta in deltas.items()
                }
            )
            if after != before:
                yield identity_term, tuple(sorted(after - before)), tuple(
                    sorted(before - after)
                )
