"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "hash",
    "ids",
    "size",
    "token",
    "label",
    "left",
    "share",
    "salt",
    "digest",
    "score",
    "sketch",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = (
        "an",
        "er",
        "th",
        "ou",
        "ti",
        "lü",
        "sh",
        "é",
        "ing",
        "ka",
        "mo",
        "zu",
        "pe",
        "li",
        "or",
        "ba",
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice((" ",) * 9 + (", ", ". ", ".\n")) for word in words
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.getrandbits(40)}"] * (
            rng.random() < 0.8
        )
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return documents with nulls, empty and long texts, duplicates, boundary ids and inconsistently handled characters."""
    rng = random.Random(3)
    base_text = generate_text(rng, 60)
    return [
        (9, base_text),
        (9, base_text),
        (-(2**63), base_text.replace(" ", " \t\r\n")),
        (2**63 - 1, base_text.upper()),
        (None, base_text),
        (None, None),
        (1, None),
        (2, ""),
        (3, " \n\x0b\x0c "),
        (4, "one"),
        (5, "It's 2024: we'll pay $1,234.50!!!\n\n\n  Indented\tand trailing  "),
        (6, "中文 \U0001f600\U0001f3fd é İΣ مرحبا ﻿�"),
        (7, "a b  c\x1c\x1d d\x85 e\x00f   <|endoftext|> <|ENDOFTEXT|>x"),
        (8, "ab" * 1500 + " " * 700 + "=" * 900),
        (10, generate_text(rng, 40_000)),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame that also has the CONFLICTING_COLUMNS, each filled with its own name."""
    docs = list(docs)
    doc_ids = [doc_id for doc_id, _ in docs]
    texts = [text for _, text in docs]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(docs), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def read_docs(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"], table["text"], strict=True)
    }


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def as_bytes(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()


def as_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()
