"""Conversation digests for verifying that formatting did not drop, add or spoof any content."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.chat import extract_loss_texts, parse_turns
from fareflow.llm.tasks import Batches, Columns, map_partitions, slice_batches

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Return one digest row per conversation, using only the text and loss mask from `format_conversations`.

    `turns_sha256` hashes all `n_turns` turns, each serialized as role, newline, text, newline.
    `loss_sha256` hashes the `loss_chars` characters in the loss spans, unescaped and joined without a separator.
    """
    parsed = parts.select(
        F.col("conv_id").cast("long"),
        "part",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )
    serialized = parsed.selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        r"binary(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')) AS turns",
        "length(loss) AS loss_chars",
        "binary(loss) AS loss",
        "formatted_chars",
    )
    short_conv_digests = serialized.filter("part IS NULL").select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256),
        "loss_chars",
        F.sha2("loss", 256),
        "formatted_chars",
    )
    sorted_parts = (
        serialized.filter("part IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_partitions(
        sorted_parts, _compute_partition_digests, _DIGEST_SCHEMA
    ).union(short_conv_digests)


def _compute_partition_digests(batches: Batches) -> Iterator[Columns]:
    """Hash each conversation's parts in order, in small batches, since partial SHA-256 digests cannot be merged."""

    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name])
        return {
            "conv_id": conv_id,
            **totals,
            **{
                f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
            },
        }

    parts = (
        part for batch in slice_batches(batches, "turns") for part in batch.to_pylist()
    )
    for rows in batched(
        (
            compute_digest(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        ),
        1024,
    ):
        yield {name: [row[name] for row in rows] for name in rows[0]}
