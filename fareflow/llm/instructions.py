"""Format, tokenize and pack chat turns into loss-masked sequences for instruction tuning."""

from pyspark.sql import DataFrame

from fareflow.llm.chat import format_conversations
from fareflow.llm.packing import SequenceLimits, pack_examples
from fareflow.llm.token_counts import encode_with_spans


def pack_conversations(
    turns: DataFrame,
    ranks_path: str,
    limits: SequenceLimits = SequenceLimits(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` with `pack_examples`, using `conv_id` as the `doc_id`.

    A token contributes to the loss if it overlaps the text of a `loss_role` turn. Control strings are encoded
    as ordinary text. A conversation is split only if it cannot fit in one sequence, and each chunk of a very
    long one becomes a separate example. Nulls and duplicate rows are handled as in `format_conversations`.
    """
    chats = format_conversations(turns, loss_role).selectExpr(
        "conv_id AS doc_id", "formatted AS text", "loss_spans"
    )
    return pack_examples(
        encode_with_spans(chats, ranks_path, "loss_spans"),
        limits,
        loss_spans="token_spans",
    )
