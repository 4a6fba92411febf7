import base64
from collections.abc import Callable
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from fareflow.llm.bpe import SPLIT_PATTERN
from fareflow.llm.encoding import resolve_tokenizer_path
from fareflow.llm.queries import BYTE_RANKS, WORD_TOKENIZER


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return resolve_tokenizer_path(BYTE_RANKS)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_bpe(ranks_path) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def word_ids(tokenizer_path) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a full text's token IDs directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
