"""End-to-end tests for the LLM CLI commands. The toxic text and chat turns are synthetic."""

import random

import pytest

from fareflow.llm.cli import main
from fareflow.llm.token_files import read_token_files
from tests.llm.texts import as_bytes, to_multiset, make_docs_df, generate_text


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("fareflow.cli.build_session", lambda name: spark)

    def run_command(command: str, **options: object) -> int:
        return main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_command


def test_commands_build_training_data_from_raw_documents(
    spark, run, tmp_path, tokenizer_path, ranks_path, word_ids
):
    rng = random.Random(31)
    clean = {doc_id: generate_text(rng, 80) for doc_id in range(100)}
    toxic = {doc_id: f"{generate_text(rng, 80)} dolt" for doc_id in range(100, 140)}
    raw, labels, model, non_toxic, exact_deduped, deduped = (
        f"{tmp_path}/step-{step}" for step in range(6)
    )
    docs_df = make_docs_df(
        spark, (clean | toxic | {200: clean[0], 201: f"{clean[1]} end"}).items()
    )
    docs_df.write.parquet(raw)
    docs_df.selectExpr(
        "doc_id", "int(doc_id BETWEEN 100 AND 139) AS toxic"
    ).write.parquet(labels)

    assert run("filter-toxic", docs=raw, model_path=model, output=non_toxic) == 1
    assert run("learn-toxicity", docs=raw, labels=labels, model_path=model) == 0
    assert run("filter-toxic", docs=raw, model_path=model, output=non_toxic) == 0
    assert run("dedup-exact", docs=non_toxic, output=exact_deduped) == 0
    assert run("dedup-near", docs=exact_deduped, output=deduped) == 0
    assert run("dedup-exact", docs=raw, output=deduped) == 1
    assert to_multiset(spark.read.parquet(deduped), "doc_id", "text") == dict.fromkeys(
        clean.items(), 1
    )

    for command, options in {
        "fingerprint": {},
        "count-tokens": {"ranks": ranks_path},
        "shard": {"shards": 3},
    }.items():
        assert run(command, docs=deduped, output=tmp_path / command, **options) == 0
        assert to_multiset(spark.read.parquet(f"{tmp_path}/{command}"), "doc_id") == {
            (doc_id,): 1 for doc_id in clean
        }

    ids_by_doc = {doc_id: [*word_ids(text), 7] for doc_id, text in clean.items()}
    for command in ("pack", "write-tokens"):
        assert (
            run(
                command,
                docs=deduped,
                tokenizer=tokenizer_path,
                end_id=7,
                output=tmp_path / command,
            )
            == 0
        )
    sequences = spark.read.parquet(f"{tmp_path}/pack").collect()
    assert sum(sum(row.loss_mask) for row in sequences) == sum(
        map(len, ids_by_doc.values())
    )
    tokens_df = read_token_files(spark, f"{tmp_path}/write-tokens")
    assert to_multiset(tokens_df, "doc_id", "ids") == {
        (doc_id, as_bytes(ids)): 1 for doc_id, ids in ids_by_doc.items()
    }


def test_commands_format_and_pack_conversations(spark, run, tmp_path, ranks_path):
    rows = [(1, 0, "user", "Hello"), (1, 1, "assistant", "one two three")]
    turns_path, formatted_path, packed_path = (
        f"{tmp_path}/{name}" for name in ("turns", "texts", "packed")
    )
    spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    ).write.parquet(turns_path)
    assert run("format-chats", turns=turns_path, output=formatted_path) == 0
    (chat,) = spark.read.parquet(formatted_path).collect()
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "one two three"
    ]
    assert (
        run(
            "pack-chats",
            turns=turns_path,
            ranks=ranks_path,
            loss_tokens=2,
            output=packed_path,
        )
        == 0
    )
    assert sorted(
        sum(row.loss_mask) for row in spark.read.parquet(packed_path).collect()
    ) == [1, 2]
