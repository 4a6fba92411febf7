import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from fareflow.llm.arrays import lengths_to_offsets
from fareflow.llm.queries import token_file_contents
from fareflow.llm.token_files import read_token_files, write_token_files
from fareflow.llm.token_format import (
    TokenFileReader,
    TokenFileWriter,
    required_bit_width,
    pack_bits,
    unpack_bits,
)
from tests.llm.texts import as_bytes, make_docs_df, make_edge_case_docs, read_docs


def serialize_documents(documents: list[list[int]], bits: int) -> bytes:
    writer = TokenFileWriter(stream := io.BytesIO(), bits, block_tokens=16)
    for doc_id, ids in enumerate(documents):
        writer.add(
            pa.array([doc_id or None], pa.int64()),
            lengths_to_offsets([len(ids)]),
            np.array(ids, "<u4"),
        )
    writer.finish()
    return stream.getvalue()


def test_documents_round_trip_in_order_with_offsets(spark, small_data, word_ids):
    ids_by_doc = {
        doc_id: [*word_ids(text), 2]
        for doc_id, text in sorted(read_docs(small_data).items())
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert sorted(token_file_contents(spark, small_data).collect()) == [
        (doc_id, next(offsets), len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, ids in ids_by_doc.items()
    ]


def test_bit_width_is_minimal_for_vocab_size():
    assert [
        required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537, 2**32)
    ] == [1, 1, 2, 15, 16, 17, 32]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], "<u4"), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    rng = random.Random(bits)
    for count in (0, 1, 7, 8, 9, 100):
        ids = [
            rng.choice((0, 2**bits - 1, rng.getrandbits(bits))) for _ in range(count)
        ]
        expected = sum(token_id << bits * pos for pos, token_id in enumerate(ids))
        packed = pack_bits(np.array(ids, "<u4"), bits)
        assert packed == expected.to_bytes((count * bits + 7) // 8, "little")
        assert unpack_bits(packed, bits, count).tolist() == ids


@pytest.mark.parametrize("last", [3, 8])
def test_supports_random_access_by_token_range_and_document(last):
    documents = [
        list(range(100 * length, 101 * length)) for length in (5, 0, 16, 35, last)
    ]
    reader = TokenFileReader(pa.BufferReader(serialize_documents(documents, 13)))
    all_ids = sum(documents, [])
    assert reader.doc_ids.to_pylist() == [None, 1, 2, 3, 4]
    assert [reader.document(i).tolist() for i in range(5)] == documents
    ranges = [
        (start, stop) for stop in range(len(all_ids) + 1) for start in range(stop + 1)
    ]
    assert all(
        reader.read(start, stop).tolist() == all_ids[start:stop]
        for start, stop in ranges
    )
    with pytest.raises(IndexError):
        reader.read(0, len(all_ids) + 1)


def test_corruption_fails_only_reads_of_affected_block():
    content = bytearray(serialize_documents([list(range(48))], 8))
    content[20] ^= 1
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.read(32, 48).tolist() == list(range(32, 48))
    with pytest.raises(ValueError, match="block 1"):
        reader.read(15, 17)
    with pytest.raises(ValueError, match="not a finished one"):
        TokenFileReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "none"])
def test_edge_case_docs_round_trip_across_files_ignoring_orphan_file(
    spark, tmp_path, tokenizer_path, word_ids, docs
):
    session = spark.newSession()
    path = tmp_path / "token files"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1")
    manifest_df = write_token_files(
        make_docs_df(session, docs),
        str(path),
        tokenizer_path,
        end_id=70_000,
        file_tokens=1,
    )
    assert manifest_df.count() == len(docs)
    assert all(
        TokenFileReader(pa.OSFile(str(file))).bits == 17 for file in path.glob("*.bin")
    )
    (path / "tokens-000000-0000-lost.bin").write_bytes(
        b"cut short on purpose for this test"
    )

    sorted_docs = sorted(
        docs, key=lambda doc: (doc[0] is None, doc[0] or 0, doc[1] or "")
    )
    contents = [as_bytes([*word_ids(text), 70_000]) for _, text in sorted_docs]
    offsets = accumulate((len(content) // 4 for content in contents), initial=0)
    expected = [
        (doc_id, next(offsets), content)
        for (doc_id, _), content in zip(sorted_docs, contents, strict=True)
    ]
    assert read_token_files(session, str(path)).orderBy("start").collect() == expected
    with pytest.raises(FileExistsError):
        write_token_files(
            make_docs_df(session, docs), str(path), tokenizer_path, end_id=2
        )
