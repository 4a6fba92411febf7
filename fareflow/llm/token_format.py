"""Token file format: blocks of fixed-width, bit-packed token ids, followed by an index.

    blocks         `block_tokens` ids each (the last may have fewer), `bits` bits per id, LSB first
    block offsets  u64 per block plus an end offset: the block's byte offset
    block CRCs     u32 per block
    doc offsets    u64 per document plus an end offset: the document's token offset within the file
    doc ids        i64 per document, then a null mask of one byte per document (1 = null)
    trailer        u64 document count, u64 block count, u32 block_tokens, u32 bits, 8-byte MAGIC

All integers are little-endian. Any token range can be read with one seek, touching only the blocks it overlaps.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from fareflow.llm.arrays import TOKEN_ID_DTYPE, lengths_to_offsets

MAGIC = b"TOKBITS1"
BLOCK_TOKENS = 8192

_TRAILER = struct.Struct("<QQII8s")
# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every token id in the vocabulary."""
    if not 0 < vocabulary_size <= 2**32:
        raise ValueError("a vocabulary has between 1 and 2**32 ids")
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    if len(token_ids) and int(token_ids.max()) >> bits:
        raise ValueError(f"id {token_ids.max()} does not fit into {bits} bits")
    groups = np.pad(
        token_ids, (0, _IDS_PER_GROUP - len(token_ids) % _IDS_PER_GROUP)
    ).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bits + 8), np.uint8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        lane_view = np.ndarray(len(groups), "<u8", packed, byte_offset, (bits + 8,))
        lane_view |= groups[:, lane].astype(np.uint64) << shift
    return packed[:, :bits].tobytes()[: (len(token_ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    groups = np.empty((count // _IDS_PER_GROUP + 1, _IDS_PER_GROUP), TOKEN_ID_DTYPE)
    padded = packed + bytes(bits + 8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        groups[:, lane] = np.ndarray(
            len(groups), "<u8", padded, byte_offset, (bits,)
        ) >> shift & (2**bits - 1)
    return groups.ravel()[:count]


class TokenFileWriter:
    """Streams documents to a token file, buffering only the index and at most one partial block."""

    def __init__(self, stream: BinaryIO, bits: int, block_tokens: int = BLOCK_TOKENS):
        if block_tokens < 1 or block_tokens % _IDS_PER_GROUP:
            raise ValueError(f"a block holds a multiple of {_IDS_PER_GROUP} ids")
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._pending = np.zeros(0, TOKEN_ID_DTYPE)
        self._block_bytes, self._block_crcs = [], []
        self._doc_ids = [pa.array([], pa.int64())]
        self._doc_tokens = [np.zeros(0, np.int64)]
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
    ) -> None:
        # Copy the array, since a slice would keep its entire parent batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_tokens.append(np.diff(offsets))
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._pending, token_ids])
        aligned_length = len(token_ids) - len(token_ids) % self._block_tokens
        self._write_blocks(token_ids[:aligned_length])
        self._pending = token_ids[aligned_length:]

    def finish(self) -> None:
        self._write_blocks(self._pending)
        doc_ids = pa.concat_arrays(self._doc_ids)
        index = (
            lengths_to_offsets(self._block_bytes).astype("<u8"),
            np.array(self._block_crcs, "<u4"),
            lengths_to_offsets(np.concatenate(self._doc_tokens)).astype("<u8"),
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        for section in index:
            self._stream.write(section.tobytes())
        self._stream.write(
            _TRAILER.pack(
                self.n_docs,
                len(self._block_crcs),
                self._block_tokens,
                self._bits,
                MAGIC,
            )
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        packed = pack_bits(token_ids, self._bits)
        block_size = self._block_tokens * self._bits // 8
        blocks = [
            packed[start : start + block_size]
            for start in range(0, len(packed), block_size)
        ]
        self._block_bytes += map(len, blocks)
        self._block_crcs += map(zlib.crc32, blocks)
        self._stream.write(packed)


class TokenFileReader:
    """Random-access token file reader. Document n has id `doc_ids[n]` and starts at token offset `doc_offsets[n]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, index_end) if index_end > 0 else b""
        if not trailer.endswith(MAGIC):
            raise ValueError("not a token file, or not a finished one")
        n_docs, n_blocks, self._block_tokens, self.bits, _ = _TRAILER.unpack(trailer)
        sections = (
            ("<i8", n_blocks + 1),
            ("<u4", n_blocks),
            ("<i8", n_docs + 1),
            ("<i8", n_docs),
            ("?", n_docs),
        )
        offsets = lengths_to_offsets(
            [np.dtype(dtype).itemsize * count for dtype, count in sections]
        ).tolist()
        index = file.read_at(offsets[-1], index_end - offsets[-1])
        self._block_offsets, self._block_crcs, self.doc_offsets, doc_ids, is_null = (
            np.frombuffer(index, dtype, count, start)
            for (dtype, count), start in zip(sections, offsets, strict=False)
        )
        self.doc_ids = pa.array(doc_ids.copy(), mask=is_null)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the range [`start`, `stop`), verifying the checksum of each block read."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        start_block = start // self._block_tokens
        stop_block = -(-stop // self._block_tokens)
        offsets = (
            self._block_offsets[start_block : stop_block + 1]
            - self._block_offsets[start_block]
        ).tolist()
        packed = self._file.read_at(offsets[-1], int(self._block_offsets[start_block]))
        for block, start_byte, stop_byte in zip(
            range(start_block, stop_block), offsets, offsets[1:], strict=False
        ):
            if zlib.crc32(packed[start_byte:stop_byte]) != self._block_crcs[block]:
                raise ValueError(f"block {block} of a token file is damaged")
        base_offset = start_block * self._block_tokens
        return unpack_bits(packed, self.bits, stop - base_offset)[start - base_offset :]

    def document(self, doc_index: int) -> np.ndarray:
        return self.read(self.doc_offsets[doc_index], self.doc_offsets[doc_index + 1])
