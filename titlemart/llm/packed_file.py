"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian::

    blocks     ids of ``bits`` bits each, least significant bit first; every block is byte-aligned
    offsets    per block, plus an end sentinel: the token offset and the byte offset, both int64
    documents  per document: its id as int64, a one-byte flag set if the id is non-null, and its token count as int64
    footer     the block and document counts as uint64, ``bits`` as uint32, and the four magic bytes ``TOK1``
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from titlemart.llm import arrays

_MAGIC = b"TOK1"
_FOOTER_FORMAT = "<QQI4s"
_BLOCK_DTYPE = np.dtype([("token", "<i8"), ("byte", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_BLOCK_TOKENS = 2**15


def required_bit_width(max_id: int) -> int:
    """Return the number of bits needed to represent ids up to and including ``max_id``."""
    if not 0 <= max_id < 2**32:
        raise ValueError("Token ids must fit an unsigned 32-bit integer")
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using ``bits`` bits each, padding the result to a byte boundary."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**bits:
        raise ValueError(f"Some ids don't fit {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n_ids: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ids starting at ``bit_offset``. Each is extracted from an eight-byte window at its first byte."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    positions = bit_offset + bits * np.arange(n_ids)
    return (windows[positions >> 3] >> (positions & 7).view(np.uint64)).astype(
        np.uint32
    ) & np.uint32(2**bits - 1)


class PackedWriter:
    """Streams documents to a file. Only the offsets and the document index are buffered until ``finish``."""

    def __init__(self, stream: BinaryIO, bits: int) -> None:
        self._stream = stream
        self._bits = bits
        self._blocks = [(0, 0)]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0).to_numpy(), has_id, lengths], _DOCUMENT_DTYPE
            )
        )
        for start in range(0, len(token_ids), _BLOCK_TOKENS):
            block = token_ids[start : start + _BLOCK_TOKENS]
            token_offset, byte_offset = self._blocks[-1]
            self._blocks.append(
                (
                    token_offset + len(block),
                    byte_offset + self._stream.write(pack(block, self._bits)),
                )
            )

    def finish(self) -> None:
        """Write the offsets, document index and footer. The reader rejects files without them."""
        documents = np.concatenate(self._documents)
        self._stream.write(
            np.array(self._blocks, _BLOCK_DTYPE).tobytes() + documents.tobytes()
        )
        self._stream.write(
            struct.pack(
                _FOOTER_FORMAT,
                len(self._blocks) - 1,
                len(documents),
                self._bits,
                _MAGIC,
            )
        )


class PackedReader:
    """Random-access reader for the tokens and documents in a packed file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(footer_size, max(0, file.size() - footer_size))
        if len(footer) < footer_size or not footer.endswith(_MAGIC):
            raise ValueError("This is not a finished token file")
        n_blocks, n_documents, self.bits, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_size = (
            n_blocks + 1
        ) * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        index = file.read_at(index_size, file.size() - footer_size - index_size)
        self._file = file
        self._blocks = np.frombuffer(index, _BLOCK_DTYPE, n_blocks + 1)
        documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=self._blocks.nbytes)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.lengths = documents["n_tokens"].copy()
        self.starts = arrays.offsets(self.lengths)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``start:stop``, reading only the required byte range."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"The file has no tokens {start}:{stop}")
        block_starts = self._blocks["token"]
        blocks = np.arange(
            np.searchsorted(block_starts, start, side="right") - 1,
            np.searchsorted(block_starts, stop),
        )
        if not len(blocks):
            return np.empty(0, np.uint32)
        read_starts = np.maximum(block_starts[blocks], start)
        counts = np.minimum(block_starts[blocks + 1], stop) - read_starts
        bit_offsets = (
            8 * self._blocks["byte"][blocks]
            + (read_starts - block_starts[blocks]) * self.bits
        )
        byte_starts = bit_offsets // 8
        byte_ends = (bit_offsets + counts * self.bits + 7) // 8
        data = self._file.read_at(
            int(byte_ends[-1] - byte_starts[0]), int(byte_starts[0])
        )
        parts = zip(
            byte_starts - byte_starts[0],
            byte_ends - byte_starts[0],
            counts,
            bit_offsets % 8,
        )
        return np.concatenate(
            [
                unpack(data[low:high], self.bits, count, bit)
                for low, high, count, bit in parts
            ]
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.tokens(self.starts[index], self.starts[index + 1])
