"""Byte-level byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields
the same two tokens. Each prefix therefore has exactly one valid last token: the one that forms a valid pair with the
last token of the preceding prefix. A table of these tokens encodes every prefix and can be built in linear time.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from titlemart.llm import arrays
from titlemart.llm.frames import select_id_and_text
from titlemart.llm.pieces import RegexSplitter
from titlemart.operators.sizing import repartition_if_small

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 2**18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks also serve as token ids."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it can't encode every text"
        )
    return ranks


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into (doc_id, n_tokens, ids) without a shuffle. Ids are packed as little-endian uint32.

    Each match of ``pattern`` is encoded separately, with no special tokens. ``round_trip`` adds a ``decoded`` column
    with the ids decoded back to bytes. Null or empty text yields no tokens, and text is never truncated. Null ids,
    duplicate ids and duplicate rows pass through, and empty input gives empty output. Other columns are ignored.
    Letter and digit classes follow the Unicode version supported by the ``tokenizers`` library.
    """
    splitter = RegexSplitter(pattern)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks)
        cache = arrays.TokenCache(vocabulary.encode_pieces)
        for chunk in arrays.chunks(batches):
            ids, lengths = cache.encode(splitter.split(chunk["text"]))
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "ids": arrays.serialize_token_ids(ids, lengths),
            }
            if round_trip:
                columns["decoded"] = vocabulary.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return select_id_and_text(repartition_if_small(docs)).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode (doc_id, ids) into (doc_id, decoded). Null ids yield empty bytes; an out-of-vocabulary id fails the job.

    The result is binary because an arbitrary token sequence may end in the middle of a multi-byte character.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks)
        for chunk in arrays.chunks(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "decoded": vocabulary.decode(chunk["ids"])}
            )

    return encoded.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
        decode_batches, "doc_id bigint, decoded binary"
    )


def _is_valid_token_pair(
    ranks: Mapping[bytes, int], tokens: Mapping[int, bytes], left: int, right: int
) -> bool:
    """Return whether applying BPE merges to two tokens' bytes, lowest rank first, reproduces the same two tokens."""
    pair = [token for token in (tokens[left], tokens[right]) if token]
    parts = [bytes([byte]) for byte in chain(*pair)]
    while merges := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts == pair


class Vocabulary:
    """A BPE vocabulary of ranked tokens, with a cached validity check for adjacent token pairs."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {_NO_TOKEN: b""} | {rank: token for token, rank in ranks.items()}
        self.longest_token = max(map(len, ranks))
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, ranks, self.tokens)
        )
        self._by_id = pa.array(
            [self.tokens.get(rank) for rank in range(max(self.tokens) + 1)], pa.binary()
        )

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Encode each piece as token ids. A piece in the vocabulary maps to its token, even if no merges produce it.

        Pieces are processed in sorted order to reuse the table entries for the prefix shared with the previous piece.
        """
        table, ids_by_piece = PrefixTable(self), {}
        for piece in sorted(pieces):
            data = piece.encode()
            if data in self.ranks:
                ids_by_piece[piece] = [self.ranks[data]]
            else:
                table.change_to(data)
                ids_by_piece[piece] = table.ids()
        return pa.array([ids_by_piece[piece] for piece in pieces], pa.list_(pa.int32()))

    def decode(self, ids: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each row's token ids to bytes."""
        ids = ids.fill_null(b"")
        tokens = self._by_id.take(arrays.numbers(ids, "<u4"))
        if tokens.null_count:
            raise IndexError("Some ids are not in the vocabulary")
        return pc.binary_join(
            arrays.to_list_array(tokens, pc.binary_length(ids).to_numpy() // 4), b""
        )


class PrefixTable:
    """Dynamic programming table of the last token of each prefix of a piece, updated incrementally on append or edit."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._data = b""
        self._last = [_NO_TOKEN]

    def ids(self, n_bytes: int | None = None) -> list[int]:
        """Return the token ids for the first ``n_bytes`` (all by default) by backtracking through the table."""
        end = len(self._data) if n_bytes is None else n_bytes
        last_ids = self._last
        tokens = self._vocabulary.tokens
        ids = []
        while end:
            ids.append(last_ids[end])
            end -= len(tokens[last_ids[end]])
        return ids[::-1]

    def append(self, suffix: bytes) -> None:
        """Append bytes, computing only the new table entries."""
        self._data += suffix
        self._fill(len(self._data))

    def change_to(self, data: bytes) -> None:
        """Replace the current bytes with ``data``, reusing the entries for their common prefix."""
        prefix_len = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_len += 1
        self._data = data
        del self._last[prefix_len + 1 :]
        self._fill(len(data))

    def replace(self, start: int, stop: int, replacement: bytes) -> int:
        """Replace the bytes in ``start:stop`` and return the number of entries recomputed.

        An entry depends only on the preceding bytes and entries within the maximum token length. Once that many
        consecutive entries after the edit are unchanged, all remaining entries are reused.
        """
        old_tail = self._last[stop:]
        edit_end = start + len(replacement)
        max_token_len = self._vocabulary.longest_token
        self._data = self._data[:start] + replacement + self._data[stop:]
        del self._last[start + 1 :]
        for offset in range(max_token_len, len(old_tail), max_token_len):
            self._fill(edit_end + offset)
            if (
                self._last[-max_token_len:]
                == old_tail[offset + 1 - max_token_len : offset + 1]
            ):
                self._last += old_tail[offset + 1 :]
                return len(replacement) + offset
        self._fill(len(self._data))
        return len(self._data) - start

    def _fill(self, n_bytes: int) -> None:
        data, last_ids = self._data, self._last
        get_rank = self._vocabulary.ranks.get
        is_valid_pair = self._vocabulary.may_follow
        for end in range(len(last_ids), n_bytes + 1):
            for start in range(end - 1, -1, -1):
                token_id = get_rank(data[start:end])
                if token_id is not None and is_valid_pair(last_ids[start], token_id):
                    last_ids.append(token_id)
                    break
