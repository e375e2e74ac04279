"""Arrow and NumPy helpers for processing batches of texts inside a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_CHUNK_ROWS = 2**14
_CHUNK_BYTES = 4 * 2**20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``max_size``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop_by_size = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_size, side="right"
            )
        )
        stop = min(max(stop_by_size, start + 1), start + MAX_CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def text_runs(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, a few megabytes per slice, to bound memory usage."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks using the ``text_runs`` of one column."""
    return (
        batch[row_slice] for batch in batches for row_slice in text_runs(batch[column])
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build a binary column of raw bytes from flat numeric values and per-row lengths."""
    offsets_buffer = pa.array(values.itemsize * offsets(lengths), pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets_buffer, pa.py_buffer(values)]
    )


def numbers(column: pa.BinaryArray, dtype: np.dtype | type | str) -> np.ndarray:
    """Decode a ``to_binary_array`` column into a flat numeric array in row order, skipping null rows."""
    return np.frombuffer(
        pc.binary_join(to_list_array(column.fill_null(b""), [len(column)]), b"")[
            0
        ].as_py(),
        dtype,
    )


def serialize_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize consecutive token id sequences as a binary column of little-endian unsigned 32-bit integers."""
    return to_binary_array(ids.astype("<u4"), lengths)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


class WordBatch(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as indexes into the batch's vocabulary."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        prefix_sums = offsets(vocab_values.to_numpy(zero_copy_only=False)[self.ids])
        return np.diff(prefix_sums[offsets(self.lengths)])

    def window_hashes(self, width: int, n_windows: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of each text's first ``n_windows`` word windows, truncated at the end of the text."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        starts = offsets(self.lengths + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.lengths)] = word_hashes[self.ids]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes + padded[shift : shift + len(rolling_hashes)]
            ) * _GOLDEN_RATIO
        return rolling_hashes[concat_ranges(starts[:-1], n_windows)].view(np.int64)


def split_words(texts: pa.StringArray) -> WordBatch:
    """Split non-null texts into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


class TokenCache:
    """Caches token ids by word, so that a task encodes each distinct word once.

    The cache is cleared when it exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = 48 * 2**20
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.int32()))

    def _learn(self, words: pa.StringArray) -> list[pa.ListArray]:
        """Encode new words in chunks to limit live Python objects, and cache them without copying existing entries."""
        ids = [
            self._encode(words[chunk].to_numpy(zero_copy_only=False).tolist())
            for chunk in text_runs(words)
        ]
        if ids:
            self._words = pa.chunked_array([*self._words.chunks, words])
            self._ids = pa.chunked_array([*self._ids.chunks, *ids])
        return ids

    def ids_of(self, vocabulary: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each of the given distinct words. Cache misses are encoded in sorted order."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        vocab_indexes = pc.index_in(self._words, vocabulary)
        hit_indexes = vocab_indexes.drop_null().to_numpy()
        cached_ids = self._ids.filter(vocab_indexes.is_valid())
        miss_indexes = np.delete(np.arange(len(vocabulary)), hit_indexes)
        miss_indexes = miss_indexes[
            pc.sort_indices(vocabulary.take(miss_indexes)).to_numpy()
        ]
        ids = pa.chunked_array(
            [*cached_ids.chunks, *self._learn(vocabulary.take(miss_indexes))],
            cached_ids.type,
        )
        inverse_order = np.empty(len(vocabulary), np.int64)
        inverse_order[np.concatenate([hit_indexes, miss_indexes])] = np.arange(
            len(vocabulary)
        )
        return ids.combine_chunks().take(inverse_order)

    def encode(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words in order, and the token count of each text."""
        # Arrow's pool retains the memory freed after splitting the texts; release it for Python and the encoder.
        pa.default_memory_pool().release_unused()
        vocab_token_ids = self.ids_of(words.vocabulary)
        return vocab_token_ids.take(words.ids).flatten().to_numpy(), words.total(
            vocab_token_ids.value_lengths()
        )
