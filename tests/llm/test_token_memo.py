"""Test token cache correctness and memory usage, using synthetic words whose bytes serve as token IDs."""

import random

import pyarrow as pa
import pytest

from titlemart.llm import arrays


def _encode_as_bytes(words):
    return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))


@pytest.mark.parametrize("max_bytes", [0, 2000, 2**20])
def test_results_are_independent_of_cache_state(max_bytes):
    cache = arrays.TokenCache(_encode_as_bytes, max_bytes)
    rng = random.Random(1)
    for n_words in (0, 40, 0, 1, 90, 200, 200, 7):
        words = [f"é{i}" for i in rng.sample(range(200), n_words)]
        assert cache.ids_of(pa.array(words, pa.string())) == _encode_as_bytes(words)


def test_cache_misses_are_encoded_once_in_bounded_batches():
    batch_sizes = []
    words = [f"w{i}" for i in range(50_000)]
    cache = arrays.TokenCache(
        lambda batch: batch_sizes.append(len(batch)) or _encode_as_bytes(batch)
    )
    for lookup_words in (words[:40_000], words):
        assert cache.ids_of(pa.array(lookup_words)) == _encode_as_bytes(lookup_words)
    assert sum(batch_sizes) == len(words) and max(batch_sizes) <= arrays.MAX_CHUNK_ROWS


def test_cache_insert_does_not_copy_existing_entries():
    cache = arrays.TokenCache(_encode_as_bytes)
    pool = pa.default_memory_pool()
    cached_bytes = cache.ids_of(pa.array([f"{i:0100}" for i in range(10_000)])).nbytes
    allocated_before = pool.total_bytes_allocated()
    assert cache.ids_of(pa.array(["new"])) == _encode_as_bytes(["new"])
    assert pool.total_bytes_allocated() - allocated_before < cached_bytes / 10
