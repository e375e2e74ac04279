"""Tests for prefix-table byte-pair encoding, using tiktoken as the reference."""

import hashlib
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm import bpe, queries

_SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
_TEXT_STRATEGY = st.text("aehnrt ", max_size=40)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.get_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return bpe.Vocabulary(ranks)


def _make_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_prefix_table(vocabulary, data):
    table = bpe.PrefixTable(vocabulary)
    table.append(data)
    return table


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks):
    rows = corpora.make_edge_case_rows()
    encode = _make_tiktoken_encoder(ranks)
    encoded_df = bpe.encode_documents(corpora.documents(spark, rows), ranks)
    expected = [(doc_id, encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        encoded_df, [(doc_id, len(ids), _pack_ids(ids)) for doc_id, ids in expected]
    )
    assert_same_rows(
        bpe.decode_documents(encoded_df, ranks),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )


def test_round_trip_query_returns_expected_digests(spark, supplied_dir, ranks):
    def compute_digests(text):
        ids = encode(text)
        return (
            len(ids),
            hashlib.sha256(_pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    encode = _make_tiktoken_encoder(ranks)
    docs = spark.read.parquet(f"{supplied_dir}/documents.parquet").collect()
    assert_same_rows(
        queries.bpe_round_trip(spark, supplied_dir),
        [(doc.doc_id, *compute_digests(doc.text)) for doc in docs],
    )


def test_letters_and_digits_match_tiktoken_across_unicode_versions(spark, ranks):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned_in_python = [
        char for char in characters if unicodedata.category(char) == "Cn"
    ]
    texts = [
        " ".join(f"{char}'s {char}..." for char in subset)
        for subset in (characters[::50], unassigned_in_python)
    ]
    encoded_df = bpe.encode_documents(corpora.documents(spark, enumerate(texts)), ranks)
    assert_same_rows(
        encoded_df.select("ids"),
        [(_pack_ids(ids),) for ids in map(_make_tiktoken_encoder(ranks), texts)],
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        bpe.encode_documents(
            corpora.documents(spark, []), ranks, round_trip=True
        ).collect()
        == []
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=1)),
)
def test_arbitrary_ranks_match_tiktoken_even_if_unreachable_by_training(tokens, pieces):
    ranks = _SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    assert bpe.Vocabulary(ranks).encode_pieces(pieces).to_pylist() == list(
        map(_make_tiktoken_encoder(ranks, ".+"), pieces)
    )


@settings(deadline=None, max_examples=50)
@given(_TEXT_STRATEGY, _TEXT_STRATEGY)
def test_append_matches_full_encoding_and_preserves_prefixes(
    vocabulary, prefix, suffix
):
    table = _build_prefix_table(vocabulary, prefix.encode())
    table.append(suffix.encode())
    assert (
        table.ids() == _build_prefix_table(vocabulary, (prefix + suffix).encode()).ids()
    )
    assert (
        table.ids(len(prefix)) == _build_prefix_table(vocabulary, prefix.encode()).ids()
    )


@settings(deadline=None, max_examples=50)
@given(_TEXT_STRATEGY, _TEXT_STRATEGY, _TEXT_STRATEGY, _TEXT_STRATEGY)
def test_replace_matches_full_encoding(vocabulary, prefix, old, new, suffix):
    table = _build_prefix_table(vocabulary, (prefix + old + 9 * suffix).encode())
    table.replace(len(prefix), len(prefix + old), new.encode())
    assert (
        table.ids()
        == _build_prefix_table(vocabulary, (prefix + new + 9 * suffix).encode()).ids()
    )


def test_replace_recomputes_only_nearby_positions(vocabulary):
    assert (
        _build_prefix_table(
            vocabulary, corpora.generate_text(1, 2000).encode()
        ).replace(500, 503, b"edited")
        < 150
    )


def test_decode_rejects_unknown_token_id():
    with pytest.raises(IndexError):
        bpe.Vocabulary(_SINGLE_BYTE_RANKS | {b"ab": 300}).decode(
            pa.array([_pack_ids([299])])
        )
