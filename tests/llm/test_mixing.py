"""Tests for temperature-based source mixing: exponent solving, token budgets and sample order."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm import queries
from titlemart.llm.mixing import MixTarget, mix_sources, solve_exponent

_COLUMNS = "doc_id bigint, text string, source string"
_SIZES = np.array([100.0, 1000.0, 50_000.0])
_N_SOURCES = np.array([2.0, 1.0, 1.0])
_SOURCES = 900 * ["web"] + 80 * ["books"] + 20 * [None]
_ROWS = [
    (doc_id, corpora.generate_text(doc_id, 5 + doc_id % 16), source)
    for doc_id, source in enumerate(_SOURCES)
]


def _weights(exponent):
    unnormalized = _SIZES.repeat(_N_SOURCES.astype(int)) ** exponent
    return unnormalized / unnormalized.sum()


def test_exponent_meets_entropy_target_unless_limited_by_max_epochs():
    weights = _weights(
        solve_exponent(_SIZES, _N_SOURCES, MixTarget(entropy=0.8, max_epochs=1000))
    )
    assert -weights @ np.log(weights) == pytest.approx(0.8 * math.log(4))
    capped_weights = _weights(
        solve_exponent(
            _SIZES, _N_SOURCES, MixTarget(entropy=1, max_epochs=3, n_tokens=20_000)
        )
    )
    assert capped_weights[0] * 20_000 == pytest.approx(3 * 100)
    assert solve_exponent(_SIZES, _N_SOURCES, MixTarget(entropy=0)) == 1


def test_rejects_token_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        solve_exponent(_SIZES, _N_SOURCES, MixTarget(max_epochs=2, n_tokens=200_000))


def test_fills_source_budgets_evenly_regardless_of_partitioning(spark, as_on_a_cluster):
    docs = corpora.documents(spark, _ROWS, _COLUMNS)
    target = MixTarget(entropy=0.9, max_epochs=3.5, n_tokens=9000)
    mixture = mix_sources(docs, target, block_tokens=100)
    samples = mixture.documents.orderBy("block_position", "draw").collect()
    assert 0 < mixture.exponent < 1
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)

    sample_counts = Counter(row.doc_id for row in samples)
    for source in mixture.sources.collect():
        counts_in_source = [
            sample_counts[doc_id] for doc_id, _, name in _ROWS if name == source.source
        ]
        assert (
            max(counts_in_source) - min(counts_in_source) <= 1
            and source.budget <= 3.5 * source.n_tokens + 1
        )
        assert sum(
            row.n_tokens for row in samples if row.source == source.source
        ) == pytest.approx(source.budget, abs=10)
        first_half_tokens = sum(
            row.n_tokens
            for row in samples[: len(samples) // 2]
            if row.source == source.source
        )
        assert first_half_tokens == pytest.approx(source.budget / 2, rel=0.2)

    books_by_epoch = [
        [row.doc_id for row in samples if (row.source, row.epoch) == ("books", epoch)]
        for epoch in (0, 1)
    ]
    assert (
        books_by_epoch[1]
        and books_by_epoch[1] != books_by_epoch[0][: len(books_by_epoch[1])]
    )
    assert_same_rows(
        mix_sources(docs.repartition(3), target, block_tokens=100).documents,
        map(tuple, samples),
    )


def test_query_weights_match_exponent_grid_search(spark, tmp_path):
    names = ["web", "books", None]
    sizes = np.array(
        [
            sum(len(text.split()) for _, text, source in _ROWS if source == name)
            for name in names
        ]
    )
    candidates = [
        sizes**exponent / (sizes**exponent).sum()
        for exponent in np.linspace(1, 0, 10_001)
    ]
    feasible = [
        weights for weights in candidates if (weights * sizes.sum() <= 4 * sizes).all()
    ]
    best = next(
        (
            weights
            for weights in feasible
            if -weights @ np.log(weights) >= 0.95 * math.log(3)
        ),
        feasible[-1],
    )

    mixed_df = queries.temperature_mix(
        spark, corpora.write_table(spark, tmp_path, "documents", _ROWS, _COLUMNS)
    )
    tokens_by_source = dict(mixed_df.groupBy("source").sum("n_tokens").collect())
    assert [tokens_by_source[name] for name in names] == pytest.approx(
        best * sizes.sum(), abs=11
    )


def test_single_source_samples_each_non_blank_edge_case_row_once(spark):
    rows = [(*row, None) for row in corpora.make_edge_case_rows()]
    mixed_df = mix_sources(corpora.documents(spark, rows, _COLUMNS)).documents
    expected = [
        (doc_id, text, 0, "block") for doc_id, text, _ in rows if text and text.strip()
    ]
    assert_same_rows(mixed_df.select("doc_id", "text", "epoch", "block"), expected)


def test_empty_input_returns_no_rows(spark):
    mixture = mix_sources(corpora.documents(spark, [], _COLUMNS))
    assert (
        mixture.exponent == 1
        and mixture.sources.isEmpty()
        and mixture.documents.isEmpty()
    )
