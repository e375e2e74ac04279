"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm.jaccard import drop_near_duplicates, jaccard_groups
from titlemart.llm.prefix_filter import choose_prefixes
from titlemart.llm.shingles import SharedShingles


def _brute_force_groups(rows, threshold=0.8, width=5):
    def extract_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    sets = [extract_shingles(text) for _, text in rows]
    ratio = Fraction(str(threshold))
    neighbors = [
        {j for j, b in enumerate(sets) if a and len(a & b) >= ratio * len(a | b)} - {i}
        for i, a in enumerate(sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while (
            frontier := set().union(*(neighbors[node] for node in component))
            - component
        ):
            component |= frontier
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(sets[index]), min(ids, default=None), len(neighbors[index])


def _run_jaccard_groups(spark, rows, **options):
    groups_df = jaccard_groups(corpora.documents(spark, rows), **options)
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def _generate_near_duplicates(n_texts):
    """Generate rows by repeatedly making small edits to a few base texts, so similarities straddle any threshold."""
    rng = random.Random(0)
    footer = corpora.generate_text(99, 12).split()
    texts = [
        corpora.generate_text(seed, 20 + 25 * seed).split() + footer
        for seed in range(6)
    ]
    while len(texts) < n_texts:
        words = list(rng.choice([texts[5], rng.choice(texts)]))
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 3)] = (
            corpora.generate_text(len(texts), rng.randint(0, 3)).upper().split()
        )
        texts.append(words)
    return list(zip(rng.sample(range(1000), n_texts), map(" ".join, texts)))


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.93, 2)])
def test_finds_each_similar_pair_once_across_block_slices(
    spark, as_on_a_cluster, threshold, width
):
    rows = _generate_near_duplicates(220)
    groups_df = _run_jaccard_groups(
        spark, rows, threshold=threshold, width=width, sets_per_slice=25
    )
    assert_same_rows(groups_df, _brute_force_groups(rows, threshold, width))


def test_groups_match_brute_force_without_link_counting(spark):
    rows = _generate_near_duplicates(220)
    groups_df = jaccard_groups(
        corpora.documents(spark, rows),
        threshold=0.9,
        count_links=False,
        sets_per_slice=3,
    )
    expected = [row[:3] for row in _brute_force_groups(rows, threshold=0.9)]
    assert_same_rows(groups_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_texts_with_unique_suffixes_match_only_if_suffixes_are_short(spark):
    def make_row(doc_id, seed, n_unique):
        return doc_id, " ".join(
            [
                corpora.generate_text(seed, 44),
                *(f"{doc_id}-{i}" for i in range(n_unique)),
            ]
        )

    rows = [
        make_row(10 * seed + variant, seed, n_unique)
        for seed, n_unique in enumerate([5, 6, 6])
        for variant in range(3)
    ]
    expected = list(_brute_force_groups([*rows, make_row(30, 2, 0)]))
    assert [row[2] for row in expected] == [0, 0, 0, 10, 11, 12, 20, 20, 20, 20]
    assert_same_rows(_run_jaccard_groups(spark, [*rows, make_row(30, 2, 0)]), expected)


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    words = corpora.generate_text(3, 14).split()
    boundary_rows = [
        (20 + n_removed, " ".join(words[: 14 - n_removed])) for n_removed in (0, 2, 5)
    ]
    rows = [
        *corpora.make_edge_case_rows(),
        *boundary_rows,
        (30, "ONE"),
        (31, corpora.generate_text(7)),
        (32, "É"),
        (33, "é"),
    ]
    rows.append((34, f"A very long text again: {dict(rows)[9]}"))
    expected = list(_brute_force_groups(rows))
    assert (22, 8, 20, 1) in expected
    assert_same_rows(_run_jaccard_groups(spark, rows), expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.documents(
        spark,
        [
            *rows,
            (40, corpora.generate_text(7) + " more"),
            (41, corpora.generate_text(6) + " more"),
        ],
    )
    expected = [*rows[:5], rows[6], *rows[8:], (40, corpora.generate_text(7) + " more")]
    assert_same_rows(drop_near_duplicates(docs), corpora.documents(spark, expected))


def test_extends_prefix_only_while_cheaper_than_verification():
    cheap_tail = 100 * [50]
    costly_tail = 21 * [2] + 79 * [100_000]
    frequencies = np.array(cheap_tail + costly_tail + 79 * [2])
    text_metadata = pa.table(
        {"text_key": [b"a", b"b", b"c"], "n_shingles": [100, 100, 100]}
    )
    row_ids = np.repeat([0, 1, 2], [100, 100, 79])
    prefixes = choose_prefixes(
        SharedShingles(text_metadata, row_ids, np.arange(len(row_ids)), frequencies),
        Fraction(4, 5),
    )
    assert prefixes["basic_prefix"].to_pylist() == [21, 21, 0]
    assert prefixes["n_matches"].to_pylist() == [8, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpora.documents(spark, [])).isEmpty()
