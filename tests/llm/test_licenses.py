"""Tests for license scanning: exact phrases, edited notices and edge-case rows."""

import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from titlemart.llm import queries
from titlemart.llm.license_templates import NOTICES, Template
from titlemart.llm.licenses import WORD, scan_licenses

_MIT_WORDS = re.findall(WORD, NOTICES[0].text.lower())


def _scan_spans(spark, texts, **options):
    results = sorted(
        scan_licenses(corpora.documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [
            (span.label, span.first_word, span.last_word, span.score)
            for span in row.spans
        ]
        for row in results
    ]


def test_detects_exact_edited_truncated_and_repeated_notices(spark):
    n = len(_MIT_WORDS)
    # Deliberately corrupt the notice with two word insertions, one deletion and one substitution.
    edited = [
        *_MIT_WORDS[:10],
        "kindly",
        "so",
        *_MIT_WORDS[10:25],
        *_MIT_WORDS[26:38],
        "alter",
        *_MIT_WORDS[39:],
    ]
    shuffled = [
        word for start in range(n - 5, -1, -5) for word in _MIT_WORDS[start : start + 5]
    ]
    texts = [
        f"{corpora.generate_text(1, 7)} {' '.join(words)} {corpora.generate_text(2)}"
        for words in (_MIT_WORDS, edited, 2 * _MIT_WORDS)
    ]
    assert _scan_spans(
        spark,
        [
            *texts,
            " ".join(_MIT_WORDS[3:-2]),
            " ".join(_MIT_WORDS[:15]),
            " ".join(shuffled),
        ],
    ) == [
        [("mit", 7, 6 + n, 1.0)],
        [("mit", 7, 7 + n, (n - 3) / (n + 1))],
        [("mit", 7, 6 + n, 1.0), ("mit", 7 + n, 6 + 2 * n, 1.0)],
        [("mit", 0, n - 6, (n - 5) / n)],
        [],
        [],
    ]


def test_matching_text_with_many_insertions_requires_merged_diagonals(spark):
    words = [f"w{i}" for i in range(40)]
    text = " ".join(word + " extra" * (i % 8 == 7) for i, word in enumerate(words))
    templates = [Template("own", " ".join(words), 0.8)]
    assert _scan_spans(spark, [text], templates=templates) == [
        [("own", 0, 43, 40 / 44)]
    ]
    assert _scan_spans(spark, [text], templates=templates, max_shift=0) == [[]]


def test_query_counts_all_mentions_in_edge_case_rows(spark, tmp_path):
    mentions = [
        (20, "MIT-License mit license,mit\nlicense"),
        (
            20,
            "general public general public License. All rights reserved; Apache_license",
        ),
        (21, "mit licenses, MİT license, mit license, public license, mit"),
        (22, corpora.generate_text(1, 30_000) + " mit license"),
    ]
    rows = [*corpora.make_edge_case_rows(), *mentions, mentions[0]]
    input_dir = corpora.write_table(
        spark, tmp_path, "documents", rows, "doc_id bigint, text string"
    )
    expected = [
        *2 * [(20, 6, 3, 0, 4, "mit", "mit", 1.0)],
        (20, 10, 2, 2, 8, "apache,gpl", "apache,gpl,proprietary", 1.0),
        (21, 8, 0, None, None, "", "", 0.0),
        (22, 30_002, 1, 30_000, 30_000, "mit", "mit", 1.0),
    ]
    for doc_id, text in corpora.make_edge_case_rows():
        expected.append(
            (
                doc_id,
                len(re.findall(WORD, (text or "").lower())),
                0,
                None,
                None,
                "",
                "",
                0.0,
            )
        )
    assert_same_rows(queries.license_scan(spark, input_dir).drop("spans"), expected)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs_or_cross_joins(spark):
    assert scan_licenses(corpora.documents(spark, [])).isEmpty()
    plan = (
        scan_licenses(corpora.documents(spark, [(1, "x")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(corpora.documents(spark, []), [Template("none", "...")])
