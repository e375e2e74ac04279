"""Tests for template-based detection and removal of boilerplate lines."""

import random
import re
from collections import Counter, defaultdict

from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.measuring import collect_with_shuffle_bytes
from titlemart.llm import queries
from titlemart.llm.frames import stored
from titlemart.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_boilerplate,
)

_NAMES = ["ana", "bo", "cyd", "dee", "eli", "fay"]


def _make_page_lines(seed):
    return [
        f"Posted by {_NAMES[seed]} in the forum of the {_NAMES[-seed]}-club on {seed + 1}.5.2020",
        corpora.generate_text(seed),
        "",
        f"Page  {seed} of 10\r",
        "Read more",
        f"{seed} 2 3 4",
        f"Posted by {corpora.generate_text(seed + 50, 9)}",
    ]


def _run_drop_template_lines(spark, rows, **options):
    return drop_template_lines(corpora.documents(spark, rows), **options).select(
        "doc_id", "text", "n_dropped_lines"
    )


def _mask_line(line):
    tokens = tuple(re.findall(r"\S+", line, re.ASCII))
    if len(tokens) >= 3:
        tokens = tuple(
            "<#>" if re.search("[0-9]", token) else token for token in tokens
        )
    return tokens if any(map(str.isalpha, "".join(tokens))) else None


def _reference_templates(texts_by_pattern):
    """Map each masked line pattern to its template by clustering locally with the default ``TemplateTree`` settings."""
    clusters = defaultdict(list)
    best = {pattern: (0, " ".join(pattern)) for pattern in texts_by_pattern}
    for pattern in texts_by_pattern:
        bounds = [2 + (len(pattern) - 2) * segment // 3 for segment in range(4)]
        for segment in range(3):
            clusters[
                len(pattern),
                pattern[:2],
                segment,
                pattern[bounds[segment] : bounds[segment + 1]],
            ].append(pattern)
    for patterns in clusters.values():
        support = sum(len(texts_by_pattern[pattern]) for pattern in patterns)
        top_tokens = [Counter(column).most_common(1)[0] for column in zip(*patterns)]
        template = [
            token if 2 * count > len(patterns) else "<*>" for token, count in top_tokens
        ]
        for pattern in patterns if len(patterns) > 1 and support >= 5 else []:
            if sum(map(str.__eq__, pattern, template)) >= max(0.7 * len(pattern), 3):
                best[pattern] = max(best[pattern], (support, " ".join(template)))
    return {pattern: template for pattern, (_, template) in best.items()}


def _reference_drop_template_lines(rows):
    texts_by_pattern = defaultdict(set)
    texts_by_template = defaultdict(set)
    for _, text in rows:
        for pattern in filter(None, map(_mask_line, (text or "").split("\n"))):
            texts_by_pattern[pattern].add(text)
    template_by_pattern = _reference_templates(texts_by_pattern)
    for pattern, texts in texts_by_pattern.items():
        texts_by_template[template_by_pattern[pattern]] |= texts
    short_line_min_support = max(
        10, min(len({text or "" for _, text in rows}) / 100, 50)
    )

    def should_keep(line, doc_text):
        pattern = _mask_line(line) or ()
        texts = texts_by_template[template_by_pattern.get(pattern)]
        min_support = (
            short_line_min_support
            if len(pattern) < 3 and len(" ".join(pattern).encode()) < 24
            else 5
        )
        return (
            len(texts) < min_support
            or doc_text == min(row for row in rows if row[1] in texts)[1]
        )

    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [line for line in lines if should_keep(line, text)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_query_matches_reference_on_randomized_lines(spark, tmp_path):
    def generate_line():
        template_id = rng.randrange(25)
        words = corpora.generate_text(template_id, 2 + template_id % 11).split()
        return " ".join(
            word if rng.random() < 0.8 else rng.choice([*_NAMES, "7", "v2", "\t"])
            for word in words
        )

    rng = random.Random(0)
    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(4)))
        for doc_id in range(100, 200)
    ] + corpora.make_edge_case_rows()
    expected = list(_reference_drop_template_lines(rows))
    assert 100 < sum(row[3] for row in expected) < 300
    input_dir = corpora.write_table(
        spark, tmp_path, "documents", rows, "doc_id bigint, text string"
    )
    assert_same_rows(queries.template_line_dedup(spark, input_dir), expected)


def test_replaces_variable_fields_with_wildcards(spark):
    docs = corpora.documents(
        spark, [(seed, "\n".join(_make_page_lines(seed))) for seed in range(6)]
    )
    assert_same_rows(
        find_boilerplate(docs).templates.select("template", "n_texts"),
        [("Posted by <*> in the forum of the <*> on <#>", 6), ("Page <#> of <#>", 6)],
    )


def test_keeps_recurring_lines_only_in_first_text(spark, as_on_a_cluster):
    pages = {seed: _make_page_lines(seed) for seed in range(6)}
    rows = [(seed, "\n".join(lines)) for seed, lines in pages.items()]
    expected = [
        (seed, "\n".join(pages[seed][1:3] + pages[seed][4:]), 2) for seed in range(1, 6)
    ]
    duplicates = [(None, rows[0][1]), rows[5]]
    assert_same_rows(
        _run_drop_template_lines(spark, rows + duplicates),
        [(*rows[0], 0), (*duplicates[0], 0), *expected, expected[-1]],
    )


def test_drops_one_or_two_token_lines_only_on_exact_match(spark, as_on_a_cluster):
    # The footers and the URL are synthetic test data.
    footer_counts = {
        "Read more": 10,
        "Privacy  Policy\r": 30,
        "版权所有2020年保留一切权利": 5,
        "https://news.test/terms/v2": 5,
    }
    rows, expected = [], []
    for seed in range(30):
        body = [
            corpora.generate_text(seed),
            f"Chapter {seed}",
            f"https://news.test/story/{seed}",
            "42",
            *["And."] * (seed < 9),
        ]
        footer = [line for line, n_texts in footer_counts.items() if seed < n_texts]
        rows.append((seed, "\n".join(body + footer)))
        expected.append((seed, "\n".join(body), len(footer)) if seed else (*rows[0], 0))
    assert_same_rows(_run_drop_template_lines(spark, rows), expected)


def test_short_line_min_support_scales_with_corpus_size_up_to_cap(spark):
    footers = ["Read more"] * 50 + ["And."] * 49 + [""] * 6000
    docs = corpora.documents(
        spark,
        [(doc_id, f"{doc_id}\n{footer}") for doc_id, footer in enumerate(footers)],
    )
    assert_same_rows(
        find_boilerplate(docs).templates.select("template", "n_texts"),
        [("Read more", 50)],
    )


def test_keeps_long_shared_passage_only_in_first_text(spark, as_on_a_cluster):
    long_passage = corpora.generate_text(70, 51)
    short_passage = corpora.generate_text(71, 50)
    duplicated = corpora.generate_text(72, 80)
    bodies = [
        f"{short_passage}\nTotals {' '.join(map(str, range(seed, seed + 60)))}"
        for seed in range(2)
    ]
    rows = [
        (0, f"{bodies[0]}\n{long_passage}"),
        (2, f"{duplicated}\n{duplicated}"),
        (3, f"{duplicated}\n{duplicated}"),
    ]
    cleaned_df = _run_drop_template_lines(
        spark, [*rows, (1, f"{long_passage}\r\n{bodies[1]}")]
    )
    assert_same_rows(cleaned_df, [*((*row, 0) for row in rows), (1, bodies[1], 1)])


def test_texts_and_lines_without_boilerplate_are_not_shuffled(spark, as_on_a_cluster):
    bodies = {
        doc_id: f"Posted by {corpora.generate_incompressible_text(doc_id, 6)}"
        for doc_id in range(600)
    }
    footer = "\nPosted by the editors of our weekly letter"
    rows = [(doc_id, body + footer * (doc_id < 10)) for doc_id, body in bodies.items()]
    docs = stored(
        corpora.documents(spark, rows).select("doc_id", "text").repartition(8)
    )
    cleaned_rows, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: drop_template_lines(docs).select("doc_id", "text")
    )
    assert_same_rows(cleaned_rows, (bodies | {0: bodies[0] + footer}).items())
    assert 0 < shuffle_bytes < sum(map(len, bodies.values())) / 4


def test_duplicate_texts_and_repeats_within_a_text_count_once(spark):
    rows = [
        *((doc_id, "the very same line") for doc_id in range(9)),
        (9, "the very same line\n" * 9),
    ]
    assert_same_rows(_run_drop_template_lines(spark, rows), [(*row, 0) for row in rows])
    cleaned_df = _run_drop_template_lines(
        spark, rows, tree=TemplateTree(min_texts=2), keep_first=False
    )
    assert_same_rows(
        cleaned_df, [*((doc_id, "", 1) for doc_id in range(9)), (9, "", 9)]
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = corpora.documents(spark, corpora.make_edge_case_rows())
    cleaned_df = drop_template_lines(docs)
    assert cleaned_df.columns == [*docs.columns, "n_dropped_lines"]
    assert_same_rows(
        cleaned_df.drop("n_lines", "n_dropped_lines"), docs.drop("n_lines")
    )


def test_empty_input_returns_no_rows(spark):
    assert _run_drop_template_lines(spark, []).isEmpty()
