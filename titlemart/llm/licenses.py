"""License text detection by diagonal voting, using only built-in Spark functions.

Each word k-gram in a document is hashed and joined to its occurrences in the templates. A hit votes for its
diagonal: the word position where the template would start. An exact match puts all its votes on one diagonal. Each
inserted or deleted word shifts later votes to an adjacent diagonal, so nearby diagonals are merged. Each merged span
is then verified by its word-level edit distance from the template.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from titlemart.llm.frames import (
    ascii_lower,
    ensure_file_backed,
    select_id_and_text,
    literal_table,
)
from titlemart.llm.license_templates import TEMPLATES, Template
from titlemart.operators.sizing import repartition_if_small
from titlemart.operators.tabular import with_column_once

# Matches a word in lowercased text: digits, a-z and any non-ASCII character.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast, so their size is capped. Verification encodes each template word as one CJK ideograph.
_MAX_TOTAL_TEMPLATE_WORDS = 500_000
_MAX_WORDS_PER_TEMPLATE = 20_000
_FIRST_IDEOGRAPH = 0x4E00

_DOCUMENT_COLUMNS = ["row", "doc_id", "n_words"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 4,
    max_shift: int = 8,
    min_vote_ratio: float = 0.2,
) -> DataFrame:
    """Find license matches and return (doc_id, n_words, spans) for each row, with spans sorted by position.

    Each span has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index, its ``label``, its
    ``votes`` and a ``score`` (1 minus the normalized word edit distance). Diagonals up to ``max_shift`` words apart
    are merged unless the template requires an exact match. A span is verified only if its votes reach
    ``min_vote_ratio`` of the template's k-grams. For templates with fewer than k words, the k-gram size is the length
    of the shortest template. Matching ignores ASCII case and ASCII punctuation.

    Null or empty text yields no words or spans, and text is never truncated. Spans from different templates may
    overlap. Rows with null or duplicate ids each get their own result, and empty input gives empty output. Other
    columns are ignored.
    """
    lengths = [len(re.findall(WORD, template.text.lower())) for template in templates]
    if (
        not lengths
        or not 0 < min(lengths) <= max(lengths) <= _MAX_WORDS_PER_TEMPLATE
        or sum(lengths) > _MAX_TOTAL_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give templates of 1 to {_MAX_WORDS_PER_TEMPLATE} words, and {_MAX_TOTAL_TEMPLATE_WORDS} at most in all"
        )
    widths = sorted({k, min(k, *lengths)})
    template_df = _build_template_table(docs, templates, widths, max_shift)
    candidates = _merge_nearby_diagonals(
        _aggregate_diagonals(_find_kgram_hits(docs, template_df, widths))
    )
    spans = _verify_candidates(candidates, template_df, min_vote_ratio, max(lengths))
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list("span")).alias("spans"))
        .drop("row")
    )


def _build_template_table(
    docs: DataFrame,
    templates: Sequence[Template],
    widths: Sequence[int],
    max_shift: int,
) -> DataFrame:
    """Build a table of each template's words, k-gram ``width`` and ``margin`` (extra words allowed in a match)."""
    indexed_templates = ((index, *template) for index, template in enumerate(templates))
    template_df = literal_table(
        docs.sparkSession,
        indexed_templates,
        "template int, label string, text string, min_score double",
    )
    margin = ceil(size("words") * (1 / col("min_score") - 1)).cast("int")
    return template_df.withColumn("words", _words()).withColumns(
        {
            "width": when(size("words") >= widths[-1], widths[-1]).otherwise(widths[0]),
            "margin": margin,
            "max_shift": least(margin, lit(max_shift)),
        }
    )


def _words() -> Column:
    return regexp_extract_all(ascii_lower("text"), lit(WORD), 0)


def _hash_kgrams(start_col: str, widths: Sequence[int]) -> list[Column]:
    """For each width, hash the k-gram of ``words`` that begins at the position in ``start_col``."""
    return [
        xxhash64(lit(width), *(get("words", col(start_col) + i) for i in range(width)))
        for width in widths
    ]


def _find_kgram_hits(
    docs: DataFrame, template_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Find the k-grams each document shares with a template. Null-template rows are placeholders for the document.

    The first hit in each run carries the surrounding words as ``context``, to avoid shuffling or rereading the text.
    """
    gram_hash = coalesce(
        *(
            when(col("width") == w, gram)
            for w, gram in zip(widths, _hash_kgrams("offset", widths))
        )
    )
    template_grams = template_df.withColumn(
        "offset", explode(expr("sequence(0, size(words) - width)"))
    ).select(
        gram_hash.alias("gram"),
        "template",
        "offset",
        "margin",
        "max_shift",
        size("words").alias("length"),
        expr("get(words, offset - 1) AS word_before"),
    )
    # Assign row ids on a file scan so they stay deterministic across task retries.
    indexed_docs = ensure_file_backed(
        select_id_and_text(repartition_if_small(docs))
    ).withColumn("row", monotonically_increasing_id())
    positions = with_column_once(indexed_docs, "words", _words()).selectExpr(
        "*", "explode(sequence(-1, size(words) - 1)) AS at"
    )
    doc_grams = positions.withColumn(
        "gram", explode(array(*_hash_kgrams("at", widths)))
    )
    hits = doc_grams.join(broadcast(template_grams), "gram", "left").where(
        "template IS NOT NULL OR at = -1"
    )
    is_run_start = "offset = 0 OR NOT get(words, at - 1) <=> word_before"
    return hits.withColumn(
        "context_start", expr("greatest(0, at - offset - margin)")
    ).selectExpr(
        "row",
        "doc_id",
        "bigint(size(words)) AS n_words",
        "template",
        "max_shift",
        "at - offset AS diagonal",
        "at",
        "context_start",
        f"IF({is_run_start}, slice(words, context_start + 1, length + 2 * margin), NULL) AS context",
    )


def _aggregate_diagonals(hits: DataFrame) -> DataFrame:
    return hits.groupBy(
        *_DOCUMENT_COLUMNS, "template", "max_shift", "diagonal", "context_start"
    ).agg(
        count("*").alias("votes"),
        F.min("at").alias("first_hit"),
        F.max("at").alias("last_hit"),
        any_value("context", ignoreNulls=True).alias("context"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge each chain of nearby diagonals, keeping its first and last hits' diagonals and the top-voted context."""
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    starts_chain = col("diagonal") - lag("diagonal").over(window) > col("max_shift")
    flagged = diagonals.repartition("row").withColumn("is_apart", starts_chain)
    chains = flagged.withColumn("chain", count_if("is_apart").over(window))
    return chains.groupBy(*_DOCUMENT_COLUMNS, "template", "chain").agg(
        F.sum("votes").alias("votes"),
        F.min(struct("first_hit", "diagonal"))["diagonal"].alias("first_diagonal"),
        F.max(struct("last_hit", "diagonal"))["diagonal"].alias("last_diagonal"),
        F.max(struct("votes", "context_start", "context")).alias("best"),
    )


def _verify_candidates(
    candidates: DataFrame, template_df: DataFrame, min_vote_ratio: float, max_words: int
) -> DataFrame:
    """Add ``span`` to candidates that meet both the vote threshold and the template's minimum similarity score."""
    alphabet = lit("".join(chr(_FIRST_IDEOGRAPH + i) for i in range(max_words + 1)))

    def encode_words(words: Column) -> Column:
        chars = transform(
            words,
            lambda word: substr(alphabet, array_position("words", word) + 1, lit(1)),
        )
        return array_join(chars, "")

    candidate_spans = candidates.join(
        broadcast(template_df), "template", "left"
    ).selectExpr(
        "*",
        "greatest(first_diagonal, best.context_start) AS first_word",
        "least(last_diagonal + size(words), best.context_start + size(best.context)) - 1 AS last_word",
    )
    span_words = expr(
        "slice(best.context, first_word - best.context_start + 1, greatest(last_word - first_word + 1, 0))"
    )
    max_length = greatest(size(span_words), size("words"))
    score = (
        max_length - levenshtein(encode_words(span_words), encode_words(col("words")))
    ) / max_length
    has_enough_votes = col("votes") >= min_vote_ratio * (
        size("words") - col("width") + 1
    )
    scored = candidate_spans.withColumn("score", when(has_enough_votes, score))
    span = struct("first_word", "last_word", "template", "label", "votes", "score")
    return scored.withColumn("span", when(col("score") >= col("min_score"), span))
