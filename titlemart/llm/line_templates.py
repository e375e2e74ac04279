"""Boilerplate line removal using log-style template mining.

A fixed-depth parse tree groups lines by token count and then by leading tokens, masking every token that contains a
digit (Drain; He et al., 2017). The standard parser then compares a leaf's lines sequentially, which is
order-dependent and requires the whole leaf in one partition. This module clusters leaves by aggregation instead:

1. The remaining tokens are split into contiguous stripes. Lines in a leaf with an identical stripe form a cluster.
2. A cluster's template has, at each position, the majority token among its distinct lines, or ``<*>`` if there is none.
3. Each line is assigned the template of its largest sufficiently similar cluster, falling back to the line itself.

A line with too few tokens to distinguish constants from variables is used as its own template, without masking.

This tolerates arbitrary skew in leaves, clusters and lines, and the result is independent of partitioning.
"""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from titlemart.llm.frames import select_id_and_text, stored, text_key
from titlemart.operators.joins import lookup_join, sparse_lookup_join
from titlemart.operators.key_filter import KeyBloomFilter
from titlemart.operators.sizing import repartition_if_small
from titlemart.operators.tabular import with_column_once

WILDCARD = "<*>"
NUMBER = "<#>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_DIGIT_OR_CONTROL = r"[0-9\t-\r]"


class TemplateTree(NamedTuple):
    """Parse tree settings and support thresholds for recurring templates.

    The first ``depth`` tokens determine the leaf. Lines are guaranteed to share a cluster if they differ at fewer than
    ``n_stripes`` of the remaining positions. A line matches a template if at least a ``similarity`` fraction of its
    tokens, and at least ``min_tokens``, are equal. A template is recurring if it appears in ``min_texts`` distinct texts.

    Lines below both ``min_tokens`` and ``short_bytes``, such as "And.", can repeat by chance. Their threshold is a
    ``short_share`` fraction of the distinct texts, capped at ``short_texts`` but never below twice ``min_texts``.
    Lines longer than ``passage_tokens`` are passages. They do not repeat by chance, so an exact match in two texts is enough.
    """

    depth: int = 2
    n_stripes: int = 3
    similarity: float = 0.7
    min_tokens: int = 3
    min_texts: int = 5
    short_bytes: int = 24
    short_share: float = 0.01
    short_texts: int = 50
    passage_tokens: int = 50


class Boilerplate(NamedTuple):
    """Recurring templates, their occurrences and shared passages.

    ``templates`` has (template_id, template, n_texts, n_lines) for each recurring template.
    ``lines`` has (template_id, text_key, line_no, is_first) for each occurrence of those templates.
    ``passages`` has (text_key, line_no, is_first) for each passage shared by distinct texts.
    """

    templates: DataFrame
    lines: DataFrame
    passages: DataFrame


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    with_passages: bool = True,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    With ``keep_first``, a template's lines are kept in the text with the smallest ``doc_id``, so widely duplicated
    content is not lost entirely. Null ids sort last, and ties go to the smaller text key. Identical texts are counted
    once and cleaned identically, so duplicate rows are preserved. Lines whose template has no letters are always kept.

    ``with_passages`` also removes shared passages, which reduces a near-duplicate to little more than its edits. If
    near-duplicate removal runs later, disable it and call ``drop_shared_passages`` after that step.

    Null and empty texts are unchanged; a text with all lines removed becomes empty. Texts and lines are never
    truncated. Empty input gives empty output. Other columns pass through unless named like the two count columns.
    """
    boilerplate = find_boilerplate(docs, tree)
    lines = boilerplate.lines.drop("template_id")
    return _drop_lines(
        docs,
        lines.unionByName(boilerplate.passages) if with_passages else lines,
        keep_first,
    )


def drop_shared_passages(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Like ``drop_template_lines``, but remove only passages that appear verbatim in multiple distinct texts."""
    passages = _parse_lines(repartition_if_small(docs), tree).select(
        "doc_id", "text_key", "line_no", "passage_key"
    )
    return _drop_lines(docs, _find_shared_passages(stored(passages)), keep_first)


def _drop_lines(docs: DataFrame, lines: DataFrame, keep_first: bool) -> DataFrame:
    lines_to_drop = lines.where("NOT is_first") if keep_first else lines
    dropped_by_text = stored(
        lines_to_drop.groupBy("text_key").agg(collect_set("line_no").alias("dropped"))
    )

    keyed = docs.select(
        struct("*").alias("row"), "doc_id", text_key("text").alias("text_key")
    )
    keyed = with_column_once(
        sparse_lookup_join(keyed, dropped_by_text, ["text_key"]),
        "lines",
        split("row.text", "\n"),
    )
    kept_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    )
    cleaned = (
        col("row")
        .withField(
            "text",
            when(isnull("dropped"), col("row.text")).otherwise(
                array_join(kept_lines, "\n")
            ),
        )
        .withField("n_lines", zeroifnull(array_size("lines")).cast("bigint"))
        .withField("n_dropped_lines", zeroifnull(array_size("dropped")).cast("bigint"))
    )
    return keyed.select(cleaned.alias("row")).select("row.*")


def find_boilerplate(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> Boilerplate:
    """Find templates that recur across documents and the locations of their matching lines."""
    if tree.min_texts < 2 or tree.n_stripes < 1:
        raise ValueError(
            "A template recurs in two texts at least, and a line has one stripe at least"
        )
    all_lines = _parse_lines(repartition_if_small(docs), tree)
    clusters = _find_frequent_clusters(all_lines, tree)
    candidates = _filter_candidate_lines(all_lines, clusters, tree)
    passages = _find_shared_passages(candidates)
    frequent_leaves = stored(clusters.where("is_large").select("leaf").distinct())
    leaf_lines = lookup_join(
        candidates.where("shape IS NOT NULL").drop("passage_key"),
        frequent_leaves,
        ["leaf"],
        "left_semi",
    )
    lines = stored(leaf_lines.withColumn("shape_id", xxhash64("shape")))
    template = coalesce("template", "shape")
    lines = lookup_join(lines, _assign_templates(lines, tree), ["shape_id"])
    lines = lines.withColumns({"template": template, "template_id": xxhash64(template)})

    templates = lines.groupBy("template_id", "template", "n_tokens").agg(
        count_distinct("text_key").alias("n_texts"),
        count("*").alias("n_lines"),
        _first_text_key(),
    )
    recurring = stored(
        templates.where(col("n_texts") >= _min_support(docs, tree)).drop("n_tokens")
    )
    occurrences = lines.select("template_id", "doc_id", "text_key", "line_no")
    occurrences = lookup_join(
        occurrences,
        recurring.select("template_id", "first_text"),
        ["template_id"],
        "inner",
    )
    return Boilerplate(
        recurring.drop("first_text"),
        occurrences.selectExpr(
            "template_id", "text_key", "line_no", "text_key = first_text AS is_first"
        ),
        passages,
    )


def _first_text_key() -> Column:
    return F.min(struct(isnull("doc_id"), "doc_id", "text_key"))["text_key"].alias(
        "first_text"
    )


def _has_multiple_values(digest: Column) -> Column:
    return F.min(digest) < F.max(digest)


def _find_shared_passages(lines: DataFrame) -> DataFrame:
    """Return (text_key, line_no, is_first) for each parsed line whose passage also appears in another text."""
    passages = lines.where("passage_key IS NOT NULL").select(
        "passage_key", "doc_id", "text_key", "line_no"
    )
    groups = passages.groupBy("passage_key").agg(
        _first_text_key(), _has_multiple_values(xxhash64("text_key")).alias("is_shared")
    )
    occurrences = sparse_lookup_join(
        passages,
        stored(groups.where("is_shared").drop("is_shared")),
        ["passage_key"],
        "inner",
    )
    return occurrences.selectExpr(
        "text_key", "line_no", "text_key = first_text AS is_first"
    )


def _min_support(docs: DataFrame, tree: TemplateTree) -> Column:
    """Return the minimum number of distinct texts for a ``template`` of ``n_tokens`` to count as recurring."""
    n_texts = select_id_and_text(docs).agg(count_distinct(xxhash64("text"))).first()[0]
    short_line_support = max(
        2 * tree.min_texts, min(tree.short_share * n_texts, tree.short_texts)
    )
    is_short = (col("n_tokens") < tree.min_tokens) & (
        octet_length("template") < tree.short_bytes
    )
    return when(is_short, short_line_support).otherwise(tree.min_texts)


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Normalize each potential boilerplate line into its ``shape``: masked tokens separated by single spaces.

    Most lines are already normalized, and their tokens are counted and extracted without splitting the line.
    """
    keyed = with_column_once(select_id_and_text(docs), "text_key", text_key("text"))
    lines = keyed.select(
        "doc_id", "text_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line = col("line")
    masked = regexp_replace(
        regexp_replace(line, _TOKEN_WITH_DIGIT, NUMBER), r"\s+", " "
    )
    shape = trim(
        when(line.rlike(_DIGIT_OR_CONTROL) | line.contains("  "), masked).otherwise(
            line
        )
    )
    normalized = with_column_once(lines, "shape", shape)
    n_spaces = octet_length("shape") - octet_length(replace("shape", lit(" ")))
    with_token_counts = with_column_once(normalized, "n_tokens", n_spaces + 1)
    unmasked = trim(regexp_replace(line, r"\s+", " "))
    final_shape = when(col("n_tokens") < tree.min_tokens, unmasked).otherwise(
        col("shape")
    )
    passage_key = when(
        col("n_tokens") > tree.passage_tokens, text_key(btrim(line, lit(" \t\r")))
    )
    parsed = with_token_counts.withColumns(
        {"shape": final_shape, "passage_key": passage_key}
    )
    eligible = parsed.drop("line").where(col("shape").rlike(r"\p{L}"))
    return eligible.withColumn(
        "leaf", xxhash64("n_tokens", substring_index("shape", " ", tree.depth))
    )


def _cluster_keys(tree: TemplateTree) -> list[Column]:
    """Return one cluster key per stripe, hashing the line's leaf, the stripe index and the stripe's tokens."""
    n_remaining = f"greatest(n_tokens - {tree.depth}, 0)"
    bounds = [
        f"int({tree.depth} + {n_remaining} * {i} DIV {tree.n_stripes})"
        for i in range(tree.n_stripes + 1)
    ]
    stripes = (
        f"substring_index(substring_index(shape, ' ', {end}), ' ', {start} - {end})"
        for start, end in pairwise(bounds)
    )
    return [
        xxhash64("leaf", lit(index), expr(stripe))
        for index, stripe in enumerate(stripes)
    ]


def _explode_clusters(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Explode each line into one row per ``stripe``, with its ``cluster`` key."""
    return lines.select(
        "*", posexplode(array(*_cluster_keys(tree))).alias("stripe", "cluster")
    )


def _find_frequent_clusters(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (leaf, cluster, is_passage, is_large) for clusters that may contain boilerplate, shuffling only hashes.

    A recurring template requires a large cluster, and all copies of a shared passage fall in the cluster of its first
    stripe. Clusters containing only duplicates of one line from one text are excluded.
    """
    members = _explode_clusters(
        lines.withColumn("origin", xxhash64("text_key", "shape")), tree
    )
    is_passage = (col("n_tokens") > tree.passage_tokens) & (col("stripe") == 0)
    clusters = members.groupBy("leaf", "cluster", is_passage.alias("is_passage")).agg(
        (count("*") >= tree.min_texts).alias("is_large"),
        _has_multiple_values(col("origin")).alias("is_mixed"),
    )
    return stored(
        clusters.where("is_mixed AND (is_large OR is_passage)").drop("is_mixed")
    )


def _filter_candidate_lines(
    lines: DataFrame, clusters: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Select lines in frequent clusters using Bloom filters to avoid a shuffle. Only large clusters keep ``shape``.

    The few false positives are counted like any other line and fall below the support threshold.
    """
    large_filter, passage_filter = (
        KeyBloomFilter(clusters.where(flag), ["cluster"])
        for flag in ("is_large", "is_passage")
    )
    cluster_cols = {
        f"cluster_{stripe}": cluster
        for stripe, cluster in enumerate(_cluster_keys(tree))
    }
    flagged = passage_filter.mark(
        lines.withColumns(cluster_cols), ["cluster_0"], "is_passage"
    )
    for cluster in cluster_cols:
        flagged = large_filter.mark(flagged, [cluster], f"{cluster}_is_large")
    is_large = expr(" OR ".join(f"{cluster}_is_large" for cluster in cluster_cols))
    candidates = flagged.where(is_large | col("is_passage")).withColumn(
        "shape", when(is_large, col("shape"))
    )
    return stored(candidates.select(lines.columns))


def _assign_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (shape_id, template) for each distinct line that matches the template of one of its clusters."""
    shapes = lines.groupBy("shape_id", "shape", "n_tokens", "leaf").agg(
        count_distinct("text_key").alias("n_texts")
    )
    members = _explode_clusters(stored(shapes), tree)
    candidates = lookup_join(
        members, _build_cluster_templates(members, tree), ["cluster"], "inner"
    )
    tokens = split("shape", " ")
    n_matching = size(
        array_remove(
            zip_with(tokens, "template", lambda left, right: left == right), False
        )
    )
    matches = candidates.where(
        n_matching >= greatest(col("n_tokens") * tree.similarity, lit(tree.min_tokens))
    )
    best_template = F.max(struct("support", array_join("template", " ").alias("text")))[
        "text"
    ]
    return stored(matches.groupBy("shape_id").agg(best_template.alias("template")))


def _build_cluster_templates(members: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (cluster, support, template) for each cluster with multiple distinct lines and sufficient support."""
    sizes = members.groupBy("cluster").agg(
        count("*").alias("n_shapes"), F.sum("n_texts").alias("support")
    )
    eligible = stored(
        sizes.where((col("n_shapes") > 1) & (col("support") >= tree.min_texts))
    )
    tokens = lookup_join(members, eligible, ["cluster"], "inner").select(
        *eligible.columns, posexplode(split("shape", " "))
    )
    token_counts = tokens.groupBy(*tokens.columns).count()
    majority_token = coalesce(
        F.max(when(2 * col("count") > col("n_shapes"), col("col"))), lit(WILDCARD)
    )
    template_tokens = token_counts.groupBy("cluster", "support", "pos").agg(
        majority_token.alias("token")
    )
    ordered_tokens = sort_array(collect_list(struct("pos", "token")))["token"]
    return stored(
        template_tokens.groupBy("cluster", "support").agg(
            ordered_tokens.alias("template")
        )
    )
