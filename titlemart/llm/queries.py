"""Predefined queries that run each corpus operator on a full table with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from titlemart.llm import (
    bpe,
    jaccard,
    mixing,
    quality,
    tables,
    token_files,
    top_k_search,
    toxicity,
    url_filter,
)
from titlemart.llm.frames import literal_table
from titlemart.llm.license_templates import TEMPLATES
from titlemart.llm.licenses import scan_licenses
from titlemart.llm.line_templates import drop_template_lines
from titlemart.sources.scratch import scratch_path

# License names whose mentions are reported separately from other matches.
BASE_PHRASES = ("mit license", "apache license", "general public license")

# The URL rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Vocabulary files in the tokenizer directory, and the end-of-document token id used in token files.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return tables.labels(spark, data_dir).where(~is_held_out())


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and report its original and removed line counts."""
    return drop_template_lines(
        tables.documents(spark, data_dir).select("doc_id", "text")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``BASE_PHRASES`` mentions, and all matched spans with their labels and maximum score."""

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    base_template_ids = [
        index
        for index, template in enumerate(TEMPLATES)
        if template.text in BASE_PHRASES
    ]
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )
    scanned = scan_licenses(tables.documents(spark, data_dir)).withColumn(
        "base", base_spans
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").cast("bigint").alias("first_word"),
        array_max("base.first_word").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        zeroifnull(array_max("spans.score")).alias("score"),
        "spans",
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and ``kept`` flag. Very short or repetitive ones are always rejected."""
    scored = quality.score_quality(tables.documents(spark, data_dir))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        "quality",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    docs = tables.documents(spark, data_dir)
    token_files.write_token_files(
        docs,
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
        word_by_word=True,
    )
    read_back = token_files.read_token_files(spark, output_dir)
    return read_back.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and SHA-256 digests of the ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_RANKS))
    encoded = bpe.encode_documents(
        tables.documents(spark, data_dir), ranks, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def ball_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with vectors quantized to steps of 1/256."""
    vector = top_k_search.quantize("embedding", 256).alias("vector")
    vectors = tables.embeddings(spark, data_dir).select("vec_id", vector)
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k_search.top_inner_products(queries, vectors, k=5)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and near-duplicate group, identified by the group's smallest id."""
    groups = jaccard.jaccard_groups(tables.documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's trust and distrust scores."""
    rules = literal_table(spark, URL_RULES, url_filter.RULE_COLUMNS)
    return url_filter.filter_urls(tables.pages(spark, data_dir), rules)


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture and return one row per sample, with its position in the training order."""
    mixed = mixing.mix_sources(tables.documents(spark, data_dir)).documents
    return mixed.select(
        "doc_id", "source", "n_tokens", "epoch", "block_position", "draw"
    )


def toxicity_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting examples. Training excludes the holdout labels."""
    docs = tables.documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )
