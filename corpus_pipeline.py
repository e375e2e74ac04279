"""Convert raw documents to training tokens: toxicity filtering, boilerplate removal, deduplication, mixing, encoding.

Each stage consumes the previous stage's output, and all but the last return the same columns.

Stages that process text in Python workers limit the session's Arrow batch size to a few megabytes. Their results are
evaluated lazily, so the limit stays set when a stage is called directly; ``run`` restores the previous value.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from titlemart.llm import (
    bpe,
    jaccard,
    line_templates,
    mixing,
    queries,
    tables,
    toxicity,
)
from titlemart.llm.frames import SMALL_ARROW_BATCH_CONF, stored
from titlemart.session import settings, start_session
from titlemart.sources.scratch import scratch_path, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _configure_arrow_batches(spark: SparkSession) -> None:
    for key, value in SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(key, value)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as more likely clean than toxic, using a model trained on the labels in ``sf_dir``.

    All documents are kept if there are no toxic labels. Null and empty texts score the same as any text with no
    predictive terms. Duplicate rows are kept or dropped together.
    """
    _configure_arrow_batches(spark)
    docs = docs.select(DOCUMENT_COLUMNS)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, queries.load_training_labels(spark, sf_dir))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates and recompute ``n_chars`` for the modified documents.

    Documents containing only boilerplate are dropped. Null texts, empty texts and duplicate rows are kept. Passages
    shared by only a few texts are left for the next stage, which needs them to detect near-duplicates.
    """
    return _select_remaining_documents(
        line_templates.drop_template_lines(
            docs.select(DOCUMENT_COLUMNS), with_passages=False
        )
    )


def _select_remaining_documents(cleaned_df: DataFrame) -> DataFrame:
    is_unchanged = col("n_dropped_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    remaining_df = cleaned_df.where(is_unchanged | col("text").rlike(r"\S"))
    return remaining_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the smallest id in each group. Texts with no words are kept.

    Long passages still shared after deduplication are kept only in the first text. Documents left blank are dropped.
    """
    _configure_arrow_batches(spark)
    deduplicated_df = stored(
        jaccard.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))
    )
    return _select_remaining_documents(
        line_templates.drop_shared_passages(deduplicated_df)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to rebalance the sources while preserving the total word count.

    A document yields one row each time it is sampled. Null is treated as a separate source, and texts with no words
    are dropped.
    """
    return mixing.mix_sources(docs.select(DOCUMENT_COLUMNS)).documents.select(
        DOCUMENT_COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row into (doc_id, n_tokens, ids). Null and empty texts produce no tokens."""
    _configure_arrow_batches(spark)
    return bpe.encode_documents(
        docs, bpe.read_ranks(queries.get_tokenizer_path(queries.BYTE_RANKS))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared scratch directory.

    Columns not in ``DOCUMENT_COLUMNS`` are dropped. Empty input produces an empty result.
    """
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = scratch_path(spark, name)
        with scratch_scope(spark), settings(spark, SMALL_ARROW_BATCH_CONF):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
