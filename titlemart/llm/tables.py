"""Readers for the corpus tables in a data directory. Each table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: doc_id, quality (0 or 1) and toxic (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: vec_id and embedding."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: page_id, url and html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
