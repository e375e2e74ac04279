"""Machine learning queries over the catalog."""

from pyspark.sql import DataFrame, SparkSession

from titlemart.plans import models, similarity
from titlemart.sources.scratch import scratch_path
from titlemart.sources.tables import staged_titles


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each title's five nearest neighbors by year, runtime, rating and popularity."""
    return similarity.similar_titles(staged_titles(spark, data_dir))


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the catalog into six clusters and return each title's cluster assignment."""
    tables = similarity.segment_titles(
        staged_titles(spark, data_dir), scratch_path(spark, "clusters")
    )
    return tables.read(similarity.CLUSTERS_TABLE).select(
        "record_id", "cluster_id", "distance"
    )


def rating_band_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the non-rating features of older titles and predict every title's rating band."""
    tables = models.classify_bands(
        staged_titles(spark, data_dir), scratch_path(spark, "bands")
    )
    return tables.read(models.PREDICTIONS_TABLE)


def impute_metascore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog with missing Metascores imputed, and return the observed and estimated scores."""
    tables = models.impute_metascore(
        staged_titles(spark, data_dir), scratch_path(spark, "imputed")
    )
    observed_score_expr = "IF(is_imputed, NULL, metascore) AS metascore"
    return tables.read(models.IMPUTED_TABLE).selectExpr(
        "record_id", "subset", observed_score_expr, "estimate"
    )


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importances of genres, country, type, age, runtime and votes in a non-linear rating model."""
    return models.rating_permutation_importances(staged_titles(spark, data_dir))
