"""Nearest-neighbour search and clustering of titles by year, runtime, rating and popularity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, zeroifnull

from titlemart.operators.clustering import with_clusters
from titlemart.operators.moments import compute_scales
from titlemart.operators.neighbours import nearest_neighbours
from titlemart.plans.measures import filter_complete_measures
from titlemart.sources.store import Snapshot, Store

CLUSTERS_TABLE = "title_clusters"
PROFILES_TABLE = "cluster_profiles"

_FEATURES = ("year", "runtime_min", "imdb_rating", "log_votes")
_SCALED_FEATURES = tuple(f"z_{feature}" for feature in _FEATURES)
_PROFILE_COLUMNS = ("year", "runtime_min", "imdb_rating", "imdb_votes")


def _standardize_features(titles: DataFrame) -> DataFrame:
    """Filter to titles with all four features and standardize each so that none dominates the distance metric."""
    complete = filter_complete_measures(titles, _FEATURES)
    z_scores = (
        zeroifnull(scale.z(name))
        for name, scale in zip(_FEATURES, compute_scales(complete, _FEATURES))
    )
    return complete.withColumns(dict(zip(_SCALED_FEATURES, z_scores)))


def similar_titles(titles: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each title, excluding the title itself."""
    neighbours = nearest_neighbours(
        _standardize_features(titles), "record_id", _SCALED_FEATURES, k
    )
    return neighbours.withColumnRenamed("neighbour", "similar_record_id")


def segment_titles(
    titles: DataFrame, location: str, k: int = 6, seed: int = 0
) -> Snapshot:
    """Publish each title's cluster assignment and distance to the centroid, plus per-cluster sizes and means."""
    clustered = with_clusters(_standardize_features(titles), _SCALED_FEATURES, k, seed)
    draft = Store(titles.sparkSession, location).draft()
    members = draft.replace(
        CLUSTERS_TABLE,
        clustered.select("record_id", "cluster_id", "distance", *_PROFILE_COLUMNS),
    )
    means = (avg(name).alias(f"avg_{name}") for name in _PROFILE_COLUMNS)
    draft.write(
        PROFILES_TABLE,
        members.groupBy("cluster_id").agg(count("*").alias("n_titles"), *means),
    )
    return draft.publish()
