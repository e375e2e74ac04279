"""K-means clustering with a convergence check and reinitialization of empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    expr,
    get,
    lit,
)

from titlemart.functions.numeric import varies
from titlemart.operators.sizing import repartition_if_small

Point = Sequence[float]

# Clustering has converged once at most this fraction of the points is closer to another cluster's mean.
_MAX_UNCONVERGED_FRACTION = 0.02


class ClusterConvergenceError(RuntimeError):
    """Raised when clusters are still unconverged or empty after the last repair iteration."""


def with_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    seed: int = 0,
    max_repairs: int = 100,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` and the ``distance`` to that cluster's mean.

    Centroids are fitted with MLlib and then validated. When most rows are duplicates of a few points, MLlib's random
    initialization can miss the rest and leave clusters empty; each is reinitialized at the point furthest from its
    centroid. Raises ``ClusterConvergenceError`` if the clusters don't converge within ``max_repairs`` iterations.
    """
    if df.isEmpty():
        return df.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    features_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(repartition_if_small(df.select(*feature_cols)))
    # The default solver fails if initialization finds fewer than k distinct points.
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.02, solver="row").fit(features_df)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    for _ in range(max_repairs):
        assigned_df = df.withColumn(
            "cluster_id",
            _nearest_cluster_id(_centroid_distances(feature_cols, centroids)),
        )
        cluster_stats = (
            assigned_df.groupBy("cluster_id")
            .agg(array(*map(avg, feature_cols)), array(*map(varies, feature_cols)))
            .collect()
        )
        means = {cluster_id: mean for cluster_id, mean, _ in sorted(cluster_stats)}
        splittable_ids = [
            cluster_id
            for cluster_id, _, feature_varies in cluster_stats
            if any(feature_varies)
        ]
        distances = _centroid_distances(
            feature_cols,
            [
                means.get(cluster_id, centroid)
                for cluster_id, centroid in enumerate(centroids)
            ],
        )
        clustered_df = assigned_df.withColumn("distance", get(distances, "cluster_id"))

        centroids = list(means.values())
        if len(means) < k and splittable_ids:
            candidates_df = clustered_df.where(
                col("cluster_id").isin(splittable_ids)
            ).orderBy(desc("distance"), *feature_cols)
            centroids.append(candidates_df.select(*feature_cols).first())
        elif (
            _fraction_matching(clustered_df, array_min(distances) < col("distance"))
            <= _MAX_UNCONVERGED_FRACTION
        ):
            return clustered_df
    raise ClusterConvergenceError(
        f"{k} clusters have not settled after {max_repairs} repairs"
    )


def _centroid_distances(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    squared_distances = (
        " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return array(
        *(expr(f"sqrt({squared_distance})") for squared_distance in squared_distances)
    )


def _nearest_cluster_id(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fraction_matching(df: DataFrame, condition: Column) -> float:
    return df.agg(avg(condition.cast("int"))).first()[0]
