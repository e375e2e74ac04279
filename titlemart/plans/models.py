"""Models that predict title scores. They train on older additions and test on newer ones, mirroring production use."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from titlemart.functions.labels import rating_band
from titlemart.functions.numeric import round_to
from titlemart.operators.sizing import limit_rows_per_task, repartition_if_small
from titlemart.operators.tabular import require, create_local_table
from titlemart.plans.features import attribute_column, encode, with_attributes
from titlemart.sources.scratch import materialize
from titlemart.sources.store import Snapshot, Store

log = logging.getLogger(__name__)

TEST_FROM = date(2023, 1, 1)

PREDICTIONS_TABLE = "band_predictions"
CONFUSION_TABLE = "band_confusion"
ACCURACY_TABLE = "band_accuracy"
IMPUTED_TABLE = "imputed_titles"
IMPUTATION_ERROR_TABLE = "imputation_error"

_REGRESSION_FEATURES = (
    "genres",
    "country",
    "type",
    "certificate",
    "release",
    "runtime",
    "votes",
    "wins",
    "nominations",
)
_IMPORTANCE_FEATURES = ("genres", "country", "type", "age", "runtime", "votes")
_ROWS_PER_SHUFFLE_GROUP = 10_000
# The random forest stores features densely, so it gets fewer hash buckets than the regression, which keeps them sparse.
_REGRESSION_CATEGORY_SLOTS = 1024
_FOREST_CATEGORY_SLOTS = 256
# A row of a few bytes on disk still takes over 1 KB in the forest's cache, which is scanned for every tree level.
_FOREST_ROWS_PER_TASK = 100_000


def _assign_split(target: str, unlabelled_subset: str, test_from: date) -> Column:
    return (
        when(isnull(target), unlabelled_subset)
        .when(col("added_at") >= test_from, "test")
        .otherwise("train")
    )


def _fit_predict_ridge(
    titles: DataFrame,
    target: str,
    max_score: float,
    attributes: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Fit a ridge regression on the target and return the ``keep`` columns with the predicted ``estimate``.

    ``keep`` must include ``subset`` and the target. The estimate is null if the training set is empty. The normal
    equations are solved from sums over the rows, whereas an iterative solver would need dozens of passes.
    """
    if titles.where("subset = 'train'").isEmpty():
        return titles.select(*keep, lit(None).cast("double").alias("estimate"))

    def clip_score(column: str) -> Column:
        return least(greatest(column, lit(0.0)), lit(max_score))

    featurized = with_attributes(repartition_if_small(titles), attributes)
    encoded = materialize(
        encode(featurized, attributes, _REGRESSION_CATEGORY_SLOTS).select(
            *keep, "features"
        )
    )
    train_examples = encoded.where("subset = 'train'").select(
        "features", clip_score(target).alias("label")
    )
    predictions = (
        LinearRegression(solver="normal", regParam=max_score / 1000)
        .fit(train_examples)
        .transform(encoded)
    )
    return predictions.select(
        *keep, round_to(clip_score("prediction"), 2).alias("estimate")
    )


def classify_bands(
    titles: DataFrame, location: str, test_from: date = TEST_FROM
) -> Snapshot:
    """Publish a predicted rating band for every title, plus the test accuracy and confusion matrix.

    The bands are ordinal, so the model predicts the numeric rating, which is then binned into a band.
    """
    with_subset = titles.withColumn(
        "subset", _assign_split("imdb_rating", "unrated", test_from)
    )
    keep = ["record_id", "subset", "imdb_rating"]
    scored = _fit_predict_ridge(
        with_subset, "imdb_rating", 10.0, [*_REGRESSION_FEATURES, "critics"], keep
    )
    predictions = scored.select(
        "record_id",
        "subset",
        rating_band("imdb_rating").alias("actual_band"),
        rating_band("estimate").alias("predicted_band"),
    )
    draft = Store(titles.sparkSession, location).draft()
    test_set = draft.replace(PREDICTIONS_TABLE, predictions).where("subset = 'test'")
    confusion = draft.replace(
        CONFUSION_TABLE, test_set.groupBy("actual_band", "predicted_band").count()
    )
    accuracy = test_set.selectExpr(
        "count(*) AS n_titles", "avg(int(actual_band = predicted_band)) AS accuracy"
    )
    log.info(
        "Test accuracy: %s, from %s",
        draft.replace(ACCURACY_TABLE, accuracy).first(),
        confusion.collect(),
    )
    return draft.publish()


def impute_metascore(
    titles: DataFrame, location: str, test_from: date = TEST_FROM
) -> Snapshot:
    """Publish the catalog with missing metascores imputed and flagged, plus the test RMSE."""
    with_subset = titles.withColumn(
        "subset", _assign_split("metascore", "missing", test_from)
    )
    scored = _fit_predict_ridge(
        with_subset,
        "metascore",
        100.0,
        [*_REGRESSION_FEATURES, "rating"],
        with_subset.columns,
    )
    imputed = scored.withColumns(
        {
            "metascore": coalesce("metascore", "estimate"),
            "is_imputed": isnull("metascore") & isnotnull("estimate"),
        }
    )
    draft = Store(titles.sparkSession, location).draft()
    test_set = draft.replace(IMPUTED_TABLE, imputed).where("subset = 'test'")
    metrics = test_set.selectExpr(
        "count(*) AS n_titles", "sqrt(avg(pow(metascore - estimate, 2))) AS rmse"
    )
    log.info(
        "Test error of the imputed scores: %s",
        draft.replace(IMPUTATION_ERROR_TABLE, metrics).first(),
    )
    return draft.publish()


def rating_permutation_importances(
    titles: DataFrame, test_from: date = TEST_FROM, seed: int = 0
) -> DataFrame:
    """Rank attributes by the increase in a random forest's rating RMSE when each is permuted across titles.

    Unlike impurity-based importances, this doesn't favour high-cardinality attributes, and it treats all genres
    as one attribute. RMSE is measured on the test set; if either split is empty, all rated titles are used for
    both training and testing. ``importance`` is an attribute's share of the total RMSE increase.
    """
    schema = "attribute string, importance_rank bigint, importance double, rmse_increase double, model_rmse double"
    featurized = with_attributes(
        require(repartition_if_small(titles), "imdb_rating"),
        [*_IMPORTANCE_FEATURES, "rating"],
    )
    rated = materialize(
        featurized.select(
            "record_id",
            _assign_split("imdb_rating", "unrated", test_from).alias("subset"),
            col(attribute_column("rating")).alias("label"),
            *map(attribute_column, _IMPORTANCE_FEATURES),
        )
    )
    split_sizes = dict(rated.groupBy("subset").count().collect())
    if not split_sizes:
        return create_local_table(titles.sparkSession, [], schema)
    train_set, test_set = (
        rated.where(col("subset") == name) if name in split_sizes else rated
        for name in ("train", "test")
    )

    # Most hash buckets are empty, so subsampling features would often leave a node with nothing to split on.
    forest = RandomForestRegressor(
        numTrees=16,
        maxDepth=7,
        minInstancesPerNode=10,
        featureSubsetStrategy="all",
        seed=seed,
    )
    train_examples = materialize(
        encode(train_set, _IMPORTANCE_FEATURES, _FOREST_CATEGORY_SLOTS).select(
            "features", "label"
        )
    )
    model = forest.fit(limit_rows_per_task(train_examples, _FOREST_ROWS_PER_TASK))
    permuted = _permute_each_feature(
        test_set, split_sizes.get("test") or split_sizes["train"], seed
    )
    grouped_predictions = model.transform(
        encode(permuted, _IMPORTANCE_FEATURES, _FOREST_CATEGORY_SLOTS)
    ).groupBy("shuffled")
    rmse = dict(
        grouped_predictions.agg(expr("sqrt(avg(pow(label - prediction, 2)))")).collect()
    )

    rmse_increase = {name: rmse[name] - rmse[None] for name in _IMPORTANCE_FEATURES}
    total_increase = (
        sum(max(increase, 0.0) for increase in rmse_increase.values()) or 1.0
    )
    ranking = enumerate(
        sorted(_IMPORTANCE_FEATURES, key=rmse_increase.get, reverse=True), start=1
    )
    rows = [
        (
            name,
            rank,
            max(rmse_increase[name], 0.0) / total_increase,
            rmse_increase[name],
            rmse[None],
        )
        for rank, name in ranking
    ]
    return create_local_table(titles.sparkSession, rows, schema)


def _permute_each_feature(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Emit each row unchanged (``shuffled`` is null), plus one copy per attribute with another random row's value."""
    random_key = xxhash64(lit(seed), "record_id")
    random_window = Window.partitionBy(
        pmod(random_key, n_rows // _ROWS_PER_SHUFFLE_GROUP + 2)
    ).orderBy(random_key)
    features = struct(*map(attribute_column, _IMPORTANCE_FEATURES))
    with_donor = df.withColumn(
        "donor", coalesce(lag(features).over(random_window), features)
    )
    variants = with_donor.withColumn(
        "shuffled", explode(lit([None, *_IMPORTANCE_FEATURES]))
    )
    permuted_columns = {
        column: when(col("shuffled") == name, col("donor")[column]).otherwise(
            col(column)
        )
        for name, column in zip(
            _IMPORTANCE_FEATURES, map(attribute_column, _IMPORTANCE_FEATURES)
        )
    }
    return variants.withColumns(permuted_columns)
