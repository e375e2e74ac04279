"""Test models against naive baselines and for data leakage, and verify neighbours and clusters by brute force."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import explode, expr, isnull, spark_partition_id

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import create_df, read_rows
from titlemart.plans import models as model_plans
from titlemart.plans import similarity
from titlemart.queries import models
from titlemart.sources.tables import staged_titles


def subset(row, target, unlabelled_subset):
    if row[target] is None:
        return unlabelled_subset
    return "test" if row["added_at"] and row["added_at"].year >= 2023 else "train"


def test_classifier_beats_majority_class_baseline(spark, supplied_dir):
    titles = read_rows(supplied_dir, "staged_titles")
    predictions = models.rating_band_classifier(spark, supplied_dir).collect()
    expected = [
        (
            row["record_id"],
            subset(row, "imdb_rating", "unrated"),
            brute_force.band(row["imdb_rating"]),
        )
        for row in titles
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(row.predicted_band for row in predictions)

    ((majority_band, _),) = Counter(
        row.actual_band for row in predictions if row.subset == "train"
    ).most_common(1)
    test_rows = [row for row in predictions if row.subset == "test"]
    accuracy = np.mean([row.actual_band == row.predicted_band for row in test_rows])
    assert (
        accuracy
        >= np.mean([row.actual_band == majority_band for row in test_rows]) + 0.05
    )


def test_imputation_beats_mean_baseline(spark, supplied_dir):
    titles = read_rows(supplied_dir, "staged_titles")
    predictions = models.impute_metascore(spark, supplied_dir).collect()
    expected = [
        (row["record_id"], subset(row, "metascore", "missing"), row["metascore"])
        for row in titles
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.estimate <= 100 for row in predictions)

    train_mean = np.mean(
        [row.metascore for row in predictions if row.subset == "train"]
    )
    scores, estimates = np.array(
        [(row.metascore, row.estimate) for row in predictions if row.subset == "test"]
    ).T
    assert np.linalg.norm(scores - estimates) <= 0.85 * np.linalg.norm(
        scores - train_mean
    )


@pytest.mark.parametrize(
    ("job", "target", "table", "output"),
    [
        (
            model_plans.classify_bands,
            "imdb_rating",
            model_plans.PREDICTIONS_TABLE,
            "predicted_band",
        ),
        (
            model_plans.impute_metascore,
            "metascore",
            model_plans.IMPUTED_TABLE,
            "estimate",
        ),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, target, table, output
):
    titles = staged_titles(spark, odd_dir)
    perturbed = titles.withColumn(
        target, expr(f"IF(year(added_at) >= 2023, {target} / 9, {target})")
    )
    before, after = (
        job(df, str(tmp_path)).read(table).select("record_id", output)
        for df in (titles, perturbed)
    )
    assert before.where(isnull(output)).isEmpty()
    assert_same_rows(before, after)


@pytest.mark.parametrize(
    ("added_at", "expected"),
    [
        (date(2022, 12, 31), [(70.0, False), (70.0, True)]),
        (date(2023, 1, 1), [(70.0, False), (None, False)]),
    ],
)
def test_imputation_requires_at_least_one_training_row(
    spark, tmp_path, added_at, expected
):
    titles = create_df(
        spark,
        "staged_titles",
        [{"metascore": 70.0, "added_at": added_at}, {"imdb_votes": 1e300}],
    )
    imputed_df = model_plans.impute_metascore(titles, str(tmp_path)).read(
        model_plans.IMPUTED_TABLE
    )
    assert (
        collect_rows(imputed_df.orderBy("record_id").select("metascore", "is_imputed"))
        == expected
    )


def test_rare_category_and_extreme_runtime_affect_estimates(spark, tmp_path):
    common = [
        {
            "genre": f"G{n % 250}",
            "runtime_min": 60.0 + n % 61,
            "metascore": 9 + n % 61 / 8,
        }
        for n in range(750)
    ]
    rare = {"genre": "Rarest", "runtime_min": 90.0, "metascore": 90.0}
    missing = [
        {"genre": genre, "runtime_min": runtime}
        for genre in ("G0", "Rarest")
        for runtime in (1000.0, 1080.0)
    ]
    snapshot = model_plans.impute_metascore(
        create_df(spark, "staged_titles", [*missing, rare, *common]), str(tmp_path)
    )
    estimates = (
        snapshot.read(model_plans.IMPUTED_TABLE)
        .where("is_imputed")
        .orderBy("record_id")
        .collect()
    )
    baseline, longer_runtime, rare_genre, _ = (row.estimate for row in estimates)
    assert baseline < longer_runtime and rare_genre > baseline + 20


def test_models_publish_evaluation_metrics(spark, odd_dir, tmp_path):
    titles = staged_titles(spark, odd_dir)
    model_plans.classify_bands(titles, str(tmp_path))
    snapshot = model_plans.impute_metascore(titles, str(tmp_path))

    bands = [
        row[2:]
        for row in snapshot.read(model_plans.PREDICTIONS_TABLE)
        .where("subset = 'test'")
        .collect()
    ]
    assert_same_rows(
        snapshot.read(model_plans.CONFUSION_TABLE),
        [(*pair, n) for pair, n in Counter(bands).items()],
    )
    assert_same_rows(
        snapshot.read(model_plans.ACCURACY_TABLE),
        [(len(bands), np.mean([a == b for a, b in bands]))],
    )
    test_rows = (
        snapshot.read(model_plans.IMPUTED_TABLE).where("subset = 'test'").collect()
    )
    rmse = np.sqrt(np.mean([(row.metascore - row.estimate) ** 2 for row in test_rows]))
    assert_same_rows(
        snapshot.read(model_plans.IMPUTATION_ERROR_TABLE), [(len(test_rows), rmse)]
    )


def test_cluster_profiles_summarize_member_features(spark, tmp_path):
    titles = [
        {
            "year": year,
            "runtime_min": runtime + offset,
            "imdb_rating": rating,
            "imdb_votes": 10.0,
        }
        for year, runtime, rating in ((1950.0, 10.0, 4.0), (2020.0, 100.0, 8.0))
        for offset in range(3)
    ]
    snapshot = similarity.segment_titles(
        create_df(spark, "staged_titles", titles), str(tmp_path), k=2
    )
    profiles = snapshot.read(similarity.PROFILES_TABLE).drop("cluster_id")
    assert_same_rows(
        profiles, [(3, 1950.0, 11.0, 4.0, 10.0), (3, 2020.0, 101.0, 8.0, 10.0)]
    )


def test_permutation_importances_detect_nonlinear_effect(spark):
    rng = np.random.default_rng(5)
    titles = [
        {
            "runtime_min": runtime,
            "genre": genre,
            "imdb_rating": 5 + 3 * float(80 < runtime < 120) + float(genre == "Drama"),
            "imdb_votes": float(rng.integers(10_000)),
            "added_at": date(rng.integers(2018, 2025), 1, 1),
        }
        for runtime, genre in zip(
            rng.uniform(40, 160, 3000), rng.choice(["Drama", "Comedy"], 3000)
        )
    ]
    ranking = (
        model_plans.rating_permutation_importances(
            create_df(spark, "staged_titles", titles)
        )
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.attribute for row in ranking[:2]] == ["runtime", "genres"]
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert ranking[0].model_rmse < 0.5 * np.std([row["imdb_rating"] for row in titles])


def test_random_forest_uses_all_training_rows_in_bounded_partitions(spark, monkeypatch):
    partition_sizes = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, train_df):
        partition_sizes.extend(
            size for _, size in train_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    base_rows = [
        {"runtime_min": 30.0, "imdb_rating": 4.0},
        {"runtime_min": 90.0, "imdb_rating": 8.0},
    ]
    titles = create_df(spark, "staged_titles", base_rows).coalesce(1)
    replicated_df = titles.withColumn(
        "copy", explode(expr("sequence(1, 125000)"))
    ).withColumns(
        {
            "record_id": expr("2 * copy + record_id"),
            "added_at": expr("IF(copy <= 500, DATE '2024-01-01', NULL)"),
        }
    )
    ranking = (
        model_plans.rating_permutation_importances(replicated_df)
        .orderBy("importance_rank")
        .collect()
    )
    assert sum(partition_sizes) == 249_000 and max(partition_sizes) <= 100_000
    assert ranking[0].attribute == "runtime"


def test_rating_drivers_model_beats_mean_baseline(spark, supplied_dir):
    ranking = models.rating_drivers(spark, supplied_dir).collect()
    titles = read_rows(supplied_dir, "staged_titles")
    assert sorted(row.importance_rank for row in ranking) == [1, 2, 3, 4, 5, 6]
    held_out = [
        row["imdb_rating"]
        for row in titles
        if subset(row, "imdb_rating", "unrated") == "test"
    ]
    assert ranking[0].model_rmse < np.std(held_out)


def test_similar_titles_match_brute_force_nearest_neighbours(spark, data_dir):
    ids, points = brute_force.standardize_features(read_rows(data_dir, "staged_titles"))
    actual = collect_rows(models.similar_titles(spark, data_dir))
    vectors = dict(zip(ids, points))
    expected = brute_force.nearest(ids, points, 5)
    assert_same_rows(
        [(a, n, dist) for a, n, _, dist in actual],
        [(a, n, dist) for a, n, _, dist in expected],
    )
    assert_same_rows(
        actual,
        [
            (a, n, b, float(np.linalg.norm(vectors[a] - vectors[b])))
            for a, n, b, _ in actual
        ],
    )
    assert len({(a, b) for a, _, b, _ in actual if a != b}) == len(actual)


def test_clusters_are_compact_and_converged(spark, data_dir):
    ids, points = brute_force.standardize_features(read_rows(data_dir, "staged_titles"))
    assignments = {
        row.record_id: row for row in models.title_clusters(spark, data_dir).collect()
    }
    clusters = np.array([assignments[record_id].cluster_id for record_id in ids])
    assert len(assignments) == len(ids) and set(clusters) == set(range(6))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(ids)), clusters]
    assert [assignments[record_id].distance for record_id in ids] == pytest.approx(
        assigned_distances
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.5 * (points**2).sum()
