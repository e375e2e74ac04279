"""Test analyses that can't be expressed in SQL against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise
from statistics import mean, stdev

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import create_df, read_rows
from titlemart.plans import measures as measure_plans
from titlemart.plans.outliers import multivariate_outliers
from titlemart.plans.trends import additions_forecast
from titlemart.queries import (
    breakdowns,
    directors,
    duplicates,
    estimates,
    measures,
    outliers,
    trends,
)


@pytest.fixture
def titles(data_dir):
    return read_rows(data_dir, "staged_titles")


def test_duplicate_groups(spark, data_dir, titles):
    ids_by_match_key = defaultdict(list)
    for row in titles:
        normalized_title = (row["title"] or "").strip(brute_force.SPACE_CHARS).lower()
        if row["imdb_id"] is not None:
            ids_by_match_key[row["imdb_id"]].append(row["record_id"])
        if normalized_title and row["year"] is not None:
            ids_by_match_key[normalized_title, row["year"]].append(row["record_id"])
    edges = [
        edge
        for record_ids in ids_by_match_key.values()
        for edge in pairwise(record_ids)
    ]
    groups = brute_force.find_connected_components(
        [row["record_id"] for row in titles], edges
    )
    group_sizes = Counter(groups.values())
    expected = [
        (record_id, group_id, group_sizes[group_id])
        for record_id, group_id in groups.items()
    ]
    assert_same_rows(duplicates.duplicate_title_groups(spark, data_dir), expected)


def test_director_influence(spark, data_dir, titles):
    edges = brute_force.count_director_pairs(titles)
    weighted_degrees = Counter()
    for (name, _), weight in edges.items():
        weighted_degrees[name] += weight
    scores = dict.fromkeys(weighted_degrees, 1.0)
    for _ in range(20):
        previous_scores, scores = scores, dict.fromkeys(weighted_degrees, 0.15)
        for (src, dst), weight in edges.items():
            scores[dst] += 0.85 * previous_scores[src] * weight / weighted_degrees[src]
    degrees = Counter(name for name, _ in edges)
    expected = [(name, degrees[name], score) for name, score in scores.items()]
    assert_same_rows(directors.director_influence(spark, data_dir), expected)


def test_director_communities_are_connected(spark, data_dir, titles):
    edges = brute_force.count_director_pairs(titles)
    actual = directors.director_communities(spark, data_dir).collect()
    communities = {row.director_name: row.community for row in actual}
    internal_edges = {
        (a, b): weight
        for (a, b), weight in edges.items()
        if communities[a] == communities[b]
    }
    assert len(actual) == len({name for name, _ in edges})
    assert len(
        set(
            brute_force.find_connected_components(
                list(communities), list(internal_edges)
            ).values()
        )
    ) == len(set(communities.values()))
    assert {row.community: row.community_size for row in actual} == Counter(
        communities.values()
    )


def test_director_communities_have_high_modularity(spark, supplied_dir):
    edges = brute_force.count_director_pairs(read_rows(supplied_dir, "staged_titles"))
    communities = dict(
        directors.director_communities(spark, supplied_dir)
        .select("director_name", "community")
        .collect()
    )
    internal_edges = {
        (a, b): weight
        for (a, b), weight in edges.items()
        if communities[a] == communities[b]
    }
    volumes = Counter(communities[name] for name, _ in edges.elements())
    modularity = sum(internal_edges.values()) / edges.total() - sum(
        (volume / edges.total()) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.85


def test_sigma_clipped_outliers(spark, data_dir, titles):
    expected = []
    for type_name in {row["type"] for row in titles} - {None}:
        remaining = {
            row["record_id"]: row["imdb_rating"]
            for row in titles
            if row["type"] == type_name
        }
        remaining, iteration = {
            record_id: rating
            for record_id, rating in remaining.items()
            if rating is not None
        }, 0
        while len(set(remaining.values())) > 1:
            iteration, mean_rating, stddev = (
                iteration + 1,
                mean(remaining.values()),
                stdev(remaining.values()),
            )
            outlier_zscores = {
                record_id: z
                for record_id, rating in remaining.items()
                if abs(z := (rating - mean_rating) / stddev) > 3
            }
            if not outlier_zscores:
                break
            expected += [
                (record_id, type_name, remaining.pop(record_id), iteration, z)
                for record_id, z in outlier_zscores.items()
            ]
    assert max(row[3] for row in expected) > 1
    assert_same_rows(outliers.clipped_rating_outliers(spark, data_dir), expected)


def test_genre_band_rules(spark, data_dir, titles):
    transactions = [
        (sorted(brute_force.names(row["genre"])), brute_force.band(row["imdb_rating"]))
        for row in titles
    ]
    transactions = [(genres, band) for genres, band in transactions if band]
    rule_counts = Counter(
        (",".join(itemset), band)
        for genres, band in transactions
        for size in range(1, len(genres) + 1)
        for itemset in combinations(genres, size)
    )
    itemset_counts = Counter(genres for genres, _ in rule_counts.elements())
    band_counts = Counter(band for _, band in transactions)
    expected = [
        (
            genres,
            band,
            n,
            n / itemset_counts[genres],
            n / itemset_counts[genres] * len(transactions) / band_counts[band],
        )
        for (genres, band), n in rule_counts.items()
        if n >= max(5, len(transactions) / 1000)
    ]
    assert_same_rows(breakdowns.genre_band_rules(spark, data_dir), expected)


def test_forecast(spark, data_dir, titles):
    additions = [
        (row["added_at"].year * 12 + row["added_at"].month - 1, row["genre"])
        for row in titles
        if row["added_at"]
    ]
    history = range(
        min(month for month, _ in additions) + 1,
        max(month for month, _ in additions) + 1,
    )
    horizon = range(history.stop, history.stop + 12)
    counts = Counter(
        (name, month)
        for month, genre in additions
        if month in history
        for name in brute_force.names(genre)
    )

    def build_design_matrix(months):
        return np.array(
            [
                [month - history.start, *(month % 12 == np.arange(12))]
                for month in months
            ],
            dtype=float,
        )

    expected = {}
    for name in {name for name, _ in counts}:
        coefficients = np.linalg.lstsq(
            build_design_matrix(history),
            [counts[name, month] for month in history],
            rcond=None,
        )[0]
        expected |= {
            (name, date(month // 12, month % 12 + 1, 1)): value
            for month, value in zip(
                horizon, build_design_matrix(horizon) @ coefficients
            )
        }
    actual = {
        (name, month): value
        for name, month, value in trends.additions_forecast(spark, data_dir).collect()
    }
    assert expected and actual == pytest.approx(expected, abs=0.0000501)


@pytest.mark.parametrize(
    ("last_month", "n_rows"), [(date(2021, 12, 1), 0), (date(2022, 1, 1), 12)]
)
def test_forecast_requires_two_years_of_history_after_launch(spark, last_month, n_rows):
    added_dates = (date(2020, 1, 31), last_month)
    titles_df = create_df(
        spark,
        "staged_titles",
        [{"added_at": added_at, "genre": "Drama"} for added_at in added_dates],
    )
    assert len(additions_forecast(titles_df).collect()) == n_rows


def test_regression(spark, data_dir, titles):
    terms = ["intercept", "runtime_min", "metascore", "log_votes"]
    _, values = brute_force.build_measure_matrix(titles, ["imdb_rating", *terms[1:]])
    ratings = values[:, 0]
    design_matrix = np.column_stack([np.ones(len(values)), values[:, 1:]])
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, ratings, rcond=None
    )
    r_squared = 1 - residual_sum_squares / ((ratings - ratings.mean()) ** 2).sum()
    expected = [
        (term, value, r_squared, len(values))
        for term, value in zip(terms, coefficients)
    ]
    assert_same_rows(measures.rating_regression(spark, data_dir), expected)


def test_principal_components(spark, data_dir, titles):
    columns = ["imdb_rating", "log_votes", "metascore", "runtime_min"]
    _, values = brute_force.build_measure_matrix(titles, columns)
    _, singular_values, vectors = np.linalg.svd(
        (values - values.mean(axis=0)) / values.std(axis=0), full_matrices=False
    )
    expected = [
        (
            component,
            column,
            loading * np.sign(max(vector, key=abs)),
            singular_value**2 / values.size,
        )
        for component, (singular_value, vector) in enumerate(
            zip(singular_values, vectors), start=1
        )
        for column, loading in zip(columns, vector)
    ]
    assert_same_rows(measures.measure_components(spark, data_dir), expected)


def test_multivariate_outliers(spark, data_dir, titles):
    rows, values = brute_force.build_measure_matrix(
        titles, ["runtime_min", "metascore", "imdb_rating", "log_votes"]
    )
    deviations = values - values.mean(axis=0)
    squared_distances = (deviations @ np.linalg.inv(np.cov(values.T)) * deviations).sum(
        axis=1
    )
    expected = [
        (row["record_id"], row["title"], distance)
        for row, distance in zip(rows, squared_distances)
        if distance > 18.47
    ]
    assert expected
    assert_same_rows(outliers.multivariate_outliers(spark, data_dir), expected)


def test_constant_and_collinear_measures(spark):
    titles_df = spark.range(1, 60).selectExpr(
        "id AS record_id",
        "'x' AS title",
        "id * 1D AS runtime_min",
        "id * 7D % 13 AS metascore",
        "id * id * 1D AS imdb_votes",
    )
    constant_df = titles_df.selectExpr("*", "6.1D AS imdb_rating")
    assert_same_rows(
        measure_plans.rating_regression(constant_df).drop("term"),
        [(6.1, None, 59)] + [(0.0, None, 59)] * 3,
    )
    assert measure_plans.compute_principal_components(constant_df).isEmpty()

    collinear_df = titles_df.withColumnRenamed("metascore", "imdb_rating").selectExpr(
        "*", "runtime_min / 3 + 1 AS metascore"
    )
    assert (
        collect_rows(measure_plans.rating_regression(collinear_df).drop("term"))
        == [(None, None, 59)] * 4
    )
    assert multivariate_outliers(collinear_df, threshold=0).isEmpty()


def test_scatter_sample(spark, data_dir, titles):
    ratings = {
        row["record_id"]: row["imdb_rating"]
        for row in titles
        if row["imdb_rating"] is not None
    }
    mean_rating = mean(ratings.values())
    threshold = 2 * stdev(ratings.values())
    strata = defaultdict(dict)
    for record_id, rating in ratings.items():
        strata[
            (
                "high"
                if rating > mean_rating + threshold
                else "low" if rating < mean_rating - threshold else "normal"
            )
        ][record_id] = rating
    sample = outliers.zscore_scatter_sample(spark, data_dir).collect()
    for outlier_class, population in strata.items():
        sampled_ratings = {
            row.record_id: row.imdb_rating
            for row in sample
            if row.outlier_class == outlier_class
        }
        assert (
            len(sampled_ratings) == min(len(population), 1000)
            and sampled_ratings.items() <= population.items()
        )
        assert sum(
            row.weight for row in sample if row.outlier_class == outlier_class
        ) == pytest.approx(len(population))
        assert abs(
            mean(sampled_ratings.values()) - mean(population.values())
        ) <= 0.15 * np.std(list(population.values()))


def test_approx_distinct_directors_within_tolerance(spark, data_dir, titles):
    directors_by_group = defaultdict(set)
    for row in (
        row for row in titles if row["added_at"] and brute_force.names(row["director"])
    ):
        for genre in brute_force.names(row["genre"]):
            for period in (str(row["added_at"].year), "all"):
                directors_by_group[genre, period].update(
                    brute_force.names(row["director"])
                )
    actual = {
        (genre, period): n
        for genre, period, n in estimates.approx_distinct_directors(
            spark, data_dir
        ).collect()
    }
    assert actual == pytest.approx(
        {key: len(names) for key, names in directors_by_group.items()}, rel=0.05, abs=2
    )


def test_approx_vote_quantiles_rank_error_within_half_percent(spark, data_dir, titles):
    votes = defaultdict(list)
    for row in (
        row
        for row in titles
        if row["country"] is not None and row["imdb_votes"] is not None
    ):
        votes[row["country"].split(",")[0].strip(brute_force.SPACE_CHARS)].append(
            row["imdb_votes"]
        )
    actual = collect_rows(estimates.approx_vote_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(country, p, len(votes[country])) for country in votes for p in (50, 90, 99)],
    )
    for country, percentile, _, estimate in actual:
        values = np.array(votes[country])
        assert estimate in values
        assert (
            100 * (values < estimate).mean() - 0.5
            <= percentile
            <= 100 * (values <= estimate).mean() + 0.5
        )


def test_approx_busiest_people_returns_heavy_hitters_with_exact_counts(spark, data_dir):
    raw_rows = read_rows(data_dir, "raw_titles")
    expected = []
    for role, column in (("director", "director"), ("actor", "actors")):
        credit_counts = Counter(
            name
            for row in raw_rows
            for name in brute_force.names(brute_force.present(row[column]))
        )
        expected += [
            (role, name, n)
            for name, n in credit_counts.items()
            if n * 1000 >= credit_counts.total()
        ]
    assert_same_rows(estimates.approx_busiest_people(spark, data_dir), expected)
