"""Check reports and chart data against hand-computed results, using both staging rows and a persisted warehouse."""

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import SMALL_EXPORT_CSV, create_df
from titlemart.plans import charts, reports
from titlemart.plans.cleaning import clean_titles, run_cleaning
from titlemart.plans.star import StagedStarSchema
from titlemart.plans.warehouse import build_warehouse
from titlemart.sources.csv_files import read_text_csv


@pytest.fixture(scope="module", params=["staged", "stored"])
def star(spark, request, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    (folder / "export.csv").write_text(SMALL_EXPORT_CSV, encoding="utf-8")
    staging_df = clean_titles(read_text_csv(spark, str(folder / "export.csv")))
    return (
        StagedStarSchema(staging_df)
        if request.param == "staged"
        else build_warehouse(staging_df, str(folder / "warehouse"))
    )


def rated(spark, *ratings):
    titles = [
        {"title": f"{rating}", "type": "movie", "imdb_rating": rating}
        for rating in ratings
    ]
    return StagedStarSchema(create_df(spark, "staged_titles", titles))


def test_top_genres(star):
    expected = [
        ("Animation", 6.5, 1),
        ("Comedy", 6.45, 2),
        ("Drama", 6.0, 3),
        ("", 4.9, 1),
    ]
    assert collect_rows(reports.top_genres(star)) == expected


def test_quarterly_additions(star):
    expected = [(2019, 4, 2, "movie"), (2020, 1, 1, "series"), (2020, 2, 2, "movie")]
    assert collect_rows(reports.quarterly_additions(star)) == expected


def test_top_countries(star):
    assert collect_rows(reports.top_countries(star)) == [
        ("USA", 3, 7.0, 102),
        ("Australia", 1, 6.5, 7),
        ("UK", 1, 5.0, 1),
    ]


def test_decade_trend(star):
    decades = [
        (1930, 1, 5.0, 55),
        (1940, 1, 7.0, 90),
        (1990, 1, 8.0, 70),
        (2000, 1, 4.9, 40),
        (2010, 1, 6.5, None),
    ]
    assert collect_rows(reports.decade_trend(star)) == decades
    assert collect_rows(reports.decade_trend(star, min_year=1940)) == decades[1:]
    assert [row.decade for row in reports.decade_trend(star, width=1).collect()] == [
        1937,
        1940,
        1999,
        2008,
        2018,
    ]


def test_type_comparison(star):
    assert collect_rows(reports.type_comparison(star)) == [
        ("episode", 1, None, 4.9, 50, 40),
        ("movie", 4, 73, 6.33, 95648, 61.7),
        ("series", 1, 7, 6.5, 900, None),
    ]


def test_rating_bands(star):
    assert collect_rows(reports.rating_bands(star)) == [
        ("average", "movie", 2, 1500),
        ("below_average", "episode", 1, 50),
        ("excellent", "movie", 1, 283945),
        ("good", "series", 1, 900),
    ]


def test_correlations(star):
    assert collect_rows(reports.metric_correlations(star)) == [
        (0.6343, 0.9459, 0.6255, 4)
    ]
    assert collect_rows(charts.correlation_pairs(star))[1] == (
        "corr_votes",
        0.9459,
        "non_negative",
    )


def test_top_outliers_zscores_exclude_titles_without_type(star):
    expected = [
        ("Alpha", 1.51),
        ("Delta", -0.93),
        ('Gamma, the "long" cut', -0.85),
        ("Beta", 0.33),
        ("Zeta", -0.06),
    ]
    assert (
        collect_rows(reports.top_outliers(star).select("title", "z_score")) == expected
    )


def test_zscore_distribution_includes_titles_without_type(star):
    scores_df = charts.zscore_distribution(star).select("position", "z_score")
    assert_same_rows(scores_df, enumerate([-1.12, -1.03, -0.20, 0.22, 0.64, 1.48]))
    assert charts.outlier_labels(star).isEmpty()


def test_additions_matrix(star):
    matrix_df = charts.additions_matrix(star)
    assert matrix_df.columns == ["period", "movie", "series"]
    assert collect_rows(matrix_df) == [
        ("2019 Q4", 2, 0),
        ("2020 Q1", 0, 1),
        ("2020 Q2", 2, 0),
    ]


def test_duplicate_id_counts_reflect_join_fan_out(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "'t1' AS imdb_id", "'Drama' AS genre", "7D + id % 2 AS imdb_rating"
    )
    assert collect_rows(reports.top_genres(StagedStarSchema(duplicates_df))) == [
        ("Drama", 7.5, 200_000**2)
    ]


@pytest.mark.parametrize(
    ("usual", "odd", "label"),
    [(7.0, 1.0, (0, "1.0", -2.85, "low")), (5.0, 9.5, (9, "9.5", 2.85, "high"))],
)
def test_labels_single_outlier(spark, usual, odd, label):
    assert collect_rows(charts.outlier_labels(rated(spark, *[usual] * 9, odd))) == [
        label
    ]


def test_outlier_class_uses_unrounded_zscore(spark):
    star = rated(spark, *[6.0] * 7, 4.0, 8.004)
    outliers_df = reports.top_outliers(star, 2).select("z_score", "outlier_class")
    assert collect_rows(outliers_df) == [(2.0, "high"), (-2.0, "normal")]
    assert collect_rows(charts.outlier_labels(star)) == [(8, "8.004", 2.0, "high")]


def test_top_outliers_breaks_ties_by_title(spark):
    assert [
        row.title for row in reports.top_outliers(rated(spark, 7.3, 6.1, 6.7)).collect()
    ] == ["6.1", "7.3", "6.7"]


@pytest.mark.parametrize("ratings", [[7.1], [0.1] * 30])
def test_zscore_is_null_for_constant_ratings(spark, ratings):
    scores_df = charts.zscore_distribution(rated(spark, *ratings)).select(
        "z_score", "outlier_class"
    )
    assert collect_rows(scores_df) == [(None, "normal")] * len(ratings)


@pytest.mark.parametrize("n_partitions", [1, 4, 200])
def test_mean_of_many_large_values_rounds_half_up(spark, n_partitions):
    columns = [
        "'movie' AS type",
        "7D AS imdb_rating",
        "1000001D + id % 2 AS imdb_votes",
    ]
    titles_df = spark.range(2_000_000, numPartitions=n_partitions).selectExpr(*columns)
    star = StagedStarSchema(
        titles_df.withColumns(
            dict.fromkeys(["runtime_min", "metascore"], titles_df.imdb_rating)
        )
    )
    assert reports.type_comparison(star).first().avg_votes == 1_000_002
    assert reports.rating_bands(star).first().avg_votes == 1_000_002


def test_genre_rating_with_hot_key_rounds_half_up(spark):
    columns = [
        "'hot' AS imdb_id",
        "'Drama' AS genre",
        "IF(id % 4 = 0, 8.0D, 8.1D) AS imdb_rating",
    ]
    star = StagedStarSchema(spark.range(1_999_996).selectExpr(*columns))
    assert collect_rows(reports.top_genres(star)) == [("Drama", 8.08, 1_999_996**2)]


def test_cleaning_report_counts_all_rows_and_previews_first_records(spark, tmp_path):
    rows = [
        {"record_id": n, "title": f"No. {n}", "imdb_votes": "1.2K" if n == 9 else "5"}
        for n in (9, 4, 30, 2, 7)
    ]
    report = run_cleaning(create_df(spark, "raw_titles", rows), str(tmp_path))
    assert [row.title for row in report.first_records] == ["No. 2", "No. 4", "No. 7"]
    assert report.n_rows == 5 and collect_rows(
        report.unreadable_votes.select("title")
    ) == [("No. 9",)]
