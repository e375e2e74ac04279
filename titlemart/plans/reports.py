"""The eight standard reports and the job that publishes them.

Nothing is deduplicated: duplicate rows and ids all count. Every report has a total order, so output is deterministic.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint

from titlemart.functions.labels import outlier_class, rating_band
from titlemart.functions.numeric import (
    mean_from_sums,
    pearson,
    round_to,
    split_summands,
)
from titlemart.functions.periods import bucket
from titlemart.operators.moments import with_zscore
from titlemart.operators.ordering import number_few, number_sorted, top_k
from titlemart.operators.tabular import require, summarize, union_all
from titlemart.plans.star import COUNTRY, TIME, TYPE, StarSchema, Warehouse
from titlemart.session import run_concurrently
from titlemart.sources.scratch import scratch_scope
from titlemart.sources.store import Snapshot, Store

# Maps each output column to the source column to average and the number of decimal places.
_MEANS = {
    "avg_rating": ("imdb_rating", 2),
    "avg_metascore": ("metascore", 1),
    "avg_runtime_min": ("runtime_min", 0),
    "avg_votes": ("imdb_votes", 0),
}

# Maps each output column to the measure that is correlated with the audience rating.
CORRELATIONS = {
    "corr_runtime": "runtime_min",
    "corr_votes": "imdb_votes",
    "corr_metascore": "metascore",
}


def _summarize_titles(titles: DataFrame, by: list[str], *means: str) -> DataFrame:
    return summarize(titles, by, **{name: _MEANS[name] for name in means})


def with_rating_zscores(titles: DataFrame) -> DataFrame:
    """Filter to rated titles and add the rating's z-score (raw ``z``, rounded ``z_score``) and ``outlier_class``."""
    scored = with_zscore(require(titles, "imdb_rating"), "imdb_rating")
    return scored.withColumns(
        {"z_score": round_to("z", 2), "outlier_class": outlier_class("z")}
    )


def genre_ratings(star: StarSchema) -> DataFrame:
    """Compute the mean rating per genre. A title counts once for each bridge row matching its id."""
    totals = star.genre_totals(
        require(star.titles(), "imdb_rating"), **split_summands("imdb_rating")
    )
    return totals.select(
        "genre_name",
        mean_from_sums(col("exact"), col("huge"), col("n_matches"), 2).alias(
            "avg_rating"
        ),
        col("n_matches").alias("n_titles"),
    )


def genre_type_matches(warehouse: Warehouse) -> DataFrame:
    """Count fact-to-bridge join matches by genre and type, including titles with no rating or type."""
    return warehouse.genre_totals(warehouse.titles(TYPE, how="left"), by=["type_name"])


def top_genres(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by rounded mean rating, with no minimum title count."""
    return top_k(genre_ratings(star), "avg_rating", k, ties=["genre_name"])


def quarterly_additions(star: StarSchema) -> DataFrame:
    """Count the titles added to the catalog by quarter and type."""
    keys = ["year", "quarter", "type_name"]
    return (
        _summarize_titles(star.titles(TIME, TYPE), keys)
        .select("year", "quarter", "n_titles", "type_name")
        .orderBy(*keys)
    )


def top_countries(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the top ``k`` main countries by number of rated titles."""
    rated = require(star.titles(COUNTRY), "imdb_rating")
    return top_k(
        _summarize_titles(rated, ["country_name"], "avg_rating", "avg_runtime_min"),
        "n_titles",
        k,
        ["country_name"],
    )


def decade_trend(
    star: StarSchema, min_year: int | None = None, width: int = 10
) -> DataFrame:
    """Compute counts and mean scores of rated titles by release decade; use ``width=1`` for yearly buckets."""
    rated = require(star.titles(), "release_year", "imdb_rating")
    if min_year is not None:
        rated = rated.where(col("release_year") >= min_year)
    bucketed = rated.withColumn("decade", bucket("release_year", width))
    return _summarize_titles(
        bucketed, ["decade"], "avg_rating", "avg_metascore"
    ).orderBy("decade")


def type_comparison(star: StarSchema) -> DataFrame:
    """Compute counts and mean measures by content type, including unrated titles."""
    means = ("avg_runtime_min", "avg_rating", "avg_votes", "avg_metascore")
    return _summarize_titles(star.titles(TYPE), ["type_name"], *means).orderBy(
        "type_name"
    )


def rating_bands(star: StarSchema) -> DataFrame:
    """Compute counts and mean votes by rating band and type."""
    banded = require(star.titles(TYPE), "imdb_rating").withColumn(
        "rating_band", rating_band("imdb_rating")
    )
    keys = ["rating_band", "type_name"]
    return _summarize_titles(banded, keys, "avg_votes").orderBy(*keys)


def metric_correlations(star: StarSchema) -> DataFrame:
    """Correlate runtime, votes and metascore with the rating. Null votes exclude a title from ``corr_votes`` only."""
    scored = require(star.titles(), "runtime_min", "imdb_rating", "metascore")
    corr_exprs = (
        round_to(pearson(measure, "imdb_rating"), 4).alias(name)
        for name, measure in CORRELATIONS.items()
    )
    return scored.agg(*corr_exprs, count("*").alias("n_titles"))


def top_outliers(star: StarSchema, k: int = 15) -> DataFrame:
    """Return the top ``k`` titles by absolute rating z-score, computed over titles with a non-null type."""
    # Round so that ratings equally far above and below the mean tie despite floating-point error in the mean.
    distance = rint(F.abs("z") * 1e12)
    outliers = top_k(
        with_rating_zscores(star.titles(TYPE)),
        distance,
        k,
        ["title", "type_name", "imdb_rating"],
    )
    return outliers.select(
        "title", "type_name", "imdb_rating", "z_score", "outlier_class"
    )


REPORTS = {
    "top_genres": top_genres,
    "quarterly_additions": quarterly_additions,
    "top_countries": top_countries,
    "decade_trend": decade_trend,
    "type_comparison": type_comparison,
    "rating_bands": rating_bands,
    "metric_correlations": metric_correlations,
    "top_outliers": top_outliers,
}
_FIXED_LENGTH_REPORTS = (
    "top_genres",
    "top_countries",
    "metric_correlations",
    "top_outliers",
)


def publish_reports(warehouse: Warehouse, location: str) -> Snapshot:
    """Publish all reports atomically, each under its name and with a ``position`` column recording row order."""
    spark = warehouse.spark
    draft = Store(spark, location).draft()

    def write_report(name: str) -> None:
        add_row_numbers = number_few if name in _FIXED_LENGTH_REPORTS else number_sorted
        draft.write(name, add_row_numbers(REPORTS[name](warehouse), start=1))

    with scratch_scope(spark):
        run_concurrently(spark, (partial(write_report, name) for name in REPORTS))
    return draft.publish()


def unpivot_reports(snapshot: Snapshot) -> DataFrame:
    """Unpivot all published reports into a single long-format table with one row per cell."""

    def unpivot_report(name: str) -> DataFrame:
        report = snapshot.read(name)
        stack_args = [
            f"'{column}', "
            + (
                f"{column}, double(NULL)"
                if dtype == "string"
                else f"string(NULL), double({column})"
            )
            for column, dtype in report.drop("position").dtypes
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text_value, number_value)"
        return report.selectExpr(f"'{name}' AS report", "position", stack_expr)

    return union_all(map(unpivot_report, REPORTS))
