"""Streaming jobs over rating readings. Each deduplicates its input; for ``horizon``, see ``deduplicate_stream``."""

from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    to_date,
    try_divide,
    window,
)

from titlemart.functions.labels import outlier_class
from titlemart.functions.numeric import round_to
from titlemart.functions.periods import utc_ntz_to_timestamp, timestamp_to_utc_ntz
from titlemart.operators.joins import prune_buckets
from titlemart.operators.keyed_table import KeyedTable
from titlemart.operators.moments import Scale
from titlemart.operators.tabular import explode_distinct, require
from titlemart.plans.readings import READING_ORDER
from titlemart.sources.scratch import bucketed, materialize
from titlemart.sources.store import Draft
from titlemart.streaming.feeds import deduplicate_stream
from titlemart.streaming.sink import StreamJob

ALERTS_TABLE = "outlier_alerts"
DAILY_TABLE = "daily_genre_ratings"
HOURLY_TABLE = "hourly_ratings"
LATE_TABLE = "late_readings"
VOTE_MOMENTUM = KeyedTable("vote_momentum", ["imdb_id", "period_start"])


def outlier_alerts(
    readings: DataFrame, baseline: Scale, horizon: str | None = None
) -> StreamJob:
    """Append an alert for each reading whose rating is an outlier against a fixed baseline."""
    z_score = baseline.z("imdb_rating")
    outliers = readings.drop("arrived_at", "imdb_votes", "metascore").where(
        outlier_class(z_score) != "normal"
    )
    alerts = deduplicate_stream(outliers, "reading_id", horizon).select(
        "reading_id",
        "imdb_id",
        "read_at",
        "imdb_rating",
        round_to(z_score, 2).alias("z_score"),
        outlier_class(z_score).alias("outlier_class"),
    )
    return StreamJob(
        alerts, lambda draft, batch_df: draft.append(ALERTS_TABLE, batch_df)
    )


def vote_momentum(
    readings: DataFrame, days: int = 7, horizon: str | None = None
) -> StreamJob:
    """Maintain each title's vote gain over sliding windows of ``days`` days, with a new window every midnight."""
    vote_readings = require(readings, "imdb_id", "imdb_votes").drop(
        "arrived_at", "imdb_rating", "metascore"
    )
    sortable_votes = struct(*READING_ORDER, "imdb_votes")
    windowed = (
        deduplicate_stream(vote_readings, "reading_id", horizon)
        .groupBy(
            "imdb_id", window(utc_ntz_to_timestamp("read_at"), f"{days} days", "1 day")
        )
        .agg(
            count("*").alias("n_readings"),
            F.min(sortable_votes).alias("first"),
            F.max(sortable_votes).alias("last"),
        )
    )
    vote_gains = windowed.where("n_readings > 1").select(
        "imdb_id",
        to_date(timestamp_to_utc_ntz("window.start")).alias("period_start"),
        "n_readings",
        expr("last.imdb_votes - first.imdb_votes AS vote_gain"),
    )
    return StreamJob(vote_gains, VOTE_MOMENTUM.merge, "update")


def hourly_ratings(
    readings: DataFrame,
    cutoff: timedelta = timedelta(hours=2),
    horizon: str | None = None,
) -> StreamJob:
    """Maintain hourly rating aggregates, quarantining readings that arrive over ``cutoff`` after their window ends.

    Lateness is based on each reading's own arrival time. A watermark would make it depend on other rows.
    """

    def store_batch(draft: Draft, batch_df: DataFrame) -> None:
        windowed = materialize(batch_df).withColumn("hour", window("read_at", "1 hour"))
        flagged = windowed.withColumn(
            "is_late", col("arrived_at") - col("hour.end") > lit(cutoff)
        )
        draft.append(LATE_TABLE, flagged.where("is_late").select(*readings.columns))
        increments = flagged.selectExpr(
            "hour.start AS hour_start",
            "bigint(NOT is_late) AS n_on_time",
            "bigint(is_late) AS n_late",
            "bigint(NOT is_late AND imdb_rating IS NOT NULL) AS n_rated",
            "IF(is_late, NULL, imdb_rating) AS rating_sum",
        )
        _update_rating_aggregates(
            draft, HOURLY_TABLE, ["hour_start"], increments, "n_rated"
        )

    return StreamJob(deduplicate_stream(readings, "reading_id", horizon), store_batch)


def genres_by_id(titles: DataFrame) -> DataFrame:
    """Return the distinct (imdb_id, genre_name) pairs across all catalog rows."""
    genres = explode_distinct(require(titles, "imdb_id"), "genre", "genre_name")
    return genres.select("imdb_id", "genre_name").distinct()


def bucketed_genres(titles: DataFrame) -> AbstractContextManager[DataFrame]:
    """Bucket ``genres_by_id`` by ID, so micro-batches never shuffle it and small ones can prune buckets."""
    return bucketed(genres_by_id(titles), "imdb_id")


def daily_genre_ratings(
    readings: DataFrame, genres: DataFrame, horizon: str | None = None
) -> StreamJob:
    """Maintain the daily reading count, title count and mean rating per genre.

    For best performance, get ``genres`` from ``bucketed_genres``. Each micro-batch is pre-aggregated by title and day
    before the genre join, so a frequently polled title contributes one row per day. Streaming state tracks every
    (title, day) pair, so a title is counted once however late a reading arrives, and a batch looks up only its own keys.
    """

    def store_batch(draft: Draft, batch_df: DataFrame) -> None:
        title_totals = batch_df.groupBy("reading_date", "imdb_id").agg(
            count("imdb_rating").alias("n_readings"),
            F.sum("imdb_rating").alias("rating_sum"),
            count("title_day").alias("n_titles"),
        )
        title_totals = materialize(title_totals)
        increments = title_totals.join(
            prune_buckets(genres, title_totals, "imdb_id"), "imdb_id"
        ).drop("imdb_id")
        _update_rating_aggregates(
            draft, DAILY_TABLE, ["reading_date", "genre_name"], increments, "n_readings"
        )

    rated = require(readings, "imdb_id", "imdb_rating").withColumn(
        "reading_date", to_date("read_at")
    )
    ratings = rated.select("reading_date", "imdb_id", "reading_id", "imdb_rating")
    title_days = rated.selectExpr(
        "reading_date", "imdb_id", "concat_ws(' ', reading_date, imdb_id) AS title_day"
    )
    new_ratings = deduplicate_stream(ratings, "reading_id", horizon)
    new_title_days = deduplicate_stream(title_days, "title_day")
    return StreamJob(
        new_ratings.unionByName(new_title_days, allowMissingColumns=True), store_batch
    )


def _update_rating_aggregates(
    draft: Draft, table: str, keys: list[str], increments: DataFrame, count_column: str
) -> None:
    """Add counts and ``rating_sum`` to an aggregate table and recompute ``avg_rating``.

    The table's size depends on the time range covered, not on the number of readings.
    """
    if table in draft:
        increments = increments.unionByName(draft.read(table).drop("avg_rating"))
    totals = increments.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in increments.columns if name not in keys)
    )
    draft.write(
        table, totals.withColumn("avg_rating", try_divide("rating_sum", count_column))
    )
