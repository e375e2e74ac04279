"""Check that streaming output is unaffected by arrival order or by failures just before or after a batch commit."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import create_df
from titlemart.operators.moments import Scale
from titlemart.plans.changes import MISSING_ID_TABLE
from titlemart.plans.deliveries import REJECTED_TABLE
from titlemart.schema import RATING_READINGS
from titlemart.sources import tables
from titlemart.sources.store import Draft, Store
from titlemart.streaming import catalog, ratings
from titlemart.streaming.feeds import replay, read_parquet_stream

ALERTS = partial(ratings.outlier_alerts, baseline=Scale(6.5, 0.3))


def daily_genre_ratings(readings):
    rows = [{"imdb_id": imdb_id, "genre": "A, B"} for imdb_id in ("hot", "t1", "t2")]
    titles_df = create_df(readings.sparkSession, "staged_titles", rows)
    return ratings.daily_genre_ratings(readings, ratings.genres_by_id(titles_df))


def read(snapshot, table):
    return snapshot.read(table) if isinstance(table, str) else table.read(snapshot)


@pytest.mark.parametrize(
    ("feed", "make_job", "outputs"),
    [
        (tables.raw_titles, catalog.quarterly_additions, [catalog.ADDITIONS_TABLE]),
        (
            tables.title_changes,
            catalog.current_titles,
            [catalog.CURRENT_TITLES, MISSING_ID_TABLE],
        ),
        (
            tables.export_files,
            catalog.delivered_staging,
            [catalog.DELIVERED_STAGING, REJECTED_TABLE],
        ),
        (tables.rating_readings, ALERTS, [ratings.ALERTS_TABLE]),
        (tables.rating_readings, ratings.vote_momentum, [ratings.VOTE_MOMENTUM]),
        (
            tables.rating_readings,
            ratings.hourly_ratings,
            [ratings.HOURLY_TABLE, ratings.LATE_TABLE],
        ),
        (tables.rating_readings, daily_genre_ratings, [ratings.DAILY_TABLE]),
    ],
    ids=["additions", "titles", "deliveries", "alerts", "momentum", "hourly", "daily"],
)
def test_output_is_unaffected_by_arrival_order_and_failures(
    spark, odd_dir, tmp_path, monkeypatch, feed, make_job, outputs
):
    source_df = feed(spark, odd_dir)
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "troubled")
    original_publish = Draft.publish

    def run_job():
        make_job(read_parquet_stream(spark, input_dir, source_df.schema)).start(
            output_dir
        ).awaitTermination()

    def fail_before_publish(draft):
        raise OSError("stopped")

    def fail_after_publish(draft):
        original_publish(draft)
        raise OSError("stopped")

    # A random split delivers rows out of order and spreads duplicates across batches.
    for batch_df, failing_publish in zip(
        source_df.randomSplit([1.0] * 3, seed=1),
        (fail_after_publish, fail_before_publish, None),
    ):
        batch_df.write.mode("append").parquet(input_dir)
        if failing_publish:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(Draft, "publish", failing_publish)
                run_job()
        run_job()

    expected_snapshot = replay(
        source_df, source_df.columns[0], make_job, str(tmp_path / "calm"), n_batches=1
    )
    for table in outputs:
        assert not read(expected_snapshot, table).isEmpty()
        assert_same_rows(
            read(Store(spark, output_dir).snapshot(), table),
            read(expected_snapshot, table),
        )


def test_late_readings_are_routed_to_late_table_exactly_once(spark, odd_dir, tmp_path):
    readings = tables.rating_readings(spark, odd_dir)
    snapshot = replay(readings, "reading_id", ratings.hourly_ratings, str(tmp_path))
    late_rows = [
        tuple(row)
        for row in set(readings.collect())
        if (
            row.arrived_at - row.read_at.replace(minute=0, second=0, microsecond=0)
        ).total_seconds()
        > 3 * 3600
    ]
    assert_same_rows(snapshot.read(ratings.LATE_TABLE), late_rows)
    with pytest.raises(FileExistsError):
        replay(readings, "reading_id", ratings.hourly_ratings, str(tmp_path))


def test_horizon_deduplicates_without_dropping_late_readings(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "alerts")
    for day_by_id in ({1: 1, 2: 20}, {1: 1, 2: 20, 3: 2, 4: 19}):
        rows = [
            {
                "reading_id": reading_id,
                "read_at": datetime(2025, 1, day),
                "imdb_rating": 1.0,
            }
            for reading_id, day in day_by_id.items()
        ]
        create_df(spark, "rating_readings", rows).write.mode("append").parquet(
            input_dir
        )
        ALERTS(
            read_parquet_stream(spark, input_dir, RATING_READINGS), horizon="5 days"
        ).start(output_dir).awaitTermination()
    alerts_df = Store(spark, output_dir).snapshot().read(ratings.ALERTS_TABLE)
    assert sorted(row.reading_id for row in alerts_df.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    ("horizon", "forgets"), [(None, False), ("1 millisecond", True)]
)
def test_horizon_evicts_expired_state_and_still_counts_late_readings(
    spark, tmp_path, horizon, forgets
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "momentum")
    n_evicted = 0
    for month_by_id in ({1: 1, 2: 3}, {3: 1}):
        rows = [
            {
                "reading_id": reading_id,
                "imdb_id": "t1",
                "imdb_votes": 5.0 * reading_id,
                "read_at": datetime(2025, month, 1),
            }
            for reading_id, month in month_by_id.items()
        ]
        create_df(spark, "rating_readings", rows).write.mode("append").parquet(
            input_dir
        )
        query = ratings.vote_momentum(
            read_parquet_stream(spark, input_dir, RATING_READINGS), horizon=horizon
        ).start(output_dir)
        query.awaitTermination()
        n_evicted += sum(
            state.numRowsRemoved
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
    assert bool(n_evicted) == forgets
    assert collect_rows(
        ratings.VOTE_MOMENTUM.read(Store(spark, output_dir).snapshot()).select(
            "vote_gain"
        )
    ) == 7 * [(10.0,)]
