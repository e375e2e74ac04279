"""Merges are idempotent and independent of batch order."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import create_df, read_rows
from titlemart.plans.changes import GenreTotals, StoredCatalog
from titlemart.plans.readings import POLLED_MEASURES, RatedCatalog
from titlemart.queries.changes import (
    REFRESH_GENRE_TOTALS_SQL,
    REFRESH_TITLE_RATINGS_SQL,
    UPSERT_TITLE_CHANGES_SQL,
)
from titlemart.sources.store import Draft, Store
from titlemart.sources.tables import rating_readings, staged_titles, title_changes


def test_upsert_ignores_stale_and_replayed_changes(spark, odd_dir, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path))
    changes = title_changes(spark, odd_dir)
    catalog.load(staged_titles(spark, odd_dir))
    for batch in (
        changes.where("month(changed_at) = 3"),
        changes.where("month(changed_at) < 3"),
        changes,
    ):
        catalog.apply(batch)
    assert_matches_sql(catalog.titles(), UPSERT_TITLE_CHANGES_SQL, odd_dir)
    catalog.compact()
    catalog.apply(changes.where("month(changed_at) < 3"))
    assert_matches_sql(catalog.titles(), UPSERT_TITLE_CHANGES_SQL, odd_dir)

    feed = read_rows(odd_dir, "title_changes")
    missing_key_changes = {
        (row["change_id"],)
        for row in feed
        if brute_force.present(row["imdb_id"]) is None
    }
    assert_same_rows(
        catalog.unidentified_changes().select("change_id"), missing_key_changes
    )


def test_failed_merge_leaves_table_unchanged(spark, odd_dir, tmp_path, monkeypatch):
    def fail_publish(draft):
        raise OSError("stopped")

    catalog = StoredCatalog(spark, str(tmp_path))
    titles = staged_titles(spark, odd_dir)
    catalog.load(titles)
    monkeypatch.setattr(Draft, "publish", fail_publish)
    with pytest.raises(OSError):
        catalog.apply(title_changes(spark, odd_dir))
    assert_same_rows(catalog.titles().drop("change_id"), titles.drop("record_id"))


def test_genre_totals_retract_updated_and_deleted_rows(spark, tmp_path):
    def create_change_df(change_id, day, kind, **fields):
        row = {
            "change_id": change_id,
            "changed_at": datetime(2025, 1, day),
            "change_kind": kind,
            "imdb_id": "t1",
        }
        return create_df(spark, "title_changes", [row | fields])

    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    totals = GenreTotals(spark, str(tmp_path))
    titles = [
        {"imdb_id": imdb_id, "genre": "Drama", "imdb_rating": 6.1}
        for imdb_id in ("t1", "t1", None)
    ]
    totals.load(create_df(spark, "staged_titles", titles))
    for _ in range(2):
        totals.apply(
            january,
            create_change_df(1, 5, "upsert", genre="Drama, Short", imdb_rating="1e30"),
        )
    totals.apply(february, create_change_df(2, 20, "delete"))
    totals.apply(
        march, create_change_df(3, 10, "upsert", genre="Short", imdb_rating="9")
    )
    assert_same_rows(
        totals.history(),
        [
            (january, "Drama", 2, 5e29),
            (january, "Short", 1, 1e30),
            (february, "Drama", 1, 6.1),
            (march, "Drama", 1, 6.1),
        ],
    )


def test_genre_totals_complete_partial_month_and_ignore_replay(
    spark, odd_dir, tmp_path
):
    totals = GenreTotals(spark, str(tmp_path))
    changes = title_changes(spark, odd_dir)
    totals.load(staged_titles(spark, odd_dir))
    totals.apply_by_arrival_month(
        changes.where("month(arrived_at) = 1 AND change_id % 2 = 0")
    )
    totals.apply_by_arrival_month(changes)
    assert_matches_sql(totals.history(), REFRESH_GENRE_TOTALS_SQL, odd_dir)
    version = Store(spark, str(tmp_path)).snapshot().version
    totals.apply_by_arrival_month(changes)
    assert Store(spark, str(tmp_path)).snapshot().version == version


def test_refresh_ignores_stale_and_replayed_readings(spark, odd_dir, tmp_path):
    catalog = RatedCatalog(spark, str(tmp_path))
    titles = staged_titles(spark, odd_dir)
    readings = rating_readings(spark, odd_dir)
    catalog.load(titles)
    for batch in (
        readings.where(F.month("read_at") == 3),
        readings,
        readings.where(F.month("read_at") < 3),
    ):
        catalog.refresh(batch)
    refreshed_df = catalog.titles().select(
        "record_id", "imdb_id", *POLLED_MEASURES, "last_read_at"
    )
    assert_matches_sql(refreshed_df, REFRESH_TITLE_RATINGS_SQL, odd_dir)
    assert_same_rows(
        catalog.titles().drop(*POLLED_MEASURES, "last_read_at"),
        titles.drop(*POLLED_MEASURES),
    )
