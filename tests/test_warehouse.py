"""Tests for warehouse failure recovery, idempotent loads and the key integrity audit."""

import pytest
from pyspark.sql.functions import raise_error

from tests.comparing import assert_same_rows
from tests.samples import create_df
from titlemart.plans import star, warehouse_audit
from titlemart.plans.warehouse import (
    WarehouseBuild,
    append_to_warehouse,
    build_warehouse,
)
from titlemart.sources.store import Draft, MissingTableError


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def first_load(spark):
    titles = [
        {"imdb_id": "t1", "type": "series", "genre": "Drama, Short"},
        {"type": "movie"},
    ]
    return create_df(spark, "staged_titles", titles)


@pytest.fixture
def second_load(spark):
    return create_df(
        spark,
        "staged_titles",
        [{"imdb_id": "t2", "type": "episode", "genre": "Comedy, Drama"}],
    )


@pytest.fixture
def break_fact_table(monkeypatch):
    """Return a function that makes fact table writes fail until ``monkeypatch.undo()`` is called."""
    original_write = Draft.write

    def write_or_fail(draft, name, *args):
        if name == star.FACT_TABLE:
            raise OSError("disk full")
        original_write(draft, name, *args)

    return lambda: monkeypatch.setattr(Draft, "write", write_or_fail)


def folders(warehouse):
    return {name: warehouse.tables.folders(name) for name in star.TABLES}


def test_new_session_resolves_tables_by_name(spark, first_load, root):
    build_warehouse(first_load, root)
    reopened = star.open_warehouse(spark.newSession(), root)
    assert [reopened.sql(f"SELECT * FROM {name}").count() for name in star.TABLES] == [
        2,
        2,
        0,
        0,
        2,
        2,
        2,
    ]


def test_opening_missing_or_incomplete_warehouse_raises(spark, first_load, root):
    with pytest.raises(MissingTableError, match="no finished warehouse"):
        star.open_warehouse(spark, root)
    WarehouseBuild(first_load, root, "monday").store_dimensions()
    with pytest.raises(MissingTableError, match="no finished warehouse"):
        star.open_warehouse(spark, root)


def test_failed_build_resumes_without_recomputing_tables(
    first_load, root, tmp_path, break_fact_table, monkeypatch
):
    break_fact_table()
    with pytest.raises(OSError):
        build_warehouse(first_load, root, "monday")
    monkeypatch.undo()

    unreadable_df = first_load.withColumn(
        "title", raise_error("the input was read again").cast("string")
    )
    resumed = build_warehouse(unreadable_df, root, "monday")
    expected = build_warehouse(first_load, str(tmp_path / "unbroken"))
    assert resumed.tables.store.unused_folders() == []
    for name in star.TABLES:
        assert_same_rows(resumed.table(name), expected.table(name))


def test_failed_rebuild_or_append_leaves_warehouse_unchanged(
    spark, first_load, second_load, root, break_fact_table
):
    original = build_warehouse(first_load, root)
    break_fact_table()
    with pytest.raises(OSError):
        build_warehouse(second_load, root)
    with pytest.raises(OSError):
        append_to_warehouse(second_load, root, "tuesday")
    assert folders(star.open_warehouse(spark, root)) == folders(original)
    assert original.table(star.FACT_TABLE).count() == 2


def test_rebuild_replaces_all_data_without_affecting_existing_readers(
    spark, first_load, second_load, root
):
    original = build_warehouse(first_load, root)
    build_warehouse(second_load, root)
    genres_sql = "SELECT imdb_id, genre_name FROM bridge_title_genre FULL JOIN dim_genre USING (genre_sk)"
    assert_same_rows(
        star.open_warehouse(spark, root).sql(genres_sql),
        [("t2", "Comedy"), ("t2", "Drama")],
    )
    assert_same_rows(original.sql(genres_sql), [("t1", "Drama"), ("t1", "Short")])


def test_append_is_idempotent_and_preserves_surrogate_keys_and_files(
    first_load, second_load, root
):
    before = build_warehouse(first_load, root)
    after = append_to_warehouse(second_load, root, "tuesday")
    assert_same_rows(
        after.table(star.GENRE.table), [(1, "Drama"), (2, "Short"), (3, "Comedy")]
    )
    assert {name: paths[:1] for name, paths in folders(after).items()} == folders(
        before
    )
    assert folders(append_to_warehouse(second_load, root, "tuesday")) == folders(after)


@pytest.mark.parametrize(
    ("keys", "finding"),
    [
        ("array(type_sk + 1)", "'dangling_keys': 1"),
        ("array(1L, type_sk)", "'repeated_keys': 3"),
    ],
)
def test_audit_fails_on_dangling_or_duplicate_keys(first_load, root, keys, finding):
    draft = build_warehouse(first_load, root).tables.draft()
    draft.write(
        star.TYPE.table,
        draft.read(star.TYPE.table).selectExpr(
            f"explode({keys}) AS type_sk", "type_name"
        ),
    )
    with pytest.raises(warehouse_audit.KeyIntegrityError, match=finding):
        warehouse_audit.audit(star.Warehouse(draft.publish()))
