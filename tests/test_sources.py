"""Tests for CSV I/O, the versioned table store and scratch storage."""

import csv
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import BYTE_ORDER_MARK, to_csv_text
from titlemart.operators.tabular import create_local_table
from titlemart.session import settings
from titlemart.sources import scratch
from titlemart.sources.csv_files import read_raw, read_typed, write_csv
from titlemart.sources.csv_records import read_records
from titlemart.sources.store import MissingTableError, Store, save_table

# All strings of length 1 to 3 built from characters that CSV readers often mishandle.
EDGE_CASE_TEXTS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in product('a ,"\\\n\r\t\0#🎬', repeat=size)
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [(text, 1e7 + 0.1, date(1500, 2, 28), text) for text in EDGE_CASE_TEXTS]
    rows += [(None,) * 4, ("N/A", None, None, "null")]
    df = create_local_table(
        spark, rows, "first string, number double, day date, last string"
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_typed(spark, str(tmp_path), df.schema), rows)


def test_csv_can_be_read_by_other_tools(spark, tmp_path):
    df = create_local_table(
        spark,
        [(text, date(2020, 5, 1)) for text in EDGE_CASE_TEXTS],
        "text string, day date",
    )
    records = []
    for part_file in Path(write_csv(df, str(tmp_path))).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += [
                (record["text"], record["day"])
                for record in csv.DictReader(file, strict=True)
            ]
    assert_same_rows(records, [(text, "2020-05-01") for text in EDGE_CASE_TEXTS])


def test_csv_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for value in (1, 2):
        write_csv(
            create_local_table(spark, [(value, "x")], "n int, text string"),
            str(tmp_path),
        )
    assert collect_rows(read_typed(spark, str(tmp_path))) == [(2, "x")]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_raw_parses_null_markers(spark, tmp_path, line_end):
    lines = [
        f"{BYTE_ORDER_MARK}id,odd.name",
        "1,N/A",
        '2,"NULL"',
        '3," a ""b""\nc\r\nd "',
        "4",
    ]
    (tmp_path / "raw.csv").write_text(
        line_end.join(lines), encoding="utf-8", newline=""
    )
    raw_df = read_raw(spark, str(tmp_path / "raw.csv"))
    assert raw_df.columns == ["id", "odd.name"]
    assert collect_rows(raw_df) == [
        ("1", None),
        ("2", None),
        ("3", ' a "b"\nc\r\nd '),
        ("4", None),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_raw_preserves_special_characters_in_external_csv(
    spark, tmp_path, quoting
):
    rows = [(text, text) for text in EDGE_CASE_TEXTS]
    (tmp_path / "raw.csv").write_text(
        to_csv_text([("first", "last"), *rows], quoting=quoting), "utf-8", newline=""
    )
    assert collect_rows(read_raw(spark, str(tmp_path / "raw.csv"))) == rows


@pytest.fixture
def tiny_splits(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


@pytest.mark.usefixtures("tiny_splits", "as_on_a_cluster")
@pytest.mark.parametrize(
    ("line_end", "quoting"), [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
)
def test_quoted_fields_can_span_input_splits(spark, tmp_path, line_end, quoting):
    rows = [(text, text) for text in EDGE_CASE_TEXTS] + [
        ("spans splits", 'a,"b"\n\n' * 500),
        (None, None),
    ]
    content = to_csv_text(
        [("first", "la.st"), *rows], lineterminator=line_end, quoting=quoting
    )
    (tmp_path / "a.csv").write_text(
        BYTE_ORDER_MARK + content + line_end + "short", "utf-8", newline=""
    )
    (tmp_path / "b.csv").write_text(content, "utf-8", newline="")
    raw_df = read_raw(spark, str(tmp_path))
    assert raw_df.columns == ["first", "la.st"] and raw_df.rdd.getNumPartitions() > 2
    assert_same_rows(raw_df, [*rows, *rows, ("short", None)])


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize(
    ("other_file", "complaint"),
    [
        ('a,b\n1,5" disk\n2,3" disk\n', "Bad quoting"),
        ('a,b\n1,"cut\noff', "Bad quoting"),
        ("b,a\n", "header differs"),
    ],
)
def test_malformed_large_export_raises(spark, tmp_path, other_file, complaint):
    # The malformed files are synthetic test data.
    (tmp_path / "large.csv").write_text("a,b\n" + "1,2\n" * 2000)
    (tmp_path / "other.csv").write_text(other_file)
    with pytest.raises(Exception, match=complaint):
        read_raw(spark, str(tmp_path)).count()


def test_rejects_multiline_record_over_size_limit(spark, tmp_path):
    (tmp_path / "raw.csv").write_text('a,b\n1,"opened\n' + 100 * "2,3\n" + 'closed"\n')
    assert read_records(spark, str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="An overlong record"):
        read_records(spark, str(tmp_path), max_record_bytes=300).count()


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "typed.csv").write_text("name,score,day\nx,7.5,2020-05-01\n")
    typed_df = read_typed(spark, str(tmp_path / "typed.csv"))
    assert typed_df.dtypes == [("name", "string"), ("score", "double"), ("day", "date")]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("day,score\n,\n", "header does not conform"),
        ("score,day\nhigh,\n", "MALFORMED"),
        ("score,day\n1,May\n", "MALFORMED"),
    ],
)
def test_explicit_schema_rejects_nonconforming_csv(spark, tmp_path, content, complaint):
    (tmp_path / "typed.csv").write_text(content)
    schema = create_local_table(spark, [], "score double, day date").schema
    with pytest.raises(Exception, match=complaint):
        read_typed(spark, str(tmp_path / "typed.csv"), schema).collect()


def test_store_provides_snapshot_isolation(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    original_df = save_table(spark.range(1), store.root, "numbers")
    draft = store.draft()
    draft.write("numbers", spark.range(2))
    draft.append("numbers", spark.range(3))
    assert store.snapshot().read("numbers").count() == 1
    draft.publish()
    assert (original_df.count(), store.snapshot().read("numbers").count()) == (1, 5)


def test_compaction_preserves_rows_and_skips_large_folders(spark, tmp_path):
    draft = Store(spark, str(tmp_path)).draft()
    for n_rows in (1, 5000, 2, 3):
        draft.append("numbers", spark.range(n_rows, numPartitions=1))
    largest_folder = draft.folders("numbers")[1]
    draft.consolidate("numbers", max_folders=3)
    assert len(draft.folders("numbers")) == 2 and largest_folder in draft.folders(
        "numbers"
    )
    assert draft.publish().read("numbers").count() == 5006


def test_unused_folders_lists_only_superseded_folders(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    save_table(spark.range(1), store.root, "numbers")
    superseded_folders = store.snapshot().folders("numbers")
    save_table(spark.range(2), store.root, "numbers")
    (tmp_path / "numbers" / "v-of-somebody-else").mkdir()
    assert store.unused_folders() == superseded_folders


def test_unused_paths_exclude_open_drafts_resumable_loads_and_retained_versions(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.draft().replace_once("numbers", "stopped", lambda: spark.range(1))
    for _ in range(2):
        save_table(spark.range(1), store.root, "numbers")
    store.draft().write("numbers", spark.range(1))
    assert (len(store.unused_folders()), len(store.unused_manifests())) == (1, 1)
    assert (
        store.unused_folders(keep_versions=2)
        == store.unused_manifests(keep_versions=2)
        == []
    )


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_appending_mismatched_schema_or_reading_missing_table_raises(spark, tmp_path):
    draft = Store(spark, str(tmp_path)).draft()
    draft.write("numbers", spark.range(1))
    with pytest.raises(ValueError):
        draft.append("numbers", spark.range(1).toDF("other"))
    with pytest.raises(MissingTableError):
        draft.read("letters")


def test_scratch_scope_uses_shared_folder_and_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
