"""End-to-end tests for the CLI commands."""

import re
import shutil
from datetime import datetime

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.samples import SMALL_EXPORT_CSV, create_df
from titlemart.cli import main
from titlemart.plans import charts, deliveries, quality, reports
from titlemart.schema import CATALOG_COLUMNS, STAGING
from titlemart.session import settings
from titlemart.sources.csv_files import read_typed
from titlemart.sources.store import Store


@pytest.fixture
def titlemart(spark, capsys):
    """Provide a CLI runner that asserts the command succeeds and returns its stdout."""

    def run(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run


@pytest.fixture
def export(tmp_path):
    (tmp_path / "in").mkdir()
    path = tmp_path / "in" / "export.csv"
    path.write_text(SMALL_EXPORT_CSV, encoding="utf-8")
    return path


@pytest.fixture
def published(spark):
    return lambda location: Store(spark, str(location)).snapshot()


def test_run_matches_individual_stages_and_is_idempotent(
    titlemart, export, published, tmp_path
):
    stdout = titlemart("run", export, tmp_path / "all")
    assert (
        "Wrote 8 rows of 16 columns" in stdout
        and "added_at date" in stdout
        and "Animation" in stdout
    )
    assert published(tmp_path / "all" / "charts").names == sorted(charts.CHARTS)
    titlemart("run", export, tmp_path / "all")

    titlemart("clean", export, tmp_path / "clean")
    titlemart("build", tmp_path / "clean", tmp_path / "warehouse")
    titlemart("report", tmp_path / "warehouse", tmp_path / "reports")
    assert "zscores: " in titlemart(
        "charts", tmp_path / "warehouse", tmp_path / "charts"
    )
    stages_df, run_df = (
        reports.unpivot_reports(published(root / "reports"))
        for root in (tmp_path, tmp_path / "all")
    )
    assert_same_rows(stages_df, run_df)


def test_unparseable_votes_are_reported_and_fail_in_strict_mode(
    titlemart, export, tmp_path, capsys
):
    export.write_text(SMALL_EXPORT_CSV.replace(",900,", ",1.2K,"), encoding="utf-8")
    assert main(["run", str(export), str(tmp_path / "strict"), "--strict"]) == 1
    assert "1.2K" in capsys.readouterr().err
    assert not (tmp_path / "strict").exists()
    assert "1.2K" in titlemart("clean", export, tmp_path / "lenient")


def test_clean_fails_on_missing_column(spark, export, tmp_path, capsys):
    export.write_text(SMALL_EXPORT_CSV.replace("awards", "prizes"), encoding="utf-8")
    assert main(["clean", str(export), str(tmp_path / "clean")]) == 1
    assert "lacks these columns: awards" in capsys.readouterr().err


def _make_multiline_records(line_ending):
    return "".join(
        f't{number},"Two\r\nlines",movie{line_ending}' for number in range(2000)
    )


_HEADER = ",".join(CATALOG_COLUMNS)


@pytest.fixture(params=["128m", "5k"])
def any_split_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


@pytest.mark.usefixtures("any_split_size")
def test_clean_preserves_records_with_mixed_line_endings(
    spark, titlemart, export, tmp_path
):
    export.write_text(f"{_HEADER}\r\n{_make_multiline_records('\n')}", newline="")
    (export.parent / "other.csv").write_text(
        f"{_HEADER}\n{_make_multiline_records('\r\n')}", newline=""
    )
    stdout = titlemart("clean", export.parent, tmp_path / "clean")
    assert "Wrote 4000 rows" in stdout and re.findall("imdb_id='(.*?)'", stdout) == [
        "t0",
        "t1",
        "t2",
    ]
    cleaned_df = read_typed(spark, str(tmp_path / "clean"), STAGING)
    assert collect_rows(cleaned_df.groupBy("title", "type").count()) == [
        ("Two\r\nlines", "movie", 4000)
    ]


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        ('t,"never closed', "Bad quoting"),
        ('t,12" single', "Bad quoting"),
        (17 * "x,", "Too many fields"),
    ],
)
def test_clean_rejects_malformed_export(export, tmp_path, capsys, damaged, complaint):
    # The malformed records are synthetic test data.
    export.write_text(f"{_HEADER}\n{damaged}\n" + 2000 * "t,Plain,movie\n")
    assert main(["clean", str(export), str(tmp_path / "clean")]) == 1
    assert re.search(f"{complaint} in .*export.csv: {damaged}", capsys.readouterr().err)
    assert not (tmp_path / "clean").exists()


def test_path_and_register_expose_latest_data_to_external_tools(
    spark, titlemart, export, tmp_path
):
    titlemart("clean", export, tmp_path / "clean")
    export.write_text(f"{_HEADER}\nt9,Second run\n")
    titlemart("clean", export, tmp_path / "clean")
    latest_path = titlemart("path", tmp_path / "clean", "csv").strip()
    assert collect_rows(spark.read.csv(latest_path, header=True).select("title")) == [
        ("Second run",)
    ]

    titlemart("build", latest_path, tmp_path / "warehouse")
    titlemart("append", latest_path, tmp_path / "warehouse", "again")
    titlemart("register", tmp_path / "warehouse", "mart")
    assert (
        spark.newSession().sql("SELECT count(*) FROM mart.fact_titles").first()[0] == 2
    )
    assert (
        sum(table.namespace == ["mart"] for table in spark.catalog.listTables("mart"))
        == 7
    )


def test_append_sql_and_audit(titlemart, export, published, tmp_path):
    titlemart("clean", export, tmp_path / "clean", "--single-line")
    titlemart("build", tmp_path / "clean", tmp_path / "warehouse")
    titlemart("append", tmp_path / "clean", tmp_path / "warehouse", "again")
    titlemart(
        "sql",
        tmp_path / "warehouse",
        "SELECT count(*) AS n FROM fact_titles",
        "--output",
        tmp_path / "answer",
    )
    assert published(tmp_path / "answer").read("answer").first().n == 16
    assert "bridge_repeats" in titlemart("audit", tmp_path / "warehouse")
    assert (
        titlemart("unused", tmp_path / "warehouse")
        == f"{tmp_path}/warehouse/_versions/0000000001.json\n"
    )
    assert titlemart("unused", tmp_path / "warehouse", "--keep", 2) == ""


def test_profile_and_validate(titlemart, export, published, tmp_path):
    assert "February 30, 2019" in titlemart("profile", export)
    titlemart("validate", export, tmp_path / "validated")
    snapshot = published(tmp_path / "validated")
    assert snapshot.read(quality.VALID_TABLE).count() == 5
    assert_same_rows(
        snapshot.read(quality.QUARANTINE_TABLE).select(
            "title", "rated", "broken_rules.rule"
        ),
        [
            ("Delta", "N/A", ["bad_added_at"]),
            ("Zeta", "PG", ["missing_id"]),
            (None, None, ["missing_id", "missing_title"]),
        ],
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [("ingest", "delivered_records"), ("stream deliveries", "delivered_staging")],
)
def test_ingests_valid_files_and_rejects_malformed_files(
    titlemart, export, published, tmp_path, command, table
):
    (export.parent / "broken.csv").write_text('"cut off')
    titlemart(*command.split(), export.parent, tmp_path / "out")
    snapshot = published(tmp_path / "out")
    assert snapshot.read(table).count() == 8
    rejected_df = snapshot.read(deliveries.REJECTED_TABLE)
    assert_same_rows(
        rejected_df.select("file_name", "reason"), [("broken.csv", "bad_quoting")]
    )


def test_merged_changes_propagate_to_warehouse(
    spark, titlemart, export, published, tmp_path
):
    deletion = {
        "change_kind": "delete",
        "imdb_id": "t1",
        "changed_at": datetime(2025, 1, 1),
    }
    create_df(spark, "title_changes", [deletion]).write.parquet(
        str(tmp_path / "changes")
    )
    titlemart("clean", export, tmp_path / "clean")
    titlemart("load-catalog", tmp_path / "clean", tmp_path / "catalog")
    titlemart("merge", tmp_path / "changes", tmp_path / "catalog")
    titlemart("compact", tmp_path / "catalog")
    titlemart("build", tmp_path / "catalog", tmp_path / "warehouse")
    assert published(tmp_path / "warehouse").read("fact_titles").count() == 7


@pytest.mark.parametrize(
    ("job", "feed", "table"),
    [
        ("titles", "title_changes", "current_titles"),
        ("hourly", "rating_readings", "hourly_ratings"),
        ("momentum", "rating_readings", "vote_momentum"),
        ("genres", "rating_readings", "daily_genre_ratings"),
        ("alerts", "rating_readings", "outlier_alerts"),
    ],
)
def test_streaming_jobs_accept_horizon_option(
    titlemart, odd_dir, published, tmp_path, job, feed, table
):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{odd_dir}/{feed}.parquet", tmp_path / "in")
    options = ["--titles", f"{odd_dir}/staged_titles.parquet", "--horizon", "30 days"]
    titlemart("stream", job, tmp_path / "in", tmp_path / "out", *options)
    assert not published(tmp_path / "out").read(table).isEmpty()


def test_stream_resumes_from_backfill_checkpoint(
    spark, titlemart, odd_dir, published, tmp_path
):
    options = ["--batches", 2, "--state-partitions", 3]
    titlemart(
        "backfill", "additions", f"{odd_dir}/raw_titles.parquet", tmp_path, *options
    )
    backfilled = collect_rows(published(tmp_path).read("quarterly_additions"))
    incoming_df = create_df(
        spark, "raw_titles", [{"type": "movie", "added_at": "May 1, 2030"}]
    )
    incoming_df.write.mode("append").parquet(str(tmp_path / "inbox"))
    titlemart("stream", "additions", tmp_path / "inbox", tmp_path)
    assert (
        backfilled
        and len(list((tmp_path / "_checkpoint" / "state" / "0").glob("[0-9]*"))) == 3
    )
    assert_same_rows(
        published(tmp_path).read("quarterly_additions"),
        [*backfilled, (2030, 2, "movie", 1)],
    )


def test_runs_query_by_name(titlemart, odd_dir):
    assert "Borovia" in titlemart("query", "top_countries", odd_dir)
