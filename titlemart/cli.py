"""Clean a media catalog's exports, load them into a star schema and generate reports."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlemart import schema
from titlemart.operators.moments import compute_scales
from titlemart.plans import charts, deliveries, quality, reports, warehouse_audit
from titlemart.plans.changes import StoredCatalog
from titlemart.plans.cleaning import InvalidExportError, CleaningReport, run_cleaning
from titlemart.plans.end_to_end import run_all_stages
from titlemart.plans.star import open_warehouse
from titlemart.plans.warehouse import append_to_warehouse, build_warehouse
from titlemart.queries import all_queries
from titlemart.session import start_session
from titlemart.sources.csv_files import (
    MalformedCsvError,
    read_deliveries,
    read_text_csv,
    read_typed,
)
from titlemart.sources.store import MissingTableError, Snapshot, Store, save_table
from titlemart.streaming import catalog, ratings
from titlemart.streaming.feeds import (
    replay,
    read_csv_delivery_stream,
    read_parquet_stream,
)
from titlemart.streaming.sink import StreamJob


class _Feed(NamedTuple):
    schema: StructType
    arrival: str


# The input feed of each streaming job, and the jobs that also need the catalog.
_FEEDS = {
    "deliveries": _Feed(schema.EXPORT_FILES, "delivered_at"),
    "additions": _Feed(schema.RAW_TITLES, "record_id"),
    "titles": _Feed(schema.TITLE_CHANGES, "arrived_at"),
    **dict.fromkeys(
        ["hourly", "momentum", "genres", "alerts"],
        _Feed(schema.RATING_READINGS, "arrived_at"),
    ),
}
_JOBS_WITH_TITLES = ("genres", "alerts")

_ARGUMENTS = {
    "export": {
        "help": "raw export: CSV with a header, or Parquet if the name ends in .parquet"
    },
    "titles": {
        "help": "cleaned titles: the clean CSV, a stored catalog, or Parquet if the name ends in .parquet"
    },
    "warehouse": {"help": "location of the warehouse"},
    "catalog": {"help": "location of the stored catalog"},
    "changes": {"help": "Parquet files of the change feed"},
    "folder": {"help": "folder in which files arrive"},
    "output": {"help": "location to publish to"},
    "location": {"help": "location that a job publishes to"},
    "table": {"help": "name of a published table; the clean CSV is csv"},
    "database": {"help": "database to hold the views; it is made if absent"},
    "text": {"help": "Spark SQL over the warehouse's tables"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder that holds the input tables as <table>.parquet"},
    "load_id": {"help": "name of this load; a load is only ever added once"},
    "job": {"choices": list(_FEEDS), "help": "which table to keep"},
    "archive": {"help": "Parquet files of the job's feed"},
    "--titles": {"help": "cleaned titles, for the jobs genres and alerts"},
    "--batches": {
        "type": int,
        "default": 3,
        "help": "parts to replay the archive in (default: %(default)s)",
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions of the job's state, which can't change later (default: spark.sql.shuffle.partitions)",
    },
    "--keep": {
        "type": int,
        "default": 1,
        "help": "newest versions to spare for their readers (default: %(default)s)",
    },
    "--load-id": {
        "help": "name of this load; run again with the same name to resume a stopped build"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail, writing nothing, if a vote count can't be read",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no field holds a line break, so large files split for free",
    },
    "--output": {
        "help": "publish the whole result here instead of showing its first rows"
    },
    "--rows": {
        "type": int,
        "default": 200,
        "help": "rows of each table to show (default: %(default)s)",
    },
    "--interval": {
        "help": 'time between batches, like "1 minute"; without it, work off the backlog and stop'
    },
    "--horizon": {
        "help": 'how long to remember ids in order to drop copies, like "30 days" (default: for ever)'
    },
}


def _read_export(
    spark: SparkSession, args: Namespace, with_place: bool = False
) -> DataFrame:
    if args.export.endswith(".parquet"):
        return spark.read.parquet(args.export)
    return read_text_csv(
        spark, args.export, multiline=not args.single_line, with_place=with_place
    )


def _titles(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.titles.endswith(".parquet"):
        return spark.read.parquet(args.titles)
    stored_catalog = StoredCatalog(spark, args.titles)
    return (
        stored_catalog.titles()
        if stored_catalog.exists()
        else read_typed(spark, args.titles, schema.STAGING)
    )


def _show_table(heading: str, df: DataFrame, args: Namespace) -> None:
    print(heading)
    df.show(args.rows, truncate=60)


def _show_cleaning_report(report: CleaningReport, args: Namespace) -> None:
    print(report)
    _show_table(
        "Records with unreadable votes",
        report.unreadable_votes.select("imdb_id", "title", "imdb_votes"),
        args,
    )


def _show_reports(snapshot: Snapshot, args: Namespace) -> None:
    for name in reports.REPORTS:
        _show_table(name, snapshot.read(name).orderBy("position"), args)


def _list_tables(snapshot: Snapshot) -> None:
    for name in snapshot.names:
        print(f"{name}: {', '.join(snapshot.folders(name))}")


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run clean, build, report and charts in order, writing to subfolders of the output."""
    outputs = run_all_stages(
        _read_export(spark, args, with_place=True), args.output, args.strict
    )
    _show_cleaning_report(outputs.cleaning, args)
    _show_reports(outputs.reports, args)
    _list_tables(outputs.charts)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw export and write the result as CSV."""
    _show_cleaning_report(
        run_cleaning(
            _read_export(spark, args, with_place=True), args.output, args.strict
        ),
        args,
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from cleaned titles, replacing any existing one."""
    _list_tables(
        build_warehouse(_titles(spark, args), args.warehouse, args.load_id).tables
    )


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append cleaned titles to a warehouse, preserving its existing keys."""
    _list_tables(
        append_to_warehouse(_titles(spark, args), args.warehouse, args.load_id).tables
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish and show the eight standard reports."""
    _show_reports(
        reports.publish_reports(open_warehouse(spark, args.warehouse), args.output),
        args,
    )


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Publish the data for the seven standard charts."""
    _list_tables(
        charts.publish_charts(open_warehouse(spark, args.warehouse), args.output)
    )


def _save_or_show(name: str, result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        save_table(result_df, args.output, name)
        _list_tables(Store(result_df.sparkSession, args.output).snapshot())
    else:
        _show_table(name, result_df, args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against a warehouse."""
    _save_or_show("answer", open_warehouse(spark, args.warehouse).sql(args.text), args)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count the rows that reports drop or double-count; fail on key integrity violations."""
    _show_table(
        "Findings", warehouse_audit.audit(open_warehouse(spark, args.warehouse)), args
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a raw export's columns and summarize its parse failures."""
    export_df = _read_export(spark, args)
    _show_table("Columns", quality.profile_export(export_df), args)
    _show_table("Losses", quality.summarize_parse_failures(export_df), args)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split a raw export into valid and quarantined records."""
    _list_tables(quality.validate_export(_read_export(spark, args), args.output))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a folder of CSV files with differing schemas, quarantining malformed files."""
    _list_tables(
        deliveries.ingest_files(read_deliveries(spark.read, args.folder), args.output)
    )


def _load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Store cleaned titles as a catalog that changes can be merged into."""
    StoredCatalog(spark, args.catalog).load(_titles(spark, args))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge raw inserts, updates and deletes into a stored catalog."""
    StoredCatalog(spark, args.catalog).apply(
        spark.read.schema(schema.TITLE_CHANGES).parquet(args.changes)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored catalog by rewriting it with all merged changes applied."""
    StoredCatalog(spark, args.catalog).compact()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the predefined queries."""
    _save_or_show(args.name, all_queries()[args.name](spark, args.data_dir), args)


def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List the superseded folders and manifests at a location, which a retention job may delete."""
    store = Store(spark, args.location)
    for path in store.unused_folders(args.keep) + store.unused_manifests(args.keep):
        print(path)


def _path(spark: SparkSession, args: Namespace) -> None:
    """Print a published table's current folders, for tools that read the files directly."""
    for folder in Store(spark, args.location).snapshot().folders(args.table):
        print(folder)


def _register_views(spark: SparkSession, args: Namespace) -> None:
    """Register a warehouse's tables as views in a database of the session catalog."""
    open_warehouse(spark, args.warehouse).register(args.database)


def _load_genre_lookup(
    spark: SparkSession, args: Namespace
) -> AbstractContextManager[DataFrame | None]:
    return (
        ratings.bucketed_genres(_titles(spark, args))
        if args.job == "genres"
        else nullcontext()
    )


def _build_stream_job(
    args: Namespace, genres: DataFrame | None, feed: DataFrame
) -> StreamJob:
    match args.job:
        case "deliveries":
            return catalog.delivered_staging(feed)
        case "additions":
            return catalog.quarterly_additions(feed)
        case "titles":
            return catalog.current_titles(feed, args.horizon)
        case "hourly":
            return ratings.hourly_ratings(feed, horizon=args.horizon)
        case "momentum":
            return ratings.vote_momentum(feed, horizon=args.horizon)
        case "genres":
            return ratings.daily_genre_ratings(feed, genres, args.horizon)
        case "alerts":
            (baseline,) = compute_scales(
                _titles(feed.sparkSession, args), ["imdb_rating"]
            )
            return ratings.outlier_alerts(feed, baseline, args.horizon)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a watched folder: CSV files for deliveries, Parquet files otherwise."""
    if args.job == "deliveries":
        stream_df = read_csv_delivery_stream(spark, args.folder)
    else:
        stream_df = read_parquet_stream(spark, args.folder, _FEEDS[args.job].schema)
    with _load_genre_lookup(spark, args) as genres_df:
        _build_stream_job(args, genres_df, stream_df).start(
            args.output, args.interval
        ).awaitTermination()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a new streaming job's tables from an archive of its feed."""
    feed = _FEEDS[args.job]
    archive_df = spark.read.schema(feed.schema).parquet(args.archive)
    with _load_genre_lookup(spark, args) as genres_df:
        make_job = partial(_build_stream_job, args, genres_df)
        _list_tables(
            replay(
                archive_df,
                feed.arrival,
                make_job,
                args.output,
                args.batches,
                args.state_partitions,
            )
        )


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "run": (_run_pipeline, "export output --strict --single-line --rows"),
    "clean": (_clean, "export output --strict --single-line --rows"),
    "build": (_build, "titles warehouse --load-id"),
    "report": (_report, "warehouse output --rows"),
    "charts": (_charts, "warehouse output"),
    "append": (_append, "titles warehouse load_id"),
    "sql": (_run_sql, "warehouse text --output --rows"),
    "audit": (_audit, "warehouse --rows"),
    "profile": (_profile, "export --single-line --rows"),
    "validate": (_validate, "export output --single-line"),
    "ingest": (_ingest, "folder output"),
    "load-catalog": (_load_catalog, "titles catalog"),
    "merge": (_merge, "changes catalog"),
    "compact": (_compact, "catalog"),
    "stream": (_stream, "job folder output --titles --horizon --interval"),
    "backfill": (
        _backfill,
        "job archive output --titles --horizon --batches --state-partitions",
    ),
    "query": (_run_query, "name data_dir --output --rows"),
    "path": (_path, "location table"),
    "register": (_register_views, "warehouse database"),
    "unused": (_list_unused, "location --keep"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="titlemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(action), description=inspect.getdoc(action)
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "job", None) in _JOBS_WITH_TITLES and not args.titles:
        parser.error(f"the job {args.job} needs --titles")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("titlemart").setLevel(logging.INFO)
    try:
        args.action(start_session(), args)
    except (
        MalformedCsvError,
        InvalidExportError,
        MissingTableError,
        warehouse_audit.KeyIntegrityError,
    ) as error:
        print(f"titlemart: {error}", file=sys.stderr)
        return 1
    return 0
