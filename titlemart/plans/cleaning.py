"""Cleaning job that converts a raw, all-string export into the typed CSV loaded by the warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from titlemart.functions import parsing
from titlemart.operators.ordering import preview
from titlemart.operators.sizing import repartition_if_small
from titlemart.schema import CATALOG_COLUMNS, STAGING_COLUMNS
from titlemart.session import run_concurrently
from titlemart.sources.csv_files import CSV_TABLE, POSITION_COLUMN, write_csv_files
from titlemart.sources.store import Store

UNREADABLE_VOTES_TABLE = "unreadable_votes"

# Parsers for the export's numeric and date columns. All other columns remain strings.
PARSERS = {
    "year": parsing.start_year,
    "released_at": partial(parsing.parse_date, layout=parsing.SHORT_DATE),
    "added_at": partial(parsing.parse_date, layout=parsing.LONG_DATE),
    "runtime": parsing.first_number,
    "metascore": parsing.decimal_number,
    "imdb_rating": parsing.decimal_number,
    "imdb_votes": parsing.grouped_number,
}


class InvalidExportError(ValueError):
    """Raised when an export fails validation."""


def cleaned(
    column: str, null_markers: Sequence[str] = parsing.MISSING_MARKERS
) -> Column:
    """Return the expression that converts a raw export column to its staging value."""
    text = parsing.null_if_missing(column, null_markers)
    return PARSERS[column](text) if column in PARSERS else text


def is_unparseable(column: str) -> Column:
    """Return whether a value is present in the raw data but parses to null."""
    return isnotnull(parsing.null_if_missing(column)) & isnull(cleaned(column))


def _require_catalog_columns(raw: DataFrame) -> None:
    missing_cols = [name for name in CATALOG_COLUMNS if name not in raw.columns]
    if missing_cols:
        raise InvalidExportError(
            f"The export lacks these columns: {', '.join(missing_cols)}"
        )


def clean_titles(
    raw: DataFrame,
    keep: Sequence[str] = (),
    null_markers: Sequence[str] = parsing.MISSING_MARKERS,
) -> DataFrame:
    """Clean every record, returning the ``keep`` columns followed by the sixteen staging columns."""
    _require_catalog_columns(raw)
    return raw.select(
        *keep, *(cleaned(name, null_markers) for name in CATALOG_COLUMNS)
    ).toDF(*keep, *STAGING_COLUMNS)


@dataclass(frozen=True)
class CleaningReport:
    """Summary of a cleaning run's output."""

    folder: str
    n_rows: int
    column_types: dict[str, str]
    first_records: list[Row]
    unreadable_votes: DataFrame

    def __str__(self) -> str:
        summary = f"Wrote {self.n_rows} rows of {len(self.column_types)} columns to {self.folder}"
        types = ", ".join(
            f"{name} {data_type}" for name, data_type in self.column_types.items()
        )
        return "\n".join([summary, f"Columns: {types}", *map(str, self.first_records)])


def run_cleaning(raw: DataFrame, location: str, strict: bool = False) -> CleaningReport:
    """Publish the cleaned CSV along with a table of records that have unparseable vote counts.

    With ``strict``, any such record fails the job before anything is written. Row counts are collected during the
    write, so a valid export needs only one full scan.
    """
    _require_catalog_columns(raw)
    unparseable_votes = raw.where(is_unparseable("imdb_votes")).select(*CATALOG_COLUMNS)
    if strict and (
        examples := unparseable_votes.select("imdb_id", "imdb_votes").take(10)
    ):
        raise InvalidExportError(
            f"Some vote counts can't be read, among them {[tuple(row) for row in examples]}"
        )

    observation = Observation()
    metrics = count("*").alias("n_rows"), count(
        when(is_unparseable("imdb_votes"), 1)
    ).alias("n_unreadable")
    staging = clean_titles(repartition_if_small(raw).observe(observation, *metrics))
    draft = Store(raw.sparkSession, location).draft()

    def write_outputs() -> None:
        draft.write(CSV_TABLE, staging, write_csv_files)
        draft.write(
            UNREADABLE_VOTES_TABLE,
            (
                unparseable_votes
                if observation.get["n_unreadable"]
                else unparseable_votes.limit(0)
            ),
        )

    first_records, _ = run_concurrently(
        raw.sparkSession, [partial(_preview_records, raw), write_outputs]
    )
    published = draft.publish()
    (folder,) = published.folders(CSV_TABLE)
    bad_records = published.read(UNREADABLE_VOTES_TABLE)
    return CleaningReport(
        folder,
        observation.get["n_rows"],
        dict(staging.dtypes),
        first_records,
        bad_records,
    )


def _preview_records(raw: DataFrame) -> list[Row]:
    """Return the first three cleaned records, ordered by CSV position, falling back to ``record_id``, then raw text."""
    order_col, id_col = (
        (POSITION_COLUMN, f"{POSITION_COLUMN}.line")
        if POSITION_COLUMN in raw.columns
        else ("record_id", "record_id")
    )
    if order_col not in raw.columns:
        return clean_titles(preview(raw, CATALOG_COLUMNS)).collect()
    # Fetch the IDs with a single-column scan first, so the second scan can skip row groups that don't contain them.
    row_ids = [row[0] for row in preview(raw, [order_col]).select(id_col).collect()]
    return clean_titles(
        preview(raw.where(col(id_col).isin(row_ids) | isnull(id_col)), [order_col])
    ).collect()
