"""The catalog's star schema, which reports can read from either staging rows or the stored warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions import quote_identifier
from titlemart.functions.periods import calendar_columns
from titlemart.functions.text import first_item, list_items
from titlemart.operators.dimensions import (
    Dimension,
    build_bridge,
    build_fact,
    aggregate_over_bridge,
    with_dimensions,
)
from titlemart.operators.tabular import require
from titlemart.sources.store import MissingTableError, Snapshot, Store

TYPE = Dimension("dim_type", "type_sk", "type_name", source="type")
TIME = Dimension(
    "dim_time", "time_sk", "added_date", source="added_at", attributes=calendar_columns
)
COUNTRY = Dimension(
    "dim_country", "country_sk", "country_name", source="country", extract=first_item
)
GENRE = Dimension(
    "dim_genre", "genre_sk", "genre_name", source="genre", extract=list_items, many=True
)

FACT_DIMENSIONS = (TYPE, TIME, COUNTRY)
DIMENSIONS = (*FACT_DIMENSIONS, GENRE)

STAGING_TABLE = "staging"
BRIDGE_TABLE = "bridge_title_genre"
FACT_TABLE = "fact_titles"
TABLES = (
    STAGING_TABLE,
    *(dimension.table for dimension in DIMENSIONS),
    BRIDGE_TABLE,
    FACT_TABLE,
)

FACT_COLUMNS = (
    "imdb_id",
    "title",
    *(dimension.key for dimension in FACT_DIMENSIONS),
    "release_year",
    "runtime_min",
    "imdb_rating",
    "metascore",
    "imdb_votes",
    "rated",
)


def fact_rows(staging: DataFrame, dimensions: dict[Dimension, DataFrame]) -> DataFrame:
    """Build the fact table: one row per staging row, with its measures and surrogate keys."""
    tables = {dimension: dimensions[dimension] for dimension in FACT_DIMENSIONS}
    return build_fact(
        staging.withColumnRenamed("year", "release_year"), tables, FACT_COLUMNS
    )


def bridge_rows(
    staging: DataFrame, dimensions: dict[Dimension, DataFrame]
) -> DataFrame:
    """Build the genre bridge table: one row per item in each title's genre list."""
    return build_bridge(staging, "imdb_id", GENRE, dimensions[GENRE])


class StarSchema(Protocol):
    """The interface that reports use to query the catalog."""

    def titles(self, *dimensions: Dimension) -> DataFrame:
        """Return fact rows with the given dimensions' columns, keeping only rows that match every dimension."""

    def genre_totals(
        self, titles: DataFrame, by: Sequence[str] = (), **values: Column
    ) -> DataFrame:
        """Join fact rows to the bridge and return ``n_matches`` and sums, grouped by ``genre_name`` and ``by``."""


@dataclass(frozen=True)
class StagedStarSchema:
    """A star schema view over staging rows for ad hoc reports, skipping surrogate keys and dimension joins."""

    staging: DataFrame

    def titles(self, *dimensions: Dimension) -> DataFrame:
        """See ``StarSchema.titles``."""
        df = self.staging.withColumnRenamed("year", "release_year")
        for dimension in dimensions:
            df = dimension.with_attributes(
                dimension.with_member(require(df, dimension.source))
            )
        return df

    def genre_totals(
        self, titles: DataFrame, by: Sequence[str] = (), **values: Column
    ) -> DataFrame:
        """See ``StarSchema.genre_totals``. Genre lists are exploded only after the join and pre-aggregation."""
        list_totals = aggregate_over_bridge(
            titles, self.staging, "imdb_id", GENRE.source, by, **values
        )
        sums = (F.sum(name).alias(name) for name in ("n_matches", *values))
        return GENRE.with_member(list_totals).groupBy(GENRE.member, *by).agg(*sums)


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of the seven stored tables, all from the same load."""

    tables: Snapshot

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to open the warehouse."""
        return self.tables.store.spark

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        return self.tables.read(name)

    def titles(self, *dimensions: Dimension, how: str = "inner") -> DataFrame:
        """See ``StarSchema.titles``. Use ``how="left"`` to keep rows with no matching dimension member."""
        return with_dimensions(
            self.table(FACT_TABLE),
            {dim: self.table(dim.table) for dim in dimensions},
            how,
        )

    def genre_totals(
        self, titles: DataFrame, by: Sequence[str] = (), **values: Column
    ) -> DataFrame:
        """See ``StarSchema.genre_totals``."""
        totals = aggregate_over_bridge(
            titles, self.table(BRIDGE_TABLE), "imdb_id", GENRE.key, by, **values
        )
        return with_dimensions(totals, {GENRE: self.table(GENRE.table)}).select(
            GENRE.member, *by, "n_matches", *values
        )

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the seven tables. They remain registered as temporary views."""
        for name in TABLES:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def register(self, database: str) -> None:
        """Register the seven tables as views in a session catalog database, for SQL access without a ``Store``.

        The views are pinned to this snapshot until they are registered again.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
        for name in TABLES:
            paths = map(self.tables.store.files.absolute, self.tables.folders(name))
            view_sql = " UNION ALL ".join(
                f"SELECT * FROM parquet.{quote_identifier(path)}" for path in paths
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{name} AS {view_sql}"
            )


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the latest published warehouse snapshot at ``root``."""
    snapshot = Store(spark, root).snapshot()
    if not all(name in snapshot for name in TABLES):
        raise MissingTableError(
            f"There is no finished warehouse at {root}: it is missing or its build has not ended"
        )
    return Warehouse(snapshot)
