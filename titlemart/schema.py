"""Schemas for the catalog's input tables and staging table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Required export columns, in staging table order.
CATALOG_COLUMNS = (
    "imdb_id",
    "title",
    "type",
    "rated",
    "year",
    "released_at",
    "added_at",
    "runtime",
    "genre",
    "director",
    "language",
    "country",
    "metascore",
    "imdb_rating",
    "imdb_votes",
    "awards",
)

CONTENT_TYPES = ("episode", "movie", "series")

# The numeric staging columns, in alphabetical order.
MEASURES = ("imdb_rating", "imdb_votes", "metascore", "runtime_min", "year")

STAGING = _build_schema(
    imdb_id=StringType(),
    title=StringType(),
    type=StringType(),
    rated=StringType(),
    year=DoubleType(),
    released_at=DateType(),
    added_at=DateType(),
    runtime_min=DoubleType(),
    genre=StringType(),
    director=StringType(),
    language=StringType(),
    country=StringType(),
    metascore=DoubleType(),
    imdb_rating=DoubleType(),
    imdb_votes=DoubleType(),
    awards=StringType(),
)
STAGING_COLUMNS = tuple(STAGING.fieldNames())

_CATALOG_STRING_TYPES = dict.fromkeys(CATALOG_COLUMNS, StringType())

RAW_TITLES = _build_schema(
    record_id=LongType(),
    **_CATALOG_STRING_TYPES,
    actors=StringType(),
    plot=StringType(),
)

STAGED_TITLES = StructType([StructField("record_id", LongType()), *STAGING.fields])

TITLE_CHANGES = _build_schema(
    change_id=LongType(),
    change_kind=StringType(),
    changed_at=TimestampNTZType(),
    arrived_at=TimestampNTZType(),
    **_CATALOG_STRING_TYPES,
)

RATING_READINGS = _build_schema(
    reading_id=LongType(),
    imdb_id=StringType(),
    read_at=TimestampNTZType(),
    arrived_at=TimestampNTZType(),
    imdb_rating=DoubleType(),
    imdb_votes=DoubleType(),
    metascore=DoubleType(),
)

EXPORT_FILES = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    delivered_at=TimestampNTZType(),
    content=StringType(),
)

COUNTRY_LOOKUP = _build_schema(
    spelling=StringType(), country_name=StringType(), region_name=StringType()
)
