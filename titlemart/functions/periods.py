"""Calendar attributes, period labels, decades and UTC timestamp conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    timestamp_seconds,
    try_element_at,
    unix_micros,
)

from titlemart.functions import ColumnOrName, as_column

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def calendar_columns(date: ColumnOrName) -> dict[str, Column]:
    """Return a date's year, month, day, quarter and full English month name, for use with ``withColumns``."""
    return {
        "year": F.year(date).cast("bigint"),
        "month": month(date).cast("bigint"),
        "day": dayofmonth(date).cast("bigint"),
        "quarter": F.quarter(date).cast("bigint"),
        "month_name": try_element_at(lit(list(MONTH_NAMES)), month(date)),
    }


def quarter_label(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Format a year and quarter as a label, like "2019 Q4"."""
    return concat(
        as_column(year).cast("string"), lit(" Q"), as_column(quarter).cast("string")
    )


def bucket(number: ColumnOrName, width: int = 10) -> Column:
    """Round a number down to a multiple of ``width``, such as a year to its decade."""
    return (floor(as_column(number) / width) * width).cast("int")


def utc_ntz_to_timestamp(utc_time: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP, regardless of the session time zone."""
    return timestamp_seconds(
        (as_column(utc_time) - expr(_EPOCH)).cast("decimal(20, 6)")
    )


def timestamp_to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC. The inverse of ``utc_ntz_to_timestamp``."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
