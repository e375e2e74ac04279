"""Parse numbers and dates from an export's free text. Unparseable text becomes null."""

import sys
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    find_in_set,
    lit,
    raise_error,
    regexp_extract,
    replace,
    substring,
    translate,
    when,
)

from titlemart.functions import ColumnOrName, as_column, quote_identifier, sql_text
from titlemart.functions.periods import MONTH_NAMES

# Placeholders that exports use for missing values, matched against the entire field.
MISSING_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_YEAR_RANGE = r"\A *+([0-9]{4})(?:([–-])([0-9]{4})?)? *+\z"

_WHITESPACE = r"\p{IsWhite_Space}++"
_DAY = "[0-9]{1,2}"
_MONTH = "([A-Za-z]++)"
_YEAR = "(?!0000)[0-9]{4}"


class DateFormat(NamedTuple):
    """A date format ending in a four-digit year: a regex that captures the month, and the month names."""

    pattern: str
    months: Sequence[str]


# "November 12, 2019" and "31 Mar 1999".
LONG_DATE = DateFormat(
    rf"\A{_MONTH}{_WHITESPACE}{_DAY},{_WHITESPACE}{_YEAR}\z", MONTH_NAMES
)
SHORT_DATE = DateFormat(
    rf"\A{_DAY}{_WHITESPACE}{_MONTH}{_WHITESPACE}{_YEAR}\z",
    [name[:3] for name in MONTH_NAMES],
)


def null_if_missing(column: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    quoted = quote_identifier(column)
    return expr(
        f"IF({quoted} IN ({', '.join(map(sql_text, markers))}), NULL, {quoted})"
        if markers
        else quoted
    )


def _parse_finite_double(text: Column) -> Column:
    number = text.try_cast("double")
    return when(F.abs(number) <= sys.float_info.max, number)


def first_number(text: ColumnOrName) -> Column:
    """Extract the first sequence of digits, ignoring units: "97 min" gives 97 and "1 h 30 min" gives 1."""
    return _parse_finite_double(regexp_extract(text, "[0-9]+", 0))


def start_year(text: ColumnOrName) -> Column:
    """Extract the first four consecutive digits, so a year range gives its start year."""
    return regexp_extract(text, "[0-9]{4}", 0).try_cast("double")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. A plain cast would also accept "Infinity", "7d" and hexadecimal."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), _parse_finite_double(text))


def grouped_number(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a number with thousands separators, like "283,945". With ``strict``, unparseable text fails the job."""
    text = as_column(text)
    number = decimal_number(replace(text, lit(",")))
    if not strict:
        return number
    return when(
        text.isNotNull(),
        coalesce(number, raise_error(concat(lit("Not a number: "), text))),
    )


def parse_date(text: ColumnOrName, layout: DateFormat) -> Column:
    """Parse a valid date in the given format, ignoring case and allowing any whitespace between its parts.

    The text is rearranged into ISO format, so the result doesn't depend on locale, time zone or parser policy.
    Text in any other format gets the invalid month 0 and becomes null.
    """
    # Month names are ASCII, so avoid ``lower``, which takes seconds to load its Unicode tables on executors.
    month_name = translate(
        regexp_extract(text, layout.pattern, 1), ascii_uppercase, ascii_lowercase
    )
    month = find_in_set(month_name, lit(",".join(layout.months).lower()))
    day = regexp_extract(text, _DAY, 0)
    return concat_ws("-", substring(text, -4, 4), month, day).try_cast("date")


class YearRange(NamedTuple):
    """The start and end years of a series. ``last`` is null for an ongoing series."""

    first: Column
    last: Column


def parse_year_range(text: ColumnOrName) -> YearRange:
    """Parse a year range like "2018", "2008–2020" or "2018–". Any other text gives a null ``first``."""
    start, dash, end = (regexp_extract(text, _YEAR_RANGE, group) for group in (1, 2, 3))
    return YearRange(
        start.try_cast("bigint"),
        when(dash == "", start).otherwise(end).try_cast("bigint"),
    )


def _award_count(text: ColumnOrName, prefix: str, suffix: str) -> Column:
    headline_count, other_count = (
        coalesce(regexp_extract(text, pattern, 1).try_cast("double"), lit(0.0))
        for pattern in (f"(?i){prefix} ([0-9]+)", f"(?i)(?<![0-9])([0-9]++) {suffix}")
    )
    return headline_count + other_count


def award_wins(text: ColumnOrName) -> Column:
    """Wins in a sentence like "Won 2 Tin Comets. Another 3 wins & 1 nomination.", here 5."""
    return _award_count(text, "won", "win")


def award_nominations(text: ColumnOrName) -> Column:
    """Count total nominations: "Nominated for 3 Glass Herons. Another 1 nomination." gives 4."""
    return _award_count(text, "nominated for", "nomination")
