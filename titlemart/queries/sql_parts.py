"""Pieces of DuckDB SQL that the statements beside the queries share."""

from titlemart.functions.parsing import MISSING_MARKERS
from titlemart.functions.periods import MONTH_NAMES


def null_if_missing(text: str) -> str:
    """The text unless it is a missing marker."""
    return f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {text} END"


def trimmed(text: str) -> str:
    """The text without outer space separators."""
    return rf"regexp_replace({text}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def items(text: str) -> str:
    """All trimmed items of a list."""
    return f"list_transform(string_split({text}, ','), lambda item: {trimmed('item')})"


def names(text: str) -> str:
    """The different non-empty items of a list."""
    return f"list_distinct(list_filter({items(text)}, lambda name: name <> ''))"


def to_millionths(number: str) -> str:
    """A measure as an exact whole number of millionths."""
    return f"CAST(round({number} * 1000000) AS HUGEINT)"


def rounded_ratio(total_millionths: str, divisor: str, places: int) -> str:
    """A ratio rounded half away from zero in whole-number arithmetic."""
    unit = f"(nullif({divisor}, 0) * {10 ** (6 - places)})"
    n_units = f"((2 * abs({total_millionths}) + {unit}) // (2 * {unit}))"
    return f"CAST(sign({total_millionths}) * {n_units} AS DOUBLE) / {10**places}"


def mean(number: str, places: int) -> str:
    """The exactly rounded mean."""
    return rounded_ratio(f"sum({to_millionths(number)})", f"count({number})", places)


def correlation(x: str, y: str) -> str:
    """The correlation to four places; null where it is undefined."""
    return f"CASE WHEN isfinite(corr({x}, {y})) THEN round(corr({x}, {y}), 4) + 0.0 END"


def extract_number(text: str, pattern: str) -> str:
    """The first match of a pattern of digits, as a number."""
    return f"TRY_CAST(regexp_extract({null_if_missing(text)}, '{pattern}') AS DOUBLE)"


def number(text: str) -> str:
    """A finite decimal number."""
    is_decimal = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def _parse_date(text: str, pattern: str, layout: str) -> str:
    spaced = rf"regexp_replace({text}, '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g')"
    is_laid_out = f"regexp_full_match({spaced}, '(?i){pattern} [0-9]{{4}}') AND right({text}, 4) <> '0000'"
    return f"CASE WHEN {is_laid_out} THEN CAST(try_strptime({spaced}, '{layout}') AS DATE) END"


YEAR = extract_number("year", "[0-9]{4}")
RUNTIME = extract_number("runtime", "[0-9]+")
VOTES = number("replace(imdb_votes, ',', '')")
ADDED_AT = _parse_date(
    "added_at", f"({'|'.join(MONTH_NAMES)}) [0-9][0-9]?,", "%B %d, %Y"
)
RELEASED_AT = _parse_date(
    "released_at",
    f"[0-9][0-9]? ({'|'.join(name[:3] for name in MONTH_NAMES)})",
    "%d %b %Y",
)

# The sixteen staging columns of raw records.
CLEANED_COLUMNS = f"""
    {null_if_missing("imdb_id")} AS imdb_id, {null_if_missing("title")} AS title, {null_if_missing("type")} AS type,
    {null_if_missing("rated")} AS rated, {YEAR} AS year, {RELEASED_AT} AS released_at, {ADDED_AT} AS added_at,
    {RUNTIME} AS runtime_min, {null_if_missing("genre")} AS genre, {null_if_missing("director")} AS director,
    {null_if_missing("language")} AS language, {null_if_missing("country")} AS country, {number("metascore")} AS metascore,
    {number("imdb_rating")} AS imdb_rating, {VOTES} AS imdb_votes, {null_if_missing("awards")} AS awards"""

MAIN_COUNTRY = trimmed("string_split(country, ',')[1]")
DECADE = "CAST(floor(year / 10) * 10 AS INTEGER)"
HAS_ID = f"({null_if_missing('imdb_id')}) IS NOT NULL"
RATING_BAND = """CASE WHEN imdb_rating < 5 THEN 'below_average' WHEN imdb_rating < 6.5 THEN 'average'
    WHEN imdb_rating < 8 THEN 'good' WHEN imdb_rating >= 8 THEN 'excellent' END"""
Z_SCORE = "round(z, 2) + 0.0"
OUTLIER_CLASS = "CASE WHEN round(z, 12) > 2 THEN 'high' WHEN round(z, 12) < -2 THEN 'low' ELSE 'normal' END"
TITLE_LABEL = "CASE WHEN length(title) <= 20 THEN title ELSE left(title, 20) || '…' END"


def titles_with_z_score(condition: str = "true") -> str:
    """The rated staged rows that meet a condition, with their rating's ``z`` among them."""
    rated = f"FROM staged_titles WHERE imdb_rating IS NOT NULL AND {condition}"
    deviation = f"SELECT stddev_samp(imdb_rating) {rated} HAVING min(imdb_rating) < max(imdb_rating)"
    return f"(SELECT *, (imdb_rating - (SELECT avg(imdb_rating) {rated})) / ({deviation}) AS z {rated})"
