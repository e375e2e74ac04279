"""Trim text, split delimited lists and truncate labels.

"Spaces" are the Unicode space separators, including no-break and ideographic spaces. Tabs are not spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

from titlemart.functions import ColumnOrName, as_column

_SPACES = r"\p{Zs}*+"


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isspace():
        raise ValueError(
            f"A list separator must be one visible character, not {separator!r}"
        )
    return rf"\x{{{ord(separator):x}}}"


def _item_pattern(separator: str) -> str:
    """Build a regex that matches through the last non-space character before the next separator."""
    escaped = _escape_separator(separator)
    return rf"[^{escaped}]*[^{escaped}\p{{Zs}}]"


def trim_spaces(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces."""
    return regexp_extract(text, rf"(?s)\A{_SPACES}(.*\P{{Zs}}|)", 1)


def first_item(text: ColumnOrName, separator: str = ",") -> Column:
    """Return the trimmed first item of a delimited list. The item may be empty."""
    return regexp_extract(text, rf"\A{_SPACES}({_item_pattern(separator)}|)", 1)


def list_items(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited list into trimmed items, keeping empty items and duplicates: k separators give k + 1 items."""
    pattern = (
        f"{_SPACES}({_item_pattern(separator)}|){_SPACES}{_escape_separator(separator)}"
    )
    return regexp_extract_all(concat(text, lit(separator)), lit(pattern), 1)


def distinct_items(text: ColumnOrName, separator: str = ",") -> Column:
    """Return the distinct, trimmed, non-empty items of a delimited list in order of first occurrence."""
    return array_distinct(
        regexp_extract_all(text, lit(rf"(?!\p{{Zs}}){_item_pattern(separator)}"), 0)
    )


def ellipsize(text: ColumnOrName, width: int = 20) -> Column:
    """Truncate text to ``width`` characters, appending an ellipsis if it was longer."""
    text = as_column(text)
    return when(
        length(text) > width, concat(substring(text, 1, width), lit("…"))
    ).otherwise(text)
