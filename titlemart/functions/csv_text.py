"""Parse CSV text stored in a column.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting, so it can neither read files with
different columns nor detect malformed files. Every quantifier below is possessive, so matching takes linear time
and constant stack space regardless of input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    when,
)

from titlemart.functions import ColumnOrName

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED = r'(?:"[^"]*+")++'
_LONE_CARRIAGE_RETURN = r"\r(?!\n)"
_FIELD = rf'(?>{_QUOTED}|(?:[^",\r\n]++|{_LONE_CARRIAGE_RETURN})*+)'
_FILE = rf"\A{_BYTE_ORDER_MARK}?+{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = rf'(?!\A{_BYTE_ORDER_MARK})(?:{_QUOTED}|[^"\r\n]++|{_LONE_CARRIAGE_RETURN})++'


def has_valid_quoting(text: ColumnOrName) -> Column:
    """Return whether every quote opens a field, closes one or is escaped by doubling inside one."""
    return rlike(text, lit(_FILE))


def records(text: ColumnOrName) -> Column:
    """Split CSV text into records, header first, dropping the byte-order mark and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def fields(record: ColumnOrName) -> Column:
    """Split a record with valid quoting into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_QUOTED}|[^,]*+),"), 1)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    return when(
        field.startswith('"'), regexp_replace(field, r'\A"|"\z|"(")', "$1")
    ).otherwise(field)
