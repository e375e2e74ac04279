"""Column expressions. All use Spark's built-in functions and behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(column: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
