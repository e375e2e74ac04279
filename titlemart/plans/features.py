"""Feature engineering for title attributes. Missing and extreme values are encoded rather than dropped."""

import sys
from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    signum,
    year,
    zeroifnull,
)

from titlemart.functions.parsing import award_nominations, award_wins
from titlemart.functions.text import distinct_items, first_item

_NUMERIC_FEATURES = {
    "rating": lambda: _soft_clip(col("imdb_rating"), 0, 10),
    "critics": lambda: _soft_clip(col("metascore"), 0, 100),
    "votes": lambda: _signed_log(col("imdb_votes")),
    "runtime": lambda: _signed_log(col("runtime_min")),
    "release": lambda: _soft_clip(col("year"), 1880, 2100) - 2000,
    "age": lambda: _soft_clip(year("added_at") - col("year"), -5, 150),
    "wins": lambda: log1p(_finite_or_null(award_wins("awards"))),
    "nominations": lambda: log1p(_finite_or_null(award_nominations("awards"))),
}
_CATEGORICAL_FEATURES = {
    "genres": lambda: coalesce(distinct_items("genre"), array()),
    "country": lambda: _prefixed_label("country", first_item("country")),
    "type": lambda: _prefixed_label("type", col("type")),
    "certificate": lambda: _prefixed_label("certificate", col("rated")),
}


def _prefixed_label(prefix: str, value: Column) -> Column:
    """Return ``["prefix,value"]``. The comma prevents collisions with genre names."""
    return array(concat_ws(",", lit(prefix), coalesce(value, lit(""))))


def _finite_or_null(count: Column) -> Column:
    """Cap a count at the largest finite double. Very long digit strings parse as infinity, which models can't use."""
    return least(count, lit(sys.float_info.max))


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _soft_clip(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Log-scale any excess beyond the bounds, so extreme values contribute without dominating."""
    clipped = least(greatest(value, lit(lower_bound)), lit(upper_bound))
    return clipped + _signed_log(value - clipped)


def attribute_column(attribute: str) -> str:
    """Return the name of the column that ``with_attributes`` adds for an attribute."""
    return f"_{attribute}"


def with_attributes(titles: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Add the given attributes to staging rows as scaled numeric values or arrays of category labels."""
    return titles.withColumns(
        {
            attribute_column(name): (_NUMERIC_FEATURES | _CATEGORICAL_FEATURES)[name]()
            for name in attributes
        }
    )


def _labels(attributes: Sequence[str]) -> Column:
    return concat(
        *(
            attribute_column(name)
            for name in attributes
            if name in _CATEGORICAL_FEATURES
        )
    )


def encode(df: DataFrame, attributes: Sequence[str], n_hash_buckets: int) -> DataFrame:
    """Add a ``features`` vector to ``with_attributes`` output: numeric values, null indicators and category flags.

    Categories are hashed into ``n_hash_buckets`` binary features, so rare ones are kept and no vocabulary is needed.
    """
    numeric_columns = {}
    for column in (
        attribute_column(name) for name in attributes if name in _NUMERIC_FEATURES
    ):
        numeric_columns[f"{column}_value"] = zeroifnull(column)
        numeric_columns[f"{column}_absent"] = isnull(column).cast("double")
    hasher = HashingTF(
        inputCol="_labels", outputCol="_flags", numFeatures=n_hash_buckets, binary=True
    )
    hashed = hasher.transform(
        df.withColumns({**numeric_columns, "_labels": _labels(attributes)})
    )
    assembled = VectorAssembler(
        inputCols=[*numeric_columns, "_flags"], outputCol="features"
    ).transform(hashed)
    return assembled.select(*df.columns, "features")
