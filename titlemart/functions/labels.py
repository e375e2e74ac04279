"""Map numbers and codes to categorical labels."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, try_element_at, when

from titlemart.functions import ColumnOrName, as_column

# The inclusive lower bound of each rating band, and the default band for lower ratings.
RATING_BANDS = {"excellent": 8.0, "good": 6.5, "average": 5.0}
LOWEST_BAND = "below_average"

# Standard deviations from the mean beyond which a rating is an outlier.
OUTLIER_THRESHOLD = 2.0

_FLOAT_TOLERANCE = 1e-12


def band(
    number: ColumnOrName, lower_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the label with the highest lower bound at or below the number, or the default. Nulls are preserved."""
    number = as_column(number)
    label = when(number.isNull(), None)
    for name in sorted(lower_bounds, key=lower_bounds.get, reverse=True):
        label = label.when(number >= lower_bounds[name], name)
    return label.otherwise(default)


def rating_band(rating: ColumnOrName) -> Column:
    """Return the band label for an audience rating."""
    return band(rating, RATING_BANDS, LOWEST_BAND)


def exceeds_threshold(score: ColumnOrName, threshold: float) -> Column:
    """Return whether a score's absolute value strictly exceeds the threshold, allowing for floating-point error."""
    return F.abs(score) > threshold + _FLOAT_TOLERANCE


def outlier_class(z: ColumnOrName, threshold: float = OUTLIER_THRESHOLD) -> Column:
    """Classify an unrounded z-score as high, low or normal. A null score is normal."""
    z = as_column(z)
    return when(
        exceeds_threshold(z, threshold), when(z > 0, "high").otherwise("low")
    ).otherwise("normal")


def direction(number: ColumnOrName) -> Column:
    """Label a number as negative or non_negative. Nulls are preserved."""
    number = as_column(number)
    return when(number >= 0, "non_negative").when(number < 0, "negative")


def recode(value: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up a value in a small mapping, returning null if the key is missing."""
    literals = [lit(item) for item in chain.from_iterable(mapping.items())]
    return try_element_at(create_map(*literals), as_column(value))
