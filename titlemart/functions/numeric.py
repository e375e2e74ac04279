"""Rounding, exactly rounded means, and correlations that tolerate degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    covar_samp,
    isnotnull,
    rint,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from titlemart.functions import ColumnOrName, as_column

_FIXED_POINT_SCALE = 6
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
# Below this limit, a value scaled to millionths fits in a 64-bit integer.
_FIXED_POINT_LIMIT = 9e12


def round_to(number: ColumnOrName, decimals: int) -> Column:
    """Round a double half away from zero by its binary value: 8.075 is stored as slightly less, so it gives 8.07."""
    scale = 10.0**decimals
    return F.round(as_column(number) * scale) / scale


def to_millionths(number: ColumnOrName) -> Column:
    """Scale a measure to a whole number of millionths, stored as a double."""
    return rint(as_column(number) * 10.0**_FIXED_POINT_SCALE)


def rounded_ratio(total_millionths: Column, divisor: Column, decimals: int) -> Column:
    """Divide a double given in millionths and round half away from zero; return null if the divisor is zero.

    Rounding depends on a single division of whole numbers, so an exact tie such as 6.425 always rounds up. This holds
    below 2**53, which is enough for a few terms within one row. Use ``split_summands`` for sums across rows.
    """
    return (
        F.round(
            try_divide(
                total_millionths, divisor * 10.0 ** (_FIXED_POINT_SCALE - decimals)
            )
        )
        / 10.0**decimals
    )


def split_summands(number: ColumnOrName) -> dict[str, Column]:
    """Split a measure into two columns to be summed separately, one of which is null in each row.

    ``exact`` is the value in millionths as a decimal, whose sum is independent of row order and doesn't overflow.
    Values too large for fixed point go in ``huge`` and remain doubles.
    """
    number = as_column(number)
    integer_part = number.try_cast("bigint")
    millionths = integer_part * 10**_FIXED_POINT_SCALE + to_millionths(
        number - integer_part
    ).cast("bigint")
    is_huge = F.abs(number) >= _FIXED_POINT_LIMIT
    return {
        "exact": when(~is_huge, millionths).cast(_INTEGER_DECIMAL_TYPE),
        "huge": when(is_huge, number),
    }


def mean_from_sums(
    exact_sum: Column, huge_sum: Column, count: Column, decimals: int
) -> Column:
    """Compute the mean from the sums of the ``split_summands`` columns; return null if the count is zero.

    Rounds half away from zero, using integer arithmetic unless there are ``huge`` values.
    """
    divisor = count.cast(_INTEGER_DECIMAL_TYPE) * 10 ** (_FIXED_POINT_SCALE - decimals)
    scaled = call_function(
        "div",
        2 * exact_sum + when(exact_sum < 0, -divisor).otherwise(divisor),
        2 * divisor,
    )
    float_mean = try_divide(
        huge_sum + zeroifnull(exact_sum.cast("double")) / 10**_FIXED_POINT_SCALE, count
    )
    return when(isnotnull(huge_sum), F.round(float_mean, decimals)).when(
        count > 0, scaled / 10.0**decimals
    )


def rounded_mean(number: ColumnOrName, decimals: int) -> Column:
    """Aggregate: return the decimal mean of the non-null values, rounded half away from zero."""
    return mean_from_sums(
        *map(F.sum, split_summands(number).values()), F.count(number), decimals
    )


def varies(number: ColumnOrName) -> Column:
    """Aggregate: return whether the values differ. Variance is unreliable here due to floating-point error."""
    return F.min(number) < F.max(number)


def spread(number: ColumnOrName) -> Column:
    """Aggregate: return the sample standard deviation, or null if the values don't vary, for use as a divisor."""
    return when(varies(number), stddev_samp(number))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return the correlation over non-null pairs; null for fewer than two pairs or a constant column."""
    x, y = as_column(x), as_column(y)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    return try_divide(covar_samp(x, y), spread(paired_x) * spread(paired_y))
