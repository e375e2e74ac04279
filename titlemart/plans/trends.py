"""Catalog time series. Titles are pre-aggregated by day or period to keep window function inputs small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    expr,
    lit,
    make_date,
    sequence,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from titlemart.functions.numeric import round_to
from titlemart.functions.parsing import parse_year_range
from titlemart.functions.periods import calendar_columns
from titlemart.operators.quantiles import quantile, value_counts, with_cumulative_counts
from titlemart.operators.tabular import explode_distinct, require


def calendar_rollup(titles: DataFrame) -> DataFrame:
    """Roll up additions by year, quarter, month and day, with each period's share of its parent period."""
    daily_totals = (
        require(titles, "added_at")
        .groupBy("added_at")
        .agg(
            count("*").alias("n"),
            count("imdb_rating").alias("n_rated"),
            F.sum("imdb_rating").alias("ratings"),
        )
    )
    levels_expr = """stack(4,
        'year', trunc(added_at, 'year'), date(NULL),
        'quarter', trunc(added_at, 'quarter'), trunc(added_at, 'year'),
        'month', trunc(added_at, 'month'), trunc(added_at, 'quarter'),
        'day', added_at, trunc(added_at, 'month')) AS (level, period_start, parent_start)"""
    periods = (
        daily_totals.selectExpr("*", levels_expr)
        .groupBy("level", "period_start", "parent_start")
        .agg(
            F.sum("n").alias("n_titles"),
            try_divide(F.sum("ratings"), F.sum("n_rated")).alias("avg_rating"),
        )
    )
    parent_total = F.sum("n_titles").over(Window.partitionBy("level", "parent_start"))
    return periods.withColumn("parent_share", col("n_titles") / parent_total).drop(
        "parent_start"
    )


def catalog_growth(titles: DataFrame) -> DataFrame:
    """Compute daily, cumulative and rolling 28-day additions per type, from the first addition to the last."""
    daily_counts = (
        require(titles, "added_at", "type")
        .groupBy(col("type").alias("type_name"), col("added_at").alias("calendar_date"))
        .agg(count("*").alias("n_added"))
    )
    days = daily_counts.agg(
        sequence(F.min(unix_date("calendar_date")), F.max(unix_date("calendar_date")))
    ).scalar()
    types = daily_counts.select("type_name").distinct().withColumn("days", days)
    date_spine = types.withColumn("day", explode("days")).select(
        "type_name", date_from_unix_date("day").alias("calendar_date")
    )
    date_window = Window.partitionBy("type_name").orderBy("calendar_date")
    sums = {
        "n_total": F.sum("n_added").over(
            date_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "n_last_28_days": F.sum("n_added").over(date_window.rowsBetween(-27, 0)),
    }
    return (
        date_spine.join(daily_counts, ["type_name", "calendar_date"], "left")
        .fillna(0, ["n_added"])
        .withColumns(sums)
    )


def genre_share_trend(titles: DataFrame) -> DataFrame:
    """Compute each genre's count, share and rank of quarterly additions, plus its prior-year count."""
    quarter_keys = ["year", "quarter"]
    genre_quarter_keys = ["year", "quarter", "genre_name"]
    dated = require(titles, "added_at").withColumns(calendar_columns("added_at"))
    list_counts = dated.groupBy(*quarter_keys, "genre").count()
    by_genre = explode_distinct(list_counts, "genre", "genre_name").groupBy(
        *genre_quarter_keys
    )
    genre_counts = by_genre.agg(F.sum("count").alias("n_titles"))
    prior_year = genre_counts.selectExpr(
        "year + 1 AS year", "quarter", "genre_name", "n_titles AS n_year_before"
    )

    # Rank distinct counts rather than genres to bound the window size: n titles yield under sqrt(2n) distinct counts.
    rank_window = Window.partitionBy(*quarter_keys).orderBy(desc("n_titles"))
    ranks = genre_counts.groupBy(*quarter_keys, "n_titles").count()
    ranks = ranks.withColumn(
        "genre_rank", F.sum("count").over(rank_window) - col("count") + 1
    )
    ranks = ranks.join(
        list_counts.groupBy(*quarter_keys).agg(F.sum("count").alias("n_in_quarter")),
        quarter_keys,
    )
    return (
        genre_counts.join(prior_year, genre_quarter_keys, "left")
        .join(ranks, [*quarter_keys, "n_titles"])
        .selectExpr(
            *genre_quarter_keys,
            "n_titles",
            "n_titles / n_in_quarter AS share",
            "genre_rank",
            "zeroifnull(n_year_before) AS n_year_before",
        )
    )


def release_to_catalog_lag(titles: DataFrame) -> DataFrame:
    """Summarize days from release to catalog addition by year added and type, using exact quantiles."""
    lags = require(titles, "released_at", "added_at", "type").selectExpr(
        "bigint(year(added_at)) AS added_year",
        "type AS type_name",
        "double(datediff(added_at, released_at)) AS days",
    )
    group_keys = ["added_year", "type_name"]
    return (
        with_cumulative_counts(
            value_counts(lags, group_keys, "days"), group_keys, "days"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_titles"),
            expr("sum(IF(days < 0, n, 0)) AS n_before_release"),
            expr("sum(days * n) / sum(n) AS avg_days"),
            quantile("days", 0.5).alias("median_days"),
            quantile("days", 0.9).alias("p90_days"),
        )
    )


def series_running_per_year(raw: DataFrame, through_year: int) -> DataFrame:
    """Count a raw export's running, started and ended series per year. Open ranges extend to ``through_year``."""
    year_range = parse_year_range("year")
    raw_year_counts = raw.where("type = 'series'").groupBy("year").count()
    ranges = raw_year_counts.select(
        year_range.first.alias("first"), year_range.last.alias("last"), "count"
    )
    end_year = coalesce("last", lit(through_year))
    years = ranges.withColumn(
        "year", explode(when(col("first") <= end_year, sequence("first", end_year)))
    )
    return years.groupBy("year").agg(
        F.sum("count").alias("n_running"),
        expr("sum(IF(year = first, count, 0)) AS n_started"),
        expr("sum(IF(year = last, count, 0)) AS n_ended"),
    )


def additions_forecast(titles: DataFrame) -> DataFrame:
    """Forecast twelve months of additions per genre by least squares with a linear trend and monthly seasonality.

    The first month (the initial load) is excluded; fewer than 24 further months yields no forecast. All genres share
    one design matrix, so a forecast is a fixed weighted sum of monthly counts and empty months need no zero-filling.
    """
    dated = require(titles, "added_at").withColumn(
        "month_no", year("added_at") * 12 + F.month("added_at") - 1
    )
    start, end = dated.agg(
        zeroifnull(F.min("month_no")), zeroifnull(F.max("month_no"))
    ).first()
    n_months = end - start
    history = dated.where((col("month_no") > start) & lit(n_months >= 24))
    list_counts = history.groupBy(
        "genre", (col("month_no") - (start + 1)).alias("t")
    ).count()
    counts = (
        explode_distinct(list_counts, "genre", "genre_name")
        .groupBy("genre_name", "t")
        .agg(F.sum("count").alias("n"))
    )
    horizon = counts.withColumn(
        "future", explode(sequence(lit(n_months), lit(n_months + 11)))
    )
    forecast = F.sum(col("n") * _forecast_weight(col("t"), col("future"), n_months))
    month_start = add_months(
        make_date(lit(start // 12), lit(start % 12 + 1), lit(1)), col("future") + 1
    )
    return horizon.groupBy("genre_name", month_start.alias("month_start")).agg(
        round_to(forecast, 4).alias("forecast")
    )


def _forecast_weight(past_month: Column, future_month: Column, n_months: int) -> Column:
    """Return the weight of a past month's count in a future month's forecast: a seasonal term plus a trend term."""

    def count_observations(month: Column) -> Column:
        return ceil((n_months - month % 12) / 12)

    def centre_month_index(month: Column) -> Column:
        return month - month % 12 - 6 * (count_observations(month) - 1)

    observation_counts = (len(range(month, n_months, 12)) for month in range(12))
    sum_of_squares = sum(12 * n * (n * n - 1) for n in observation_counts)
    seasonal_weight = when(
        past_month % 12 == future_month % 12, 1 / count_observations(past_month)
    ).otherwise(0)
    return (
        seasonal_weight
        + centre_month_index(past_month)
        * centre_month_index(future_month)
        / sum_of_squares
    )
