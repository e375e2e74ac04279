"""Datasets for the seven standard charts. Rendering is left to downstream tools."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from titlemart.functions.labels import OUTLIER_THRESHOLD, direction, recode
from titlemart.functions.periods import quarter_label
from titlemart.functions.text import ellipsize
from titlemart.operators.ordering import with_position
from titlemart.operators.tabular import pivot_mean, union_all
from titlemart.plans import reports
from titlemart.plans.star import StarSchema, Warehouse
from titlemart.session import run_concurrently
from titlemart.sources.scratch import scratch_scope
from titlemart.sources.store import Snapshot, Store

# Earlier decades have too few titles to plot.
FIRST_CHARTED_YEAR = 1940


def _additions_by_period(additions: DataFrame) -> DataFrame:
    return additions.select(
        quarter_label("year", "quarter").alias("period"), "type_name", "n_titles"
    )


def additions_matrix(star: StarSchema, types: Sequence[str] | None = None) -> DataFrame:
    """Pivot quarterly additions to one column per type (all types by default), filling missing cells with zero."""
    additions = _additions_by_period(reports.quarterly_additions(star))
    return pivot_mean(
        additions, "period", "type_name", "n_titles", types, cell_type="bigint"
    ).orderBy("period")


def _unpivot_correlations(correlations: DataFrame) -> DataFrame:
    pairs = correlations.unpivot([], list(reports.CORRELATIONS), "metric", "value")
    return pairs.withColumn("direction", direction("value"))


def correlation_pairs(star: StarSchema) -> DataFrame:
    """Return the three rating correlations as rows, each with its direction."""
    return _unpivot_correlations(reports.metric_correlations(star))


def _scored_titles(star: StarSchema) -> DataFrame:
    return reports.with_rating_zscores(star.titles()).select(
        "title", "imdb_rating", "z_score", "outlier_class"
    )


def _with_zscore_position(scored: DataFrame) -> DataFrame:
    return with_position(scored, ["z_score", asc_nulls_last("title"), "imdb_rating"])


def zscore_distribution(star: StarSchema) -> DataFrame:
    """Return each rated title with its z-score, outlier class and zero-based position in z-score order.

    Titles without a type are included.
    """
    return _with_zscore_position(_scored_titles(star))


def outlier_labels(star: StarSchema) -> DataFrame:
    """Return the outliers with their positions in ``zscore_distribution`` and a truncated title label.

    Only the two tails are sorted. The remaining titles, about 95%, are counted to offset the upper tail's positions.
    """
    scored = _scored_titles(star)
    in_tail = F.abs("z_score") >= OUTLIER_THRESHOLD
    n_inliers = scored.where(~in_tail).agg(count("*")).scalar()
    outliers = _with_zscore_position(scored.where(in_tail)).where(
        "outlier_class <> 'normal'"
    )
    position = col("position") + when(col("z_score") > 0, n_inliers).otherwise(0)
    return outliers.select(
        position.alias("position"),
        ellipsize("title").alias("label"),
        "z_score",
        "outlier_class",
    )


class ChartInput(NamedTuple):
    """A warehouse and an optional snapshot of its published reports."""

    warehouse: Warehouse
    delivered: Snapshot | None

    def report(self, name: str) -> DataFrame:
        """Read a standard report from the snapshot, or compute it if no snapshot was provided."""
        return (
            self.delivered.read(name)
            if self.delivered
            else reports.REPORTS[name](self.warehouse)
        )


def _unpivot_series(
    report: DataFrame, category_col: str, *series_cols: str
) -> DataFrame:
    values = (col(name).cast("double") for name in series_cols)
    wide = report.select(col(category_col).cast("string").alias("category"), *values)
    return wide.unpivot("category", list(series_cols), "series", "value")


def _genre_series(source: ChartInput) -> DataFrame:
    return _unpivot_series(source.report("top_genres"), "genre_name", "avg_rating")


def _additions_series(source: ChartInput) -> DataFrame:
    """Return a row for every type in every quarter that has additions, filling missing combinations with zero."""
    additions = _additions_by_period(source.report("quarterly_additions")).toDF(
        "category", "series", "value"
    )
    quarters = additions.agg(collect_set("category")).scalar()
    types = additions.select("series").distinct().withColumn("quarters", quarters)
    grid = types.select(explode("quarters").alias("category"), "series")
    joined = grid.join(additions, ["category", "series"], "left")
    return joined.withColumn("value", zeroifnull("value").cast("double"))


def _country_series(source: ChartInput) -> DataFrame:
    return _unpivot_series(
        source.report("top_countries"), "country_name", "n_titles", "avg_rating"
    )


def _decade_series(source: ChartInput) -> DataFrame:
    decades = source.report("decade_trend").where(col("decade") >= FIRST_CHARTED_YEAR)
    return _unpivot_series(decades, "decade", "n_titles", "avg_rating")


def _type_series(source: ChartInput) -> DataFrame:
    return _unpivot_series(
        source.report("type_comparison"),
        "type_name",
        "n_titles",
        "avg_rating",
        "avg_runtime_min",
    )


def _correlation_bars(source: ChartInput) -> DataFrame:
    position = recode(
        "metric", {name: i for i, name in enumerate(reports.CORRELATIONS)}
    ).cast("bigint")
    bars = _unpivot_correlations(source.report("metric_correlations")).select(
        position, "value", "direction", "metric"
    )
    return bars.toDF("position", "value", "category", "label")


def _zscore_points(source: ChartInput) -> DataFrame:
    label = when(col("outlier_class") != "normal", ellipsize("title"))
    points = zscore_distribution(source.warehouse).select(
        "position", "z_score", "outlier_class", label
    )
    return points.toDF("position", "value", "category", "label")


class Chart(NamedTuple):
    """A chart's number and the function that builds its dataset."""

    number: int
    data: Callable[[ChartInput], DataFrame]


# Bar and line charts, with schema (category, series, value).
OVERVIEW_CHARTS = {
    "genre_ratings": Chart(1, _genre_series),
    "additions": Chart(2, _additions_series),
    "countries": Chart(3, _country_series),
    "decades": Chart(4, _decade_series),
    "types": Chart(5, _type_series),
}

# Charts of individual data points, with schema (position, value, category, label).
STATISTICS_CHARTS = {
    "correlations": Chart(6, _correlation_bars),
    "zscores": Chart(7, _zscore_points),
}

CHARTS = OVERVIEW_CHARTS | STATISTICS_CHARTS


def publish_charts(
    warehouse: Warehouse,
    location: str,
    charts: Mapping[str, Chart] = CHARTS,
    delivered: Snapshot | None = None,
) -> Snapshot:
    """Publish one table per chart, overwriting existing tables with the same name.

    To reuse reports just published from the same warehouse, pass them as ``delivered``. Only the z-score chart then
    rescans the fact table.
    """
    spark = warehouse.spark
    source = ChartInput(warehouse, delivered)
    draft = Store(spark, location).draft()

    def write_chart(name: str) -> None:
        draft.write(name, charts[name].data(source))

    with scratch_scope(spark):
        run_concurrently(spark, (partial(write_chart, name) for name in charts))
    return draft.publish()


def union_charts(delivered: Snapshot, charts: Mapping[str, Chart]) -> DataFrame:
    """Union published chart tables that share a schema, adding the chart number as the first column."""
    return union_all(
        delivered.read(name).select(lit(chart.number).alias("chart"), "*")
        for name, chart in charts.items()
    )
