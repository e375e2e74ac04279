"""Check physical plans for the properties that queries need to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from titlemart.operators.joins import prune_buckets
from titlemart.plans import reports as report_plans
from titlemart.plans.warehouse import build_warehouse
from titlemart.queries import all_queries
from titlemart.sources.tables import staged_titles
from titlemart.streaming.ratings import bucketed_genres

QUERIES = all_queries()
QUERIES_WITHOUT_MATERIALIZATION = (
    *report_plans.REPORTS,
    "additions_forecast",
    "additions_matrix",
    "calendar_rollup",
    "catalog_cube",
    "catalog_growth",
    "clean_titles",
    "director_track_record",
    "export_file_audit",
    "genre_outliers",
    "genre_share_trend",
    "series_running_per_year",
    "zscore",
)


def explain(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def plan(spark, supplied_dir):
    return lambda name: explain(QUERIES[name](spark, supplied_dir))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_MATERIALIZATION)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(plan, name):
    text = plan(name)
    assert not any(
        node in text
        for node in ("Python", "InArrow", "CartesianProduct", "BroadcastNestedLoopJoin")
    )
    assert not (
        "Window" in text and "SinglePartition" in text and name != "catalog_growth"
    )


@pytest.mark.parametrize("name", ["clean_titles", "zscore", "multivariate_outliers"])
def test_cleaning_and_scoring_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", ["top_genres", "top_countries", "top_outliers"])
def test_top_n_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


def test_top_n_per_group_applies_limit_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan("top_titles_per_genre")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    text = plan("decade_trend_since")
    assert "GreaterThanOrEqual(year,1940.0)" in text
    assert "ReadSchema: struct<year:double,metascore:double,imdb_rating:double>" in text


def test_dimensions_are_broadcast_only_below_threshold(
    spark, supplied_dir, tmp_path, request
):
    warehouse = build_warehouse(staged_titles(spark, supplied_dir), str(tmp_path))
    assert "SortMergeJoin" not in explain(report_plans.quarterly_additions(warehouse))
    request.getfixturevalue("as_on_a_cluster")
    assert "Broadcast" not in explain(report_plans.quarterly_additions(warehouse))


@pytest.fixture
def stored_steps(spark, supplied_dir, monkeypatch):
    """Return a function that runs a query and lists the plan of each Parquet write, followed by the result's plan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(explain(writer._df))
        original_write(writer, path)

    def capture_plans(name):
        plans.append(explain(QUERIES[name](spark, supplied_dir)))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return capture_plans


@pytest.mark.parametrize(
    "name",
    ["catalog_end_to_end", "similar_titles", "approx_busiest_people", "title_history"],
)
def test_materialized_steps_have_no_cross_join_or_unpartitioned_window(
    stored_steps, name
):
    for text in stored_steps(name):
        assert not any(
            node in text
            for node in (
                "BatchEvalPython",
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
            )
        )
        assert not ("SinglePartition" in text and "Window" in text)


def test_name_sketches_are_not_merged_in_single_partition(stored_steps):
    assert not any(
        "SinglePartition" in text for text in stored_steps("approx_busiest_people")
    )


def test_neighbour_search_does_not_recompute_joins_from_earlier_levels(stored_steps):
    *level_plans, _ = stored_steps("similar_titles")
    assert max(len(re.findall(r"\) \w+Join", text)) for text in level_plans) == 1


def test_micro_batch_join_prunes_buckets_and_does_not_shuffle_genres(
    spark, supplied_dir, as_on_a_cluster
):
    with bucketed_genres(staged_titles(spark, supplied_dir)) as genres:
        batch_df = spark.range(9).selectExpr("string(id % 1) AS imdb_id")
        text = explain(
            batch_df.join(prune_buckets(genres, batch_df, "imdb_id"), "imdb_id")
        )
    assert (
        "SelectedBucketsCount: 1 out of 8" in text
        and len(re.findall(r"\) Exchange", text)) == 1
    )
