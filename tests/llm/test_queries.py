"""Test the predefined queries on the supplied tables against reference SQL and ground-truth labels."""

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from tests.comparing import assert_same_rows
from titlemart.llm import queries, sql, tables


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.license_scan, sql.LICENSE_MENTIONS_SQL, id="licenses"),
        pytest.param(queries.quality_votes, sql.TEXT_COUNTS_SQL, id="quality"),
        pytest.param(queries.ball_tree_search, sql.BALL_TREE_SEARCH_SQL, id="search"),
        pytest.param(queries.jaccard_join, sql.JACCARD_JOIN_SQL, id="jaccard"),
        pytest.param(queries.url_verdicts, sql.FITTING_URL_RULE_SQL, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, supplied_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{supplied_dir}/{table}.parquet'"
            )
        cursor = conn.execute(statement)
        columns = [column[0] for column in cursor.description]
        rows = cursor.fetchall()
    assert_same_rows(query(spark, supplied_dir).select(columns), rows)


def test_quality_filter_agrees_with_unseen_labels(spark, supplied_dir):
    scored_df = queries.quality_votes(spark, supplied_dir).select("doc_id", "kept")
    labelled_df = scored_df.join(tables.labels(spark, supplied_dir), "doc_id")
    retention_rate = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rate[1] > 0.95 and retention_rate[0] < 0.05


def test_toxicity_is_accurate_on_held_out_labels(spark, supplied_dir):
    scored_rows = queries.toxicity_neighbours(spark, supplied_dir).collect()
    labels = dict(
        tables.labels(spark, supplied_dir).select("doc_id", "toxic").collect()
    )
    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        sum(label == predicted for label, predicted in outcomes) / len(outcomes) > 0.95
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert not held_out_ids & {
        example.doc_id for row in scored_rows for example in row.evidence
    }
