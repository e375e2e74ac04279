"""Check that queries match their reference SQL, where defined, and that every query handles empty tables."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.samples import CLUSTER_LIKE_CONF
from titlemart.queries import all_queries, get_reference_sql
from titlemart.session import settings

QUERIES = all_queries()

# Expected row counts for queries that return a fixed number of rows, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "build_star_warehouse": 42,
    "correlation_pairs": 3,
    "load_profile": 16,
    "metric_correlations": 1,
    "parse_loss_report": 7,
    "pearson_corr": 1,
    "profile_raw_export": 18,
    "rank_correlations": 3,
    "rating_regression": 4,
    "replace_warehouse": 7,
    "run_warehouse_reports": 4,
    "catalog_end_to_end": 4,
    "statistics_chart_data": 3,
    "warehouse_integrity_audit": 10,
}


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a function that returns a query's dtypes and rows for a given dataset.

    Small queries leave most cores idle, so all selected cases are submitted up front, each in its own session.
    """

    def run_query(name, tables, data_dir):
        session = spark.newSession()
        with settings(session, CLUSTER_LIKE_CONF if tables == "odd" else {}):
            result_df = QUERIES[name](session, data_dir)
            return result_df.dtypes, collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        (name, tables): pool.submit(
            run_query, name, tables, request.getfixturevalue(f"{tables}_dir")
        )
        for name, tables in map(itemgetter("name", "tables"), cases)
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "odd"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(result_of, request, name, tables):
    dtypes, rows = result_of(name, tables)
    expected_dtypes, expected_rows = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(f"{tables}_dir")
    )
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(result_of, name, tables):
    _, rows = result_of(name, tables)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
