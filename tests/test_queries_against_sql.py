"""Test that named queries with a SQL equivalent match DuckDB, and that all queries handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logweir.plans import named_queries
from tests.compare import assert_matches_sql, get_physical_plan, get_sql_statements
from tests.odd_tables import TINY_LIMITS, write_tables

QUERIES = named_queries()
STATEMENTS = get_sql_statements()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return assert_matches_sql(result_df, folder, STATEMENTS[name])


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    limited_session = spark.newSession()
    timezone_key = "spark.sql.session.timeZone"
    for name, value in {
        **TINY_LIMITS,
        timezone_key: spark.conf.get(timezone_key),
    }.items():
        limited_session.conf.set(name, value)
    inputs = {"recorded": (spark, data_dir), "odd": (limited_session, odd_dir)}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["rows"], case["name"]): pool.submit(
                compare, *inputs[case["rows"]], case["name"]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("rows", ["recorded", "odd"])
def test_query_matches_reference_sql(comparisons, rows, name):
    assert comparisons[rows, name].result() > 0


def test_empty_tables_return_only_fixed_summary_rows(spark, tmp_path):
    folder = write_tables(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: len(query(spark, folder).collect()), QUERIES[name]
            )
            for name in QUERIES
        }
    assert {
        name: str(future.exception())[:300]
        for name, future in futures.items()
        if future.exception()
    } == {}
    nonzero_counts = {
        name: future.result() for name, future in futures.items() if future.result()
    }
    assert nonzero_counts == {"verify_topic": 3, "process_topic_stream": 1}
