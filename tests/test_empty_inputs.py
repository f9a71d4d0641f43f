"""Check that every query runs on empty input tables, as in a fresh installation."""

from concurrent.futures import ThreadPoolExecutor

from tests.odd_market import write_table
from tickloom.plans.catalog import QUERIES
from tickloom.schemas import INPUT_SCHEMAS


def test_all_queries_handle_empty_inputs(spark, tmp_path):
    for table_name in INPUT_SCHEMAS:
        write_table(tmp_path, table_name, [])

    def count_result_rows(query_name: str) -> int:
        return len(QUERIES[query_name](spark, str(tmp_path)).collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(count_result_rows, name) for name in QUERIES}
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    # The correlation matrix has a row for every variable pair, even with no input data.
    assert {name: outcome for name, outcome in outcomes.items() if outcome} == {
        "feature_correlations": 36
    }
