"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, data_folder, expected_result
from tickloom.plans import sql
from tickloom.plans.catalog import QUERIES

QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.names())

# These queries use a different code path when a series is too large for a single task.
PARTITION_SENSITIVE_QUERIES = (
    "bars_with_features",
    "daily_bars",
    "feature_bar_join",
    "features_as_of_trades",
    "latest_feature_snapshot",
    "model_ranking_quality",
    "positional_split",
    "rows_per_stage",
    "split_leakage_report",
    "stream_trade_indicators",
    "ticker_history",
    "trade_level_ema",
    "trade_level_rolling_features",
    "training_set",
)

CASES = [(name, dataset) for dataset in ("sample", "odd") for name in QUERIES_WITH_SQL]
CASES += [(name, "odd-cut") for name in PARTITION_SENSITIVE_QUERIES]


@pytest.fixture(scope="module")
def results(request, spark, cutting_spark, odd_market):
    """Submit the selected cases up front to run concurrently, since small queries mostly wait on a single thread."""
    setups = {
        "sample": (spark, data_folder("sf0.01")),
        "odd": (spark, odd_market),
        "odd-cut": (cutting_spark, odd_market),
    }

    def run_query_and_reference(name: str, dataset: str):
        session, folder = setups[dataset]
        return QUERIES[name](session, folder).toArrow(), expected_result(folder, name)

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures: dict[tuple, Future] = {
        case: pool.submit(run_query_and_reference, *case) for case in selected
    }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, case):
    actual, expected = results[case].result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
