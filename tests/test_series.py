import pytest
from pyspark.sql.functions import median, spark_partition_id

from tests.support import assert_same_rows
from tickloom.operators.series import (
    BLOCK_COLUMN,
    ROWS_PER_TASK_SETTING,
    exact_medians,
    plan_series,
    get_row_at,
    with_last_known,
    with_next,
    with_row_number,
    with_running_total,
)
from tickloom.operators.trades import (
    BAR_AGGREGATES,
    DAY_EXPR,
    daily_bars,
    intraday_bars,
    summarize_periods,
)
from tickloom.sources.inputs import read_input, read_tracked_tickers

WINDOW = "OVER (PARTITION BY key ORDER BY id)"


@pytest.fixture
def skewed(cutting_spark):
    """Return a DataFrame with a third of its rows on one hot key, and values so sparse that some blocks have none."""
    return cutting_spark.range(6000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id % 200)) AS key",
        "IF(id % 1001 < 3, id, NULL) AS value",
    )


def test_short_series_are_not_split(spark):
    assert not plan_series(
        spark.range(1000).selectExpr("id", "id % 3 AS key"), "key", ["id"]
    ).is_cut


def test_hot_key_is_split_into_blocks_below_average_partition_size(skewed):
    series = plan_series(skewed, "key", ["id"])
    block_sizes = series.with_block(skewed).groupBy("key", BLOCK_COLUMN).count()
    assert block_sizes.selectExpr("max(count)").first()[0] < 6000 / 16
    assert block_sizes.where("key <> 'hot'").count() == 200
    assert not series.has_hot_copies


def test_series_over_task_row_limit_is_split_regardless_of_partition_count(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "1000")
    df = session.range(40_000).selectExpr(
        "id", "IF(id % 5 = 0, 'hot', string(id % 997)) AS key"
    )
    partitioned_df = plan_series(df, "key", ["id"]).arrange(df)
    assert (
        partitioned_df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        < 2500
    )


@pytest.mark.parametrize("n_trades", [10_000, 60_000])
def test_partition_size_stays_bounded_as_trade_count_grows(spark, n_trades):
    def build_bars(session):
        ticker_expr = "IF(id % 5 = 0, 'hot', string(id % 997)) AS ticker"
        ts_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 10 MINUTE AS ts"
        return daily_bars(
            session.range(n_trades).selectExpr(
                "id seq", ticker_expr, ts_expr, "1D + id % 7 price", "id size"
            )
        )

    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "1000")
    bars_pdf = build_bars(session).withColumn("task", spark_partition_id()).toPandas()
    # The hot ticker's bars are merged from per-block aggregates, so the final task reads none of its raw trades.
    assert bars_pdf.query("ticker != 'hot'").groupby("task").n_trades.sum().max() < 2500
    assert_same_rows(build_bars(session), build_bars(spark))


@pytest.mark.parametrize(
    "seq", ["id DIV 2", "IF(id % 4 = 0, 0, id)"], ids=["all twice", "one very often"]
)
def test_period_over_task_row_limit_is_split(spark, cutting_spark, seq):
    def build_bars(session):
        ticker_expr = "CASE WHEN seq % 2 = 0 THEN 'hot' WHEN seq % 11 > 0 THEN string(seq % 97) END AS ticker"
        ts_expr = "TIMESTAMP_NTZ '2024-01-01' + IF(seq % 2 = 0, seq % 7, seq) * INTERVAL 1 MINUTE AS ts"
        seq_df = session.range(6000).selectExpr(f"{seq} AS seq")
        return intraday_bars(
            seq_df.selectExpr(
                "seq",
                ticker_expr,
                ts_expr,
                "1D + seq % 13 price",
                "nullif(seq % 5, 3) size",
            )
        )

    assert (
        BLOCK_COLUMN
        in build_bars(cutting_spark)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_same_rows(build_bars(cutting_spark), build_bars(spark))


def test_bars_match_when_partitioned_by_period_or_ticker(any_spark, odd_market):
    trades = read_input(any_spark, odd_market, "trades")
    for universe in (None, read_tracked_tickers(any_spark, odd_market)):
        by_period = summarize_periods(
            trades, DAY_EXPR, "date", BAR_AGGREGATES, universe, by_period=True
        )
        assert_same_rows(by_period, daily_bars(trades, universe))


@pytest.mark.parametrize(
    ("operator", "value", "plain"),
    [
        (with_running_total, "id", "sum(id)"),
        (with_next, "id", "lead(id)"),
        (with_last_known, "value", "last(value, true)"),
    ],
)
def test_blockwise_operators_match_native_window_functions(
    skewed, operator, value, plain
):
    actual = operator(
        skewed, plan_series(skewed, "key", ["id"]), value, "result"
    ).select("id", "result")
    assert_same_rows(actual, skewed.selectExpr("id", f"{plain} {WINDOW} AS result"))


@pytest.mark.parametrize("measure", ["sqrt(id)", "double(id % 7)", "double(value)"])
def test_medians_are_exact_for_distinct_tied_and_sparse_values(skewed, measure):
    df = skewed.selectExpr("key", f"{measure} AS measure")
    expected = df.dropna().groupBy("key").agg(median("measure").alias("median"))
    assert_same_rows(exact_medians(df, "key", "measure", "median"), expected)


def test_heavily_duplicated_row_is_counted_once(cutting_spark):
    df = cutting_spark.range(3000).selectExpr("'a' AS key", "least(id, 2000) AS id")
    series = plan_series(df, "key", ["id"], copies=True)
    assert series.has_hot_copies
    numbered_df = with_row_number(df, series, "n").select("id", "n")
    assert_same_rows(
        numbered_df, cutting_spark.range(2001).selectExpr("id", "id + 1 AS n")
    )


@pytest.mark.parametrize(
    ("position", "found"), [(1, [0]), (3333, [3332]), (6000, [5999]), (6001, [])]
)
def test_get_row_at_uses_one_based_position(skewed, position, found):
    assert [
        row.id
        for row in get_row_at(
            skewed, plan_series(skewed, None, ["id"]), position
        ).collect()
    ] == found


def test_row_numbering_scales_to_large_block_counts(spark):
    df = spark.range(20_000).selectExpr("'a' AS key", "id")
    series = plan_series(df, "key", ["id"], most_rows=1)
    assert series.n_cuts == 20_000
    assert with_row_number(df, series, "n").where("n = id + 1").count() == 20_000
