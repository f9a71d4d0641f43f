import datetime as dt

import pytest

from tests.odd_market import write_table
from tests.support import assert_same_rows, make_bar_rows, expected_result, values
from tickloom.cli import main
from tickloom.operators.features import feature_table
from tickloom.sources.table import read_rows


def test_batch_commands_run_end_to_end(spark, odd_market, tmp_path, capsys):
    input_args = f"--trades {odd_market}/trades.parquet --actions {odd_market}/corporate_actions.parquet"
    raw_arg, clean_arg, bars_arg, features_arg = (
        f"--{name} {tmp_path}/{name}" for name in ("raw", "clean", "bars", "features")
    )
    for command in (
        f"fetch {input_args} --as-of 2025-05-31 {raw_arg} --tickers ZUMQ 007",
        f"clean {raw_arg} {clean_arg} --strict",
        f"load {clean_arg} {bars_arg} --tickers ZUMQ",
        f"features {bars_arg} {features_arg} --symbols {odd_market}/symbols.parquet",
        f"fetch {input_args} --as-of 2025-06-30 {raw_arg} --tickers ZUMQ",
        f"clean {raw_arg} {clean_arg}",
        f"upsert {clean_arg} {bars_arg}",
        f"refresh {bars_arg} {features_arg}",
        f"compact {bars_arg}",
        f"snapshot {bars_arg} --output {tmp_path}/snapshot --tickers ZUMQ",
        f"history 007 {bars_arg}",
    ):
        main(command.split())
    assert "row_no" in capsys.readouterr().out
    assert_same_rows(
        read_rows(spark, f"{tmp_path}/features"),
        feature_table(read_rows(spark, f"{tmp_path}/bars")),
    )
    assert values(
        read_rows(spark, f"{tmp_path}/snapshot"), "ticker", "bars_behind"
    ) == [("ZUMQ", 0)]


def test_query_command_writes_full_result(spark, odd_market, tmp_path):
    main(
        [
            "query",
            "weekly_monthly_bars",
            "--data",
            odd_market,
            "--reports",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        read_rows(spark, f"{tmp_path}/weekly_monthly_bars"),
        expected_result(odd_market, "weekly_monthly_bars"),
    )


def test_stream_command_uses_job_specific_options(spark, tmp_path):
    write_table(
        tmp_path / "inbox",
        "ohlcv",
        make_bar_rows({"A": range(1, 52), "B": range(1, 52)}),
    )
    folder_args = f"--workspace {tmp_path}/job --inbox {tmp_path}/inbox"
    main(f"stream features {folder_args} --tickers A".split())
    assert values(read_rows(spark, f"{tmp_path}/job/technical_features"), "ticker") == [
        "A",
        "A",
    ]
    with pytest.raises(SystemExit, match="model_folder"):
        main(f"stream predictions {folder_args}".split())


def test_finish_flag_flushes_pending_bars(spark, tmp_path):
    ts = dt.datetime(2024, 1, 2, 10)
    write_table(tmp_path / "inbox", "trades", [(1, "A", ts, 2.5, 10, ts)])
    for finish_flag, expected_closes in (("", []), ("--finish", [2.5])):
        main(
            f"stream intraday-bars --workspace {tmp_path}/job --inbox {tmp_path}/inbox {finish_flag}".split()
        )
        assert (
            values(read_rows(spark, f"{tmp_path}/job/intraday_bars"), "close")
            == expected_closes
        )


@pytest.mark.parametrize(
    ("option", "partitions"), [("", 4), ("--state-partitions 3", 3)]
)
def test_state_partitions_use_session_config_unless_overridden(
    spark, tmp_path, option, partitions
):
    write_table(tmp_path / "inbox", "ohlcv", make_bar_rows({"A": [1, 2]}))
    main(
        f"stream alerts --workspace {tmp_path}/job --inbox {tmp_path}/inbox {option}".split()
    )
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == partitions
