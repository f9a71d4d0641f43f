"""Shared test helpers."""

import datetime as dt
import itertools
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import sql
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.session import create_small_dataframe
from tickloom.sources.folder import Folder


def data_folder(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `folder`."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def expected_result(folder: str, query_name: str) -> pa.Table:
    return run_sql(folder, sql.load_sql(query_name))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Sequence[str] = (),
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    tables = [
        table.select([name for name in table.column_names if name not in ignore])
        for table in tables
    ]
    schemas = [
        [(column.name, column.type) for column in table.schema] for table in tables
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert len(tables[0]) == len(
        tables[1]
    ), f"{len(tables[0])} rows, not {len(tables[1])}"

    float_columns = [
        name for name, data_type in schemas[0] if pa.types.is_floating(data_type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(tables[0].column_names, key=float_columns.__contains__)
    ]
    left, right = (table.sort_by(sort_keys) for table in tables)
    for name in left.column_names:
        np.testing.assert_array_equal(
            left[name].is_null(), right[name].is_null(), f"nulls of {name}"
        )
        non_null_values = [
            table[name].drop_null().to_numpy() for table in (left, right)
        ]
        if name in float_columns:
            np.testing.assert_allclose(
                *non_null_values, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            np.testing.assert_array_equal(*non_null_values, name)


def day(number: int) -> dt.date:
    """Return the date of bar `number` (1-based) in a synthetic series."""
    return dt.date(2023, 12, 31) + dt.timedelta(number)


def make_bar_rows(closes_by_ticker: dict[str, Sequence[float | None]]) -> list[tuple]:
    """Build daily OHLCV rows from each ticker's closes, with load timestamps on the evening of the bar date."""
    dated_closes = [
        (ticker, day(n), close)
        for ticker, series in closes_by_ticker.items()
        for n, close in enumerate(series, 1)
    ]
    return [make_bar_row(bar_id, *bar) for bar_id, bar in enumerate(dated_closes)]


def make_bar_row(
    bar_id: int,
    ticker: str,
    date: dt.date,
    close: float | None,
    loaded_on: dt.date | None = None,
) -> tuple:
    return (
        bar_id,
        ticker,
        date,
        *[close] * 4,
        100,
        dt.datetime.combine(loaded_on or date, dt.time(21)),
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return create_small_dataframe(spark, rows, INPUT_SCHEMAS[table_name])


def create_bars_df(
    spark: SparkSession, closes_by_ticker: dict[str, Sequence[float | None]]
) -> DataFrame:
    return create_input_df(spark, "ohlcv", make_bar_rows(closes_by_ticker))


def values(df: DataFrame, *columns: str, order: Sequence[str] = ()) -> list:
    """Collect `columns` as tuples (scalars for a single column), sorted by `order` if given, otherwise by `columns`."""
    rows = df.orderBy(*(order or columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_commit(number: int = 1, path_ending: str = "") -> Iterator[None]:
    """Fail the `number`th commit to a path ending in `path_ending` with `SimulatedCrash`, after its data is written."""
    original_add_version = Folder.add_version
    commit_counter = itertools.count(1)

    def add_version_or_crash(folder: Folder, *args) -> None:
        if folder.uri.endswith(path_ending) and next(commit_counter) == number:
            raise SimulatedCrash("stopped for the test")
        original_add_version(folder, *args)

    with mock.patch.object(Folder, "add_version", add_version_or_crash), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
