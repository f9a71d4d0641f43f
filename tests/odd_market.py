"""Small synthetic market dataset covering every data quality issue the input tables may have.

The data is skewed: one ticker has a third of the bars and trades, and one trade is duplicated hundreds of times.
"""

import datetime as dt
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

SERIES_LENGTHS = {
    "ZUMQ": 620,
    "007": 180,
    "^IDX": 170,
    "A+W": 160,
    "A/B%20": 150,
    "O'K é": 140,
    "_FLAT.B": 90,
    "zumq": 51,
    "ZUMQ ": 50,
    "EUR=X": 49,
    "ONE": 1,
    "BLANK": 60,
    "UNTRACKED": 70,
    "UNLISTED": 60,
}
TICKERS = list(SERIES_LENGTHS)
DAYS = [
    day
    for n in range(900)
    if (day := dt.date(2023, 1, 2) + dt.timedelta(n)).weekday() < 5
]

# Deliberately malformed headers, cells and lines that mimic vendor files.
HEADERS = (
    "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits",
    "\ufeffCLOSE,VOLUME,DATE,OPEN,HIGH,LOW,Capital Gains",
    'Date,"Note, long",Open,High ,Low,Close,Close,Index,Volume',
)
EDGE_CASE_CELLS = (
    "",
    " 7.5 ",
    '"8.25"',
    "NaN",
    "null",
    "inf",
    "-",
    '"1,204.50"',
    "900.0",
    "1.25e4",
    "12K",
    "1e999",
    "1d",
)
EDGE_CASE_DATES = ("", "N/A", "2024-02-30", "17/04/2025", "2024-3-1", " 2024-03-01")


def write_table(
    folder: Path, table_name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows to Parquet using the schema of the input table `table_name`."""
    columns = dict(column.split() for column in INPUT_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    folder.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        folder / f"{file_name or table_name}.parquet",
    )


def write_edge_case_market(folder: Path) -> None:
    random = Random(7)
    generators = {
        "trades": _generate_trades,
        "ohlcv": _generate_bars,
        "predictions": _generate_predictions,
        "corporate_actions": _generate_corporate_actions,
        "raw_files": _generate_raw_files,
        "clean_files": _generate_clean_files,
        "symbols": _generate_symbols,
        "trading_days": _generate_trading_days,
    }
    for table_name, generate_rows in generators.items():
        rows = generate_rows(random)
        random.shuffle(rows)
        write_table(folder, table_name, rows)


def _evening_timestamp(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(21))


def _maybe_corrupt(
    random: Random,
    value,
    corruption_rate: float,
    replacements: tuple = (None, nan, inf, -inf, 0.0, -3.0),
):
    return random.choice(replacements) if random.random() < corruption_rate else value


def _generate_closes(random: Random, count: int) -> list[float]:
    """Generate a random walk with negatively autocorrelated returns, so models have a signal to learn."""
    closes = [random.choice([2.0, 80.0, 3000.0])]
    daily_return = 0.0
    for _ in range(count - 1):
        daily_return = random.gauss(-0.6 * daily_return, 0.02)
        closes.append(round(closes[-1] * (1 + daily_return), 2))
    return closes


def _generate_bars(random: Random) -> list[tuple]:
    rows = []
    for ticker, count in SERIES_LENGTHS.items():
        closes = [
            _maybe_corrupt(random, close, 0.004 * (count > 100))
            for close in _generate_closes(random, count)
        ]
        closes = {"_FLAT.B": [0.1] * count, "BLANK": [nan] * count}.get(ticker, closes)
        if ticker == "ZUMQ":
            closes[:3], closes[100:230], closes[400], closes[-1] = (
                [None] * 3,
                [nan] * 130,
                0.0,
                None,
            )
        for day, close in zip(DAYS[-count:], closes):
            n_versions = (
                random.choices([0, 1, 2, 3], [3, 93, 3, 1])[0] if count > 100 else 1
            )
            for version in range(
                25 if (ticker, day) == ("ZUMQ", DAYS[-90]) else n_versions
            ):
                revised_close = close and close + 0.01 * (version % 3 == 2)
                open_high_low = [
                    _maybe_corrupt(random, (revised_close or 1.0) * factor, 0.03)
                    for factor in (1.0, 1.01, 0.99)
                ]
                volume = _maybe_corrupt(random, 1000, 0.1, (None, 0, -5, 2**40))
                delay = dt.timedelta(
                    _maybe_corrupt(random, version, 0.03, (8, 40, 300))
                )
                rows.append(
                    (
                        ticker,
                        day,
                        *open_high_low,
                        revised_close,
                        volume,
                        _evening_timestamp(day + delay),
                    )
                )
    rows.sort(key=lambda row: row[-1] + dt.timedelta(hours=random.uniform(0, 26)))
    return [(2**33 + index, *row) for index, row in enumerate(rows)]


def _generate_trades(random: Random) -> list[tuple]:
    # The first timestamp falls in New York's daylight saving time gap.
    edge_case_timestamps = (
        dt.datetime(2024, 3, 10, 2, 30),
        dt.datetime(2025, 7, 1),
        dt.datetime(2020, 6, 30, 23, 59, 59),
        None,
    )
    rows = []
    for seq in range(-70, 1800):
        ticker = (
            "ZUMQ"
            if random.random() < 0.35
            else _maybe_corrupt(random, random.choice(TICKERS), 0.02, (None,))
        )
        start = dt.datetime.combine(
            random.choice(DAYS[-130:]), dt.time(random.choice([0, 10]))
        )
        ts = _maybe_corrupt(
            random,
            start + dt.timedelta(minutes=random.randrange(0, 70, 10)),
            0.04,
            edge_case_timestamps,
        )
        delay = dt.timedelta(
            minutes=_maybe_corrupt(
                random, 0.1, 0.2, (15, 15.001, 14, -20, 90_000, -90_000)
            )
        )
        price = _maybe_corrupt(random, round(random.uniform(90, 110), 2), 0.03)
        rows.append(
            (
                seq,
                ticker,
                ts,
                price,
                _maybe_corrupt(random, 100, 0.1, (None, 0, -1, 2**33)),
                (ts or start) + delay,
            )
        )
    duplicate_trade = (
        9000,
        "007",
        _evening_timestamp(DAYS[-20]),
        99.0,
        1,
        _evening_timestamp(DAYS[-20]),
    )
    return rows + random.sample(rows, 60) + [duplicate_trade] * 500


def _generate_predictions(random: Random) -> list[tuple]:
    rows = []
    for prediction_id in range(3000):
        model = random.choices(["oak", "Oak", "é l", "never"], [6, 2, 1, 1])[0]
        probability = _maybe_corrupt(
            random, round(random.random(), 2), 0.05, (None, nan, 1.5, -0.0)
        )
        prediction = (
            0
            if model == "never"
            else _maybe_corrupt(random, random.randrange(2), 0.05, (None, -1))
        )
        day = random.choice(DAYS[-70:]) + dt.timedelta(random.random() < 0.05)
        ticker = random.choice([*TICKERS, "NO BARS"])
        rows.append(
            (
                prediction_id,
                model,
                ticker,
                day,
                prediction,
                None if model == "é l" else probability,
                _evening_timestamp(day),
            )
        )
    return rows + [
        (-1, "withdrawn", "ZUMQ", DAYS[-5], 1, 0.9, _evening_timestamp(DAYS[-5])),
        (5000, "withdrawn", "ZUMQ", DAYS[-5], -1, None, _evening_timestamp(DAYS[-4])),
        (5001, "pending", "zumq", DAYS[-1], 1, 0.5, _evening_timestamp(DAYS[-1])),
        (5002, "single", "zumq", DAYS[-3], 1, 0.5, _evening_timestamp(DAYS[-3])),
    ]


def _generate_corporate_actions(random: Random) -> list[tuple]:
    return [
        (
            action_id,
            random.choice(TICKERS[:4]),
            _maybe_corrupt(
                random,
                random.choice(DAYS[-140::9]) + dt.timedelta(random.choice([0, 0, 2])),
                0.05,
                (None,),
            ),
            random.choice(["dividend", "dividend", "split", "spinoff"]),
            _maybe_corrupt(random, random.choice([0.25, 0.5, 2.0, 500.0]), 0.15),
            _evening_timestamp(DAYS[0]),
        )
        for action_id in range(150)
    ]


def _generate_csv(
    random: Random, header: str, days: list[dt.date], line_ending: str
) -> str:
    column_names = (
        header.replace('"Note, long"', "note").lstrip("\ufeff").lower().split(",")
    )
    lines = [header]
    for index, (day, close) in enumerate(
        zip(days, _generate_closes(Random(1), len(days)))
    ):
        date = _maybe_corrupt(
            random,
            f"{day}{random.choice(['', ' 00:00:00+09:00'])}",
            0.03,
            EDGE_CASE_DATES,
        )
        cells = {
            "index": str(index),
            "volume": random.choice(["1200", "1.2e3"]),
            "note": '"say ""hi"", twice"',
        }
        corruption_rates = dict.fromkeys(column_names, 0.03) | {"close": 0.002}
        line = ",".join(
            (
                date
                if name == "date"
                else _maybe_corrupt(
                    random,
                    cells.get(name, str(close)),
                    corruption_rates[name],
                    EDGE_CASE_CELLS,
                )
            )
            for name in column_names
        )
        lines += _maybe_corrupt(
            random,
            [line],
            0.06,
            ([line, line], ["", line], [header, line], [line + ",extra"], []),
        )
    return line_ending.join(lines) + random.choice(
        [line_ending, "", line_ending + f"{days[-1]},1"]
    )


def _generate_raw_files(random: Random) -> list[tuple]:
    files = [
        (
            ticker,
            _generate_csv(
                random,
                random.choice(HEADERS),
                DAYS[: random.randrange(70, 120)],
                random.choice(["\n", "\r\n"]),
            ),
        )
        for ticker in TICKERS + TICKERS[:5] + TICKERS[:2]
    ]
    files += [
        ("ONE", ""),
        ("BLANK", "\n" + HEADERS[0] + "\n"),
        ("EUR=X", " Date,Close\n2024-01-02,5\n"),
    ]
    return [
        (file_id, f"{ticker}.csv", _evening_timestamp(random.choice(DAYS)), body)
        for file_id, (ticker, body) in enumerate(files)
    ]


def _generate_clean_files(random: Random) -> list[tuple]:
    headers = (
        "index,date,open,high,low,close,volume",
        "volume,close,low,high,open,date,index,adj_close",
    )
    bodies = {
        ticker: _generate_csv(random, random.choice(headers), DAYS[-70:], "\n")
        for ticker in TICKERS
    }
    bodies["ONE"] = headers[0]
    return [
        (f"{ticker}.clean.csv", _evening_timestamp(DAYS[-1]), body)
        for ticker, body in bodies.items()
    ]


def _generate_symbols(random: Random) -> list[tuple]:
    markets = {"^IDX": None, "A+W": "MID", "zumq": "EAST"}
    return [
        (
            t,
            t,
            "stock",
            markets.get(t, "WEST"),
            random.choice(["energy", "unknown", None]),
            None,
            t != "UNTRACKED",
        )
        for t in [*TICKERS[:-1], "NO BARS"]
    ] + [("UNDECIDED", None, "fund", None, None, None, None)]


def _generate_trading_days(random: Random) -> list[tuple]:
    return [
        (market, day)
        for market in ("WEST", "MID")
        for day in DAYS
        if random.random() < 0.95
    ]
