import datetime as dt

import pytest

from tests.support import values
from tickloom.jobs.clean import clean_raw_files

# Synthetic raw file with invalid, duplicate and out-of-order dates.
DIRTY_FILE = """Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Vendor Note
2024-03-11 00:00:00-04:00,11.0,12.0,10.5,11.5,1200,0.0,0.0,"halted, ""briefly""\"
2024-03-08 00:00:00+09:00,10.0,11.0,9.5,10.5,1000,0.25,0.0,

not-a-date,1.0,1.0,1.0,1.0,1,0.0,0.0,
,1.0,1.0,1.0,1.0,1,0.0,0.0,
2024-02-30 00:00:00-05:00,1.0,1.0,1.0,1.0,1,0.0,0.0,
2024-03-12 00:00:00-04:00,11.5,12.5,11.0,,900.0,0.0,2.0,révisé,surplus
2024-03-11 00:00:00-04:00,11.0,12.0,10.5,"11.75"""

CLEANED_FILE = """index,date,open,high,low,close,volume,vendor_note
1,2024-03-08,10.0,11.0,9.5,10.5,1000,
0,2024-03-11,11.0,12.0,10.5,11.5,1200,"halted, ""briefly""\"
6,2024-03-11,11.0,12.0,10.5,11.75,,
5,2024-03-12,11.5,12.5,11.0,,900.0,révisé
"""

HEADER_ONLY_FILE = "index,date,open,high,low,close,volume\n"


@pytest.fixture
def zones(tmp_path):
    raw_dir = tmp_path / "raw zone"
    clean_dir = tmp_path / "clean zone"
    raw_dir.mkdir()
    bodies = {
        "BRK.B": DIRTY_FILE,
        "^X": "Datetime,Close\n2024-01-02,5\n",
        "0700": "Close,DATE\n",
        "OTHER": "Date\n",
    }
    for ticker, body in bodies.items():
        (raw_dir / f"{ticker}.csv").write_text(body, encoding="utf-8")
    return raw_dir, clean_dir


def read_files(folder) -> dict[str, str]:
    return {path.name: path.read_text(encoding="utf-8") for path in folder.iterdir()}


def test_clean_job_produces_files_and_reports_idempotently(spark, zones):
    for _ in range(2):
        reports = clean_raw_files(spark, ["BRK.B", "^X", "0700"], *map(str, zones))
        expected_files = {
            "BRK.B.clean.csv": CLEANED_FILE,
            "0700.clean.csv": "index,close,date\n",
            "^X.clean.csv": HEADER_ONLY_FILE,
        }
        assert read_files(zones[1]) == expected_files
    assert values(reports["refused_files"], "ticker", "column_names") == [
        ("^X", "datetime,close")
    ]
    assert values(reports["rows_per_ticker"], "ticker", "n_rows") == [
        ("0700", 0),
        ("BRK.B", 4),
        ("^X", 0),
    ]
    assert values(reports["rejected_lines"], "index", "reason") == [
        (0, "no_date_column"),
        (2, "bad_date"),
        (3, "missing_date"),
        (4, "bad_date"),
    ]


def test_strict_mode_raises_with_column_names_and_writes_nothing(spark, zones):
    with pytest.raises(ValueError, match="datetime,close"):
        clean_raw_files(spark, None, *map(str, zones), strict=True)
    assert not zones[1].exists()


def test_empty_raw_file_is_rejected_and_truncates_stale_clean_file(spark, zones):
    clean_raw_files(spark, ["BRK.B"], *map(str, zones))
    (zones[0] / "BRK.B.csv").write_text("")
    with pytest.raises(ValueError, match="BRK.B has no date column"):
        clean_raw_files(spark, ["BRK.B"], *map(str, zones), strict=True)
    reports = clean_raw_files(spark, ["BRK.B"], *map(str, zones))
    assert values(reports["refused_files"], "ticker", "column_names") == [("BRK.B", "")]
    assert read_files(zones[1]) == {"BRK.B.clean.csv": HEADER_ONLY_FILE}
