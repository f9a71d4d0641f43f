"""Data quality checks for bar table issues that pass ingestion and distort features."""

from pyspark.sql import DataFrame

from tickloom.functions.values import exprs, finite_or_null, is_finite
from tickloom.operators.series import over
from tickloom.schemas import BAR_KEY, PRICES

LATE_AFTER_DAYS = 7

QUALITY_CHECKS = {
    "n_missing_close": f"{finite_or_null('close')} IS NULL",
    "n_nonpositive_close": f"{finite_or_null('close')} <= 0",
    "n_bad_range": (
        f"{' AND '.join(map(is_finite, PRICES))} AND (least(open, close) < low OR greatest(open, close) > high)"
    ),
    "n_bad_volume": "volume IS NULL OR volume < 0",
    "n_late": f"datediff(to_date(loaded_at), date) > {LATE_AFTER_DAYS}",
}


def count_quality_violations(bars: DataFrame) -> DataFrame:
    """Return each ticker's row count, date coverage and violation count for each check in `QUALITY_CHECKS`."""
    return bars.groupBy("ticker").agg(
        *exprs(
            "count(*) AS n_rows",
            "count(DISTINCT date) AS n_dates",
            "min(date) AS first_date",
            "max(date) AS last_date",
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in QUALITY_CHECKS.items()
            ),
        )
    )


def find_session_gaps(
    bars: DataFrame, symbols: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Find consecutive trading sessions with no finite close between each ticker's first and last stored date."""
    sessions = trading_days.distinct().selectExpr(
        "*", f"row_number() {over(['market'], ['date'])} AS session_no"
    )
    # collect_set is safe here: its size is bounded by the calendar, regardless of duplicates.
    days_with_close = (
        f"collect_set(unix_date(date)) FILTER (WHERE {is_finite('close')})"
    )
    all_days = "sequence(unix_date(min(date)), unix_date(max(date)))"
    missing_sessions = (
        bars.groupBy("ticker")
        .agg(*exprs(f"array_except({all_days}, {days_with_close}) AS days"))
        .join(symbols, "ticker")
        .selectExpr("ticker", "market", "explode(days) AS day")
        .selectExpr("ticker", "market", "date_from_unix_date(day) AS date")
        .join(sessions, ["market", "date"])
    )
    # Gaps and islands: session number minus row number is constant across consecutive sessions.
    islands = missing_sessions.selectExpr(
        *BAR_KEY, f"session_no - row_number() {over(['ticker'], ['date'])} AS run"
    )
    gaps = islands.groupBy("ticker", "run").agg(
        *exprs(
            "min(date) AS gap_start", "max(date) AS gap_end", "count(*) AS n_sessions"
        )
    )
    return gaps.drop("run")
