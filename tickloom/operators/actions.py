"""Corporate actions: join dividends and splits to bars, and back-adjust historical prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, product

from tickloom.functions.values import exprs, is_finite_positive
from tickloom.operators.rows import latest_per_key
from tickloom.operators.series import PRECEDING_FRAME, over
from tickloom.schemas import BAR_KEY, PRICES


def actions_by_day(actions: DataFrame) -> DataFrame:
    """Return the latest announced `dividend` and `split` per ticker and ex-date, null unless finite and positive."""
    valid_actions = actions.filter(
        "ex_date IS NOT NULL AND kind IN ('dividend', 'split')"
    )
    announcements = valid_actions.selectExpr(
        "ticker", "ex_date AS date", "kind", "amount", "action_id"
    )
    latest_actions = latest_per_key(
        announcements, (*BAR_KEY, "kind"), "action_id"
    ).filter(is_finite_positive("amount"))
    return latest_actions.groupBy(*BAR_KEY).agg(
        *exprs(
            *(
                f"max(amount) FILTER (WHERE kind = '{kind}') AS {kind}"
                for kind in ("dividend", "split")
            )
        )
    )


def with_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add `dividends` and `stock_splits` columns to daily bars, defaulting to 0 on days with no such action."""
    joined = bars.join(actions_by_day(actions), list(BAR_KEY), "left")
    return joined.selectExpr(
        *bars.columns,
        "coalesce(dividend, 0D) AS dividends",
        "coalesce(split, 0D) AS stock_splits",
    )


def adjust_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust prices by `factor`, the cumulative adjustment for all later corporate actions.

    A split divides earlier prices by its ratio. A dividend multiplies them by `1 - dividend / close`, using the
    last close before the ex-date, and is ignored if that multiplier is not positive. Expects one bar per ticker
    and date, so each window partition is bounded by the number of calendar days.
    """
    joined = bars.select(*BAR_KEY, *PRICES).join(
        actions_by_day(actions), list(BAR_KEY), "full"
    )
    prev_close = f"last(close, true) {over(['ticker'], ['date'], PRECEDING_FRAME)}"
    daily_factors = joined.selectExpr(
        "*", f"1 - dividend / {prev_close} AS after_dividend"
    ).selectExpr(
        "*",
        "IF(after_dividend > 0, after_dividend, 1D) / coalesce(split, 1D) AS effect",
    )
    future_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_factors = daily_factors.withColumn(
        "factor", product("effect").over(future_window)
    ).fillna({"factor": 1.0})
    return cumulative_factors.filter("close IS NOT NULL").selectExpr(
        *BAR_KEY, "factor", *(f"{price} * factor AS {price}" for price in PRICES)
    )
