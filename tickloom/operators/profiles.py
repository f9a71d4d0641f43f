"""Profile feature and trade distributions using exact moments and bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.values import double, exprs
from tickloom.operators.trades import summarize_periods, valid_trades
from tickloom.schemas import FEATURES

# The relative rank error of a quantile sketch is at most about 1 / accuracy.
FEATURE_QUANTILE_ACCURACY = 2500
PRICE_QUANTILE_ACCURACY = 250

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

MONTH_EXPR = "trunc(to_date(ts), 'month')"


def _unpivot_features_expr(
    select_template: str, feature_cols: Sequence[str] = FEATURES
) -> str:
    """Build an unpivot expression yielding `feature` and the `select_template` columns; `{0}` is the feature name."""
    structs = (
        f"struct('{name}' AS feature, {select_template.format(name)})"
        for name in feature_cols
    )
    return f"inline(array({', '.join(structs)}))"


def feature_cut_points(features: DataFrame, n_bins: int = 32) -> DataFrame:
    """Compute the cut points that split each feature into `n_bins` roughly equal-frequency bins, in one pass."""
    quantiles = f"array({', '.join(double(i / n_bins) for i in range(1, n_bins))})"
    sketch = f"struct(count({{0}}) AS n, percentile_approx({{0}}, {quantiles}, {FEATURE_QUANTILE_ACCURACY}) AS cuts)"
    return (
        features.agg(*exprs(*(f"{sketch.format(name)} AS {name}" for name in FEATURES)))
        .selectExpr(_unpivot_features_expr("{0}.n AS n_values, {0}.cuts AS cuts"))
        .selectExpr("feature", "n_values", "posexplode(cuts) AS (i, cut_value)")
        .selectExpr("feature", "i + 1 AS cut_no", "n_values", "cut_value")
    )


def feature_summary(labelled: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean, standard deviation, min and max per group and feature, aggregating before unpivoting."""
    stats = {
        "mean_value": "avg",
        "std_value": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    wide = labelled.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS n_rows",
            *(
                f"{function}({name}) AS {name}_{function}"
                for name in FEATURES
                for function in stats.values()
            ),
        )
    )
    stats_template = ", ".join(
        f"{{0}}_{function} AS {alias}" for alias, function in stats.items()
    )
    return wide.selectExpr(
        *group_cols, _unpivot_features_expr(f"n_rows, {stats_template}")
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every pair of `columns` in one pass. The columns must not contain nulls.

    A single aggregate over all pairs would be too wide for Spark's code generation. Instead, each column gets
    its own group and is paired with the next `len(columns) // 2` columns, wrapping around the end of the list.
    """
    offsets = range(1, len(columns) // 2 + 1)
    groups = [
        [columns[(i + offset) % len(columns)] for offset in (0, *offsets)]
        for i in range(len(columns))
    ]
    values = ", ".join(
        f"{i}, {', '.join(map('double({})'.format, group))}"
        for i, group in enumerate(groups)
    )
    stacked = df.selectExpr(
        f"stack({len(groups)}, {values}) AS (i, x0, {', '.join(f'x{offset}' for offset in offsets)})"
    )
    covariances = ", ".join(f"covar_pop(x0, x{offset})" for offset in offsets)
    # Compare min and max to detect constant columns, since floating-point error can make their variance nonzero.
    stddev_expr = "IF(min(x0) < max(x0), stddev_pop(x0), NULL)"
    moments = stacked.groupBy("i").agg(
        *exprs(
            f"struct(count(*) AS n, {stddev_expr} AS spread, array({covariances}) AS covariances) AS moments"
        )
    )
    coefficients = {
        tuple(sorted((group[0], group[offset]))): (
            f"try_divide(m[{i}].covariances[{offset - 1}], m[{i}].spread * m[{columns.index(group[offset])}].spread)"
        )
        for i, group in enumerate(groups)
        for offset in offsets
    }
    cells = ", ".join(
        f"'{a}', '{b}', {coefficient}" for (a, b), coefficient in coefficients.items()
    )
    return (
        moments.selectExpr("map_from_entries(collect_list(struct(i, moments))) AS m")
        .selectExpr(
            f"stack({len(coefficients)}, {cells}) AS (name_a, name_b, r)",
            "coalesce(m[0].n, 0) AS n_rows",
        )
        .selectExpr(
            "name_a",
            "name_b",
            "n_rows",
            "IF(isnan(r), NULL, IF(abs(r) > 1, signum(r), r)) AS correlation",
        )
    )


def monthly_price_bands(trades: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of trade prices per ticker and month."""
    bands_expr = f"percentile_approx(price, array(0.05, 0.5, 0.95), {PRICE_QUANTILE_ACCURACY}) AS bands"
    monthly = summarize_periods(
        trades, MONTH_EXPR, "month_start", ["count(*) AS n_trades", bands_expr]
    )
    return monthly.selectExpr(
        "ticker",
        "month_start",
        "n_trades",
        "bands[0] AS p05",
        "bands[1] AS p50",
        "bands[2] AS p95",
    )


def feed_coverage(trades: DataFrame) -> DataFrame:
    """Estimate distinct tickers and ticker-days per month and year. Yearly counts merge the monthly HLL sketches."""
    distinct_keys = {"n_tickers": "ticker", "n_ticker_days": "ticker, to_date(ts)"}
    monthly_sketches = (
        valid_trades(trades)
        .groupBy(*exprs(f"{MONTH_EXPR} AS month"))
        .agg(
            *exprs(
                *(
                    f"hll_sketch_agg(xxhash64({key}), {DISTINCT_SKETCH_BITS}) AS {name}"
                    for name, key in distinct_keys.items()
                )
            )
        )
    )
    periods = monthly_sketches.selectExpr(
        "stack(2, 'month', month, 'year', trunc(month, 'year')) AS (grain, period_start)",
        *distinct_keys,
    )
    return periods.groupBy("grain", "period_start").agg(
        *exprs(
            *(
                f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
                for name in distinct_keys
            )
        )
    )


def most_active_tickers(
    trades: DataFrame, symbols: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` tickers by feed row count. Map-side aggregation makes exact counts as cheap as a sketch."""
    negated_counts = (
        trades.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(*exprs("-count(*) AS fewer"))
    )
    flagged = negated_counts.join(symbols.select("ticker", "tracked"), "ticker", "left")
    top_tickers = flagged.orderBy("fewer", "ticker").limit(top_n)
    return (
        top_tickers.selectExpr(
            "sort_array(collect_list(struct(fewer, ticker, tracked))) AS leaders"
        )
        .selectExpr("posexplode(leaders) AS (i, leader)")
        .selectExpr(
            "i + 1 AS place",
            "leader.ticker",
            "-leader.fewer AS n_rows",
            "leader.tracked IS TRUE AS tracked",
        )
    )
