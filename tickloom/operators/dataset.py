"""Build the labelled dataset: feature rows joined to bars, labelled by whether the next close is higher."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickloom.functions.values import exprs, finite_or_null
from tickloom.operators.bars import bar_series, select_closes
from tickloom.operators.ema import with_emas
from tickloom.operators.features import FEATURE_TABLE_COLUMNS, IS_WARMED_UP
from tickloom.operators.indicators import DEFAULT_INDICATORS, with_rolling
from tickloom.operators.rows import Universe, filter_and_plan_series
from tickloom.operators.series import BLOCK_COLUMN, Series, over, with_next
from tickloom.schemas import BAR_KEY, BAR_VALUES, FEATURES
from tickloom.session import get_shuffle_partitions

# A duplicated date has multiple feature rows and bars, so both IDs are needed to identify a joined row.
ROW_KEY = ("feature_id", "bar_id", "ticker", "date")

# About 40 years of trading days. A ticker with more rows has duplicate dates, which fan out in the join.
MAX_BARS_PAIRED = 10_000

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)

# After warm-up only a return can be missing, which also makes the volatility null. Checking just this column
# lets Spark prune the features that a query does not select.
IS_COMPLETE_AFTER_WARMUP = "volatility_20 IS NOT NULL"


def join_bars(features: DataFrame, bars: DataFrame) -> DataFrame:
    """Inner join features to bars on ticker and date. `feature_id` is the ID of the feature row's source bar."""
    joined = _pair_features_with_bars(
        features.select(*FEATURE_TABLE_COLUMNS), bars, bar_series(bars, MAX_BARS_PAIRED)
    )
    return _rename_pair_ids(joined).select(*ROW_KEY, *FEATURES, *BAR_VALUES)


def training_rows(features: DataFrame, bars: DataFrame) -> DataFrame:
    """Build labelled training rows from a stored feature table and a bar table."""
    labelled = _label_by_join(
        features.select(*FEATURE_TABLE_COLUMNS),
        bars,
        bar_series(features, MAX_BARS_PAIRED),
    )
    return _filter_trainable(labelled.dropna(subset=list(FEATURES))).select(
        *ROW_KEY, *FEATURES, "label_date", "target"
    )


def training_rows_from_bars(
    bars: DataFrame, universe: Universe = None, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build `training_rows` directly from bars. `features` selects columns and does not affect the set of rows."""
    labelled = _filter_trainable(
        _label_from_bars(bars, universe, features).filter(IS_COMPLETE_AFTER_WARMUP)
    )
    return labelled.select(*ROW_KEY, *features, "label_date", "target")


def stage_counts(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage from bars to training rows, for every ticker in `tickers`."""
    is_trainable = f"label_date IS NOT NULL AND {IS_COMPLETE_AFTER_WARMUP}"
    bar_counts = bars.groupBy("ticker").agg(*exprs("count(*) AS n_bars"))
    derived_counts = (
        _label_from_bars(bars, tickers, features=())
        .groupBy("ticker")
        .agg(
            *exprs(
                "count_if(feature_id = bar_id) AS n_features",
                "count(*) AS n_joined",
                "count(label_date) AS n_labelled",
                f"count_if({is_trainable}) AS n_training",
                f"count_if({is_trainable} AND target = 1) AS n_up",
            )
        )
    )
    return (
        tickers.join(bar_counts, "ticker", "left")
        .join(derived_counts, "ticker", "left")
        .fillna(0)
    )


def _pair_features_with_bars(
    features: DataFrame, bars: DataFrame, series: Series
) -> DataFrame:
    """Join features to bars. A date with k rows fans out to k^2 pairs, distributed across its feature blocks."""
    right_bars = bars.selectExpr(*BAR_KEY, "bar_id AS partner_id", *BAR_VALUES)
    if not series.is_cut:
        return features.join(right_bars, list(BAR_KEY))
    # Set the partition count explicitly: AQE coalesces by input size, which does not reflect the join fan-out.
    join_keys = [*BAR_KEY, BLOCK_COLUMN]
    num_partitions = get_shuffle_partitions(bars.sparkSession)
    replicated_bars = series.with_blocks_of_ties(right_bars).repartition(
        num_partitions, *join_keys
    )
    return (
        series.with_block(features)
        .repartition(num_partitions, *join_keys)
        .join(replicated_bars, join_keys)
    )


def _rename_pair_ids(joined: DataFrame) -> DataFrame:
    return joined.withColumnRenamed("bar_id", "feature_id").withColumnRenamed(
        "partner_id", "bar_id"
    )


def _label_by_join(features: DataFrame, bars: DataFrame, series: Series) -> DataFrame:
    joined = _pair_features_with_bars(features, bars, series)
    return _with_target(
        with_next(joined, series.refined("partner_id"), "struct(date, close)", "next")
    )


def _label_from_bars(
    bars: DataFrame, universe: Universe, features: Sequence[str]
) -> DataFrame:
    """Compute features and labels from bars, using a join only for tickers too large for one task."""
    closes, series = filter_and_plan_series(
        select_closes(bars), universe, partial(bar_series, most_rows=MAX_BARS_PAIRED)
    )
    spans = [span for span in DEFAULT_INDICATORS.ema_spans if f"ema_{span}" in features]
    if not series.is_cut:
        return _label_without_join(closes, series, spans)
    long_closes = closes.filter(series.is_long)
    warmed_up = (
        with_emas(with_rolling(long_closes, series), series, "close", spans)
        .filter(IS_WARMED_UP)
        .drop("close")
    )
    long_labelled = _label_by_join(warmed_up, bars.filter(series.is_long), series)
    short_labelled = _label_without_join(
        closes.filter(~series.is_long), series.without_cuts(), spans
    )
    return short_labelled.unionByName(long_labelled, allowMissingColumns=True)


def _label_without_join(
    closes: DataFrame, series: Series, spans: Sequence[int]
) -> DataFrame:
    """Pair and label rows using windows. Same-date bars are adjacent, so this takes one shuffle instead of four."""
    rolling = with_rolling(closes, series)
    same_date_window = over(
        ["ticker"], ["date"], "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    same_date_bars = f"sort_array(collect_list(struct(bar_id, close)) {same_date_window}) AS partners"
    first_pair = f"IF({IS_WARMED_UP}, struct(date, partners[0].close AS close), NULL)"
    with_lead = rolling.selectExpr("*", same_date_bars).selectExpr(
        "*", f"lead({first_pair}) IGNORE NULLS {series.over()} AS after_partners"
    )
    warmed_up = (
        with_emas(with_lead, series, "close", spans).filter(IS_WARMED_UP).drop("close")
    )
    paired = warmed_up.selectExpr(
        "*", "posexplode(partners) AS (i, partner)"
    ).selectExpr(
        "*",
        "partner.bar_id AS partner_id",
        "partner.close",
        "IF(i + 1 < size(partners), struct(date, partners[i + 1].close AS close), after_partners) AS next",
    )
    return _with_target(paired)


def _with_target(joined: DataFrame) -> DataFrame:
    """Add `label_date` and `target`, which is 1 if the ticker's next close is higher. Ties and missing closes give 0."""
    is_up = f"{finite_or_null('next.close')} > {finite_or_null('close')}"
    return _rename_pair_ids(joined).selectExpr(
        "*", "next.date AS label_date", f"IF({is_up}, 1, 0) AS target"
    )


def _filter_trainable(labelled: DataFrame) -> DataFrame:
    """Drop each ticker's last joined row, which has no next close to derive a label from."""
    return labelled.filter("label_date IS NOT NULL")
