"""Job 4: compute the feature table from the bar table, in full or incrementally."""

from pyspark.sql import DataFrame

from tickloom.functions.values import exprs
from tickloom.jobs.reach import Reach, earliest_affected_dates
from tickloom.jobs.reports import Reports, write_status
from tickloom.operators.bars import (
    DAILY_SERIES,
    bar_series,
    select_closes,
    deduplicate_bars,
)
from tickloom.operators.ema import with_emas
from tickloom.operators.features import (
    FEATURE_TABLE_COLUMNS,
    IS_WARMED_UP,
    feature_snapshot,
    feature_table,
)
from tickloom.operators.indicators import DEFAULT_INDICATORS, with_rolling
from tickloom.operators.rows import Universe, filter_to_universe, rows_per_ticker
from tickloom.schemas import BAR_KEY, FEATURE_TABLE_SCHEMA
from tickloom.sources.table import Marks, Run, Table

# Watermarks stored with the feature table to track the latest bars processed.
LOAD_WATERMARKS = {
    "last bar_id": "bar_id",
    "last loaded_at": "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', loaded_at)",
}

# Number of days before a change to search the ticker's feature rows for a resume point.
RESUME_LOOKBACK_DAYS = 200


def compute_features(
    bars: DataFrame,
    universe: Universe,
    table: Table,
    mode: str = "append",
    run: Run | None = None,
) -> Reports:
    """Atomically write the feature rows past warm-up for all tickers in the universe.

    Append mode skips bars that already have a feature row, so a restart creates no duplicates. Existing rows are
    left unchanged; use `refresh_features` to update them for late-arriving bars. Each `run` is applied only once.
    """
    features = feature_table(bars, universe)
    if mode == "append" and table.exists():
        features = features.join(
            filter_to_universe(table.read(), universe), "bar_id", "left_anti"
        )
    status = write_status(table.spark, table.write(features, mode, run))
    return {
        "status": status,
        "rows_per_ticker": rows_per_ticker(table.last_written(run)),
    }


def refresh_features(bars: DataFrame, universe: Universe, table: Table) -> Reports:
    """Incrementally update the feature table for bars whose id or load time exceeds the stored watermark.

    The first refresh, including the first after an overwrite, processes all bars. Changes and watermarks are
    committed atomically, so a restart either repeats the whole refresh or is a no-op. Only new loads are detected:
    after changing the universe or compacting the bars, overwrite the table with `compute_features`.
    """
    watermarks = {
        name: value for name, value in table.marks().items() if name in LOAD_WATERMARKS
    }
    new_bars = bars.filter(
        " OR ".join(
            f"{LOAD_WATERMARKS[name]} > {value}" for name, value in watermarks.items()
        )
        or "true"
    )
    change_scope = Reach.of(
        filter_to_universe(earliest_affected_dates(new_bars), universe)
    )
    max_values = new_bars.selectExpr(
        *(f"max({expr})" for expr in LOAD_WATERMARKS.values())
    ).first()
    new_watermarks = {
        name: max(value, watermarks.get(name, value))
        for name, value in zip(LOAD_WATERMARKS, max_values)
        if value is not None
    }
    if new_watermarks:
        upsert_features(table, bars, change_scope, marks=new_watermarks)
    return {"revised_tickers": change_scope.tickers}


def upsert_features(
    table: Table,
    bars: DataFrame,
    change_scope: Reach,
    run: Run | None = None,
    marks: Marks = None,
    newest_only: bool = False,
    within: str | None = None,
) -> None:
    """Recompute and upsert features for each ticker in `change_scope`, starting at its `since` date.

    Each ticker resumes from its last stored row before `since`, which holds the exact EMAs, and from the bars
    in the rolling windows' lookback. Only tickers without enough recent rows are recomputed from their first bar.
    Rows that no longer satisfy the warm-up condition are deleted. With `newest_only`, bars are deduplicated to the
    latest per ticker and date. `within` is the work folder for intermediate results.
    """
    closes = Reach.of(_find_resume_points(table, change_scope), within).join(
        select_closes(bars)
    )
    if newest_only:
        closes = deduplicate_bars(closes)
    series = DAILY_SERIES if newest_only else bar_series(closes)
    rolling_df = with_rolling(closes, series).filter(
        "last_stored IS NULL OR (date, bar_id) > last_stored"
    )
    features = with_emas(
        rolling_df,
        series,
        "close",
        DEFAULT_INDICATORS.ema_spans,
        [f"stored_{span}" for span in DEFAULT_INDICATORS.ema_spans],
    )
    updates = features.filter("date >= changed_since").select(*FEATURE_TABLE_COLUMNS)
    table.merge(updates, BAR_KEY, run, delete=f"NOT ({IS_WARMED_UP})", marks=marks)


def publish_snapshot(bars: DataFrame, universe: Universe, table: Table) -> None:
    """Overwrite the table with the latest feature row for each ticker."""
    table.overwrite(feature_snapshot(bars, universe))


def _find_resume_points(table: Table, change_scope: Reach) -> DataFrame:
    """Return each changed ticker's resume point (`last_stored`) and the earliest bar date it needs (`since`)."""
    prior_features = table.read(
        FEATURE_TABLE_SCHEMA,
        only=lambda df: change_scope.join(df, RESUME_LOOKBACK_DAYS).filter(
            "date < since"
        ),
    )
    resume_points = prior_features.groupBy("ticker").agg(
        *exprs(
            f"get(sort_array(collect_set(date), false), {DEFAULT_INDICATORS.rows_needed - 1}) AS since",
            "max(struct(date, bar_id)) AS last_stored",
            *(
                f"max_by(ema_{span}, struct(date, bar_id)) AS stored_{span}"
                for span in DEFAULT_INDICATORS.ema_spans
            ),
        )
    )
    changed_tickers = change_scope.tickers.withColumnRenamed("since", "changed_since")
    return changed_tickers.join(
        resume_points.filter("since IS NOT NULL"), "ticker", "left"
    )
