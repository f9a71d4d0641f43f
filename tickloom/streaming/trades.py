"""Bars and indicators from the live trade feed.

The feed may be heavily skewed toward one ticker, so these jobs aggregate each micro-batch with the batch
operators, which split a long series across tasks, and merge only the aggregates into their tables.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date

from tickloom.functions.smoothing import alpha
from tickloom.functions.values import double, exprs, is_in_epoch_days
from tickloom.operators.indicators import DEFAULT_INDICATORS
from tickloom.operators.series import (
    PRECEDING_FRAME,
    BLOCK_COLUMN,
    CUMULATIVE_FRAME,
    Series,
    over,
    plan_series,
    with_row_number,
)
from tickloom.operators.trades import (
    BAR_AGGREGATES,
    DAY_EXPR,
    IS_VALID,
    interval_start,
    intraday_bars,
    summarize_periods,
    valid_trades,
)
from tickloom.schemas import BAR_KEY
from tickloom.sources.folder import Folder
from tickloom.sources.scratch import materialize, temporary_folder
from tickloom.sources.table import Run
from tickloom.streaming.job import TableStreamJob

_BAR_VALUES_SCHEMA = (
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, n_trades BIGINT"
)
_TRADE_ORDER_TYPE = "STRUCT<ts: TIMESTAMP_NTZ, seq: BIGINT>"


class DailyBarStream(TableStreamJob):
    """Maintains daily bars, accepting and deduplicating trades no matter how late they arrive.

    Processed sequence numbers are tracked in a bitmap per trade date, stored as 64-bit words.
    """

    inputs = ("trades",)
    BARS = f"ticker STRING, date DATE, {_BAR_VALUES_SCHEMA}, opened {_TRADE_ORDER_TYPE}, closed {_TRADE_ORDER_TYPE}"
    SEEN = "date DATE, word BIGINT, bits BIGINT"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = self.table("daily_bars")
        self.seen = self.table("seen_trades")

    def prepare(self, trades: DataFrame) -> DataFrame:
        return valid_trades(trades).drop("reported_at")

    def process(self, batch: DataFrame, run: Run) -> None:
        word_index = "shiftright(seq, 6)"
        bit_mask = "shiftleft(1L, int(seq & 63))"
        with temporary_folder(self.spark, "batch") as folder:
            by_word = batch.groupBy(
                *exprs(f"{DAY_EXPR} AS date", f"{word_index} AS word")
            )
            batch_bitmap = materialize(
                by_word.agg(*exprs(f"bit_or({bit_mask}) AS bits")), "words", folder
            )
            # Filter on exact dates: with a lower bound, one old duplicate would force a scan of every later date.
            is_affected_date = is_in_epoch_days(
                "date",
                batch_bitmap.selectExpr("collect_set(unix_date(date))").first()[0],
            )
            seen_bitmap = (
                self.seen.read(or_empty=self.SEEN).filter(is_affected_date).drop("date")
            )
            new_trades = batch.join(
                seen_bitmap,
                F.expr(f"word = {word_index} AND (bits & {bit_mask}) <> 0"),
                "left_anti",
            )
            self._revise_bars(new_trades, is_affected_date, run)
            self.seen.append(batch_bitmap, run)

    def _revise_bars(
        self, new_trades: DataFrame, is_affected_date: str, run: Run
    ) -> None:
        boundary_exprs = (
            "min(struct(ts, seq)) AS opened",
            "max(struct(ts, seq)) AS closed",
        )
        # Partition by epoch day instead of date so the trades are not sorted in the same tasks as the existing bars.
        by_day = summarize_periods(
            new_trades,
            f"unix_date({DAY_EXPR})",
            "day",
            (*BAR_AGGREGATES, *boundary_exprs),
            by_period=True,
        )
        incoming_bars = by_day.withColumn("date", date_from_unix_date("day"))
        existing_bars = self.bars.read(
            self.BARS, only=lambda df: df.filter(is_affected_date)
        )
        updated_bars = incoming_bars.join(
            existing_bars.selectExpr(*BAR_KEY, "struct(*) AS old"),
            list(BAR_KEY),
            "left",
        ).selectExpr(
            *BAR_KEY,
            "IF(old.opened < opened, old.open, open) AS open",
            "greatest(old.high, high) AS high",
            "least(old.low, low) AS low",
            "IF(old.closed > closed, old.close, close) AS close",
            "coalesce(old.volume, 0) + volume AS volume",
            "coalesce(old.n_trades, 0) + n_trades AS n_trades",
            "least(old.opened, opened) AS opened",
            "greatest(old.closed, closed) AS closed",
        )
        self.bars.merge(updated_bars, BAR_KEY, run)

    def result(self) -> DataFrame:
        return self.bars.read(or_empty=self.BARS).drop("opened", "closed")


class FinalBarStream(TableStreamJob):
    """Appends each intraday bar once, after its interval and grace period have ended.

    The feed clock is the latest `reported_at`. Spark's watermark would have to track the trade timestamp, so
    a single future-dated trade would close every open bar. Trades excluded from the bars are written to
    `set_aside` with a rejection reason.
    """

    inputs = ("trades",)
    BARS = f"ticker STRING, bar_start TIMESTAMP_NTZ, {_BAR_VALUES_SCHEMA}"
    WAITING = "seq BIGINT, ticker STRING, ts TIMESTAMP_NTZ, price DOUBLE, size BIGINT"
    START_OF_TIME, END_OF_TIME = "0001-01-01", "9999-12-31"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minutes: int = 30,
        grace_minutes: int = 15,
    ):
        super().__init__(spark, folder)
        self.minutes = minutes
        self.grace_minutes = grace_minutes
        self.bars = self.table("intraday_bars")
        self.set_aside = self.table("set_aside")
        self.waiting = self.table("waiting_trades")
        self._clock = Folder(spark, f"{folder}/clock")

    def prepare(self, trades: DataFrame) -> DataFrame:
        return trades

    def process(self, batch: DataFrame, run: Run) -> None:
        previous_clock = self._clock.last_version() or self.START_OF_TIME
        reason_expr = f"""CASE
            WHEN ({IS_VALID}) IS NOT TRUE THEN 'invalid'
            WHEN reported_at > ts + INTERVAL {self.grace_minutes} MINUTES THEN 'late'
            WHEN {self._is_final(previous_clock)} THEN 'bar_already_final'
        END"""
        classified_trades = batch.selectExpr("*", f"{reason_expr} AS reason")
        # Observe the clock while writing rejected trades. If a restart skips that write, aggregate it separately.
        clock_expr = F.expr(
            f"string(greatest(max(reported_at), TIMESTAMP_NTZ '{previous_clock}')) AS now"
        )
        observation = Observation()
        was_written = self.set_aside.append(
            classified_trades.observe(observation, clock_expr).filter(
                "reason IS NOT NULL"
            ),
            run,
        )
        current_clock = (
            observation.get["now"]
            if was_written
            else batch.agg(clock_expr).first()["now"]
        )

        on_time_trades = classified_trades.filter("reason IS NULL").drop(
            "reason", "reported_at"
        )
        pending_trades = on_time_trades.unionByName(
            self.waiting.read(or_empty=self.WAITING)
        )
        self._emit(pending_trades, self._is_final(current_clock), run)
        self._clock.add_version(current_clock)

    def finish(self) -> None:
        """Flush the remaining open bars once the feed has ended."""
        self._emit(self.waiting.read(or_empty=self.WAITING), "true", Run("end of feed"))
        self._clock.add_version(self.END_OF_TIME)

    def result(self) -> DataFrame:
        return self.bars.read(or_empty=self.BARS)

    def _is_final(self, clock: str) -> str:
        """Return a SQL predicate for trades whose bar interval ended by `clock` minus the grace period."""
        lateness_cutoff = (
            f"TIMESTAMP_NTZ '{clock}' - INTERVAL {self.grace_minutes} MINUTES"
        )
        return f"(ts < {interval_start(self.minutes, lateness_cutoff)})"

    def _emit(self, pending_trades: DataFrame, is_final: str, run: Run) -> None:
        self.bars.append(
            intraday_bars(pending_trades.filter(is_final), self.minutes), run
        )
        self.waiting.overwrite(pending_trades.filter(f"NOT {is_final}"), run)


class TradeIndicatorStream(TableStreamJob):
    """Maintains each ticker's moving averages and volatility over its trades in sequence order.

    Each ticker's row stores its EMAs and recent prices, which is all the state the next batch needs.
    A trade with a sequence number at or below the ticker's `last_seq` is treated as a duplicate.
    """

    inputs = ("trades",)
    SMA_WINDOW = 50
    VOLATILITY_WINDOW = 20
    SPANS = DEFAULT_INDICATORS.ema_spans
    LIVE = (
        "ticker STRING, n_trades BIGINT, last_seq BIGINT, last_price DOUBLE, sma_50 DOUBLE, ema_10 DOUBLE, "
        "ema_20 DOUBLE, ema_50 DOUBLE, volatility_20 DOUBLE, recent ARRAY<DOUBLE>"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.live = self.table("live_indicators")

    def prepare(self, trades: DataFrame) -> DataFrame:
        return valid_trades(trades).selectExpr(
            "ticker", "seq", "price", "~seq AS newest_first"
        )

    def process(self, batch: DataFrame, run: Run) -> None:
        state = self.live.read(or_empty=self.LIVE)
        series = plan_series(batch, "ticker", ["newest_first"], copies=True)
        summaries = self._summarized(self._new_trades(batch, series, state), series)
        if series.is_cut:
            summaries = self._chained(summaries)
        summaries_with_state = summaries.join(
            state.selectExpr("ticker", "struct(*) AS old"), "ticker", "left"
        )
        self.live.merge(self._advanced(summaries_with_state), ["ticker"], run)

    def result(self) -> DataFrame:
        return self.live.read(or_empty=self.LIVE).drop("recent")

    def _new_trades(
        self, batch: DataFrame, series: Series, state: DataFrame
    ) -> DataFrame:
        """Return deduplicated trades with `age`, their row number within the block (1 is the newest).

        Already processed trades are a ticker's oldest, so they do not affect the age of the others. They are
        therefore dropped last, with a join that reuses the existing block partitioning.
        """
        blocks = series.of_blocks()
        last_seqs = state.select("ticker", "last_seq")
        if series.is_cut:
            last_seqs = series.with_blocks_of_ties(last_seqs)
        ranked_trades = with_row_number(
            series.with_block(batch.drop("seq")), blocks, "age"
        ).selectExpr(
            "*",
            "~newest_first AS seq",
            f"count(newest_first) {blocks.over(CUMULATIVE_FRAME)} AS age_if_numbered",
        )
        trades_with_last_seq = blocks.join(
            ranked_trades, blocks.without_copies().arrange(last_seqs), "left"
        )
        new_trades = trades_with_last_seq.filter("last_seq IS NULL OR seq > last_seq")
        # Trades with a null sequence number sort first, but count as duplicates once their ticker has a `last_seq`.
        return new_trades.withColumn(
            "age", F.expr("IF(last_seq IS NULL, age, age_if_numbered)")
        )

    def _summarized(self, ranked_trades: DataFrame, series: Series) -> DataFrame:
        """Aggregate new trades per block, computing each EMA contribution as a sum weighted by `age`."""
        weights = {
            span: f"{double(alpha(span))} * pow({double(1 - alpha(span))}, age - 1)"
            for span in self.SPANS
        }
        agg_exprs = {
            "n_new": "count(*)",
            "last_seq": "max(seq)",
            "first_price": "min_by(price, seq)",
            **{
                f"added_{span}": f"sum({weight} * price)"
                for span, weight in weights.items()
            },
        }
        # Window aggregates avoid an extra sort. `collect_list` requires one, so limit its input to recent trades.
        block_window = f"OVER (PARTITION BY {', '.join(series.partition)})"
        columns = (
            *series.partition,
            "age",
            "price",
            *(f"{expr} {block_window} AS {name}" for name, expr in agg_exprs.items()),
        )
        recent_by_block = (
            ranked_trades.selectExpr(*columns)
            .filter(f"age <= {self.SMA_WINDOW}")
            .groupBy(*series.partition)
        )
        prices_expr = "sort_array(collect_list(struct(age, price))).price AS recent"
        return recent_by_block.agg(
            *exprs(prices_expr, *(f"first({name}) AS {name}" for name in agg_exprs))
        )

    def _chained(self, summaries: DataFrame) -> DataFrame:
        """Combine block summaries per ticker, decaying each block's EMA contributions once per newer trade."""
        df = summaries.selectExpr(
            "*",
            f"coalesce(sum(n_new) {over(['ticker'], [BLOCK_COLUMN], PRECEDING_FRAME)}, 0) AS n_newer",
        )
        decays = {
            span: f"pow({double(1 - alpha(span))}, n_newer)" for span in self.SPANS
        }
        recent_blocks_expr = f"collect_list(struct(n_newer, recent)) FILTER (WHERE n_newer < {self.SMA_WINDOW})"
        return df.groupBy("ticker").agg(
            *exprs(
                "sum(n_new) AS n_new",
                "max(last_seq) AS last_seq",
                "min_by(first_price, last_seq) AS first_price",
                f"flatten(sort_array({recent_blocks_expr}).recent) AS recent",
                *(
                    f"sum({decay} * added_{span}) AS added_{span}"
                    for span, decay in decays.items()
                ),
            )
        )

    def _advanced(self, summaries_with_state: DataFrame) -> DataFrame:
        """Compute each ticker's new state from its `old` state and batch summary. `recent` is ordered newest first."""
        n = self.VOLATILITY_WINDOW
        prices_expr = f"slice(concat(recent, coalesce(old.recent, array())), 1, {self.SMA_WINDOW})"
        returns_expr = (
            f"transform(sequence(1, {n}), i -> get(recent, i - 1) / get(recent, i) - 1)"
        )
        df = summaries_with_state.withColumn("recent", F.expr(prices_expr)).selectExpr(
            "*",
            f"{returns_expr} AS returns",
            f"aggregate({returns_expr}, 0D, (total, r) -> total + r) / {n} AS mean_return",
        )
        price_sum = "aggregate(recent, 0D, (total, price) -> total + price)"
        squared_deviation_sum = (
            "aggregate(returns, 0D, (total, r) -> total + pow(r - mean_return, 2))"
        )
        return df.selectExpr(
            "ticker",
            "coalesce(old.n_trades, 0) + n_new AS n_trades",
            "last_seq",
            "recent[0] AS last_price",
            f"IF(size(recent) = {self.SMA_WINDOW}, {price_sum} / size(recent), NULL) AS sma_{self.SMA_WINDOW}",
            *(
                f"added_{span} + pow({double(1 - alpha(span))}, n_new) * coalesce(old.ema_{span}, first_price)"
                f" AS ema_{span}"
                for span in self.SPANS
            ),
            f"sqrt({squared_deviation_sum} / {n - 1}) AS volatility_{n}",
            "recent",
        )
