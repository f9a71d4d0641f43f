"""Skew-aware window functions over ordered series that may be too long for one task.

`Window.partitionBy("ticker")` sends all of a ticker's rows to a single task, regardless of their number.
`plan_series` first counts the rows in each series. If none exceeds the per-task limit, ordinary windows are used
and cost one shuffle. Otherwise, long series are split into blocks of consecutive rows. Windows then run per block,
and state is carried across block boundaries through a table with one summary row per block.

The number of boundaries and summaries is bounded by the task count, not the data size. Rows of long series are
read more than once, so the input must be deterministic.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    sequence,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tickloom.session import create_small_dataframe, get_shuffle_partitions

BLOCK_COLUMN = "_block"

# Series up to this size are not worth splitting: a single task is faster than a second pass.
MAX_UNSPLIT_ROWS_SETTING = "spark.tickloom.series.uncutRows"
MAX_UNSPLIT_ROWS = 50_000

# Approximate limit on rows sorted per task. Larger inputs get more tasks, regardless of the shuffle partition setting.
ROWS_PER_TASK_SETTING = "spark.tickloom.series.taskRows"
ROWS_PER_TASK = 500_000

# These defaults cap planning at about 40,000 block boundaries from 800,000 sampled keys, for any input size.
MAX_TASKS_SETTING = "spark.tickloom.series.mostTasks"
MAX_TASKS = 10_000
BLOCKS_PER_TASK = 4
SAMPLES_PER_BLOCK = 20

# An input is considered small if it has fewer than SMALL_INPUT_ROWS_PER_CORE rows per core.
MIN_ROWS_PER_TASK = 5_000
SMALL_INPUT_ROWS_PER_CORE = 100_000

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(partition_cols: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL `OVER` clause."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(order)} {frame})"


def trailing_frame(window_size: int) -> str:
    """Build a window frame covering the current row and the preceding `window_size - 1` rows."""
    return f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"


@dataclass(frozen=True, eq=False)
class Series:
    """The partition keys, sort order and block boundaries for a set of series. Created by `plan_series`."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    # Total row count, row count of the longest series, and the task count override for small or large inputs.
    n_rows: int = 0
    longest: int = 0
    n_tasks: int | None = None

    # A predicate matching rows of split series, and the block boundaries as an ascending array of (keys, order).
    is_long: Column | None = None
    cuts: Column | None = None
    n_cuts: int = 0

    # Whether the input may contain duplicates, and whether one row has enough duplicates to fill a block.
    has_copies: bool = False
    has_hot_copies: bool = False

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    @property
    def partition(self) -> tuple[str, ...]:
        return (*self.keys, BLOCK_COLUMN) if self.is_cut else self.keys

    @property
    def backwards(self) -> list[str]:
        return [f"{name} DESC" for name in self.order]

    def over(self, frame: str = "") -> str:
        """Build the per-block `OVER` clause for rows returned by `arrange`."""
        return over(self.partition, self.order, frame)

    def refined(self, *order: str) -> "Series":
        """Return a plan with the same blocks and additional tie-breaker columns."""
        return replace(self, order=(*self.order, *order))

    def without_cuts(self) -> "Series":
        """Return a plan without block boundaries, for the series that need no splitting."""
        return replace(self, is_long=None, cuts=None, n_cuts=0, has_hot_copies=False)

    def of_blocks(self) -> "Series":
        """Return a plan that treats each block as a separate series, for rows returned by `with_block`."""
        return replace(self, keys=self.partition, is_long=None, cuts=None, n_cuts=0)

    def without_copies(self) -> "Series":
        """Return a plan that skips deduplication, for rows already deduplicated by `arrange`."""
        return replace(self, has_copies=False, has_hot_copies=False)

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add each row's block ID: the number of block boundaries at or before the row."""
        if not self.is_cut or BLOCK_COLUMN in rows.columns:
            return rows
        # Binary search, unrolled because lambdas don't support codegen. Each step ends in a generator because Spark
        # inlines projections when tracing a join key, which would double the expression size at every step.
        sort_key = expr(f"struct({', '.join((*self.keys, *self.order))})")
        rows = rows.selectExpr("*", f"0 AS {BLOCK_COLUMN}")
        for step in (2**power for power in reversed(range(self.n_cuts.bit_length()))):
            reached_boundary = (
                get(self.cuts, expr(f"{BLOCK_COLUMN} + {step - 1}")) <= sort_key
            )
            block_id = when(
                reached_boundary, expr(f"{BLOCK_COLUMN} + {step}")
            ).otherwise(expr(BLOCK_COLUMN))
            rows = rows.withColumn(BLOCK_COLUMN, explode(array(block_id)))
        return rows

    def with_blocks_of_ties(self, rows: DataFrame) -> DataFrame:
        """Replicate rows that lack the final tie-breaker column to every block they could belong to."""
        tie_breaker = self.order[-1]
        for bound_col, bound in (("_first", -(2**63)), ("_last", 2**63 - 1)):
            rows = self.with_block(
                rows.withColumn(tie_breaker, lit(bound))
            ).withColumnRenamed(BLOCK_COLUMN, bound_col)
        return rows.withColumn(BLOCK_COLUMN, explode(sequence("_first", "_last"))).drop(
            tie_breaker, "_first", "_last"
        )

    def long_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of split series with their block IDs."""
        return self.with_block(rows.filter(self.is_long))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join a lookup table with one row per key, broadcasting its few rows for long series to avoid skew."""
        if not self.is_cut:
            return rows.join(lookup, list(self.keys), how)
        skewed_lookup = lookup.filter(self.is_long)
        skewed_joined = rows.filter(self.is_long).join(
            broadcast(skewed_lookup), list(self.keys), how
        )
        return (
            rows.filter(~self.is_long)
            .join(lookup, list(self.keys), how)
            .unionByName(skewed_joined)
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and block, deduplicating if needed. Input already partitioned this way is not shuffled."""
        if self.has_hot_copies:
            rows = rows.distinct()
        rows = self.with_block(rows).repartition(
            *([self.n_tasks] if self.n_tasks else []), *self.partition
        )
        if self.has_copies:
            is_duplicate = f"{self.order[-1]} = lag({self.order[-1]}) {self.over()}"
            rows = (
                rows.selectExpr("*", f"{is_duplicate} AS _copy")
                .filter("_copy IS NOT TRUE")
                .drop("_copy")
            )
        return rows


def plan_series(
    rows: DataFrame,
    key: str | None,
    order: Sequence[str],
    copies: bool = False,
    most_rows: float = math.inf,
) -> Series:
    """Count the rows in each series and choose block boundaries for the long ones.

    `key` is a non-null column, or None to treat all rows as one series. `order` must uniquely identify rows within
    a series. If `copies` is set, rows with the same value in the last `order` column are duplicates and count once.
    `most_rows` lowers the per-task row limit, for callers that hold a series in memory or fan out its rows.
    """
    spark = rows.sparkSession
    keys = (key,) if key else ()
    n_rows, max_series_rows = (
        rows.groupBy(*keys).count().selectExpr("sum(count)", "max(count)").first()
    )
    n_rows = n_rows or 0
    max_series_rows = max_series_rows or 0
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    n_tasks = _large_input_task_count(
        spark, n_rows, rows_per_task
    ) or _small_input_task_count(spark, n_rows)
    unsplit_series = Series(
        keys, tuple(order), n_rows, max_series_rows, n_tasks, has_copies=copies
    )
    max_unsplit_rows = int(
        spark.conf.get(MAX_UNSPLIT_ROWS_SETTING, str(MAX_UNSPLIT_ROWS))
    )
    task_row_limit = min(
        most_rows,
        rows_per_task,
        max(max_unsplit_rows, n_rows / get_shuffle_partitions(spark)),
    )
    task_row_limit = max(
        task_row_limit, n_rows / int(spark.conf.get(MAX_TASKS_SETTING, str(MAX_TASKS)))
    )
    if key and max_series_rows <= task_row_limit:
        return unsplit_series

    sort_keys = rows.select(*keys, *order)
    boundaries = _sample_block_boundaries(sort_keys, task_row_limit / BLOCKS_PER_TASK)
    is_long = lit(True)
    if key:
        boundaries_per_key = Counter(boundary[key] for boundary in boundaries)
        boundaries = [
            boundary for boundary in boundaries if boundaries_per_key[boundary[key]] > 1
        ]
        is_long = col(key).isin(
            [key_value for key_value, count in boundaries_per_key.items() if count > 1]
        )
    # A scalar subquery sends the boundaries to tasks once, compactly. A literal would be copied into every search step.
    boundaries_df = create_small_dataframe(
        spark, [(json.dumps(boundaries),)], "cuts STRING"
    )
    return replace(
        unsplit_series,
        is_long=is_long,
        cuts=boundaries_df.select(
            from_json("cuts", ArrayType(sort_keys.schema))
        ).scalar(),
        n_cuts=len(boundaries),
        has_hot_copies=copies
        and any(left == right for left, right in pairwise(boundaries)),
    )


def _large_input_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int | None:
    """Scale tasks in multiples of the core count. Spark never adds sort tasks, so each would grow with the input."""
    cores = spark.sparkContext.defaultParallelism
    if n_rows <= min(cores, get_shuffle_partitions(spark)) * rows_per_task:
        return None
    return cores * math.ceil(n_rows / (cores * rows_per_task))


def _small_input_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Size tasks by row count. Spark sizes them by bytes, which leaves cores idle on small, compute-heavy inputs."""
    cores = spark.sparkContext.defaultParallelism
    if n_rows >= cores * SMALL_INPUT_ROWS_PER_CORE:
        return None
    # Spark only eliminates a redundant shuffle when there is more than one partition.
    return max(2, min(cores, n_rows // MIN_ROWS_PER_TASK))


def _sample_block_boundaries(sort_keys: DataFrame, rows_per_block: float) -> list[dict]:
    """Sample ascending boundaries about `rows_per_block` rows apart. Sample size depends only on the task count."""
    fraction = min(1.0, SAMPLES_PER_BLOCK / rows_per_block)
    stride = max(1, round(rows_per_block * fraction))
    sample = sort_keys.sample(fraction, seed=0).selectExpr(
        "sort_array(collect_list(struct(*))) AS places"
    )
    boundaries_expr = f"filter(places, (place, i) -> pmod(i + 1, {stride}) = 0)"
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return json.loads(
        sample.select(to_json(expr(boundaries_expr), json_options)).first()[0]
    )


def _block_carries(
    long_rows: DataFrame,
    series: Series,
    summary_expr: str,
    carry_expr: str,
    frame: str = "",
) -> DataFrame:
    """Aggregate each block into `_summary`, then compute `_carry` as a window function over those summaries."""
    summaries = long_rows.groupBy(*series.partition).agg(
        expr(f"{summary_expr} AS _summary")
    )
    return summaries.selectExpr(
        "*", f"{carry_expr} {over(series.keys, [BLOCK_COLUMN], frame)} AS _carry"
    )


def _with_carry(
    rows: DataFrame, series: Series, carries: DataFrame, column_expr: str
) -> DataFrame:
    """Add `column_expr`, which combines a per-block window function with the `_carry` from other blocks."""
    joined = series.arrange(rows).join(
        broadcast(carries), list(series.partition), "left"
    )
    return joined.selectExpr("*", column_expr).drop("_summary", "_carry")


def with_running_total(
    rows: DataFrame, series: Series, value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of the non-null expression `value` within each series."""
    window_expr = f"sum({value}) {series.over(CUMULATIVE_FRAME)}"
    if not series.is_cut:
        return series.arrange(rows).selectExpr("*", f"{window_expr} AS {name}")
    long_rows = series.long_rows(rows)
    deduplicated = series.arrange(long_rows) if series.has_copies else long_rows
    carries = _block_carries(
        deduplicated, series, f"sum({value})", "sum(_summary)", PRECEDING_FRAME
    )
    return _with_carry(
        rows, series, carries, f"{window_expr} + coalesce(_carry, 0) AS {name}"
    )


def with_row_number(rows: DataFrame, series: Series, name: str) -> DataFrame:
    """Add a 1-based, 64-bit row number within each series."""
    return with_running_total(rows, series, "1", name)


def with_next(rows: DataFrame, series: Series, value: str, name: str) -> DataFrame:
    """Add the next row's `value`, which must be a non-null expression. The last row of each series gets null."""
    window_expr = f"lead({value}) {series.over()}"
    if not series.is_cut:
        return series.arrange(rows).selectExpr("*", f"{window_expr} AS {name}")
    first_value = f"min_by({value}, struct({', '.join(series.order)}))"
    carries = _block_carries(
        series.long_rows(rows), series, first_value, "lead(_summary)"
    )
    return _with_carry(
        rows, series, carries, f"coalesce({window_expr}, _carry) AS {name}"
    )


def with_last_known(
    rows: DataFrame, series: Series, value: str, name: str
) -> DataFrame:
    """Add a forward-filled `value`: the last non-null value at or before each row."""
    window_expr = f"last({value}, true) {series.over(CUMULATIVE_FRAME)}"
    if not series.is_cut:
        return series.arrange(rows).selectExpr("*", f"{window_expr} AS {name}")
    last_value = f"max_by({value}, struct({', '.join(series.order)})) FILTER (WHERE {value} IS NOT NULL)"
    carries = _block_carries(
        series.long_rows(rows),
        series,
        last_value,
        "last(_summary, true)",
        PRECEDING_FRAME,
    )
    return _with_carry(
        rows, series, carries, f"coalesce({window_expr}, _carry) AS {name}"
    )


def get_row_at(rows: DataFrame, series: Series, position: int) -> DataFrame:
    """Return the row at the 1-based `position` of an unkeyed series, sorting only the block that contains it."""
    blocks = _block_carries(
        series.with_block(rows), series, "count(*)", "sum(_summary)", PRECEDING_FRAME
    )
    target_block = blocks.selectExpr(
        BLOCK_COLUMN, "_summary", f"{position} - coalesce(_carry, 0) AS _wanted"
    )
    target_block = target_block.filter("_wanted BETWEEN 1 AND _summary")
    block_rows = series.with_block(rows).join(broadcast(target_block), BLOCK_COLUMN)
    numbered = block_rows.selectExpr("*", f"row_number() {series.over()} AS _number")
    return numbered.filter("_number = _wanted").select(*rows.columns)


def exact_medians(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Compute the exact median of `value` per `key`, ignoring nulls and omitting keys with only null values.

    Spark's `median` holds an entire group in memory. This implementation counts equal values before the shuffle
    and sorts any group that is still large in blocks.
    """
    non_null_rows = rows.filter(f"{value} IS NOT NULL")
    value_counts = non_null_rows.groupBy(key, value).agg(expr("count(*) AS _times"))
    series = plan_series(value_counts, key, [value])
    midpoints = non_null_rows.groupBy(key).agg(expr("count(*) / 2 AS _half"))
    running_counts = series.join(
        with_running_total(value_counts, series, "_times", "_so_far"), midpoints
    )
    return (
        running_counts.filter("_half BETWEEN _so_far - _times AND _so_far")
        .groupBy(key)
        .agg(avg(value).alias(name))
    )


def block_overlap_rows(
    rows: DataFrame, series: Series, value: str, lookback: int
) -> DataFrame:
    """Return the lookback rows each block needs from earlier blocks, tagged with the destination block ID.

    These are the last `lookback` rows with a non-null `value` and the last `lookback` rows with a null one. Together
    they cover any frame of `lookback` rows and include the last non-null value before it, however far back that is.
    """
    is_null = f"{value} IS NULL"
    reverse_rank = (
        f"dense_rank() {over([*series.partition, is_null], series.backwards)}"
    )
    tail_rows = series.long_rows(rows).selectExpr("*", f"{reverse_rank} AS _from_end")
    tail_rows = (
        tail_rows.filter(f"_from_end <= {lookback}").drop("_from_end").distinct()
    )
    superseding_block = f"lead({BLOCK_COLUMN}, {lookback}) {over([*series.keys, is_null], series.order)}"
    last_block = f"first({BLOCK_COLUMN}) {over(series.keys, [f'{BLOCK_COLUMN} DESC'])}"
    return (
        tail_rows.selectExpr(
            "*", f"coalesce({superseding_block}, {last_block}) AS _needed_until"
        )
        .filter(f"_needed_until > {BLOCK_COLUMN}")
        .withColumn(
            BLOCK_COLUMN, expr(f"explode(sequence({BLOCK_COLUMN} + 1, _needed_until))")
        )
        .drop("_needed_until")
    )
