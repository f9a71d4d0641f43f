"""SQL expressions for validating numbers and handling missing values.

Spark sorts NaN above infinity, so one comparison with infinity excludes both.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns, for `agg` and other methods that do not accept SQL strings."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def double(value: float) -> str:
    """Format `value` as a full-precision DOUBLE literal. Without the suffix, Spark would parse it as a DECIMAL."""
    return f"{float(value)!r}D"


def is_in_epoch_days(date: str, epoch_days: Sequence[int]) -> str:
    """Build a predicate matching `date` against `epoch_days` that can be pushed down to a Parquet scan."""
    return f"{date} IN ({', '.join(f'date_from_unix_date({epoch_day})' for epoch_day in epoch_days) or 'NULL'})"


def is_finite(value: str) -> str:
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def is_finite_positive(value: str) -> str:
    """Build a predicate for finite, positive values that can be pushed down to a Parquet scan."""
    return f"({value} > 0 AND {value} < double('inf'))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
