"""Audits of an archive of vendor downloads: one row per file, with `file_id`, `file_name` and `body`."""

from pyspark.sql import DataFrame

from tickloom.functions import csv_text
from tickloom.functions.values import exprs
from tickloom.operators import cleaning
from tickloom.operators.cleaning import (
    DROPPED_COLUMNS,
    HAS_DATE_COLUMN,
    REQUIRED_COLUMNS,
    name_array,
)
from tickloom.operators.series import over
from tickloom.schemas import BAR_KEY, BAR_VALUES
from tickloom.session import spread
from tickloom.sources.csv_zone import RAW_SUFFIX, ticker_of

# Strings that vendors use for missing and out-of-range values.
MISSING_MARKERS = ("", "NaN", "null", "N/A")
INFINITIES = ("inf", "-inf")


def select_downloads(raw_files: DataFrame) -> DataFrame:
    """Select `file_id`, `ticker` and `body` for every file."""
    return spread(raw_files, "file_id").selectExpr(
        "file_id", f"{ticker_of('file_name', RAW_SUFFIX)} AS ticker", "body"
    )


def latest_downloads(raw_files: DataFrame) -> DataFrame:
    """Return the latest download per file name, selected by ID alone to avoid shuffling older file bodies."""
    latest_ids = raw_files.groupBy("file_name").agg(*exprs("max(file_id) AS file_id"))
    return select_downloads(raw_files).join(latest_ids, "file_id", "left_semi")


def check_headers(files: DataFrame) -> DataFrame:
    """Report each file's header `status`, column names, missing and unexpected columns, and data line count."""
    missing_columns = f"array_except({name_array(REQUIRED_COLUMNS)}, names)"
    expected_columns = name_array((*REQUIRED_COLUMNS, *DROPPED_COLUMNS))
    status_expr = f"""CASE
        WHEN size(names) = 0 THEN 'empty'
        WHEN NOT {HAS_DATE_COLUMN} THEN 'no_date'
        WHEN size({missing_columns}) > 0 THEN 'incomplete'
        ELSE 'ok'
    END"""
    return cleaning.with_header(files).selectExpr(
        "file_id",
        "ticker",
        f"{status_expr} AS status",
        "array_join(names, ',') AS column_names",
        f"array_join({missing_columns}, ',') AS missing_columns",
        f"array_join(filter(names, name -> NOT array_contains({expected_columns}, name)), ',') AS extra_columns",
        "bigint(size(data)) AS n_lines",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column in each file.

    As in pandas, an integer column with missing values is inferred as `double`.
    """
    # Rank each cell by type: 0 missing, 1 integer, 2 other number, 3 text. The highest rank sets the column type.
    type_rank_expr = f"""CASE
        WHEN index IS NULL THEN NULL
        WHEN text IS NULL OR text IN {MISSING_MARKERS} THEN 0
        WHEN text RLIKE {csv_text.INTEGER} THEN 1
        WHEN text RLIKE {csv_text.NUMBER} OR text IN {INFINITIES} THEN 2
        ELSE 3
    END"""
    type_expr = """CASE
        WHEN count_if(rank > 0) = 0 THEN 'empty'
        WHEN max(rank) = 1 AND min(rank) = 1 THEN 'bigint'
        WHEN max(rank) <= 2 THEN 'double'
        ELSE 'string'
    END"""
    cells = (
        cleaning.data_lines(files, keep_empty=True)
        .selectExpr(
            "file_id", "index", "fields", "posexplode(names) AS (i, column_name)"
        )
        .selectExpr(
            "file_id",
            "i + 1 AS column_no",
            "column_name",
            "index",
            "trim(get(fields, i)) AS text",
        )
        .selectExpr("*", f"{type_rank_expr} AS rank")
    )
    return cells.groupBy("file_id", "column_no", "column_name").agg(
        *exprs(
            f"{type_expr} AS inferred_type",
            "count_if(rank > 0) AS n_present",
            "count_if(rank = 0) AS n_missing",
        )
    )


def detect_restatements(raw_files: DataFrame) -> DataFrame:
    """Return the bars `added`, `removed` or `changed` between the two latest downloads of each file name."""
    previous_id = f"lead(file_id) {over(['file_name'], ['file_id DESC'])}"
    ranked = raw_files.selectExpr(
        "file_name", "file_id", f"rank() {over(['file_name'], ['file_id DESC'])} AS age"
    )
    id_pairs = (
        ranked.where("age <= 2")
        .selectExpr("file_id", f"{previous_id} AS old_id")
        .where("old_id IS NOT NULL")
    )
    versions = id_pairs.selectExpr(
        "stack(2, file_id, true, old_id, false) AS (file_id, is_new)"
    )
    bars = cleaning.bars_of(
        cleaning.data_lines(select_downloads(raw_files).join(versions, "file_id"))
    )

    last_values = f"max_by(struct({', '.join(BAR_VALUES)}), index)"
    comparison = bars.groupBy(*BAR_KEY).agg(
        *exprs(
            f"{last_values} FILTER (WHERE NOT is_new) AS old",
            f"{last_values} FILTER (WHERE is_new) AS new",
        )
    )
    return comparison.where("NOT old <=> new").selectExpr(
        *BAR_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS difference",
        *(
            f"{version}.{name} AS {version}_{name}"
            for name in ("close", "volume")
            for version in ("old", "new")
        ),
    )
