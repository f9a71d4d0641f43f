"""Queries that build, split and profile the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import dataset, profiles, splits
from tickloom.operators.dataset import ROW_KEY
from tickloom.operators.features import feature_table
from tickloom.schemas import FEATURES
from tickloom.sources.inputs import read_input, read_tracked_tickers
from tickloom.sources.scratch import materialize


def feature_bar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tracked tickers' feature rows to their bars for the same date."""
    bars = read_input(spark, data_dir, "ohlcv")
    return dataset.join_bars(
        feature_table(bars, read_tracked_tickers(spark, data_dir)), bars
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tracked tickers' training set: eight features per bar, labelled by whether the next close is higher."""
    return dataset.training_rows_from_bars(
        read_input(spark, data_dir, "ohlcv"), read_tracked_tickers(spark, data_dir)
    )


def _materialize_labels(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    bars = read_input(spark, data_dir, "ohlcv")
    universe = read_tracked_tickers(spark, data_dir)
    labelled = dataset.training_rows_from_bars(
        bars, universe, [name for name in columns if name in FEATURES]
    )
    return materialize(labelled.select(*ROW_KEY, *columns), "labelled")


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labelled rows in ticker and date order, and assign the first 80% to training."""
    return splits.number_by_position(
        _materialize_labels(spark, data_dir, "target")
    ).rows


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows at one cutoff date, so that no training label uses data from the test period."""
    return splits.split_by_date(
        _materialize_labels(spark, data_dir, "label_date", "target")
    ).rows


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's test rows whose dates overlap the training set in the positional split."""
    return splits.leakage_by_ticker(
        splits.split_by_position(_materialize_labels(spark, data_dir))
    )


def rows_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tracked ticker's rows at every pipeline stage, from bars to training rows."""
    return dataset.stage_counts(
        read_input(spark, data_dir, "ohlcv"), read_tracked_tickers(spark, data_dir)
    )


def feature_summary_by_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feature distributions by subset and class to detect train/test distribution shift."""
    split = splits.split_by_position(
        _materialize_labels(spark, data_dir, *FEATURES, "target")
    )
    return profiles.feature_summary(split.rows, ("subset", "target"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return profiles.pairwise_correlations(
        training_set(spark, data_dir), (*FEATURES, "target")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles that divide each feature into 32 equal-frequency bins."""
    features = feature_table(
        read_input(spark, data_dir, "ohlcv"), read_tracked_tickers(spark, data_dir)
    )
    return profiles.feature_cut_points(features)
