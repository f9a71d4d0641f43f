"""Input table schemas and column groups shared across jobs."""

INPUT_SCHEMAS = {
    "trades": (
        "seq BIGINT, ticker STRING, ts TIMESTAMP_NTZ, price DOUBLE, size BIGINT, reported_at TIMESTAMP_NTZ"
    ),
    "raw_files": "file_id BIGINT, file_name STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "clean_files": "file_name STRING, saved_at TIMESTAMP_NTZ, body STRING",
    "ohlcv": (
        "bar_id BIGINT, ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "volume BIGINT, loaded_at TIMESTAMP_NTZ"
    ),
    "predictions": (
        "prediction_id BIGINT, model STRING, ticker STRING, date DATE, prediction INT, probability DOUBLE, "
        "scored_at TIMESTAMP_NTZ"
    ),
    "corporate_actions": (
        "action_id BIGINT, ticker STRING, ex_date DATE, kind STRING, amount DOUBLE, "
        "announced_at TIMESTAMP_NTZ"
    ),
    "symbols": (
        "ticker STRING, title STRING, kind STRING, market STRING, sector STRING, delisted_on DATE, "
        "tracked BOOLEAN"
    ),
    "trading_days": "market STRING, date DATE",
}

PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# Natural key of a daily bar. It is not unique in the bar table, where appends can introduce duplicates.
BAR_KEY = ("ticker", "date")

# Model input columns, in the order used by the feature table and every weight vector.
FEATURES = (
    "sma_10",
    "sma_20",
    "sma_50",
    "ema_10",
    "ema_20",
    "ema_50",
    "daily_return",
    "volatility_20",
)

FEATURE_TABLE_SCHEMA = "bar_id BIGINT, ticker STRING, date DATE, " + ", ".join(
    f"{name} DOUBLE" for name in FEATURES
)
