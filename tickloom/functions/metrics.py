"""SQL expressions for binary classification metrics. The positive class is 1, a rising close."""

from tickloom.functions.values import safe_divide

# Confusion matrix cells, as (target, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Number of decimal places for ratios in reports.
REPORT_DECIMALS = 4


def confusion_count_exprs(
    prediction: str = "prediction", weight: str = "1"
) -> list[str]:
    """Build aggregate expressions for `tn`, `fp`, `fn` and `tp`. Each row counts as `weight` predictions."""
    return [
        f"coalesce(sum(IF(target = {actual} AND {prediction} = {predicted}, {weight}, 0)), 0) AS {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def classification_metric_exprs(decimals: int | None = None) -> list[str]:
    """Build `accuracy`, `precision` and `recall` from the confusion counts. Each is 0 if its denominator is 0."""
    ratios = {
        "accuracy": ("tp + tn", "tn + fp + fn + tp"),
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
    }
    if decimals is None:
        return [
            f"{safe_divide(numerator, denominator)} AS {name}"
            for name, (numerator, denominator) in ratios.items()
        ]
    # Scale the counts before dividing so that ties stay exact and round half to even.
    scale = 10**decimals
    return [
        f"rint({safe_divide(f'({numerator}) * {scale}', denominator)}) / {scale} AS {name}"
        for name, (numerator, denominator) in ratios.items()
    ]
