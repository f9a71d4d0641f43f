"""Slow single-machine reference implementations for validating the library's models. They share no code with it."""

import numpy as np
import pandas as pd

from tickloom.schemas import FEATURES

FEATURE_COLUMNS = list(FEATURES)


def build_labelled_dataset(bars_pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute features and targets, ordered by ticker and date. Assumes no gaps or duplicate dates."""
    ticker_pdfs = []
    for _, close in bars_pdf.sort_values("date").groupby("ticker").close:
        columns = {f"sma_{n}": close.rolling(n).mean() for n in (10, 20, 50)}
        columns |= {
            f"ema_{n}": close.ewm(span=n, adjust=False).mean() for n in (10, 20, 50)
        }
        returns = close / close.shift() - 1
        columns |= {"daily_return": returns, "volatility_20": returns.rolling(20).std()}
        ticker_pdfs.append(
            pd.DataFrame(columns | {"target": (returns.shift(-1) > 0) * 1})[49:-1]
        )
    return pd.concat(ticker_pdfs)


def objective(
    pdf: pd.DataFrame, weights: np.ndarray, intercept: float, c: float = 1
) -> float:
    logits = pdf[FEATURE_COLUMNS].to_numpy() @ weights + intercept
    return (
        np.logaddexp(0, logits) - pdf.target.to_numpy() * logits
    ).sum() + weights @ weights / (2 * c)


class ReferenceLogisticRegression:
    """L2-regularized fit by iteratively reweighted least squares on a quadratic bound, which guarantees convergence."""

    def __init__(self, train_pdf: pd.DataFrame, c: float = 1):
        design = np.column_stack([train_pdf[FEATURE_COLUMNS], np.ones(len(train_pdf))])
        ridge = np.eye(9)[:8] / np.sqrt(c)
        solution = np.zeros(9)
        for _ in range(3000):
            abs_logits = np.abs(design @ solution).clip(min=1e-9)
            sqrt_weights = np.sqrt(np.tanh(abs_logits / 2) / (2 * abs_logits))
            response = np.concatenate(
                [(train_pdf.target - 0.5) / sqrt_weights, np.zeros(8)]
            )
            previous = solution
            solution = np.linalg.lstsq(
                np.vstack([design * sqrt_weights[:, None], ridge]), response
            )[0]
            if np.abs(design @ (solution - previous)).max() < 1e-8:
                break
        self.weights = solution[:8]
        self.intercept = solution[8]
        self.objective = objective(train_pdf, self.weights, self.intercept, c)

    def probability(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, -(pdf[FEATURE_COLUMNS].to_numpy() @ self.weights + self.intercept)
            )
        )

    def accuracy(self, pdf: pd.DataFrame) -> float:
        return np.mean((self.probability(pdf) > 0.5) == pdf.target)


class UnbinnedForest:
    """Random forest with exhaustive Gini threshold search. Fits `train_pdf` and scores `test_pdf` in the same pass."""

    def __init__(
        self,
        train_pdf: pd.DataFrame,
        test_pdf: pd.DataFrame,
        depth: int = 6,
        n_trees: int = 300,
    ):
        self._random = np.random.default_rng(0)
        self._inputs = train_pdf[FEATURE_COLUMNS].to_numpy()
        self._targets = train_pdf.target.to_numpy()
        self._scored = test_pdf[FEATURE_COLUMNS].to_numpy()
        self.probability = np.zeros(len(test_pdf))
        self.importance = pd.Series(0.0, FEATURE_COLUMNS)
        for _ in range(n_trees):
            gains = self._grow(
                self._random.integers(len(train_pdf), size=len(train_pdf)),
                np.arange(len(test_pdf)),
                depth,
            )
            self.importance += gains / gains.sum() / n_trees
        self.probability /= n_trees

    def _grow(
        self, train_indices: np.ndarray, test_indices: np.ndarray, depth: int
    ) -> np.ndarray:
        candidates = (
            self._random.choice(len(FEATURE_COLUMNS), 2, replace=False) if depth else []
        )
        gain, feature, threshold = max(
            (self._best_cut(train_indices, feature) for feature in candidates),
            default=(0, 0, 0),
        )
        if gain < 1e-12:
            self.probability[test_indices] += self._targets[train_indices].mean()
            return np.zeros(len(FEATURE_COLUMNS))
        train_left = self._inputs[train_indices, feature] <= threshold
        test_left = self._scored[test_indices, feature] <= threshold
        gains = self._grow(
            train_indices[train_left], test_indices[test_left], depth - 1
        )
        gains[feature] += gain
        return gains + self._grow(
            train_indices[~train_left], test_indices[~test_left], depth - 1
        )

    def _best_cut(
        self, train_indices: np.ndarray, feature: int
    ) -> tuple[float, int, float]:
        unique_values, value_indices = np.unique(
            self._inputs[train_indices, feature], return_inverse=True
        )
        if len(unique_values) == 1:
            return 0, feature, 0
        n = np.bincount(value_indices).cumsum()
        n_pos = np.bincount(value_indices, self._targets[train_indices]).cumsum()
        gains = (
            n_pos[:-1] ** 2 / n[:-1]
            + (n_pos[-1] - n_pos[:-1]) ** 2 / (n[-1] - n[:-1])
            - n_pos[-1] ** 2 / n[-1]
        )
        best_index = gains.argmax()
        return gains[best_index], feature, unique_values[best_index]
