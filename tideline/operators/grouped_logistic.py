"""Logistic regression fitted once for each of many groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 200


def fit_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Weights and, last, the intercept that minimise 0.5 |w|^2 + c * (sum of log-losses).

    Newton steps, halved until the objective falls. With one class only there is no minimum; zero
    weights and an intercept of that class's sign are returned.
    """
    n_features = x.shape[1]
    if (y == y[0]).all():
        return np.append(np.zeros(n_features), 1.0 if y[0] else -1.0)
    rows = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(n_features), 0.0)
    loss = lambda w: 0.5 * (penalty * w * w).sum() + c * (np.logaddexp(0.0, rows @ w) - y * (rows @ w)).sum()
    w = np.zeros(n_features + 1)
    for _ in range(MAX_STEPS):
        p = 1.0 / (1.0 + np.exp(-(rows @ w)))
        slope = penalty * w + c * rows.T @ (p - y)
        step = np.linalg.solve(np.diag(penalty) + c * (rows * (p * (1.0 - p))[:, None]).T @ rows, slope)
        size, before = 1.0, loss(w)
        while loss(w - size * step) > before and size > 1e-10:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-12:
            break
    return w


def fit_groups(rows: DataFrame, key: str, features: Sequence[str], target: Column, c: float = 1.0) -> DataFrame:
    """One model per value of ``key``: its weights as array ``w``, the intercept last.

    All rows of a key are fitted in one task, so a key's rows must fit in its memory.
    """

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        w = fit_logistic(group[list(features)].to_numpy(float), group["_y"].to_numpy(float), c)
        return pd.DataFrame({key: [group[key].iloc[0]], "w": [w]})

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, *features, target.cast("double").alias("_y")).groupBy(key).applyInPandas(fit, f"{key} {kind}, w array<double>")
