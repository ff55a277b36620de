"""Pooled logistic fits against an exact Newton solution of the same objective."""

import numpy as np
import pandas as pd
import pytest

from tideline.plans import measurements


def newton_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0, rounds: int = 100):
    """Minimise 0.5 |w|^2 + C sum log-loss with an unpenalised intercept (y in {0, 1})."""
    a = np.column_stack([x, np.ones(len(x))])
    theta = np.zeros(a.shape[1])
    pen = np.eye(a.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-a @ theta))
        grad = pen @ theta + c * a.T @ (p - y)
        hess = pen + c * (a.T * (p * (1 - p))) @ a
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta[:-1], theta[-1]


def test_one_vs_rest_ablation_accuracy(spark, sf01):
    got = measurements.one_vs_rest_ablation(spark, sf01).toPandas().set_index(["species_target", "dropped_feature"])
    clean = measurements.load_measurements(spark, sf01).toPandas()
    split = measurements.holdout_split(spark, sf01).toPandas()
    rows = clean.merge(split, on="sample_id")
    feats = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    for sp in sorted(rows.species.unique()):
        y = (rows.species == sp).to_numpy(float)
        train, test = (rows.split == "train").to_numpy(), (rows.split == "test").to_numpy()
        accs = {}
        for dropped in ["none", *feats]:
            use = [f for f in feats if f != dropped]
            x = rows[use].to_numpy(float)
            w, b = newton_logistic(x[train], y[train])
            pred = (x[test] @ w + b) > 0
            accs[dropped] = float((pred == (y[test] == 1)).mean())
            assert got.loc[(sp, dropped)].accuracy == pytest.approx(accs[dropped], abs=0.01)
        for dropped, a in accs.items():
            assert got.loc[(sp, dropped)].delta == pytest.approx(accs["none"] - a, abs=0.02)
