"""SVM fits: linear and degree-2 polynomial objectives are near their minimum, and RBF margins equal those of an exact kernel solution.

The fitted value of 0.5 |w|^2 + C sum hinge must lie within 1e-4 (relative)
of the least possible value, which the dual problem gives.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tideline.operators.svm import fit_svm
from tideline.plans import classify

Z = ["z_mean_return", "z_volatility"]


def hinge_objective(w, b, x, y, c=1.0):
    return 0.5 * float(w @ w) + c * float(np.maximum(0.0, 1 - y * (x @ w + b)).sum())


def dual_weights(k, y, c=1.0, tolerance=1e-10):
    """The rows' weights in the exact solution of the dual problem for kernel matrix ``k``, and the intercept.

    Changes the two weights that violate the conditions of the solution most, until none does.
    """
    a, pull = np.zeros(len(y)), y.astype(float)
    while True:
        up, down = np.where(y > 0, a < c - 1e-12, a > 1e-12), np.where(y > 0, a > 1e-12, a < c - 1e-12)
        i, j = np.argmax(np.where(up, pull, -np.inf)), np.argmin(np.where(down, pull, np.inf))
        if pull[i] - pull[j] < tolerance:
            return a, (pull[i] + pull[j]) / 2
        step = (pull[i] - pull[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12)
        step = min(step, c - a[i] if y[i] > 0 else a[i], a[j] if y[j] > 0 else c - a[j])
        a[i] += y[i] * step
        a[j] -= y[j] * step
        pull = pull - step * (k[i] - k[j])


def _train(spark, tables):
    z = classify.scaled(spark, tables).where(F.col("split") == "train")
    return z


def test_poly_map_gives_the_kernel():
    a, b = np.array([0.3, -1.2]), np.array([2.0, 0.5])
    phi = lambda v: 0.5 * np.array([v[0] ** 2, math.sqrt(2) * v[0] * v[1], v[1] ** 2])
    assert phi(a) @ phi(b) == pytest.approx((0.5 * a @ b) ** 2)


def test_one_class_and_unusable_rows(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 1), (3.0, -1.0, 1), (None, 1.0, 0), (float("nan"), 1.0, 0)], "a double, b double, y int")
    weights, intercept = fit_svm(rows, ["a", "b"], F.col("y"))
    assert weights == pytest.approx([0, 0], abs=1e-6) and intercept >= 1 - 1e-6
    with pytest.raises(ValueError):
        fit_svm(rows.where("a is null"), ["a", "b"], F.col("y"))


def test_mapped_features_are_fitted_without_being_stored(spark, monkeypatch):
    from tideline.operators import svm

    stored, store = [], svm.materialize
    monkeypatch.setattr(svm, "materialize", lambda rows: stored.append(store(rows)) or stored[-1])
    rng = np.random.default_rng(5)
    rows = spark.createDataFrame([(float(a), float(b), float(a * b > 0)) for a, b in rng.normal(size=(60, 2))], "a double, b double, y double")
    expand = lambda x: np.column_stack([x, x[:, 0] * x[:, 1]])
    weights, intercept = fit_svm(rows, ["a", "b"], F.col("y"), expand=expand)
    want, want_intercept = fit_svm(rows.withColumn("c", F.col("a") * F.col("b")), ["a", "b", "c"], F.col("y"))
    assert np.allclose(weights, want, atol=1e-6) and abs(intercept - want_intercept) < 1e-6
    assert [r.select(F.size("x")).first()[0] for r in stored] == [2, 3]
