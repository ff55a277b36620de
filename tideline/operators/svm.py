"""Soft-margin support vector machines over any number of rows.

The fit minimises 0.5 |w|^2 + C * sum of max(0, 1 - y (w.x + b)), with y = 1 or -1
and no penalty on b. Newton's method works on a hinge whose corner is rounded
over a width that shrinks until it makes no difference. The rows within the
corner and those beyond it give the next point, also for a smaller width. Each
step is one pass over the rows: tasks add up values and sums of these rows, and
the driver gets the totals, which depend on the number of features only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize

#: Widths of the rounded corner.
WIDTHS = tuple(10.0**-k for k in range(-1, 7))
#: Shares of a step whose values are found in the pass that tries the whole step. The last is the value before the step.
SHARES = np.append(0.5 ** np.arange(16), 0.0)
MAX_STEPS = 100


def fit_svm(
    train: DataFrame,
    features: Sequence[str | Column],
    target: Column,
    c: float = 1.0,
    expand: Callable[[np.ndarray], np.ndarray] = lambda x: x,
) -> tuple[np.ndarray, float]:
    """The weights and the intercept. ``target`` is 1 for the positive class and 0 for the other.

    ``features`` are number columns, or one array column of numbers. Rows with null or NaN are left out.
    ``expand`` maps a matrix of them to the features that are fitted. Each pass does so again, which
    takes less time and memory than storing and sending wide rows.
    """
    if len(features) > 1 or not train.select(features[0]).schema[0].dataType.typeName() == "array":
        x = F.array(*(F.col(f).cast("double") if isinstance(f, str) else f.cast("double") for f in features))
    else:
        x = F.col(features[0]) if isinstance(features[0], str) else features[0]
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v))
    rows = materialize(train.select(x.alias("x"), target.cast("double").alias("y")).where(usable))
    first = rows.select(F.size("x")).first()
    if first is None:
        raise ValueError("there are no usable training rows")
    size = expand(np.zeros((1, first[0]))).shape[1] + 1
    penalty = np.append(np.ones(size - 1), 0.0)

    def measure(point: np.ndarray, step: np.ndarray, width: float) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The objective after each share of the step; after the whole step, sums of the rows beyond and within the corner, and of the latter's squares."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(SHARES) + 2 * size + size * size)
            for batch in batches:
                if batch.num_rows:
                    a = np.column_stack([expand(batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)), np.ones(batch.num_rows)])
                    y = 2 * batch["y"].to_numpy() - 1
                    short = 1 - y[:, None] * ((a @ point)[:, None] + (a @ step)[:, None] * SHARES)
                    loss = np.where(short < width, np.maximum(short, 0) ** 2 / (2 * width), short - width / 2)
                    beyond, within = short[:, 0] >= width, (short[:, 0] > 0) & (short[:, 0] < width)
                    total += np.concatenate([loss.sum(0), y[beyond] @ a[beyond], y[within] @ a[within], (a[within].T @ a[within]).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

        parts = rows.mapInArrow(sums, "sums array<double>").select(Summarizer.sum(array_to_vector("sums")))
        values, beyond, within, squares = np.split(c * parts.first()[0].toArray(), len(SHARES) + size * np.arange(3))
        return values + 0.5 * ((point + SHARES[:, None] * step) ** 2 @ penalty), (beyond, within, squares.reshape(size, size))

    def least(sums: tuple[np.ndarray, np.ndarray, np.ndarray], width: float) -> np.ndarray:
        """Where the objective would be least if no row entered or left the corner."""
        beyond, within, squares = sums
        return np.linalg.solve(np.diag(penalty) + squares / width + 1e-10 * np.eye(size), beyond + within / width)

    still = point = np.zeros(size)
    sums, measured = measure(point, still, WIDTHS[0])[1], WIDTHS[0]
    for width in WIDTHS:
        for _ in range(MAX_STEPS):
            step = least(sums, width) - point
            if measured == width and step @ (penalty * step + sums[2] @ step / width) <= 1e-12:
                break
            values, moved = measure(point, step, width)
            best = int(np.argmin(values))
            if values[best] < values[-1] - 1e-12 * max(1.0, values[-1]):
                point = point + SHARES[best] * step
                sums = moved if best == 0 else measure(point, still, width)[1]
            elif measured != width:
                sums = measure(point, still, width)[1]
            else:
                break
            measured = width
    return point[:-1], float(point[-1])
