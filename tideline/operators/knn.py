"""Exact k-nearest-neighbour classification per key (Minkowski distance of order p).

The neighbour search runs per key (a ticker, or a ticker and a test year) as
a co-grouped Pandas function: both the training and the query rows of one key
arrive in the same task, the distance matrix is computed with NumPy, and only
the k nearest training rows of each query leave the task, as
``(query, p, rank, neighbour label)`` rows. No pair of rows is ever
materialised as a DataFrame row. A key holds one year of weekly rows (at
most 54 on each side), so a task's memory is bounded by the calendar,
whatever the number of tickers.

Voting, tie rules, accuracy and the (p, k) sweep are then plain window and
aggregate expressions over those neighbour rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.columns import GREEN, RED

# Distances are rounded to this many decimals before ranking, so that
# mathematically equal distances tie in every engine.
DISTANCE_DECIMALS = 9


def neighbor_ranks(
    train: DataFrame,
    query: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    p_values: Sequence[float],
    k_max: int,
    id_cols: Sequence[str] = ("year", "week_number"),
    label_col: str = "label",
) -> DataFrame:
    """The ``k_max`` nearest training rows of every query row, per key and p.

    Neighbours are ordered by (distance, training id columns). Output columns:
    keys, ``p``, the query's id columns, ``rank`` (1-based), ``nb_label`` and
    ``n_train`` (the number of training rows of the key).
    """
    keys = list(keys)
    features = list(features)
    id_cols = list(id_cols)
    p_values = [float(p) for p in p_values]
    key_fields = [train.schema[k] for k in keys]
    id_fields = [query.schema[c] for c in id_cols]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("p", T.DoubleType())]
        + [T.StructField(f.name, f.dataType) for f in id_fields]
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("nb_label", T.StringType()),
            T.StructField("n_train", T.IntegerType()),
        ]
    )
    columns = [f.name for f in schema.fields]
    decimals = DISTANCE_DECIMALS

    # The task-side function refers only to NumPy, pandas and local values, so it
    # is shipped by value and needs no import of this package on executors.
    def distances(q: np.ndarray, x: np.ndarray, p: float) -> np.ndarray:
        diff = np.abs(q[:, None, :] - x[None, :, :])
        if p == 1:
            d = diff.sum(axis=-1)
        elif p == 2:
            d = np.sqrt((diff * diff).sum(axis=-1))
        else:
            d = np.power(np.power(diff, p).sum(axis=-1), 1.0 / p)
        return np.round(d, decimals)

    def search(tr: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if tr.empty or q.empty:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in columns})
        tr = tr.sort_values(id_cols, kind="mergesort").reset_index(drop=True)
        x = tr[features].to_numpy(dtype=float)
        qv = q[features].to_numpy(dtype=float)
        labels = tr[label_col].to_numpy(dtype=object)
        m = len(tr)
        k = min(k_max, m)
        parts = []
        for p in p_values:
            d = distances(qv, x, p)
            # Stable sort keeps training rows in id order among equal distances.
            order = np.argsort(d, axis=1, kind="stable")[:, :k]
            part = {c: np.repeat(q[c].to_numpy(), k) for c in id_cols}
            for kc in keys:
                part[kc] = np.repeat(q[kc].to_numpy(), k)
            part["p"] = np.full(len(q) * k, p)
            part["rank"] = np.tile(np.arange(1, k + 1, dtype=np.int32), len(q))
            part["nb_label"] = labels[order.reshape(-1)]
            part["n_train"] = np.full(len(q) * k, m, dtype=np.int32)
            parts.append(pd.DataFrame(part))
        return pd.concat(parts, ignore_index=True)[columns]

    # Fresh aliases on both sides: when train and query come from one plan, the
    # co-group would otherwise see shared attributes and prune the query side.
    tr = train.select(*[F.col(c).alias(c) for c in [*keys, *id_cols, *features, label_col]])
    qr = query.select(*[F.col(c).alias(c) for c in [*keys, *id_cols, *features]])
    return tr.groupBy(*keys).cogroup(qr.groupBy(*keys)).applyInPandas(search, schema)


def vote(
    neighbors: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int],
    tie: str = "alphabetical",
    id_cols: Sequence[str] = ("year", "week_number"),
) -> DataFrame:
    """Majority vote of the k nearest neighbours for every k in ``k_values``.

    With fewer training rows than k, all of them vote. ``tie="alphabetical"``
    gives a tied vote to Green; ``tie="nearest"`` gives it to the tied class
    whose first neighbour comes earlier in distance order.
    """
    if tie not in ("alphabetical", "nearest"):
        raise ValueError("tie must be 'alphabetical' or 'nearest'")
    part = [*keys, "p", *id_cols]
    running = Window.partitionBy(*part).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    green = F.col("nb_label") == F.lit(GREEN)
    rows = (
        neighbors.withColumn("_g", F.sum(green.cast("int")).over(running))
        .withColumn("_first_g", F.min(F.when(green, F.col("rank"))).over(running))
        .withColumn("_first_r", F.min(F.when(~green, F.col("rank"))).over(running))
    )
    grid = F.array(*[F.lit(int(k)) for k in k_values])
    rows = rows.withColumn("k", F.explode(F.filter(grid, lambda k: F.least(k, F.col("n_train")) == F.col("rank"))))
    g = F.col("_g")
    r = F.col("rank") - g
    if tie == "alphabetical":
        tied = F.lit(GREEN)
    else:
        tied = F.when(F.coalesce(F.col("_first_g"), F.lit(1 << 30)) < F.coalesce(F.col("_first_r"), F.lit(1 << 30)), F.lit(GREEN)).otherwise(F.lit(RED))
    prediction = F.when(g > r, F.lit(GREEN)).when(g < r, F.lit(RED)).otherwise(tied)
    return rows.select(*keys, "p", F.col("k").cast("int").alias("k"), *id_cols, prediction.alias("prediction"))


def knn_predict(
    train: DataFrame,
    query: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k_values: Sequence[int] = (3,),
    p_values: Sequence[float] = (2.0,),
    tie: str = "alphabetical",
    id_cols: Sequence[str] = ("year", "week_number"),
) -> DataFrame:
    """Predicted label of every query row, per key, p and k."""
    nb = neighbor_ranks(train, query, keys, features, p_values, max(k_values), id_cols)
    return vote(nb, keys, k_values, tie, id_cols)
