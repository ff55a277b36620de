"""k-means of weekly feature rows: pooled MLlib k-means and keyed Minkowski k-means.

Pooled (``mllib_models.fit_kmeans``): one MLlib ``KMeans`` over all tickers' rows; MLlib
runs the iterations as distributed aggregates, and the driver holds only the
k centroids.

Keyed (``minkowski_kmeans``): one k-means per key (a ticker) with a Minkowski
assignment of order p and a mean update, seeded by the key's first k rows.
Each key holds one year of weekly rows (at most 54), so the iterations of a
key run in one task as a grouped Pandas function: every key converges on its
own, within one Spark stage, and the number of tickers only adds tasks, not
driver round trips. Assigning new rows to the fitted centroids
(``assign_nearest``) is a join of the rows with one centroid array per key and
an ``array_min`` over (distance, cluster) structs, all JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.knn import DISTANCE_DECIMALS

TOLERANCE = 0.0001
MAX_ROUNDS = 500


def minkowski_kmeans(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int = 4,
    p_values: Sequence[float] = (2.0,),
    order_cols: Sequence[str] = ("year", "week_number"),
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Fit k-means per key and p; one row per (key, p, cluster).

    Seeds are the key's first k rows in ``order_cols`` order. Each round
    assigns every row to the nearest centroid by p-distance (lowest cluster id
    on ties), then moves each centroid to the mean of its members; an empty
    cluster keeps its centroid. The loop stops when, for every centroid, the
    signed sum over coordinates of 100 * (new - old) / old is at most the
    tolerance (a zero old coordinate adds 0), or after ``max_rounds`` rounds.
    ``inertia`` sums the squared p-distances of the last assignment to the
    final centroids. A key with fewer than k rows gets one cluster per row.

    Output columns: keys, ``p``, ``cluster``, ``centroid`` (array in feature
    order), ``n_members``, ``rounds``, ``inertia``.
    """
    keys = list(keys)
    features = list(features)
    order_cols = list(order_cols)
    p_values = [float(p) for p in p_values]
    schema = T.StructType(
        [T.StructField(k_, rows.schema[k_].dataType) for k_ in keys]
        + [
            T.StructField("p", T.DoubleType()),
            T.StructField("cluster", T.IntegerType()),
            T.StructField("centroid", T.ArrayType(T.DoubleType())),
            T.StructField("n_members", T.LongType()),
            T.StructField("rounds", T.IntegerType()),
            T.StructField("inertia", T.DoubleType()),
        ]
    )
    columns = [f.name for f in schema.fields]
    decimals = DISTANCE_DECIMALS
    n_clusters = int(k)

    # Only NumPy, pandas and local values are referenced below, so the
    # function ships by value and executors need no import of this package.
    def distances(x: np.ndarray, c: np.ndarray, p: float) -> np.ndarray:
        diff = np.abs(x[:, None, :] - c[None, :, :])
        if p == 1:
            d = diff.sum(axis=-1)
        elif p == 2:
            d = np.sqrt((diff * diff).sum(axis=-1))
        else:
            d = np.power(np.power(diff, p).sum(axis=-1), 1.0 / p)
        return d

    def fit_one(x: np.ndarray, p: float):
        m = min(n_clusters, len(x))
        cent = x[:m].copy()
        rounds = 0
        assign = np.zeros(len(x), dtype=np.int64)
        for _ in range(max_rounds):
            rounds += 1
            # argmin keeps the first (lowest id) of equal rounded distances.
            assign = np.argmin(np.round(distances(x, cent, p), decimals), axis=1)
            old = cent.copy()
            for j in range(m):
                members = x[assign == j]
                if len(members):
                    cent[j] = members.mean(axis=0)
            with np.errstate(divide="ignore", invalid="ignore"):
                change = np.where(old != 0, (cent - old) / old * 100.0, 0.0)
            if np.all(change.sum(axis=1) <= tolerance):
                break
        final = distances(x, cent, p)[np.arange(len(x)), assign]
        counts = np.bincount(assign, minlength=m)
        return cent, counts, rounds, float((final**2).sum())

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(order_cols, kind="mergesort")
        x = group[features].to_numpy(dtype=float)
        out = []
        for p in p_values:
            cent, counts, rounds, inertia = fit_one(x, p)
            for j in range(len(cent)):
                row = {c: group[c].iloc[0] for c in keys}
                row.update(
                    p=p,
                    cluster=j,
                    centroid=[float(v) for v in cent[j]],
                    n_members=int(counts[j]),
                    rounds=rounds,
                    inertia=inertia,
                )
                out.append(row)
        return pd.DataFrame(out, columns=columns)

    slim = rows.select(*keys, *order_cols, *[F.col(f).cast("double").alias(f) for f in features])
    return slim.groupBy(*keys).applyInPandas(fit, schema)


def p_distance(x: Sequence[Column], centroid: Column, p: Column) -> Column:
    """Minkowski distance of order ``p`` between feature columns and a centroid array.

    p = 1 and p = 2 use exact forms, rounded like the fitting side so that
    equal distances tie in both places.
    """
    diffs = [F.abs(c - centroid[i]) for i, c in enumerate(x)]
    l1 = sum(diffs, F.lit(0.0))
    l2 = F.sqrt(sum((d * d for d in diffs), F.lit(0.0)))
    lp = F.pow(sum((F.pow(d, p) for d in diffs), F.lit(0.0)), F.lit(1.0) / p)
    d = F.when(p == 1.0, l1).when(p == 2.0, l2).otherwise(lp)
    return F.round(d, DISTANCE_DECIMALS)


def assign_nearest(rows: DataFrame, centroids: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Add ``p`` and ``cluster``: the nearest fitted centroid of the row's key, per p.

    ``centroids`` holds one row per (keys, p, cluster) with a ``centroid``
    array. They are folded into one array per (keys, p) (k entries), joined on
    the keys, and the nearest is the smallest (distance, cluster) struct, so a
    tie goes to the lowest cluster id. Rows of keys without centroids drop out.
    """
    keys = list(keys)
    per_key = centroids.groupBy(*keys, "p").agg(
        F.collect_list(F.struct("cluster", "centroid")).alias("_centroids")
    )
    x = [F.col(f) for f in features]
    joined = rows.join(per_key, keys)
    scored = F.transform(
        F.col("_centroids"),
        lambda c: F.struct(p_distance(x, c["centroid"], F.col("p")).alias("d"), c["cluster"].alias("cluster")),
    )
    return joined.withColumn("cluster", F.array_min(scored)["cluster"]).drop("_centroids")


def total_sum_of_squares(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sum of squared distances to the pooled mean: the within-cluster cost at k = 1."""
    sums = [F.sum(F.col(f)).alias(f"s_{f}") for f in features]
    squares = [F.sum(F.col(f) * F.col(f)).alias(f"q_{f}") for f in features]
    agg = rows.agg(F.count(F.lit(1)).alias("n"), *sums, *squares)
    cost = sum(
        (F.col(f"q_{f}") - F.try_divide(F.col(f"s_{f}") * F.col(f"s_{f}"), F.col("n")) for f in features),
        F.lit(0.0),
    )
    return agg.select(F.lit(1).alias("k"), cost.alias("wcss"))
