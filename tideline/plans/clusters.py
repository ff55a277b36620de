"""Clustering jobs on scaled weekly features: pooled k-means, its elbow table,
keyed Minkowski k-means, cluster sizes in original units and cluster purity.

Training rows are each ticker's 2018 weeks, z-scored with that ticker's 2018
mean and population deviation; the 2019 weeks are scored with the same
statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import GREEN, round_half_even
from tideline.operators import features as ft
from tideline.operators import kmeans as km
from tideline.operators import mllib_models as ml
from tideline.plans.classify import RAW, WEEK, Z, scaled
from tideline.plans.weekly import TRAIN_YEAR, labelled_weeks

POOLED_K = 4
POOLED_SEED = 677
POOLED_MAX_ITER = 300
ELBOW_K = tuple(range(1, 9))
MINKOWSKI_K = 4
MINKOWSKI_P = (1.0, 1.5, 2.0)


def kmeans_weeks(spark: SparkSession, tables_dir: str, k: int = POOLED_K, seed: int = POOLED_SEED) -> DataFrame:
    """Euclidean k-means fitted on all tickers' scaled 2018 weeks; every 2018 and 2019 week gets a cluster."""
    z = scaled(spark, tables_dir)
    model = ml.fit_kmeans(z.where(F.col("split") == "train"), list(Z), k, seed=seed, max_iter=POOLED_MAX_ITER)
    scored = model.transform(ml.assemble(z, list(Z)))
    return scored.select(*WEEK, "split", *Z, "label", F.col("prediction").cast("int").alias("cluster"))


def kmeans_elbow(spark: SparkSession, tables_dir: str, k_values=ELBOW_K, seed: int = POOLED_SEED) -> DataFrame:
    """Within-cluster sum of squares of pooled k-means on scaled 2018 weeks for each k.

    k = 1 is the total sum of squares around the mean (MLlib needs k > 1).
    The training rows are checkpointed once and read by every fit.
    """
    train = scaled(spark, tables_dir).where(F.col("split") == "train").select(*Z)
    costs = []
    for k in k_values:
        if k == 1:
            cost = km.total_sum_of_squares(train, list(Z)).first()["wcss"]
        else:
            cost = ml.fit_kmeans(train, list(Z), k, seed=seed, max_iter=POOLED_MAX_ITER).summary.trainingCost
        costs.append((int(k), float(cost)))
    return spark.createDataFrame(costs, "k int, wcss double")


def minkowski_centroids(z: DataFrame, k: int = MINKOWSKI_K, p_values=MINKOWSKI_P) -> DataFrame:
    return km.minkowski_kmeans(z.where(F.col("split") == "train"), ["ticker"], list(Z), k, p_values)


def kmeans_minkowski(spark: SparkSession, tables_dir: str, k: int = MINKOWSKI_K, p_values=MINKOWSKI_P) -> DataFrame:
    """Per ticker and p: centroids, members, rounds and inertia of Minkowski k-means on scaled 2018 weeks."""
    return minkowski_centroids(scaled(spark, tables_dir), k, p_values).select(
        "ticker", "p", "cluster", "centroid", "n_members", "rounds", "inertia"
    )


def training_stats(weeks: DataFrame, train_year: int = TRAIN_YEAR) -> DataFrame:
    """Per ticker 2018 mean and population deviation of each feature (a zero deviation becomes 1)."""
    aggs = []
    for f in RAW:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.stddev_pop(f).alias(f"dev_{f}")]
    stats = weeks.where(F.col("year") == train_year).groupBy("ticker").agg(*aggs)
    for f in RAW:
        stats = stats.withColumn(f"dev_{f}", F.when(F.col(f"dev_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"dev_{f}")))
    return stats


def cluster_summary(spark: SparkSession, tables_dir: str, k: int = MINKOWSKI_K) -> DataFrame:
    """Per ticker and cluster (p = 2): number of 2018 weeks and the centroid in original units at 3 dp."""
    weeks = labelled_weeks(spark, tables_dir)
    z = ft.standardize_features(weeks)
    cent = minkowski_centroids(z, k, (2.0,))
    stats = training_stats(weeks)
    orig = F.array(
        *[
            round_half_even(F.col("centroid")[i] * F.col(f"dev_{f}") + F.col(f"mean_{f}"), 3)
            for i, f in enumerate(RAW)
        ]
    )
    return cent.join(stats, "ticker").select("ticker", "cluster", "n_members", orig.alias("centroid_orig"))


def cluster_purity(spark: SparkSession, tables_dir: str, k: int = MINKOWSKI_K, p_values=MINKOWSKI_P) -> DataFrame:
    """Green and Red shares of the 2019 weeks assigned to each Minkowski k-means cluster.

    Clusters that receive no 2019 week are kept with zero counts and shares.
    """
    z = scaled(spark, tables_dir)
    cent = minkowski_centroids(z, k, p_values).select("ticker", "p", "cluster", "centroid")
    test = z.where(F.col("split") == "test").select("ticker", "year", "week_number", *Z, "label")
    assigned = km.assign_nearest(test, cent, ["ticker"], list(Z))
    counts = assigned.groupBy("ticker", "p", "cluster").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label") == GREEN).alias("_g")
    )
    rows = cent.join(counts, ["ticker", "p", "cluster"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    g = F.coalesce(F.col("_g"), F.lit(0)).cast("long")
    green_pct = F.when(n > 0, round_half_even(F.lit(100.0) * g / n, 2)).otherwise(F.lit(0.0))
    red_pct = F.when(n > 0, round_half_even(F.lit(100.0) * (n - g) / n, 2)).otherwise(F.lit(0.0))
    pure = (n > 0) & ((g == n) | (g == 0))
    return rows.select(
        "ticker",
        "p",
        "cluster",
        "centroid",
        n.alias("n_weeks"),
        green_pct.alias("green_pct"),
        red_pct.alias("red_pct"),
        pure.alias("pure"),
    )
