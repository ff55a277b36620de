"""Jobs on the labelled measurement table: cleaning, one-versus-rest recoding,
a seeded hold-out split, the per-species feature ablation and Shapley values."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import mllib_models as ml
from tideline.session import job_dir, materialize, table_path
from tideline.sources import measurements as ms

MAX_PARALLEL_FITS = 4


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.read_measurements(spark, table_path(tables_dir, "measurements"))


def load_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable samples with canonical species, one row per sample_id.

    Also writes how many rows were dropped by cause; ``measurement_drop_report`` returns that table.
    """
    measurement_drop_report(spark, tables_dir)
    return clean_measurements(spark, tables_dir)


def measurements_from_csv(spark: SparkSession, csv_path: str, set_aside: str | None = None) -> DataFrame:
    """Usable samples of headerless CSV files; records that can't be read are written to ``set_aside`` as text."""
    records = materialize(ms.read_measurements_csv(spark, csv_path))
    unreadable = F.col(ms.UNREADABLE).isNotNull()
    path = set_aside or f"{job_dir(spark, 'measurements_csv', tables_dir=csv_path)}/unreadable"
    records.where(unreadable).select(ms.UNREADABLE).write.mode("overwrite").parquet(path)
    return ms.clean_measurements(records.where(~unreadable))


def clean_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The samples that ``load_measurements`` returns, without the report."""
    return ms.clean_measurements(_raw(spark, tables_dir))


def measurement_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dropped by load_measurements, counted by cause and written to the job's folder."""
    path = f"{job_dir(spark, 'measurements', tables_dir=tables_dir)}/dropped"
    ms.drop_report(_raw(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def one_vs_rest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.one_vs_rest(clean_measurements(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return ms.holdout_split(clean_measurements(spark, tables_dir), seed)


def _one_vs_rest_halves(spark: SparkSession, tables_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Train and test rows for each species, with their measurements and the class ``_y``."""
    clean = clean_measurements(spark, tables_dir)
    rows = ms.one_vs_rest(clean).join(clean, "sample_id").withColumn("_test", ms.holdout_flag(seed))
    rows = materialize(rows.withColumn("_y", (F.col("target") == 1).cast("double")))
    return rows.where(~F.col("_test")), rows.where(F.col("_test"))


def one_vs_rest_ablation(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Per species, test accuracy of one-versus-rest logistic regression (C = 1, unscaled) with all
    four measurements and with each one dropped.

    The 3 x 5 fits are independent MLlib jobs over the same checkpointed
    rows, so a few run concurrently from a small thread pool (the number of
    fits is fixed by the species and features, not by the data).
    """
    train, test = _one_vs_rest_halves(spark, tables_dir, seed)
    variants = [("none", list(ms.MEASURES))] + [(m, [x for x in ms.MEASURES if x != m]) for m in ms.MEASURES]
    jobs = [(sp, dropped, feats) for sp in ms.SPECIES for dropped, feats in variants]

    def fit(job):
        sp, dropped, feats = job
        coefs, b = ml.fit_logistic(train.where(F.col("species_target") == sp), feats, F.col("_y"))
        return sp, dropped, feats, coefs, b

    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_FITS) as pool:
        fitted = list(pool.map(fit, jobs))
    parts = []
    for sp, dropped, feats, coefs, b in fitted:
        correct = (ml.linear_margin(feats, coefs, b) > 0) == (F.col("target") == 1)
        part = test.where(F.col("species_target") == sp).agg(F.avg(correct.cast("double")).alias("accuracy"))
        parts.append(part.select(F.lit(sp).alias("species_target"), F.lit(dropped).alias("dropped_feature"), "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    base = out.where(F.col("dropped_feature") == "none").select("species_target", F.col("accuracy").alias("_all"))
    return out.join(base, "species_target").select(
        "species_target", "dropped_feature", "accuracy", (F.col("_all") - F.col("accuracy")).alias("delta")
    )


def shapley_shares(accuracies: dict[frozenset[str], Column], features: Sequence[str]) -> dict[str, Column]:
    """Each feature's gain when it joins others, averaged over all orders of joining, from the accuracy of every subset."""
    n, shares = len(features), {}
    for feature in features:
        gains = [
            (accuracies[subset | {feature}] - accuracies[subset]) * (factorial(len(subset)) * factorial(n - 1 - len(subset)) / factorial(n))
            for subset in accuracies
            if feature not in subset
        ]
        shares[feature] = reduce(lambda a, b: a + b, gains)
    return shares


def shapley_values(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """How much of each species' test accuracy every measurement accounts for, alone or together with others.

    A one-versus-rest logistic regression is fitted for each species and subset of the measurements.
    Without any measurement, the prediction is the commoner training class.
    """
    train, test = _one_vs_rest_halves(spark, tables_dir, seed)
    subsets = [frozenset(x) for size in range(len(ms.MEASURES) + 1) for x in combinations(ms.MEASURES, size)]
    jobs = [(species, subset) for species in ms.SPECIES for subset in subsets if subset]

    def fit(job):
        species, subset = job
        features = [m for m in ms.MEASURES if m in subset]
        return ml.linear_margin(features, *ml.fit_logistic(train.where(F.col("species_target") == species), features, F.col("_y")))

    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_FITS) as pool:
        margins = dict(zip(jobs, pool.map(fit, jobs)))
    sums = dict(train.groupBy("species_target").agg(F.sum("target")).collect())
    parts = []
    for species in ms.SPECIES:
        margins[species, frozenset()] = F.lit(float(sums[species]))
        correct = {x: (margins[species, x] > 0) == (F.col("target") == 1) for x in subsets}
        names = {x: f"a{i}" for i, x in enumerate(subsets)}
        accuracies = test.where(F.col("species_target") == species).agg(*(F.avg(correct[x].cast("double")).alias(names[x]) for x in subsets))
        shares = shapley_shares({x: F.col(names[x]) for x in subsets}, ms.MEASURES)
        rows = F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), share.alias("shapley_value")) for f, share in shares.items())))
        parts.append(accuracies.select(F.lit(species).alias("species_target"), rows, F.col(names[subsets[-1]]).alias("accuracy_all"), F.col(names[subsets[0]]).alias("accuracy_none")))
    return reduce(DataFrame.unionByName, parts)
