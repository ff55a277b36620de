"""Classification scores: confusion cells, rates, precision/recall/F1, model ranking.

All of them are single aggregates per key over (label, prediction) rows; the
four confusion cells are conditional counts, so zero cells exist without a
join against a class grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import GREEN, RED, safe_div


def confusion_matrix(pred: DataFrame, keys: Sequence[str], label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Four rows per key: each (label, prediction) pair of Green and Red with its count (0 kept)."""
    lab, prd = F.col(label_col), F.col(pred_col)
    cells = [(a, b) for a in (GREEN, RED) for b in (GREEN, RED)]
    agg = pred.groupBy(*keys).agg(
        *[F.count_if((lab == F.lit(a)) & (prd == F.lit(b))).alias(f"_{a}_{b}") for a, b in cells]
    )
    stacked = F.array(
        *[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"_{a}_{b}").alias("n")) for a, b in cells]
    )
    return agg.select(*keys, F.explode(stacked).alias("c")).select(*keys, "c.label", "c.prediction", "c.n")


def classification_rates(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accuracy, error rate, TPR (Green recall) and TNR (Red recall); NULL on a zero denominator."""

    def cell(a, b):
        return F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("n")).otherwise(0))

    agg = confusion.groupBy(*keys).agg(
        cell(GREEN, GREEN).alias("gg"),
        cell(GREEN, RED).alias("gr"),
        cell(RED, GREEN).alias("rg"),
        cell(RED, RED).alias("rr"),
        F.sum("n").alias("total"),
    )
    acc = safe_div((F.col("gg") + F.col("rr")).cast("double"), F.col("total").cast("double"))
    return agg.select(
        *keys,
        acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("error_rate"),
        safe_div(F.col("gg").cast("double"), (F.col("gg") + F.col("gr")).cast("double")).alias("tpr"),
        safe_div(F.col("rr").cast("double"), (F.col("rr") + F.col("rg")).cast("double")).alias("tnr"),
    )


def precision_recall_f1(
    pred: DataFrame,
    keys: Sequence[str],
    positives: Sequence[str] = (GREEN, RED),
    label_col: str = "label",
    pred_col: str = "prediction",
) -> DataFrame:
    """Accuracy, precision, recall and F1 per key and positive class; 0 where a denominator is 0."""
    lab, prd = F.col(label_col), F.col(pred_col)
    agg = pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(lab == prd).alias("_correct"),
        *[F.count_if((lab == F.lit(c)) & (prd == F.lit(c))).alias(f"_tp_{c}") for c in positives],
        *[F.count_if(prd == F.lit(c)).alias(f"_pp_{c}") for c in positives],
        *[F.count_if(lab == F.lit(c)).alias(f"_ap_{c}") for c in positives],
    )
    per_class = F.array(
        *[
            F.struct(
                F.lit(c).alias("positive"),
                F.col(f"_tp_{c}").alias("tp"),
                F.col(f"_pp_{c}").alias("pp"),
                F.col(f"_ap_{c}").alias("ap"),
            )
            for c in positives
        ]
    )
    rows = agg.select(*keys, "_n", "_correct", F.explode(per_class).alias("c"))
    precision = F.coalesce(safe_div(F.col("c.tp").cast("double"), F.col("c.pp").cast("double")), F.lit(0.0))
    recall = F.coalesce(safe_div(F.col("c.tp").cast("double"), F.col("c.ap").cast("double")), F.lit(0.0))
    rows = rows.select(
        *keys,
        F.col("c.positive").alias("positive"),
        (F.col("_correct") / F.col("_n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.coalesce(safe_div(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return rows.withColumn("f1", f1)


def accuracy(pred: DataFrame, keys: Sequence[str], label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Share of rows with a non-NULL prediction equal to the label (any other value is wrong)."""
    scored = F.col(pred_col).isNotNull()
    return pred.groupBy(*keys).agg(
        F.count_if(scored).alias("n_scored"),
        safe_div(F.count_if(scored & (F.col(pred_col) == F.col(label_col))).cast("double"), F.count_if(scored).cast("double")).alias("accuracy"),
    )


def rank_by(df: DataFrame, partition: Sequence[str], metric: str, name: str = "rank", dense: bool = True) -> DataFrame:
    """Rank rows by ``metric`` descending within ``partition``; equal values share a rank; NULL stays unranked."""
    w = Window.partitionBy(*partition, F.col(metric).isNull()).orderBy(F.col(metric).desc())
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, F.when(F.col(metric).isNotNull(), fn.over(w)).cast("int"))


def best_rows(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    order_cols: Sequence[str],
    maximize: bool = True,
    ties: str = "first",
) -> DataFrame:
    """The best setting of a sweep per key: the first in ``order_cols`` order, or every tied one.

    NULL metrics never win. ``ties="all"`` keeps every row equal to the best value.
    """
    if ties not in ("first", "all"):
        raise ValueError("ties must be 'first' or 'all'")
    m = F.col(metric)
    rows = df.where(m.isNotNull())
    best = (F.max(m) if maximize else F.min(m)).over(Window.partitionBy(*keys))
    rows = rows.withColumn("_best", best).where(m == F.col("_best")).drop("_best")
    if ties == "all":
        return rows
    first = Window.partitionBy(*keys).orderBy(*order_cols)
    return rows.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")
