"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class at most, chosen by a hash of doc_id.

    Rows without a label are left out. There must be few distinct labels.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    keep = F.lit(False)
    for value, count in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (draw * count < per_class))
    return rows.where(keep)
