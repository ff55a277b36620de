"""Compare rows that share a cell, with crowded cells cut into parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_cells(placed: DataFrame, cell: list[str], member: str, part_rows: int) -> DataFrame:
    """Add the columns own, i and j: rows with equal cell, i and j are to be compared.

    A cell of up to ``part_rows`` rows is one part (i = j = 0). A larger cell is cut into parts by a
    hash of ``member``, and each row meets every part once: rows of parts i and j come together in
    group (i, j). There, own says which part a row belongs to. So no group exceeds about twice
    ``part_rows``, however crowded a cell is.
    """
    crowded = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_rows)
    parts = F.coalesce(F.ceil(F.col("_n") / part_rows), F.lit(1)).cast("int")
    return (
        placed.join(crowded, cell, "left")
        .withColumn("_parts", parts)
        .withColumn("own", F.pmod(F.hash(member), F.col("_parts")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("i", F.least("own", "_other"))
        .withColumn("j", F.greatest("own", "_other"))
        .drop("_n", "_parts", "_other")
    )
