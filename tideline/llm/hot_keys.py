"""Joins on keys that may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize

#: A key is hot if it has more than one in so many rows, so fewer keys than this can be hot.
HOT_KEYS = 1000


def hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys with more than one in ``HOT_KEYS`` of all rows: always few enough to broadcast.

    ``rows`` is read twice and should be stored.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return materialize(counts.where(F.col("_n") * HOT_KEYS > rows.count()).select(*keys))


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], hot: DataFrame | None = None) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row for each key.

    Rows with hot keys meet a broadcast copy of their entries, so they stay where they are. The
    others are shuffled, and none of their keys has more than a small share of them. Pass ``hot``
    if the hot keys are known.
    """
    hot = F.broadcast(hot_keys(rows, keys) if hot is None else hot)
    found = rows.join(F.broadcast(table.join(hot, keys, "left_semi")), keys)
    return found.unionByName(rows.join(hot, keys, "left_anti").join(table, keys))
