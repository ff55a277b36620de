"""Weekly returns measured against the benchmark series.

The benchmark (``BMK00``) is one ticker of the weekly table, so its rows are
bounded by the calendar (one per week of the span, a few hundred), whatever
the number of tickers; that bound is what allows broadcasting it to every
task instead of shuffling the weekly table on (year, week).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.weekly import weekly
from tideline.session import materialize

BENCHMARK = "BMK00"


def excess_weekly_returns(spark: SparkSession, tables_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Per ticker and week: mean daily return, the benchmark's in the same week, and the excess.

    ``beat`` is true when the ticker's mean return is above the benchmark's.
    Weeks in which the benchmark has no row, and the benchmark itself, are left out.
    """
    # Both sides of the join come from one checkpoint, so the raw bars are read once.
    weeks = materialize(weekly(spark, tables_dir))
    bench = weeks.where(F.col("ticker") == benchmark).select(
        "year", "week_number", F.col("mean_return").alias("bench_mean_return")
    )
    rows = weeks.where(F.col("ticker") != benchmark).join(F.broadcast(bench), ["year", "week_number"])
    excess = F.col("mean_return") - F.col("bench_mean_return")
    return rows.select(
        "ticker",
        "year",
        "week_number",
        "mean_return",
        "bench_mean_return",
        excess.alias("excess_return"),
        (excess > 0).alias("beat"),
    )
