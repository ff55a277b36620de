"""Jobs from raw bars to labelled weeks and their backtests.

Each job takes the folder holding the input tables and returns a DataFrame.
Jobs that persist tables write them under ``job_dir`` (the shared
``spark.checkpoint.dir`` unless an explicit ``out_dir`` is given) and return
the rows read back, which also cuts the lineage.

Where a job takes ``**chosen``, these are ``tickers``, ``start`` and ``end`` as
in ``daily``. Without them a job covers all tickers and days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import clean_ticker, in_date_range
from tideline.operators import backtest as bt
from tideline.operators import features as ft
from tideline.session import job_dir, materialize, table_path
from tideline.sources import bars as src

TRAIN_YEAR = 2018
TEST_YEAR = 2019


def delivered_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_price_bars(spark, table_path(tables_dir, "price_bars"))


def current(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """The current bars, of ``tickers`` only if given."""
    bars = delivered_bars(spark, tables_dir)
    if tickers is not None:
        bars = bars.where(clean_ticker("ticker").isin([t.strip().upper() for t in tickers]))
    return src.current_bars(bars)


def daily(
    spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None, start: str | None = None, end: str | None = None
) -> DataFrame:
    """The daily table of ``tickers`` from ``start`` to ``end`` ('yyyy-MM-dd', both inclusive).

    The first day's return is still taken from the trading day before it.
    """
    days = ft.daily_table(current(spark, tables_dir, tickers))
    return days.where(in_date_range(start or "0001-01-01", end or "9999-12-31")) if start or end else days


def weekly(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return ft.weekly_features(daily(spark, tables_dir, **chosen))


def labelled(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return ft.weekly_labels(weekly(spark, tables_dir, **chosen))


def labelled_weeks(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    """The labelled weekly table, checkpointed into the shared folder.

    Jobs that read labelled weeks in several branches (train and test
    sides, several models, several strategies) start from this, so the chain
    from raw bars runs once per job and its lineage ends here.
    """
    return materialize(labelled(spark, tables_dir, **chosen))


# --- ingestion -----------------------------------------------------------------------------


def ingest_price_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-bar table (partitioned by ticker) and the quarantine; return the current bars."""
    return src.ingest(spark, table_path(tables_dir, "price_bars"), job_dir(spark, "ingest", out_dir, tables_dir))


def quarantine_bad_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every delivered row that breaks a validation rule, with the first rule broken."""
    return src.quarantine(spark, table_path(tables_dir, "price_bars"), job_dir(spark, "quarantine", out_dir, tables_dir))


def daily_price_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily table partitioned by ticker and return it."""
    path = f"{job_dir(spark, 'daily', out_dir, tables_dir)}/daily"
    write_daily(daily(spark, tables_dir), path)
    return read_daily(spark, path)


def write_daily(daily_rows: DataFrame, path: str) -> None:
    daily_rows.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(path)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    schema = daily_schema()
    return spark.read.schema(schema).parquet(path).select(*ft.DAILY_COLUMNS)


def daily_schema():
    from pyspark.sql import types as T

    types = {
        "ticker": T.StringType(),
        "trade_date": T.DateType(),
        "year": T.IntegerType(),
        "month": T.IntegerType(),
        "day": T.IntegerType(),
        "weekday": T.StringType(),
        "week_number": T.IntegerType(),
        "year_week": T.StringType(),
        "volume": T.LongType(),
    }
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in ft.DAILY_COLUMNS])


# --- weekly features and labels -----------------------------------------------------------


def weekly_features(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return weekly(spark, tables_dir, **chosen).select(*ft.WEEKLY_COLUMNS)


def yearly_feature_medians(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return ft.yearly_medians(weekly(spark, tables_dir, **chosen), exact=True)


def approx_yearly_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.yearly_medians(weekly(spark, tables_dir), exact=False)


def weekly_labels(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return labelled(spark, tables_dir, **chosen)


def label_counts(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return ft.label_counts(labelled(spark, tables_dir, **chosen))


def split_summary(spark: SparkSession, tables_dir: str, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR, **chosen) -> DataFrame:
    return ft.split_summary(labelled(spark, tables_dir, **chosen), train_year, test_year)


def standardize_features(spark: SparkSession, tables_dir: str, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR, **chosen) -> DataFrame:
    return ft.standardize_features(labelled(spark, tables_dir, **chosen), train_year, test_year)


# --- label strategies -----------------------------------------------------------------------


def _test_weeks(spark: SparkSession, tables_dir: str, year: int = TEST_YEAR, **chosen) -> DataFrame:
    return labelled_weeks(spark, tables_dir, **chosen).where(F.col("year") == year)


def label_equity_curve(spark: SparkSession, tables_dir: str, year: int = TEST_YEAR, **chosen) -> DataFrame:
    """Weekly balance of one year following true labels with the original code's timing."""
    curve = bt.label_equity(_test_weeks(spark, tables_dir, year, **chosen), ["ticker", "year"], timing="compat")
    return curve.select("ticker", "year", "week_number", "label", "balance")


def label_equity_weekly(spark: SparkSession, tables_dir: str, year: int = TEST_YEAR, **chosen) -> DataFrame:
    """Weekly balance of one year invested exactly in Green weeks."""
    curve = bt.label_equity(_test_weeks(spark, tables_dir, year, **chosen), ["ticker", "year"], timing="weekly")
    return curve.select("ticker", "year", "week_number", "label", "balance")


def buy_and_hold_curve(spark: SparkSession, tables_dir: str, year: int = TEST_YEAR, **chosen) -> DataFrame:
    weeks = weekly(spark, tables_dir, **chosen).where(F.col("year") == year)
    return bt.buy_and_hold(weeks, ["ticker", "year"]).select("ticker", "year", "week_number", "balance")


def equity_summary(spark: SparkSession, tables_dir: str, year: int = TEST_YEAR, **chosen) -> DataFrame:
    curves = bt.strategy_curves(_test_weeks(spark, tables_dir, year, **chosen), ["ticker", "year"])
    return bt.equity_summary(curves, ["ticker", "strategy"]).select(
        "ticker", "strategy", "max_balance", "min_balance", "final_balance", "max_week", "min_week"
    )


def label_vs_hold_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job from raw bars, persisting each stage: clean bars, daily table, labelled weeks, curves.

    Each stage is read back from its written table, so a lost executor
    recomputes from the last written stage instead of from the raw scan.
    """
    root = job_dir(spark, "label_vs_hold", out_dir, tables_dir)
    bars = delivered_bars(spark, tables_dir)
    src.write_current_bars(src.current_bars(bars), f"{root}/current_bars")
    cur = src.read_current_bars(spark, f"{root}/current_bars")
    write_daily(ft.daily_table(cur), f"{root}/daily")
    day = read_daily(spark, f"{root}/daily")
    lab = ft.weekly_labels(ft.weekly_features(day))
    lab.write.mode("overwrite").parquet(f"{root}/labelled_weeks")
    lab = spark.read.parquet(f"{root}/labelled_weeks")
    curves = bt.strategy_curves(lab.where(F.col("year") == TEST_YEAR), ["ticker", "year"])
    curves.write.mode("overwrite").parquet(f"{root}/equity_curves")
    curves = spark.read.parquet(f"{root}/equity_curves")
    return bt.equity_summary(curves, ["ticker", "strategy"]).select(
        "ticker", "strategy", "max_balance", "min_balance", "final_balance", "max_week", "min_week"
    )


def signal_lag_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2019 balance following the previous week's true label (no look-ahead), weekly timing."""
    rows = bt.lagged_labels(labelled(spark, tables_dir), TEST_YEAR)
    curve = bt.label_equity(rows, ["ticker", "year"], label_col="used_label", timing="weekly")
    return curve.select("ticker", "year", "week_number", "used_label", "balance")


def label_timing_comparison(spark: SparkSession, tables_dir: str, year: int = TEST_YEAR, **chosen) -> DataFrame:
    weeks = _test_weeks(spark, tables_dir, year, **chosen)
    compat = bt.final_balance(bt.label_equity(weeks, ["ticker"], timing="compat"), ["ticker"], "final_compat")
    weekly_ = bt.final_balance(bt.label_equity(weeks, ["ticker"], timing="weekly"), ["ticker"], "final_weekly")
    return compat.join(weekly_, "ticker").select(
        "ticker", "final_compat", "final_weekly", (F.col("final_compat") - F.col("final_weekly")).alias("diff")
    )


def all_years_label_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final balances per (ticker, year) for every year, each year starting from 100."""
    weeks = labelled(spark, tables_dir)
    keys = ["ticker", "year"]
    compat = bt.label_equity(weeks, keys, timing="compat").withColumnRenamed("balance", "b_compat")
    both = bt.label_equity(compat, keys, timing="weekly").withColumnRenamed("balance", "b_weekly")
    allb = bt.buy_and_hold(both, keys).withColumnRenamed("balance", "b_hold")
    return allb.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.max_by("b_compat", "week_number").alias("final_compat"),
        F.max_by("b_weekly", "week_number").alias("final_weekly"),
        F.max_by("b_hold", "week_number").alias("final_buy_hold"),
    )
