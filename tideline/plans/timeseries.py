"""Time-series jobs: rolling line forecasts and long/short trading, rolling polynomial
direction labels, and the monthly change-of-trend test.

All windows are partitioned by ticker (and year, month or window size), so a
partition is bounded by the trading calendar; the W and degree sweeps expand
rows by a fixed grid rather than rerunning the job per setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.columns import minmax_scale, round_half_even
from tideline.operators import backtest as bt
from tideline.operators import features as ft
from tideline.operators import forecast as fc
from tideline.operators import trend as tr
from tideline.plans.classify import knn_accuracies
from tideline.plans.weekly import TEST_YEAR, TRAIN_YEAR, daily, labelled_weeks
from tideline.session import materialize, table_path
from tideline.sources import bars as src

DEFAULT_WINDOW = 10
KEYS = ["ticker", "year", "window"]


def _forecasts(spark: SparkSession, tables_dir: str, windows=(DEFAULT_WINDOW,)) -> DataFrame:
    return fc.rolling_ols(daily(spark, tables_dir), windows)


def rolling_ols_forecast(spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Per ticker and day, the next-day close forecast of a line through the last W closes."""
    return _forecasts(spark, tables_dir, (window,)).select(
        "ticker", "year", "window", "trade_date", "last_close", "forecast", "signal"
    )


def rolling_r2(spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    return fc.rolling_r2(_forecasts(spark, tables_dir, (window,)))


def long_short_positions(spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    pos = fc.positions(_forecasts(spark, tables_dir, (window,)))
    return pos.select("ticker", "year", "window", "trade_date", "signal", "position", "position_text")


def trade_ledger(spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    return fc.trade_ledger(fc.positions(_forecasts(spark, tables_dir, (window,))))


def trade_stats(spark: SparkSession, tables_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    return fc.trade_stats(fc.positions(_forecasts(spark, tables_dir, (window,))))


def ols_window_sweep(spark: SparkSession, tables_dir: str, windows=fc.OLS_WINDOWS) -> DataFrame:
    """Mean P/L per trade for every W on 2018; the first best W applied to 2018 and 2019.

    Each year's windows start on its first day (no warm-up from the year before).
    """
    day = daily(spark, tables_dir).where(F.col("year").isin(TRAIN_YEAR, TEST_YEAR))
    # Counting the delivered bars reads no column of them, and there are at least as many as days.
    delivered = src.read_price_bars(spark, table_path(tables_dir, "price_bars")).count()
    day = fc.dealt(day.select("ticker", "year", "trade_date", "adj_close"), len(windows), delivered)
    stats = fc.trade_stats(fc.positions(fc.rolling_ols(day, windows)))
    scored = (F.col("year") == TRAIN_YEAR) & F.col("avg_pl").isNotNull()
    first = lambda order: F.min_by("window", F.when(scored, F.struct(order, "window"))).over(Window.partitionBy("ticker"))
    out = stats.withColumn("best_window", first(-F.col("avg_pl"))).withColumn("worst_window", first(F.col("avg_pl")))
    return out.where(F.col("window") == F.col("best_window")).select(
        "ticker", "year", "best_window", "worst_window", "avg_pl", "long_count", "short_count"
    )


# --- rolling polynomial ----------------------------------------------------------------------------


def _poly_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled weeks, in enough tasks for the rows that all degrees and windows make of them."""
    return fc.dealt(labelled_weeks(spark, tables_dir), len(fc.POLY_DEGREES) * len(fc.POLY_WINDOWS))


def rolling_poly_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (degree, W) forecast of each week's close from the previous W weeks, across years."""
    out = fc.rolling_poly(_poly_weeks(spark, tables_dir))
    return out.select("ticker", "degree", "window", "year", "week_number", "forecast", "prev_close")


def poly_direction_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fc.direction_labels(fc.rolling_poly(_poly_weeks(spark, tables_dir)))
    return out.select("ticker", "degree", "window", "year", "week_number", "label", "prediction")


def _poly_sweep(lab: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sweep table, 2019 predictions with warm-up) for the degree and window grid."""
    train_rows = fc.direction_labels(fc.rolling_poly(lab.where(F.col("year") == TRAIN_YEAR)))
    test_rows = fc.direction_labels(fc.rolling_poly(lab.where(F.col("year").isin(TRAIN_YEAR, TEST_YEAR)))).where(
        F.col("year") == TEST_YEAR
    )
    keys = ["ticker", "degree", "window"]

    def acc(df: DataFrame, name: str) -> DataFrame:
        scored = F.col("prediction").isNotNull()
        return df.groupBy(*keys).agg(
            F.try_divide(F.count_if(scored & (F.col("prediction") == F.col("label"))), F.count_if(scored)).alias(name)
        )

    tr_acc = acc(train_rows, "train_accuracy")
    # A window with no scored week has no accuracy and never wins.
    ranked = F.when(F.col("train_accuracy").isNotNull(), F.struct(-F.col("train_accuracy"), F.col("window")))
    best = F.min_by("window", ranked).over(Window.partitionBy("ticker", "degree"))
    tr_acc = tr_acc.withColumn("best_window", best).withColumn("best", F.coalesce(F.col("window") == F.col("best_window"), F.lit(False)))
    te_acc = acc(test_rows, "_test")
    sweep = tr_acc.join(te_acc, keys, "left").select(
        *keys, "train_accuracy", "best", F.when(F.col("best"), F.col("_test")).alias("test_accuracy"), "best_window"
    )
    return sweep, test_rows


def poly_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training accuracy per (degree, W) on 2018; the first best W per degree scored on 2019 with warm-up."""
    sweep, _ = _poly_sweep(_poly_weeks(spark, tables_dir))
    return sweep.select("ticker", "degree", "window", "train_accuracy", "best", "test_accuracy")


def poly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """$100 in 2019 following each degree's best-window direction labels, with true-label and hold finals."""
    lab = _poly_weeks(spark, tables_dir)
    sweep, test_rows = _poly_sweep(lab)
    best = sweep.where(F.col("best")).select("ticker", "degree", "window", "best_window")
    weeks = lab.where(F.col("year") == TEST_YEAR)
    rows = test_rows.join(best, ["ticker", "degree", "window"]).select("ticker", "degree", "best_window", "year", "week_number", "prediction")
    rows = rows.join(weeks.select("ticker", "year", "week_number", "open", "adj_close"), ["ticker", "year", "week_number"])
    curve = bt.label_equity(rows, ["ticker", "degree"], label_col="prediction")
    finals = curve.groupBy("ticker", "degree").agg(
        F.first("best_window").alias("best_window"), F.max_by("balance", "week_number").alias("final_balance")
    )
    true_final = bt.final_balance(bt.label_equity(weeks, ["ticker"]), ["ticker"], "true_label_final")
    hold_final = bt.final_balance(bt.buy_and_hold(weeks, ["ticker"]), ["ticker"], "buy_hold_final")
    return finals.join(true_final, "ticker").join(hold_final, "ticker").select(
        "ticker", "degree", "best_window", "final_balance", "true_label_final", "buy_hold_final"
    )


def sweep_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parameter sweep averaged over all tickers and rescaled to 0-800 within the sweep.

    The kNN and polynomial sweeps are measured by training error (low is good), the line
    forecasts by mean profit per trade (high is good).
    """
    days = materialize(daily(spark, tables_dir))
    lab = materialize(ft.weekly_labels(ft.weekly_features(days)))
    neighbours = knn_accuracies(ft.standardize_features(lab, TRAIN_YEAR, TEST_YEAR))
    polynomials, _ = _poly_sweep(fc.dealt(lab, len(fc.POLY_DEGREES) * len(fc.POLY_WINDOWS)))
    train_days = fc.dealt(days.where(F.col("year") == TRAIN_YEAR), len(fc.OLS_WINDOWS))
    lines = fc.trade_stats(fc.positions(fc.rolling_ols(train_days, fc.OLS_WINDOWS)))

    def averaged(rows: DataFrame, sweep: str, size: str, shape: Column, metric: Column) -> DataFrame:
        setting = [F.lit(sweep).alias("sweep"), F.col(size).cast("int").alias("size"), shape.cast("double").alias("shape")]
        return rows.groupBy(*setting).agg(F.count(metric).alias("n_tickers"), round_half_even(F.avg(metric), 9).alias("mean_metric"))

    settings = (
        averaged(neighbours, "knn", "k", F.col("p"), 1 - F.col("train_accuracy"))
        .unionByName(averaged(polynomials, "poly", "window", F.col("degree"), 1 - F.col("train_accuracy")))
        .unionByName(averaged(lines, "ols", "window", F.lit(1), F.col("avg_pl")))
        .where(F.col("n_tickers") > 0)
    )
    return settings.withColumn("scaled", minmax_scale("mean_metric", 0, 800, Window.partitionBy("sweep")))


# --- change of trend -------------------------------------------------------------------------------


def trend_break_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.trend_break_search(daily(spark, tables_dir))


def trend_f_test(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Monthly F-test for a change of trend per ticker, from raw bars."""
    return tr.trend_f_test(tr.trend_break_search(daily(spark, tables_dir)), alpha=alpha)


