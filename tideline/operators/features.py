"""Daily table, weekly features, yearly medians and Green/Red week labels.

Partitioning plan: the current bars come out of a shuffle on
(ticker, trade_date); the return window repartitions them on ticker once, and
every later step (weekly aggregate, (ticker, year) median window, label)
groups by keys that start with ticker, so Spark reuses that partitioning and
adds no further exchange. A ticker holds at most one row per trading day, so
each window partition is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import GREEN, RED, round_half_even, safe_div, sunday_week, year_week_text

DAILY_COLUMNS = (
    "ticker",
    "trade_date",
    "year",
    "month",
    "day",
    "weekday",
    "week_number",
    "year_week",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "return_pct",
)

WEEKLY_COLUMNS = ("ticker", "year", "week_number", "mean_return", "volatility", "open", "adj_close", "n_days")
LABELLED_COLUMNS = ("ticker", "year", "week_number", "mean_return", "volatility", "open", "adj_close", "label")
FEATURES = ("mean_return", "volatility")


def daily_table(current: DataFrame) -> DataFrame:
    """Calendar fields, Sunday-first weeks, rounded prices and percent return.

    The return is taken on unrounded adjusted closes over the ticker's whole
    history (so a later date filter still sees a real first return), then
    rounded to 3 dp; prices are rounded to 2 dp afterwards.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("adj_close").over(w)
    raw_return = F.coalesce(F.lit(100.0) * (F.col("adj_close") / prev - F.lit(1.0)), F.lit(0.0))
    d = F.col("trade_date")
    out = current.select(
        "ticker",
        "trade_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("weekday"),
        sunday_week(d).alias("week_number"),
        *[round_half_even(c, 2).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        "volume",
        round_half_even(raw_return, 3).alias("return_pct"),
    )
    return out.withColumn("year_week", year_week_text("year", "week_number")).select(*DAILY_COLUMNS)


def weekly_features(daily: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Mean and sample deviation of daily returns per Sunday-first week, with first open and last close.

    Returns carry 3 dp, so they are summed as integer thousandths: the sums
    are exact, and the mean and deviation do not depend on the order in which
    partial aggregates are merged. A one-day week has volatility 0.
    """
    k = F.rint(F.col("return_pct") * F.lit(1000.0)).cast("long")
    grouped = daily.groupBy(*keys, "year", "week_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(k).alias("s1"),
        F.sum(k * k).alias("s2"),
        F.min_by("open", "trade_date").alias("open"),
        F.max_by("adj_close", "trade_date").alias("adj_close"),
    )
    n = F.col("n")
    var_num = (n * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    vol = F.when(n > 1, F.sqrt(var_num / (n * (n - F.lit(1))).cast("double")) / F.lit(1000.0)).otherwise(F.lit(0.0))
    return grouped.select(
        *keys,
        "year",
        "week_number",
        (F.col("s1").cast("double") / n.cast("double") / F.lit(1000.0)).alias("mean_return"),
        vol.alias("volatility"),
        "open",
        "adj_close",
        n.cast("int").alias("n_days"),
    )


def return_quantiles(daily: DataFrame, quantiles: Sequence[float] = (0.05, 0.5, 0.95), accuracy: int = 1000) -> DataFrame:
    """Number of daily returns per ticker, and approximately their low, median and high quantile.

    A ticker's first day has no return. Each quantile is one of the returns, with a rank that is off by
    at most n_days / ``accuracy``, from a summary of bounded size.
    """
    first = F.lag("trade_date").over(Window.partitionBy("ticker").orderBy("trade_date")).isNull()
    found = daily.withColumn("_first", first).where(~F.col("_first")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"), F.percentile_approx("return_pct", list(quantiles), accuracy).alias("q")
    )
    return found.select("ticker", "n_days", *(F.col("q")[i].alias(f"{name}_return") for i, name in enumerate(("low", "median", "high"))))


def yearly_medians(weekly: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Median weekly mean return and volatility per (ticker, year).

    ``exact`` uses the interpolated ``percentile``; otherwise ``percentile_approx``
    (bounded memory per group; rank error at most n / accuracy).
    """
    if exact:
        med_r = F.percentile("mean_return", 0.5)
        med_v = F.percentile("volatility", 0.5)
    else:
        med_r = F.percentile_approx("mean_return", 0.5, accuracy)
        med_v = F.percentile_approx("volatility", 0.5, accuracy)
    return weekly.groupBy("ticker", "year").agg(
        med_r.alias("median_return"),
        med_v.alias("median_volatility"),
        F.count(F.lit(1)).cast("int").alias("n_weeks"),
    )


def weekly_labels(weekly: DataFrame) -> DataFrame:
    """Green when mean return >= the ticker-year median and volatility <= its median; else Red.

    The medians are window aggregates over the very rows being labelled, so a
    week whose value is the median compares equal to it.
    """
    w = Window.partitionBy("ticker", "year")
    med_r = F.percentile("mean_return", 0.5).over(w)
    med_v = F.percentile("volatility", 0.5).over(w)
    green = (F.col("mean_return") >= med_r) & (F.col("volatility") <= med_v)
    return weekly.withColumn("label", F.when(green, F.lit(GREEN)).otherwise(F.lit(RED))).select(*LABELLED_COLUMNS)


def label_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("ticker", "year", "label").agg(F.count(F.lit(1)).alias("n_weeks"))


def _share_text(n: F.Column, pct: F.Column) -> F.Column:
    """'1,234(56.78%)': thousands commas, share at 2 dp (half to even)."""
    return F.concat(
        F.format_number(n, 0), F.lit("("), F.format_string("%.2f", round_half_even(pct, 2)), F.lit("%)")
    )


def split_summary(labelled: DataFrame, train_year: int = 2018, test_year: int = 2019) -> DataFrame:
    """Training, Testing and Total rows per ticker: week share and Green/Red shares."""
    rows = labelled.where(F.col("year").isin(train_year, test_year))
    is_train = F.col("year") == train_year
    is_green = F.col("label") == GREEN
    agg = rows.groupBy("ticker").agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.count_if(is_train & is_green).alias("g_train"),
        F.count_if(~is_train & is_green).alias("g_test"),
    )
    total = F.col("n_train") + F.col("n_test")
    g_total = F.col("g_train") + F.col("g_test")
    parts = F.array(
        F.struct(F.lit("Training").alias("split"), F.col("n_train").alias("n"), F.col("g_train").alias("g")),
        F.struct(F.lit("Testing").alias("split"), F.col("n_test").alias("n"), F.col("g_test").alias("g")),
        F.struct(F.lit("Total").alias("split"), total.alias("n"), g_total.alias("g")),
    )
    exploded = agg.select("ticker", total.alias("total"), F.explode(parts).alias("r")).select(
        "ticker", "total", "r.split", F.col("r.n").alias("n_weeks"), F.col("r.g").alias("green")
    )
    n = F.col("n_weeks")
    red = n - F.col("green")
    week_pct = F.lit(100.0) * n / F.col("total")
    green_pct = F.when(n > 0, F.lit(100.0) * F.col("green") / n)
    red_pct = F.when(n > 0, F.lit(100.0) * red / n)
    return exploded.select(
        "ticker",
        "split",
        n.alias("n_weeks"),
        week_pct.alias("week_pct"),
        green_pct.alias("green_pct"),
        red_pct.alias("red_pct"),
        _share_text(n, week_pct).alias("weeks_text"),
        _share_text(F.col("green"), green_pct).alias("green_text"),
        _share_text(red, red_pct).alias("red_text"),
    )


def standardize(
    rows: DataFrame,
    keys: Sequence[str],
    is_train: F.Column,
    features: Sequence[str] = FEATURES,
    prefix: str = "z_",
    keep_stats: bool = False,
) -> DataFrame:
    """Z-score features within each key using the training rows' mean and population deviation.

    A zero deviation becomes 1. Keys without any training row are dropped. The
    statistics are window aggregates over the key, so no join is needed.
    """
    w = Window.partitionBy(*keys)
    out = rows.withColumn("_train", is_train).withColumn("_n_train", F.count_if("_train").over(w))
    out = out.where(F.col("_n_train") > 0)
    for f in features:
        x_train = F.when(F.col("_train"), F.col(f))
        mean = F.avg(x_train).over(w)
        dev = F.stddev_pop(x_train).over(w)
        out = out.withColumn(f"_mean_{f}", mean).withColumn(f"_dev_{f}", F.when(dev == 0, F.lit(1.0)).otherwise(dev))
        out = out.withColumn(f"{prefix}{f}", (F.col(f) - F.col(f"_mean_{f}")) / F.col(f"_dev_{f}"))
    drop = ["_train", "_n_train"]
    if not keep_stats:
        drop += [f"_mean_{f}" for f in features] + [f"_dev_{f}" for f in features]
    return out.drop(*drop)


def standardize_features(labelled: DataFrame, train_year: int = 2018, test_year: int = 2019) -> DataFrame:
    """Per ticker z-scores with the training-year statistics, for train and test weeks."""
    rows = labelled.where(F.col("year").isin(train_year, test_year))
    z = standardize(rows, ["ticker"], F.col("year") == train_year)
    return z.select(
        "ticker",
        "year",
        "week_number",
        F.when(F.col("year") == train_year, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        "z_mean_return",
        "z_volatility",
        "label",
    )


def accuracy_of(correct: F.Column, total: F.Column) -> F.Column:
    return safe_div(correct.cast("double"), total.cast("double"))


__all__ = [
    "DAILY_COLUMNS",
    "FEATURES",
    "GREEN",
    "LABELLED_COLUMNS",
    "RED",
    "WEEKLY_COLUMNS",
    "daily_table",
    "label_counts",
    "split_summary",
    "standardize",
    "standardize_features",
    "weekly_features",
    "weekly_labels",
    "yearly_medians",
]
