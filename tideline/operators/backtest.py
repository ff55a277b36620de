"""Strategy valuation: $100 following weekly labels, buy-and-hold, and summaries.

The single-account simulators of the original analyses are restated as
window queries: week t's growth factor depends only on whether the account
is invested in weeks t-1 and t, so the balance is a running ``product`` over
a window partitioned by the strategy keys and ordered by week. A key is one
(ticker, year, strategy), at most 54 rows.

Two timings are offered:

* ``"compat"`` reproduces the original code: the second week repeats the
  first week's decision, any label other than Red counts as invested from
  the third week on, a cash week followed by an invested week reports its
  balance times C(t) / O(t+1) (not carried forward), and a one-week series
  stays at 100.
* ``"weekly"`` is the rule as the prose states it: invested exactly in Green
  weeks.

Buying uses the unadjusted weekly open and valuing uses the adjusted close.
Both the true-label and the weekly-feature classifier balances look ahead:
labels use the whole year's medians, and a week is bought at its open using
that same week's features. ``lagged_labels`` builds the look-ahead-free input.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import GREEN, RED, round_half_even


def label_equity(
    weeks: DataFrame,
    keys: Sequence[str],
    label_col: str = "label",
    timing: str = "compat",
    order_col: str = "week_number",
    open_col: str = "open",
    close_col: str = "adj_close",
) -> DataFrame:
    """Add ``balance``: weekly value of $100 following ``label_col`` within each key."""
    if timing not in ("compat", "weekly"):
        raise ValueError(f"timing must be 'compat' or 'weekly', not {timing!r}")
    w = Window.partitionBy(*keys).orderBy(order_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lab = F.col(label_col)
    out = weeks.withColumn("_t", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    if timing == "weekly":
        held = F.coalesce(lab == F.lit(GREEN), F.lit(False))
    else:
        first_green = F.coalesce(F.first(lab).over(w) == F.lit(GREEN), F.lit(False))
        not_red = F.coalesce(lab != F.lit(RED), F.lit(True))
        held = F.when(F.col("_t") <= 1, first_green).otherwise(not_red)
    out = out.withColumn("_h", held)
    prev_h = F.coalesce(F.lag("_h").over(w), F.lit(False))
    next_h = F.coalesce(F.lead("_h").over(w), F.lit(False))
    prev_c = F.lag(close_col).over(w)
    next_o = F.lead(open_col).over(w)
    growth = (
        F.when(~F.col("_h"), F.lit(1.0))
        .when(~prev_h, F.col(close_col) / F.col(open_col))
        .otherwise(F.col(close_col) / prev_c)
    )
    out = out.withColumn("_g", growth).withColumn("_next_h", next_h).withColumn("_next_o", next_o)
    balance = F.lit(100.0) * F.product("_g").over(running)
    if timing == "compat":
        entry_mark = F.when(~F.col("_h") & F.col("_next_h"), F.col(close_col) / F.col("_next_o")).otherwise(F.lit(1.0))
        balance = F.when(F.col("_n") == 1, F.lit(100.0)).otherwise(balance * entry_mark)
    return out.withColumn("balance", balance).drop("_t", "_n", "_h", "_g", "_next_h", "_next_o")


def buy_and_hold(
    weeks: DataFrame,
    keys: Sequence[str],
    order_col: str = "week_number",
    open_col: str = "open",
    close_col: str = "adj_close",
) -> DataFrame:
    """Add ``balance``: $100 bought at the first week's open, valued at each week's close."""
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_open = F.first(open_col).over(w)
    return weeks.withColumn("balance", F.lit(100.0) / first_open * F.col(close_col))


def equity_summary(curves: DataFrame, keys: Sequence[str], order_col: str = "week_number") -> DataFrame:
    """Highest, lowest and final balance (2 dp, half to even) with the earliest week of each extreme."""
    r = round_half_even("balance", 2)
    rows = curves.withColumn("_r", r)
    return rows.groupBy(*keys).agg(
        F.max("_r").alias("max_balance"),
        F.min("_r").alias("min_balance"),
        F.max_by("_r", order_col).alias("final_balance"),
        F.min_by(order_col, F.struct(-F.col("_r"), F.col(order_col))).cast("int").alias("max_week"),
        F.min_by(order_col, F.struct(F.col("_r"), F.col(order_col))).cast("int").alias("min_week"),
    )


def final_balance(curves: DataFrame, keys: Sequence[str], name: str = "final_balance", order_col: str = "week_number") -> DataFrame:
    return curves.groupBy(*keys).agg(F.max_by("balance", order_col).alias(name))


def strategy_curves(weeks: DataFrame, keys: Sequence[str] = ("ticker", "year")) -> DataFrame:
    """True labels under both timings and buy-and-hold, stacked with a ``strategy`` column."""
    compat = label_equity(weeks, keys, timing="compat").withColumn("strategy", F.lit("true_labels"))
    weekly = label_equity(weeks, keys, timing="weekly").withColumn("strategy", F.lit("true_labels_weekly"))
    hold = buy_and_hold(weeks, keys).withColumn("strategy", F.lit("buy_and_hold"))
    cols = [*keys, "week_number", "strategy", "balance"]
    return compat.select(*cols).unionByName(weekly.select(*cols)).unionByName(hold.select(*cols))


def lagged_labels(labelled: DataFrame, year: int) -> DataFrame:
    """Weeks of ``year`` with ``used_label`` = the previous week's true label.

    The first week of the year takes the last week of the year before, or
    Red when the ticker has none.
    """
    rows = labelled.where(F.col("year").isin(year - 1, year))
    w = Window.partitionBy("ticker").orderBy("year", "week_number")
    used = F.coalesce(F.lag("label").over(w), F.lit(RED))
    return rows.withColumn("used_label", used).where(F.col("year") == year)


def shifted_balances(held: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Last balance of $100 for every shift s of the decisions, where week t follows decision t - s (cyclic).

    Timing is ``"weekly"``: bought at the open of the first of several held weeks, valued at closes.
    """
    weeks = np.arange(len(held))
    now = held[(weeks - weeks[:, None]) % len(held)]
    before = np.pad(now[:, :-1], ((0, 0), (1, 0)))
    growth = np.where(now, closes / np.where(before, np.roll(closes, 1), opens), 1.0)
    return np.round(100.0 * growth.prod(axis=1), 6)


def timing_luck(weeks: DataFrame, keys: Sequence[str], prediction_col: str = "prediction", order_col: str = "week_number") -> DataFrame:
    """How the balance from each key's predictions compares with the same predictions shifted in time.

    ``final_same`` follows each week's own prediction and ``final_next`` the one of the week before, as
    trading in real time would. ``p_same`` and ``p_next`` are the shares of all shifts that end at least
    as high. Weeks not predicted Green are cash. A group is one key's weeks of a year, at most 54.
    """

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order_col)
        finals = shifted_balances(rows["held"].to_numpy(bool), rows["open"].to_numpy(), rows["adj_close"].to_numpy())
        same, following = finals[0], finals[1 % len(finals)]
        found = {"n_weeks": len(finals), "final_same": same, "p_same": (finals >= same).mean(), "final_next": following, "p_next": (finals >= following).mean()}
        return pd.DataFrame([{**rows.iloc[0][list(keys)], **found}])

    held = F.coalesce(F.col(prediction_col) == GREEN, F.lit(False))
    rows = weeks.select(*keys, order_col, held.alias("held"), "open", "adj_close")
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.groupBy(*keys).applyInPandas(judge, f"{kinds}, n_weeks long, final_same double, p_same double, final_next double, p_next double")
