"""Forecasts from the most similar earlier price pattern of the same ticker."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_DAYS = 20
#: Prices that differ by less than this share of their value count as equal.
SAME = 1e-9
DECIMALS = 9


def _moves(price: np.ndarray) -> np.ndarray:
    """The sign of the move from each day to the next."""
    step = np.diff(price)
    return np.where(np.abs(step) < SAME * np.abs(price[:-1]), 0, np.sign(step)).astype(int)


def pattern_forecast(prices: DataFrame, year: int, days: int = PATTERN_DAYS) -> DataFrame:
    """For every day of ``year``, the most similar pattern that ended at least ``days`` bars earlier, and what followed both.

    ``prices`` has ticker, trade_date and restated_close. A pattern is the last ``days`` prices, less
    their mean and divided by their deviation; patterns without any movement are left out. A group is
    one ticker's bars, at most one per trading day.
    """

    def match(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("trade_date", ignore_index=True)
        price, rows = bars["restated_close"].to_numpy(), []
        if len(price) > days:
            # Pattern k ends on day k + days - 1.
            windows = np.lib.stride_tricks.sliding_window_view(price, days)
            moving = windows.max(1) - windows.min(1) >= SAME * np.abs(windows).max(1)
            deviation = np.where(moving, windows.std(1), 1.0)
            patterns = (windows - windows.mean(1, keepdims=True)) / deviation[:, None]
            moves = _moves(price)
            in_year = bars["trade_date"].map(lambda d: d.year).to_numpy()[days - 1 :] == year
            for k in np.flatnonzero(in_year & moving):
                earlier = np.flatnonzero(moving[: max(k - days + 1, 0)])
                if len(earlier):
                    distance = np.rint(np.sqrt(((patterns[earlier] - patterns[k]) ** 2).sum(1)) * 10**DECIMALS) / 10**DECIMALS
                    best = int(np.argmin(distance))
                    day, matched = k + days - 1, earlier[best] + days - 1
                    rows.append((day, matched, distance[best], moves[matched], moves[day] if day < len(moves) else None))
        day, matched, distance, signal, actual = zip(*rows) if rows else [()] * 5
        date = bars["trade_date"]
        return pd.DataFrame(
            {
                "ticker": bars["ticker"].iloc[0],
                "trade_date": date.iloc[list(day)].to_numpy(),
                "match_date": date.iloc[list(matched)].to_numpy(),
                "distance": np.array(distance, float),
                "signal": np.array(signal, int),
                "actual": pd.array(actual, dtype="Int32"),
            }
        )

    schema = "ticker string, trade_date date, match_date date, distance double, signal int, actual int"
    return prices.select("ticker", "trade_date", F.col("restated_close").cast("double").alias("restated_close")).groupBy("ticker").applyInPandas(match, schema)
