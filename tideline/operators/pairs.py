"""Pairs of tickers with similar price paths, and trades on the gap between them.

The nearest path is exact: every path is compared with every other one, in
blocks. A task compares two blocks of at most about ``BLOCK`` paths and returns
only the nearest one that it saw for each path.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Paths that a task compares with as many others.
BLOCK = 2000
#: Decimals to which distances are rounded before they are compared.
DISTANCE_DECIMALS = 9


def _nearest_in_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """For each path asked for, the nearest of the offered ones; the first by name if several are."""
    asked, offered = rows[rows["asked"]], rows[~rows["asked"]].sort_values("ticker")
    found = []
    if len(asked) and len(offered):
        names, paths = offered["ticker"].to_numpy(), np.stack(offered["path"])
        for ticker, path in zip(asked["ticker"], asked["path"]):
            distance = np.round(((paths - path) ** 2).sum(axis=1), DISTANCE_DECIMALS)
            distance[names == ticker] = np.inf
            best = distance.argmin()
            if np.isfinite(distance[best]):
                found.append((ticker, names[best], distance[best]))
    return pd.DataFrame(found, columns=["ticker", "partner", "distance"])


def nearest_paths(paths: DataFrame, block: int = BLOCK) -> DataFrame:
    """ticker, partner and distance: of all other paths, the one with the smallest sum of squared differences.

    ``paths`` has a unique ticker and ``path``, an array of the same length in every row. A single
    path has no partner and gives no row.
    """
    blocks = -(-paths.count() // block) or 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = paths.select("ticker", "path", own.alias("own"), other.alias("other"))
    asked = rows.select("ticker", "path", F.col("own").alias("a"), F.col("other").alias("b"), F.lit(True).alias("asked"))
    offered = rows.select("ticker", "path", F.col("other").alias("a"), F.col("own").alias("b"), F.lit(False).alias("asked"))
    found = asked.unionByName(offered).groupBy("a", "b").applyInPandas(_nearest_in_blocks, "ticker string, partner string, distance double")
    best = found.groupBy("ticker").agg(F.min(F.struct("distance", "partner")).alias("best"))
    return best.select("ticker", "best.partner", "best.distance")


def trade_gap(own: np.ndarray, partner: np.ndarray, limit: float) -> tuple[int, float]:
    """Number of trades and their profit when the gap between two price series is traded.

    Prices are taken relative to the first ones. While |gap| exceeds ``limit`` and no trade is open,
    $100 of the lower series is bought and $100 of the higher one sold short. The trade closes once
    the gap is gone or has changed sign, or at the end. None opens at the end or where one closes.
    """
    trades, profit, entry = 0, 0.0, None
    gap = own / own[0] - partner / partner[0] if len(own) else own
    for t in range(len(gap)):
        last = t == len(gap) - 1
        if entry is None:
            if abs(gap[t]) > limit and not last:
                entry, trades = t, trades + 1
        elif last or gap[t] * gap[entry] <= 0:
            profit += np.sign(gap[entry]) * 100.0 * (partner[t] / partner[entry] - own[t] / own[entry])
            entry = None
    return trades, float(profit)


def trade_pairs(pairs: DataFrame) -> DataFrame:
    """Trade each pair's gap beyond twice its deviation in training.

    ``pairs`` has ticker, partner, distance, the training paths ``path`` and ``partner_path``, and
    ``weeks`` and ``partner_weeks``: maps from week to price for the year to trade. Only weeks that
    both have count.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                limit = 2.0 * float(np.std(np.asarray(r.path) - np.asarray(r.partner_path)))
                own, partner = r.weeks or {}, r.partner_weeks or {}
                both = sorted(own.keys() & partner.keys())
                trades, profit = trade_gap(np.array([own[w] for w in both]), np.array([partner[w] for w in both]), limit)
                rows.append((r.ticker, r.partner, r.distance, limit, trades, profit))
            yield pd.DataFrame(rows, columns=["ticker", "partner", "distance", "limit", "n_trades", "pl"])

    return pairs.mapInPandas(run, "ticker string, partner string, distance double, limit double, n_trades long, pl double")
