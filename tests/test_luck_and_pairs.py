"""Open positions, timing luck, pairs and per-request classifiers against plain Python versions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from tideline.operators import backtest as bt
from tideline.operators import forecast as fc
from tideline.operators import pairs
from tideline.operators.grouped_logistic import fit_logistic
from tideline.plans import classify, weekly


def held_now(days: pd.DataFrame, window: int) -> dict:
    """What one ticker holds after its last day, day by day."""
    days = days[days.year == days.year.max()].sort_values("trade_date").reset_index(drop=True)
    cents = np.rint(days.adj_close * 100).astype(int).tolist()
    found = {"forecast": None, "signal": None, "position": 0, "entry": None}
    for t in range(window - 1, len(days)):
        y = cents[t - window + 1 : t + 1]
        top = sum((6 * j - 2 * window - 4) * v for j, v in enumerate(y, 1))
        bottom = window * (window - 1)
        signal = int(np.sign(top - bottom * y[-1]))
        position = max(-1, min(1, found["position"] + signal))
        entry = None if position == 0 else found["entry"] if found["position"] else t
        found = {"forecast": top / bottom / 100, "signal": signal, "position": position, "entry": entry}
    last = days.iloc[-1]
    found |= {"last_date": last.trade_date, "last_close": last.adj_close, "days_held": None, "open_pl": None, "entry_date": None}
    if found["entry"] is not None:
        start = days.iloc[found["entry"]]
        found["days_held"] = len(days) - 1 - found["entry"]
        found["entry_date"] = start.trade_date
        found["open_pl"] = found["position"] * (last.adj_close - start.adj_close) * 100 / start.adj_close
    return found


@pytest.mark.parametrize("window", [5, 10])
def test_open_positions(spark, odd, window):
    daily = weekly.daily_price_table(spark, odd)
    got = fc.open_positions(daily, window).toPandas().set_index("ticker")
    days = daily.select("ticker", "year", "trade_date", "adj_close").toPandas()
    assert set(got.index) == set(days.ticker) and got.index.is_unique
    for ticker, rows in days.groupby("ticker"):
        want, row = held_now(rows, window), got.loc[ticker]
        assert (row.last_date, row.last_close) == (want["last_date"], want["last_close"])
        assert row.position == {1: "Long", -1: "Short", 0: "No"}[want["position"]]
        for name in ("forecast", "signal", "days_held", "open_pl"):
            assert pd.isna(row[name]) if want[name] is None else row[name] == pytest.approx(want[name])
        assert pd.isna(row.entry_date) if want["entry_date"] is None else row.entry_date == want["entry_date"]


def test_open_positions_with_few_days(spark):
    days = [("A", 2019, dt.date(2019, 12, 30), 5.0), ("A", 2020, dt.date(2020, 1, 2), 6.0)]
    row = fc.open_positions(spark.createDataFrame(days, "ticker string, year int, trade_date date, adj_close double"), 2).first()
    assert (row.last_close, row.forecast, row.signal, row.position, row.entry_date, row.open_pl) == (6.0, None, None, "No", None, None)


def balance(held, opens, closes):
    """$100 that is invested in held weeks, followed week by week."""
    value, before = 100.0, False
    for t, now in enumerate(held):
        if now:
            value *= closes[t] / (closes[t - 1] if before else opens[t])
        before = now
    return round(value, 6)


def test_shifted_balances():
    held = np.array([True, False, False, True, True, False])
    opens, closes = np.array([10.0, 11, 12, 8, 10, 12]), np.array([11.0, 12, 9, 10, 12, 15])
    want = [balance(np.roll(held, s), opens, closes) for s in range(6)]
    assert bt.shifted_balances(held, opens, closes) == pytest.approx(want)
    assert want[0] == 165.0


def test_timing_luck(spark, odd):
    got = classify.timing_luck_test(spark, odd).toPandas().set_index(["ticker", "model"])
    lab = weekly.labelled(spark, odd).toPandas()
    both = set(lab[lab.year == 2018].ticker) & set(lab[lab.year == 2019].ticker)
    assert set(got.index) == {(t, m) for t in both for m in (*classify.KEYED_MODELS, "true_labels")}
    weeks = lab[lab.year == 2019]
    for ticker, rows in weeks[weeks.ticker.isin(both)].groupby("ticker"):
        rows = rows.sort_values("week_number")
        finals = [balance(np.roll(rows.label == "Green", s), rows.open.tolist(), rows.adj_close.tolist()) for s in range(len(rows))]
        row = got.loc[(ticker, "true_labels")]
        assert row.n_weeks == len(rows)
        assert [row.final_same, row.final_next] == pytest.approx([finals[0], finals[1 % len(finals)]])
        assert row.p_same == pytest.approx(np.mean([f >= finals[0] for f in finals]))


def test_constant_predictions_are_pure_luck(spark):
    rows = [("A", k, w, 10.0 + w, 11.0 + w % 3, k) for k in ("Green", "Red") for w in range(7)] + [("A", "none", 0, 5.0, 6.0, None)]
    weeks = spark.createDataFrame(rows, "ticker string, model string, week_number int, open double, adj_close double, prediction string")
    assert {(r.model, r.p_same, r.p_next) for r in bt.timing_luck(weeks, ["ticker", "model"]).collect()} == {(m, 1.0, 1.0) for m in ("Green", "Red", "none")}


def test_nearest_paths_in_blocks(spark):
    rng = np.random.default_rng(5)
    paths = {f"T{i:02}": np.round(rng.normal(size=6), 1).tolist() for i in range(40)}
    paths["T41"] = paths["T40"] = paths["T03"]
    table = spark.createDataFrame(list(paths.items()), "ticker string, path array<double>")
    want = {}
    for name, path in paths.items():
        others = [(round(sum((a - b) ** 2 for a, b in zip(path, p)), 9), n) for n, p in paths.items() if n != name]
        want[name] = min(others)
    for block in (2000, 7):
        got = {r.ticker: (r.distance, r.partner) for r in pairs.nearest_paths(table, block).collect()}
        assert got.keys() == want.keys()
        assert all(got[t][1] == want[t][1] and got[t][0] == pytest.approx(want[t][0]) for t in want)
    assert pairs.nearest_paths(table.where("ticker = 'T01'")).count() == 0
    assert pairs.nearest_paths(table.where("false")).count() == 0


def test_trade_gap():
    own, partner = np.array([10.0, 12, 13, 10, 9, 9, 12]), np.array([20.0, 20, 20, 20, 20, 20, 20])
    # Sold short at 12, closed where the gap is gone; the next gap opens below and closes at the end.
    assert pairs.trade_gap(own, partner, 0.05) == (2, pytest.approx(100 * (1 - 10 / 12) + 100 * (12 / 9 - 1)))
    assert pairs.trade_gap(own, partner, 5.0) == (0, 0.0)
    assert pairs.trade_gap(own[:0], partner[:0], 0.1) == (0, 0.0)


def test_fit_logistic_reaches_the_minimum():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 2))
    y = (x @ [2.0, -1.0] + rng.normal(size=60) > 0.3).astype(float)
    for target in (y, (x[:, 0] > 0).astype(float)):
        w = fit_logistic(x, target)
        p = 1 / (1 + np.exp(-(x @ w[:2] + w[2])))
        assert np.append(w[:2] + x.T @ (p - target), (p - target).sum()) == pytest.approx(np.zeros(3), abs=1e-8)
    assert fit_logistic(x, np.ones(60))[2] > 0 > fit_logistic(x, np.zeros(60))[2]
