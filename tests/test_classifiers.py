"""Per-ticker classifiers and time-series jobs against plain NumPy statements of their rules."""

import math

import numpy as np
import pandas as pd
import pytest

from tideline.plans import classify, timeseries
from tideline.plans import weekly as wk


@pytest.fixture(scope="module")
def z_rows(spark, odd):
    return classify.scaled(spark, odd).toPandas()


def test_knn_classify_matches_brute_force(spark, odd, z_rows):
    got = classify.knn_classify(spark, odd).toPandas().set_index(["ticker", "year", "week_number"])
    n = 0
    for ticker, rows in z_rows.groupby("ticker"):
        train = rows[rows.split == "train"].sort_values(["year", "week_number"])
        test = rows[rows.split == "test"]
        x = train[["z_mean_return", "z_volatility"]].to_numpy()
        for _, q in test.iterrows():
            d = np.round(np.sqrt(((x - q[["z_mean_return", "z_volatility"]].to_numpy(float)) ** 2).sum(1)), 9)
            order = np.argsort(d, kind="stable")[:3]
            votes = train.label.to_numpy()[order]
            green, red = (votes == "Green").sum(), (votes == "Red").sum()
            want = "Green" if green >= red else "Red"
            assert got.loc[(ticker, q.year, q.week_number), "prediction"] == want
            n += 1
    assert n == len(got)


def test_gaussian_nb_matches_its_formula(spark, odd):
    weeks = wk.weekly_labels(spark, odd).toPandas()
    got = classify.gaussian_nb(spark, odd).toPandas().set_index(["ticker", "year", "week_number"])
    feats = ["mean_return", "volatility"]
    checked = 0
    for ticker, rows in weeks.groupby("ticker"):
        train = rows[rows.year == 2018]
        test = rows[rows.year == 2019]
        if train.empty or test.empty:
            continue
        eps = 1e-9 * max(train[f].var(ddof=0) for f in feats)
        for _, q in test.iterrows():
            scores = {}
            for c, part in train.groupby("label"):
                s = math.log(len(part) / len(train))
                for f in feats:
                    v = part[f].var(ddof=0) + eps
                    s -= 0.5 * (math.log(2 * math.pi * v) + (q[f] - part[f].mean()) ** 2 / v)
                scores[c] = s
            best = max(scores.values())
            want = "Green" if scores.get("Green") == best else max(scores, key=scores.get)
            have = got.loc[(ticker, q.year, q.week_number), "prediction"]
            if abs(scores.get("Green", -np.inf) - scores.get("Red", -np.inf)) > 1e-9:
                assert have == want
            checked += 1
    assert checked == len(got)


def test_positions_follow_the_clamped_running_sum(spark, odd):
    pos = timeseries.long_short_positions(spark, odd).toPandas()
    for _, part in pos.groupby(["ticker", "year", "window"]):
        part = part.sort_values("trade_date")
        p, want = 0, []
        for s in part.signal:
            p = max(-1, min(1, p + int(s)))
            want.append(p)
        assert part.position.tolist() == want
        assert set(part.position_text) <= {"Long", "Short", "No"}


def test_trend_break_search_finds_the_best_split(spark, odd):
    daily = wk.daily_price_table(spark, odd).toPandas()
    got = timeseries.trend_break_search(spark, odd).toPandas().set_index(["ticker", "year", "month"])

    def sse(y):
        if len(y) <= 2:
            return 0.0
        x = np.arange(1, len(y) + 1, dtype=float)
        coef = np.polyfit(x, y, 1)
        return float(((np.polyval(coef, x) - y) ** 2).sum())

    for (ticker, year, month), part in daily.groupby(["ticker", "year", "month"]):
        y = part.sort_values("trade_date").adj_close.to_numpy(float)
        row = got.loc[(ticker, year, month)]
        assert row.n_days == len(y)
        if len(y) <= 3:
            assert pd.isna(row.break_k)
            continue
        s = [sse(y[:k]) + sse(y[k:]) for k in range(2, len(y))]
        best = min(s)
        assert row.sse_two == pytest.approx(best, rel=1e-6, abs=1e-6)
        assert row.sse_two <= row.sse_one + 1e-9
