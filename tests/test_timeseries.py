"""Rolling forecasts, trades and the monthly trend test against plain pandas statements."""

import numpy as np
import pandas as pd
import pytest

from tideline.plans import timeseries
from tideline.plans import weekly as wk

W = 10


@pytest.fixture(scope="module")
def daily(spark, odd):
    return wk.daily_price_table(spark, odd).toPandas()


def brute_forecasts(daily: pd.DataFrame, w: int = W) -> pd.DataFrame:
    rows = []
    for (ticker, year), part in daily.groupby(["ticker", "year"]):
        part = part.sort_values("trade_date")
        closes = part.adj_close.to_numpy(float)
        cents = np.rint(closes * 100).astype(np.int64)
        dates = part.trade_date.tolist()
        weights = np.array([6 * j - 2 * w - 4 for j in range(1, w + 1)], dtype=np.int64)
        for i in range(w - 1, len(closes) - 1):
            y = closes[i - w + 1 : i + 1]
            forecast = float((weights * y).sum() / (w * (w - 1)))
            num = int((weights * cents[i - w + 1 : i + 1]).sum())
            den = int(cents[i]) * w * (w - 1)
            rows.append((ticker, year, w, dates[i], closes[i], forecast, int(np.sign(num - den)), y))
    return pd.DataFrame(rows, columns=["ticker", "year", "window", "trade_date", "last_close", "forecast", "signal", "y"])


def test_rolling_forecast_and_signal(spark, odd, daily):
    got = timeseries.rolling_ols_forecast(spark, odd).toPandas()
    want = brute_forecasts(daily)
    key = ["ticker", "year", "window", "trade_date"]
    m = got.merge(want, on=key, suffixes=("", "_w"))
    assert len(m) == len(got) == len(want)
    assert np.allclose(m.forecast, m.forecast_w, rtol=1e-9, atol=1e-9)
    assert (m.signal == m.signal_w).all()
    assert (m.last_close == m.last_close_w).all()


def test_rolling_r2(spark, odd, daily):
    got = timeseries.rolling_r2(spark, odd).toPandas()
    want = brute_forecasts(daily)
    x = np.arange(1, W + 1, dtype=float)

    def ref(r):
        var = np.var(r.y)
        return None if var == 0 else 1 - (r.last_close - r.forecast) ** 2 / (W * var)

    def ols(r):
        return None if np.var(r.y) == 0 else np.corrcoef(x, r.y)[0, 1] ** 2

    want["ref_r2_w"] = want.apply(ref, axis=1)
    want["ols_r2_w"] = want.apply(ols, axis=1)
    m = got.merge(want, on=["ticker", "year", "window", "trade_date"])
    assert len(m) == len(got)
    for a, b in [("ref_r2", "ref_r2_w"), ("ols_r2", "ols_r2_w")]:
        both_null = m[a].isna() & m[b].isna()
        close = np.isclose(m[a].astype(float), m[b].astype(float), rtol=1e-6, atol=1e-6)
        assert (both_null | close).all(), a
    means = want.groupby(["ticker", "year", "window"]).ref_r2_w.apply(lambda s: s.dropna().mean())
    for k, v in m.groupby(["ticker", "year", "window"]).mean_ref_r2.first().items():
        assert (pd.isna(v) and pd.isna(means[k])) or v == pytest.approx(means[k], rel=1e-6)


def brute_trades(pos: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for (ticker, year, window), part in pos.groupby(["ticker", "year", "window"]):
        part = part.sort_values("trade_date").reset_index(drop=True)
        prev, entry = 0, None
        for i, r in part.iterrows():
            if prev == 0 and r.position != 0:
                entry = i
            elif prev != 0 and r.position == 0 and entry is not None:
                e = part.loc[entry]
                side = 1 if e.position > 0 else -1
                pl = side * (r.last_close - e.last_close) * 100 / e.last_close
                rows.append((ticker, year, window, e.trade_date, r.trade_date, "Long" if side > 0 else "Short", i - entry, pl))
                entry = None
            prev = r.position
        if entry is not None:
            e = part.loc[entry]
            side = "Long" if e.position > 0 else "Short"
            rows.append((ticker, year, window, e.trade_date, None, side, len(part) - 1 - entry, None))
    return pd.DataFrame(rows, columns=["ticker", "year", "window", "entry_date", "exit_date", "side", "days_held", "pl"])


def test_trade_ledger_and_stats(spark, odd):
    pos = timeseries.long_short_positions(spark, odd).toPandas()
    fc = timeseries.rolling_ols_forecast(spark, odd).toPandas()
    pos = pos.merge(fc[["ticker", "year", "window", "trade_date", "last_close"]], on=["ticker", "year", "window", "trade_date"])
    want = brute_trades(pos)
    got = timeseries.trade_ledger(spark, odd).toPandas()
    key = ["ticker", "year", "window", "entry_date"]
    m = got.merge(want, on=key, suffixes=("", "_w"))
    assert len(m) == len(got) == len(want)
    assert (m.side == m.side_w).all()
    assert (m.days_held == m.days_held_w).all()
    closed = m.pl_w.notna()
    assert m.pl.notna().eq(closed).all()
    assert np.allclose(m.pl[closed].astype(float), m.pl_w[closed].astype(float), rtol=1e-9)

    stats = timeseries.trade_stats(spark, odd).toPandas().set_index(["ticker", "year", "window"])
    for k, part in want.groupby(["ticker", "year", "window"]):
        row = stats.loc[k]
        c = part[part.pl.notna()]
        assert row.long_count == (c.side == "Long").sum()
        assert row.short_count == (c.side == "Short").sum()
        if len(c):
            assert row.avg_pl == pytest.approx(c.pl.astype(float).mean())
        longs = part[part.side == "Long"]
        if len(longs):
            assert row.avg_long_days == pytest.approx(longs.days_held.mean())


def test_trend_f_test_formulas(spark, odd):
    search = timeseries.trend_break_search(spark, odd).toPandas().set_index(["ticker", "year", "month"])
    got = timeseries.trend_f_test(spark, odd).toPandas().set_index(["ticker", "year", "month"])
    alpha = 0.05
    for k, r in search.iterrows():
        g = got.loc[k]
        n, big_l, s = r.n_days, r.sse_one, r.sse_two
        if n <= 4 or pd.isna(big_l) or big_l == 0:
            assert pd.isna(g.p_value) and g.decision is None
            continue
        nu = n - 4
        crit = (nu / 2) * (alpha ** (-2 / nu) - 1)
        assert g.f_critical == pytest.approx(crit)
        if s == 0:
            assert g.p_value == 0 and g.decision == "Reject" and pd.isna(g.f_stat)
            continue
        p = (s / big_l) ** (nu / 2)
        assert g.p_value == pytest.approx(p, rel=1e-9)
        assert g.f_stat == pytest.approx(((big_l - s) / 2) / (s / nu), rel=1e-9)
        assert g.decision == ("Reject" if p < alpha else "Accept")
