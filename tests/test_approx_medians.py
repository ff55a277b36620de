"""Approximate yearly medians stay within the allowed rank error of the exact middle."""

import numpy as np

from tideline.plans import weekly as wk


def test_approx_medians_rank_error(spark, sf01):
    weeks = wk.weekly_features(spark, sf01).toPandas()
    got = wk.approx_yearly_medians(spark, sf01).toPandas().set_index(["ticker", "year"])
    assert len(got) == weeks.groupby(["ticker", "year"]).ngroups
    for (ticker, year), rows in weeks.groupby(["ticker", "year"]):
        r = got.loc[(ticker, year)]
        n = len(rows)
        assert r.n_weeks == n
        slack = max(1.0, 0.01 * n)
        for col, med in (("mean_return", r.median_return), ("volatility", r.median_volatility)):
            values = np.sort(rows[col].to_numpy(float))
            lo = np.searchsorted(values, med, side="left") + 1
            hi = np.searchsorted(values, med, side="right")
            assert hi >= lo, (ticker, year, col, med)
            # Some rank the value holds must lie within the slack of the middle rank.
            assert lo <= 0.5 * n + slack and hi >= 0.5 * n - slack, (ticker, year, col, lo, hi, n)
