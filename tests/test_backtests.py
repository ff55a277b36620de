"""Model backtests agree with the curves and rates they are built from."""

import numpy as np
import pytest

from tideline.plans import classify
from tideline.plans import weekly as wk


def test_knn_backtest_rows(spark, sf01):
    got = classify.knn_backtest(spark, sf01).toPandas()
    rates = classify.classification_rates(spark, sf01).toPandas().set_index("ticker")
    hold = wk.buy_and_hold_curve(spark, sf01).toPandas()
    hold_final = hold.sort_values("week_number").groupby("ticker").balance.last()
    for ticker, rows in got.groupby("ticker"):
        assert set(rows.strategy) == {"predicted", "true_labels", "buy_and_hold"}
        assert rows.test_accuracy.nunique() == 1
        assert rows.test_accuracy.iloc[0] == pytest.approx(rates.loc[ticker].accuracy)
        h = rows[rows.strategy == "buy_and_hold"].iloc[0]
        assert h.final_balance == pytest.approx(round(hold_final[ticker], 2), abs=0.005)
        assert (rows.min_balance <= rows.final_balance + 1e-9).all() and (rows.final_balance <= rows.max_balance + 1e-9).all()
    assert np.allclose(got.final_balance, np.round(got.final_balance, 2))


def test_nb_lda_backtest_rows(spark, sf01):
    got = classify.nb_lda_backtest(spark, sf01).toPandas()
    assert set(got.model) == {"gaussian_nb", "zscore_nb", "lda", "qda"}
    hold = wk.buy_and_hold_curve(spark, sf01).toPandas()
    hold_final = hold.sort_values("week_number").groupby("ticker").balance.last()
    for ticker, rows in got.groupby("ticker"):
        assert rows.buy_hold_final.nunique() == 1
        assert rows.buy_hold_final.iloc[0] == pytest.approx(hold_final[ticker], abs=0.005)
        assert (rows.min_balance <= rows.max_balance).all()
