"""Metric and comparison jobs recomputed in pandas from the predictions they summarise."""

import numpy as np
import pandas as pd
import pytest

from tideline.plans import classify


@pytest.fixture(scope="module")
def knn(spark, sf01):
    return classify.knn_classify(spark, sf01).toPandas()


def test_confusion_matrix_and_rates(spark, sf01, knn):
    cm = classify.confusion_matrix(spark, sf01).toPandas().set_index(["ticker", "label", "prediction"]).n
    rates = classify.classification_rates(spark, sf01).toPandas().set_index("ticker")
    for ticker, rows in knn.groupby("ticker"):
        for a in ("Green", "Red"):
            for p in ("Green", "Red"):
                assert cm.loc[(ticker, a, p)] == ((rows.label == a) & (rows.prediction == p)).sum()
        r = rates.loc[ticker]
        acc = (rows.label == rows.prediction).mean()
        assert r.accuracy == pytest.approx(acc)
        assert r.error_rate == pytest.approx(1 - acc)
        g = rows[rows.label == "Green"]
        assert (pd.isna(r.tpr) and g.empty) or r.tpr == pytest.approx((g.prediction == "Green").mean())
        red = rows[rows.label == "Red"]
        assert (pd.isna(r.tnr) and red.empty) or r.tnr == pytest.approx((red.prediction == "Red").mean())


def test_precision_recall_f1_on_test_split(spark, sf01, knn):
    got = classify.precision_recall_f1(spark, sf01).toPandas().set_index(["ticker", "split", "positive"])
    for ticker, rows in knn.groupby("ticker"):
        for pos in ("Green", "Red"):
            tp = ((rows.label == pos) & (rows.prediction == pos)).sum()
            pp = (rows.prediction == pos).sum()
            ap = (rows.label == pos).sum()
            prec = tp / pp if pp else 0.0
            rec = tp / ap if ap else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            r = got.loc[(ticker, "test", pos)]
            assert r.precision == pytest.approx(prec)
            assert r.recall == pytest.approx(rec)
            assert r.f1 == pytest.approx(f1)


def test_model_comparison_ranks(spark, sf01):
    got = classify.model_comparison(spark, sf01).toPandas()
    assert set(got.model) == {"knn", "gaussian_nb", "zscore_nb", "lda", "qda", "regression_direction"}
    for ticker, rows in got.groupby("ticker"):
        ranked = rows[rows.accuracy.notna()]
        levels = sorted(set(ranked.accuracy), reverse=True)
        for _, r in ranked.iterrows():
            assert r["rank"] == levels.index(r.accuracy) + 1
        assert rows[rows.accuracy.isna()]["rank"].isna().all()


def test_strategy_comparison_ranks(spark, sf01):
    got = classify.strategy_comparison(spark, sf01).toPandas()
    for ticker, rows in got.groupby("ticker"):
        true = rows[rows.strategy == "true_labels"]
        assert len(true) == 1 and pd.isna(true["rank"].iloc[0])
        others = rows[rows.strategy != "true_labels"]
        for _, r in others.iterrows():
            assert r["rank"] == 1 + (others.final_balance > r.final_balance).sum()
        assert np.allclose(rows.final_balance, np.round(rows.final_balance, 2))


def test_metric_grid_is_the_sweep_pivoted(spark, sf01):
    sweep = classify.knn_sweep(spark, sf01).toPandas().set_index(["ticker", "p", "k"]).train_accuracy
    grid = classify.metric_grid(spark, sf01).toPandas()
    for _, r in grid.iterrows():
        for col, p in (("p_1", 1.0), ("p_1_5", 1.5), ("p_2", 2.0)):
            assert r[col] == pytest.approx(sweep.loc[(r.ticker, p, r.k)])
