"""Naive Bayes, discriminants, OLS direction and Minkowski kNN against NumPy statements."""

import math

import numpy as np
import pandas as pd
import pytest

from tideline.plans import classify
from tideline.plans import weekly as wk

Z = ["z_mean_return", "z_volatility"]
RAW = ["mean_return", "volatility"]
WEEK = ["ticker", "year", "week_number"]


@pytest.fixture(scope="module")
def z(spark, sf01):
    return classify.scaled(spark, sf01).toPandas()


@pytest.fixture(scope="module")
def weeks(spark, sf01):
    return wk.weekly_labels(spark, sf01).toPandas()


def _by_week(df):
    return df.set_index(WEEK)


def test_zscore_nb(spark, sf01, weeks):
    got = _by_week(classify.zscore_nb(spark, sf01).toPandas())
    for ticker, rows in weeks.groupby("ticker"):
        train, test = rows[rows.year == 2018], rows[rows.year == 2019]
        if test.empty or train.empty:
            continue
        classes = {c: p for c, p in train.groupby("label")}
        for _, q in test.iterrows():
            g = got.loc[(ticker, q.year, q.week_number)]
            variances = [p[f].var(ddof=0) for p in classes.values() for f in RAW]
            if len(classes) < 2 or any(v == 0 for v in variances):
                assert g.prediction == "No" and pd.isna(g.posterior_green)
                continue
            s = {}
            for c, p in classes.items():
                s[c] = math.log(len(p) / len(train)) - 0.5 * sum((q[f] - p[f].mean()) ** 2 / p[f].var(ddof=0) for f in RAW)
            post = math.exp(s["Green"]) / (math.exp(s["Green"]) + math.exp(s["Red"])) if max(s.values()) > -700 else None
            if post is not None and not math.isnan(post):
                assert g.posterior_green == pytest.approx(post, rel=1e-6, abs=1e-12)
            if abs(s["Green"] - s["Red"]) > 1e-9:
                assert g.prediction == ("Green" if s["Green"] > s["Red"] else "Red")


def test_lda(spark, sf01, z):
    got = _by_week(classify.lda_classify(spark, sf01).toPandas())
    for ticker, rows in z.groupby("ticker"):
        train, test = rows[rows.split == "train"], rows[rows.split == "test"]
        if test.empty:
            continue
        classes = {c: p[Z].to_numpy(float) for c, p in train.groupby("label")}
        g0 = got.loc[(ticker, int(test.year.iloc[0]), int(test.week_number.iloc[0]))]
        if len(classes) < 2:
            assert pd.isna(g0.coef_1)
            continue
        scatter = sum(((x - x.mean(0)).T @ (x - x.mean(0)) for x in classes.values()))
        s = scatter / (len(train) - 2)
        if abs(np.linalg.det(s)) < 1e-12:
            continue
        inv = np.linalg.inv(s)
        lin = {c: inv @ x.mean(0) for c, x in classes.items()}
        const = {c: math.log(len(x) / len(train)) - 0.5 * x.mean(0) @ inv @ x.mean(0) for c, x in classes.items()}
        coef = lin["Red"] - lin["Green"]
        assert g0.coef_1 == pytest.approx(coef[0], rel=1e-6, abs=1e-9)
        assert g0.coef_2 == pytest.approx(coef[1], rel=1e-6, abs=1e-9)
        assert g0.intercept == pytest.approx(const["Red"] - const["Green"], rel=1e-6, abs=1e-9)
        for _, q in test.iterrows():
            m = q[Z].to_numpy(float) @ coef + const["Red"] - const["Green"]
            if abs(m) > 1e-9:
                assert got.loc[(ticker, q.year, q.week_number)].prediction == ("Red" if m > 0 else "Green")


def test_qda(spark, sf01, z):
    got = _by_week(classify.qda_classify(spark, sf01).toPandas())
    for ticker, rows in z.groupby("ticker"):
        train, test = rows[rows.split == "train"], rows[rows.split == "test"]
        classes = {c: p[Z].to_numpy(float) for c, p in train.groupby("label")}
        if test.empty:
            continue
        if len(classes) < 2 or min(len(x) for x in classes.values()) < 3:
            assert got.loc[[(ticker, y, w) for y, w in zip(test.year, test.week_number)]].prediction.isna().all()
            continue
        covs = {c: np.cov(x.T, ddof=1) for c, x in classes.items()}
        if any(abs(np.linalg.det(v)) < 1e-12 for v in covs.values()):
            continue
        for _, q in test.iterrows():
            x = q[Z].to_numpy(float)
            sc = {}
            for c, pts in classes.items():
                d = x - pts.mean(0)
                sc[c] = math.log(len(pts) / len(train)) - 0.5 * math.log(np.linalg.det(covs[c])) - 0.5 * d @ np.linalg.inv(covs[c]) @ d
            if abs(sc["Green"] - sc["Red"]) > 1e-9:
                assert got.loc[(ticker, q.year, q.week_number)].prediction == ("Green" if sc["Green"] > sc["Red"] else "Red")


def test_regression_direction(spark, sf01, weeks):
    got = _by_week(classify.regression_direction(spark, sf01).toPandas())
    for ticker, rows in weeks.groupby("ticker"):
        rows = rows.sort_values(["year", "week_number"])
        train, test = rows[rows.year == 2018], rows[rows.year == 2019]
        if test.empty or train.empty:
            continue
        a = np.column_stack([np.ones(len(train)), train[RAW].to_numpy(float)])
        if np.linalg.matrix_rank(a) < 3:
            continue
        beta = np.linalg.lstsq(a, train.adj_close.to_numpy(float), rcond=None)[0]
        prev_close, prev_pred = train.adj_close.iloc[-1], train.label.iloc[-1]
        for _, q in test.iterrows():
            f = beta[0] + beta[1] * q.mean_return + beta[2] * q.volatility
            g = got.loc[(ticker, q.year, q.week_number)]
            assert g.forecast == pytest.approx(f, rel=1e-6, abs=1e-6)
            diff = f - prev_close
            pred = prev_pred if abs(diff) < 1e-9 else ("Green" if diff > 0 else "Red")
            if abs(diff) > 1e-6:
                assert g.prediction == pred
            prev_close, prev_pred = q.adj_close, g.prediction


def brute_knn(train, query, k, p):
    x = train[Z].to_numpy(float)
    labels = train.label.to_numpy()
    out = []
    for _, q in query.iterrows():
        diff = np.abs(x - q[Z].to_numpy(float))
        d = diff.sum(1) if p == 1 else np.sqrt((diff**2).sum(1)) if p == 2 else (diff**p).sum(1) ** (1 / p)
        order = np.argsort(np.round(d, 9), kind="stable")[: min(k, len(x))]
        votes = list(labels[order])
        g, r = votes.count("Green"), votes.count("Red")
        out.append("Green" if g > r else "Red" if r > g else votes[0])
    return out


def test_knn_minkowski_and_sweep(spark, sf01, z):
    got = classify.knn_minkowski(spark, sf01).toPandas().set_index(["ticker", "p", "k", "year", "week_number"])
    sweep = classify.knn_sweep(spark, sf01).toPandas().set_index(["ticker", "p", "k"])
    for ticker, rows in z.groupby("ticker"):
        train = rows[rows.split == "train"].sort_values(["year", "week_number"])
        test = rows[rows.split == "test"]
        for p in (1.0, 1.5, 2.0):
            if not test.empty:
                want = brute_knn(train, test, 3, p)
                have = [got.loc[(ticker, p, 3, y, w)].prediction for y, w in zip(test.year, test.week_number)]
                assert have == want
            accs = {}
            for k in range(3, 16, 2):
                pred = brute_knn(train, train, k, p)
                accs[k] = float(np.mean(np.array(pred) == train.label.to_numpy()))
                assert sweep.loc[(ticker, p, k)].train_accuracy == pytest.approx(accs[k])
            best = max(accs.values())
            for k, a in accs.items():
                row = sweep.loc[(ticker, p, k)]
                assert bool(row.best) == (a == pytest.approx(best))
                if row.best and not test.empty:
                    te = brute_knn(train, test, k, p)
                    assert row.test_accuracy == pytest.approx(float(np.mean(np.array(te) == test.label.to_numpy())))
