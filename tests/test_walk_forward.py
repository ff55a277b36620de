"""Walk-forward kNN against a NumPy restatement: standardise on year y, score year y + 1."""

import numpy as np
import pytest

from tideline.plans import classify
from tideline.plans import weekly as wk

FEATS = ["mean_return", "volatility"]


def test_walk_forward_accuracy_and_counts(spark, sf001):
    weeks = wk.weekly_labels(spark, sf001).toPandas()
    got = classify.walk_forward_knn(spark, sf001).toPandas().set_index(["ticker", "test_year"])
    expected = 0
    for ticker, rows in weeks.groupby("ticker"):
        for y in range(2015, 2020):
            train = rows[rows.year == y].sort_values("week_number")
            test = rows[rows.year == y + 1]
            if train.empty or test.empty:
                continue
            expected += 1
            mean = train[FEATS].mean()
            dev = train[FEATS].std(ddof=0).replace(0, 1.0)
            x = ((train[FEATS] - mean) / dev).to_numpy(float)
            q = ((test[FEATS] - mean) / dev).to_numpy(float)
            d = np.round(np.sqrt(((q[:, None, :] - x[None, :, :]) ** 2).sum(-1)), 9)
            order = np.argsort(d, axis=1, kind="stable")[:, :3]
            votes = train.label.to_numpy()[order]
            green = (votes == "Green").sum(1)
            pred = np.where(green >= votes.shape[1] - green, "Green", "Red")
            row = got.loc[(ticker, y + 1)]
            assert row.n_weeks == len(test)
            assert row.accuracy == pytest.approx(float((pred == test.label.to_numpy()).mean()))
    assert expected == len(got)
