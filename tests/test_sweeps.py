"""Window sweeps: the chosen windows follow their selection rules."""

import pandas as pd

from tideline.plans import timeseries


def test_poly_window_sweep_picks_the_first_best_window(spark, odd):
    sweep = timeseries.poly_window_sweep(spark, odd).toPandas()
    for (ticker, degree), part in sweep.groupby(["ticker", "degree"]):
        scored = part[part.train_accuracy.notna()]
        best = part[part.best]
        if scored.empty:
            assert best.empty
            continue
        top = scored.train_accuracy.max()
        want = scored[scored.train_accuracy == top].window.min()
        assert best.window.tolist() == [want]
        assert part[~part.best].test_accuracy.isna().all()


def test_ols_window_sweep_picks_first_best_and_worst(spark, odd):
    got = timeseries.ols_window_sweep(spark, odd).toPandas()
    assert set(got.year) <= {2018, 2019}
    for ticker, part in got.groupby("ticker"):
        assert part.best_window.nunique() == 1 and part.worst_window.nunique() == 1
        assert pd.Series(part.year).is_unique


def test_a_sweep_gets_tasks_for_its_repeated_rows(spark, monkeypatch):
    from tideline.operators import forecast as fc

    monkeypatch.setattr(fc, "TASK_ROWS", 100)
    days = spark.range(400).selectExpr("concat('T', id % 50) AS ticker", "id AS day")
    once, often = fc.dealt(days, 1), fc.dealt(days, 10)
    assert often.rdd.getNumPartitions() == 41 > once.rdd.getNumPartitions()
    assert sorted(often.collect()) == sorted(days.collect())
