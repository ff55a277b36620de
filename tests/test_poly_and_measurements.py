"""Polynomial week forecasts and the measurement jobs against pandas statements."""

import numpy as np
import pandas as pd
import pytest

from tideline.operators import forecast
from tideline.plans import measurements as ms
from tideline.plans import timeseries
from tideline.plans import weekly as wk
from tideline.session import table_path

SPECIES = ["Iris-nivea", "Iris-palustra", "Iris-tardiva"]


def test_each_window_is_fitted_once_for_all_degrees(spark, monkeypatch):
    fitted, real = [], forecast._with_polys_at_zero
    monkeypatch.setattr(forecast, "_with_polys_at_zero", lambda rows, *cols: fitted.append(rows) or real(rows, *cols))
    closes = [10.0, 12.0, 11.0, 15.0, 14.0, 18.0, 17.0, 21.0]
    weeks = spark.createDataFrame([("AAA1", 2018, i, c, "Green") for i, c in enumerate(closes)], "ticker string, year int, week_number int, adj_close double, label string")
    got = forecast.rolling_poly(weeks, windows=(5, 6)).collect()
    assert [rows.count() for rows in fitted] == [3 + 2]
    assert len(got) == 3 * (3 + 2)
    for r in got:
        x = np.arange(r.week_number - r.window, r.week_number)
        want = np.polyval(np.polyfit(x, np.array(closes)[x], r.degree), r.week_number)
        assert r.forecast == pytest.approx(want, abs=1e-6)


def test_rolling_poly_forecast_and_labels(spark, odd):
    weeks = wk.weekly_labels(spark, odd).toPandas()
    got = timeseries.rolling_poly_forecast(spark, odd).toPandas().set_index(["ticker", "degree", "window", "year", "week_number"])
    labels = timeseries.poly_direction_labels(spark, odd).toPandas().set_index(["ticker", "degree", "window", "year", "week_number"])
    n = 0
    for ticker, rows in weeks.groupby("ticker"):
        rows = rows.sort_values(["year", "week_number"]).reset_index(drop=True)
        for d in (1, 2, 3):
            for w in range(5, 13):
                last = None
                for i in range(w, len(rows)):
                    x = rows.week_number.iloc[i - w : i].to_numpy(float)
                    y = rows.adj_close.iloc[i - w : i].to_numpy(float)
                    key = (ticker, d, w, rows.year.iloc[i], rows.week_number.iloc[i])
                    g = got.loc[key]
                    n += 1
                    if len(set(x)) <= d:
                        assert pd.isna(g.forecast)
                        assert labels.loc[key].prediction is None
                        continue
                    f = np.polyval(np.polyfit(x, y, d), rows.week_number.iloc[i])
                    assert g.forecast == pytest.approx(f, rel=1e-6, abs=1e-6)
                    prev = rows.adj_close.iloc[i - 1]
                    assert g.prev_close == prev
                    diff = f - prev
                    if diff > 1e-6:
                        want = "Green"
                    elif diff < -1e-6:
                        want = "Red"
                    else:
                        want = None
                    have = labels.loc[key].prediction
                    if want is not None:
                        assert have == want
                        last = want
                    elif abs(diff) < 1e-12:
                        assert have == (last if last is not None else rows.label.iloc[i - 1])
    assert n == len(got)


def test_example_from_new_year_weeks():
    x = np.array([50, 51, 52, 0, 1], dtype=float)
    y = np.array([10, 11, 12, 13, 14], dtype=float)
    assert np.polyval(np.polyfit(x, y, 1), 2) == pytest.approx(13.401071, abs=1e-6)


def test_load_measurements_cleans_like_pandas(spark, odd):
    raw = pd.read_parquet(table_path(odd, "measurements"))
    canon = {s.lower(): s for s in SPECIES}
    raw["species"] = raw.species.map(lambda s: None if s is None else canon.get(s.strip().lower()))
    keep = raw.dropna(subset=["species", "sepal_length", "sepal_width", "petal_length", "petal_width"]).drop_duplicates()
    got = ms.load_measurements(spark, odd).toPandas().sort_values("sample_id").reset_index(drop=True)
    want = keep.sort_values("sample_id").reset_index(drop=True)[list(got.columns)]
    assert got.sample_id.is_unique
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_one_vs_rest_labels(spark, odd):
    clean = ms.load_measurements(spark, odd).toPandas()
    got = ms.one_vs_rest_labels(spark, odd).toPandas()
    assert len(got) == 3 * len(clean)
    m = got.merge(clean[["sample_id", "species"]], on="sample_id")
    assert ((m.species == m.species_target) == (m.target == 1)).all()
    assert set(m.target) <= {1, -1}


def test_holdout_split_depends_only_on_seed_and_id(spark, odd, sf01):
    a = ms.holdout_split(spark, sf01).toPandas().set_index("sample_id").split
    b = ms.holdout_split(spark, odd).toPandas().set_index("sample_id").split
    shared = a.index.intersection(b.index)
    assert len(shared) > 0
    assert (a[shared] == b[shared]).all()
    assert abs((a == "test").mean() - 0.5) < 0.05


def test_drop_report_accounts_for_every_row(spark, odd):
    raw = pd.read_parquet(table_path(odd, "measurements"))
    report = ms.measurement_drop_report(spark, odd).toPandas().set_index("cause")["count"]
    kept = ms.load_measurements(spark, odd).count()
    assert int(report.sum()) + kept == len(raw)
    assert int(report.get("null_species", 0)) == int(raw.species.isna().sum())


def test_white_space_and_case_of_species_do_not_matter(spark):
    from tideline.sources import measurements

    rows = [(k, 1.0, 1.0, 1.0, 1.0, s) for k, s in enumerate(["Iris-nivea\t", "\nIris-NIVEA", " iris-nivea \r\n"])]
    got = measurements.clean_measurements(spark.createDataFrame(rows, measurements.SCHEMA)).collect()
    assert [r.species for r in got] == ["Iris-nivea"] * 3


def test_polynomial_jobs_use_more_tasks_for_more_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(forecast, "TASK_ROWS", 500)
    for job in (timeseries.rolling_poly_forecast, timeseries.poly_direction_labels):
        assert job(spark, sf001).rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
