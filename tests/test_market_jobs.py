"""Jobs over the whole market and delivery gaps, against plain pandas on the jobs they summarise."""

import numpy as np
import pandas as pd
import pytest

from tideline.plans import classify, listing, measurements, timeseries, weekly
from tideline.session import table_path


def test_league_summarises_every_ticker(spark, sf001):
    got = classify.strategy_league(spark, sf001).toPandas().set_index("strategy")
    finals = classify.strategy_comparison(spark, sf001).toPandas()
    years = weekly.weekly_labels(spark, sf001).toPandas().groupby("ticker").year.agg(set)
    finals = finals[finals.ticker.map(lambda t: {2018, 2019} <= years[t])].pivot(index="ticker", columns="strategy", values="final_balance")
    assert set(got.index) == set(finals.columns) and (got.n_tickers == len(finals)).all()
    assert np.allclose(got.mean_final, finals.mean()[got.index]) and np.allclose(got.median_final, finals.median()[got.index])
    assert (got.n_beat_hold == finals.gt(finals.buy_and_hold, axis=0).sum()[got.index]).all()


@pytest.mark.parametrize("job", [timeseries.trade_stats, timeseries.ols_window_sweep])
def test_trade_jobs_scan_the_raw_bars_once(spark, sf001, job):
    assert job(spark, sf001)._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1


def test_best_and_worst_window_have_the_extreme_profit(spark, sf001):
    got = timeseries.ols_window_sweep(spark, sf001).toPandas().query("year == 2018").set_index("ticker")
    for window in (5, 17, 30):
        other = timeseries.trade_stats(spark, sf001, window).toPandas().query("year == 2018").set_index("ticker").avg_pl.dropna()
        assert (got.avg_pl[other.index] >= other - 1e-9).all()


def test_sweeps_are_rescaled_over_the_whole_market(spark, sf001):
    got = timeseries.sweep_map(spark, sf001).toPandas()
    assert got.groupby("sweep").size().to_dict() == {"knn": 21, "ols": 26, "poly": 24}
    for _, rows in got.groupby("sweep"):
        low, high = rows.mean_metric.min(), rows.mean_metric.max()
        assert np.allclose(rows.scaled, 800 * (rows.mean_metric - low) / (high - low))
    errors = 1 - classify.knn_sweep(spark, sf001).toPandas().groupby(["k", "p"]).train_accuracy.mean()
    assert np.allclose(got[got.sweep == "knn"].set_index(["size", "shape"]).mean_metric[errors.index], errors, atol=1e-9)


def test_refetch_plan_covers_exactly_the_missing_days(spark, odd):
    got = listing.refetch_plan(spark, odd).toPandas()
    bars = weekly.current(spark, odd).select("ticker", "trade_date").toPandas()
    market = sorted(set(bars.trade_date))
    have = bars.groupby("ticker").trade_date.agg(set)
    names = pd.read_parquet(table_path(odd, "securities")).sort_values("updated_at")
    names = names.assign(ticker=names.ticker.str.strip().str.upper()).drop_duplicates("ticker", keep="last")
    want = set()
    for row in names.itertuples():
        run = []
        for day in [*market, None]:
            listed = day and row.listed_on <= day and (pd.isna(row.delisted_on) or day < row.delisted_on)
            if listed and day not in have.get(row.ticker, ()):
                run.append(day)
            elif run:
                want.add((row.ticker, run[0], run[-1], len(run)))
                run = []
    assert set(got[["ticker", "gap_start", "gap_end", "n_days"]].itertuples(index=False, name=None)) == want
    assert (got.n_invalid <= got.n_days).all() and got.n_invalid.sum() > 0


def test_csv_records_that_cannot_be_read_are_set_aside(spark, scratch):
    # Made-up lines: good ones, a species with commas, quotes and a line break, and four broken records.
    lines = [
        "1,5.1,3.5,1.4,0.2,Iris-nivea", '2,5.0,3.0,1.5,0.2,"odd, ""name""\nIris"', "3,NaN,3.0,1.5,0.2,iris-TARDIVA ",
        "4,,3.0,1.5,0.2,Iris-nivea", "5,5.0,3.0,1.5,Iris-nivea", "6,5.0,3.0,1.5,0.2,Iris-nivea,more", "7,five,3.0,1.5,0.2,Iris-nivea",
        "x,5.0,3.0,1.5,0.2,Iris-nivea", "8,5.0,3.0,1.5,0.2,Iris-palustra",
    ]
    path = f"{scratch}/measurements.csv"
    with open(path, "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    got = measurements.measurements_from_csv(spark, path, f"{scratch}/unreadable").orderBy("sample_id").collect()
    assert [(r.sample_id, r.species) for r in got] == [(1, "Iris-nivea"), (3, "Iris-tardiva"), (8, "Iris-palustra")]
    aside = [r[0].strip() for r in spark.read.parquet(f"{scratch}/unreadable").collect()]
    assert sorted(aside) == sorted(lines[4:8])
