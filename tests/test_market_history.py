"""Risk, sector indices, regimes, patterns and Shapley values, against plain loops over the same rows."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tideline.operators import patterns
from tideline.plans import measurements
from tideline.sources import listing


def test_listing_version_in_force(spark):
    rows = [("AB1", "old", "2017-05-02 10:00:00"), (" ab1", "noon", "2018-03-04 12:00:00"), ("AB1", "night", "2018-03-04 23:00:00"), ("CD2", None, "2019-01-01 00:00:00")]
    table = spark.createDataFrame(rows, "ticker string, sector string, t string").selectExpr("ticker", "sector", "cast(t AS timestamp_ntz) updated_at")
    got = {tuple(map(str, r)) for r in listing.listing_periods(table).select("ticker", "sector", "from_day", "to_day").collect()}
    assert got == {("AB1", "old", "0001-01-01", "2018-03-03"), ("AB1", "night", "2018-03-04", "9999-12-31"), ("CD2", "None", "0001-01-01", "9999-12-31")}


def exact_turbulence(x, rounds):
    """Expectation maximisation over every possible path of states."""
    m, v, n = np.mean(x), np.var(x), len(x)
    mu, var, move, first = [m, m], [v / 2, v * 2], [[0.95, 0.05], [0.05, 0.95]], [0.5, 0.5]
    for step in range(rounds + 1):
        paths = list(itertools.product((0, 1), repeat=n))
        weight = []
        for p in paths:
            w = first[p[0]] * math.prod(move[a][b] for a, b in zip(p, p[1:]))
            weight.append(w * math.prod(math.exp(-((x[t] - mu[s]) ** 2) / (2 * var[s])) / math.sqrt(var[s]) for t, s in enumerate(p)))
        weight = np.array(weight) / sum(weight)
        state = np.array([[sum(w for p, w in zip(paths, weight) if p[t] == s) for s in (0, 1)] for t in range(n)])
        if step == rounds:
            return state[:, 1]
        moved = [[sum(w * sum(q == (a, b) for q in zip(p, p[1:])) for p, w in zip(paths, weight)) for b in (0, 1)] for a in (0, 1)]
        move = [[moved[a][b] / state[:-1, a].sum() for b in (0, 1)] for a in (0, 1)]
        mu = [(state[:, s] * x).sum() / state[:, s].sum() for s in (0, 1)]
        var = [max((state[:, s] * (x - mu[s]) ** 2).sum() / state[:, s].sum(), v / 100) for s in (0, 1)]
        first = list(state[0])


def test_patterns_ignore_the_price_level_and_flat_days(spark):
    price = [10.0] * 25 + [10 + math.sin(i / 3) for i in range(60)]
    rows = [(t, i, k * p) for t, k in (("A", 1.0), ("B", 1000.0)) for i, p in enumerate(price)]
    table = spark.createDataFrame(rows, "ticker string, i int, restated_close double").selectExpr("ticker", "date_add(date'2019-01-01', i) trade_date", "restated_close")
    got = patterns.pattern_forecast(table, 2019).toPandas().sort_values("trade_date")
    a, b = (got[got.ticker == t].drop(columns="ticker").reset_index(drop=True) for t in "AB")
    assert len(a) and a.drop(columns="distance").equals(b.drop(columns="distance"))
    assert patterns.pattern_forecast(table.where("i < 5"), 2019).count() == 0


def test_shapley_shares_average_over_all_orders():
    features = ["a", "b", "c"]
    subsets = [frozenset(x) for k in range(4) for x in itertools.combinations(features, k)]
    rng = np.random.default_rng(0)
    value = {s: float(rng.random()) for s in subsets}
    got = measurements.shapley_shares(value, features)
    for f in features:
        gains = [value[frozenset(o[: o.index(f) + 1])] - value[frozenset(o[: o.index(f)])] for o in itertools.permutations(features)]
        assert got[f] == pytest.approx(np.mean(gains))


def test_shapley_values(spark, sf001):
    got = measurements.shapley_values(spark, sf001).toPandas()
    ablation = measurements.one_vs_rest_ablation(spark, sf001).toPandas().query("dropped_feature == 'none'").set_index("species_target").accuracy
    assert len(got) == 12
    for species, rows in got.groupby("species_target"):
        assert rows.shapley_value.sum() == pytest.approx(rows.accuracy_all.iloc[0] - rows.accuracy_none.iloc[0])
        assert rows.accuracy_all.iloc[0] == pytest.approx(ablation[species])
