"""k-means jobs against a plain-Python statement of the same rules."""

import math

import pytest
from pyspark.sql import functions as F

from tideline.operators import kmeans as km
from tideline.plans import clusters as cl
from tideline.plans.classify import scaled


def brute_kmeans(points, k, p, tol=0.0001, max_rounds=500):
    """Minkowski k-means written as plainly as possible: lists and loops only."""

    def dist(a, b):
        if p == 1:
            return round(sum(abs(x - y) for x, y in zip(a, b)), 9)
        if p == 2:
            return round(math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b))), 9)
        return round(sum(abs(x - y) ** p for x, y in zip(a, b)) ** (1 / p), 9)

    m = min(k, len(points))
    cents = [list(points[i]) for i in range(m)]
    rounds = 0
    for _ in range(max_rounds):
        rounds += 1
        assign = []
        for pt in points:
            ds = [dist(pt, c) for c in cents]
            assign.append(ds.index(min(ds)))
        old = [list(c) for c in cents]
        for j in range(m):
            members = [pt for pt, a in zip(points, assign) if a == j]
            if members:
                cents[j] = [sum(v) / len(members) for v in zip(*members)]
        done = True
        for j in range(m):
            s = sum(0.0 if o == 0 else (n - o) / o * 100.0 for n, o in zip(cents[j], old[j]))
            if s > tol:
                done = False
        if done:
            break
    inertia = 0.0
    for pt, a in zip(points, assign):
        d = sum(abs(x - y) ** p for x, y in zip(pt, cents[a])) ** (1 / p)
        inertia += d * d
    counts = [assign.count(j) for j in range(m)]
    return cents, counts, rounds, inertia


def test_minkowski_kmeans_matches_plain_python(spark, sf001):
    z = scaled(spark, sf001).where(F.col("split") == "train")
    got = cl.kmeans_minkowski(spark, sf001).toPandas()
    rows = z.select("ticker", "year", "week_number", "z_mean_return", "z_volatility").toPandas()
    assert len(got)
    for (ticker, p), part in got.groupby(["ticker", "p"]):
        weeks = rows[rows.ticker == ticker].sort_values(["year", "week_number"])
        pts = weeks[["z_mean_return", "z_volatility"]].values.tolist()
        cents, counts, rounds, inertia = brute_kmeans(pts, 4, p)
        part = part.sort_values("cluster")
        assert part.cluster.tolist() == list(range(len(cents)))
        for c, want in zip(part.centroid, cents):
            assert c == pytest.approx(want, rel=1e-9, abs=1e-12)
        assert part.n_members.tolist() == counts
        assert set(part.rounds) == {rounds}
        assert part.inertia.iloc[0] == pytest.approx(inertia, rel=1e-9)


def test_small_keys_repeated_points_and_zero_coordinates(spark):
    # Made-up feature rows: repeated points, a zero coordinate and a key with fewer rows than k.
    data = [
        ("A", 2018, 1, 0.0, 1.0),
        ("A", 2018, 2, 0.0, 1.0),
        ("A", 2018, 3, 2.0, -1.0),
        ("A", 2018, 4, 2.0, -1.0),
        ("A", 2018, 5, 5.0, 5.0),
        ("A", 2018, 6, -3.0, 0.5),
        ("B", 2018, 1, 1.0, 1.0),
        ("B", 2018, 2, 3.0, 3.0),
    ]
    df = spark.createDataFrame(data, "ticker string, year int, week_number int, x double, y double")
    got = km.minkowski_kmeans(df, ["ticker"], ["x", "y"], 4, (1.0, 1.5, 2.0)).toPandas()
    for (ticker, p), part in got.groupby(["ticker", "p"]):
        pts = [[x, y] for t, _, _, x, y in data if t == ticker]
        cents, counts, rounds, inertia = brute_kmeans(pts, 4, p)
        part = part.sort_values("cluster")
        assert len(part) == len(cents)
        assert part.n_members.tolist() == counts
        for c, want in zip(part.centroid, cents):
            assert c == pytest.approx(want)
        assert part.inertia.iloc[0] == pytest.approx(inertia)


def test_assign_nearest_takes_lowest_cluster_on_ties(spark):
    cents = spark.createDataFrame(
        [("A", 2.0, 0, [0.0, 0.0]), ("A", 2.0, 1, [2.0, 0.0]), ("A", 1.0, 0, [0.0, 0.0]), ("A", 1.0, 1, [2.0, 0.0])],
        "ticker string, p double, cluster int, centroid array<double>",
    )
    rows = spark.createDataFrame([("A", 1.0, 0.0), ("A", 1.9, 0.0), ("B", 0.0, 0.0)], "ticker string, x double, y double")
    got = km.assign_nearest(rows, cents, ["ticker"], ["x", "y"]).orderBy("p", "x").collect()
    assert [(r.p, r.x, r.cluster) for r in got] == [(1.0, 1.0, 0), (1.0, 1.9, 1), (2.0, 1.0, 0), (2.0, 1.9, 1)]


def test_cluster_purity_counts_every_test_week(spark, odd):
    purity = cl.cluster_purity(spark, odd).toPandas()
    z = scaled(spark, odd)
    n_test = z.where(F.col("split") == "test").groupBy("ticker").count().toPandas().set_index("ticker")["count"]
    for (ticker, p), part in purity.groupby(["ticker", "p"]):
        assert part.n_weeks.sum() == n_test.get(ticker, 0)
        full = part[part.n_weeks > 0]
        assert ((full.green_pct + full.red_pct - 100).abs() < 0.011).all()
        assert (part[part.n_weeks == 0][["green_pct", "red_pct"]] == 0).all().all()


def test_cluster_summary_maps_centroids_back(spark, sf001):
    summary = cl.cluster_summary(spark, sf001).toPandas()
    mink = cl.kmeans_minkowski(spark, sf001).where(F.col("p") == 2.0).toPandas()
    assert len(summary) == len(mink)
    assert summary.n_members.sum() == mink.n_members.sum()
    assert all(len(c) == 2 for c in summary.centroid_orig)


def test_elbow_is_decreasing_and_starts_at_total_sum_of_squares(spark, sf001):
    elbow = cl.kmeans_elbow(spark, sf001).toPandas().sort_values("k")
    assert elbow.k.tolist() == list(range(1, 9))
    z = scaled(spark, sf001).where(F.col("split") == "train").toPandas()
    tss = sum(((z[c] - z[c].mean()) ** 2).sum() for c in ("z_mean_return", "z_volatility"))
    assert elbow.wcss.iloc[0] == pytest.approx(tss)
    assert elbow.wcss.iloc[-1] < elbow.wcss.iloc[0]


def test_kmeans_weeks_assigns_every_scaled_week(spark, sf001):
    got = cl.kmeans_weeks(spark, sf001)
    assert got.count() == scaled(spark, sf001).count()
    assert {r.cluster for r in got.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
