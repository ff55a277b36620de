"""Streaming upkeep of the bar, daily and weekly tables on rows the test writes.

The bars below are made up for the test: a restated bar arrives late, a
row is delivered twice, and one row is invalid.
"""

import datetime as dt
import os

import pandas as pd
import pytest

from tideline.operators import features as ft
from tideline.operators import forecast as fc
from tideline.sources import bars as src
from tideline.streaming import bars as streaming


def _bar(bar_id, ticker, day, close, adj, loaded, batch=1, low=None):
    return (
        bar_id, ticker, dt.date.fromisoformat(day), close, close + 1.0, close - 1.0 if low is None else low,
        close, adj, 1000, batch, dt.datetime.fromisoformat(loaded),
    )


FIRST = [
    _bar(1, "AAA1", "2019-01-07", 10.0, 10.0, "2019-02-01 00:00:00"),
    _bar(2, "AAA1", "2019-01-08", 11.0, 11.0, "2019-02-01 00:00:00"),
    _bar(3, "AAA1", "2019-01-09", 12.0, 12.0, "2019-02-01 00:00:00"),
    _bar(4, " aaa1", "2019-01-10", 11.5, 11.5, "2019-02-01 00:00:00"),
    _bar(5, "BBB2", "2019-01-07", 50.0, 50.0, "2019-02-01 00:00:00"),
    _bar(6, "BBB2", "2019-01-08", 49.0, 49.0, "2019-02-01 00:00:00"),
]
SECOND = [
    # Restated: the 2019-01-08 adjusted close changes, which changes that day's and the next day's return.
    _bar(7, "AAA1", "2019-01-08", 11.0, 10.5, "2019-03-01 00:00:00", batch=2),
    # The same row delivered twice.
    _bar(7, "AAA1", "2019-01-08", 11.0, 10.5, "2019-03-01 00:00:00", batch=2),
    # Invalid: low above the close.
    _bar(8, "BBB2", "2019-01-09", 48.0, 48.0, "2019-03-01 00:00:00", batch=2, low=49.5),
    # Late row for a new day.
    _bar(9, "BBB2", "2019-01-11", 51.0, 51.0, "2019-03-01 00:00:00", batch=2),
]


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, src.BAR_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_and_repeated_rows_end_as_the_batch_tables(spark, scratch):
    landing, store, ckpt = (os.path.join(scratch, n) for n in ("landing", "store", "checkpoint"))
    _drop(spark, FIRST, landing)
    streaming.start(streaming.read_bar_stream(spark, landing), store, ckpt).awaitTermination()
    _drop(spark, SECOND, landing)
    streaming.start(streaming.read_bar_stream(spark, landing), store, ckpt).awaitTermination()

    everything = spark.createDataFrame(FIRST + SECOND, src.BAR_SCHEMA)
    want_bars = src.current_bars(everything)
    want_daily = ft.daily_table(want_bars)
    want_weekly = ft.weekly_features(want_daily)

    def same(a, b, key):
        a = a.toPandas().sort_values(key).reset_index(drop=True)
        b = b.toPandas()[list(a.columns)].sort_values(key).reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b, check_dtype=False)

    same(streaming.current_bars(spark, store), want_bars, ["ticker", "trade_date"])
    same(streaming.daily(spark, store), want_daily, ["ticker", "trade_date"])
    same(streaming.weekly(spark, store), want_weekly, ["ticker", "year", "week_number"])

    risk = {r.ticker: tuple(r)[1:] for r in streaming.value_at_risk(spark, store).collect()}
    returns = want_daily.toPandas().sort_values("trade_date").groupby("ticker").return_pct.apply(lambda x: sorted(x.iloc[1:]))
    assert risk == {t: (len(x), x[0], x[(len(x) - 1) // 2], x[-1]) for t, x in returns.items()}

    daily = streaming.daily(spark, store).toPandas().set_index(["ticker", "trade_date"])
    assert daily.loc[("AAA1", dt.date(2019, 1, 9))].return_pct == pytest.approx(round(100 * (12.0 / 10.5 - 1), 3))
    bad = streaming.quarantine(spark, store).toPandas()
    assert bad.bar_id.tolist() == [8] and bad.reason.tolist() == ["inverted_range"]


def test_a_restart_without_new_files_changes_nothing(spark, scratch):
    landing, store, ckpt = (os.path.join(scratch, n) for n in ("landing", "store", "checkpoint"))
    _drop(spark, FIRST, landing)
    streaming.start(streaming.read_bar_stream(spark, landing), store, ckpt, ("bars",)).awaitTermination()
    before = streaming.current_bars(spark, store).toPandas().sort_values(["ticker", "trade_date"]).reset_index(drop=True)
    streaming.start(streaming.read_bar_stream(spark, landing), store, ckpt, ("bars",)).awaitTermination()
    after = streaming.current_bars(spark, store).toPandas().sort_values(["ticker", "trade_date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(before, after)
    assert len(after) == 6


def test_large_micro_batches_are_dealt_out_to_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(fc, "TASK_ROWS", 1)
    rows = [_bar(i, f"T{i}", "2019-03-01", 10.0, 10.0, "2019-04-01 00:00:00") for i in range(60)]
    streaming.apply_micro_batch(spark.createDataFrame(rows, src.BAR_SCHEMA), 0, scratch, ("bars", "daily"))
    for table in ("bars", "daily"):
        files = [f for _, _, names in os.walk(f"{scratch}/{table}/versions") for f in names if f.endswith(".parquet")]
        assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert streaming.daily(spark, scratch).count() == 60


def test_quantiles_are_returns_of_about_the_right_rank(spark, odd):
    from tideline.plans import weekly

    daily = weekly.daily(spark, odd)
    returns = daily.toPandas().sort_values("trade_date").groupby("ticker").return_pct.apply(lambda x: sorted(x.iloc[1:]))
    found = {r.ticker: r for r in ft.return_quantiles(daily).collect()}
    assert set(found) == {t for t, x in returns.items() if x}
    for ticker, r in found.items():
        x = returns[ticker]
        assert r.n_days == len(x)
        for q, value in ((0.05, r.low_return), (0.5, r.median_return), (0.95, r.high_return)):
            ranks = [i for i, v in enumerate(x, 1) if v == value]
            slack = max(1, 0.01 * len(x))
            assert ranks and ranks[0] <= q * len(x) + slack and ranks[-1] >= q * len(x) - slack


def test_late_bars_revise_open_positions(spark, scratch):
    days = [d.date().isoformat() for d in pd.bdate_range("2019-03-01", periods=16)]
    closes = [20, 21, 22, 21, 23, 24, 25, 26, 27, 29, 28, 30, 31, 29, 32, 33]
    first = [_bar(i, "CCC3", d, float(c), float(c), "2019-04-01 00:00:00") for i, (d, c) in enumerate(zip(days, closes)) if i != 12]
    late = [_bar(50, "CCC3", days[12], 12.0, 12.0, "2019-04-02 00:00:00"), _bar(51, "CCC3", days[15], 18.0, 18.0, "2019-04-02 00:00:00")]
    landing, store, ckpt = (os.path.join(scratch, n) for n in ("landing", "store", "checkpoint"))
    seen = []
    for rows, known in ((first, first), (late, first + late)):
        _drop(spark, rows, landing)
        streaming.start(streaming.read_bar_stream(spark, landing), store, ckpt, ("bars", "positions")).awaitTermination()
        seen += streaming.open_positions(spark, store).collect()
        assert seen[-1:] == fc.open_positions(ft.daily_table(src.current_bars(spark.createDataFrame(known, src.BAR_SCHEMA)))).collect()
    assert len(seen) == 2 and seen[0] != seen[1]
