"""Jobs on chosen tickers, dates, years and features."""

import datetime

from pyspark.sql import functions as F

from tideline.plans import classify, weekly


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_daily_rows_of_one_ticker_and_range_keep_their_returns(spark, sf001):
    everything = weekly.daily(spark, sf001)
    ticker = everything.where("trade_date = '2018-03-06'").agg(F.min("ticker")).first()[0]
    got = weekly.daily(spark, sf001, tickers=[f" {ticker.lower()} "], start="2018-03-06", end="2018-04-12")
    want = everything.where((F.col("ticker") == ticker) & F.col("trade_date").between("2018-03-06", "2018-04-12"))
    assert rows(got) == rows(want) and got.count() > 0
    days = [r.trade_date for r in weekly.daily(spark, sf001, end="2018-01-31").select("trade_date").distinct().collect()]
    assert max(days) <= datetime.date(2018, 1, 31)


def test_equity_of_a_chosen_ticker_and_year(spark, sf001):
    ticker = weekly.weekly_labels(spark, sf001).where("year = 2018").agg(F.max("ticker")).first()[0]
    got = weekly.label_equity_curve(spark, sf001, year=2018, tickers=[ticker])
    final = got.agg(F.max_by("balance", "week_number")).first()[0]
    want = weekly.all_years_label_backtest(spark, sf001).where((F.col("ticker") == ticker) & (F.col("year") == 2018)).first()
    assert abs(final - want.final_compat) < 1e-9 * final and got.count() == want.n_weeks


def test_models_on_other_years(spark, sf001):
    accuracy = F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    got = classify.knn_classify(spark, sf001, train_year=2016, test_year=2017).groupBy("ticker").agg(accuracy)
    want = classify.walk_forward_knn(spark, sf001).where("test_year = 2017").select("ticker", "accuracy")
    assert rows(got) == rows(want) and want.count() > 0
    one = classify.gaussian_nb(spark, sf001, features=["volatility"], train_year=2016, test_year=2017)
    assert {r.year for r in one.collect()} == {2017}
