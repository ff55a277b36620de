"""Small column helpers and the sweep selector on rows the tests build."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tideline.functions import columns as C
from tideline.operators import metrics as mt


def test_date_range_label_codes_and_minmax(spark):
    df = spark.createDataFrame(
        [("A", "2019-01-01", "Green", 1.0), ("A", "2019-01-05", "Red", 3.0), ("B", "2019-02-01", None, 5.0), ("B", "2019-02-02", "Red", 5.0)],
        "ticker string, d string, label string, x double",
    ).withColumn("trade_date", F.to_date("d"))
    kept = df.where(C.in_date_range("2019-01-01", "2019-01-31")).count()
    assert kept == 2
    codes = [r[0] for r in df.select(C.label_code("label")).collect()]
    assert codes == [0, 1, None, 1]
    back = [r[0] for r in df.select(C.code_label(C.label_code("label"))).collect()]
    assert back == ["Green", "Red", None, "Red"]
    scaled = {(r.ticker, r.x): r.s for r in df.select("ticker", "x", C.minmax_scale("x", 0, 800, Window.partitionBy("ticker")).alias("s")).collect()}
    assert scaled[("A", 1.0)] == 0 and scaled[("A", 3.0)] == 800 and scaled[("B", 5.0)] is None


def test_best_rows_first_and_all(spark):
    sweep = spark.createDataFrame(
        [("A", 5, 0.6), ("A", 7, 0.8), ("A", 9, 0.8), ("A", 11, None), ("B", 5, 0.1)],
        "ticker string, w int, acc double",
    )
    first = {(r.ticker, r.w) for r in mt.best_rows(sweep, ["ticker"], "acc", ["w"]).collect()}
    assert first == {("A", 7), ("B", 5)}
    every = {(r.ticker, r.w) for r in mt.best_rows(sweep, ["ticker"], "acc", ["w"], ties="all").collect()}
    assert every == {("A", 7), ("A", 9), ("B", 5)}
    worst = {(r.ticker, r.w) for r in mt.best_rows(sweep, ["ticker"], "acc", ["w"], maximize=False).collect()}
    assert worst == {("A", 5), ("B", 5)}
