"""Keyed classifier jobs on labelled weeks: kNN, naive Bayes, discriminants, OLS direction.

Training is each ticker's 2018 weeks and testing its 2019 weeks, unless a job
is given other years. ``**chosen`` are the tickers and dates to read, as in
``tideline.plans.weekly.daily``. The models
are fitted per ticker inside one Spark job, so the number of tickers only
adds rows, never jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.columns import GREEN, RED
from tideline.operators import backtest as bt
from tideline.operators import features as ft
from tideline.operators import knn
from tideline.operators import metrics as mt
from tideline.operators import parametric as pm
from tideline.plans.weekly import TEST_YEAR, TRAIN_YEAR, labelled_weeks
from tideline.session import materialize

Z = ("z_mean_return", "z_volatility")
RAW = ("mean_return", "volatility")
WEEK = ["ticker", "year", "week_number"]
SWEEP_K = tuple(range(3, 16, 2))
SWEEP_P = (1.0, 1.5, 2.0)


def scaled(spark: SparkSession, tables_dir: str, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR, **chosen) -> DataFrame:
    return ft.standardize_features(labelled_weeks(spark, tables_dir, **chosen), train_year, test_year)


def _split(z: DataFrame):
    return z.where(F.col("split") == "train"), z.where(F.col("split") == "test")


def knn_test_predictions(z: DataFrame, k: int = 3, features=Z) -> DataFrame:
    """Euclidean kNN predictions of the test weeks (tie to Green), with the true label."""
    train, test = _split(z)
    pred = knn.knn_predict(train, test, ["ticker"], list(features), (k,), (2.0,), tie="alphabetical")
    return test.select(*WEEK, "label").join(pred.select(*WEEK, "prediction"), WEEK)


def knn_train_predictions(z: DataFrame, k: int = 3) -> DataFrame:
    """Training weeks classified against the training weeks, each its own neighbour."""
    train, _ = _split(z)
    pred = knn.knn_predict(train, train, ["ticker"], list(Z), (k,), (2.0,), tie="alphabetical")
    return train.select(*WEEK, "label").join(pred.select(*WEEK, "prediction"), WEEK)


def knn_classify(spark: SparkSession, tables_dir: str, k: int = 3, features=Z, **chosen) -> DataFrame:
    """Each test week's label by majority of its k nearest training weeks (scaled, Euclidean).

    ``chosen`` may also hold ``train_year`` and ``test_year``.
    """
    return knn_test_predictions(scaled(spark, tables_dir, **chosen), k, features).select(*WEEK, "label", "prediction")


def knn_minkowski(spark: SparkSession, tables_dir: str, k: int = 3, p_values=SWEEP_P) -> DataFrame:
    """kNN with Minkowski distance of order p; a tied vote goes to the class met first."""
    z = scaled(spark, tables_dir)
    train, test = _split(z)
    pred = knn.knn_predict(train, test, ["ticker"], list(Z), (k,), p_values, tie="nearest")
    return test.select(*WEEK, "label").join(pred, WEEK).select("ticker", "p", "k", "year", "week_number", "label", "prediction")


def knn_sweep(spark: SparkSession, tables_dir: str, k_values=SWEEP_K, p_values=SWEEP_P) -> DataFrame:
    """Training accuracy for each (p, k), flags the tied best k per p, and their test accuracy.

    Neighbours are ranked once per p up to the largest k; every k of the
    grid is a vote over a prefix of those ranks.
    """
    return knn_accuracies(scaled(spark, tables_dir), k_values, p_values)


def knn_accuracies(z: DataFrame, k_values=SWEEP_K, p_values=SWEEP_P) -> DataFrame:
    train, test = _split(z)
    tr = knn.knn_predict(train, train, ["ticker"], list(Z), k_values, p_values, tie="nearest")
    te = knn.knn_predict(train, test, ["ticker"], list(Z), k_values, p_values, tie="nearest")
    tr_acc = mt.accuracy(tr.join(train.select(*WEEK, "label"), WEEK), ["ticker", "p", "k"]).withColumnRenamed("accuracy", "train_accuracy")
    te_acc = mt.accuracy(te.join(test.select(*WEEK, "label"), WEEK), ["ticker", "p", "k"]).select("ticker", "p", "k", F.col("accuracy").alias("_test"))
    best = F.col("train_accuracy") == F.max("train_accuracy").over(Window.partitionBy("ticker", "p"))
    out = tr_acc.withColumn("best", best).join(te_acc, ["ticker", "p", "k"], "left")
    return out.select("ticker", "p", "k", "train_accuracy", "best", F.when(F.col("best"), F.col("_test")).alias("test_accuracy"))


def metric_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kNN sweep as a matrix: one row per (ticker, k), one training-accuracy column per p."""
    sweep = knn_sweep(spark, tables_dir)
    names = {1.0: "p_1", 1.5: "p_1_5", 2.0: "p_2"}
    grid = sweep.groupBy("ticker", "k").pivot("p", list(names)).agg(F.first("train_accuracy"))
    return grid.select("ticker", "k", *[F.col(f"`{p}`").alias(n) for p, n in names.items()])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.confusion_matrix(knn_test_predictions(scaled(spark, tables_dir)), ["ticker"])


def classification_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.classification_rates(confusion_matrix(spark, tables_dir), ["ticker"])


def precision_recall_f1(spark: SparkSession, tables_dir: str, positives=(GREEN, RED)) -> DataFrame:
    z = scaled(spark, tables_dir)
    train = knn_train_predictions(z).withColumn("split", F.lit("train"))
    test = knn_test_predictions(z).withColumn("split", F.lit("test"))
    both = train.unionByName(test)
    return mt.precision_recall_f1(both, ["ticker", "split"], positives).select(
        "ticker", "split", "positive", "accuracy", "precision", "recall", "f1"
    )


def _strategy_rows(lab: DataFrame, preds: DataFrame, name_col: str) -> DataFrame:
    """Test weeks with prices and a predicted label per model (``name_col``)."""
    weeks = lab.where(F.col("year") == TEST_YEAR).select(*WEEK, "open", "adj_close")
    return weeks.join(preds, WEEK)


def knn_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """$100 in 2019 following kNN (k = 3) predictions, next to true labels and buy-and-hold."""
    lab = labelled_weeks(spark, tables_dir)
    z = ft.standardize_features(lab, TRAIN_YEAR, TEST_YEAR)
    pred = knn_test_predictions(z)
    weeks = lab.where(F.col("year") == TEST_YEAR)
    predicted = bt.label_equity(weeks.join(pred.select(*WEEK, "prediction"), WEEK), ["ticker"], label_col="prediction")
    curves = (
        predicted.select("ticker", "week_number", F.lit("predicted").alias("strategy"), "balance")
        .unionByName(bt.label_equity(weeks, ["ticker"]).select("ticker", "week_number", F.lit("true_labels").alias("strategy"), "balance"))
        .unionByName(bt.buy_and_hold(weeks, ["ticker"]).select("ticker", "week_number", F.lit("buy_and_hold").alias("strategy"), "balance"))
    )
    summary = bt.equity_summary(curves, ["ticker", "strategy"])
    acc = mt.accuracy(pred, ["ticker"]).select("ticker", F.col("accuracy").alias("test_accuracy"))
    return summary.join(acc, "ticker", "left").select(
        "ticker", "strategy", "final_balance", "max_balance", "min_balance", "max_week", "min_week", "test_accuracy"
    )


def walk_forward_knn(spark: SparkSession, tables_dir: str, first_year: int = 2015, last_year: int = 2019, k: int = 3) -> DataFrame:
    """Train on year y and score year y + 1 for every consecutive pair, per ticker.

    Every week appears once as a training row (test_year = its year + 1) and
    once as a query row (test_year = its year); the pair is the model key.
    """
    lab = labelled_weeks(spark, tables_dir)
    as_train = lab.where(F.col("year").between(first_year, last_year)).withColumn("test_year", F.col("year") + 1).withColumn("_is_train", F.lit(True))
    as_test = lab.where(F.col("year").between(first_year + 1, last_year + 1)).withColumn("test_year", F.col("year")).withColumn("_is_train", F.lit(False))
    rows = as_train.unionByName(as_test)
    keys = ["ticker", "test_year"]
    z = ft.standardize(rows, keys, F.col("_is_train"))
    test_counts = z.groupBy(*keys).agg(F.count_if(~F.col("_is_train")).alias("_n_test"))
    z = z.join(test_counts.where(F.col("_n_test") > 0), keys)
    train, test = z.where(F.col("_is_train")), z.where(~F.col("_is_train"))
    pred = knn.knn_predict(train, test, keys, list(Z), (k,), (2.0,), tie="alphabetical")
    scored = test.join(pred.select(*keys, "year", "week_number", "prediction"), [*keys, "year", "week_number"])
    curve = bt.label_equity(scored, keys, label_col="prediction")
    return curve.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        (F.count_if(F.col("prediction") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"),
        F.max_by("balance", "week_number").alias("final_balance"),
    )


# --- parametric models ----------------------------------------------------------------------


def _raw_split(lab: DataFrame, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR):
    return lab.where(F.col("year") == train_year), lab.where(F.col("year") == test_year)


def gaussian_nb_predictions(lab: DataFrame, features=RAW, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR) -> DataFrame:
    train, test = _raw_split(lab, train_year, test_year)
    return pm.gaussian_nb(train, test, ["ticker"], list(features))


def zscore_nb_predictions(lab: DataFrame, features=RAW, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR) -> DataFrame:
    train, test = _raw_split(lab, train_year, test_year)
    return pm.zscore_nb(train, test, ["ticker"], list(features))


def lda_predictions(z: DataFrame) -> DataFrame:
    train, test = _split(z)
    return pm.lda(train, test, ["ticker"], list(Z))


def qda_predictions(z: DataFrame) -> DataFrame:
    train, test = _split(z)
    return pm.qda(train, test, ["ticker"], list(Z))


def gaussian_nb(
    spark: SparkSession, tables_dir: str, features=RAW, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR, **chosen
) -> DataFrame:
    lab = labelled_weeks(spark, tables_dir, **chosen)
    return gaussian_nb_predictions(lab, features, train_year, test_year).select(*WEEK, "label", "prediction")


def zscore_nb(
    spark: SparkSession, tables_dir: str, features=RAW, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR, **chosen
) -> DataFrame:
    lab = labelled_weeks(spark, tables_dir, **chosen)
    return zscore_nb_predictions(lab, features, train_year, test_year).select(*WEEK, "label", "posterior_green", "prediction")


def lda_classify(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return lda_predictions(scaled(spark, tables_dir, **chosen)).select(*WEEK, "label", "prediction", "coef_1", "coef_2", "intercept")


def qda_classify(spark: SparkSession, tables_dir: str, **chosen) -> DataFrame:
    return qda_predictions(scaled(spark, tables_dir, **chosen)).select(*WEEK, "label", "prediction")


def regression_direction(spark: SparkSession, tables_dir: str, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR, **chosen) -> DataFrame:
    out = pm.regression_direction(labelled_weeks(spark, tables_dir, **chosen), list(RAW), train_year, test_year)
    return out.select(*WEEK, "label", "forecast", "prediction")


#: Classifiers fitted for each ticker by itself.
KEYED_MODELS = ("knn", "gaussian_nb", "zscore_nb", "lda", "qda", "regression_direction")


def keyed_model_predictions(lab: DataFrame) -> DataFrame:
    """2019 predictions of every keyed model, stacked with a ``model`` column."""
    z = ft.standardize_features(lab, TRAIN_YEAR, TEST_YEAR)
    parts = {
        "knn": knn_test_predictions(z),
        "gaussian_nb": gaussian_nb_predictions(lab),
        "zscore_nb": zscore_nb_predictions(lab),
        "lda": lda_predictions(z),
        "qda": qda_predictions(z),
        "regression_direction": pm.regression_direction(lab, list(RAW), TRAIN_YEAR, TEST_YEAR),
    }
    out = None
    for name, df in parts.items():
        part = df.select(*WEEK, "label", "prediction").withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, rank the keyed classifiers by 2019 accuracy (dense rank, ties share)."""
    preds = keyed_model_predictions(labelled_weeks(spark, tables_dir))
    acc = mt.accuracy(preds, ["ticker", "model"])
    return mt.rank_by(acc, ["ticker"], "accuracy").select("ticker", "model", "n_scored", "accuracy", "rank")


def _model_curves(lab: DataFrame, preds: DataFrame) -> DataFrame:
    weeks = lab.where(F.col("year") == TEST_YEAR).select(*WEEK, "open", "adj_close")
    rows = weeks.join(preds.select(*WEEK, "model", "prediction"), WEEK)
    return bt.label_equity(rows, ["ticker", "model"], label_col="prediction")


def _final_balances(lab: DataFrame, preds: DataFrame) -> DataFrame:
    """Final 2019 balance (2 dp) per ticker for true labels, each model's predictions and buy-and-hold."""
    models = _model_curves(lab, preds).withColumnRenamed("model", "strategy")
    weeks = lab.where(F.col("year") == TEST_YEAR)
    true_c = bt.label_equity(weeks, ["ticker"]).withColumn("strategy", F.lit("true_labels"))
    hold = bt.buy_and_hold(weeks, ["ticker"]).withColumn("strategy", F.lit("buy_and_hold"))
    cols = ["ticker", "strategy", "week_number", "balance"]
    curves = models.select(*cols).unionByName(true_c.select(*cols)).unionByName(hold.select(*cols))
    return bt.final_balance(curves, ["ticker", "strategy"]).withColumn("final_balance", F.rint(F.col("final_balance") * 100.0) / 100.0)


def strategy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final 2019 balance for true labels, each keyed model and buy-and-hold; models and hold ranked."""
    lab = labelled_weeks(spark, tables_dir)
    final = _final_balances(lab, keyed_model_predictions(lab))
    ranked = mt.rank_by(final.where(F.col("strategy") != "true_labels"), ["ticker"], "final_balance", dense=False)
    unranked = final.where(F.col("strategy") == "true_labels").withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(unranked).select("ticker", "strategy", "final_balance", "rank")


def strategy_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each strategy's typical 2019 result over all tickers with weeks in both years, every ticker weighing the same."""
    lab = labelled_weeks(spark, tables_dir)
    preds = materialize(keyed_model_predictions(lab))
    both = lab.groupBy("ticker").agg(F.bool_or(F.col("year") == TRAIN_YEAR).alias("train"), F.bool_or(F.col("year") == TEST_YEAR).alias("test"))
    hold = F.max(F.when(F.col("strategy") == "buy_and_hold", F.col("final_balance"))).over(Window.partitionBy("ticker"))
    finals = _final_balances(lab, preds).join(both.where("train AND test"), "ticker").withColumn("hold", hold)
    accuracy = mt.accuracy(preds, ["ticker", "model"]).select("ticker", F.col("model").alias("strategy"), "accuracy")
    return finals.join(accuracy, ["ticker", "strategy"], "left").groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("final_balance").alias("mean_final"),
        F.percentile("final_balance", 0.5).alias("median_final"),
        F.count_if(F.col("final_balance") > F.col("hold")).alias("n_beat_hold"),
        F.avg("accuracy").alias("mean_accuracy"),
    )


def timing_luck_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each model's 2019 balance comes from skill or from luck with its timing, per ticker.

    ``true_labels`` predicts the label itself: the most that knowing the week ahead is worth.
    """
    lab = labelled_weeks(spark, tables_dir)
    preds = keyed_model_predictions(lab).select(*WEEK, "model", "prediction")
    truth = lab.where(F.col("year") == TEST_YEAR).select(*WEEK, F.lit("true_labels").alias("model"), F.col("label").alias("prediction"))
    trained = lab.where(F.col("year") == TRAIN_YEAR).select("ticker").distinct()
    models = F.explode(F.array(*(F.lit(m) for m in (*KEYED_MODELS, "true_labels"))))
    weeks = lab.where(F.col("year") == TEST_YEAR).join(trained, "ticker", "left_semi").select(*WEEK, "open", "adj_close", models.alias("model"))
    return bt.timing_luck(weeks.join(preds.unionByName(truth), [*WEEK, "model"], "left"), ["ticker", "model"])


def nb_lda_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """$100 in 2019 following naive Bayes, LDA and QDA predictions, with the buy-and-hold final."""
    lab = labelled_weeks(spark, tables_dir)
    z = ft.standardize_features(lab, TRAIN_YEAR, TEST_YEAR)
    parts = {
        "gaussian_nb": gaussian_nb_predictions(lab),
        "zscore_nb": zscore_nb_predictions(lab),
        "lda": lda_predictions(z),
        "qda": qda_predictions(z),
    }
    preds = None
    for name, df in parts.items():
        part = df.select(*WEEK, "label", "prediction").withColumn("model", F.lit(name))
        preds = part if preds is None else preds.unionByName(part)
    summary = bt.equity_summary(_model_curves(lab, preds), ["ticker", "model"])
    weeks = lab.where(F.col("year") == TEST_YEAR)
    hold = bt.final_balance(bt.buy_and_hold(weeks, ["ticker"]), ["ticker"], "buy_hold_final")
    return summary.join(hold, "ticker").select(
        "ticker", "model", "final_balance", "max_balance", "min_balance", "max_week", "min_week", "buy_hold_final"
    )
