"""Jobs on the securities listing and the download log: the current listing,
Green-week shares by sector, what each download delivered, and what to fetch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.columns import GREEN, clean_ticker, safe_div
from tideline.plans.weekly import labelled
from tideline.session import materialize, table_path
from tideline.sources import bar_store
from tideline.sources import bars as src
from tideline.sources import listing as lst


def current_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every listed ticker, with its number of versions."""
    return lst.current_listing(lst.read_securities(spark, table_path(tables_dir, "securities")))


def sector_label_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and year: tickers, weeks and the share of Green weeks (percent).

    Weeks are labelled per ticker against that ticker-year's medians; the
    sector is the ticker's current listing (NULL for the benchmark and
    unclassified tickers). Per-ticker counts are taken first, so the join
    with the listing carries one row per (ticker, year), not per week.
    """
    per_ticker = labelled(spark, tables_dir).groupBy("ticker", "year").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.count_if(F.col("label") == GREEN).alias("green_weeks")
    )
    listing = current_securities(spark, tables_dir).select("ticker", "sector")
    joined = per_ticker.join(listing, "ticker", "left")
    agg = joined.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.sum("n_weeks").alias("n_weeks"),
        F.sum("green_weeks").alias("green_weeks"),
    )
    return agg.select(
        "sector",
        "year",
        "n_tickers",
        "n_weeks",
        "green_weeks",
        (F.lit(100.0) * safe_div(F.col("green_weeks"), F.col("n_weeks"))).alias("green_pct"),
    )


def download_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per download: what was requested against what arrived.

    Delivered rows are counted per download (repeats included), valid rows
    and distinct delivered tickers (cleaned) next to them; ``missing_tickers``
    are requested tickers with no delivered row. Requested tickers are matched
    with the distinct delivered ones row by row, so only the request's own list
    is ever gathered.
    """
    bars = src.with_validation(src.read_price_bars(spark, table_path(tables_dir, "price_bars")))
    delivered = bars.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNull()).alias("n_valid_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    batches = bar_store.read_batches(spark, table_path(tables_dir, "download_batches"))
    positions = bar_store.download_positions(batches).select("batch_id", "position")
    requested = F.array_distinct(F.transform("tickers", lambda t: clean_ticker(t)))
    arrived = bars.select("batch_id", "ticker").distinct().withColumn("arrived", F.lit(True))
    coverage = (
        batches.select("batch_id", F.explode(requested).alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .join(arrived, ["batch_id", "ticker"], "left")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_requested"),
            F.count("arrived").alias("n_delivered"),
            F.array_sort(F.collect_list(F.when(F.col("arrived").isNull(), F.col("ticker")))).alias("missing_tickers"),
        )
    )
    return (
        batches.join(positions, "batch_id")
        .join(delivered, "batch_id", "left")
        .join(coverage, "batch_id", "left")
        .select(
            "batch_id",
            "position",
            "source",
            "status",
            "range_start",
            "range_end",
            F.coalesce("n_requested", F.lit(0)).cast("int").alias("n_requested"),
            F.coalesce("n_delivered", F.lit(0)).cast("int").alias("n_delivered"),
            F.coalesce("missing_tickers", F.array().cast("array<string>")).alias("missing_tickers"),
            F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.col("n_valid_rows"), F.lit(0)).alias("n_valid_rows"),
            "first_date",
            "last_date",
        )
    )


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the date ranges in which the market traded but the ticker has no valid bar.

    A ticker is expected on each market day from its listing to the day before its delisting.
    ``n_invalid`` of a range's days were delivered, but only with invalid rows. The market's
    calendar has one row per trading day and is sent to all tasks.
    """
    bars = src.with_validation(src.read_price_bars(spark, table_path(tables_dir, "price_bars")))
    delivered = materialize(bars.groupBy("ticker", "trade_date").agg(F.bool_or(F.col("reason").isNull()).alias("valid")))
    market = delivered.where("valid").select("trade_date").distinct()
    market = materialize(market.withColumn("position", F.row_number().over(Window.orderBy("trade_date"))))
    first, last = market.agg(F.min("trade_date"), F.max("trade_date")).first()
    start = F.greatest("listed_on", F.lit(first).cast("date"))
    end = F.least(F.date_sub("delisted_on", 1), F.lit(last).cast("date"))
    listed = current_securities(spark, tables_dir).select("ticker", start.alias("start"), end.alias("end")).where("start <= end")
    expected = listed.select("ticker", F.explode(F.sequence("start", "end")).alias("trade_date")).join(F.broadcast(market), "trade_date")
    missing = expected.join(delivered, ["ticker", "trade_date"], "left").where("valid IS NULL OR NOT valid")
    run = F.col("position") - F.row_number().over(Window.partitionBy("ticker").orderBy("position"))
    return missing.withColumn("run", run).groupBy("ticker", "run").agg(
        F.min("trade_date").alias("gap_start"),
        F.max("trade_date").alias("gap_end"),
        F.count(F.lit(1)).alias("n_days"),
        F.count("valid").alias("n_invalid"),
    ).drop("run")
