"""Delivered daily bars: validation, quarantine and the current-bar table.

A download can deliver the same (ticker, trade_date) many times: re-fetched
stretches, repeated deliveries and dirty rows. The current bar of a key is
its valid row with the latest ``loaded_at`` (ties to the largest ``bar_id``).
Choosing it is a ``max_by`` aggregate, which Spark combines map-side before
the shuffle on (ticker, trade_date), so a hot ticker such as the benchmark,
delivered many times a day, never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.columns import clean_ticker

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")

BAR_SCHEMA = T.StructType(
    [
        T.StructField("bar_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CURRENT_COLUMNS = (
    "ticker",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "batch_id",
    "loaded_at",
)

CURRENT_SCHEMA = T.StructType([BAR_SCHEMA[c] for c in CURRENT_COLUMNS])

# Validation rules in the order they are checked; the first one broken is the reason.
RULES = ("null_price", "nan_price", "nonpositive_price", "inverted_range", "weekend")


def read_price_bars(spark: SparkSession, path: str) -> DataFrame:
    """Scan delivered bars with a fixed schema (no inference)."""
    return spark.read.schema(BAR_SCHEMA).parquet(path)


def invalid_reason() -> Column:
    """Name of the first validation rule a delivered row breaks, NULL when valid."""
    prices = [F.col(c) for c in PRICE_COLUMNS]
    any_null = F.lit(False)
    any_nan = F.lit(False)
    any_nonpositive = F.lit(False)
    for p in prices:
        any_null = any_null | p.isNull()
        any_nan = any_nan | F.isnan(p)
        any_nonpositive = any_nonpositive | (p <= 0)
    inverted = (F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close"))
    weekend = F.dayofweek("trade_date").isin(1, 7)
    return (
        F.when(any_null, F.lit(RULES[0]))
        .when(any_nan, F.lit(RULES[1]))
        .when(any_nonpositive, F.lit(RULES[2]))
        .when(inverted, F.lit(RULES[3]))
        .when(weekend, F.lit(RULES[4]))
    )


def with_validation(bars: DataFrame) -> DataFrame:
    """Clean the ticker and add ``reason`` (NULL for a valid row)."""
    return bars.withColumn("ticker", clean_ticker("ticker")).withColumn("reason", invalid_reason())


def quarantine_rows(bars: DataFrame) -> DataFrame:
    """Every delivered row that fails validation, once per delivered row."""
    return (
        with_validation(bars)
        .where(F.col("reason").isNotNull())
        .select("bar_id", "ticker", "trade_date", "batch_id", "loaded_at", "reason")
    )


def valid_rows(bars: DataFrame) -> DataFrame:
    return with_validation(bars).where(F.col("reason").isNull()).drop("reason")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the largest (loaded_at, bar_id).

    Exact repeated rows share both fields, so they collapse into one.
    """
    payload = F.struct(*[F.col(c) for c in CURRENT_COLUMNS if c not in ("ticker", "trade_date")])
    order = F.struct("loaded_at", "bar_id")
    return (
        rows.groupBy("ticker", "trade_date")
        .agg(F.max_by(payload, order).alias("bar"))
        .select("ticker", "trade_date", "bar.*")
        .select(*CURRENT_COLUMNS)
    )


def current_bars(bars: DataFrame) -> DataFrame:
    """The current valid bar per (ticker, trade_date); invalid rows never win."""
    return latest_per_key(valid_rows(bars))


def write_current_bars(current: DataFrame, path: str) -> None:
    """Write the current bars as Parquet partitioned by ticker (one file per ticker).

    The repartition on ticker is over deduplicated rows, whose count per ticker
    is bounded by the trading calendar.
    """
    (current.repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(path))


def read_current_bars(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(path).select(*CURRENT_COLUMNS)


def write_quarantine(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


def ingest(spark: SparkSession, bars_path: str, out_dir: str) -> DataFrame:
    """Validate delivered bars, write the clean table and the quarantine, return the clean table.

    Rerunning on the same input overwrites both tables with the same rows.
    """
    bars = read_price_bars(spark, bars_path)
    write_quarantine(quarantine_rows(bars), f"{out_dir}/quarantine")
    write_current_bars(current_bars(bars), f"{out_dir}/current_bars")
    return read_current_bars(spark, f"{out_dir}/current_bars")


def quarantine(spark: SparkSession, bars_path: str, out_dir: str) -> DataFrame:
    """Write and return the quarantine table of rows that fail validation."""
    bars = read_price_bars(spark, bars_path)
    write_quarantine(quarantine_rows(bars), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")
