"""Keep the clean bar, daily, weekly, value-at-risk and open-position tables current from bars read as a stream.

Delivered rows arrive in micro-batches, in any order of trade date: a late
or restated bar may touch any past day, so no watermark can close a day or a
week. The state is therefore the stored tables themselves, each partitioned
by ticker under one store folder; every micro-batch

1. writes its invalid rows to ``quarantine/`` under its batch id,
2. upserts its valid rows into ``bars/`` (the larger (loaded_at, bar_id)
   wins, as in the one-shot ingest),
3. rebuilds ``daily/``, ``weekly/``, ``value_at_risk/`` and ``positions/`` for
   the tickers it touched, from their stored current bars (a restated bar changes
   its own day and the next day's return, the weeks holding them, and every
   forecast and position since).

The tables are versioned (``tideline.sources.versions``): a micro-batch
writes new versions of the tickers it touched and publishes them last, so a
stop never loses stored rows. A replayed micro-batch derives the same rows
again. With the query's checkpoint (offsets and commits) the tables end up as
if every row had been processed exactly once. A ticker holds at most one row
per trading day, so rebuilding it is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideline.operators import features as ft
from tideline.operators import forecast as fc
from tideline.session import materialize
from tideline.sources import bars as src
from tideline.sources import versions

TABLES = ("bars", "daily", "weekly", "value_at_risk", "positions")


def read_bar_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered bars arriving as Parquet files in ``path``, a few files per micro-batch."""
    return spark.readStream.schema(src.BAR_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


STORED_BARS_SCHEMA = T.StructType([src.BAR_SCHEMA[c] for c in (*src.CURRENT_COLUMNS, "bar_id")])


def _dealt(rows: DataFrame, at_most: int) -> DataFrame:
    """Large ``rows`` dealt out by ticker into tasks of bounded size, however few shuffle partitions the session has."""
    return fc.dealt(rows, 1, at_most) if at_most > fc.TASK_ROWS else rows


def apply_micro_batch(batch: DataFrame, batch_id: int, store: str, tables: Sequence[str] = TABLES) -> None:
    """Fold one micro-batch of delivered rows into the stored tables."""
    spark = batch.sparkSession
    checked = src.with_validation(batch)
    bad = checked.where(F.col("reason").isNotNull()).select(
        "bar_id", "ticker", "trade_date", "batch_id", "loaded_at", "reason", F.lit(int(batch_id)).alias("micro_batch")
    )
    # The folder of a micro-batch depends on that micro-batch only, so a replay may write it again.
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("micro_batch").parquet(f"{store}/quarantine")

    good = checked.where(F.col("reason").isNull()).drop("reason")
    touched = materialize(good.select("ticker").distinct())
    if touched.isEmpty():
        return
    columns = (*src.CURRENT_COLUMNS, "bar_id")
    rows, n_rows = good.select(*columns), batch.count()
    stored = versions.read(spark, STORED_BARS_SCHEMA, f"{store}/bars", touched)
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns))
        n_rows += stored.count()
    payload = F.struct(*[F.col(c) for c in columns if c not in ("ticker", "trade_date")])
    merged = (
        _dealt(rows, n_rows)
        .groupBy("ticker", "trade_date")
        .agg(F.max_by(payload, F.struct("loaded_at", "bar_id")).alias("r"))
        .select("ticker", "trade_date", "r.*")
        .select(*columns)
    )
    versions.replace_tickers(merged, f"{store}/bars")
    if set(tables) <= {"bars"}:
        return

    daily_rows = ft.daily_table(_dealt(current_bars(spark, store).join(touched, "ticker", "left_semi"), n_rows))
    if "daily" in tables:
        versions.replace_tickers(daily_rows, f"{store}/daily")
        daily_rows = _dealt(daily(spark, store).join(touched, "ticker", "left_semi"), n_rows)
    if "weekly" in tables:
        versions.replace_tickers(ft.weekly_features(daily_rows).select(*ft.WEEKLY_COLUMNS), f"{store}/weekly")
    if "value_at_risk" in tables:
        versions.replace_tickers(ft.return_quantiles(daily_rows), f"{store}/value_at_risk")
    if "positions" in tables:
        versions.replace_tickers(fc.open_positions(daily_rows), f"{store}/positions")


def start(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    tables: Sequence[str] = TABLES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``tables`` current from a stream of delivered bars.

    ``available_now`` processes what has arrived and stops (a scheduled
    run); otherwise the query keeps running. Restarting with the same
    ``checkpoint`` resumes after the last committed micro-batch.
    """
    unknown = set(tables) - set(TABLES)
    if unknown:
        raise ValueError(f"unknown tables: {sorted(unknown)}")
    writer = stream.writeStream.foreachBatch(lambda df, i: apply_micro_batch(df, i, store, tables)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_bars(spark: SparkSession, store: str) -> DataFrame:
    """The stored current bar per (ticker, trade_date), as the one-shot ingest returns it."""
    return versions.read(spark, STORED_BARS_SCHEMA, f"{store}/bars").select(*src.CURRENT_COLUMNS)


def daily(spark: SparkSession, store: str) -> DataFrame:
    from tideline.plans.weekly import daily_schema

    return versions.read(spark, daily_schema(), f"{store}/daily").select(*ft.DAILY_COLUMNS)


WEEKLY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c == "ticker" else T.IntegerType() if c in ("year", "week_number", "n_days") else T.DoubleType()) for c in ft.WEEKLY_COLUMNS]
)


def weekly(spark: SparkSession, store: str) -> DataFrame:
    return versions.read(spark, WEEKLY_SCHEMA, f"{store}/weekly").select(*ft.WEEKLY_COLUMNS)


def value_at_risk(spark: SparkSession, store: str) -> DataFrame:
    """Each ticker's bad-day, typical and good-day return; empty while no ticker has two days."""
    schema = T.StructType.fromDDL("ticker string, n_days long, low_return double, median_return double, high_return double")
    stored = versions.read(spark, schema, f"{store}/value_at_risk")
    return stored if stored is not None else spark.createDataFrame([], schema)


def open_positions(spark: SparkSession, store: str) -> DataFrame:
    """What to hold next for each ticker as of its latest bar; empty before the first valid bar."""
    schema = T.StructType.fromDDL(
        "ticker string, last_date date, last_close double, forecast double, signal int, position string, "
        "entry_date date, entry_price double, days_held int, open_pl double"
    )
    stored = versions.read(spark, schema, f"{store}/positions")
    return stored if stored is not None else spark.createDataFrame([], schema)


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/quarantine")
