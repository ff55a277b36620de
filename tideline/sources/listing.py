"""The securities listing and the download log.

The listing keeps every version of a ticker's entry (a rename writes a new
version); the current one has the latest ``updated_at``. Choosing it is a
``max_by`` aggregate per ticker, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.columns import clean_ticker

SECURITIES_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
LISTING_COLUMNS = ("ticker", "name", "exchange", "sector", "currency", "listed_on", "delisted_on", "updated_at", "n_versions")


def read_securities(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SECURITIES_SCHEMA).parquet(path)


def current_listing(securities: DataFrame) -> DataFrame:
    """One row per ticker: its latest version, the name trimmed, and how many versions it has.

    Exact copies of a version (same ticker and updated_at) count once.
    """
    fields = [c for c in ("name", "exchange", "sector", "currency", "listed_on", "delisted_on", "updated_at")]
    rows = securities.select(
        clean_ticker("ticker").alias("ticker"),
        F.regexp_replace("name", r"^\s+|\s+$", "").alias("name"),
        *fields[1:],
    )
    return (
        rows.groupBy("ticker")
        .agg(
            F.max_by(F.struct(*fields), "updated_at").alias("v"),
            F.count_distinct("updated_at").alias("n_versions"),
        )
        .select("ticker", "v.*", "n_versions")
        .select(*LISTING_COLUMNS)
    )


def listing_periods(securities: DataFrame) -> DataFrame:
    """Each ticker's versions with the days on which they were in force: ticker, sector, from_day and to_day, both inclusive.

    A version holds from the date of its ``updated_at``, the first one from the beginning. Of versions
    of one date, the latest holds. Every day belongs to exactly one version of a listed ticker.
    """
    day = F.to_date("updated_at")
    versions = securities.groupBy(clean_ticker("ticker").alias("ticker"), day.alias("day")).agg(F.max_by("sector", F.struct("updated_at", "sector")).alias("sector"))
    history = Window.partitionBy("ticker").orderBy("day")
    beginning, end = F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")
    return versions.select(
        "ticker",
        "sector",
        F.when(F.lag("day").over(history).isNull(), beginning).otherwise(F.col("day")).alias("from_day"),
        F.coalesce(F.date_sub(F.lead("day").over(history), 1), end).alias("to_day"),
    )
