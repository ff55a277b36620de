"""Labelled flower measurements: cleaning, class recoding and a seeded hold-out split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The three species names in their canonical spelling.
SPECIES = ("Iris-nivea", "Iris-palustra", "Iris-tardiva")
MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

UNREADABLE = "unreadable"

SCHEMA = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("species", T.StringType())]
)


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def read_measurements_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same table from CSV files without a header, with the fields in schema order.

    ``unreadable`` is the raw text of a record with another number of fields or with text where a
    number belongs, and NULL for the others. Quoted fields may hold commas, doubled quotes and line
    breaks, so a file is read as a whole by one task: deliver large tables in many files.
    """
    schema = T.StructType([*SCHEMA, T.StructField(UNREADABLE, T.StringType())])
    options = {"header": False, "multiLine": True, "escape": '"', "columnNameOfCorruptRecord": UNREADABLE}
    return spark.read.schema(schema).csv(path, **options)


def canonical_species() -> F.Column:
    """Species trimmed and matched case-insensitively to a canonical name; NULL when unknown."""
    s = F.lower(F.regexp_replace("species", r"(?U)^\s+|\s+$", ""))
    out = F.lit(None).cast("string")
    for name in reversed(SPECIES):
        out = F.when(s == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def drop_reason() -> F.Column:
    any_null = F.lit(False)
    for m in MEASURES:
        any_null = any_null | F.col(m).isNull()
    return (
        F.when(F.col("species").isNull(), F.lit("null_species"))
        .when(canonical_species().isNull(), F.lit("unknown_species"))
        .when(any_null, F.lit("null_measurement"))
    )


def clean_measurements(rows: DataFrame) -> DataFrame:
    """One row per usable sample_id with canonical species; exact repeats count once."""
    usable = rows.where(drop_reason().isNull()).withColumn("species", canonical_species())
    return usable.dropDuplicates(["sample_id"]).select("sample_id", *MEASURES, "species")


def drop_report(rows: DataFrame) -> DataFrame:
    """Number of dropped rows by cause, repeated rows counted as their own cause."""
    reason = drop_reason()
    tagged = rows.withColumn("_reason", reason)
    dropped = tagged.where(F.col("_reason").isNotNull()).groupBy(F.col("_reason").alias("cause")).count()
    kept = tagged.where(F.col("_reason").isNull())
    repeats = kept.groupBy("sample_id").count().agg(F.sum(F.col("count") - 1).alias("count"))
    return dropped.unionByName(repeats.select(F.lit("repeated_row").alias("cause"), F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def one_vs_rest(clean: DataFrame, species=SPECIES) -> DataFrame:
    """One row per (sample, target species): +1 for that species, -1 for the others."""
    targets = F.explode(F.array(*[F.lit(s) for s in species])).alias("species_target")
    rows = clean.select("sample_id", "species", targets)
    target = F.when(F.col("species") == F.col("species_target"), F.lit(1)).otherwise(F.lit(-1))
    return rows.select("sample_id", "species_target", target.alias("target"))


def holdout_flag(seed: int = 0) -> F.Column:
    """True for test rows: the first 32 bits of md5('seed:sample_id') below 2^31.

    The assignment depends only on (seed, sample_id), never on row order or
    partitioning, and md5 is available in SQL engines for cross-checking.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("sample_id").cast("string")))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return bits < F.lit(2**31)


def holdout_split(clean: DataFrame, seed: int = 0) -> DataFrame:
    return clean.select("sample_id", F.when(holdout_flag(seed), F.lit("test")).otherwise(F.lit("train")).alias("split"))
