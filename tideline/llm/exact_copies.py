"""Find documents with equal text, however many copies a text has.

1. Tasks reduce the copies among their own rows to one row for each text.
2. These rows meet by digest. A digest with a large share of all documents is
   salted, so that its rows meet in many groups.
3. The winners of salted groups are combined once more.

Each step compares whole texts; digests only decide where rows meet. Texts are
shuffled once, after step 1. Everything is done by DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import read_table
from tideline.llm.hot_keys import hot_keys, look_up
from tideline.session import materialize

#: Groups that the rows of a hot digest are dealt to.
SALTS = 64


def one_spaced(text: Column) -> Column:
    """``text`` with every run of white space as one space; null becomes empty."""
    # Single spaces are what most texts have between words, and they don't match.
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def mark_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Say for every document which of the documents with equal text stays.

    ``docs`` has doc_id and text (null: empty); other columns are ignored. Texts are equal if they
    differ in white space only. Returns one row for each input row: doc_id, keep_id (the smallest
    doc_id of the group), group_size in rows, kept, and the digest of the text.

    Rows that repeat the smallest doc_id are all kept. A null doc_id counts only if its group has no
    other. ``digest`` may give different texts the same value; that costs time but not correctness.
    """
    keyed = docs.select("doc_id", one_spaced(F.col("text")).alias("content")).withColumn("digest", digest(F.col("content")))
    digests = materialize(keyed.select("doc_id", "digest"))
    hot = hot_keys(digests, ["digest"])

    smallest, size = F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    marked = keyed.join(F.broadcast(hot.withColumn("hot", F.lit(True))), "digest", "left")
    salted = marked.withColumn("salt", F.when(F.col("hot"), F.spark_partition_id() % SALTS))
    merged = salted.groupBy("digest", "salt", "content").agg(smallest, size)
    # Only salted groups need their texts again.
    merged = materialize(merged.withColumn("content", F.when(F.col("salt").isNotNull(), F.col("content"))))
    combined = merged.where("salt is not null").groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    columns = ["digest", "keep_id", "group_size"]
    groups = merged.where("salt is null").select(columns).union(combined.select(columns))

    several = materialize(groups.groupBy("digest").count().where("count > 1").select("digest"))
    if several.isEmpty():
        found = look_up(digests, groups, ["digest"], hot)
    else:
        # Documents whose digest stands for several texts find their group by the text itself.
        clear = digests.join(several, "digest", "left_anti")
        found = look_up(clear, groups.join(several, "digest", "left_anti"), ["digest"])
        unclear = keyed.join(several, "digest", "left_semi")
        by_text = unclear.groupBy("digest", "content").agg(smallest, size)
        found = found.unionByName(unclear.join(by_text, ["digest", "content"]).drop("content"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def remove_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without rows whose text an earlier document has; all columns stay.

    A row without doc_id stays, since nothing tells it from others.
    """
    copies = mark_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies, which one of them stays, and the SHA-256 of their one-spaced text."""
    return mark_copies(read_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")
