"""Turn a raw document table into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents the
step before it kept, and the folder of input tables. All but the last return
documents with the columns they got; the last returns the sequences with their
token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import read_table
from tideline.llm.decontamination import remove_contaminated
from tideline.llm.packing import pack_documents
from tideline.llm.private_data import redact
from tideline.llm.simhash import remove_near_duplicates
from tideline.llm.tokens import tokenizer_file
from tideline.llm.toxicity import fit_toxicity_model, remove_toxic
from tideline.session import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents and drop those that score as toxic."""
    return remove_toxic(docs, fit_toxicity_model(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints at most three bits apart."""
    return remove_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts, and keep n_chars true."""
    found = redact(docs)
    if "n_chars" not in docs.columns:
        return found
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack their ids into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("private data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    root = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
