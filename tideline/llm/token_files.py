"""Token id files compressed by a grammar.

Documents are sorted by id over the whole table and encoded in that order.
Every few megabytes of text become one block. In a block, frequent pairs of
neighbouring symbols are replaced by new symbols again and again (Re-Pair).
The block keeps the remaining symbols, the pair behind each new symbol, and
how many ids each new symbol stands for, so a reader finds and expands only
the symbols of the documents it wants.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.buffers import lists, read_table, slices
from tideline.llm.tokens import encoder, tokenizer_file
from tideline.session import shared_root

END_OF_TEXT = 2
#: Pairs replaced in one round, and how often a pair must occur. Rounds go on until no pair does.
PAIRS, LEAST_COUNT = 4096, 16
_BUCKETS = 1 << 20

_BLOCK = (
    "part int, start long, first_doc long, last_doc long, doc_ids array<long>, doc_tokens array<long>, "
    "symbols array<int>, vocabulary int, pairs array<int>, expansion array<int>"
)


def compress(ids: np.ndarray) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Symbols, the first new symbol, the pair behind each new symbol, and the ids each stands for."""
    symbols = ids.astype(np.int64)
    first = int(symbols.max(initial=-1)) + 1
    pairs, expansion = [np.empty((0, 2), np.int64)], np.empty(0, np.int64)
    while len(symbols) > 1:
        # Count hashed pairs first; only buckets with enough pairs are sorted.
        bucket = (symbols[:-1] * 0x9E3779B1 + symbols[1:] * 0x85EBCA77) >> 7 & (_BUCKETS - 1)
        frequent = np.flatnonzero(np.bincount(bucket, minlength=_BUCKETS)[bucket] >= LEAST_COUNT)
        found, kind, counts = np.unique(symbols[frequent] << 32 | symbols[frequent + 1], return_inverse=True, return_counts=True)
        chosen = np.argsort(-counts, kind="stable")[:PAIRS]
        chosen = chosen[counts[chosen] >= LEAST_COUNT]
        if not len(chosen):
            break
        number = np.full(len(found), -1)
        number[chosen] = np.arange(len(chosen))
        at, rule = frequent[number[kind] >= 0], number[kind][number[kind] >= 0]
        # Of overlapping places, take every other one from the left.
        run = np.concatenate([[True], np.diff(at) != 1])
        place = np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        at, rule = at[place % 2 == 0], rule[place % 2 == 0]
        symbols[at] = first + len(expansion) + rule
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols = symbols[left]
        made = np.stack([found[chosen] >> 32, found[chosen] & 0xFFFFFFFF], axis=1)
        sizes = np.concatenate([np.ones(first, np.int64), expansion])
        pairs.append(made)
        expansion = np.concatenate([expansion, sizes[made].sum(1)])
    return symbols, first, np.concatenate(pairs), expansion


def expand(symbols: np.ndarray, first: int, pairs: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    while (new := symbols >= first).any():
        out = np.repeat(symbols, 1 + new)
        left = (np.cumsum(1 + new) - 1 - new)[new]
        out[left], out[left + 1] = pairs[symbols[new] - first].T
        symbols = out
    return symbols


def decode(symbols: np.ndarray, first: int, pairs: np.ndarray, expansion: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that hold them."""
    sizes = np.ones(len(symbols), np.int64)
    new = symbols >= first
    sizes[new] = expansion[symbols[new] - first]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    begin = int(ends[a] - sizes[a]) if a < len(ends) else 0
    return expand(symbols[a:b], first, pairs)[start - begin : stop - begin]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END_OF_TEXT) -> None:
    """Encode texts in ascending doc_id order and write them to ``path`` as compressed blocks.

    ``docs`` has an integer doc_id and text (null: empty, so only the end id); other columns are
    ignored. Rows with equal doc_id stay side by side, ordered by a hash of their text. Rows without
    doc_id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, part = 0, TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            ids, sizes = encoder(shared.value).encode(batch["text"].to_pylist(), end)
            symbols, first, pairs, expansion = compress(ids)
            docs = batch["doc_id"]
            one = lambda x, kind: lists(pa.array(x, kind), [len(x)])
            bounds = pc.min_max(docs)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([start]), *(pa.array([bounds[x].as_py()], pa.int64()) for x in ("min", "max")),
                    lists(docs, [len(docs)]), one(sizes, pa.int64()), one(symbols, pa.int32()),
                    pa.array([first], pa.int32()), one(pairs.ravel(), pa.int32()), one(expansion, pa.int32()),
                ],
                names,
            )
            start += len(ids)

    names = [x.split()[0] for x in _BLOCK.split(", ")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, _BLOCK).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    With ``first_doc`` or ``last_doc``, only blocks and symbols of documents in that range are read, and
    none without doc_id.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row per written partition, so this running total is small whatever the data.
    parts = blocks.select("part", (F.col("start") + F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda n, x: n + x)).alias("stop"))
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("part").agg(F.max("stop").alias("n")).select("part", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("before"))
    if first_doc is not None:
        blocks = blocks.where(F.col("last_doc") >= first_doc)
    if last_doc is not None:
        blocks = blocks.where(F.col("first_doc") <= last_doc)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                array = lambda name: row[name].values.to_numpy(zero_copy_only=False)
                docs, sizes, pairs = row["doc_ids"].values, array("doc_tokens"), array("pairs").reshape(-1, 2)
                chosen = np.ones(len(docs), bool)
                for bound, compare in ((first_doc, pc.greater_equal), (last_doc, pc.less_equal)):
                    if bound is not None:
                        chosen &= pc.fill_null(compare(docs, bound), False).to_numpy(zero_copy_only=False)
                inside = np.flatnonzero(chosen)
                if not len(inside):
                    continue
                a, b = inside[0], inside[-1] + 1
                ends = np.cumsum(sizes)
                begin = int(ends[a] - sizes[a])
                ids = decode(array("symbols"), row["vocabulary"].as_py(), pairs, array("expansion"), begin, int(ends[b - 1])).astype("<u4")
                cuts = [0, *(ends[a:b] - begin).tolist()]
                crc = [zlib.crc32(ids[x:y]) for x, y in zip(cuts, cuts[1:])]
                start = row["start"].as_py() + ends[a:b] - sizes[a:b]
                columns = [pa.array(np.full(b - a, row["part"].as_py(), np.int32)), docs[a:b], pa.array(start), pa.array(sizes[a:b]), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(lists(pa.array(ids.astype(np.int32)), sizes[a:b]))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["part", "doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    found = blocks.mapInArrow(read, "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), *names[3:])


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as word-level BPE ids, then list from the files where each document lies."""
    path = f"{shared_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path, with_ids=False)
