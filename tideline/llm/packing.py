"""Pack documents into training sequences of equal length.

A document's tokens are cut into full sequences, and the rest into pieces of at
most ``REST_TOKENS``, since windows of several small pieces come out fuller.
Small pieces are dealt into groups of about ``GROUP_PIECES``, or more where
they are so short that these would fill few windows. Each group is
divided into windows by the multiway differencing method of Karmarkar and
Karp: every piece starts as a partition of its own, and the two partitions with the largest imbalance
are merged, the fullest windows of one with the emptiest of the other. The
windows come out nearly equal. If the fullest exceeds the sequence length,
the group gets more windows.
"""

from __future__ import annotations

import heapq
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import lists, ranges, read_table, slices
from tideline.llm.tokens import encoder, tokenizer_file
from tideline.session import shared_root

SEQUENCE_TOKENS = 2048
REST_TOKENS = 512
END_OF_TEXT = 1
GROUP_PIECES = 600
#: Windows that the pieces of a group should fill at least.
GROUP_WINDOWS = 32
#: Bytes of text that make a token, roughly. Only the size of groups depends on it.
TOKEN_BYTES = 4
#: What a sequence tells of each of its pieces.
PIECE = ["doc_id", "start", "length", "doc_tokens", "offset"]


def partition_evenly(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of each size, with nearly equal sums, by multiway differencing."""
    n = len(sizes)
    parent = np.arange(2 * n + 1)
    # A partition: sums of its windows, largest first, and the node that stands for each window's content (-1: none).
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[0], nodes[0] = size, i
        heap.append((-size, i, sums, nodes))
    heapq.heapify(heap)
    free = n
    while len(heap) > 1:
        _, order, sums, nodes = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        sums = sums + other[::-1]
        others = others[::-1]
        both = (nodes >= 0) & (others >= 0)
        made = free + np.arange(int(both.sum()))
        free += len(made)
        parent[nodes[both]] = parent[others[both]] = made
        nodes = np.where(both, 0, np.maximum(nodes, others))
        nodes[both] = made
        by = np.argsort(-sums, kind="stable")
        sums, nodes = sums[by], nodes[by]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, nodes))
    window = np.full(len(parent), -1)
    if heap:
        nodes = heap[0][3]
        window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    root = np.arange(n)
    while (up := parent[root] != root).any():
        root = np.where(up, parent[root], root)
    return window[root]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Windows of at most ``capacity`` for sizes up to it: as few as even partitions allow."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = partition_evenly(sizes, windows)
        fullest = int(np.bincount(window, sizes).max()) if len(sizes) else 0
        if fullest <= capacity:
            return window
        windows += max(1, windows * (fullest - capacity) // (8 * capacity))


def cut_pieces(docs: DataFrame, tokenizer: str, end: int = END_OF_TEXT, length: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize texts and cut each into full sequences and pieces of the rest.

    ``docs`` has doc_id and text (null: empty); other columns are ignored.
    Returns doc_id, start, length, ids_crc32, doc_tokens and, if asked, ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches):
        for batch in slices(batches, "text"):
            ids, sizes = encoder(shared.value).encode(batch["text"].to_pylist(), end)
            full = sizes // length
            pieces = full - (-(sizes % length) // rest)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            order = ranges(np.zeros(len(sizes), np.int64), pieces)
            start = np.minimum(order, full[doc]) * length + np.maximum(order - full[doc], 0) * rest
            size = np.minimum(sizes[doc] - start, np.where(order < full[doc], length, rest))
            begin = np.cumsum(sizes)[doc] - sizes[doc] + start
            data = ids.astype("<u4", copy=False)
            crc = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + size).tolist())]
            columns = [batch["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(crc, pa.int64()), pa.array(sizes[doc])]
            if with_ids:
                columns.append(lists(pa.array(ids.view(np.int32)), size))
            yield pa.RecordBatch.from_arrays(columns, names)

    rest = min(REST_TOKENS, length)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def group_count(pieces: int, tokens: int, length: int) -> int:
    """Groups for so many small pieces out of so many tokens."""
    return min(pieces // GROUP_PIECES, tokens // (GROUP_WINDOWS * length)) + 1


def deal(pieces: DataFrame, groups: int) -> DataFrame:
    """Bring the pieces of each group together, the longest first. A piece's group depends on doc_id and start only."""
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return keyed.repartition("_group").sortWithinPartitions("_group", F.desc("length"), "doc_id", "start")


def place(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Add sequence_id and offset to dealt pieces, and put the pieces of a sequence one after the other.

    Full pieces need no partner and pass at once, so only the small pieces of one group are held.
    """

    def placed(part, window, offset):
        sequence = part["_group"].to_numpy() * (1 << 32) + window
        return part.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    def fill():
        if small:
            part = pa.concat_batches(small)
            window = fill_windows(part["length"].to_numpy(), length)
            order = np.argsort(window, kind="stable")
            part, window = part.take(pa.array(order)), window[order]
            begin = np.cumsum(part["length"].to_numpy()) - part["length"].to_numpy()
            yield placed(part, full + window, begin - begin[np.searchsorted(window, window)])

    group, full, small = None, 0, []
    for batch in batches:
        groups = batch["_group"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if groups[start] != group:
                yield from fill()
                group, full, small = groups[start], 0, []
            part = batch.slice(start, end - start)
            whole = int((part["length"].to_numpy() >= length).sum())
            if whole:
                yield placed(part.slice(0, whole), full + np.arange(whole), np.zeros(whole, np.int64))
                full += whole
            if whole < part.num_rows:
                small.append(part.slice(whole))
    yield from fill()


def join(batches: Iterable[pa.RecordBatch], length: int, padding: int) -> Iterator[pa.RecordBatch]:
    """Put the ids of placed pieces together. The pieces of a sequence follow one another, maybe over several batches."""

    def joined(parts):
        part = pa.concat_batches(parts)
        sequence, sizes = part["sequence_id"].to_numpy(), part["length"].to_numpy()
        first = np.flatnonzero(np.diff(sequence, prepend=sequence[0] - 1))
        tokens = np.add.reduceat(sizes, first)
        ids = np.full((len(first), length), padding, np.int32)
        ids[np.arange(length) < tokens[:, None]] = part["ids"].flatten().to_numpy()
        pieces = pa.StructArray.from_arrays([part[name] for name in PIECE], PIECE)
        columns = [
            pa.array(sequence[first]),
            pa.array(tokens),
            lists(pa.array(ids.ravel()), np.full(len(first), length)),
            lists(pieces, np.diff(first, append=len(sequence))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["sequence_id", "n_tokens", "ids", "pieces"])

    open_parts = []
    for batch in batches:
        if batch.num_rows:
            sequence = batch["sequence_id"].to_numpy()
            ended = int(np.flatnonzero(np.append(True, sequence != sequence[-1]))[-1])
            if open_parts and sequence[0] != open_parts[-1]["sequence_id"][-1].as_py():
                yield joined(open_parts)
                open_parts = []
            if ended:
                yield joined([*open_parts, batch.slice(0, ended)])
                open_parts = []
            open_parts.append(batch.slice(ended))
    if open_parts:
        yield joined(open_parts)


def sequence_schema(pieces: DataFrame) -> str:
    fields = ", ".join(f"{name}: {pieces.schema[name].dataType.simpleString() if name in pieces.columns else 'bigint'}" for name in PIECE)
    return f"sequence_id long, n_tokens long, ids array<int>, pieces array<struct<{fields}>>"


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence and its offset there.

    ``pieces`` has doc_id, start and length (1 to ``length``), and is read
    twice. Other columns stay. Groups hold about as many pieces or tokens whatever
    the data; which pieces share a group depends on doc_id and start only. Repeated
    rows are pieces of their own.
    """
    small = pieces.where(F.col("length") < length).agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return deal(pieces, group_count(*small, length)).mapInArrow(lambda batches: place(batches, length), schema)


def sequences(packed: DataFrame, length: int = SEQUENCE_TOKENS, padding: int = 0) -> DataFrame:
    """Put the ids of packed pieces together, in whatever order the pieces come.

    Returns sequence_id, n_tokens, ``length`` ids with padding at the end, and
    pieces: the doc_id, start, length, doc_tokens and offset of each piece in the sequence.
    """
    together = packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return together.mapInArrow(lambda batches: join(batches, length, padding), sequence_schema(packed))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, padding: int = 0) -> DataFrame:
    """Training sequences that hold every token of the documents once, with the columns of ``sequences``.

    The documents and their bytes are counted first, which sets the number of groups:
    a document leaves about two small pieces. Texts are encoded once, and their ids are shuffled once.
    """
    pieces = cut_pieces(docs, tokenizer, length=length, with_ids=True).drop("ids_crc32")
    count, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()
    dealt = deal(pieces, group_count(2 * count, count + size // TOKEN_BYTES, length))
    return dealt.mapInArrow(lambda batches: join(place(batches, length), length, padding), sequence_schema(pieces))


def piece_digests(packed: DataFrame) -> DataFrame:
    """One row for each piece in packed sequences: where it lies, and the CRC-32 of its ids there as little-endian 32-bit numbers."""

    def digest(batches):
        for batch in batches:
            counts = batch["pieces"].value_lengths().to_numpy()
            pieces, data = batch["pieces"].flatten(), batch["ids"].flatten().to_numpy().view("<u4")
            sizes = batch["ids"].value_lengths().to_numpy().astype(np.int64)
            column = dict(zip(PIECE, pieces.flatten()))
            begin = np.repeat(np.cumsum(sizes) - sizes, counts) + column["offset"].to_numpy()
            end = begin + column["length"].to_numpy()
            column["ids_crc32"] = pa.array([zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), end.tolist())], pa.int64())
            column["sequence_id"] = batch["sequence_id"].take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([column[name] for name in names], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    doc = packed.schema["pieces"].dataType.elementType["doc_id"].dataType.simpleString()
    return packed.mapInArrow(digest, f"doc_id {doc}, " + ", ".join(f"{name} long" for name in names[1:]))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into written sequences of 2048 byte-level BPE tokens, and list the pieces that these hold."""
    path = f"{shared_root(spark)}/sequences-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).write.parquet(path)
    return piece_digests(spark.read.parquet(path))
