"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found in a grid. A fingerprint's 64
bits form 32 segments of two bits, and its point in the grid is the number of
set bits in each segment. Two fingerprints differ in at least as many bits as
the Manhattan distance of their points. Counts are written in unary, so that
this distance is itself a number of differing bits.

The segments form ``max_bits`` + 3 blocks. Points within the distance agree in
at least three blocks, so every choice of three blocks gives a cell that both
share. Cells with many fingerprints are compared in parts. A cell returns a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import read_table, slices
from tideline.llm.cells import deal_cells
from tideline.llm.components import connected_components
from tideline.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints of a cell that one comparison takes; larger cells are compared part by part.
CELL_PART = 2048

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD_BITS = 0x5555555555555555
_KEPT_BLOCKS = 3


def text_fingerprints(texts: list[bytes | None], words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is set if it is in over half of the shingles' hashes."""
    hashes, counts = [], []
    for text in texts:
        parts = (text or b"").translate(_LOWER).split()
        joined = b" ".join(parts)
        ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        stops = ends[words - 1 :].tolist() or ends[-1:].tolist()
        hashes += [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)]
        counts.append(len(stops))
    counts = np.array(counts, np.int64)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        sums = np.add.reduceat(bits, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * sums > counts[some, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and 64-bit fingerprint (as a signed long) of every text; null and empty texts have 0."""

    def run(batches):
        for batch in slices(batches, "text", 2 << 20):
            found = text_fingerprints(batch["text"].cast(pa.binary()).to_pylist(), words)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def _block_masks(max_bits: int) -> list[int]:
    """Bits that each choice of blocks keeps, as signed longs."""
    blocks = np.array_split(np.arange(32), max_bits + _KEPT_BLOCKS)
    masks = [sum(3 << (2 * int(s)) for b in kept for s in b) for kept in combinations(blocks, _KEPT_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(found: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints within ``max_bits`` connect, one fewer than each group has members."""
    points = (found | found >> np.uint64(1)) & np.uint64(_ODD_BITS) | (found & found >> np.uint64(1) & np.uint64(_ODD_BITS)) << np.uint64(1)
    left, stack, a, b = np.arange(len(found)), [], [], []
    while len(left) or stack:
        if not stack:
            stack, left = [left[0]], left[1:]
        at = stack.pop()
        near = np.bitwise_count(points[left] ^ points[at]) <= max_bits
        near[near] = np.bitwise_count(found[left[near]] ^ found[at]) <= max_bits
        a.append(np.full(int(near.sum()), ids[at]))
        b.append(ids[left[near]])
        stack.extend(left[near].tolist())
        left = left[~near]
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all rows whose fingerprints are within ``max_bits``, directly or in steps.

    ``marked`` has one row per fingerprint with an id.
    """
    point = F.expr(f"((fingerprint | shiftrightunsigned(fingerprint, 1)) & {_ODD_BITS}L) | shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & {_ODD_BITS}L, 1)")
    cells = F.array(*(F.struct(F.lit(i).alias("choice"), point.bitwiseAND(F.lit(m)).alias("place")) for i, m in enumerate(_block_masks(max_bits))))
    placed = marked.select("doc_id", "fingerprint", F.explode(cells).alias("cell")).select("doc_id", "fingerprint", "cell.*")
    together = (
        deal_cells(placed, ["choice", "place"], "fingerprint", CELL_PART)
        .groupBy("choice", "place", "i", "j")
        .agg(F.collect_list("doc_id").alias("ids"), F.collect_list("fingerprint").alias("found"))
        .where(F.size("ids") > 1)
        .select("ids", "found")
    )

    def compare(batches):
        for batch in batches:
            for ids, found in zip(batch["ids"], batch["found"]):
                a, b = spanning_links(found.values.to_numpy().view(np.uint64), ids.values.to_numpy(), max_bits)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return together.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or in steps.

    ``docs`` has an integer doc_id and text; other columns are ignored. Returns doc_id, fingerprint
    (signed long) and component_id, the smallest doc_id of the group; a document without near
    duplicates is a group of its own. Rows without doc_id are left out.
    """
    found = materialize(fingerprints(docs.where(F.col("doc_id").isNotNull()), words))
    marked = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("doc_id")))
    groups = connected_components(fingerprint_links(marked, max_bits))
    named = marked.join(groups, marked["doc_id"] == groups["node"], "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group; all columns stay.

    Rows without doc_id stay, and so do repeated rows of a document that stays.
    """
    groups = near_duplicates(docs, words, max_bits)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
