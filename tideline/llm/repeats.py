"""Remove passages that repeat an earlier document, found by suffix arrays.

A passage of ``LENGTH`` bytes is a repeat if it also starts in a document with
a smaller doc_id. Every passage is assigned to one anchor: of the strings of
``GRAM`` bytes in it, the first with the smallest hash. Equal passages have
equal anchors, so all copies of a passage meet where their anchor is dealt to.

1. Anchors that only one document has are dropped; most are.
2. The text around each remaining anchor goes to the anchor's bucket. There, a
   suffix array is built over it. A stack scan of the common prefixes of
   neighbours gives the tree of common-prefix intervals. An interval whose
   suffixes are preceded by different bytes can't be extended to the left: it is
   a maximal repeat, and the interval holds all its occurrences.
3. Each document loses the occurrences that some earlier document also has.

What a slice of documents shares within itself is settled there, so a passage
that very many documents share reaches its bucket once for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import ranges, read_table, slices, text_bytes

LENGTH = 50
GRAM = 20
#: Text for each bucket, on average. One call holds what a bucket gets of it.
BUCKET_BYTES = 16 << 20
#: Parts of a bucket, for which suffix arrays are built one after the other.
PARTS = 16
#: Stands for "several documents" where a doc_id is expected.
_SEVERAL = np.iinfo(np.int64).min
_CHUNK = 4 << 20
_REACH = LENGTH - GRAM + 1
#: Bytes around an anchor that its passages can cover.
_AROUND = LENGTH + _REACH - 1


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every place."""
    word = data.astype(np.uint64)
    for size in (1, 2, 4):
        word = word[:-size] | word[size:] << np.uint64(8 * size)
    n = len(data) - GRAM + 1
    out = word[:n] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += word[8 : 8 + n]
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    out += word[GRAM - 8 : GRAM - 8 + n]
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ out >> np.uint64(31)


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all passages: hash, document row, and the first and last passage start they stand for.

    Consecutive passages mostly share an anchor, so there is one for about sixteen bytes.
    """
    found = []
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    for begin in range(0, len(data) - LENGTH + 1, _CHUNK):
        part = data[begin : begin + _CHUNK + LENGTH - 1]
        hashes = _gram_hashes(part)
        # The low bits hold the place, so the minimum is the first of equal hashes.
        least = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while reach < _REACH:
            step = min(reach, _REACH - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        starts = np.flatnonzero(inside[begin : begin + len(least)])
        anchor = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], np.diff(anchor) != 0])[: len(anchor)])
        last = np.append(new[1:], len(anchor)) - 1 if len(new) else new
        found.append((hashes[anchor[new]], begin + starts[new], begin + starts[last]))
    hashes, first, last = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2)
    return hashes, np.searchsorted(offsets, first, "right") - 1, first, last


def _key(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the high 32 bits, the rest of the hash in the low ones."""
    return ((hashes % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)).astype(np.int64)


def _bucket_rows(bucket: np.ndarray, columns: list[np.ndarray], passing: np.ndarray, spread: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its entries as bytes. Rows of ``passing`` only travel along, dealt by ``spread``."""
    order, along = np.argsort(bucket, kind="stable"), np.argsort(spread, kind="stable")
    bucket, spread = bucket[order], spread[along]
    columns, passing = [c[order] for c in columns], passing[along]
    used = np.union1d(bucket, spread)
    cut = lambda x, by: [x[a:b].tobytes() for a, b in zip(np.searchsorted(by, used), np.searchsorted(by, used, "right"))]
    arrays = [pa.array(used.astype(np.int32)), *(pa.array(cut(c, bucket), pa.binary()) for c in columns), pa.array(cut(passing, spread), pa.binary())]
    yield pa.RecordBatch.from_arrays(arrays, names)


def _read(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _windows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``_AROUND`` bytes from every start, with zeros beyond the size."""
    padded = np.concatenate([data, np.zeros(_AROUND, np.uint8)])
    out = np.lib.stride_tricks.sliding_window_view(padded, _AROUND)[starts]
    out[np.arange(_AROUND) >= sizes[:, None]] = 0
    return out


def earliest_copies(around: np.ndarray, sizes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows have no equal row of an earlier document."""
    whole = np.concatenate([sizes[:, None].astype(np.uint8), around], axis=1)
    _, group = np.unique(whole.view(f"S{_AROUND + 1}").ravel(), return_inverse=True)
    earliest = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, doc)
    return doc == earliest[group]


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id and key of every anchor that at least two documents have."""

    def collect(batches):
        for batch in slices(batches, "text"):
            hashes, row, _, _ = find_anchors(*text_bytes(batch["text"]))
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            pairs = np.unique(np.stack([_key(hashes, buckets), ids[row]]), axis=1)
            key, doc = pairs
            new = np.concatenate([[True], np.diff(key) != 0])[: len(key)]
            group = np.cumsum(new) - 1
            met = np.bincount(group)[group] > 1 if len(group) else new
            # Of an anchor that documents of this slice share, the bucket only hears that it is shared.
            sent = ~met | new
            doc_sent = np.where(met, _SEVERAL, doc)[sent]
            yield from _bucket_rows(key[sent] >> 32, [(key[sent] & 0xFFFFFFFF).astype("<u4"), doc_sent.astype("<i8")], pairs.T[met], doc[met] % buckets, ["bucket", "grams", "docs", "known"])

    def compare(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        gram, doc = _read(table, "grams", "<u4"), _read(table, "docs", "<i8")
        order = np.argsort(gram, kind="stable")
        gram, doc = gram[order], doc[order]
        new = np.concatenate([[True], np.diff(gram) != 0])[: len(gram)]
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        least = np.minimum.reduceat(doc, starts) if len(gram) else doc
        several = (least == _SEVERAL) | (least != np.maximum.reduceat(doc, starts)) if len(gram) else new
        keep = several[group] & (doc != _SEVERAL) if len(gram) else new
        known = _read(table, "known", "<i8").reshape(-1, 2)
        return pa.table({"doc_id": np.concatenate([doc[keep], known[:, 1]]), "anchor": np.concatenate([(bucket << 32) + gram[keep].astype(np.int64), known[:, 0]])})

    rows = docs.mapInArrow(collect, "bucket int, grams binary, docs binary, known binary")
    return rows.groupBy("bucket").applyInArrow(compare, "doc_id long, anchor long")


def prefix_intervals(common: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Intervals of the suffix array with a common prefix of at least ``least``: length, first, last, parent.

    ``common[i]`` is the common prefix of suffixes i - 1 and i. A stack holds the open intervals; a
    smaller common prefix closes those that are longer. Children come before their parents, and the
    outermost have parent -1.
    """
    length, first, last, parent = [], [], [], []
    stack: list[tuple[int, int, list[int]]] = [(0, 0, [])]
    places = np.flatnonzero((common[1:] >= least) | (common[:-1] >= least)) + 1 if len(common) else []
    for i, h in [*zip(places.tolist() if len(places) else [], common[places].tolist() if len(places) else []), (len(common), 0)] if len(common) else []:
        h = h if h >= least else 0
        begin, inner = i - 1, []
        while stack[-1][0] > h:
            depth, begin, children = stack.pop()
            children += inner
            node = len(length)
            for child in children:
                parent[child] = node
            length.append(depth)
            first.append(begin)
            last.append(i - 1)
            parent.append(-1)
            inner = [node]
        if stack[-1][0] < h:
            stack.append((h, begin, inner))
        elif h:
            stack[-1][2].extend(inner)
    return tuple(np.array(x, np.int64) for x in (length, first, last, parent))


def maximal_repeats(text: np.ndarray, sizes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of maximal repeats that an earlier document also has: row, start in the row, length.

    ``text`` holds all rows one after the other, ``sizes`` their lengths (at most ``_AROUND``), ``doc``
    their documents. Each suffix gives its longest such repeat, unless the suffix before it gives a longer one.
    """
    begin = np.cumsum(sizes) - sizes
    count = np.maximum(sizes - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(sizes)), count)
    start = ranges(np.zeros(len(sizes), np.int64), count)
    left = np.where(start > 0, text[np.maximum(begin[row] + start - 1, 0)].astype(np.int64), -1 - np.arange(len(row)))
    rest = sizes[row] - start
    suffix = _windows(text, begin[row] + start, rest)
    order = np.argsort(suffix.view(f"S{_AROUND}").ravel(), kind="stable")
    suffix, rest, left, row, start = suffix[order], rest[order], left[order], row[order], start[order]
    common = np.zeros(len(order), np.int64)
    if len(order) > 1:
        differ = suffix[1:] != suffix[:-1]
        common[1:] = np.minimum(np.where(differ.any(1), differ.argmax(1), _AROUND), np.minimum(rest[1:], rest[:-1]))
    length, first, last, parent = prefix_intervals(common, LENGTH)
    if not len(length):
        return (np.empty(0, np.int64),) * 3
    change = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])
    maximal = change[last] > change[first]
    owner = doc[row]
    earliest = np.minimum.reduceat(np.append(owner, 0), np.stack([first, last + 1], 1).ravel())[::2]
    # The innermost interval of each suffix: outer ones are written first.
    node = np.full(len(order), -1)
    for k in range(len(length) - 1, -1, -1):
        node[first[k] : last[k] + 1] = k
    while (up := (node >= 0) & (earliest[node] >= owner)).any():
        node[up] = parent[node[up]]
    taken = np.flatnonzero((node >= 0) & maximal[node])
    return row[taken], start[taken], length[node[taken]]


def merge_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows of document, start and end with touching spans of a document joined."""
    if not len(doc):
        return np.empty((0, 3), np.int64)
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    # Shift each document beyond the one before, so that one running maximum serves all.
    rank = np.cumsum(np.concatenate([[0], np.diff(doc) != 0]))
    shift = rank * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])
    at = np.flatnonzero(new)
    return np.stack([doc[at], start[at], (reach - shift)[np.append(at[1:], len(doc)) - 1]], axis=1)


def repeated_spans(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """doc_id, start and end (bytes) of passages that also occur in a document with a smaller doc_id.

    ``docs`` has a unique integer doc_id and text. Spans of a document may touch or overlap; together
    they cover exactly the repeated bytes. The number of ``buckets`` grows with the text, from the
    number of shuffle partitions on.
    """
    source = docs.select("doc_id", "text")
    if not buckets:
        total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_BYTES))
    marked = shared_anchors(source.where(F.col("doc_id").isNotNull()), buckets).groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))

    def surroundings(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            hashes, row, first, last = find_anchors(data, offsets)
            key = _key(hashes, buckets)
            # An anchor that another document of the slice shares may be taken too; that only adds work.
            kept = np.isin(key, batch["anchors"].flatten().to_numpy())
            key, row, first, last = key[kept], row[kept], first[kept], last[kept]
            if not len(key):
                continue
            doc, size = batch["doc_id"].to_numpy(zero_copy_only=False)[row], last - first + LENGTH
            around = _windows(data, first, size)
            # Equal surroundings within the slice: only the earliest document's go on.
            later = ~earliest_copies(around, size, doc)
            start = first - offsets[row]
            known = merge_spans(doc[later], start[later], (start + size)[later])
            go = np.flatnonzero(~later)
            go = go[np.argsort(key[go] >> 32, kind="stable")]
            bucket = key[go] >> 32
            text = around[go][np.arange(_AROUND) < size[go][:, None]]
            ends = np.cumsum(size[go])
            used = np.unique(np.concatenate([bucket, known[:, 0] % buckets]))
            low, high = np.searchsorted(bucket, used), np.searchsorted(bucket, used, "right")
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(low, high)], pa.binary())
            at = np.concatenate([[0], ends])
            pieces = pa.array([zstandard.compress(text[at[a] : at[b]].tobytes(), 1) for a, b in zip(low, high)], pa.binary())
            along = pa.array([known[known[:, 0] % buckets == k].tobytes() if len(known) else b"" for k in used], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), cut(doc[go].astype("<i8")), cut(start[go].astype("<i8")), cut(size[go].astype(np.uint8)), cut((key[go] % PARTS).astype(np.uint8)), pieces, along],
                ["bucket", "docs", "starts", "sizes", "parts", "text", "known"],
            )

    def compare(table: pa.Table) -> pa.Table:
        doc, start, size = _read(table, "docs", "<i8"), _read(table, "starts", "<i8"), _read(table, "sizes", "u1").astype(np.int64)
        text = np.frombuffer(b"".join(zstandard.decompress(x) for x in table["text"].to_pylist()), np.uint8)
        begin, part = np.cumsum(size) - size, _read(table, "parts", "u1")
        found = [_read(table, "known", "<i8").reshape(-1, 3)]
        for k in range(PARTS):
            at = np.flatnonzero(part == k)
            first = earliest_copies(_windows(text, begin[at], size[at]), size[at], doc[at])
            copies, at = at[~first], at[first]
            row, place, length = maximal_repeats(text[ranges(begin[at], size[at])], size[at], doc[at])
            row, place = at[row], start[at[row]] + place
            found.append(np.stack([np.append(doc[row], doc[copies]), np.append(place, start[copies]), np.append(place + length, start[copies] + size[copies])], axis=1))
        spans = merge_spans(*np.concatenate(found).T)
        return pa.table({"doc_id": spans[:, 0], "start": spans[:, 1], "end": spans[:, 2]})

    # Both joins of texts shuffle them alike, so Spark does it once.
    around = source.join(marked, "doc_id", "left").mapInArrow(surroundings, "bucket int, docs binary, starts binary, sizes binary, parts binary, text binary, known binary")
    return around.groupBy("bucket").applyInArrow(compare, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the passages that an earlier document has.

    ``docs`` has an integer doc_id and text (null: empty); other columns are ignored. Every byte
    covered by a string of ``LENGTH`` bytes that also starts in a document with a smaller doc_id goes.
    Strings are judged on the texts as given. doc_id must be unique, but rows may be repeated exactly;
    a row without doc_id keeps its text. Returns doc_id, n_bytes, removed (merged [start, end) spans)
    and kept, as bytes, since a cut may fall inside a character.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(source).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def strip(batches):
        for batch in slices(batches, "text"):
            sizes, kept, removed = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"]):
                text = text.as_py() or b""
                merged = np.empty((0, 3), np.int64)
                if spans.is_valid:
                    start, end = (spans.values.field(k).to_numpy() for k in ("start", "end"))
                    merged = merge_spans(np.zeros(len(start), np.int64), start, end)
                cuts = [0, *merged[:, 1:].ravel().tolist(), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged[:, 1:].tolist()])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return source.join(spans, "doc_id", "left").mapInArrow(strip, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
