"""Find and remove training documents that contain benchmark text.

Documents are cut into shards of a few megabytes. Each shard gets a suffix
array over its words, and every suffix of every benchmark item is looked up in
it by binary search, one word deeper at a time. That gives the longest
verbatim match of each benchmark suffix with all its places, and on the way
the places of every window of ``window`` words.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. A shard's suffix array leaves out words that no benchmark item has and
runs of words too short for any window, since no match can contain them.

Documents are only mapped, never shuffled. Benchmark items go to the tasks in
blocks of at most ``block_bytes`` of text, one pass over the documents for
each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import lists, ranges, read_table, slices, text_bytes
from tideline.session import materialize

WINDOW = 10
BLOCK_BYTES = 32 << 20

#: Lower-cased byte for bytes of words, 0 for separators.
_WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 0 for b in range(256)], np.uint8)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each word of a text column, and the number of words of each row."""
    data, offsets = text_bytes(column)
    data = _WORD_BYTES[data]
    inside = data > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])[: len(data)]
    after = np.concatenate([inside[1:], [False]])[: len(data)]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    # Sum of value * base^place over the word, moved to a common place.
    size = len(data) + 1
    power = np.full(size, _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:-1])])
    keys = (sums[ends] - sums[starts]) * power[size - 1 - starts]
    # base^(size-1) differs between shards; divide it out.
    keys *= np.uint64(pow(_BASE, -(size - 1), 2**64))
    return keys, np.diff(np.searchsorted(starts, offsets))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` values at least, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    order, length = np.argsort(rank, kind="stable"), 1
    while length < depth:
        following = np.zeros(len(text), np.int64)
        following[:-length] = rank[length:] + 1
        key = rank * (len(text) + 2) + following
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        length *= 2
        if rank[order[-1]] == len(text) - 1:
            break
    return order


class Benchmark:
    """Benchmark items as one array of word numbers, with a 0 after each item."""

    def __init__(self, items: pa.Table, window: int):
        keys, counts = words(items["text"].combine_chunks())
        self.names = np.array([x or "" for x in items["item_id"].to_pylist()], object)
        self.vocabulary = np.unique(keys)
        item = np.repeat(np.arange(len(counts)), counts)
        self.text = np.zeros(len(keys) + len(counts) + 1, np.int64)
        place = np.arange(len(keys)) + item
        self.text[place] = np.searchsorted(self.vocabulary, keys) + 1
        self.item = np.zeros(len(self.text), np.int64)
        self.item[place] = item
        self.word = np.zeros(len(self.text), np.int64)
        self.word[place] = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.suffixes = place
        # Words of the window that starts at each suffix; 0 where none does.
        size = np.minimum(np.repeat(counts, counts), window)
        self.window = np.where(self.word[place] + size <= np.repeat(counts, counts), size, 0)
        self.shortest = int(self.window[self.window > 0].min()) if len(place) else 1
        self.longest = int(counts.max()) if len(counts) else 0

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Word numbers of document words; 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == keys, at + 1, 0)


def _bound(text, order, low, high, depth, word, right):
    """First place in order[low:high] whose word at ``depth`` is not below ``word`` (above it, if right)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = text[order[np.minimum(middle, len(order) - 1)] + depth]
        go = open_ & ((value <= word) if right else (value < word))
        low = np.where(go, middle + 1, low)
        high = np.where(open_ & ~go, middle, high)
    return low


def search(benchmark: Benchmark, text: np.ndarray):
    """Look up every benchmark suffix in the suffix array of ``text``.

    Returns the suffix array, and for each benchmark suffix its longest match
    (length, first and last place in the array) and the places of its window.
    """
    order = suffix_array(text, benchmark.longest)
    padded = np.concatenate([text, np.zeros(benchmark.longest + 1, np.int64)])
    n = len(benchmark.suffixes)
    longest = np.zeros((3, n), np.int64)
    windows = np.zeros((2, n), np.int64)
    active, low, high = np.arange(n), np.zeros(n, np.int64), np.full(n, len(order))
    for depth in range(benchmark.longest):
        word = benchmark.text[benchmark.suffixes[active] + depth]
        first = _bound(padded, order, low, high, depth, word, False)
        last = _bound(padded, order, first, high, depth, word, True)
        found = (word > 0) & (first < last)
        active, low, high = active[found], first[found], last[found]
        if not len(active):
            break
        longest[0, active], longest[1, active], longest[2, active] = depth + 1, low, high
        whole = benchmark.window[active] == depth + 1
        windows[0, active[whole]], windows[1, active[whole]] = low[whole], high[whole]
    return order, longest, windows


def _scan_shard(benchmark: Benchmark, column: pa.Array) -> dict:
    """What the shard's documents share with the benchmark, by document."""
    keys, counts = words(column)
    doc = np.repeat(np.arange(len(counts)), counts)
    first_word = np.cumsum(counts) - counts
    number = benchmark.number(keys)
    # Keep runs of known words that are long enough for a window, each followed by a 0.
    new_run = np.concatenate([[True], (number[1:] > 0) != (number[:-1] > 0)])[: len(keys)] | np.isin(np.arange(len(keys)), first_word)
    starts = np.flatnonzero(new_run)
    sizes = np.diff(np.append(starts, len(keys)))
    keep = (number[starts] > 0) & (sizes >= benchmark.shortest) if len(starts) else np.zeros(0, bool)
    starts, sizes = starts[keep], sizes[keep]
    origin = ranges(starts, sizes + 1)
    text = np.where(np.isin(np.arange(len(origin)), np.cumsum(sizes + 1) - 1), 0, number[np.minimum(origin, len(keys) - 1)]) if len(origin) else origin
    hits, items, matches = [np.zeros((2, 0), np.int64)] * 2 + [np.zeros((4, 0), np.int64)]
    if len(text):
        order, longest, windows = search(benchmark, text)
        # Windows of equal words have equal places in the array; expand each only once.
        found = np.flatnonzero(windows[1] > windows[0])
        kind = windows[:, found].T.copy().view("i8,i8").ravel() if len(found) else np.zeros(0, "i8,i8")
        _, one, group = np.unique(kind, return_index=True, return_inverse=True)
        low, high, size = windows[0, found[one]], windows[1, found[one]], benchmark.window[found[one]]
        place = origin[order[ranges(low, high - low)]]
        hits = np.unique(np.stack([place, place + np.repeat(size, high - low)]), axis=1)
        in_doc = np.unique(np.stack([np.repeat(np.arange(len(one)), high - low), doc[place]]), axis=1)
        # Items of each window, for the documents that have the window.
        by = np.argsort(group, kind="stable")
        per, at = np.bincount(group, minlength=len(one)), np.searchsorted(group[by], np.arange(len(one)))
        pick = ranges(at[in_doc[0]], per[in_doc[0]])
        items = np.unique(np.stack([np.repeat(in_doc[1], per[in_doc[0]]), benchmark.item[benchmark.suffixes[found[by][pick]]]]), axis=1)
        # Longest matches that the suffix one word earlier does not already contain.
        length = longest[0]
        inner = np.zeros(len(length), bool)
        inner[1:] = (length[:-1] == length[1:] + 1) & (benchmark.word[benchmark.suffixes[1:]] > 0) & (longest[2, :-1] - longest[1, :-1] == longest[2, 1:] - longest[1, 1:])
        own = np.flatnonzero((length >= benchmark.shortest) & (length >= np.maximum(benchmark.window, benchmark.shortest)) & ~inner)
        count = longest[2, own] - longest[1, own]
        suffix, place = np.repeat(own, count), origin[order[ranges(longest[1, own], count)]]
        matches = np.stack([doc[place], suffix, place - first_word[doc[place]], length[suffix]])
        matches = matches[:, np.argsort(matches[0], kind="stable")]
    change = np.zeros(len(keys) + 1, np.int64)
    np.add.at(change, hits[0], 1)
    np.add.at(change, hits[1], -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edge = np.zeros(len(keys) + 1, bool)
    edge[first_word] = True
    run_starts = np.flatnonzero(covered[1:-1] & (~covered[:-2] | edge[:-1]))
    run_ends = np.flatnonzero(covered[1:-1] & (~covered[2:] | edge[1:])) + 1
    return {"counts": counts, "doc": doc, "first_word": first_word, "runs": (run_starts, run_ends), "items": items, "matches": matches}


_SCHEMA = (
    "n_words long, hits array<struct<start: long, end: long>>, items array<string>, "
    "matches array<struct<item_id: string, item_word: long, doc_word: long, n_words: long>>"
)


def _columns(benchmark: Benchmark, column: pa.Array) -> list[pa.Array]:
    x = _scan_shard(benchmark, column)
    n, (starts, ends) = len(x["counts"]), x["runs"]
    doc = x["doc"][starts]
    runs = pa.StructArray.from_arrays([pa.array(starts - x["first_word"][doc]), pa.array(ends - x["first_word"][doc])], ["start", "end"])
    who, suffix, place, length = x["matches"]
    at = benchmark.suffixes[suffix]
    matches = pa.StructArray.from_arrays(
        [pa.array(benchmark.names[benchmark.item[at]], pa.string()), pa.array(benchmark.word[at]), pa.array(place), pa.array(length)],
        ["item_id", "item_word", "doc_word", "n_words"],
    )
    return [
        pa.array(x["counts"].astype(np.int64)),
        lists(runs, np.bincount(doc, minlength=n)),
        lists(pa.array(benchmark.names[x["items"][1]], pa.string()), np.bincount(x["items"][0], minlength=n)),
        lists(matches, np.bincount(who, minlength=n)),
    ]


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Benchmark]:
    """Benchmark items in blocks of bounded text, each fetched when it is needed."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // block_bytes + 1
    for k in range(n):
        block = items if n == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        yield Benchmark(block.toArrow(), window)


def _scanner(shared) -> Callable:
    def scan(batches):
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *_columns(shared.value, batch["text"])], ["doc_id", "n_words", "hits", "items", "matches"])

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each document shares with the benchmark.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. An item of fewer than ``window`` words is one window; an item
    without words matches nothing. Returns one row per document:

    - n_words: words of the text (0 for null or empty)
    - hits: runs of words inside any occurring window, as [start, end)
    - items: ids of items with an occurring window; equal ids count once, a null id is ''
    - matches: longest verbatim matches of benchmark suffixes with at least a window's words
      (in the shard that holds the document), with their places in item and document

    Rows with equal or null doc_id stay rows of their own, however many blocks the benchmark has.
    """
    context = docs.sparkSession.sparkContext
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SCHEMA}"
    blocks = _blocks(benchmark, window, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return source.mapInArrow(_scanner(context.broadcast(first)), schema).withColumn("items", F.array_distinct("items"))
    # Numbered rows are checkpointed, so that a row has the same number in every pass.
    source = materialize(source.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc_id"), "text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {_SCHEMA}"
    found = [source.mapInArrow(_scanner(context.broadcast(b)), schema) for b in chain([first, second], blocks)]
    merged = reduce(DataFrame.unionAll, found).groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.flatten(F.collect_list("matches")).alias("matches"),
    )
    joined = F.expr(
        "aggregate(hits, cast(array() as array<struct<start: bigint, end: bigint>>), (done, x) -> "
        "if(size(done) > 0 and element_at(done, -1).end >= x.start, "
        "concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))), "
        "concat(done, array(x))))"
    )
    return merged.withColumn("hits", joined).withColumn("doc_id", F.col("doc_id")["doc_id"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the documents in which any benchmark window occurs; all columns stay."""
    context = docs.sparkSession.sparkContext
    for block in _blocks(benchmark, window, block_bytes):
        shared = context.broadcast(block)

        def keep(batches, shared=shared):
            for batch in slices(batches, "text"):
                x = _scan_shard(shared.value, batch["text"])
                clean = np.ones(batch.num_rows, bool)
                clean[x["doc"][x["runs"][0]]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside benchmark windows, and the items they come from."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
