"""Mine phrases whose words occur together more often than chance explains.

A stripe belongs to a prefix of one or two words and counts the words that
follow it. Tasks count stripes over megabytes of text. Equal prefixes then
meet, and their stripes are added up element by element. The merged stripes
give all that the scores need: an element is the frequency of a phrase, the
total of a stripe is that of its prefix (the end of a piece counts as a next
word), and the largest element shows whether a prefix is mostly part of a
longer phrase.

Three passes read the texts: one counts words by hash, the others make the
stripes of one and of two words. Only words and pairs that may be frequent
take part, for which each pass leaves a bitmap of fixed size. A wrongly set bit
costs work, never correctness. The stripes of very common prefixes are cut into
parts by next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.bitmaps import BITS, collect_bitmap, is_set
from tideline.llm.buffers import lists, read_table, slices, text_bytes
from tideline.llm.hot_keys import HOT_KEYS, look_up
from tideline.session import materialize

LEAST_COUNT = 10
#: A phrase is part of a longer one if the longer has this share of its occurrences, in percent.
SUBSUMED = 50
TOP = 2000
SLICE_BYTES = 8 << 20
#: Parts of a very common prefix's stripe.
PARTS = 64
#: Elements that a task holds before it adds them up.
PENDING = 1 << 20

_WORD, _GAP, _END = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts in lower case, the row of each, and whether the next word follows in the same piece."""
    kind = _KIND[data]
    inside = kind == _WORD
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    row = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(kind == _END)[starts]
    follows = np.zeros(len(starts), bool)
    follows[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    letters = _LOWER[data[inside]]
    ends = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words, row, follows


def text_hashes(texts: pa.Array | list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(x) for x in (texts.to_pylist() if isinstance(texts, pa.Array) else texts)], np.uint64)


def extend(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase from the hash of what comes before its last word (at first, its language) and that of the word."""
    mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + word
    return mixed ^ mixed >> np.uint64(32)


class Screen:
    """Which phrases of one length may be frequent, and which are hot, by their hashes."""

    def __init__(self, counts: DataFrame, least: int):
        """``counts`` has columns h (hash) and n, and is read three times. The driver gets the bitmap and under ``HOT_KEYS`` hashes."""
        self.bitmap = collect_bitmap(counts.where(F.col("n") >= least).select(F.pmod("h", F.lit(BITS))))
        total = counts.agg(F.sum("n")).first()[0] or 0
        self.hot = np.array([r[0] for r in counts.where(F.col("n") * HOT_KEYS > total).select("h").collect()], np.int64).view(np.uint64)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return is_set(self.bitmap, hashes.view(np.int64) % BITS)


class Words:
    """The words of some texts as numbers, with the hash of each word and of each place's language and word."""

    def __init__(self, batch: pa.RecordBatch):
        words, row, self.follows = split_words(*text_bytes(batch["text"]))
        known, langs = words.dictionary_encode(), batch["lang"].cast(pa.large_binary()).dictionary_encode()
        self.names, self.langs = known.dictionary, langs.dictionary
        self.word = known.indices.to_numpy().astype(np.int64)
        self.lang = langs.indices.to_numpy().astype(np.int64)[row]
        self.hash = text_hashes(self.names)
        self.one = extend(text_hashes(self.langs)[self.lang], self.hash[self.word])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: lang, hash h and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = Words(batch)
            found, first, n = np.unique(words.one, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([words.langs.take(pa.array(words.lang[first])).cast(pa.large_string()).cast(pa.string()), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "h", "n"])

    return docs.mapInArrow(count, "lang string, h long, n long").groupBy("lang", "h").agg(F.sum("n").alias("n"))


def count_stripes(words: Words, screens: list[Screen]) -> pa.RecordBatch:
    """Stripes of prefixes of ``len(screens)`` words, which all pass their screen: lang, prefix, part, next words and counts.

    Next words are joined by spaces. An empty one stands for the end of a piece or a next word that makes no frequent phrase.
    """
    one, many = words.word, len(words.names)
    likely = screens[0].passes(words.one)
    follows, hashes, prefix = words.follows, words.one, words.lang * many + one
    if len(screens) == 2:
        hashes = extend(hashes, np.roll(words.hash[one], -1))
        likely = likely & follows & np.roll(likely, -1)
        likely[likely] = screens[1].passes(hashes[likely])
        prefix = prefix * many + np.roll(one, -1)
    at = np.flatnonzero(likely)
    after = np.minimum(at + 1, len(one) - 1)
    # The next word is the last one of the phrase that starts one word later.
    last = np.minimum(at + len(screens), len(one) - 1)
    following = np.where(follows[at if len(screens) == 1 else after] & likely[after], one[last] + 1, 0)
    prefixes, first, number = np.unique(prefix[at], return_index=True, return_inverse=True)
    element, n = np.unique(number * (many + 1) + following, return_counts=True)
    number, following = np.divmod(element, many + 1)
    next_hash = np.append(np.uint64(0), words.hash)[following]
    part = np.where(np.isin(hashes[at[first]], screens[-1].hot)[number], next_hash % np.uint64(PARTS), 0).astype(np.int32)
    order = np.lexsort((part, number))
    number, following, part, n = number[order], following[order], part[order], n[order]
    begin = np.flatnonzero((np.diff(number, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    start = at[first[number[begin]]]
    text = words.names.take(pa.array(one[start]))
    if len(screens) == 2:
        text = pc.binary_join_element_wise(text, words.names.take(pa.array(one[start + 1])), pa.scalar(b" ", pa.large_binary()))
    names = pa.concat_arrays([pa.array([b""], pa.large_binary()), words.names])
    sizes = np.diff(begin, append=len(number))
    nexts = pc.binary_join(lists(names.take(pa.array(following)), sizes), pa.scalar(b" ", pa.large_binary()))
    counts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(np.append(begin, len(n)) * 8), pa.py_buffer(n.astype("<i8"))])
    columns = [words.langs.take(pa.array(words.lang[start])).cast(pa.large_string()), text.cast(pa.large_string()), pa.array(part[begin]), nexts.cast(pa.large_string()), counts]
    return pa.RecordBatch.from_arrays([c.cast(k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.string(), pa.binary()))], ["lang", "prefix", "part", "nexts", "counts"])


def elements(stripes: pa.RecordBatch) -> pa.Table:
    """One row for each next word of each stripe."""
    nexts = pc.split_pattern(stripes["nexts"], " ")
    row = pc.list_parent_indices(nexts)
    n = np.frombuffer(b"".join(stripes["counts"].to_pylist()), "<i8")
    return pa.table([stripes["lang"].take(row), stripes["prefix"].take(row), nexts.flatten(), pa.array(n)], ["lang", "prefix", "next", "n"])


def add_up(parts: list[pa.Table]) -> pa.Table:
    """Merge stripes element by element."""
    merged = pa.concat_tables(parts).group_by(["lang", "prefix", "next"], use_threads=False).aggregate([("n", "sum")])
    return merged.select(["lang", "prefix", "next", "n_sum"]).rename_columns(["lang", "prefix", "next", "n"])


def merged_stripes(docs: DataFrame, screens: list[Screen], least: int) -> DataFrame:
    """Merged stripes of one- or two-word prefixes: lang, prefix, total, and found, with next, n and hash h of each frequent phrase.

    The stripe of a hot prefix comes in several rows, whose totals add up.
    """
    shared = docs.sparkSession.sparkContext.broadcast(screens)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            made = count_stripes(Words(batch), shared.value)
            yield from (made.slice(k, 10_000) for k in range(0, made.num_rows, 10_000))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(elements(batch))
            fresh += len(held[-1])
            if fresh > PENDING + len(held[0]):
                # Rows come sorted, so only the last prefix can go on.
                merged = add_up(held)
                last = pc.and_(pc.equal(merged["lang"], batch["lang"][-1]), pc.equal(merged["prefix"], batch["prefix"][-1]))
                yield from finish(merged.filter(pc.invert(last)))
                held, fresh = [merged.filter(last)], 0
        if held:
            yield from finish(add_up(held))

    def finish(merged: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(merged):
            return
        lang, prefix, following, n = (c.combine_chunks() for c in merged.sort_by([("lang", "ascending"), ("prefix", "ascending")]).columns)
        new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(prefix[1:], prefix[:-1]))
        begin = np.flatnonzero(np.append(True, new.to_numpy(zero_copy_only=False)))
        often = (n.to_numpy() >= least) & (pc.binary_length(following).to_numpy() > 0)
        chosen = np.flatnonzero(often)
        hashes = text_hashes(lang.take(pa.array(chosen)))
        for words in [*zip(*(p.split(" ") for p in prefix.take(pa.array(chosen)).to_pylist())), following.take(pa.array(chosen)).to_pylist()]:
            hashes = extend(hashes, text_hashes(words))
        phrases = pa.StructArray.from_arrays([following.take(pa.array(chosen)), n.take(pa.array(chosen)), pa.array(hashes.view(np.int64))], ["next", "n", "h"])
        found = lists(phrases, np.add.reduceat(often.astype(np.int64), begin))
        made = pa.table([lang.take(pa.array(begin)), prefix.take(pa.array(begin)), pa.array(np.add.reduceat(n.to_numpy(), begin)), found], ["lang", "prefix", "total", "found"])
        yield from made.to_batches(10_000)

    counted = docs.mapInArrow(count, "lang string, prefix string, part int, nexts string, counts binary")
    together = counted.repartition("lang", "prefix", "part").sortWithinPartitions("lang", "prefix")
    return together.mapInArrow(merge, "lang string, prefix string, total long, found array<struct<next: string, n: long, h: long>>")


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left · right)), exact for counts of up to 16 digits."""
    a, left, right = (x.cast("decimal(16,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def find_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words for each language.

    ``docs`` has lang (null: 'und') and text (null: empty); other columns are ignored, and repeated
    rows count each time. A phrase lies between marks or line ends and occurs ``least`` times. It is
    cut into the two parts that explain it best: its score is the least over all cuts of
    1,000,000 a² / (l r), where a, l and r are the frequencies of phrase and parts. A phrase that
    mostly occurs inside a longer one is left out. Returns lang, rank, phrase, a, l, r, n (words of
    the language) and score.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = materialize(word_counts(rows))
    screens = [Screen(words, least)]
    one = materialize(merged_stripes(rows, screens, least))
    screens.append(Screen(one.select(F.inline("found")), least))
    stripes = one.union(materialize(merged_stripes(rows, screens, least)))

    parts = materialize(stripes.groupBy("lang", F.col("prefix").alias("part")).agg(F.sum("total").alias("f")).where(F.col("f") >= least))
    phrases = materialize(stripes.select("lang", "prefix", F.inline("found")).select("lang", "prefix", "next", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a")))
    long = F.contains("prefix", F.lit(" "))
    rest = F.concat_ws(" ", F.substring_index("prefix", " ", -1), "next")

    # Each phrase asks for the frequencies of its two parts, once for each cut.
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    last = lambda k: cut(k, F.col("prefix"), F.col("next"))
    cuts = F.when(long, F.array(cut(1, F.substring_index("prefix", " ", 1), rest), last(2))).otherwise(F.array(last(1)))
    asked = materialize(phrases.select("lang", "phrase", "a", F.inline(cuts)))
    asked = materialize(look_up(asked, parts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"]))
    asked = look_up(asked, parts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    scored = asked.withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))
    best = scored.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("x")).select("lang", "phrase", "x.*")

    # The most that any longer phrase has of the pairs at its start and its end.
    within = phrases.where(long).select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    apart = best.join(within, ["lang", "phrase"], "left").where(F.col("inside").isNull() | (F.col("inside") * 100 < F.col("a") * SUBSUMED))

    # Most phrases of a large language are out of its first ranks within a small group already.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    dealt = apart.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = dealt.withColumn("rank", rank("lang", "group")).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", rank("lang")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language in the documents."""
    return find_phrases(read_table(spark, tables_dir, "documents"))
