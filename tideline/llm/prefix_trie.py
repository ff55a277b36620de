"""The trie of conversation prefixes, and what it would save to process each shared prefix once.

A node is a distinct sequence of first turns, named by a digest of 128 bits: the
exclusive or of hashes of its turns and their places, which a running total
gives for every prefix at once.

Most prefixes belong to one conversation only. A count-min sketch of all
digests finds them: a counter of one proves that a prefix has one member. The
nodes of these tails are emitted where they are. Only prefixes that may be
shared are shuffled, to be grouped exactly. Totals over subtrees come from
running totals as well: each node counts for its smallest member, and a
conversation passes what it has from some turn on to its prefix there.

Texts are never shuffled, and a conversation may have any number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.bitmaps import BITS, collect_bitmap, is_set
from tideline.llm.buffers import lists
from tideline.llm.hot_keys import look_up
from tideline.llm.running_totals import in_order, running_totals
from tideline.session import materialize

#: Rows of the sketch. Each has the same share of the bitmap's cells.
SKETCH_ROWS = 4
KEY, PARENT = ["k1", "k2"], ["p1", "p2"]
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``place`` (from 1) to the turns of each conversation; all columns stay, and there must be none called ``last``.

    Turns are ordered by turn (null first), then by role and text. Rows without conv_id are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).withColumn("place", F.lit(1).cast("long"))
    return running_totals(in_order(rows, "conv_id", F.asc_nulls_first("turn"), "role", "text"), "conv_id", ["place"]).drop("last")


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and turn: the prefix that ends there, the one before it, and the turn's words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    items = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(32)).alias("begin"),
        *(F.xxhash64(F.lit(lane), role, text).alias(f"item{lane}") for lane in (1, 2)),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.lit(1).cast("long").alias("depth"),
    )
    ordered = in_order(items, "conv_id", F.asc_nulls_first("turn"), "role", "begin", "item1", "item2")
    placed = running_totals(ordered, "conv_id", ["depth"]).drop("last")
    own = [F.xxhash64(f"item{lane}", "depth") for lane in (1, 2)]
    hashed = materialize(placed.select("conv_id", "depth", "words", *(h.alias(k) for h, k in zip(own, KEY)), *(h.alias(p) for h, p in zip(own, PARENT))))
    found = running_totals(hashed, "conv_id", KEY, xor=True)
    return materialize(found.select("conv_id", "depth", "words", "last", *KEY, *(F.col(k).bitwiseXOR(F.col(p)).alias(p) for k, p in zip(KEY, PARENT))))


def _cells(key: list[str]) -> Column:
    """The sketch's counter for a prefix in each of its rows."""
    width = BITS // SKETCH_ROWS
    return F.array(*(F.pmod(F.xxhash64(*key, F.lit(row)), F.lit(width)) + row * width for row in range(SKETCH_ROWS)))


def screen(found: DataFrame) -> DataFrame:
    """Add ``single`` (the prefix surely has one member) and ``tail`` (so does the one before it) to prefixes.

    The sketch counts all prefixes. Tasks get one bit of each counter: whether it is above one.
    """
    counters = found.select(F.explode(_cells(KEY)).alias("cell")).groupBy("cell").count()
    shared = found.sparkSession.sparkContext.broadcast(collect_bitmap(counters.where("count > 1").select("cell")))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = lambda name: is_set(shared.value, batch[name].flatten().to_numpy()).reshape(-1, SKETCH_ROWS)
            single, tail = (pa.array(~above(name).all(axis=1)) for name in ("cells", "cells_before"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], single, tail], [*batch.schema.names[:-2], "single", "tail"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    estimated = found.select("*", _cells(KEY).alias("cells"), _cells(PARENT).alias("cells_before")).mapInArrow(estimate, f"{columns}, single boolean, tail boolean")
    # The empty prefix is not in the sketch: it belongs to all.
    return estimated.withColumn("tail", F.col("tail") & (F.col("depth") > 1))


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of each prefix: the key and ``ends_sha256``.

    Parallel tasks sort and join the ids. Only the hashing of what they made is one task's work for a prefix.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = pc.or_(*(pc.not_equal(batch[k][1:], batch[k][:-1]) for k in KEY)).to_numpy(zero_copy_only=False)
                begin = np.flatnonzero(np.append(True, new))
                ids = pc.binary_join(lists(batch["conv_id"].cast(pa.string()), np.diff(begin, append=batch.num_rows)), ",")
                yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(begin)) for c in (*KEY, "conv_id")), ids], [*KEY, "conv_id", "ids"])

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(batch[c].to_pylist() for c in (*KEY, "ids"))):
                if (k1, k2) == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (k1, k2), hashlib.sha256(ids.encode())
            yield from rows_of(done)
        if key:
            yield from rows_of([(*key, digest.hexdigest())])

    def rows_of(done):
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*KEY, "ends_sha256"])

    joined = in_order(ends.select(*KEY, "conv_id"), *KEY, "conv_id").mapInArrow(join_ids, "k1 long, k2 long, conv_id long, ids string")
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(hash_ids, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie, one row each.

    ``turns`` has an integer conv_id, turn, role and text (null: empty); other columns are ignored.
    Turns are ordered by turn (null first), then by role and text, and repeated rows are turns of
    their own. Rows without conv_id are left out. ``conversations`` may name more conv_ids, whose
    conversations have no turns.

    A node has conv_id (smallest member), depth (0 for the root, which all conversations share),
    parent_conv_id, n_convs, n_children, n_leaves (in its subtree), saved_tokens (words that need not be
    processed again in its subtree) and ends_sha256 (of the members that end there).
    """
    found = prefixes(turns)
    all_ids = found.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        more = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("last"))
        all_ids = all_ids.union(more).groupBy("conv_id").agg(F.min("last").alias("last"))
    zero = F.lit(0).cast("long")
    roots = all_ids.select("conv_id", zero.alias("depth"), zero.alias("words"), "last", *(zero.alias(k) for k in KEY + PARENT))

    rows = materialize(screen(found))
    shared = materialize(rows.where("not single").drop("single", "tail").union(roots))
    tails, first_tails = rows.where("single"), rows.where("single and not tail")

    nodes = shared.groupBy(*KEY).agg(*(F.min(c).alias(c) for c in ("conv_id", "depth", "words", *PARENT)), F.count(F.lit(1)).alias("n_convs"))
    nodes = materialize(nodes)
    born = nodes.where("depth > 0").select(*PARENT).union(first_tails.select(*PARENT))
    children = born.groupBy(*(F.col(p).alias(k) for k, p in zip(KEY, PARENT))).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, KEY, "left").fillna(0, ["n_children"]))

    # Each node counts for its smallest member, whose later turns are in its subtree.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    paths = shared.select("conv_id", "depth", *KEY).join(own, ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_tokens"])
    ends = first_tails.select("conv_id", "depth", *(F.lit(None).cast("long").alias(k) for k in KEY), F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"))
    later = running_totals(in_order(paths.union(ends), "conv_id", F.desc("depth")), "conv_id", ["n_leaves", "saved_tokens"])
    sums = later.where("k1 is not null").groupBy(*KEY).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    nothing = hashlib.sha256(b"").hexdigest()
    whole = materialize(nodes.join(sums, KEY).join(ends_digest(shared.where("last")), KEY, "left").fillna(nothing, ["ends_sha256"]))
    numbers = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    one = F.lit(1).cast("long")
    alone = [
        "conv_id", "depth", one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    ]
    parents = nodes.select(*(F.col(k).alias(p) for k, p in zip(KEY, PARENT)), F.col("conv_id").alias("parent_conv_id"))
    branches = materialize(whole.where("depth > 0").select(*numbers, *PARENT).union(first_tails.select(*alone, *PARENT)))
    trie = look_up(branches, parents, PARENT).select(*NODE)
    trie = trie.union(whole.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*NODE))
    return trie.union(tails.where("tail").select(*alone).withColumn("parent_conv_id", F.col("conv_id")).select(*NODE))
