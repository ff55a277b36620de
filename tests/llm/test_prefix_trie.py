"""The prefix trie, against one built turn by turn."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tideline.llm import bitmaps, prefix_trie
from tideline.llm.prefix_trie import number_turns
from tideline.llm.running_totals import in_order, running_totals

SCHEMA = "conv_id long, turn int, role string, text string, depth string, k1 string"


def brute_force(rows, more=()):
    talks = defaultdict(list)
    for c in more:
        talks[c]
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    paths = {c: tuple(x[2:] for x in sorted(turns)) for c, turns in talks.items()}
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, totals = [], {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        below = [totals[x] for x in children[node]]
        totals[node] = (sum(x for x, _ in below) or 1, own + sum(x for _, x in below))
        ends = ",".join(str(c) for c in members[node] if len(paths[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_talks(rng, count):
    """Invented turns: conversations copy the beginning of an earlier one, and one opening has a third of them."""
    talks, rows = [[("user", "hello there"), ("bot", "hi")]], []
    for conv in range(count):
        start = talks[0] if conv % 3 == 0 else rng.choice(talks)
        talk = start[: rng.randint(0, len(start))] + [(rng.choice(["user", "bot", None]), rng.choice(["a b", "c", "", None, "d " * 50, f"only {conv}"])) for _ in range(rng.randint(0, 4))]
        talks.append(talk)
        rows += [(conv * 7, None if i == 0 and conv % 2 else i, role, text, "x", "y") for i, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    return rows


@pytest.fixture()
def many_partitions(spark):
    """Sorted rows stay in several partitions, however few there are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


# A sketch that is far too small proves few tails, but the nodes stay the same.
@pytest.mark.parametrize("cells", [bitmaps.BITS, 400])
def test_nodes_equal_brute_force(spark, monkeypatch, many_partitions, cells):
    monkeypatch.setattr(prefix_trie, "BITS", cells)
    rng = random.Random(11)
    rows = made_up_talks(rng, 900)
    rows += [*rows[:20], (None, 1, "user", "no conversation", None, None)]
    rows += [(10_000, i, "user", f"long {i % 7}", None, None) for i in range(4000)] + [(10_001, i, "user", f"long {i % 7}", None, None) for i in range(2500)]
    more = [7, 20_000, 20_001]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6), spark.createDataFrame([(c, "z") for c in [*more, None]], "conv_id long, turn string"))
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows, more)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_numbered_in_order(spark):
    rows = [(1, None, "b", "x"), (1, 0, "a", "z"), (1, 0, "a", "y"), (2, 5, None, None), (None, 1, "a", "x")]
    found = number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).select("conv_id", "place", "text")
    assert sorted(map(tuple, found.collect())) == [(1, 1, "x"), (1, 2, "y"), (1, 3, "z"), (2, 1, None)]


@pytest.mark.parametrize("xor", [False, True])
def test_running_totals_over_several_partitions(spark, many_partitions, xor):
    rng = random.Random(2)
    rows = [(rng.choice([3, 3, 3, 4, rng.randint(0, 500)]), i, rng.randint(-(1 << 40), 1 << 40)) for i in range(5000)]
    expected, total, last = [], {}, {}
    for key, i, x in sorted(rows):
        total[key] = total.get(key, 0) ^ x if xor else total.get(key, 0) + x
        last[key] = i
        expected.append((key, i, total[key]))
    stored = in_order(spark.createDataFrame(rows, "key long, i long, x long"), "key", "i")
    found = running_totals(stored, "key", ["x"], xor)
    assert stored.rdd.getNumPartitions() > 3
    assert sorted(map(tuple, found.collect())) == [(*r, last[r[0]] == r[1]) for r in expected]
