"""Equal texts, against a plain dictionary of texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tideline.llm.exact_copies import document_copies, mark_copies, remove_copies, sha256

SCHEMA = "doc_id long, text string, digest string, keep_id string"


def brute_force(rows):
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc)
    out = []
    for text, docs in groups.items():
        least = min((d for d in docs if d is not None), default=None)
        out += [(d, least, len(docs), d == least, hashlib.sha256(text.encode()).hexdigest()) for d in docs]
    return sorted(out, key=repr)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.left(F.sha2(text, 256), F.lit(1))])
def test_groups_equal_brute_force(spark, digest):
    rng = random.Random(5)
    # Made up for the test: one text has a third of all rows; others differ in white space or by one letter.
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\x0b\x0c b", "a\xa0b", " a b", "é" * 9000, "é" * 8999 + "e", "a\nb c"]
    rows = [(i, "hot  text" if i % 3 == 0 else rng.choice(texts + [f"only {i}"] * 4), "x", "y") for i in range(3000)]
    rows += [(None, "a b", None, None), (None, "no id", None, None), rows[7], rows[0]]
    rng.shuffle(rows)
    found = mark_copies(spark.createDataFrame(rows, SCHEMA).repartition(7), digest)
    expected = brute_force(rows)
    if digest is not sha256:
        expected = [(*r[:4], r[4][:1]) for r in expected]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_copies_go_and_columns_stay(spark):
    rows = [(3, "a b", "x", "1"), (1, "a\tb", "y", "2"), (2, "c", "z", "3"), (None, "c", "w", "4")]
    left = remove_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([rows[1], rows[2], rows[3]], key=repr)


def test_no_documents(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_copies(spark, sf001).collect()), key=repr) == brute_force(rows)
