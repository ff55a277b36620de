"""Personal data in texts with very many matches, redaction span by span, and unusual columns and rows."""

import random
import time

from pyspark.sql import functions as F

from tideline.llm import private_data, token_files
from tideline.llm.tokens import tokenizer_file


def test_a_log_with_very_many_addresses(spark):
    # A made-up server log.
    lines = [f"é client 10.{i % 256}.{i // 256 % 256}.7 wrote" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines), "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, _spans string")
    begin = time.monotonic()
    rows = {r.doc_id: r for r in private_data.redact(docs).collect()}
    assert time.monotonic() - begin < 60
    assert rows[1].text == "\n".join(["é client [IP] wrote"] * 100_000)
    assert rows[2].text is None and rows[3].text == "" and [rows[i]._spans for i in (1, 2, 3)] == ["x", "y", "z"]


def test_spans_are_replaced_like_one_by_one(spark):
    rng = random.Random(6)
    rows = []
    for doc in range(60):
        text = "".join(rng.choices("abé😀 \n", k=rng.choice([30, 1023, 1024, 1025, 5000])))
        starts = [rng.randrange(len(text)) for _ in range(rng.randint(1, 9))]
        spans = [(s, min(len(text), s + rng.choice([1, 5, 1500])), rng.randrange(len(private_data.KINDS))) for s in starts]
        rows.append((doc, text, spans))
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans array<struct<start:int,end:int,kind:int>>")
    found = dict(map(tuple, docs.select("doc_id", private_data._replace(F.col("text"), F.col("spans"))).collect()))
    for doc, text, spans in rows:
        out, at = "", 0
        for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1], s[2])):
            if start >= at:
                out += text[at:start] + f"[{private_data.KINDS[kind].upper()}]"
            at = max(at, end)
        assert found[doc] == out + text[at:]


def test_no_documents(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert private_data.redact(none).count() == 0 and private_data.find_private_data(none).count() == 0
    token_files.write_token_files(none, f"{scratch}/none", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_files_keep_rows_without_doc_id(spark, scratch):
    docs = spark.createDataFrame([(5, "a b"), (None, "c"), (2, None), (None, "d e f")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/t", tokenizer_file("word_bpe_49k.json"))
    rows = token_files.read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 2, 5] and rows[2].n_tokens == 1
    assert [r.doc_id for r in token_files.read_token_files(spark, f"{scratch}/t", last_doc=4).collect()] == [2]
