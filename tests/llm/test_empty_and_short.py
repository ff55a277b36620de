"""Tables without rows, very short documents, and choices that depend on the amount of text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import language, lattice, packing, repeats, simhash, toxicity, warc
from tideline.llm.tokens import tokenizer_file


def test_no_rows(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert lattice.similar_vectors(vectors).count() == 0
    assert simhash.near_duplicates(docs).count() == 0 and simhash.remove_near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_models_score_no_documents(spark):
    texts = ["you stupid fool!!", "what a lovely morning in the garden"]
    docs = spark.createDataFrame([(k, texts[k % 2], "en") for k in range(40)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("toxic"))
    none = docs.where("false")
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity_model(docs, labels)).count() == 0
    assert language.predict_language(none, language.fit_language_model(docs)).count() == 0


def test_shares_of_chosen_texts():
    shares = language.Shares(np.array([0, 2, 2, 5]), np.array([3, 1, 0, 7, 2]), np.array([0.5, 0.5, 0.2, 0.3, 0.5], np.float32))
    rows = shares.dense(np.array([2, 1, 0]))
    assert rows.shape == (3, language.BUCKETS) and not rows[1].any()
    assert np.flatnonzero(rows[0]).tolist() == [0, 2, 7] and rows[2, [1, 3]].tolist() == [0.5, 0.5]


def test_base32_digests(spark):
    texts = ["", "a", "é" * 99]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", warc.base32(F.sha1("t")).alias("d")).collect()
    assert all(r.d == warc.payload_digest(r.t.encode()) for r in rows)


@pytest.mark.parametrize("text", ["one two", ""])
def test_very_short_documents_fill_their_windows(spark, text):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    used = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).agg(F.sum("n_tokens").alias("n"), F.count(F.lit(1)).alias("w")).first()
    assert used.n / (2048 * used.w) > 0.95


def test_repeats_do_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    rng = np.random.default_rng(4)
    passages = ["".join(rng.choice(list("abcdefgh "), 130)) for _ in range(30)]
    texts = [" ".join(rng.choice(passages, 6)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for size in (repeats.BUCKET_BYTES, 1500):
        monkeypatch.setattr(repeats, "BUCKET_BYTES", size)
        found.append(sorted(map(tuple, repeats.remove_repeats(docs).select("doc_id", F.sha2("kept", 256)).collect())))
    assert found[0] == found[1]
