"""Token files, packing and archives by round trips; models on rows they have not seen."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tideline.llm import language, lattice, packing, private_data, token_files, toxicity, warc
from tideline.llm.tokens import Encoder, tokenizer_file

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_ids_equal_the_tokenizer_s(name):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "B", "é", "é", "'s", "<|endoftext|>", "the ", "\xa0", "\x85", "\x1c", "12", "!", "中", "\r\n", "ß", "ΑΣ", "\0", "İ", "."]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    source = tokenizer_file(name)
    ids, sizes = Encoder(source).encode(texts, 7)
    whole = Tokenizer.from_str(source)
    assert np.array_equal(ids, np.concatenate([[*whole.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]))
    assert sizes.sum() == len(ids)


@pytest.mark.parametrize("ids", [[], [5], [1] * 101, [1, 2] * 50, np.random.default_rng(0).zipf(1.4, 20000) % 40000])
def test_compressed_ids_decode_to_themselves(ids):
    ids = np.array(ids, np.uint32)
    packed = token_files.compress(ids)
    assert np.array_equal(token_files.expand(packed[0], *packed[1:3]), ids)
    assert np.array_equal(token_files.decode(*packed, 7, 90), ids[7:90]) or len(ids) < 90


def test_no_frequent_pair_is_left():
    symbols, first, pairs, _ = token_files.compress(np.tile(np.arange(50, dtype=np.uint32), 4000))
    assert np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)[1].max(initial=0) < token_files.LEAST_COUNT
    assert np.array_equal(token_files.expand(symbols, first, pairs), np.tile(np.arange(50), 4000))


def test_token_files_hold_all_documents_in_order(spark, scratch):
    docs = [(k, t) for k, t in zip(range(-3, 60), [None, "", "word " * 5000, *("some text %d" % k for k in range(60))])]
    source = tokenizer_file(WORD)
    token_files.write_token_files(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, part int").repartition(3), f"{scratch}/t", source)
    whole, start = Tokenizer.from_str(source), 0
    rows = token_files.read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect()
    assert len(rows) == len(docs)
    for (doc, text), row in zip(docs, rows):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.ids) == (doc, start, ids)
        start += len(ids)
    assert token_files.read_token_files(spark, f"{scratch}/t", 4, 6).orderBy("doc_id").collect() == rows[7:10]


def test_windows_are_even_and_within_capacity():
    sizes = np.random.default_rng(2).integers(1, 512, 400)
    sums = np.bincount(packing.partition_evenly(sizes, 60), sizes)
    assert len(sums) == 60 and sums.max() - sums.min() < 100
    assert np.bincount(packing.fill_windows(np.full(5, 1500), 2048), np.full(5, 1500)).max() == 1500


def test_packed_sequences_hold_every_token_once(spark):
    docs = [(0, None), (1, "word " * 6000), *((k, "some text " * (k * 7)) for k in range(2, 40))]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, length int")
    pieces = packing.cut_pieces(table, tokenizer_file(BYTE), with_ids=True)
    packed = packing.pack(pieces)
    rows = packed.toPandas().sort_values(["doc_id", "start"])
    ids, sizes = Encoder(tokenizer_file(BYTE)).encode([t for _, t in docs], 1)
    assert np.array_equal(np.concatenate(rows.ids.tolist()), ids)
    used = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (used.offset.first() == 0).all() and used.length.sum().max() <= 2048
    assert len(ids) / 2048 / len(used) > 0.9
    assert {len(r.ids) for r in packing.sequences(packed).collect()} == {2048}
    assert packing.pack_documents(table.limit(0), tokenizer_file(BYTE)).count() == 0


def test_packed_documents_come_with_their_ids(spark, scratch, monkeypatch):
    docs = [(0, None), (1, "word " * 9000), *((k, "some text " * (k * 7)) for k in range(2, 60)), (None, "no number")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    corpus_pipeline.pack_sequences(spark, table, "").write.parquet(f"{scratch}/s")
    written = spark.read.parquet(f"{scratch}/s")
    found = {}
    for row in written.collect():
        assert len(row.ids) == 2048 and not any(row.ids[row.n_tokens :]) and row.n_tokens == sum(p.length for p in row.pieces)
        for p in row.pieces:
            found[p.doc_id, p.start] = row.ids[p.offset : p.offset + p.length]
    for doc, text in docs:
        ids = Encoder(tokenizer_file(BYTE)).encode([text], 1)[0].tolist()
        assert [x for key in sorted(k for k in found if k[0] == doc) for x in found[key]] == ids
    digests = packing.piece_digests(written).collect()
    assert len(digests) == len(found)
    assert all(r.ids_crc32 == zlib.crc32(np.array(found[r.doc_id, r.start], "<u4")) for r in digests)


def test_archives_give_back_every_payload(spark, scratch):
    # Payloads made up to contain what separates records.
    pages = [(1, "http://a\r\nb", "x\r\n\r\ny\r\n"), (2, None, "\r\n\r\n\r\n"), (3, "u", ""), (4, "u", None), (5, "u", "x\r\n\r\ny\r\n"), (6, "u", "a\r\n\r\n"), (7, "v", "WARC/1.1\r\n\r\nWARC-Type: response\r\n"), (8, "v", "é" * 9)]
    warc.write_archives(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int"), f"{scratch}/w")
    rows = warc.read_archives(spark, f"{scratch}/w").orderBy("page_id").collect()
    first = {}
    for (page, _, html), row in zip(pages, rows, strict=True):
        original = first.setdefault(html or "", page)
        assert (row.page_id, row.refers_to, row.html) == (page, None if original == page else original, (html or "") if original == page else None)
        assert row.payload_bytes == len((html or "").encode()) and row.payload_digest == warc.payload_digest((html or "").encode())


def test_language_of_unseen_texts(spark):
    rng = random.Random(5)
    common = {"en": "the of and that with is", "de": "der und nicht mit das ist", "fr": "le les et que dans est"}
    made = [(k, " ".join(rng.choices(common[lang].split(), k=30)), lang) for k in range(240) for lang in [rng.choice(list(common))]]
    model = language.fit_language_model(spark.createDataFrame(made[:160], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "", None), (902, "12 !", None)]
    got = {r.doc_id: r for r in language.predict_language(spark.createDataFrame(made[160:] + odd, "doc_id long, text string, lang string"), model).collect()}
    assert np.mean([got[k].lang_pred == lang for k, _, lang in made[160:]]) > 0.95
    assert all(got[k].lang_pred == "und" and got[k].rejected for k, _, _ in odd)
    assert language.fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_toxicity_of_unseen_texts(spark):
    # Made-up insults, some of them disguised.
    rng = random.Random(6)
    plain = [f"word{chr(97 + k)}{chr(97 + k % 7)}" for k in range(26)]
    def text(toxic):
        words = rng.choices(plain, k=40)
        if toxic:
            words[5], words[20] = rng.choice(["grobnik", "gr0bnik"]), "you"
        return " ".join(words)
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows] + [(1000, None, "x"), (1001, "", "x")], "doc_id long, text string, features string")
    model = toxicity.fit_toxicity_model(docs, spark.createDataFrame([(k, y) for k, _, y in rows if k < 400], "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(score[k] >= toxicity.THRESHOLD) == y for k, _, y in rows[400:]]) > 0.95
    assert score[1000] == score[1001] < toxicity.THRESHOLD
    assert toxicity.remove_toxic(docs, model).columns == docs.columns
    none = toxicity.fit_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, none).agg(F.max("score")).first()[0] == 0


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def test_strict_spans_equal_plain_regular_expressions(spark):
    rng = random.Random(2)
    # Invented personal data in pieces that also form broken matches.
    parts = ["a", "b@", "@", "c.d", ".", "com", "1", "23", "255", "0", "-", " ", "+", "(", "4111 1111 1111 1111", "+1 (017) 555-7713", "1.2.3.4", "é", "😀", "..", "x@y.zz"]
    texts = [None, "", "1" * 20000, "1 " * 20000, "a@b" + ".c" * 20000, "a" * 30000] + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(2000)]
    table = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, spans int")
    for r in private_data.find_private_data(table).collect():
        got = [(private_data.KINDS[s.kind], s.start, s.end) for s in r.spans if s.base]
        assert got == [(k, m.start(), m.end()) for k, (p, ok) in BASE.items() for m in re.finditer(p, texts[r.doc_id] or "") if ok(m[0])]
    clean = private_data.redact(spark.createDataFrame([(1, "é mail x@y.com, ip 1.2.3.4"), (2, None), (3, "none")], "doc_id long, text string"))
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["é mail [EMAIL], ip [IP]", None, "none"]


def test_grouped_numbers_and_long_secrets_are_redacted(spark):
    # Invented personal data and an invented secret.
    secret = "k3Y_" + "aB1cD2eF3" * 40
    private = ["078-05-1120", "078 05 1120", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "(212) 555-0143", "212-555-0143", "030 1234567", "01 23 45 67 89", "0171/2345678", secret, "1234567890" * 4]
    cues = ["my ssn is"] * 2 + ["iban"] * 2 + ["call me, phone"] * 5 + ["secret token", "account"]
    texts = [f"{cue} {x}, thanks" for cue, x in zip(cues, private)]
    harmless = ["on 2024-01-02 we met", "ISBN 978-3-16-148410-0", "in 1990 and 2000"]
    docs = spark.createDataFrame(list(enumerate(texts + harmless)), "doc_id long, text string")
    for r in docs.select("doc_id", "text", private_data.candidates(F.col("text")).alias("spans")).collect():
        found = {r.text[s.start : s.end] for s in r.spans}
        assert private[r.doc_id] in found if r.doc_id < len(private) else not found
    clean = [r.text for r in private_data.redact(docs).orderBy("doc_id").collect()]
    assert all(x not in text for x, text in zip(private, clean)) and clean[len(texts) :] == harmless


@pytest.mark.parametrize("part", [1024, 16])
def test_vector_links_equal_all_cosines(spark, monkeypatch, part):
    monkeypatch.setattr(lattice, "CELL_PART", part)
    rng = np.random.default_rng(3)
    seeds = rng.normal(size=(60, 32))
    x = np.concatenate([seeds, *(seeds[:30] + s * rng.normal(size=(30, 32)) for s in (0.05, 0.1, 0.2)), seeds[:1] * 2 + 0.02 * rng.normal(size=(60, 32)), seeds[:2]])
    odd = [None, [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [], [1.0]]
    rows = [(k, v, "x") for k, v in enumerate([v.tolist() for v in x] + odd)]
    got = {r.vec_id: r for r in lattice.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[k].n_links for k in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all((got[k].n_links, got[k].component_id) == (0, k) for k in range(len(x), len(rows)))
    assert got[len(x) - 1].component_id == 1 and got[30].component_id == 30


def test_most_links_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a = unit(rng.normal(size=(4000, 64)))
    side = rng.normal(size=a.shape)
    side = unit(side - (a * side).sum(1, keepdims=True) * a)
    cosine = rng.uniform(0.9001, 0.92, (len(a), 1))
    x = np.concatenate([a, cosine * a + np.sqrt(1 - cosine**2) * side])
    links = (x @ x.T >= 0.9).sum() - len(x)
    found = lattice.similar_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>"))
    assert found.agg(F.sum("n_links")).first()[0] >= 0.95 * links
