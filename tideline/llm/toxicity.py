"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of word stems that are much more frequent in toxic documents is
learned from labelled texts, so it covers every language that has labels. The
features are the lexicon's density in a text, how often its words stand near
words that address the reader, and rates of capitals, punctuation and
disguised words. Gradient-boosted trees score them, and isotonic regression on
labelled texts that the trees have not seen turns scores into probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import read_table, slices
from tideline.llm.sampling import sample_by_class
from tideline.session import materialize

#: Labelled documents of each class, at most, that the model learns from.
SAMPLE_PER_CLASS = 4000
THRESHOLD = 0.3
LEXICON_SIZE = 400
STEM_LENGTHS = (5, 6, 7)
NEAR_WORDS = 5

#: Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
#: Characters that stand in for letters in disguised words, and those letters.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")

_WORD = re.compile(r"\S+")
_INNER = re.compile(r"(?<=\w)[^\w\s](?=\w)|(?<=[^\W\d_])[\d@$](?=[^\W\d_])")
_EDGES = ".,;:!?\"'()[]{}<>*#%&-_|/\\~`^+="
FEATURES = ("lexicon_density", "lexicon_weight", "strongest", "lexicon_words", "near_second_person", "second_person", "capitals", "punctuation", "exclamation", "disguised", "log_words")


def stems(word: str) -> list[str]:
    """The forms under which the lexicon may hold a word: the whole word and its first letters."""
    plain = word.strip(_EDGES).lower().translate(DISGUISES)
    plain = "".join(c for c in plain if c.isalpha())
    if len(plain) < 3:
        return []
    return [f"{plain}$", *(plain[:n] for n in STEM_LENGTHS if len(plain) > n)]


class TextFeatures:
    """Computes the features; remembers what it knows of each word."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.known = lexicon, {}

    def word(self, word: str) -> tuple[float, bool, bool]:
        """Lexicon weight, whether it addresses the reader, and whether it is disguised."""
        weight = max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
        return weight, word.strip(_EDGES).lower() in SECOND_PERSON, bool(_INNER.search(word.strip(_EDGES)))

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        words = text.split()
        if len(self.known) > 1 << 19:
            self.known = {}
        for w in set(words).difference(self.known):
            self.known[w] = self.word(w)
        marks = np.array([self.known[w] for w in words], float).reshape(-1, 3)
        weight, second, disguised = marks.T
        n, size = max(len(words), 1), max(len(text), 1)
        hits = np.flatnonzero(weight)
        near = 0
        if len(hits) and second.any():
            you = np.flatnonzero(second)
            at = np.searchsorted(you, hits)
            near = np.count_nonzero(np.minimum(np.abs(hits - you[np.minimum(at, len(you) - 1)]), np.abs(hits - you[np.maximum(at - 1, 0)])) <= NEAR_WORDS)
        data = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        capitals = np.count_nonzero((data >= 65) & (data <= 90))
        marks_ = np.count_nonzero((data > 32) & (data < 48) | (data > 57) & (data < 65) | (data > 90) & (data < 97) | (data > 122) & (data < 127))
        return [
            len(hits) / n, float(weight.sum()) / n, float(weight.max(initial=0)), float(min(len(hits), 50)), near / n, float(second.sum()) / n,
            capitals / size, marks_ / size, text.count("!") / size, float(disguised.sum()) / n, float(np.log1p(len(words))),
        ]


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Stems that mark toxic documents, with the log of how many times likelier they are there.

    ``labelled`` has text and toxic (0 or 1). Stems are counted once for each document.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            found = {}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                for stem in {s for w in set((text or "").split()) for s in stems(w)}:
                    found.setdefault(stem, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([x[0] for x in found.values()], pa.int64()), pa.array([x[1] for x in found.values()], pa.int64())], ["stem", "clean", "toxic"])

    totals = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0) + 1, totals.get(1, 0) + 1
    counted = labelled.select("text", "toxic").mapInArrow(run, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / toxic / ((F.col("clean") + 0.5) / clean))
    least = max(3, toxic // 200)
    best = counted.withColumn("odds", odds).where((F.col("toxic") >= least) & (F.col("odds") > 2)).orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "stem").limit(size)
    return {r["stem"]: r["odds"] for r in best.collect()}


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    probabilities: IsotonicRegressionModel | None
    base_rate: float


def text_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with the column features in place of text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    others = [f for f in docs.schema if f.name != "text"]

    def run(batches):
        compute = TextFeatures(shared.value)
        for batch in slices(batches, "text"):
            rows = [compute(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), pa.array(rows, pa.list_(pa.float64()))], [*(f.name for f in others), "features"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others) + "features array<double>"
    return docs.mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("rawPrediction", "probability", "prediction", "features")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from documents whose ``labels`` row has toxic 0 or 1.

    Half of the sample gives the lexicon, and three tenths the trees. The rest calibrates the
    score. Without labels of both classes, every text gets the share of toxic labels (0 without labels).
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rate = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = sample_by_class(known, "toxic", per_class)
    # The sample is bounded, so it may be broadcast.
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = materialize(rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))))
    parts = {(r[0] // 5, r[1]) for r in rows.select("part", "toxic").distinct().collect()}
    if len(parts) < 4:
        return ToxicityModel({}, None, None, rate)
    lexicon = learn_lexicon(rows.where("part < 5"))
    # Sampling evened out the classes; weights restore their true shares.
    counts = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    weight = F.when(F.col("toxic") == 1, rate / counts[1]).otherwise((1 - rate) / counts[0]) * sum(counts.values())
    ready = materialize(text_features(rows.where("part >= 5"), lexicon).withColumn("weight", weight))
    trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(ready.where("part < 8"))
    scored = materialize(_margin(trees, ready.where("part >= 8")))
    probabilities = IsotonicRegression(featuresCol="margin", labelCol="toxic", weightCol="weight").fit(scored)
    return ToxicityModel(lexicon, trees, probabilities, rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (probability that the text is toxic) of every document; a null text counts as empty."""
    return _scored(docs.select("doc_id", F.col("text").cast("string").alias("text")), model).select("doc_id", "score")


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``rows`` with the column score in place of text."""
    if model.trees is None:
        return rows.withColumn("score", F.lit(float(model.base_rate))).drop("text")
    scored = model.probabilities.transform(_margin(model.trees, text_features(rows, model.lexicon)))
    return scored.withColumn("score", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; all columns stay."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col("text").cast("string").alias("text"))
    return _scored(rows, model).where(F.col("score") < threshold).select("document.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document after learning from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
