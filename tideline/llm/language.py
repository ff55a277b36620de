"""Tell the language of a text by averaged subword embeddings and a linear softmax.

Subwords are strings of two to four bytes with letters in lower case, hashed
into buckets. Each bucket has an embedding, a text is the mean of its
subwords' embeddings, and a linear layer scores the languages. The model is
trained by stochastic gradient descent on a sample of labelled documents.
Part of the sample sets the temperature of the probabilities and the
probability below which a prediction should be rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import ranges, read_table, slices
from tideline.llm.sampling import sample_by_class

BUCKETS = 1 << 14
DIMENSIONS = 16
#: Training documents for each language, at most.
SAMPLE_PER_LANGUAGE = 500
#: Share of correct predictions that accepted ones should reach.
PRECISION = 0.99
UNKNOWN = "und"

# Letters in lower case; other ASCII characters all count as one space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_GAP = b"    "


def subwords(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of the texts, and where each text's begin."""
    folded = [(t or b"").translate(_FOLD) for t in texts]
    data = np.frombuffer(_GAP + _GAP.join(folded) + _GAP, np.uint8).astype(np.uint32)
    starts = np.cumsum([0, *(len(t) + len(_GAP) for t in folded)])
    n = int(starts[-1])
    two = data[:-1] * np.uint32(0x01000193) ^ data[1:]
    three = two[:-1] * np.uint32(0x01000193) ^ data[2:]
    four = three[:-1] * np.uint32(0x01000193) ^ data[3:]
    mix = lambda h: ((h * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64)
    # Starting three bytes before each text, none of its subwords reaches into the next.
    return np.stack([mix(two[1 : 1 + n]), mix(three[1 : 1 + n]), mix(four[1 : 1 + n])], axis=1).ravel(), starts * 3


class Shares:
    """For each text, the buckets that its subwords fall into and the share of each; only these are held."""

    def __init__(self, starts: np.ndarray, buckets: np.ndarray, values: np.ndarray):
        self.starts, self.buckets, self.values = starts, buckets, values

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """The shares of all buckets for some texts."""
        counts = self.starts[rows + 1] - self.starts[rows]
        taken = ranges(self.starts[rows], counts)
        out = np.zeros((len(rows), BUCKETS))
        out[np.repeat(np.arange(len(rows)), counts), self.buckets[taken]] = self.values[taken]
        return out


class LanguageModel:
    """Trained languages with a score per subword bucket."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
        self.weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
        self.bias = np.zeros(len(languages))
        self.temperature, self.threshold = 1.0, 0.0

    def train(self, shares: Shares, chosen: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 4.0, seed: int = 0) -> None:
        """Descend on the ``chosen`` texts, a batch at a time. ``labels`` has the languages of all texts."""
        rng = np.random.default_rng(seed)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for rows in np.array_split(chosen[rng.permutation(len(chosen))], max(1, len(chosen) // batch)):
                x = shares.dense(rows)
                mean = x @ self.embeddings
                slope = self._softmax(mean @ self.weights + self.bias)
                slope[np.arange(len(rows)), labels[rows]] -= 1
                slope /= len(rows)
                back = slope @ self.weights.T
                self.weights -= step * mean.T @ slope
                self.bias -= 0.1 * step * slope.sum(0)
                used = np.flatnonzero(x.any(0))
                self.embeddings[used] -= 50 * step * x[:, used].T @ back

    def calibrate(self, shares: Shares, chosen: np.ndarray, labels: np.ndarray, batch: int = 32) -> None:
        """Choose temperature and rejection threshold on ``chosen`` texts that were not trained on."""
        if not len(chosen):
            return
        parts = np.split(chosen, range(batch, len(chosen), batch))
        logits = np.concatenate([shares.dense(rows) @ self.embeddings for rows in parts]) @ self.weights + self.bias
        labels = labels[chosen]
        loss = lambda t: -np.log(self._softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
        self.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        scores = self._softmax(logits / self.temperature)
        best, right = scores.max(1), scores.argmax(1) == labels
        order = np.argsort(-best)
        good = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1))
        self.threshold = float(best[order[good[-1]]]) if len(good) else 1.0

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language number and probability for each text."""
        found, starts = subwords(texts)
        # The mean of embeddings times the weights is the mean of the buckets' own scores.
        table = (self.embeddings @ self.weights).T
        sizes = np.diff(starts)
        logits = np.stack([np.add.reduceat(column[found], starts[:-1]) / sizes for column in table], axis=1) + self.bias
        scores = self._softmax(logits / self.temperature)
        return scores.argmax(1), scores.max(1)


def _shares(docs: DataFrame) -> DataFrame:
    """Of each training text, the buckets it has and their shares."""

    def run(batches):
        for batch in slices(batches, "text"):
            found, starts = subwords(batch["text"].cast(pa.binary()).to_pylist())
            rows = [np.unique(found[a:b], return_counts=True) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())), pa.array([(r[1] / r[1].sum()).astype(np.float32) for r in rows], pa.list_(pa.float32()))],
                ["doc_id", "lang", "buckets", "shares"],
            )

    return docs.mapInArrow(run, "doc_id string, lang string, buckets array<int>, shares array<float>")


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on a sample of documents with text and lang; None if there are none."""
    rows = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    sample = _shares(sample_by_class(rows, "lang", per_language)).toArrow().sort_by("doc_id").combine_chunks()
    if not sample.num_rows:
        return None
    found = sample["lang"].to_pylist()
    languages = sorted(set(found))
    number = {name: i for i, name in enumerate(languages)}
    labels = np.array([number[x] for x in found])
    sizes = pc.list_value_length(sample["buckets"]).to_numpy()
    values = [pc.list_flatten(sample[name]).to_numpy() for name in ("buckets", "shares")]
    shares = Shares(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), *values)
    apart = np.arange(len(labels)) % 5 == 4
    model = LanguageModel(languages)
    model.train(shares, np.flatnonzero(~apart), labels)
    model.calibrate(shares, np.flatnonzero(apart), labels)
    return model


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every text.

    ``lang_pred`` is 'und' with score 0 for a null text, a text without letters, and without a model.
    ``rejected`` marks these and predictions too uncertain for the wanted precision.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    has_letter: Column = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), has_letter.alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, "text"):
            which, score = shared.value.predict(batch["text"].cast(pa.binary()).to_pylist())
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            names = np.where(letters, np.array(shared.value.languages, object)[which], UNKNOWN)
            score = np.where(letters, score, 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(~letters | (score < shared.value.threshold))], ["doc_id", "lang_pred", "score", "rejected"])

    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language after training on two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict_language(docs, fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
