"""Quality classifier learned from trusted good documents and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docspark.llm.common import documents, map_texts
from docspark.tables import load

BUCKETS = 1024
# Documents the model is fitted on unless told otherwise, the first of each kind in hash order.
POSITIVES, UNLABELLED = 4000, 8000
STEPS, RATE, DECAY = 400, 0.05, 1e-4
ACCEPT = 0.3  # smallest score of an accepted document
# Share of good documents assumed when the labels hold only one class.
DEFAULT_PRIOR = 0.8
SHRINK_BYTES = 200
_CHUNK = 1 << 20


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences, the share of words that repeat
    the one before, the share of distinct words, and last how much the length lets these say."""
    counts = np.zeros(BUCKETS)
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - 2, _CHUNK):
        part = data[start:start + _CHUNK + 2].astype(np.uint32)
        code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(code >> np.uint32(22), minlength=BUCKETS)
    words = text.lower().split()
    n = max(len(words), 1)
    return np.concatenate([np.sqrt(counts / max(len(data) - 2, 1)),
                           [sum(map(eq, words, words[1:])) / n, len(set(words)) / n,
                            len(data) / (len(data) + SHRINK_BYTES)]]
                          ).astype(np.float32)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


@dataclass
class PositiveUnlabelledModel:
    """Logistic model with minimal non-negative unbiased risk."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def _standard(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Features relative to the corpus, drawn towards its mean for short texts, whose shares
        say little."""
        result = rows[:, :-1].astype(np.float32)
        result -= mean
        result /= scale
        result *= rows[:, -1:]
        return result

    @classmethod
    def fit(cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float
            ) -> PositiveUnlabelledModel:
        """The risk on bad documents is that of calling unlabelled text bad, less the part that
        good documents cause. Once that difference turns negative the model has overfitted, and
        the step goes up that term instead of down."""
        # Plain floats keep the arithmetic in the features' single precision.
        prior = float(prior)
        mean = unlabelled[:, :-1].mean(0, dtype=np.float32)
        scale = unlabelled[:, :-1].std(0, dtype=np.float32) + np.float32(1e-3)
        p, u = (cls._standard(rows, mean, scale) for rows in (positive, unlabelled))
        w = np.zeros(p.shape[1] + 1, np.float32)
        first, second = np.zeros_like(w), np.zeros_like(w)

        def gradient(rows, slope):
            return np.append(slope @ rows, slope.sum()) / np.float32(len(rows))

        for step in range(1, STEPS + 1):
            gp, gu = p @ w[:-1] + w[-1], u @ w[:-1] + w[-1]
            negative_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
            slope = gradient(u, _sigmoid(gu)) - prior * gradient(p, _sigmoid(gp))
            if negative_risk >= 0:
                slope = slope - prior * gradient(p, _sigmoid(-gp))
            else:
                slope = -slope
            slope[:-1] += DECAY * w[:-1]
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope ** 2
            w -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        return cls(mean, scale, w[:-1], float(w[-1]))

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self._standard(rows, self.mean, self.scale) @ self.weights + self.bias)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None, positives: int = POSITIVES,
          unlabelled: int = UNLABELLED) -> PositiveUnlabelledModel:
    """Fits the model on documents labelled good and on unlabelled ones.

    Held-out labels are never read. The share of good documents is estimated from all other
    labels unless given. The samples hold at most ``positives`` and ``unlabelled`` documents, about
    4 KB each in the task that fits the model; only the weights come back.
    """
    known = labels.where("quality is not null").where(~held_out())
    if prior is None:
        share = known.agg(F.avg("quality")).first()[0]
        prior = DEFAULT_PRIOR if share in (None, 0.0, 1.0) else share
    by_hash = [F.xxhash64("doc_id", F.lit(3)), F.col("doc_id")]
    chosen = (known.where("quality = 1").select("doc_id").orderBy(*by_hash).limit(positives)
              .withColumn("good", F.lit(True))
              .unionByName(docs.where(~held_out()).select("doc_id").orderBy(*by_hash)
                           .limit(unlabelled).withColumn("good", F.lit(False))))
    sample = map_texts(docs.join(F.broadcast(chosen), "doc_id"), [("features", pa.binary())],
                       lambda texts: [(features(t).astype(np.float16).tobytes(),) for t in texts], keep=("doc_id", "good"))
    rows = sample.orderBy("doc_id", "good").limit(positives + unlabelled).withColumn("one", F.lit(0))

    schema = pa.schema([("mean", pa.binary()), ("scale", pa.binary()), ("weights", pa.binary()), ("bias", pa.float64())])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("good", "ascending"), ("features", "ascending")])
        good = np.array(table["good"].to_pylist(), bool)
        vectors = np.empty((len(good), BUCKETS + 3), np.float16)
        for i, value in enumerate(table["features"]):
            vectors[i] = np.frombuffer(value.as_buffer(), np.float16)
        if not good.any() or good.all():
            return schema.empty_table()
        model = PositiveUnlabelledModel.fit(vectors[good], vectors[~good], prior)
        return pa.table([[getattr(model, n).astype(np.float32).tobytes()] for n in schema.names[:3]] + [[model.bias]],
                        schema=schema)

    row = rows.groupBy("one").applyInArrow(fit, "mean binary, scale binary, weights binary, bias double").first()
    if row is None:
        flat = np.zeros(BUCKETS + 2)
        return PositiveUnlabelledModel(flat, flat + 1, flat, float(np.log(prior / (1 - prior))))
    return PositiveUnlabelledModel(*(np.frombuffer(row[n], np.float32) for n in ("mean", "scale", "weights")),
                                   row["bias"])


def quality_scores(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT, **training) -> DataFrame:
    """Quality score of every whole text: ``doc_id, held_out, score, predicted``.

    ``score`` runs from 0 to 1 and is higher for texts that are likelier good; ``predicted`` is 1
    from ``accept`` up. Only the text enters a score. Null and empty texts are scored as texts
    without features; repeated rows are scored each; null labels are ignored. Without labels every
    document gets the prior. Other columns are not read. ``training`` holds options of ``train``.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, **training))

    def score(texts):
        if not texts:
            return []
        # Small groups of rows keep the feature matrix small.
        parts = [texts[i:i + 1000] for i in range(0, len(texts), 1000)]
        return [(float(s),) for part in parts
                for s in model.value.score(np.stack([features(t) for t in part]))]

    scored = map_texts(docs, [("score", pa.float64())], score)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= accept).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` with all their columns, less those the classifier rejects. Expects unique ids."""
    bad = quality_scores(docs, labels, **options).where("predicted = 0").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def classifier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    return quality_scores(documents(spark, tables_dir), load(spark, tables_dir, "labels"))
