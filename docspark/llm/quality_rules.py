"""Quality rules: counts that heuristic filters use, and an isolation forest over their ratios."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from docspark.llm.common import documents, map_texts, stored
from docspark.tables import load

TREES, SUBSAMPLE = 100, 256
DEPTH = 8  # log2 of the subsample, the usual height limit
# Used when no labelled row passes the fixed rules.
DEFAULT_THRESHOLD = 0.6

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_marks")
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?;:()[]{}\"=_/\\+~^@"


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The statistics named in ``COUNTS`` of one UTF-8 text."""
    words = text.split()  # bytes split on ASCII white space only
    repeats = 0
    if len(words) > 3:
        grams = list(zip(words, words[1:], words[2:]))
        if len(set(grams)) < len(grams):
            times = Counter(grams)
            covered = 0  # words before this position are counted
            for i, gram in enumerate(grams):
                if times[gram] > 1:
                    repeats += i + 3 - max(covered, i)
                    covered = i + 3
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeats,
            len(lines), len(text) - len(text.translate(None, _CAPITALS)),
            len(text) - len(text.translate(None, _MARKS)))


# What ordinary text may show of each ratio: symbols and marks per word, shares of repeated
# lines, repeated words and capitals.
TOLERATED = np.array([0.1, 0.5, 0.3, 0.3, 0.2])


def _excess(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per document: how far each rule's ratio exceeds what is tolerated.

    Below that a ratio is 0, so that harmless variation, such as one repeated line, does not
    set a document apart.
    """
    c = {k: np.asarray(counts[k], float) for k in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    ratios = np.column_stack([
        c["n_symbols"] / words, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        c["n_repeat_words"] / words, c["n_capitals"] / chars, c["n_marks"] / words])
    return np.maximum(ratios - TOLERATED, 0)


@dataclass
class IsolationForest:
    """Random split trees stored as full binary heaps; leaves hold expected path lengths."""
    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    norm: float

    @staticmethod
    def _expected(n: int) -> float:
        """Mean path length of an unsuccessful search among ``n`` values."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, subsample: int, seed: int) -> IsolationForest:
        rng = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        feature = np.zeros((trees, nodes), np.int64)
        split = np.full((trees, nodes), np.inf)
        path = np.zeros((trees, nodes))
        size = min(subsample, len(rows))
        for t in range(trees):
            pending = [(0, 0, rows[rng.choice(len(rows), size, replace=False)])]
            while pending:
                node, depth, part = pending.pop()
                spread = np.flatnonzero(part.max(0) > part.min(0)) if len(part) > 1 else []
                if depth == DEPTH or len(spread) == 0:
                    # Rows of an early leaf descend left, so its value goes to that last node.
                    last = node
                    for _ in range(DEPTH - depth):
                        last = 2 * last + 1
                    path[t, last] = depth + cls._expected(len(part))
                    continue
                f = rng.choice(spread)
                at = rng.uniform(part[:, f].min(), part[:, f].max())
                feature[t, node], split[t, node] = f, at
                right = part[:, f] > at
                pending += [(2 * node + 1, depth + 1, part[~right]),
                            (2 * node + 2, depth + 1, part[right])]
        return cls(feature, split, path, cls._expected(size) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1 per row; about 0.5 and below is ordinary."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > split[node])
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.norm)


def _best_threshold(steps) -> float:
    """Score from which rejecting makes the fewest errors on labelled rows per class size.

    Rejecting a good document counts as an error five times as heavy as keeping a bad one, since
    most rejected text is lost for good. ``steps`` has ``step`` (thousandths), ``good``, ``bad``.
    """
    good, bad = steps["good"].to_numpy(float), steps["bad"].to_numpy(float)
    if not good.sum() or not bad.sum():
        return DEFAULT_THRESHOLD
    good_lost = np.append(good[::-1].cumsum()[::-1], 0) / good.sum()
    bad_kept = np.insert(bad.cumsum(), 0, 0) / bad.sum()
    at = int(np.argmin(5 * good_lost + bad_kept))
    return (steps["step"].iloc[at] if at < len(steps) else 1001) / 1000


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of ``rule_counts`` and ``base_failed`` (under 50 words, or over half
    of the words in repeated three-word runs), computed over whole texts."""
    counts = map_texts(docs, [(c, pa.int64()) for c in COUNTS],
                       lambda texts: [rule_counts(t) for t in texts])
    return counts.withColumn("base_failed", (F.col("n_words") < 50)
                             | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def quality_verdicts(docs: DataFrame, labels: DataFrame, trees: int = TREES,
                     subsample: int = SUBSAMPLE, seed: int = 7) -> DataFrame:
    """Rule statistics per document with an isolation-forest verdict.

    An isolation forest needs few rows per tree: it is fitted on the ``trees * subsample`` rows
    first in hash order among those that pass the fixed rules. Every document is then scored.
    The score above which a document is rejected is the one that best separates the labelled
    rows (``labels``: ``doc_id, quality``), counted over all of them in a thousand score steps.

    Returns one row per input row: the columns of ``rule_statistics``, ``anomaly`` and ``kept``.
    Null or empty texts have zero counts and fail the fixed rules. Repeated rows are scored each;
    null labels are ignored. Without usable labels the threshold is 0.6.
    """
    stats = stored(rule_statistics(docs), "rule-statistics")
    passed, wanted = stats.where(~F.col("base_failed")), trees * subsample
    # Hashes are spread evenly, so those below this bound hold the first ones and few others.
    share = min(1.3 * wanted / max(passed.count(), 1), 1.0)
    by_hash = F.xxhash64("doc_id", F.lit(seed))
    sample = (passed.where(by_hash <= int(share * (2 ** 64 - 2 ** 12)) - 2 ** 63).orderBy(by_hash, *COUNTS)
              .limit(wanted).select(*COUNTS).toArrow().to_pandas())
    if sample.empty:
        return stats.withColumn("anomaly", F.lit(1.0)).withColumn("kept", F.lit(False))
    forest = docs.sparkSession.sparkContext.broadcast(
        IsolationForest.fit(_excess(sample), trees, subsample, seed))

    def score(batches):
        for batch in batches:
            counts = {c: batch.column(c).to_numpy() for c in COUNTS}
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(forest.value.score(_excess(counts)))],
                names=batch.schema.names + ["anomaly"])

    scored = stats.mapInArrow(score, StructType(stats.schema.fields
                                                + [StructField("anomaly", DoubleType())]))
    steps = (scored.where(~F.col("base_failed"))
             .join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
             .groupBy(F.floor(F.col("anomaly") * 1000).alias("step"))
             .agg(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                  F.sum(F.when(F.col("quality") == 1, 0).otherwise(1)).alias("bad"))
             .orderBy("step").toPandas())  # at most 1,001 rows
    threshold = _best_threshold(steps)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict for every document, calibrated on the labels table."""
    return quality_verdicts(documents(spark, tables_dir), load(spark, tables_dir, "labels"))
