import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docspark.llm.quality_classifier import PositiveUnlabelledModel, accepted, quality_scores
from docspark.llm.quality_rules import IsolationForest, quality_verdicts, rule_counts
from docspark.tables import load


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(3)}
    lines = text.split("\n")
    repeated_lines = sum(1 for i, line in enumerate(lines)
                         if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines,
            len(repeated))


def test_counts_match_plain_rules(odd_texts, prose):
    texts = [t or "" for t in odd_texts if len(t or "") < 20_000]
    texts += ["a b c a b c a b", "a a a a a", "x\ny\nx\n\n\nx \nx", "# a | b <é> &  $", prose(5) + "\n" + prose(5)]
    for text in texts:
        assert rule_counts(text.encode())[:5] == plain_counts(text)


def test_forest_isolates_outliers():
    rng = np.random.default_rng(0)
    rows = np.vstack([rng.normal(0, 1, (500, 3)), [[9, 9, 9]]])
    scores = IsolationForest.fit(rows, 100, 256, 1).score(rows)
    assert scores.argmax() == 500 and scores[500] > 0.7 > np.median(scores) + 0.1


def test_verdicts_on_odd_rows(spark, make_docs, odd_texts):
    docs = make_docs(odd_texts)
    labels = spark.createDataFrame([(5, 1), (6, None), (99, 0)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_verdicts(docs, labels).collect()}
    assert len(rows) == len(odd_texts)
    assert all(rows[i].n_words == 0 and rows[i].base_failed and not rows[i].kept for i in (1, 2, 3))
    assert rows[5].kept and rows[6].kept
    assert quality_verdicts(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("operator,good,score", [(quality_verdicts, "kept", "anomaly"),
                                                 (quality_scores, "predicted = 1", "score")])
def test_agrees_with_labels(spark, sf001, operator, good, score):
    labels = load(spark, sf001, "labels")
    found = operator(load(spark, sf001, "documents"), labels).join(labels, "doc_id")
    if score == "score":
        found = found.where("held_out")
    else:
        found = found.where("not base_failed")
    rates = {r.quality: r.rate for r in found.groupBy("quality").agg(
        F.avg(F.expr(f"if({good}, 1, 0)")).alias("rate")).collect()}
    assert rates[1] >= 0.97 and rates[0] <= 0.2


def test_risk_needs_no_bad_examples():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 1, (900, 4)), rng.normal(-1, 1, (300, 4))
    length = np.ones((1200, 1))  # long enough for the other features to count in full
    rows = np.hstack([np.vstack([good, bad]), length]).astype(np.float32)
    model = PositiveUnlabelledModel.fit(rows[:450], rows[450:], 0.6)
    # The best possible rule gets 97.7 % of these overlapping classes right.
    assert ((model.score(rows[450:]) > 0.5) == (np.arange(750) < 450)).mean() > 0.95


def test_classifier_on_odd_rows(spark, make_docs, odd_texts):
    docs = make_docs(odd_texts)
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_scores(docs, none).collect()
    assert len(rows) == len(odd_texts) and {round(r.score, 6) for r in rows} == {0.8}
    labels = spark.createDataFrame([(i, 1) for i in range(4, 12)] + [(1, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality_scores(docs, labels).collect())
    assert accepted(docs, labels).columns == docs.columns
    assert quality_scores(docs.limit(0), labels).count() == 0
