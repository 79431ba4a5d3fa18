import numpy as np
import pytest
from pyspark.sql import functions as F

from docspark.llm.language_tags import (LanguageModel, document_languages, language_report, language_runs, train,
                                        word_hashes, word_spans)
from docspark.tables import load

# Made-up languages that share some words.
WORDS = {"aa": "kalo kami sikalo tukami on lorka".split(), "bb": "wirst wend on stirw endst irre".split(),
         "cc": "ñuo éto on ñéta uoño téño".split()}


def text_in(language, words, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS[language], words))


@pytest.fixture(scope="module")
def model():
    texts = [(text_in(name, 60, i), name) for i in range(40) for name in WORDS]
    return LanguageModel.fit([t.encode() for t, _ in texts], [name for _, name in texts])


def test_words_and_hashes():
    data = np.frombuffer("Ab,c1dé — x".encode(), np.uint8)
    words = [data[a:b].tobytes().decode() for a, b in zip(*word_spans(data))]
    assert words == ["Ab", "c", "dé", "—", "x"]
    data = np.frombuffer(b"one two, one ...one", np.uint8)
    hashes = word_hashes(data, *word_spans(data))
    assert hashes[0] == hashes[2] == hashes[3] != hashes[1]


def test_posteriors_match_a_chain_of_matrices(model):
    texts = [text_in("aa", 30, 1) + " " + text_in("bb", 9, 2), "on", "", "on on irre", "1 2", text_in("cc", 90, 3)]
    for text, (starts, ends, found) in zip(texts, model.labelled([t.encode() for t in texts])):
        data = np.frombuffer(text.encode(), np.uint8)
        assert [data[a:b].tobytes() for a, b in zip(starts, ends)] == [data[a:b].tobytes() for a, b in zip(*word_spans(data))]
        if not len(starts):
            continue
        local = np.exp(model.evidence(*model.features(data, starts, ends), starts).astype(float))
        move = np.exp(model.transitions.astype(float))
        for t in range(len(local)):
            forward, backward = local[0], np.ones(3)
            for s in range(1, t + 1):
                forward = forward @ move * local[s]
                forward = forward / forward.sum()
            for s in range(len(local) - 1, t, -1):
                backward = move @ (local[s] * backward)
                backward = backward / backward.sum()
            assert found[t] == pytest.approx(forward * backward / (forward @ backward), abs=1e-3)


def test_gradients_match_differences(model):
    rng = np.random.default_rng(1)
    score, truth = rng.normal(size=(6, 4, 3)), rng.integers(0, 3, (6, 4))
    small = LanguageModel(model.languages, model.lexicon, model.weights, rng.normal(size=(3, 3)))

    def loss():
        total = 0.0
        for s in range(4):
            state, true = np.exp(score[0, s]), score[0, s, truth[0, s]]
            for t in range(1, 6):
                state = state @ np.exp(small.transitions) * np.exp(score[t, s])
                true += small.transitions[truth[t - 1, s], truth[t, s]] + score[t, s, truth[t, s]]
            total += np.log(state.sum()) - true
        return total

    errors, pairs = small.gradients(score, truth)
    for array, slope, at in [(score, errors, (0, 1, 2)), (score, errors, (3, 2, 0)), (score, errors, (5, 0, 1)),
                             (small.transitions, pairs, (0, 0)), (small.transitions, pairs, (2, 1))]:
        before = loss()
        array[at] += 1e-6
        assert (loss() - before) / 1e-6 == pytest.approx(slope[at], abs=1e-4)
        array[at] -= 1e-6


def test_mixed_texts_have_runs(make_docs, model):
    parts = [("aa", 20), ("bb", 15), ("cc", 30)]
    text = ". ".join(text_in(name, n, 50 + n) for name, n in parts)
    rows = language_runs(make_docs([text, None, "12 34", text_in("bb", 4, 1)]), model).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.lang) for r in rows] == [(1, "aa"), (1, "bb"), (1, "cc"), (4, "bb")]
    data, at = text.encode(), 0
    for row, (name, n) in zip(rows, parts):
        # A word that the languages share may fall to either side of a border.
        assert abs(len(data[row.start:row.end].split()) - n) <= 2


def test_odd_rows(make_docs, odd_texts, model):
    docs = make_docs(odd_texts + ["1234 !?", "— …", "é"])
    rows = {r.doc_id: r for r in document_languages(docs, model).collect()}
    assert len(rows) == len(odd_texts) + 3 and all(0 <= r.score <= 1 for r in rows.values())
    without = {1, 2, 3, len(odd_texts) + 1, len(odd_texts) + 2}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == without
    assert document_languages(docs.limit(0), model).count() == 0
    unlabelled = train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in document_languages(docs, unlabelled).collect()} == {("und", 0.0)}
    one = train(docs)
    assert {r.lang_pred for r in document_languages(docs, one).collect()} == {"en", "und"}


def test_held_out_accuracy(spark, sf001):
    found = language_report(spark, sf001).join(load(spark, sf001, "documents").where("lang is not null"), "doc_id")
    right = found.where("held_out").agg(F.avg(F.expr("if(lang = lang_pred, 1, 0)"))).first()[0]
    assert right >= 0.98
