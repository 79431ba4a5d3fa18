import math
import random
import re
from collections import Counter

import pytest

from docspark.llm.ranked_search import best_documents


def plain_search(docs, queries, k=10):
    """Scores every document for every query."""
    terms_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(terms_of(t)) for i, t in docs}
    total = sum(sum(c.values()) for c in counts.values())
    n = sum(bool(c) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    wanted = {}
    for q, text in queries:
        wanted.setdefault(q, set()).update(terms_of(text))
    rows = []
    for q, terms in wanted.items():
        scores = []
        for i, c in counts.items():
            score = 0
            for t in terms & set(c):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                m = 100 - 90 + (90 * sum(c.values()) * n) // total
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, i))
        rows += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("options", [{}, {"block_terms": 300}, {"query_bytes": 2000}, {"k": 3, "block_terms": 2000}])
def test_best_documents_match_plain_scores(spark, make_docs, prose, odd_texts, options):
    rng = random.Random(2)
    words = [f"Word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 80))) for _ in range(400)]
    texts += [texts[7]] * 30 + odd_texts + ["É é 3.14 naïve-Naïve [x]^_`{y}~"]
    rng.shuffle(texts)
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(40)] + [
        (50, texts[7]), (51, "word1 WORD2, word3"), (51, "word250"), (52, None), (53, ""), (54, "nothing known"),
        (55, "é naïve 3 y"), (None, "word9 word12"), (56, prose(1)), (56, prose(1))]
    table = spark.createDataFrame(queries, "item_id long, text string").repartition(2)
    got = [tuple(r) for r in best_documents(make_docs(texts), table, **options).collect()]
    assert sorted(got, key=str) == plain_search(list(enumerate(texts, 1)), queries, options.get("k", 10))


def test_search_without_documents_or_queries(spark, make_docs):
    docs = make_docs(["a b c", None])
    queries = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0
    assert [r.doc_id for r in best_documents(docs, queries).collect()] == [1]
