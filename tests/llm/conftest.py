import random

import pytest

# Invented columns whose names clash with those the operators compute or use inside.
CLASHING = "size long, shard int, position long, score double, band long, n_words long, _text string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents table from texts, with clashing extra columns and ids from 1."""
    def make(texts, sources=None):
        rows = [(i, t, "en", (sources or ["web"] * len(texts))[i - 1], len(t or ""), -1, -1, -1, -1.0, -1, -1, "x")
                for i, t in enumerate(texts, 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                           "n_chars long, " + CLASHING).repartition(3)
    return make


@pytest.fixture(scope="session")
def prose():
    """Invented words in random order; the same seed gives the same text."""
    def text(seed, words=120):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sha", "vel"])
                                for _ in range(rng.randint(1, 4))) for _ in range(words))
    return text


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty and blank texts, repeated texts, one very long text, one without spaces."""
    return [None, "", " \n\t ", "one", prose(1), prose(1), prose(2), prose(3, 60_000), "x" * 50_000,
            "日本語の文章" * 40, "a b   c  d\n\n e "]
