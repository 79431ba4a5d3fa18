import math
import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docspark.llm.curve_sharding import curve_shards, hilbert_index, write_shards
from docspark.llm import language_model_scores
from docspark.llm.language_model_scores import loss_differences
from docspark.llm.source_mixing import (mixed, mixing_plan, source_schedule, source_targets, words_taken,
                                        write_mixture)
from docspark.llm.token_files import Encoder, read_document, read_token_index, write_token_files


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (4, 1)])
def test_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(product(range(2 ** bits), repeat=dimensions)))
    at = hilbert_index(cells, bits)
    assert sorted(at) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(at)], axis=0)).sum(1) == 1).all()


def test_shards(spark, make_docs, odd_texts, prose, tmp_path):
    texts = odd_texts + [prose(i, 20 + i) for i in range(60)]
    docs = make_docs(texts, [None if i % 9 == 0 else f"s{i % 7}" for i in range(len(texts))])
    placed = curve_shards(docs)
    rows = placed.collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    for r in rows:
        data = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    column = write_shards(docs, placed, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert column == "shard_" and written.columns == [*docs.columns, column]
    assert written.count() == len(texts) and written.select(column).distinct().count() == 8
    # A value of one dimension lies in fewer shards than with rows dealt at random.
    assert written.where("source = 's3'").select(column).distinct().count() < 8
    assert curve_shards(docs.limit(0)).count() == 0


def test_shards_tell_long_names_with_a_common_start_apart(make_docs):
    names = [f"https://www.example.org/{i % 16:02}" for i in range(320)]
    shards = {}
    for r in curve_shards(make_docs(["same"] * 320, names), dimensions=("source",)).collect():
        shards.setdefault(names[r.doc_id - 1], set()).add(r.shard)
    assert len(shards) == 16 and all(len(s) == 1 for s in shards.values())


def test_targets_are_capped_and_reshared():
    assert source_targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert source_targets([10, 1000], [3, 1]) == pytest.approx([30, 980])
    assert source_targets([0, 0], [1, 2]) == [0, 0] and source_targets([], []) == []


def test_schedule_follows_shares_everywhere(spark):
    blocks = [100, 0, 300, 600]
    rows = source_schedule(spark, blocks).orderBy("slot").collect()
    ranks = {s: sorted(r["rank"] for r in rows if r.source_no == s) for s in range(4)}
    assert ranks == {s: list(range(n)) for s, n in enumerate(blocks)}
    for start in range(0, 900, 100):
        share = sum(r.source_no == 3 for r in rows[start:start + 100]) / 100
        assert abs(share - 0.6) <= 0.05


def test_mixture_reaches_targets(make_docs, prose, odd_texts):
    texts = odd_texts + [prose(i, 30 + i) for i in range(40)]
    docs = make_docs(texts, ["b" if i < 45 else None if i < 48 else "a" for i in range(len(texts))])
    rows = words_taken(docs, block_words=64).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    again = words_taken(docs.repartition(5), block_words=64).collect()
    assert {(r.doc_id, r.taken, r.first_slot) for r in rows} == {(r.doc_id, r.taken, r.first_slot) for r in again}
    assert all((r.first_slot is None) == (r.taken == 0) for r in rows)
    _, plan = mixing_plan(docs, block_words=64)
    assert plan.groupBy("slot").agg(F.sum("n_words").alias("n")).where("n > 64").count() == 0
    assert mixed(docs).columns == docs.columns
    assert words_taken(docs.limit(0)).count() == 0


def test_written_mixture_interleaves_sources(spark, make_docs, prose, tmp_path):
    docs = make_docs([prose(i, 60) for i in range(200)], ["a" if i < 100 else "b" for i in range(200)])
    write_mixture(docs, str(tmp_path / "mixture"), block_words=64)
    rows = spark.read.parquet(str(tmp_path / "mixture")).orderBy("slot", "doc_id").collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in mixed(docs, block_words=64).collect())
    share = sum(r.source == "a" for r in rows) / len(rows)
    for start in range(0, len(rows) - 50, 50):
        assert abs(sum(r.source == "a" for r in rows[start:start + 50]) / 50 - share) <= 0.1


def test_token_files_round_trip(spark, make_docs, odd_texts, prose, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts + [prose(i, 40) for i in range(80)] + ["a  b \n c <|endoftext|> don't 12é³ \x1c d"]
    docs = make_docs(texts)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, file, block_bytes=2000)
    tokenizer, start = Tokenizer.from_file(file), 0
    index = read_token_index(spark, path).orderBy("doc_id").collect()
    assert len(index) == len(texts)
    for row, text in zip(index, texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert tokenizer.decode(read_document(spark, path, 20)[:-1].tolist()) == texts[19]
    assert read_document(spark, path, 9999) is None
    empty = str(tmp_path / "empty")
    write_token_files(docs.limit(0), empty, file)
    assert read_token_index(spark, empty).count() == 0


def test_encoding_does_not_depend_on_the_cache(odd_texts, prose, monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t or "" for t in odd_texts] + [prose(i) for i in range(20)]
    whole = Encoder(file).encode(texts)
    monkeypatch.setattr("docspark.llm.token_files.CACHE_BYTES", 2000)
    small = Encoder(file)
    assert [small.encode([t])[0] for t in texts] == whole
    assert small.cached_bytes < 1_000_000


def test_losses_favour_texts_like_the_target(spark, make_docs, prose, odd_texts):
    like = [prose(i).replace("ka", "zu") for i in range(60)]
    texts = like + [prose(i) for i in range(100, 200)] + odd_texts
    docs = make_docs(texts)
    targets = spark.createDataFrame([(i,) for i in [*range(1, 41), 1, None]], "doc_id long")
    scores = {r.doc_id: r for r in loss_differences(docs, targets).collect()}
    assert len(scores) == len(texts)
    unseen = [scores[i].loss_difference for i in range(41, 61)]  # like the target, but not in it
    assert max(unseen) < min(scores[i].loss_difference for i in range(61, 161))
    assert all(scores[160 + i].loss_difference == 0 for i in (1, 2, 3))
    assert loss_differences(docs.limit(0), targets).count() == 0


def plain_losses(texts, targets):
    docs = {i: (t or "").encode().lower().split() for i, t in enumerate(texts, 1)}
    grams = {i: Counter([(w,) for w in words] + list(zip(words, words[1:]))) for i, words in docs.items()}
    found = {}
    for i, words in docs.items():
        total = sum((g for j, g in grams.items() if j != i), Counter())
        target = sum((g for j, g in grams.items() if j != i and j in targets), Counter())
        size = lambda c: sum(n for g, n in c.items() if len(g) == 1) + 1e-9
        overall = size(target) / size(total)
        share = lambda gram, expected: (target[gram] + 5 * expected) / (total[gram] + 5)
        loss = 0
        for k, word in enumerate(words):
            own = share((word,), overall)
            if k:
                before = share((words[k - 1],), overall)
                loss -= math.log(share((words[k - 1], word), before * own / overall) / before)
            else:
                loss -= math.log(own / overall)
        found[i] = loss / max(len(words), 1)
    return found


@pytest.mark.parametrize("part_words", [language_model_scores.PART_WORDS, 100])
def test_losses_match_plain_bigram_models(spark, make_docs, prose, monkeypatch, part_words):
    monkeypatch.setattr(language_model_scores, "PART_WORDS", part_words)
    texts = [prose(i, 60) for i in range(30)] + [prose(50) + " only" * 100, prose(3, 60), None, "", "one"]
    docs = make_docs(texts)
    targets = spark.createDataFrame([(i,) for i in range(1, 16)], "doc_id long")
    expected = plain_losses(texts, range(1, 16))
    for options in ({}, {"block_words": 200}):  # a block per task and many
        rows = {r.doc_id: r for r in loss_differences(docs, targets, **options).collect()}
        assert {i: r.loss_difference for i, r in rows.items()} == pytest.approx(expected)
        assert all(r.target_loss == pytest.approx(r.background_loss + r.loss_difference) for r in rows.values())
    words = [(t or "").encode().lower().split() for t in texts]
    others = words[:30] + words[31:]
    singles, pairs = Counter(w for d in others for w in d), Counter(p for d in others for p in zip(d, d[1:]))
    n, loss = sum(singles.values()), 0
    for before, word in zip([None, *words[30]], words[30]):
        chance = (singles[word] + 5 / (n + 1)) / (n + 5)
        loss -= math.log(chance if before is None else (pairs[before, word] + 5 * chance) / (singles[before] + 5))
    assert rows[31].background_loss == pytest.approx(loss / len(words[30]))


def test_losses_see_the_order_of_words(spark, make_docs):
    rng = random.Random(1)
    names = [(f"first{i}", f"second{i}") for i in range(8)]
    texts = [" ".join(w for _ in range(40) for w in rng.choice(names)[::1 if i % 2 else -1]) for i in range(60)]
    targets = spark.createDataFrame([(i,) for i in range(2, 41, 2)], "doc_id long")
    scores = {r.doc_id: r.loss_difference for r in loss_differences(make_docs(texts), targets).collect()}
    assert max(scores[i] for i in range(42, 61, 2)) < min(scores[i] for i in range(1, 61, 2))
