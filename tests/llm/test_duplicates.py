import random
import re
from itertools import combinations

import numpy as np

from docspark.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from docspark.llm.repeated_passages import (chunks, repeated_passages, window_hashes, windows,
                                            without_repeated_passages)


def plain_groups(texts):
    sets = {}
    for i, text in enumerate(texts, 1):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    label = {i: i for i in sets}
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_groups_match_all_pairs(make_docs, prose, odd_texts):
    rng = random.Random(4)
    texts = list(odd_texts)
    for family in range(6):
        base = prose(family + 50, 40 + 60 * family).split(" ")
        for _ in range(25):  # variants around the similarity limit, some linked only through others
            words = list(base)
            for _ in range(rng.randint(0, 2 + 2 * family)):
                words[rng.randrange(len(words))] = "new" + str(rng.randrange(10 ** 6))
            texts.append(" ".join(words))
    texts += ["A b c", "a B  c", "a b", "a b c d e", "a b c d e f"]
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(make_docs(texts)).collect()}
    assert got == plain_groups(texts)


def test_one_document_of_each_group_stays(make_docs, prose):
    docs = make_docs([prose(1), prose(1) + " end", prose(2), None, None])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_window_hashes_depend_on_their_bytes_only():
    data = np.frombuffer(random.Random(1).randbytes(200) * 2, np.uint8)
    starts = np.arange(0, 300)
    hashes = window_hashes(data, starts, starts + 90)
    assert (hashes[:100] == hashes[200:]).all() and len(set(hashes.tolist())) == 200
    assert hashes[7] == window_hashes(data[7:97], np.array([0]), np.array([90]))[0]


def test_windows_cover_texts_and_survive_insertions(prose, odd_texts):
    for text in odd_texts:
        data = (text or "").encode()
        starts, ends = windows(data, 80)
        assert (ends - starts >= 80).all() and (len(starts) > 0) == (len(data.strip()) >= 80)
        if len(starts):
            assert (starts.min(), ends.max()) == (len(data) - len(data.lstrip()), len(data.rstrip()))
        [data[a:b].decode() for a, b in zip(starts[:500], ends)]  # no character is split
    data = prose(9, 3000).encode()
    cut = lambda d: {d[a:b] for a, b in zip(*windows(d, 80))}
    assert cut(data) <= cut(b"inserted words " + data)


def test_short_passages_are_found_whole(make_docs, prose):
    rng = random.Random(3)
    shared = [prose(500 + i, 51) for i in range(60)]
    shared += [" ".join(rng.choice("abcdefgh") for _ in range(51)) for _ in range(60)]
    texts = [f"{prose(700 + i, 30)} <{i} {shared[i % 120]} {i}> {prose(1000 + i, 30)}" for i in range(240)]
    found = repeated_passages(make_docs(texts)).collect()
    assert {r.doc_id: texts[r.doc_id - 1].encode()[r.start:r.end].decode() for r in found} == {
        i: shared[i - 121] for i in range(121, 241)}


def plain_passages(texts, size):
    """Searches every window of whole words in all earlier texts."""
    found = {}
    for i, text in enumerate(texts):
        words = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
        spans = []
        for a, (start, _) in enumerate(words):
            end = next((e for _, e in words[a:] if e - start >= size), None)
            if end and any(f" {text[start:end]} " in f" {t} " for t in texts[:i]):
                spans.append((start, end))
        for end in (e for _, e in words):
            start = max((s for s, _ in words if end - s >= size), default=None)
            if start is not None and any(f" {text[start:end]} " in f" {t} " for t in texts[:i]):
                spans.append((start, end))
        merged = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        if merged:
            found[i + 1] = merged
    return found


def test_passages_match_a_plain_search(make_docs, prose):
    rng = random.Random(8)
    texts = [prose(i, 60) for i in range(30)]
    for i in range(30, 70):  # pieces of earlier texts, some just too short, one of them in many texts
        parts = [texts[0][:150].rsplit(" ", 1)[0]] if i % 3 == 0 else []
        for _ in range(3):
            words = rng.choice(texts).split(" ")
            at = rng.randrange(max(len(words) - 8, 1))
            parts += [prose(1000 + rng.randrange(10 ** 6), 8), " ".join(words[at:at + rng.randint(8, 40)])]
        texts.append(" ".join(parts + parts[-1:] * (i % 5 == 0)))
    got = {}
    for r in repeated_passages(make_docs(texts), min_passage=100).orderBy("doc_id", "start").collect():
        got.setdefault(r.doc_id, []).append([r.start, r.end])
        assert max(r.first_ids) < r.doc_id
    assert got == plain_passages(texts, 100)


def test_chunks_survive_insertions(prose):
    data = prose(9, 3000).encode()
    cut = lambda d: {d[a:b] for a, b in zip(*chunks(d))}
    lengths = [len(c) for c in cut(data)]
    assert min(lengths) >= 20 and max(lengths) <= 52 and len(lengths) > len(data) / 40
    assert len(cut(data) - cut(data[:5000] + b"new" + data[5000:])) <= 8
    for start in range(0, 5000, 37):  # every 100 bytes hold a chunk that is found in any company
        part = data[start:start + 100]
        assert cut(b"before " * 20 + part + b" after" * 20) & cut(data[max(start - 300, 0):start + 400])


def test_passages_of_documents_without_an_id(spark, prose):
    docs = spark.createDataFrame([(1, prose(1)), (None, prose(1)), (3, prose(1))], "doc_id long, text string")
    assert [r.doc_id for r in repeated_passages(docs).collect()] == [3]


def test_repeated_passages(make_docs, prose, odd_texts):
    shared = [prose(100 + i, 80) for i in range(20)]
    texts = [f"{prose(200 + i, 90)} {shared[i % 20]} {prose(300 + i, 90)}" for i in range(40)]
    texts += [prose(400 + i) for i in range(10)]
    docs = make_docs(texts)
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(21, 41))
    for r in found:
        assert r.first_ids == [r.doc_id - 20]
        assert texts[r.doc_id - 1].encode()[r.start:r.end].decode().strip() in texts[r.doc_id - 21]
    cleaned = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    for r in found:
        data = texts[r.doc_id - 1].encode()
        assert cleaned[r.doc_id] == (data[:r.start] + data[r.end:]).decode()
    assert all(cleaned[i] == texts[i - 1] for i in set(cleaned) - {r.doc_id for r in found})
    odd = make_docs(odd_texts)
    assert {r.doc_id for r in repeated_passages(odd).collect()} == {6}
    assert without_repeated_passages(odd).columns == odd.columns
    assert repeated_passages(odd.limit(0)).count() == 0
