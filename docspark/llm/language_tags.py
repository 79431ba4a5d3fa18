"""Language of every word by a linear-chain conditional random field, and from that of every text."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docspark.llm.common import documents, map_texts
from docspark.llm.quality_classifier import held_out

# The model is fitted on this many documents of each language, the first in hash order.
PER_LANGUAGE = 500
RUNS, RUN_WORDS = 12, 12  # drawn from each of them, and their mean length
LEXICON_DOCUMENTS = 3  # that must hold a word
UNKNOWN = "und"

FEATURES = 1 << 16  # weights that hashed affixes and n-grams share
EPOCHS, RATE, DECAY = 8, 0.05, 1e-5
CHAIN, CHAINS = 40, 128  # words in a training sequence, sequences in a step
GROUP_BYTES = 4 << 20  # of text labelled at once
_WINDOW = 1 << 20  # bytes whose features are in memory

_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_HASH = np.random.default_rng(13).integers(0, 2 ** 63, 256, np.int64).astype(np.uint64)
_POWERS = np.cumprod(np.full(64, 0xD1342543DE82EF95, np.uint64), dtype=np.uint64)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 text: runs of ASCII letters and non-ASCII characters."""
    edges = np.flatnonzero(np.diff(_LETTER[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; what stands between words has no part in it."""
    if not len(starts):
        return np.empty(0, np.uint64)
    part = data[starts[0]:]
    position = np.arange(len(part)) - np.repeat(starts - starts[0], np.diff(starts, append=len(data)))
    return np.add.reduceat(np.where(_LETTER[part], _HASH[part] * _POWERS[position & 63], np.uint64(0)),
                           starts - starts[0])


@dataclass
class LanguageModel:
    """Weights of word features and of transitions, one per language (or pair of languages)."""
    languages: list[str]
    lexicon: np.ndarray  # sorted hashes of the words that have weights of their own
    weights: np.ndarray = field(repr=False)
    transitions: np.ndarray

    def features(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the weights for each word (its lexicon entry, prefixes and suffixes) and for each
        byte (the n-gram of three bytes that begins there). Row ``FEATURES`` stands for none."""
        letter = np.append(_LETTER[data], [False] * 2)
        codes, inside = [np.append(data, [0] * 2).astype(np.uint32)], [letter]
        for k in (1, 2):
            codes.append(codes[-1][:-1] << np.uint32(8) | codes[0][k:])
            inside.append(inside[-1][:-1] & letter[k:])

        def row(kind, code, valid):
            mixed = (code + np.uint32(kind << 24)) * np.uint32(0x9E3779B1)
            return np.where(valid, mixed >> np.uint32(16), FEATURES)

        known = np.zeros(len(starts), np.int64)
        of_word = [np.full(len(starts), FEATURES)]
        if len(self.lexicon):
            hashes = word_hashes(data, starts, ends)
            known = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
            of_word = [np.where(self.lexicon[known] == hashes, FEATURES + 1 + known, FEATURES)]
        for k in range(3):
            long_enough = ends - starts > k
            of_word += [row(2 * k, codes[k][starts], long_enough),
                        row(2 * k + 1, codes[k][np.maximum(ends - k - 1, 0)], long_enough)]
        return np.column_stack(of_word), row(6, codes[2][:len(data)], inside[2][:len(data)])

    def evidence(self, of_word: np.ndarray, of_byte: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each word's summed weights per language."""
        if not len(starts):
            return np.empty((0, len(self.languages)), np.float32)
        return sum(self.weights[rows] for rows in of_word.T) + np.add.reduceat(self.weights[of_byte], starts)

    def posteriors(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each language for each word, given all words of its text.

        ``first`` marks words that begin a text. The words of all texts form one chain in which such
        a word does not depend on the one before. It is cut into equal pieces that advance together:
        once to see how each piece carries any state on, then, from the states that follow, forwards
        and backwards.
        """
        n, k = len(starts), len(self.languages)
        score = np.zeros((n, k), np.float32)
        cuts = np.append(np.searchsorted(starts, np.arange(0, len(data), _WINDOW)), n)
        for a, b in zip(cuts, cuts[1:]):  # windows of whole words
            if a < b:
                low, part = starts[a], data[starts[a]:ends[b - 1]]
                score[a:b] = self.evidence(*self.features(part, starts[a:b] - low, ends[a:b] - low), starts[a:b] - low)
        steps = max(math.isqrt(n), 1)
        pieces = -(-n // steps)
        local = np.ones((steps * pieces, k), np.float32)
        local[:n] = np.exp(score - score.max(1, keepdims=True, initial=-np.inf)) + 1e-12
        restart = np.ones(steps * pieces, bool)
        restart[:n] = first
        local = local.reshape(pieces, steps, k).swapaxes(0, 1)
        restart = restart.reshape(pieces, steps).T[..., None]
        move = np.exp(self.transitions - self.transitions.max()).astype(np.float32)
        anywhere = np.ones((k, k), np.float32)  # the first word of a text follows on nothing

        def ahead(state, t):
            new, here = (restart[t], local[t]) if state.ndim == 2 else (restart[t][..., None], local[t][:, None])
            return np.where(new, state @ anywhere, state @ move) * here

        carry = np.broadcast_to(np.eye(k, dtype=np.float32), (pieces, k, k))
        for t in range(steps):
            carry = ahead(carry, t)
            carry = carry / carry.max((1, 2), keepdims=True)
        before, after = np.ones((pieces, k), np.float32), np.ones((pieces, k), np.float32)
        for p in range(1, pieces):
            before[p] = before[p - 1] @ carry[p - 1]
            before[p] /= before[p].max()
            after[-p - 1] = carry[-p] @ after[-p]
            after[-p - 1] /= after[-p - 1].max()
        result = np.empty_like(local)
        for t in range(steps):
            before = ahead(before, t)
            before /= before @ anywhere
            result[t] = before
        for t in range(steps - 1, -1, -1):
            result[t] *= after
            after = after * local[t]
            after = np.where(restart[t], after @ anywhere, after @ move.T)
            after /= after @ anywhere
        result /= result @ anywhere
        return result.swapaxes(0, 1).reshape(-1, k)[:n]

    def gradients(self, score: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected less true counts, of each language at each place and of each transition, over
        sequences of equal length (``score``: places x sequences x languages)."""
        steps, move = len(score), np.exp(self.transitions)
        local = np.exp(score - score.max(2, keepdims=True))
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[0] = local[0] / local[0].sum(1, keepdims=True)
        for t in range(1, steps):
            forward[t] = forward[t - 1] @ move * local[t]
            forward[t] /= forward[t].sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            backward[t] = (local[t + 1] * backward[t + 1]) @ move.T
            backward[t] /= backward[t].sum(1, keepdims=True)
        expected = forward * backward
        expected /= expected.sum(2, keepdims=True)
        here, there = forward[:-1], local[1:] * backward[1:]
        total = np.einsum("tsi,ij,tsj->ts", here, move, there)
        pairs = np.einsum("tsi,tsj->ij", here / total[..., None], there) * move
        np.subtract.at(pairs, (truth[:-1], truth[1:]), 1)
        return expected - np.eye(len(move), dtype=np.float32)[truth], pairs

    @classmethod
    def fit(cls, texts: list[bytes], languages: list[str], seed: int = 3) -> LanguageModel:
        """Learns from texts whose main language is known.

        Runs of words from all texts are joined in random order. In the mixed text so made the
        language of every word is known, and the transitions learn how long a language lasts.
        """
        rng = np.random.default_rng(seed)
        names = sorted(set(languages))
        runs, seen = [], []
        for text, language in zip(texts, languages):
            data = np.frombuffer(text.lower(), np.uint8)
            starts, ends = word_spans(data)
            if not len(starts):
                continue
            seen.append(np.unique(word_hashes(data, starts, ends)))
            for _ in range(RUNS):
                a = rng.integers(len(starts))
                run = slice(a, a + rng.geometric(1 / RUN_WORDS))
                runs.append((names.index(language), [text[s:e] for s, e in zip(starts[run], ends[run])]))
        if not runs:
            return cls([], np.empty(0, np.uint64), np.empty((0, 0)), np.empty((0, 0)))
        rng.shuffle(runs)
        words, holders = np.unique(np.concatenate(seen), return_counts=True)
        lexicon = words[holders >= LEXICON_DOCUMENTS]
        model = cls(names, lexicon, np.zeros((FEATURES + 1 + len(lexicon), len(names)), np.float32),
                    np.zeros((len(names), len(names)), np.float32))
        truth = np.concatenate([np.full(len(r), language) for language, r in runs])
        data = np.frombuffer(b" ".join(w for _, r in runs for w in r).lower(), np.uint8)
        starts, ends = word_spans(data)
        of_word, of_byte = model.features(data, starts, ends)
        chain = min(CHAIN, len(starts))
        begins = np.arange(0, len(starts) - chain + 1, chain)
        starts = np.append(starts, len(data))
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.transitions)]
        step = 0
        for _ in range(EPOCHS):
            # Neighbouring sequences share a step; which of them does changes from epoch to epoch.
            for a in np.split(begins, np.arange(rng.integers(1, CHAINS + 1), len(begins), CHAINS)):
                if not len(a):
                    continue
                step += 1
                own = slice(a[0], a[-1] + chain)
                span = slice(starts[own.start], starts[own.stop])
                at = starts[own] - span.start
                score = model.evidence(of_word[own], of_byte[span], at)
                error, pairs = model.gradients(score.reshape(len(a), chain, -1).swapaxes(0, 1),
                                               truth[own].reshape(len(a), chain).T)
                error = error.swapaxes(0, 1).reshape(len(score), -1) / len(score)
                per_byte = np.repeat(error, np.diff(at, append=span.stop - span.start), axis=0)
                rows = np.concatenate([of_word[own].ravel(), of_byte[span]])
                error = np.concatenate([np.repeat(error, of_word.shape[1], axis=0), per_byte])
                slope = np.column_stack([np.bincount(rows, e, len(model.weights)) for e in error.T])
                slope[FEATURES] = 0
                for value, slope, (m, v) in zip((model.weights, model.transitions),
                                                (slope + DECAY * model.weights, pairs / len(score)), moments):
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope ** 2 - v)
                    value -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        return model

    def labelled(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Per text the starts and ends of its words (bytes) and their posteriors."""
        data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
        starts, ends = word_spans(data)
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        cuts = np.searchsorted(starts, offsets)
        first = np.zeros(len(starts), bool)
        first[cuts[:-1][np.diff(cuts) > 0]] = True
        found = self.posteriors(data, starts, ends, first)
        for offset, a, b in zip(offsets, cuts, cuts[1:]):
            yield starts[a:b] - offset, ends[a:b] - offset, found[a:b]


def _groups(texts: list[str]) -> Iterator[list[bytes]]:
    """Encoded texts in groups of about ``GROUP_BYTES``; those without any letter are left empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.encode() if any(map(str.isalpha, text)) else b"")
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fits the model on documents with a ``lang``, at most ``per_language`` of each; held-out ones
    are never read. One task fits it, and only the weights come back."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(13)), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id").distinct())
    sample = (known.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id"))  # at most per_language ids of each language

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("text", "ascending")])
        model = LanguageModel.fit(table["text"].to_pylist(), table["lang"].to_pylist())
        return pa.table({"languages": [model.languages], "lexicon": [model.lexicon.tobytes()],
                         "weights": [model.weights.astype(np.float32).tobytes()],
                         "transitions": [model.transitions.astype(np.float32).tobytes()]})

    row = sample.groupBy(F.lit(0).alias("all")).applyInArrow(
        fit, "languages array<string>, lexicon binary, weights binary, transitions binary").first()
    if row is None or not row["languages"]:
        return LanguageModel([], np.empty(0, np.uint64), np.empty((0, 0)), np.empty((0, 0)))
    k = len(row["languages"])
    return LanguageModel(list(row["languages"]), np.frombuffer(row["lexicon"], np.uint64),
                         np.frombuffer(row["weights"], np.float32).reshape(-1, k),
                         np.frombuffer(row["transitions"], np.float32).reshape(k, k))


def document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``: the language that most words of a text are in, and its share.

    Shares are summed probabilities, so they say how sure and how pure a result is. Null texts and
    texts without a letter, and all texts if the model knows no language, are ``und`` with score
    0. Repeated rows are labelled each. Only the text is used; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts):
        model, rows = shared.value, []
        if not model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        for group in _groups(texts):
            for _, _, found in model.labelled(group):
                shares = found.mean(0, dtype=float) if len(found) else np.zeros(1)
                best = int(shares.argmax())
                rows.append((model.languages[best] if len(found) else UNKNOWN, min(float(shares[best]), 1.0)))
        return rows

    return map_texts(docs, [("lang_pred", pa.string()), ("score", pa.float64())], label, as_bytes=False)


def language_runs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, start, end, lang``: runs of words in one language, with byte offsets in the text.

    A text in several languages has several runs. Odd rows are as in ``document_languages``, except
    that texts without words have no runs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts):
        model, rows = shared.value, []
        if not model.languages:
            return [([],)] * len(texts)
        for group in _groups(texts):
            for starts, ends, found in model.labelled(group):
                best = found.argmax(1)
                cuts = np.flatnonzero(np.diff(best, prepend=-1))
                last = np.append(cuts[1:], len(best)) - 1
                rows.append(([{"start": int(starts[a]), "end": int(ends[b]), "lang": model.languages[best[a]]}
                              for a, b in zip(cuts, last)],))
        return rows

    run = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
    return map_texts(docs, [("runs", pa.list_(run))], label, as_bytes=False).select("doc_id", F.inline("runs"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents table."""
    docs = documents(spark, tables_dir)
    return document_languages(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
