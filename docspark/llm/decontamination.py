"""Benchmark decontamination: find documents that contain passages of test items."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docspark.llm.common import documents, map_texts
from docspark.tables import load

WINDOW_WORDS = 13
# Text bytes of test items broadcast at once; a larger benchmark is matched in several blocks. Their
# windows take about a hundred times as much memory on the driver and in every worker.
BLOCK_BYTES = 1 << 20

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_NORMALISE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISE).split()


def _rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every run of ``length`` word hashes."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _BASE + hashes[k:k + n]
    return total


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


class WindowSet:
    """The distinct word windows of a set of test items, searchable by hash."""

    def __init__(self, items, window_words: int):
        windows = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = words_of(text)
            length = min(len(words), window_words)
            for i in range(len(words) - length + 1 if words else 0):
                windows[length][b" ".join(words[i:i + length])].add(str(item_id))
        self.windows = {n: {w: sorted(ids) for w, ids in by.items()} for n, by in windows.items()}
        self.hashes = {n: np.unique(np.concatenate(
            [_rolling(_word_hashes(w.split(b" ")), n) for w in by])) for n, by in windows.items()}

    def matches(self, texts: list[bytes]) -> list[tuple]:
        """Per text: its number of words, the word spans of all windows in it, and their items."""
        by_text = [words_of(t) for t in texts]
        ends = np.cumsum([len(w) for w in by_text])
        words = [w for ws in by_text for w in ws]
        hashes = _word_hashes(words)
        spans = [[] for _ in texts]
        items = [set() for _ in texts]
        for length, known in self.hashes.items():
            # A bit table on the upper hash bits rejects nearly all windows before the search.
            table = np.zeros(1 << 20, bool)
            table[known >> np.uint64(44)] = True
            rolled = _rolling(hashes, length)
            at = np.flatnonzero(table[rolled >> np.uint64(44)])
            at = at[np.isin(rolled[at], known)]
            owner = np.searchsorted(ends, at, side="right")
            inside = at + length <= ends[owner]
            for i, doc in zip(at[inside].tolist(), owner[inside].tolist()):
                found = self.windows[length].get(b" ".join(words[i:i + length]))
                if found:
                    start = i - int(ends[doc]) + len(by_text[doc])
                    if spans[doc] and start <= spans[doc][-1][1] and start >= spans[doc][-1][0]:
                        spans[doc][-1][1] = max(spans[doc][-1][1], start + length)
                    else:
                        spans[doc].append([start, start + length])
                    items[doc].update(found)
        return [(len(w), [{"start": a, "end": b} for a, b in s], sorted(i))
                for w, s, i in zip(by_text, spans, items)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document that lie in a passage shared with a test item.

    Texts are compared as lower-case words of letters and digits (all non-ASCII characters count
    as letters). Every run of ``window_words`` words of an item is looked for; an item with fewer
    words is looked for whole. Returns ``doc_id, n_words, n_hit, items`` (sorted ids of the items
    found) with one row per input row. Null or empty texts have no words; items without words
    match nothing; repeated items all count. Other columns are not read.

    The windows are broadcast as a hash set. The benchmark's size is measured first, and one
    larger than ``block_bytes`` is broadcast in several blocks, each matched against all
    documents, whose spans are then merged per document.
    """
    sized = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where(
        "text is not null")
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    fields = [("n_words", pa.int64()),
              ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
              ("items", pa.list_(pa.string()))]

    def match(block: int) -> DataFrame:
        part = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(
            WindowSet(((r[0], bytes(r[1])) for r in part.toLocalIterator()), window_words))
        return map_texts(keyed, fields, lambda texts: index.value.matches(texts), keep=keep)

    if blocks == 1:
        keyed, keep = docs, ("doc_id",)
        found = match(0)
    else:
        keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_key"))
        keep = ("doc_id", "_key")
        found = match(0)
        for block in range(1, blocks):
            found = found.unionByName(match(block))
        # Equal rows meet in one group; each is given back as often as it came in.
        found = (found.groupBy("doc_id", "_key", "n_words")
                 .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                      (F.count(F.lit(1)) / blocks).cast("int").alias("_copies"))
                 .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            (acc.n + F.greatest(F.lit(0), s.end - F.greatest(acc.end, s.start))).alias("n"),
            F.greatest(acc.end, s.end).alias("end")),
        lambda acc: acc.n)
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Verdict per document: contaminated when at least a twentieth of its words lie in passages
    of test items. Adds ``n_items``, a digest of the item ids and ``contaminated`` to the counts
    of ``benchmark_matches``, whose options and treatment of odd rows apply."""
    return benchmark_matches(docs, benchmark, **options).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with all their columns, less the documents that ``contamination`` rejects.

    A null id is never removed, as it names no document.
    """
    bad = contamination(docs, benchmark, **options).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination verdict for every document against the benchmark table."""
    return contamination(documents(spark, tables_dir), load(spark, tables_dir, "benchmark"))
