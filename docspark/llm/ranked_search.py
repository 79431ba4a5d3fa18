"""Ranked lexical search: the best documents for each of a set of queries, term by term."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from docspark.llm.common import documents, packed, stored, unpacked
from docspark.llm.decontamination import words_of
from docspark.tables import load

RESULTS = 10
# Terms of documents that are indexed and searched together.
BLOCK_TERMS = 2 ** 21
# Text bytes of queries searched for at once; a larger set takes several runs over the documents.
QUERY_BYTES = 4 << 20


class Queries:
    """The distinct terms of a set of queries, numbered; equal ids form one query."""

    def __init__(self, table: pa.Table):
        by_id: dict = {}
        self.terms: dict[bytes, int] = {}
        ids = table.column(0).combine_chunks()
        for at, (query_id, text) in enumerate(zip(ids.to_pylist(), table.column(1).to_pylist())):
            by_id.setdefault(query_id, (at, set()))[1].update(
                self.terms.setdefault(w, len(self.terms)) for w in words_of(text or b""))
        self.ids = ids.take(pa.array([at for at, _ in by_id.values()], pa.int64()))
        self.of_query = [np.array(sorted(terms), np.int64) for _, terms in by_id.values()]


def _index(docs: DataFrame, queries, block_terms: int) -> DataFrame:
    """Postings of the query terms, in blocks of whole documents: per block its documents and their
    lengths, how many documents hold each term, and all places sorted by term, then document."""
    schema = ("n_docs long, n_terms long, terms array<long>, holders array<long>, doc_ids binary, "
              "lengths binary, places binary, times binary")

    def block(ids, lengths, found):
        sizes = np.array([len(f) for f in found])
        places = np.concatenate(found) * len(ids) + np.repeat(np.arange(len(ids)), sizes)
        places, times = np.unique(places[places >= 0], return_counts=True)
        terms, holders = np.unique(places // len(ids), return_counts=True)
        lengths = np.array(lengths, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
             pa.array([terms], pa.list_(pa.int64())), pa.array([holders], pa.list_(pa.int64())),
             *(pa.array([packed(np.asarray(a, np.int64))]) for a in (ids, lengths, places, times))],
            names=["n_docs", "n_terms", "terms", "holders", "doc_ids", "lengths", "places", "times"])

    def cut(batches):
        number = queries.value.terms.get
        ids, lengths, found, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text or b"")
                ids.append(doc_id)
                lengths.append(len(words))
                # Words that no query asks for get a number that sorts before all places.
                found.append(np.fromiter(map(number, words, repeat(-1)), np.int64, len(words)))
                size += len(words) + 1
                if size >= block_terms:
                    yield block(ids, lengths, found)
                    ids, lengths, found, size = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)

    return docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, schema)


@dataclass
class Postings:
    """What each term adds to the score of each document of a block."""
    ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    gains: np.ndarray
    most: np.ndarray

    @classmethod
    def read(cls, row: dict, weights: np.ndarray, n_docs: int, n_terms: int) -> Postings:
        ids, lengths, places, times = (unpacked(row[c]) for c in ("doc_ids", "lengths", "places", "times"))
        term, doc = np.divmod(places, len(ids))
        norm = 10 + 90 * lengths * n_docs // n_terms
        gains = weights[term] * (10 ** 9 * times // (1000 * times + 8 * norm[doc]))
        terms, starts = np.unique(term, return_index=True)
        return cls(ids, terms, np.append(starts, len(term)), doc, gains,
                   np.maximum.reduceat(gains, starts) if len(terms) else gains)

    def best(self, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best for a query, with their exact scores.

        ``query`` lists its terms from the rarest on; ``floor`` is a score that ``k`` other documents
        reach. Terms are added up one by one. A document gets an accumulator when a term of its
        own comes up, but only until the terms still to come could not lift a new one to the k-th best
        sum so far. From then on the others are looked up for the documents left, whose number falls.
        """
        at = np.searchsorted(self.terms, query)
        at = at[np.take(self.terms, at, mode="clip") == query] if len(self.terms) else at[:0]
        rest = np.append(np.cumsum(self.most[at][::-1])[::-1], 0)
        if rest[0] == 0 or rest[0] < floor:
            return self.ids[:0], rest[:0]
        sums = np.zeros(len(self.ids), np.int64)
        least, left = floor, None
        for i, term in enumerate(at):
            docs, gains = (a[self.starts[term]:self.starts[term + 1]] for a in (self.docs, self.gains))
            if left is None:
                sums[docs] += gains
            else:
                place = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                sums[left] += np.where(docs[place] == left, gains[place], 0)
            ahead = rest[i + 1]
            if left is None and ahead >= max(floor, rest[0] - ahead):
                continue  # no sum can exceed what is ahead yet
            known = sums if left is None else sums[left]
            if len(known) >= k:
                least = max(least, int(np.partition(known, len(known) - k)[len(known) - k]))
            if left is not None:
                left = left[known + ahead >= least]
            elif ahead < least:
                left = np.flatnonzero((sums > 0) & (sums + ahead >= least))
        if left is None:
            left = np.flatnonzero(sums)
        left = left[(sums[left] > 0) & (sums[left] >= least)]
        return self.ids[left], sums[left]


def best_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS, block_terms: int = BLOCK_TERMS,
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores for each query.

    Terms are runs of letters and digits in lower case (A-Z), with all non-ASCII characters as
    letters. A term weighs more the fewer documents hold it, and its occurrences in a document count
    less the more there are and the longer the document is; all sums are exact integers. ``queries``
    has ``item_id`` and ``text``, ``docs`` has integer ``doc_id`` and ``text``; other columns are not read.

    Returns ``item_id, rank`` (from 1), ``doc_id, score``; equal scores rank by ``doc_id``, and
    documents without a term of the query are not listed. Null texts have no terms. Repeated documents
    rank each, those without an id are left out. Queries with the same id are one query with the
    terms of all.

    One pass over the documents stores the postings of all query terms and their counts; a second
    searches them in blocks of about ``block_terms`` terms. Each task keeps the best documents of the
    blocks it has seen, so later blocks are searched less, and sends ``k`` rows per query.
    """
    sized = queries.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // query_bytes) or 1
    schema = StructType([queries.schema["item_id"], StructField("doc_id", LongType()),
                         StructField("score", LongType())])

    def search(part: int) -> DataFrame:
        own = sized.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        wanted = Queries(own.toArrow())
        context = docs.sparkSession.sparkContext
        index = stored(_index(docs, context.broadcast(wanted), block_terms), "postings")
        n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        holders = np.zeros(len(wanted.terms), np.int64)
        counts = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
                  .groupBy("t.terms").agg(F.sum("t.holders").alias("n")).toArrow())  # one row per query term
        holders[counts["terms"].to_numpy()] = counts["n"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1)))
                            for n in holders.tolist()], np.int64)
        rarest_first = [q[np.argsort(holders[q], kind="stable")] for q in wanted.of_query]
        shared = context.broadcast((wanted.ids, rarest_first, weights))

        def rank(batches):
            ids, of_query, weights = shared.value
            none = np.empty(0, np.int64)
            top = [(none, none)] * len(of_query)
            for batch in batches:
                for row in range(batch.num_rows):
                    block = Postings.read({n: batch.column(n)[row].as_py() for n in batch.schema.names},
                                          weights, n_docs, max(n_terms, 1))
                    for q, terms in enumerate(of_query):
                        found, scores = top[q]
                        more = block.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                        if len(more[0]):
                            found, scores = np.append(found, more[0]), np.append(scores, more[1])
                            order = np.lexsort((found, -scores))[:k]
                            top[q] = found[order], scores[order]
            for start in range(0, len(top), 1000):
                some = top[start:start + 1000]
                query = np.repeat(np.arange(start, start + len(some)), [len(f) for f, _ in some])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(query)), *(pa.array(np.concatenate(c)) for c in zip(*some))],
                    names=schema.names)

        return index.select("doc_ids", "lengths", "places", "times").mapInArrow(rank, schema)

    found = search(0)
    for part in range(1, parts):
        found = found.unionByName(search(part))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order).cast(IntegerType())).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(documents(spark, tables_dir), load(spark, tables_dir, "benchmark"))
