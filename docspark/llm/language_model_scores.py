"""Cross-entropy difference: how much better a target language model predicts each document than
a background model does."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, LongType, StructField,
                               StructType)

from docspark.llm.common import documents, packed, stored, unpacked
from docspark.tables import load

# Documents are counted and scored in blocks of about this many words.
BLOCK_WORDS = 3 * 2 ** 19
MIN_BUCKETS = 64
# Scores are worked out for documents of about this many words at a time.
PART_WORDS = 2 ** 17
# Strength, in occurrences, of the assumption that a word or pair is as its parts suggest.
SMOOTHING = 5.0

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """The words of ``docs`` in blocks of whole documents: per block its documents and their sizes,
    64-bit hashes of its distinct words, and all its words as positions in those."""
    schema = StructType([
        StructField("block", LongType()), StructField("doc_ids", ArrayType(docs.schema["doc_id"].dataType)),
        StructField("sizes", ArrayType(LongType())), StructField("n_words", LongType()),
        StructField("vocabulary", BinaryType()), StructField("words", BinaryType())])

    def cut(batches):
        block = TaskContext.get().partitionId() << 32
        ids, found, size = [], [], 0
        places = defaultdict()
        places.default_factory = places.__len__

        def row():
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, places), np.uint64, len(places))
            sizes = [len(f) for f in found]
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([ids], pa.list_(id_type)), pa.array([sizes]), pa.array([sum(sizes)]),
                 pa.array([packed(hashes)]), pa.array([packed(np.concatenate(found))])], names=schema.names)

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or b"").lower().split()
                ids.append(doc_id)
                found.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
                size += len(words) + 1
                if size >= block_words:
                    yield row()
                    block += 1
                    ids, found, size = [], [], 0
                    places.clear()
        if ids:
            yield row()

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, schema)


def _with_targets(blocks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Adds ``is_target`` per document of each block, and their words as ``n_target``. Only ids are
    joined with ids, never texts."""
    targets = target_ids.select("doc_id").distinct().withColumn("_target", F.lit(True))
    flags = (blocks.select("block", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("at", "d"))
             .select("block", "at", F.col("d.doc_ids").alias("doc_id"), F.col("d.sizes").alias("size"))
             .join(targets, "doc_id", "left").withColumn("_target", F.coalesce("_target", F.lit(False)))
             .groupBy("block").agg(F.sum(F.when(F.col("_target"), F.col("size")).otherwise(0)).alias("n_target"),
                                   F.array_sort(F.collect_list(F.struct("at", "_target"))).alias("f"))
             .select("block", "n_target", F.col("f._target").alias("is_target")))
    return blocks.join(stored(flags, "target-flags"), "block")


def _grams(vocabulary: bytes, words: bytes, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted keys of a block's distinct words and word pairs; for each word its place among them;
    which words follow another in their document; and for each of those the place of the pair."""
    hashes, words = unpacked(vocabulary, np.uint64), unpacked(words).astype(np.int32)
    follows = np.ones(len(words), bool)
    follows[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    second = np.flatnonzero(follows).astype(np.int32)
    pairs, pair_of = np.unique(words[second - 1] * np.int64(len(hashes)) + words[second], return_inverse=True)
    first_of, second_of = np.divmod(pairs, max(len(hashes), 1))
    keys = np.concatenate([hashes, hashes[first_of] * _MIX + hashes[second_of]])
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int32)
    place[order] = np.arange(len(keys), dtype=np.int32)
    return keys[order], place[words], second, place[len(hashes) + pair_of]


def _corpus_counts(blocks: DataFrame, buckets: int) -> DataFrame:
    """``block, bucket, target, total``: for the words and pairs of every block, in the order of
    their keys, how often they occur in the target documents and in all documents.

    Each block sends its own counts, so a word or pair arrives once per block, however common."""
    def send(batches):
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                sizes = np.array(r["sizes"], np.int64)
                keys, word_at, second, pair_at = _grams(r["vocabulary"], r["words"], sizes)
                in_target = np.repeat(np.array(r["is_target"], bool), sizes)
                total = np.bincount(word_at, minlength=len(keys)) + np.bincount(pair_at, minlength=len(keys))
                target = (np.bincount(word_at[in_target], minlength=len(keys))
                          + np.bincount(pair_at[in_target[second]], minlength=len(keys)))
                bucket_of = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                used, starts = np.unique(bucket_of, return_index=True)
                parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype(np.int64)), pa.array(np.full(len(used), r["block"], np.int64)),
                     pa.array([packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                     pa.array([packed(target[p]) for p in parts], pa.binary()),
                     pa.array([packed(total[p]) for p in parts], pa.binary())],
                    names=["bucket", "block", "keys", "target", "total"])

    def add(table):
        keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)

        def summed(name):
            own = np.concatenate([unpacked(c) for c in table[name].to_pylist()])
            return [packed(part) for part in np.split(np.bincount(at, own).astype(np.int64)[at], ends)]

        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "target": pa.array(summed("target"), pa.binary()),
                         "total": pa.array(summed("total"), pa.binary())})

    sent = (blocks.select("block", "is_target", "sizes", "vocabulary", "words")
            .mapInArrow(send, "bucket long, block long, keys binary, target binary, total binary"))
    return sent.groupBy("bucket").applyInArrow(add, "block long, bucket long, target binary, total binary")


def loss_differences(docs: DataFrame, target_ids: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mean loss per word under a target and a background model, for each document.

    Both are bigram models over all words of the corpus that back off to single words. The
    background model counts all of ``docs``, the target model the documents in ``target_ids``, and
    the document being scored is left out of both. The target's probability of a word is that of the
    background times the share of the pair over the share of the word before it, where a share is the
    target's part of all occurrences. Shares are smoothed: a pair's towards what its two words suggest,
    a word's towards that of all words, so what occurs nowhere else sets the models apart by nothing.

    Returns ``doc_id, n_words, loss_difference`` (target less background; the lower, the closer to the
    target), ``target_loss`` and ``background_loss`` per input row.
    Null texts and texts without words get 0. Null target ids are ignored, repeated ones count
    once. Expects unique, non-null ids; other columns are not read. ``block_words`` bounds the
    memory of a task and does not change the scores.
    """
    blocks = _with_targets(stored(_blocks(docs, block_words), "word-blocks"), target_ids)
    sums = blocks.agg(F.sum("n_words"), F.sum("n_target")).first()
    all_words, target_words = sums[0] or 0, sums[1] or 0
    counts = _corpus_counts(blocks, max(MIN_BUCKETS, all_words // block_words))

    def smoothed(part, whole, expected):
        return (part + SMOOTHING * expected) / (whole + SMOOTHING)

    def losses(sizes, is_target, word_at, second, pair_at, target, total):
        """Loss difference and background loss of some documents with all their words."""
        doc = np.repeat(np.arange(len(sizes)), sizes)

        def elsewhere(at, doc):
            """Occurrences of words or pairs in other documents: in the target, and in all."""
            _, same, times = np.unique(doc * len(total) + at, return_inverse=True, return_counts=True)
            own = times[same]
            return target[at] - own * is_target[doc], total[at] - own

        others = (all_words - sizes)[doc]
        overall = (target_words - sizes * is_target + 1e-9)[doc] / (others + 1e-9)
        in_target, in_all = elsewhere(word_at, doc)
        words = smoothed(in_target, in_all, overall)
        gain = np.log(words / overall)
        # A word that no other document has is taken to be as rare as one in all of them.
        chance = smoothed(in_all, others, 1 / (others + 1))
        before, pairs = words[second - 1], elsewhere(pair_at, doc[second])
        gain[second] = np.log(smoothed(*pairs, before * words[second] / overall[second]) / before)
        chance[second] = smoothed(pairs[1], in_all[second - 1], chance[second])
        return [-np.bincount(doc, v, len(sizes)) / np.maximum(sizes, 1) + 0.0 for v in (gain, np.log(chance))]

    def score(block, counted):
        r = block.select(["is_target", "sizes", "vocabulary", "words"]).to_pylist()[0]
        sizes, is_target = np.array(r["sizes"], np.int64), np.array(r["is_target"], bool)
        _, word_at, second, pair_at = _grams(r["vocabulary"], r["words"], sizes)
        counted = counted.sort_by("bucket")
        target, total = (np.concatenate([np.empty(0, np.int64), *map(unpacked, counted[c].to_pylist())])
                         for c in ("target", "total"))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        cuts = [0, *np.flatnonzero(np.diff(starts[:-1] // PART_WORDS)) + 1, len(sizes)]
        found = []
        for first, last in zip(cuts, cuts[1:]):
            begin, end = starts[first], starts[last]
            following = slice(*np.searchsorted(second, [begin, end]))
            found.append(losses(sizes[first:last], is_target[first:last], word_at[begin:end],
                                second[following] - begin, pair_at[following], target, total))
        difference, background = map(np.concatenate, zip(*found))
        return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "n_words": sizes,
                         "loss_difference": difference, "target_loss": background + difference,
                         "background_loss": background})

    schema = StructType([docs.schema["doc_id"], StructField("n_words", LongType()),
                         *(StructField(n, DoubleType()) for n in ("loss_difference", "target_loss", "background_loss"))])
    return (blocks.select("block", "doc_ids", "is_target", "sizes", "vocabulary", "words").groupBy("block")
            .cogroup(counts.groupBy("block")).applyInArrow(score, schema))


def loss_difference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents against those labelled good and not toxic."""
    good = load(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return loss_differences(documents(spark, tables_dir), good)
