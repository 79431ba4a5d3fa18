"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docspark.llm.common import documents, map_texts, stored
from docspark.operators.graph import components

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
# A pair at the similarity limit shares no band with probability (1 - 0.75 ** 4) ** 32 = 5e-6.
BANDS, ROWS = 32, 4
BITS = 4  # kept of each minimum
# Estimates of pairs at the limit fall below this with probability 1e-5.
ESTIMATE_FLOOR = 0.58
MAP_BITS = 1024  # of the bitmap that marks a document's shingles

_RNG = np.random.default_rng(20)
_MULTIPLIERS = (_RNG.integers(0, 2 ** 32, BANDS * ROWS, np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _RNG.integers(0, 2 ** 32, BANDS * ROWS, np.uint32)[:, None]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: list[bytes], length: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``length`` words; of all words if there are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    total = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        total = (total ^ hashes[k:k + len(total)]) * _MIX
        total ^= total >> np.uint64(29)
    return np.unique(total)


def _minima(hashes: np.ndarray) -> np.ndarray:
    """Minimum of the hashes under each of the random permutations."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2 ** 32 - 1, np.uint32)
    for start in range(0, len(values), 512):  # a block stays in the processor's cache
        least = np.minimum(least, (values[start:start + 512] * _MULTIPLIERS + _OFFSETS).min(1))
    return least


def sketch(text: bytes) -> tuple:
    """Digest of the word sequence, number of shingles, band keys, packed low bits and bitmap."""
    words = text.lower().split()
    found = shingles(words)
    if not len(found):
        return None, 0, [], [], []
    minima = _minima(found)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = (keys ^ minima[row::ROWS]) * _MIX
        keys ^= keys >> np.uint64(31)
    planes = [np.packbits((minima >> np.uint32(b)) & np.uint32(1)) for b in range(BITS)]
    marked = np.zeros(MAP_BITS, bool)
    marked[found % np.uint64(MAP_BITS)] = True
    return (hashlib.blake2b(b" ".join(words), digest_size=16).digest(), len(found),
            keys.view(np.int64), np.concatenate(planes).view(np.int64), np.packbits(marked).view(np.int64))


def _estimate(a: str, b: str) -> Column:
    """Similarity estimated from two packed signatures, corrected for chance agreement."""
    words = BANDS * ROWS // 64
    differ = F.lit(0)
    for w in range(words):
        planes = [F.col(a)[p * words + w].bitwiseXOR(F.col(b)[p * words + w]) for p in range(BITS)]
        any_bit = planes[0]
        for plane in planes[1:]:
            any_bit = any_bit.bitwiseOR(plane)
        differ = differ + F.bit_count(any_bit)
    chance = 2.0 ** -BITS
    return ((1 - differ / (BANDS * ROWS)) - chance) / (1 - chance)


def _likely(similarity: int) -> Column:
    """Whether documents a and b can be linked, by the columns of ``_side``.

    The estimate must reach its floor. Each bit in which the bitmaps differ also stands for at
    least one shingle that only one document has, and linked documents have few of those; this
    bound is exact, and sharp for texts of up to a few hundred words.
    """
    differ = F.lit(0)
    for w in range(MAP_BITS // 64):
        differ = differ + F.bit_count(F.col("map_a")[w].bitwiseXOR(F.col("map_b")[w]))
    return ((_estimate("bits_a", "bits_b") >= ESTIMATE_FLOOR)
            & ((100 + similarity) * differ <= (100 - similarity) * (F.col("size_a") + F.col("size_b"))))


def _side(name: str) -> list[Column]:
    return [F.col("doc_id").alias(name), F.col("bits").alias(f"bits_{name}"),
            F.col("map").alias(f"map_{name}"), F.col("n_shingles").alias(f"size_{name}")]


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The ``a, b`` pairs whose sketches allow it and whose full shingle sets are similar enough."""
    likely = (pairs.join(sets.select(*_side("a")), "a").join(sets.select(*_side("b")), "b")
              .where(_likely(similarity)).select("a", "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (stored(likely, "pairs")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
            .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
            .where(100 * F.col("shared") >= similarity * (F.col("total") - F.col("shared")))
            .select("a", "b"))


def _linked(sketches: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """``node, component`` of all documents in ``sketches`` that are linked to another."""
    buckets = sketches.select(F.explode("bands").alias("band"), "doc_id")
    sizes = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(buckets.join(sizes, "band"), "shared-buckets")
    # The hub of a bucket is its document with the most company over all buckets: in a family of
    # copies the one closest to the original, to which most others are similar.
    company = shared.groupBy("doc_id").agg(F.sum("n").alias("company"))
    ranked = shared.join(company, "doc_id").select("band", "doc_id", F.struct(
        "company", (-F.col("doc_id")).alias("order")).alias("rank"))
    members = stored(ranked.join(ranked.groupBy("band").agg(F.max("rank").alias("hub")), "band")
                     .select("band", "doc_id", (-F.col("hub.order")).alias("hub"),
                             F.col("hub.company").alias("company")), "buckets")
    # Written first, so that a small list of ids is broadcast and the texts stay in place.
    ids = stored(members.select("doc_id").distinct(), "candidates")
    sets = map_texts(docs.join(ids, "doc_id", "left_semi"), [("set", pa.list_(pa.int64()))],
                     lambda texts: [(shingles(t.lower().split()).view(np.int64),) for t in texts])
    sets = stored(sets.join(sketches.drop("bands"), "doc_id"), "shingle-sets")

    # Each document with the first of its hubs: enough for most members of large groups.
    first = stored(members.where("doc_id <> hub").groupBy(F.col("doc_id").alias("b"))
                   .agg(F.max_by("hub", F.struct("company", -F.col("hub"))).alias("a"))
                   .select("a", "b"), "pairs")
    links = stored(_confirmed(first, sets, similarity), "links")

    def placed(links):
        """Members of buckets with several groups, with their group and their hub's."""
        groups = components(links)
        group = F.coalesce("component", "doc_id")
        rows = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "band", "doc_id", "hub", group.alias("group"))
        mixed = (rows.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                          F.max(F.when(F.col("doc_id") == F.col("hub"), F.col("group"))).alias("hub_group"))
                 .where("low < high").select("band", "hub_group"))
        return groups, stored(rows.join(mixed, "band"), "placed")

    # Then with every other hub that is not in its group yet.
    groups, rows = placed(links)
    more = (rows.where("group <> hub_group").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
            .distinct().join(first, ["a", "b"], "left_anti"))
    links = stored(links.unionByName(_confirmed(more, sets, similarity)), "links")

    # Last, members outside the largest group of their bucket with all members of other groups.
    groups, rows = placed(links)
    main = (rows.groupBy("band", "group").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("band").agg(F.max_by("group", F.struct("size", "group")).alias("main")))
    rest = rows.where("doc_id <> hub").join(main, "band").join(sketches.drop("bands"), "doc_id")
    outside = rest.where("group <> main").select("band", F.col("group").alias("group_a"), *_side("a"))
    others = rest.select("band", F.col("group").alias("group_b"), *_side("b"))
    last = stored(outside.join(others, "band").where("group_a <> group_b")
                  .where(_likely(similarity))
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    if last.isEmpty():
        return groups
    return components(links.unionByName(_confirmed(last, sets, similarity)))


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Texts are compared as words in lower case (A-Z). Two documents are linked when their sets of
    five-word shingles share at least ``similarity`` percent of their union; a group is everything
    reachable over links. Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest id in the group) and ``kept`` (true for that document). Null texts and texts without
    words have no shingles and are linked with nothing. Expects unique ids; other columns are not
    read.

    Equal texts are merged first, so copies cost one row each. Distinct texts meet in band buckets
    and are compared with the most central document of each bucket: the low bits of the minima
    estimate the similarity, a bitmap of the shingles bounds it, and full sets confirm it. Where a bucket then still holds several
    groups, the members outside its largest group are compared with the members of other groups.
    Large groups of near copies so never form all their pairs, and no link between groups is lost.
    """
    fields = [("text_key", pa.binary()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64())),
              ("bits", pa.list_(pa.int64())), ("map", pa.list_(pa.int64()))]
    sketches = stored(map_texts(docs, fields, lambda texts: [sketch(t) for t in texts]), "sketches")
    texts = stored(sketches.where("n_shingles > 0").groupBy("text_key")
                   .agg(F.min("doc_id").alias("first_id")), "texts")
    distinct = stored(sketches.join(texts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                      .drop("text_key"), "distinct-texts")
    groups = _linked(distinct, docs, similarity)
    of_text = (texts.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("text_key", F.coalesce("component", "first_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "text_key").join(of_text, "text_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all their columns and one document of each near-duplicate group."""
    extra = near_duplicate_groups(docs, **options).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, tables_dir))
