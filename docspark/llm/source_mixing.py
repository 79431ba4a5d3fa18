"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from docspark.llm.common import documents, free_name, map_texts, stored, with_positions

BLOCK_WORDS = 2048
WEIGHTS = (1, 2, 3)  # by source in name order, repeating
MAX_REPEATS = 3

# The golden ratio's fraction in units of 2^-64: its multiples spread evenly over [0, 1).
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def source_targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS
                   ) -> list[float]:
    """Splits the sum of ``sizes`` by weight, with no source above ``max_repeats`` times its size.

    What a full source cannot take is shared among the others by weight until none is above.
    """
    size, weight = np.array(sizes, float), np.array(weights, float)
    target, free = np.zeros(len(size)), np.ones(len(size), bool)
    while free.any():
        left = max(size.sum() - target[~free].sum(), 0.0)
        target[free] = left * weight[free] / weight[free].sum()
        above = free & (target > max_repeats * size)
        if not above.any():
            break
        target[above] = max_repeats * size[above]
        free &= ~above
    return target.tolist()


def source_schedule(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """Slots of the mixture: ``slot, source_no, rank`` with ``blocks[i]`` slots for source ``i``.

    Slot ``k`` belongs to the source whose share of [0, 1), by number of blocks, holds the ``k``-th
    multiple of the golden ratio, so every stretch of slots follows the shares closely. Slots of
    a source are ranked in order. The few that the points give a source beyond its blocks are
    left out, and the few it still lacks come last.
    """
    total = sum(blocks)
    bounds = np.array([min(int(c * 2 ** 64 // max(total, 1)), 2 ** 64 - 1)
                       for c in np.cumsum(blocks, dtype=object)], np.uint64)
    # Sources without blocks own an empty range; the last bound is open.
    last = max((i for i, n in enumerate(blocks) if n), default=0)

    def choose(batches):
        for batch in batches:
            slot = batch.column(0).to_numpy()
            point = (slot.astype(np.uint64) + np.uint64(1)) * _GOLDEN
            source = np.minimum(np.searchsorted(bounds, point, side="right"), last)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(source.astype(np.int32)), pa.array(np.ones(len(slot), np.int64))],
                names=["slot", "source_no", "one"])

    schema = StructType([StructField("slot", LongType()), StructField("source_no", IntegerType()),
                         StructField("one", LongType())])
    drawn = with_positions(spark.range(total).toDF("slot").mapInArrow(choose, schema),
                           [F.col("source_no"), F.col("slot")], "one")
    counts = {r[0]: r[1] for r in drawn.groupBy("source_no").count().collect()}  # one per source
    first, rows = 0, []
    for i, wanted in enumerate(blocks):
        rows.append((i, first, counts.get(i, 0), wanted))
        first += counts.get(i, 0)
    sources = spark.createDataFrame(rows, "source_no int, first long, drawn long, wanted long")
    ranked = (drawn.join(F.broadcast(sources), "source_no")
              .withColumn("rank", F.col("position") - F.col("first"))
              .where("rank < wanted").select("slot", "source_no", "rank"))
    late = (sources.where("wanted > drawn")
            .withColumn("rank", F.explode(F.sequence("drawn", F.col("wanted") - 1)))
            .select((F.col("rank") + total).alias("slot"), "source_no", "rank"))
    return ranked.unionByName(late)


def mixing_plan(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 11
                ) -> tuple[DataFrame, DataFrame]:
    """How a mixture of all sources takes its words from the documents.

    Each source's documents are shuffled by hash into one stream of words, repeated up to three
    times and cut into blocks of ``block_words``; the slots of ``source_schedule`` take the blocks
    in order until the source's target is reached.

    Returns two tables. Sizes: ``doc_id, source, size, source_size, target, row`` with one row per
    input row (words are runs without ASCII white space; null texts have none). Pieces: ``slot,
    row, doc_id, repeat, first_word, n_words``, the words of each document in each slot. Null
    sources form one source, last in order. Repeated rows are separate documents. Reruns on the
    same rows give the same plan. An empty table gives two empty tables.
    """
    spark = docs.sparkSession
    sizes = stored(map_texts(docs, [("size", pa.int64())], lambda texts: [(len(t.split()),) for t in texts],
                             keep=("doc_id", "source")), "mixing-sizes")
    found = (sizes.groupBy("source").agg(F.sum("size").alias("size"))
             .orderBy(F.col("source").asc_nulls_last()).collect())  # one row per source
    targets = source_targets([r["size"] for r in found],
                             [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))])
    words = [round(t) for t in targets]
    start, rows = 0, []
    for i, r in enumerate(found):
        rows.append((r["source"], i, r["size"], float(targets[i]), words[i], start))
        start += r["size"]
    sources = spark.createDataFrame(rows, "source string, source_no int, source_size long, "
                                          "target double, target_words long, source_start long")
    joined = sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"])).drop(
        sources["source"])
    placed = with_positions(joined, [F.col("source_no"), F.xxhash64("doc_id", F.lit(seed)),
                                     F.col("doc_id")], "size").withColumnRenamed("position", "row")
    begin = F.col("before") - F.col("source_start") + F.col("repeat") * F.col("source_size")
    pieces = (placed.where("size > 0").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
              .withColumn("begin", begin)
              .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("target_words")))
              .where("begin < end")
              .withColumn("rank", F.explode(F.expr(
                  f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
              .withColumn("from", F.greatest("begin", F.col("rank") * block_words))
              .withColumn("to", F.least("end", (F.col("rank") + 1) * block_words)))
    slots = source_schedule(spark, [-(-w // block_words) for w in words])
    plan = pieces.join(slots, ["source_no", "rank"]).select(
        "slot", "row", "doc_id", "repeat", (F.col("from") - F.col("begin")).alias("first_word"),
        (F.col("to") - F.col("from")).alias("n_words"))
    return placed.select("doc_id", "source", "size", "source_size", "target", "row"), plan


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, source, size, source_size, target``, ``taken``, the words the mixture takes from each
    document, repeats counted, and ``first_slot``, where in the schedule they begin (null if it takes
    none). Options and odd rows are as in ``mixing_plan``."""
    sizes, plan = mixing_plan(docs, **options)
    taken = plan.groupBy("row").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return (sizes.join(taken, "row", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all their columns, each document as often as the mixture takes it.

    The one document per source at which its target is reached counts when at least half of it
    is taken. Documents without words are left out. Expects unique, non-null ids.
    """
    taken = words_taken(docs, **options).where("taken > 0")
    copies = taken.select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    return (docs.join(copies.where("_copies > 0"), "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def write_mixture(docs: DataFrame, path: str, **options) -> str:
    """Writes the documents of ``mixed(docs)`` in the order of the schedule, with all their columns.

    Each copy stands at the slot where it begins, so copies of a document lie apart and every
    stretch of the files holds the sources close to their shares. Returns the name of the column that
    tells the slot: ``slot``, with a ``_`` for each of ``docs`` that has the name already.
    """
    name = free_name(docs, "slot")
    sizes, plan = mixing_plan(docs, **options)
    copies = (plan.groupBy("row", "doc_id", "repeat").agg(F.min("slot").alias(name), F.sum("n_words").alias("taken"))
              .join(sizes.select("row", "size"), "row").where("2 * taken >= size").select("doc_id", name))
    (docs.join(copies, "doc_id").repartitionByRange(name, "doc_id")
     .sortWithinPartitions(name, "doc_id").write.parquet(path))
    return name


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mixture takes from every document."""
    return words_taken(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot")
