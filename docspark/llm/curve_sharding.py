"""Sharding along a Hilbert curve, so that each shard covers a small range of several columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StructField, StructType

from docspark.llm.common import documents, free_name, stored, with_positions

SHARDS = 8
BITS = 6  # 64 levels per dimension


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``levels`` (rows x dimensions, each below
    ``2 ** bits``). Consecutive positions are neighbouring cells."""
    x = [levels[:, i].astype(np.int64) for i in range(levels.shape[1])]
    # Undo the rotations and reflections of each level of the curve, from coarse to fine.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            is_set = (x[i] >> bit) & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(is_set, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for column in x:
            index = index << 1 | (((column ^ flips) >> bit) & 1)
    return index


def _with_ordinal(keys: DataFrame, name: str) -> DataFrame:
    """Replaces a column by a number that sorts like it: its value, or for other than numbers how
    many rows have smaller values."""
    if isinstance(keys.schema[name].dataType, NumericType):
        return keys.withColumn(name, F.col(name).cast("double"))
    keys = keys.withColumn(name, F.col(name).cast("string"))
    values = keys.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = with_positions(values, [F.col(name)], "_rows").select(name, F.col("before").cast("double").alias("_rank"))
    return keys.join(ranks, name, "left").withColumn(name, F.col("_rank")).select(*keys.columns)


def curve_shards(docs: DataFrame, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"),
                 shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Assigns every document to a shard of documents that are alike in ``dimensions``.

    Each dimension is cut at its quantiles into ``2 ** bits`` levels, the levels are mapped to a
    position on the Hilbert curve, and the documents in curve order are cut into ``shards`` runs
    whose row counts differ by at most one. A filter on any of the dimensions then skips most
    files by their column statistics.

    Returns ``doc_id, size`` (UTF-8 bytes plus one), ``text_crc32, curve, shard, slot`` with
    ``slot`` the gapless position in the shard. Null values of a dimension take the lowest level,
    null texts count as empty. Ties follow the checksum and ``doc_id``, so equal documents lie side
    by side; repeated rows are each placed. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[F.col(d).alias(f"_d{i}") for i, d in enumerate(dimensions)])
    for i in range(len(dimensions)):
        keys = _with_ordinal(keys, f"_d{i}")
    narrow = stored(keys, "shard-keys")
    steps = [k / 2 ** bits for k in range(1, 2 ** bits)]
    cuts = narrow.agg(*[F.percentile_approx(f"_d{i}", steps, 10_000) for i in range(len(dimensions))],
                      F.count(F.lit(1)).alias("n")).first()
    levels = [np.array(sorted(c or [])) for c in cuts[:-1]]
    rows = cuts["n"]

    def place(batches):
        for batch in batches:
            values = [batch.column(3 + i).to_numpy(zero_copy_only=False) for i in range(len(levels))]
            cells = np.column_stack([np.where(np.isnan(v), 0, np.searchsorted(c, v, side="left"))
                                     for c, v in zip(levels, values)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                batch.columns[:3] + [pa.array(hilbert_index(cells, bits))],
                names=["doc_id", "size", "text_crc32", "curve"])

    schema = StructType(narrow.schema.fields[:3] + [StructField("curve", LongType())])
    placed = with_positions(narrow.mapInArrow(place, schema),
                            [F.col(c) for c in ("curve", "text_crc32", "doc_id")], "size")
    # Shard s holds the positions p with floor(p * shards / rows) = s.
    shard = F.expr(f"position * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("position") - first)
            .select("doc_id", "size", "text_crc32", "curve", "shard", "slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> str:
    """Writes ``docs`` with all their columns to one folder per shard, in slot order.

    Returns the name of the column that tells the shard: ``shard``, with a ``_`` for each of ``docs``
    that has the name already.
    """
    shard = free_name(docs, "shard")
    slot = free_name(docs, "slot")
    (docs.join(placed.select("doc_id", F.col("shard").alias(shard), F.col("slot").alias(slot)), "doc_id")
     .repartitionByRange(shard, slot).sortWithinPartitions(shard, slot)
     .drop(slot).write.partitionBy(shard).parquet(path))
    return shard


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; row counts of the shards differ by at most one."""
    return curve_shards(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
