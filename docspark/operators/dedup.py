"""Deduplication by content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docspark.functions.hashing import file_hash
from docspark.session import stored

# Where a row of a Parquet table lies; the same whenever the table is read.
TABLE_ROW = ("_metadata.file_path", "_metadata.row_index")
# Places of extra copies that are sent to every task (about 150 bytes each). With more, each content
# is shuffled once instead.
MAX_EXTRA_COPIES = 500_000


def with_content_hash(files: DataFrame) -> DataFrame:
    return files.withColumn("content_hash", file_hash())


def dedup_by_content(files: DataFrame, keep_content: bool = True) -> DataFrame:
    """One row per distinct byte string, whatever its paths (batch form).

    ``path``, ``modificationTime`` and ``length`` come from the row with the smallest path
    (ordinal order; ties are equal rows), ``rows`` counts the input rows with that content, and
    ``content`` is the shared bytes. The result does not depend on row order or partitioning.

    Plan: the hash is computed map-side, and the aggregation combines partially before the
    shuffle, so each task sends one copy of each distinct content it saw -- a content that makes
    up a third of the corpus costs one row per task, not a third of the shuffle. All rows of a
    hash hold the same bytes, so any one of them supplies ``content``.
    """
    hashed = files if "content_hash" in files.columns else with_content_hash(files)
    aggs = [F.min(F.struct("path", "modificationTime", "length")).alias("_first"),
            F.count(F.lit(1)).alias("rows")]
    if keep_content:
        aggs.append(F.any_value("content").alias("content"))
    out = hashed.groupBy("content_hash").agg(*aggs)
    cols = ["content_hash", F.col("_first.path").alias("path"),
            F.col("_first.modificationTime").alias("modificationTime"),
            F.col("_first.length").alias("length"), "rows"]
    if keep_content:
        cols.append("content")
    return out.select(*cols)


def distinct_in_place(files: DataFrame, place: tuple[str, ...] = TABLE_ROW,
                      max_extra_copies: int = MAX_EXTRA_COPIES) -> DataFrame:
    """One row per distinct content, with its ``content_hash``, read where it is stored.

    The row is the one ``dedup_by_content`` describes, but file bytes are neither shuffled nor sorted.
    A first read hashes every file and finds which rows repeat an earlier content; the second leaves
    those out, so whatever follows -- a model, a parser, a decoder -- runs in the reading tasks, once
    per content. ``files`` must be a Parquet table as read, or a folder scan with ``place=("path",)``.
    """
    hashed = with_content_hash(files.select("path", "modificationTime", "length", "content"))
    at = [F.col(c).alias(f"_place{i}") for i, c in enumerate(place)]
    keys = [f"_place{i}" for i in range(len(place))]
    copies = stored(hashed.select("content_hash", "path", "modificationTime", "length", *at), "file-copies")
    copy = F.struct("path", "modificationTime", "length", *keys)
    first = (copies.groupBy("content_hash").agg(F.min(copy).alias("_first"), F.count(F.lit(1)).alias("_rows"))
             .where("_rows > 1"))
    extra = stored(copies.join(first, "content_hash").where(copy != F.col("_first")).select(*keys), "extra-copies")
    if extra.count() > max_extra_copies:
        return dedup_by_content(files).drop("rows")
    return hashed.select("*", *at).join(F.broadcast(extra), keys, "left_anti").drop(*keys)
