"""Helpers shared by the corpus operators: per-document functions over Arrow batches, tables
kept in the shared folder, and row numbers and running totals over a sorted table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from docspark.session import stored
from docspark.tables import load


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "documents")


def map_texts(docs: DataFrame, fields: list[tuple[str, pa.DataType]],
              compute: Callable[[list], list] | None = None, as_bytes: bool = True,
              keep: tuple[str, ...] = ("doc_id",),
              setup: Callable[[], Callable[[list], list]] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``fields`` computed from the texts.

    ``compute`` maps the texts of one Arrow batch (UTF-8 bytes or strings, null as empty) to one
    tuple of field values per text; ``setup`` makes that function once per task instead. Only
    the kept columns and the text are read.
    """
    text = F.col("text").cast("binary") if as_bytes else F.col("text")
    empty = b"" if as_bytes else ""
    types = [t for _, t in fields]
    names = [*keep, *(n for n, _ in fields)]
    schema = StructType([docs.schema[c] for c in keep] + list(from_arrow_schema(pa.schema(fields))))

    def run(batches):
        function = compute or setup()
        for batch in batches:
            texts = [empty if t is None else t for t in batch.column(len(keep)).to_pylist()]
            rows = function(texts)
            columns = list(zip(*rows)) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))]
                + [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(*keep, text.alias("_text")).mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many ``_`` behind it as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit integers, byte by byte: the upper bytes of small ones are all alike."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, dtype=np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def with_positions(df: DataFrame, order: list[Column], size: str) -> DataFrame:
    """Adds ``position``, the row number from 0 under ``order``, and ``before``, the sum of
    ``size`` over all earlier rows.

    Rows are range-partitioned and sorted, each task numbers its own rows, and one row per
    partition carries the totals forward, so no task sees more than its range. ``order`` should
    end in a unique column: a value that many rows share cannot be split between tasks. The
    numbered rows are stored, since a second run of the range partitioning may cut elsewhere.
    """
    schema = StructType(df.schema.fields + [StructField(n, LongType()) for n in
                                            ("_part", "_row", "_sum")])
    at = df.columns.index(size)

    def number(batches):
        part = TaskContext.get().partitionId()
        rows = total = 0
        for batch in batches:
            n = batch.num_rows
            sizes = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(np.full(n, part, np.int64)),
                                 pa.array(np.arange(rows, rows + n, dtype=np.int64)),
                                 pa.array(total + sums - sizes)], names=schema.names)
            rows += n
            total += int(sums[-1]) if n else 0

    numbered = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInArrow(number, schema), "positions")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_s"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"),
                      F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_start")))
    return (numbered.join(F.broadcast(starts), "_part")  # one row per partition
            .withColumn("position", F.col("_first") + F.col("_row"))
            .withColumn("before", F.col("_start") + F.col("_sum"))
            .drop("_part", "_row", "_sum", "_first", "_start"))
