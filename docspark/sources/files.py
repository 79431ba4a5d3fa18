"""Whole-file scans of a folder tree, as a batch or as a stream.

Spark's own file source gathers a record of every file on the driver. Folders that all machines
mount are therefore listed and read in tasks: the driver holds neither names nor bytes, however many
files there are. Object stores and other addresses go through Spark's file source.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from docspark.session import local_path, stored
from docspark.tables import BINARY_FILE_SCHEMA

# A file stream skips files older than ``maxFileAge`` relative to the newest file it has seen;
# late files in this domain can be decades old, so the window is made wide enough for all.
MAX_FILE_AGE = "36500d"


def scoped_root(root: str, sub_path: str = "") -> str:
    """``root`` joined with an optional sub-path ('' means the whole root)."""
    sub = (sub_path or "").strip("/")
    return root.rstrip("/") + ("/" + sub if sub else "")


# Largest file the binary-file source can hold in one row (its default maximum length).
MAX_FILE_BYTES = 2_147_483_647


# File bytes and listed files that one task hands over at a time.
BATCH_BYTES = 16 << 20
BATCH_FILES = 10_000
# Bytes and files that one task of a scan reads.
TASK_BYTES = 64 << 20
TASK_FILES = 5_000
FILE_LIST_SCHEMA = "path string, modificationTime timestamp, length long"


def mounted_folder(root: str) -> str | None:
    """The absolute path of ``root`` if it is a mounted folder, else None."""
    folder = local_path(root)
    return os.path.abspath(folder) if os.path.isdir(folder) else None


def _is_hidden(name: str) -> bool:
    """Names that Spark's file source skips too."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def _entries(folder: str, whole: bool) -> Iterator[tuple]:
    """Files in ``folder``, and its subfolders or (``whole``) all files below them. What is deleted
    while this runs is left out."""
    try:
        found = os.scandir(folder)
    except FileNotFoundError:
        return
    with found:
        for entry in found:
            if _is_hidden(entry.name):
                continue
            if entry.is_dir():
                if whole:
                    yield from _entries(entry.path, whole)
                else:
                    yield entry.path, None, None, True
                continue
            try:
                status = entry.stat()
            except FileNotFoundError:
                continue
            if status.st_size:
                yield entry.path, status.st_mtime_ns // 1_000_000, status.st_size, False


def _opened(entries: DataFrame, whole: bool) -> DataFrame:
    """``entries`` with each folder replaced by what is in it."""
    types = pa.schema([("path", pa.string()), ("millis", pa.int64()), ("length", pa.int64()),
                       ("folder", pa.bool_())])

    def opened(batches):
        rows = (row for batch in batches for entry in zip(*(column.to_pylist() for column in batch.columns))
                for row in (_entries(entry[0], whole) if entry[3] else [entry]))
        while part := list(islice(rows, BATCH_FILES)):
            yield pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(zip(*part), types.types)], schema=types)

    return entries.mapInArrow(opened, "path string, millis long, length long, folder boolean")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modificationTime, length`` of every file below a mounted folder, at any depth.

    One task opens the folder; its subfolders, and then theirs, are dealt out to all tasks. Hidden names
    and empty files are left out, as by Spark's file source.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    entries = spark.range(1, numPartitions=1).select(
        F.lit(folder).alias("path"), F.lit(None).cast("long").alias("millis"),
        F.lit(None).cast("long").alias("length"), F.lit(True).alias("folder"))
    for whole in (False, False, True):
        entries = _opened(entries, whole)
        if not whole:
            entries = entries.repartition(tasks, "path")
    return entries.select(F.concat(F.lit("file:"), "path").alias("path"),
                          F.timestamp_millis("millis").alias("modificationTime"), "length")


@F.arrow_udf(BinaryType())
def file_bytes(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Bytes of each mounted file, null for a null path, handed over in small parts."""
    for batch in paths:
        held, size = [], 0
        for path in batch.to_pylist():
            content = None
            if path is not None:
                with open(local_path(path), "rb") as file:
                    content = file.read()
            if held and size + len(content or b"") > BATCH_BYTES:
                yield pa.array(held, pa.binary())
                held, size = [], 0
            held.append(content)
            size += len(content or b"")
        if held:
            yield pa.array(held, pa.binary())


def _with_contents(listed: DataFrame, tasks: int, max_length: int | None) -> DataFrame:
    """Listed files with their bytes, read in ``tasks`` tasks, or not at all where ``content`` is unused."""
    read = F.col("path") if max_length is None else F.when(F.col("length") <= max_length, F.col("path"))
    return listed.repartition(tasks, "path").withColumn("content", file_bytes(read))


def binary_file_scan(spark: SparkSession, root: str, sub_path: str = "",
                     max_length: int | None = MAX_FILE_BYTES) -> DataFrame:
    """Every file below ``root/sub_path`` at any depth as ``path, modificationTime, length,
    content``. Names starting with '.' or '_' are skipped (see ``skipped_file_report``).

    The files are those present at the call: their list is stored in the shared folder.

    Reading a file longer than ``max_length`` would fail the whole scan. Such a file keeps its
    row, with null ``content``; ``oversize_files`` lists them.
    """
    folder = mounted_folder(scoped_root(root, sub_path))
    if folder is None:
        df = (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .load(scoped_root(root, sub_path)))
        return _without_long_contents(df, max_length)
    listed = stored(list_files(spark, folder), "file-list")
    files, size = listed.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(spark.sparkContext.defaultParallelism, files // TASK_FILES + 1, size // TASK_BYTES + 1)
    return _with_contents(listed, tasks, max_length)


def _without_long_contents(files: DataFrame, max_length: int | None) -> DataFrame:
    """Files longer than ``max_length`` with null ``content``. Each branch pushes its length filter
    into the listing, and the second never reads bytes."""
    if max_length is None:
        return files
    unread = files.where(F.col("length") > max_length).select(
        "path", "modificationTime", "length", F.lit(None).cast("binary").alias("content"))
    return files.where(F.col("length") <= max_length).unionByName(unread)


def oversize_files(spark: SparkSession, root: str, sub_path: str = "",
                   max_length: int = MAX_FILE_BYTES) -> DataFrame:
    """Files too long to be read as one row: ``path, modificationTime, length``, no bytes."""
    return (binary_file_scan(spark, root, sub_path, max_length=None)
            .where(F.col("length") > max_length)
            .select("path", "modificationTime", "length"))


def add_new_files(spark: SparkSession, folder: str, file_list: str,
                  max_files_per_part: int | None = None) -> None:
    """Append the files below a mounted folder that the table ``file_list`` does not name yet."""
    found = list_files(spark, folder)
    try:
        known = spark.read.schema(FILE_LIST_SCHEMA).parquet(file_list).select("path")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known is not None:
        found = found.join(known.hint("merge"), "path", "left_anti")
    found = found.persist()
    if known is None or not found.isEmpty():
        found.write.option("maxRecordsPerFile", max_files_per_part or 0).mode("append").parquet(file_list)
    found.unpersist()


def binary_file_stream(spark: SparkSession, root: str, sub_path: str = "",
                       max_files_per_trigger: int | None = None,
                       max_length: int | None = MAX_FILE_BYTES,
                       file_list: str | None = None) -> DataFrame:
    """The same scan as a stream: each new file once, however old its modification time.
    ``max_files_per_trigger`` bounds each micro-batch; ``max_length`` as in
    ``binary_file_scan``.

    ``file_list`` names a folder, kept as long as the checkpoint, for a table of all files seen. The
    stream then reads the files that are new in it, and the driver never lists them. Each call adds the
    files present; a stream that keeps running gets later ones by ``add_new_files``. Without it, or if
    ``root`` is not a mounted folder, Spark's file source watches ``root`` and lists it on the driver.
    """
    folder = mounted_folder(scoped_root(root, sub_path)) if file_list else None
    if folder:
        add_new_files(spark, folder, file_list, max_files_per_trigger)
        reader = spark.readStream.schema(FILE_LIST_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", "1")
        return _with_contents(reader.parquet(file_list), int(spark.conf.get("spark.sql.shuffle.partitions")),
                              max_length)
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _without_long_contents(reader.load(scoped_root(root, sub_path)), max_length)


def relative_path(path_col: str, root: str) -> F.Column:
    """Path below ``root`` as Spark lists it (``file:`` URIs, with or without '//')."""
    r = root.rstrip("/")
    if r.startswith("file:"):
        r = r[len("file:"):].lstrip("/")
    else:
        r = r.lstrip("/")
    return F.regexp_replace(F.col(path_col), r"^file:/*" + _quote(r) + "/", "")


def _quote(s: str) -> str:
    import re
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", s)
