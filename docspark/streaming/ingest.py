"""File ingest as a stream with all-time deduplication by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docspark.functions.hashing import file_hash
from docspark.functions.mime import SuffixRegistry
from docspark.functions.timestamps import processing_timestamp
from docspark.operators.detect import with_type_fallback
from docspark.plans.stages import INGEST_COLUMNS
from docspark.sources.files import binary_file_stream


def file_ingest_stream(spark: SparkSession, root: str, suffixes: SuffixRegistry,
                       sub_path: str = "", max_files_per_trigger: int | None = None,
                       file_list: str | None = None) -> DataFrame:
    """Streaming form of the ingest stage.

    Deduplication keeps one row per content hash for all time -- no watermark, since one would
    let an old duplicate back in once its hash left the state. The state holds hashes only, not
    file bytes. Type detection runs after deduplication, once per new content. ``file_list`` is as in
    ``binary_file_stream``; with it, the driver does not list the folder.
    """
    files = binary_file_stream(spark, root, sub_path, max_files_per_trigger, file_list=file_list)
    deduped = files.withColumn("content_hash", file_hash()) \
        .dropDuplicates(["content_hash"])
    typed = with_type_fallback(deduped, suffixes)
    return typed.withColumn("event_timestamp", processing_timestamp()).select(*INGEST_COLUMNS)
