"""Names and schemas of the tables the jobs read, and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of a whole-file scan; a stream of files cannot infer it, so it is always declared.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Stage tables, with their columns in stage order.
FILE_INGEST_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary, "
    "event_timestamp timestamp, content_hash string, mime_type string, extension string"
)
FILE_CONVERT_SCHEMA = "content_hash string, event_timestamp timestamp, content binary"
TEXT_EXTRACT_SCHEMA = (
    "content_hash string, modificationTime timestamp, length bigint, path string, text string"
)
RESPONSES_SCHEMA = (
    "content_hash string, modificationTime timestamp, length bigint, path string, text string, "
    "info struct<result: string, error: string>"
)
PAGE_TEXTS_SCHEMA = "content_hash string, pages array<string>, error string"
PARSE_RESULTS_SCHEMA = "content_hash string, parsed string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source_path(tables_dir: str, name: str) -> str:
    """Path a file stream can read for ``<name>.parquet``, whether it is a folder or a single
    file (a stream source needs a folder or a glob, so a file is matched by a glob)."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
