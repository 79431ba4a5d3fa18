"""Content identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_hash() -> Column:
    """Identity of a scanned file: the hash of its bytes, or of its path, time and length where the
    bytes were not read, so that unread files are never taken for copies of each other."""
    listed = F.concat_ws("\n", F.lit("unread"), "path", F.unix_micros("modificationTime"), "length")
    return F.coalesce(content_hash("content"), F.sha2(listed, 256))


def content_hash(content: Column | str) -> Column:
    """SHA-256 of the raw bytes as 64 lowercase hex characters; null stays null.

    The hash depends only on the bytes, so copies of a file under other paths share it.
    """
    return F.sha2(F.col(content) if isinstance(content, str) else content, 256)
