"""File-type detection: by leading bytes (the default), by a supplied model, and the file-name
fallback used when content gives no answer."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docspark.functions.mime import SuffixRegistry
from docspark.functions.paths import path_extension

TYPE_STRUCT = "struct<mime_type: string, extension: string>"

# Leading-byte signatures, tried in order: (bytes, MIME type, extension).
SIGNATURES = [
    (b"%PDF-", "application/pdf", "pdf"),
    (b"\x89PNG\r\n\x1a\n", "image/png", "png"),
    (b"\xff\xd8\xff", "image/jpeg", "jpg"),
    (b"\x1f\x8b", "application/gzip", "gz"),
    (b"PK\x03\x04", "application/zip", "zip"),
]
SVG_TYPE = ("image/svg+xml", "svg")
TEXT_TYPE = ("text/plain", "txt")
BINARY_TYPE = ("application/octet-stream", "bin")
# SVG is recognised in the first KiB: optional UTF-8 byte-order mark and ASCII white space,
# then '<svg' or '<?xml', and '<svg' somewhere in that KiB.
SVG_WINDOW = 1024
_SVG_START = r"^(\xEF\xBB\xBF)?[ \t\n\r\f\x0B]*(<svg|<\?xml)"


def _type(mime: str | None, ext: str | None) -> Column:
    return F.struct(F.lit(mime).cast("string").alias("mime_type"),
                    F.lit(ext).cast("string").alias("extension"))


def signature_type(content: Column | str) -> Column:
    """``struct<mime_type, extension>`` from the leading bytes; the file name plays no part.

    Rules, first match wins: empty gives nulls; PDF, PNG, JPEG, gzip and zip signatures; SVG
    (see ``SVG_WINDOW``); valid UTF-8 without NUL is text/plain; anything else is
    application/octet-stream. Runs entirely as Spark expressions.
    """
    c = F.col(content) if isinstance(content, str) else content
    head = F.substring(c, 1, SVG_WINDOW)
    head_chars = F.decode(head, "ISO-8859-1")
    expr = F.when(F.length(c) == 0, _type(None, None))
    for magic, mime, ext in SIGNATURES:
        expr = expr.when(F.startswith(c, F.lit(bytearray(magic))), _type(mime, ext))
    is_svg = F.regexp_like(head_chars, F.lit(_SVG_START)) & F.contains(head, F.lit(bytearray(b"<svg")))
    expr = expr.when(is_svg, _type(*SVG_TYPE))
    is_text = F.is_valid_utf8(c.cast("string")) & ~F.contains(c, F.lit(bytearray(b"\x00")))
    expr = expr.when(is_text, _type(*TEXT_TYPE))
    return F.when(c.isNotNull(), expr.otherwise(_type(*BINARY_TYPE)))


def detect_by_signature(df: DataFrame, content_col: str = "content") -> DataFrame:
    t = signature_type(content_col)
    return df.withColumn("_t", t).withColumn("mime_type", F.col("_t.mime_type")) \
        .withColumn("extension", F.col("_t.extension")).drop("_t")


class SignatureModel:
    """A content-type model with a ``predict(list[bytes]) -> list[(mime, ext)]`` interface that
    applies the same leading-byte rules in Python. Used as the stand-in model when no trained
    classifier is installed; any object with ``predict`` can replace it."""

    def predict(self, contents: list) -> list:
        out = []
        for b in contents:
            out.append(self.classify(b))
        return out

    @staticmethod
    def classify(b) -> tuple:
        if b is None or len(b) == 0:
            return (None, None)
        b = bytes(b)
        for magic, mime, ext in SIGNATURES:
            if b.startswith(magic):
                return (mime, ext)
        head = b[:SVG_WINDOW]
        stripped = head[3:] if head.startswith(b"\xef\xbb\xbf") else head
        stripped = stripped.lstrip(b" \t\n\r\f\x0b")
        if (stripped.startswith(b"<svg") or stripped.startswith(b"<?xml")) and b"<svg" in head:
            return SVG_TYPE
        if b"\x00" not in b:
            try:
                b.decode("utf-8")
                return TEXT_TYPE
            except UnicodeDecodeError:
                pass
        return BINARY_TYPE


def detect_with_model(df: DataFrame, model_factory: Callable[[], object],
                      content_col: str = "content", batch_rows: int = 256) -> DataFrame:
    """Classify content with a supplied model, loaded once per task.

    ``model_factory()`` runs once per Python worker task (iterator pandas UDF) and returns an
    object with ``predict(list[bytes])``. A batch the model rejects is retried row by row, and a
    row that still fails gets null type and its error, so one bad file never fails the job.
    The model sees at most ``batch_rows`` files at a time.
    """
    schema = "mime_type string, extension string, detect_error string"

    def answers(model, items: list) -> list[tuple]:
        try:
            found, errors = list(model.predict(items)), [None] * len(items)
        except Exception:
            found, errors = [], []
            for item in items:
                try:
                    found.append(model.predict([item])[0])
                    errors.append(None)
                except Exception as exc:  # per-row isolation
                    found.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
        rows = []
        for answer, error in zip(found, errors):
            mime, ext = (None, None) if answer is None else answer[:2]
            if isinstance(ext, (list, tuple)):
                ext = ext[0] if ext else None
            rows.append((mime, ext, error))
        return rows

    @F.pandas_udf(schema)
    def _detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for contents in batches:
            rows = [row for start in range(0, len(contents), batch_rows)
                    for row in answers(model, list(contents.iloc[start:start + batch_rows]))]
            yield pd.DataFrame(rows, columns=["mime_type", "extension", "detect_error"])

    out = df.withColumn("_d", _detect(F.col(content_col)))
    return (out.withColumn("mime_type", F.col("_d.mime_type"))
            .withColumn("extension", F.col("_d.extension"))
            .withColumn("detect_error", F.col("_d.detect_error")).drop("_d"))


def name_type(path: Column | str, suffixes: SuffixRegistry) -> Column:
    """``struct<mime_type, extension>`` taken from the file name only."""
    return F.struct(suffixes.mime_type(path).alias("mime_type"),
                    path_extension(path).alias("extension"))


def with_type_fallback(df: DataFrame, suffixes: SuffixRegistry, content_col: str = "content",
                       detected: Column | None = None, detect_failed: Column | None = None
                       ) -> DataFrame:
    """Add ``mime_type`` and ``extension``: the detector's answer, or the file name's when the
    content is null or empty or the detector failed.

    The two values always come from one source -- the whole struct is chosen, never one field
    from each -- and any detector answer wins, even application/octet-stream.
    """
    c = F.col(content_col)
    det = signature_type(c) if detected is None else detected
    no_answer = c.isNull() | (F.length(c) == 0)
    if detect_failed is not None:
        no_answer = no_answer | detect_failed
    chosen = F.when(no_answer, name_type("path", suffixes)).otherwise(det)
    return (df.withColumn("_t", chosen).withColumn("mime_type", F.col("_t.mime_type"))
            .withColumn("extension", F.col("_t.extension")).drop("_t"))
