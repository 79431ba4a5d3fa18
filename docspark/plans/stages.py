"""The six stages from files to typed invoice fields, as DataFrame functions that work on
batch inputs and on streams, plus a fused form that needs no stage tables or joins.

    files -> file_ingest -> file_convert -> file_parse -> text_extract -> info_extract
          -> info_parse
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from docspark.functions.hashing import content_hash
from docspark.functions.jsonvariant import document_elements, elements_to_text, parse_json_strict
from docspark.functions.mime import ConverterRegistry, SuffixRegistry
from docspark.functions.structs import provenance_projection
from docspark.functions.timestamps import processing_timestamp
from docspark.operators.convert import convert_by_mime
from docspark.operators.dedup import distinct_in_place
from docspark.operators.detect import signature_type, with_type_fallback
from docspark.operators.extract import extract_key_information
from docspark.operators.parse import route_parser
from docspark.operators.records import INVOICE_DDL, response_to_columns
from docspark.session import stored
from docspark.tables import BINARY_FILE_SCHEMA, load, table_path

INGEST_COLUMNS = ["path", "modificationTime", "length", "content", "event_timestamp",
                  "content_hash", "mime_type", "extension"]


def stage_file_ingest(files: DataFrame, suffixes: SuffixRegistry,
                      clock: dt.datetime | str | None = None, **places) -> DataFrame:
    """One row per distinct content with lineage, hash, processing time and type (batch).

    Copies are left out first, and the type is detected where a content is read; the name-based
    fallback applies to empty content. ``files`` and ``places`` are as in ``distinct_in_place``.
    """
    typed = with_type_fallback(distinct_in_place(files, **places), suffixes)
    return typed.withColumn("event_timestamp", processing_timestamp(clock)).select(*INGEST_COLUMNS)


def stage_file_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the landed files, subfolders included, and writes the file_ingest table."""
    files = (spark.read.schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
             .parquet(table_path(tables_dir, "landed_files")))
    suffixes = SuffixRegistry.from_dataframe(load(spark, tables_dir, "suffix_types"))
    return stored(stage_file_ingest(files, suffixes), "file_ingest")


def provenance_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provenance_projection(load(spark, tables_dir, "ingested_files"))


# Supplied clock used by the reproducible processing-time job.
FIXED_CLOCK = "2026-06-30 12:00:00"


def processing_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ingest = load(spark, tables_dir, "ingested_files")
    return ingest.withColumn("event_timestamp", processing_timestamp(FIXED_CLOCK)) \
        .select("content_hash", "event_timestamp")


def _routes(spark, tables_dir) -> ConverterRegistry:
    return ConverterRegistry.from_dataframe(load(spark, tables_dir, "converter_routes"))


def mime_prefix_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each ingested file's MIME type starts with an enabled converter prefix, and the first matching route."""
    reg = _routes(spark, tables_dir)
    return load(spark, tables_dir, "ingested_files").select(
        "content_hash", "mime_type", reg.matches("mime_type").alias("matched"),
        reg.first_route("mime_type").alias("first_route"))


def conditional_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ingested file's bytes where a converter prefix matches its MIME type, null elsewhere."""
    reg = _routes(spark, tables_dir)
    return load(spark, tables_dir, "ingested_files").select(
        "content_hash", F.when(F.coalesce(reg.matches("mime_type"), F.lit(False)),
                               F.col("content")).alias("content"))


def stage_file_convert(ingest: DataFrame, registry: ConverterRegistry, converters=None,
                       clock=None, keep_errors: bool = False) -> DataFrame:
    """Converted bytes per ingested row (null where no converter applies or all fail)."""
    out = convert_by_mime(ingest.select("content_hash", "mime_type", "content"), registry,
                          converters, keep_errors=keep_errors)
    cols = ["content_hash", processing_timestamp(clock).alias("event_timestamp"), "content"]
    return out.select(*cols, *(["error"] if keep_errors else []))


def convert_by_mime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion results with the per-row error of each failed converter."""
    out = stage_file_convert(load(spark, tables_dir, "ingested_files"),
                             _routes(spark, tables_dir), keep_errors=True)
    return out.select("content_hash", F.sha2("content", 256).alias("converted_hash"),
                      F.length("content").alias("converted_length"), "error")


def _parsed_bytes(rows: DataFrame, prefer_converted: bool = True, **parsing) -> DataFrame:
    """Parses ``converted`` where it is present, with its type detected again so that routing sees
    what it is, else ``content``. ``parsing`` holds options of ``route_parser``."""
    if prefer_converted:
        rows = rows.withColumn("mime_type", F.when(F.col("converted").isNotNull(), signature_type("converted").mime_type)
                               .otherwise(F.col("mime_type")))
        rows = rows.withColumn("_bytes", F.coalesce("converted", "content"))
    else:
        rows = rows.withColumn("_bytes", F.col("content"))
    return route_parser(rows, content_col="_bytes", **parsing).drop("_bytes")


def stage_file_parse(ingest: DataFrame, converted: DataFrame, prefer_converted: bool = True,
                     keep_errors: bool = False, **parsing) -> DataFrame:
    """Align original and converted bytes (inner join on hash) and parse each document into the
    VARIANT column ``parsed``.

    With ``prefer_converted`` the converted bytes are parsed when present; otherwise the original
    bytes are parsed. ``parsing`` holds options of ``route_parser``.
    """
    joined = (ingest.select("content_hash", "mime_type", "content")
              .join(converted.select("content_hash", F.col("content").alias("converted")),
                    "content_hash"))
    return _parsed_bytes(joined, prefer_converted, **parsing).select(
        "content_hash", "parsed", *(["error"] if keep_errors else []))


def processed_documents(ingest: DataFrame, registry: ConverterRegistry, converters=None, clock=None,
                        **parsing) -> DataFrame:
    """Conversion, parsing and flattening in one pass over ingested files.

    Each row is converted and parsed where it is, so original and converted bytes never need
    aligning by a join (which would shuffle file bytes on both sides), and no result is computed
    twice. Returns the columns of all three stages: ``content_hash, modificationTime, length, path,
    event_timestamp``, ``content`` (converted bytes or null), ``convert_error, parsed`` (VARIANT),
    ``error`` (of parsing) and ``text``. ``parsing`` holds options of ``route_parser``.
    """
    rows = ingest.select("content_hash", "modificationTime", "length", "path", "mime_type", "content")
    converted = (convert_by_mime(rows.withColumn("original", F.col("content")), registry, converters, keep_errors=True)
                 .withColumnsRenamed({"content": "converted", "original": "content", "error": "convert_error"}))
    return _parsed_bytes(converted, **parsing).select(
        "content_hash", "modificationTime", "length", "path", processing_timestamp(clock).alias("event_timestamp"),
        F.col("converted").alias("content"), "convert_error", "parsed", "error",
        elements_to_text(document_elements(F.col("parsed"))).alias("text"))


def stage_file_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the file_parse table: each ingested document converted where a route applies and parsed
    into a VARIANT of its elements, with its parse error."""
    documents = processed_documents(load(spark, tables_dir, "ingested_files"), _routes(spark, tables_dir))
    return stored(documents.select("content_hash", "parsed", "error"), "file_parse")


def parse_to_elements_job(spark: SparkSession, tables_dir: str, **parsing) -> DataFrame:
    """Elements of every ingested file, with per-row errors; ``parsing`` holds options of
    ``route_parser``."""
    ingest = load(spark, tables_dir, "ingested_files")
    return route_parser(ingest.select("content_hash", "mime_type", "content"), **parsing).select(
        "content_hash", "mime_type", "parsed", "error")


def route_parser_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ingest = load(spark, tables_dir, "ingested_files")
    routed = route_parser(ingest.select("content_hash", "mime_type", "content"))
    route = (F.when(F.col("mime_type").startswith("application/pdf"), "page_text")
             .when(F.col("parsed").isNotNull(), "elements").otherwise("unsupported"))
    return routed.select("content_hash", "mime_type", route.alias("route"),
                         F.col("parsed").isNotNull().alias("parsed_ok"), "error")


def parse_failures_by_type(ingest: DataFrame) -> DataFrame:
    """Per MIME type and route: documents, parse failures and their most common error, to
    track which kinds of file the parsers cannot read yet."""
    routed = route_parser(ingest.select("content_hash", "mime_type", "content"))
    route = (F.when(F.col("mime_type").startswith("application/pdf"), "page_text")
             .when(F.col("parsed").isNotNull(), "elements").otherwise("unsupported"))
    per_error = (routed.select("mime_type", route.alias("route"), "error")
                 .groupBy("mime_type", "route", "error").agg(F.count(F.lit(1)).alias("n")))
    return (per_error.groupBy("mime_type", "route")
            .agg(F.sum("n").alias("documents"),
                 F.sum(F.when(F.col("error").isNotNull(), F.col("n")).otherwise(0))
                 .alias("failures"),
                 F.max_by("error", F.when(F.col("error").isNotNull(), F.struct("n", "error")))
                 .alias("top_error")))


def parse_failures_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_failures_by_type(load(spark, tables_dir, "ingested_files"))


def stage_text_extract(parsed: DataFrame, ingest: DataFrame) -> DataFrame:
    """Flatten parsed documents (VARIANT, or JSON text of another parser) and attach lineage (inner
    join on hash; the ingest side is cut to lineage columns first, so file bytes never enter the
    join or its state)."""
    lineage = ingest.select("content_hash", "modificationTime", "length", "path")
    is_variant = isinstance(parsed.schema["parsed"].dataType, VariantType)
    document = F.col("parsed") if is_variant else parse_json_strict("parsed")
    text = parsed.select("content_hash", elements_to_text(document_elements(document)).alias("text"))
    return text.join(lineage, "content_hash").select(
        "content_hash", "modificationTime", "length", "path", "text")


def stage_text_extract_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text stage as a batch join of the parser output with the ingest table's lineage."""
    return stage_text_extract(load(spark, tables_dir, "parse_results"),
                              load(spark, tables_dir, "ingested_files"))


def stage_info_extract(texts: DataFrame, extractor=None) -> DataFrame:
    """Append ``info`` (``struct<result, error>``) per document. The default extractor is
    rule-based and runs in the JVM; ``extractor(df) -> df`` can supply a model client (see
    ``docspark.operators.extract.extract_with_client``)."""
    return extract_key_information(texts) if extractor is None else extractor(texts)


def stage_info_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-extract every distinct (document, text) of the response table with the rule-based
    extractor and report how its fields compare with the stored responses."""
    resp = load(spark, tables_dir, "extraction_responses")
    texts = resp.select("content_hash", "modificationTime", "length", "path", "text")
    # Extract where each row is read; only the text's hash and the small response are
    # shuffled to keep one row per (document, text).
    out = stage_info_extract(texts).select(
        "content_hash", "path", F.sha2("text", 256).alias("_th"),
        F.col("info.result").alias("result"), F.col("info.error").alias("error"))
    return (out.groupBy("content_hash", "_th")
            .agg(F.min("path").alias("path"), F.any_value("result").alias("result"),
                 F.any_value("error").alias("error"))
            .select("content_hash", "path", "result", "error"))


def stage_info_parse(info: DataFrame, ddl: str = INVOICE_DDL, keep_errors: bool = False
                     ) -> DataFrame:
    """Turn responses into typed columns (``content_hash``, ``path``, then the record's
    fields)."""
    return response_to_columns(info, ddl, keep_errors=keep_errors)


def files_to_text_fused(files: DataFrame, suffixes: SuffixRegistry, **places) -> DataFrame:
    """Files to deduplicated text with lineage in one query, with no stage tables.

    Each distinct content is typed, parsed and flattened once, where it is read, and neither bytes nor
    texts are shuffled. ``files`` and ``places`` are as in ``distinct_in_place``.
    """
    return route_parser(with_type_fallback(distinct_in_place(files, **places), suffixes)).select(
        "content_hash", "modificationTime", "length", "path",
        elements_to_text(document_elements(F.col("parsed"))).alias("text"), "mime_type", "error")


def files_to_text_fused_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_to_text_fused(load(spark, tables_dir, "landed_files"),
                               SuffixRegistry.from_dataframe(load(spark, tables_dir, "suffix_types")))


# Check SQL (DuckDB, tables registered as views under their names).
PROVENANCE_PROJECTION_SQL = """
SELECT content_hash, modificationTime, length, path FROM ingested_files
"""

PROCESSING_TIMESTAMP_SQL = """
SELECT content_hash, TIMESTAMPTZ '2026-06-30 12:00:00+00' AS event_timestamp FROM ingested_files
"""

MIME_PREFIX_MATCH_SQL = """
SELECT f.content_hash, f.mime_type,
       CASE WHEN f.mime_type IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM converter_routes r
                         WHERE r.enabled AND starts_with(f.mime_type, r.prefix)) END AS matched,
       (SELECT min(r.route_order) FROM converter_routes r
        WHERE r.enabled AND starts_with(f.mime_type, r.prefix)) AS first_route
FROM ingested_files f
"""

CONDITIONAL_CONTENT_SQL = """
SELECT f.content_hash,
       CASE WHEN EXISTS (SELECT 1 FROM converter_routes r
                         WHERE r.enabled AND starts_with(f.mime_type, r.prefix))
            THEN f.content END AS content
FROM ingested_files f
"""
