"""Jobs over extraction responses: status, failures by day, response structure, text search and
statistics, and documents linked by shared numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docspark.functions.structs import flatten_struct
from docspark.functions.text import line_count, term_hits, word_count
from docspark.operators.extract import (extraction_error_capture, extraction_failure_report)
from docspark.operators.fields import response_field_paths, schema_drift
from docspark.operators.graph import connected_components
from docspark.operators.records import DECLARED_PATHS, document_records
from docspark.tables import load

# Terms searched for in extracted text by default.
SEARCH_TERMS = ("gasket", "care pack", "harborline", "net 60")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "extraction_responses")


def struct_pack_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response row with its ``info`` struct expanded into ``result`` and ``error``."""
    df = _responses(spark, tables_dir).select("content_hash", "path", "info")
    return flatten_struct(df, "info")


def extraction_error_capture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extraction request classified as failed, invalid or ok."""
    return extraction_error_capture(_responses(spark, tables_dir))


def extraction_failure_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction_failure_report(_responses(spark, tables_dir))


def infer_response_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths of usable responses, how many rows contain each, and a type for each."""
    return response_field_paths(_responses(spark, tables_dir))


def schema_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response fields the declared invoice record does not know, with how often they occur."""
    return schema_drift(_responses(spark, tables_dir), DECLARED_PATHS)


def text_term_search(responses: DataFrame, terms=SEARCH_TERMS) -> DataFrame:
    """Documents whose text mentions each term, ignoring case, with non-overlapping hits.

    Hits are counted where each text is read; only (term, hash, hits) rows are shuffled, and a
    document with several texts keeps its largest count.
    """
    texts = responses.where(F.col("text").isNotNull()).select(
        "content_hash", F.lower("text").alias("lt"))
    terms_col = F.array(*[F.lit(t) for t in terms])
    # Count every term against the text in one projection, then explode only (term, hits), so
    # a long text is never copied once per term.
    counted = texts.select("content_hash", F.transform(terms_col, lambda term: F.struct(
        term.alias("term"), term_hits(F.col("lt"), F.lower(term)).alias("hits"))).alias("_h"))
    hits = (counted.select("content_hash", F.explode("_h").alias("h"))
            .select(F.col("h.term").alias("term"), "content_hash", F.col("h.hits").alias("hits"))
            .where(F.col("hits") > 0))
    return hits.groupBy("term", "content_hash").agg(F.max("hits").cast("int").alias("hits"))


def text_term_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_term_search(_responses(spark, tables_dir))


def document_text_stats(responses: DataFrame) -> DataFrame:
    """Lines, words, characters and UTF-8 bytes of each distinct (document, text)."""
    t = F.col("text")
    stats = responses.where(t.isNotNull()).select(
        "content_hash", F.sha2(t, 256).alias("_th"), line_count(t).alias("lines"),
        word_count(t).alias("words"), F.length(t).cast("int").alias("chars"),
        F.octet_length(t).cast("int").alias("bytes"))
    return stats.dropDuplicates(["content_hash", "_th"]).drop("_th")


def document_text_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_text_stats(_responses(spark, tables_dir))


def linked_document_groups(responses: DataFrame) -> DataFrame:
    """Documents grouped transitively through shared invoice, purchase-order or serial numbers
    (a number of one kind only matches numbers of the same kind)."""
    docs = document_records(responses)
    inv = docs.select(F.col("content_hash").alias("node"),
                      F.concat(F.lit("I:"), F.col("record.invoice.invoiceNumber")).alias("key"))
    po = docs.select(F.col("content_hash").alias("node"),
                     F.concat(F.lit("P:"), F.col("record.invoice.purchaseOrderNumber")).alias("key"))
    serial = (docs.select(F.col("content_hash").alias("node"),
                          F.explode("record.lineItems").alias("item"))
              .select("node", F.explode("item.serialNumbers").alias("s"))
              .select("node", F.concat(F.lit("S:"), F.col("s")).alias("key")))
    edges = inv.unionByName(po).unionByName(serial).where(F.col("key").isNotNull())
    comp = connected_components(edges, nodes=docs.select(F.col("content_hash").alias("node")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("content_hash"), F.col("component").alias("group_id"), "group_size")


def linked_document_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_document_groups(_responses(spark, tables_dir))


# Check SQL (DuckDB, tables registered as views under their names).
STRUCT_PACK_FLATTEN_SQL = """
SELECT content_hash, path, info.result AS result, info.error AS error FROM extraction_responses
"""

DOCUMENT_TEXT_STATS_SQL = """
SELECT content_hash, len(string_split(text, chr(10)))::INTEGER AS lines,
       len(regexp_extract_all(text, '[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'))::INTEGER AS words,
       length(text)::INTEGER AS chars, strlen(text)::INTEGER AS bytes
FROM (SELECT DISTINCT content_hash, text FROM extraction_responses WHERE text IS NOT NULL)
"""

TEXT_TERM_SEARCH_SQL = """
WITH t AS (SELECT DISTINCT content_hash, lower(text) AS lt
           FROM extraction_responses WHERE text IS NOT NULL),
terms AS (SELECT unnest(['gasket', 'care pack', 'harborline', 'net 60']) AS term)
SELECT term, content_hash,
       max((length(lt) - length(replace(lt, term, ''))) // length(term))::INTEGER AS hits
FROM t CROSS JOIN terms WHERE contains(lt, term)
GROUP BY term, content_hash
"""
