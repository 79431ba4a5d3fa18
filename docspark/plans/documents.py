"""Jobs over decoder and parser output: page text, envelopes, elements and their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docspark.functions.jsonvariant import (document_elements, element_has_content,
                                            element_type, elements_to_text, json_valid,
                                            parse_json_strict, top_keys)
from docspark.functions.text import concat_pages, normalize_lines
from docspark.operators.parse import extract_page_text, join_parsed_provenance, page_envelopes
from docspark.tables import load


def _pages(spark, d):
    return load(spark, d, "page_texts")


def _parsed(spark, d):
    return load(spark, d, "parse_results")


def concat_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pages(spark, tables_dir).select("content_hash", concat_pages("pages").alias("text"))


def normalized_pages(page_texts: DataFrame) -> DataFrame:
    """One row per non-null page with its 1-based position (null pages counted)."""
    return (page_texts.select("content_hash", F.posexplode("pages").alias("_pos", "page"))
            .where(F.col("page").isNotNull())
            .select("content_hash", (F.col("_pos") + 1).cast("int").alias("page_no"),
                    normalize_lines("page").alias("text")))


def normalize_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_pages(_pages(spark, tables_dir))


def document_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-element parsed-document envelope of each decoded PDF's normalised text."""
    return page_envelopes(_pages(spark, tables_dir))


def extract_page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalised text per decoded PDF, with the decoder's error kept per row."""
    return extract_page_text(_pages(spark, tables_dir))


def json_to_variant(parse_results: DataFrame) -> DataFrame:
    """Validity and sorted top-level keys of each parser output."""
    v = parse_json_strict("parsed")
    return parse_results.select("content_hash", json_valid("parsed").alias("valid"),
                                top_keys(v).alias("top_keys"))


def json_to_variant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_to_variant(_parsed(spark, tables_dir))


def variant_elements(parse_results: DataFrame) -> DataFrame:
    """Element count and element types in order, when ``document.elements`` is an array."""
    els = document_elements(parse_json_strict("parsed"))
    # size() of a null array is -1 when ANSI mode is off, so the null case is explicit
    return parse_results.select(
        "content_hash", F.when(els.isNotNull(), F.size(els)).cast("int").alias("element_count"),
        F.transform(els, element_type).alias("element_types"))


def variant_elements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_elements(_parsed(spark, tables_dir))


def elements_text(parse_results: DataFrame) -> DataFrame:
    els = document_elements(parse_json_strict("parsed"))
    return parse_results.select("content_hash", elements_to_text(els).alias("text"))


def elements_to_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elements_text(_parsed(spark, tables_dir))


def element_type_profile(parse_results: DataFrame) -> DataFrame:
    """Per element type: elements, documents, and elements without content."""
    els = (parse_results.select("content_hash",
                                document_elements(parse_json_strict("parsed")).alias("els"))
           .select("content_hash", F.explode("els").alias("e"))
           .select("content_hash", element_type(F.col("e")).alias("element_type"),
                   (~element_has_content(F.col("e"))).alias("_none")))
    per_doc = (els.groupBy("element_type", "content_hash")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.col("_none").cast("int")).alias("z")))
    return (per_doc.groupBy("element_type")
            .agg(F.sum("n").alias("elements"), F.count(F.lit(1)).alias("documents"),
                 F.sum("z").cast("bigint").alias("no_content")))


def element_type_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return element_type_profile(_parsed(spark, tables_dir))


def join_parsed_provenance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = join_parsed_provenance(_parsed(spark, tables_dir),
                                    load(spark, tables_dir, "ingested_files"))
    return joined.select("content_hash", "path", "length", "modificationTime", "parsed")


# Line normalisation in DuckDB's regular expressions (same classes as the Spark version).
_NORMALIZE = (
    "array_to_string(list_filter(list_transform(regexp_split_to_array({t}, "
    "'\\r\\n|[\\n\\x0B\\f\\r\\x1C-\\x1E\\x{{85}}\\x{{2028}}\\x{{2029}}]'), "
    "lambda l: regexp_replace(l, '^[\\t\\x1F \\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{202F}}"
    "\\x{{205F}}\\x{{3000}}]+|[\\t\\x1F \\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{202F}}"
    "\\x{{205F}}\\x{{3000}}]+$', '', 'g')), lambda l: l <> ''), chr(10))"
)

# Check SQL (DuckDB, tables registered as views under their names).
CONCAT_PAGES_SQL = """
SELECT content_hash,
       array_to_string(list_filter(pages, lambda p: p IS NOT NULL AND p <> ''), chr(10)) AS text
FROM page_texts
"""

EXTRACT_PAGE_TEXT_SQL = """
SELECT content_hash,
       CASE WHEN error IS NULL AND pages IS NOT NULL THEN {norm} END AS text,
       CASE WHEN error IS NOT NULL THEN error WHEN pages IS NULL THEN 'no pages' END AS error
FROM page_texts
""".format(norm=_NORMALIZE.format(
    t="array_to_string(list_filter(pages, lambda p: p IS NOT NULL AND p <> ''), chr(10))"))

NORMALIZE_LINES_SQL = """
SELECT content_hash, page_no, {norm} AS text
FROM (SELECT content_hash, unnest(pages) AS page,
             unnest(generate_series(1, len(pages)))::INTEGER AS page_no
      FROM page_texts WHERE pages IS NOT NULL AND len(pages) > 0)
WHERE page IS NOT NULL
""".format(norm=_NORMALIZE.format(t="page"))

JOIN_PARSED_PROVENANCE_SQL = """
SELECT p.content_hash, i.path, i.length, i.modificationTime, p.parsed
FROM parse_results p JOIN ingested_files i ON p.content_hash = i.content_hash
"""
