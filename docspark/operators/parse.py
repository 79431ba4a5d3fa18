"""From bytes to ordered document elements: page text from PDFs, a rule-based text parser,
routing by type, and the joins that align payloads and lineage by content hash."""

from __future__ import annotations

import importlib.util
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docspark.functions.jsonvariant import parse_json_strict
from docspark.functions.text import (concat_pages, document_envelope, lossy_utf8_decode,
                                     normalize_lines)

PAGES_STRUCT = "struct<pages: array<string>, error: string>"


def page_text(pages: Column | str, error: Column | str) -> tuple[Column, Column]:
    """(text, error) of a decoded PDF: pages joined and normalised line by line; a decoder error
    or missing page list gives null text and the error ('no pages' when none was given)."""
    p = F.col(pages) if isinstance(pages, str) else pages
    e = F.col(error) if isinstance(error, str) else error
    ok = e.isNull() & p.isNotNull()
    text = F.when(ok, normalize_lines(concat_pages(p)))
    err = F.when(e.isNotNull(), e).when(p.isNull(), F.lit("no pages"))
    return text, err


def extract_page_text(page_texts: DataFrame) -> DataFrame:
    text, err = page_text("pages", "error")
    return page_texts.select("content_hash", text.alias("text"), err.alias("error"))


def page_envelopes(page_texts: DataFrame) -> DataFrame:
    """A parsed-document envelope with one text element per document that has pages."""
    return (page_texts.where(F.col("pages").isNotNull())
            .select("content_hash",
                    document_envelope(normalize_lines(concat_pages("pages"))).alias("document")))


def formfeed_pdf_pages(content: Column | str) -> Column:
    """Page decoder for simple PDFs whose body is text with pages split by form feeds.

    The header line and the binary-marker comment line are skipped; a body that is not valid
    UTF-8 gives an error instead of pages. So does an ordinary PDF, whose body consists of
    numbered objects: its text needs a real decoder (``decode_pages_with``).
    """
    c = F.col(content) if isinstance(content, str) else content
    chars = F.decode(c, "ISO-8859-1")
    header = F.regexp_extract(chars, r"^%PDF-[^\n]*\n(%[^\n]*\n)?", 0)
    body = F.substring(c, F.length(header) + 1, F.length(c))
    body_text = F.decode(body, "UTF-8")
    objects = has_pdf_objects(c)
    bad = (~F.startswith(c, F.lit(bytearray(b"%PDF-"))) | objects
           | ~F.is_valid_utf8(body.cast("string")))
    pages = F.when(~bad, F.split(F.when(~bad, body_text), "\f", -1))
    error = F.when(c.isNull() | (F.length(c) == 0), F.lit("cannot read an empty file")) \
        .when(objects, F.lit("needs a PDF decoder")).when(bad, F.lit("unreadable PDF structure"))
    return F.struct(pages.alias("pages"), error.alias("error"))


def has_pdf_objects(content: Column) -> Column:
    """True for PDFs with numbered objects, as every ordinary PDF has."""
    return F.regexp_like(F.decode(content, "ISO-8859-1"), F.lit(r"(?m)^[ \t]*\d+ \d+ obj\b"))


def default_pdf_pages(content: Column) -> Column:
    """``struct<pages, error>`` of a PDF: by ``pypdf`` for ordinary PDFs where it is installed, else
    by ``formfeed_pdf_pages``."""
    simple = formfeed_pdf_pages(content)
    if importlib.util.find_spec("pypdf") is None:
        return simple
    ordinary = has_pdf_objects(content)
    decoded = page_decoder_udf(pypdf_decoder_factory)(F.when(ordinary, content))
    return F.when(ordinary, decoded).otherwise(simple)


def decode_pages_with(df: DataFrame, decoder_factory: Callable[[], Callable[[bytes], list]],
                      content_col: str = "content") -> DataFrame:
    """Run a supplied page decoder (``bytes -> list[str]``), created once per task, adding
    ``pages`` and ``error``; a file the decoder rejects gets its error, never a failed job."""
    out = df.withColumn("_p", page_decoder_udf(decoder_factory)(F.col(content_col)))
    return out.withColumn("pages", F.col("_p.pages")).withColumn("error", F.col("_p.error")) \
        .drop("_p")


def page_decoder_udf(decoder_factory: Callable[[], Callable[[bytes], list]]):
    """Column-level form of a supplied page decoder: ``content -> struct<pages, error>``.

    The decoder is created once per task; a null input (a row masked out by routing) gives
    null pages and no error, and a file the decoder rejects gives its error."""

    @F.pandas_udf(PAGES_STRUCT)
    def _decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        decode = decoder_factory()
        for contents in batches:
            pages, errors = [], []
            for b in contents:
                if b is None:
                    pages.append(None)
                    errors.append(None)
                    continue
                try:
                    pages.append([None if p is None else str(p) for p in decode(bytes(b))])
                    errors.append(None)
                except Exception as exc:  # per-row isolation
                    pages.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"pages": pages, "error": errors})
    return _decode.asNondeterministic()


PARSED_STRUCT = "struct<parsed: string, error: string>"


def element_parser_udf(parser_factory: Callable[..., Callable[[bytes, str], object]], options: dict | None = None):
    """Column-level form of a supplied document parser: ``(content, mime_type) ->
    struct<parsed, error>``. ``parser_factory(**options)`` creates the parser once per task; it
    returns the parsed document as a dict (or JSON text), which leaves the Python worker as JSON."""
    import json

    @F.pandas_udf(PARSED_STRUCT)
    def _parse(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        parse = parser_factory(**(options or {}))
        for contents, mimes in batches:
            parsed, errors = [], []
            for b, m in zip(contents, mimes):
                if b is None:
                    parsed.append(None)
                    errors.append(None)
                    continue
                try:
                    doc = parse(bytes(b), m)
                    parsed.append(doc if isinstance(doc, str) or doc is None
                                  else json.dumps(doc, ensure_ascii=False))
                    errors.append(None)
                except Exception as exc:  # per-row isolation
                    parsed.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"parsed": parsed, "error": errors})
    return _parse.asNondeterministic()


def pypdf_decoder_factory():
    """Factory for a decoder backed by ``pypdf`` (raises ImportError when it is not installed)."""
    import io

    from pypdf import PdfReader

    def decode(b: bytes) -> list:
        return [page.extract_text() for page in PdfReader(io.BytesIO(b)).pages]
    return decode


# Options of the default parser and their values, the default first. ``text`` splits texts at blank
# lines, at every line, or not at all; ``pdf`` gives one element for all pages or one for each.
PARSER_OPTIONS = {"text": ("blocks", "lines", "whole"), "pdf": ("whole", "pages")}


def parser_options(options: dict | None) -> dict:
    """``options`` completed with defaults; an unknown name or value is an error."""
    chosen = {name: values[0] for name, values in PARSER_OPTIONS.items()} | (options or {})
    for name, value in chosen.items():
        if value not in PARSER_OPTIONS.get(name, ()):
            raise ValueError(f"no parser option {name}={value!r}; known are {PARSER_OPTIONS}")
    return chosen


def document_variant(elements: Column) -> Column:
    """The parsed document, a VARIANT with ``document.elements``; null without elements."""
    document = F.struct(F.struct(elements.alias("elements")).alias("document"))
    return F.when(elements.isNotNull(), F.to_variant_object(document))


def text_elements(text: Column | str, split: str = "blocks") -> Column:
    """Rule-based parser for text: its parts, normalised line by line and without blank ones, become
    elements in reading order; the first is the ``title``, the rest are ``text``. Parts are blocks
    between blank lines, ``lines``, or the ``whole`` text."""
    t = F.col(text) if isinstance(text, str) else text
    t = F.regexp_replace(t, r"\r\n|\r", "\n")
    parts = F.array(t) if split == "whole" else F.split(t, r"\n[ \t]*\n" if split == "blocks" else "\n", -1)
    parts = F.filter(F.transform(parts, normalize_lines), lambda b: b != "")
    elements = F.transform(parts, lambda b, i: F.struct(
        F.when(i == 0, F.lit("title")).otherwise(F.lit("text")).alias("type"), b.alias("content")))
    return F.when(t.isNotNull(), elements)


def svg_text(content: Column | str) -> Column:
    """Text of an SVG's ``<text>`` elements, one per line, with XML entities unescaped."""
    c = F.col(content) if isinstance(content, str) else content
    items = F.regexp_extract_all(lossy_utf8_decode(c), F.lit(r"(?s)<text(?:\s[^>]*)?>(.*?)</text>"), 1)
    unescaped = F.transform(items, lambda t: _xml_unescape(F.regexp_replace(t, r"<[^>]*>", "")))
    return F.array_join(unescaped, "\n")


def _xml_unescape(s: Column) -> Column:
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                    ("&#39;", "'"), ("&amp;", "&")):
        s = F.replace(s, F.lit(ent), F.lit(ch))
    return s


def parse_to_elements(content: Column | str, mime_type: Column | str, options: dict | None = None) -> Column:
    """Default document parser: text is split into elements, an SVG's text elements are read, and
    any other type gives null. The result is a VARIANT; see ``PARSER_OPTIONS``."""
    c = F.col(content) if isinstance(content, str) else content
    m = F.col(mime_type) if isinstance(mime_type, str) else mime_type
    text = F.when(m.startswith("text/"), lossy_utf8_decode(c)).when(m.startswith("image/svg"), svg_text(c))
    return document_variant(text_elements(text, parser_options(options)["text"]))


def route_parser(df: DataFrame, content_col: str = "content", mime_col: str = "mime_type",
                 page_decoder_factory=None, parser_factory=None, options: dict | None = None) -> DataFrame:
    """Route each row by its type: PDFs to the page-text decoder, other types to the element
    parser; a type neither handles is kept with a null ``parsed`` and an ``error``.

    Adds ``parsed`` (VARIANT) and ``error``. Routing is per row, and each route sees only its
    own rows' bytes: the others reach it as null, so a supplied decoder or parser (each run as
    an Arrow-batched UDF created once per task) never receives bytes it would not use. Without
    them the defaults apply: ``default_pdf_pages``, and the block parser for text and SVG.
    ``options`` are those of ``PARSER_OPTIONS``, or the arguments of a supplied ``parser_factory``,
    except that ``pdf`` always concerns the pages of PDFs.
    """
    options = dict(options or {})
    of_pdf = parser_options({k: options.pop(k) for k in ("pdf",) if k in options})["pdf"]
    content, m = F.col(content_col), F.col(mime_col)
    is_pdf = F.coalesce(m.startswith("application/pdf"), F.lit(False))
    empty = content.isNull() | (F.length(content) == 0)
    pdf_bytes = F.when(is_pdf & ~empty, content)
    pdf = (default_pdf_pages(pdf_bytes) if page_decoder_factory is None
           else page_decoder_udf(page_decoder_factory)(pdf_bytes))
    pdf_text, pdf_err = page_text(pdf["pages"], pdf["error"])
    texts = F.array(pdf_text)
    if of_pdf == "pages":
        texts = F.filter(F.transform(pdf["pages"], normalize_lines), lambda t: t != "")
    pdf_elements = F.transform(texts, lambda t: F.struct(F.lit("text").alias("type"), t.alias("content")))
    other_bytes = F.when(~is_pdf & ~empty, content)
    if parser_factory is None:
        rich = parse_to_elements(other_bytes, m, options)
        rich_err = F.when(rich.isNull(), F.concat(F.lit("unsupported type: "),
                                                  F.coalesce(m, F.lit("unknown"))))
    else:
        out = element_parser_udf(parser_factory, options)(other_bytes, F.coalesce(m, F.lit("")))
        rich = parse_json_strict(out["parsed"])
        rich_err = F.coalesce(out["error"], F.when(out["parsed"].isNotNull() & rich.isNull(),
                                                   F.lit("the parser's answer is not JSON")))
    parsed = (F.when(empty, F.lit(None).cast("variant"))
              .when(is_pdf, F.when(pdf_err.isNull(), document_variant(pdf_elements)))
              .otherwise(rich))
    error = (F.when(content.isNull(), F.lit("content not read")).when(empty, F.lit("empty content"))
             .when(is_pdf, pdf_err)
             .otherwise(rich_err))
    return df.withColumn("parsed", parsed).withColumn("error", error)


def join_original_converted(ingest: DataFrame, converted: DataFrame) -> DataFrame:
    """Pair each document's original bytes with its conversion result (inner, on hash; rows
    whose converted content is null still match)."""
    return ingest.select("content_hash", "mime_type", "path", F.col("content").alias("original")) \
        .join(converted.select("content_hash", F.col("content").alias("converted")),
              "content_hash")


def join_parsed_provenance(parsed: DataFrame, ingest: DataFrame) -> DataFrame:
    """Attach path, length and modification time to each parsed document (inner, on hash).
    The ingest side is projected to lineage first, so file bytes never enter the join."""
    lineage = ingest.select("content_hash", "path", "length", "modificationTime")
    return parsed.join(lineage, "content_hash")


def conversion_lengths(ingest: DataFrame, converted: DataFrame) -> DataFrame:
    """Byte counts of each document's original and conversion result, paired by content hash; null
    where there is no conversion. Bytes are measured where they are read, so on streams too the join
    and its state hold two numbers per document, however long the files are."""
    original = ingest.select("content_hash", F.length("content").cast("bigint").alias("original_length"))
    return original.join(converted.select("content_hash", F.length("content").cast("bigint")
                                          .alias("converted_length")), "content_hash")
