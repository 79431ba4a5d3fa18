"""Decoding bytes to text and normalising lines, the way Python's ``splitlines`` and ``strip``
see them, but as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks Python's str.splitlines() recognises; "\r\n" counts as one break.
LINE_BREAK = r"\r\n|[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]"
# White space Python's str.strip() removes that is not also a line break.
EDGE_SPACE = r"[\t\x1F \x{A0}\x{1680}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]"
# Characters with the Unicode White_Space property (separators between words).
UNICODE_SPACE = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                 r"\x{202F}\x{205F}\x{3000}]")

REPLACEMENT_CHAR = "�"
# U+FFFD encoded in UTF-8 and read back one byte per character (ISO-8859-1).
_REPLACEMENT_AS_LATIN1 = "ï¿½"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lossy_utf8_decode(content: Column | str) -> Column:
    """Decode UTF-8, replacing each maximal invalid subpart with one U+FFFD.

    Valid text, a leading byte-order mark, NUL and control characters are kept; empty bytes
    give ''. Unlike ``decode(..., 'UTF-8')`` this never fails.
    """
    return F.make_valid_utf8(_col(content).cast("string"))


def is_valid_utf8(content: Column | str) -> Column:
    return F.is_valid_utf8(_col(content).cast("string"))


def _count(haystack: Column, needle: str) -> Column:
    return F.floor((F.length(haystack) - F.length(F.replace(haystack, F.lit(needle), F.lit(""))))
                   / F.lit(len(needle))).cast("int")


def bad_utf8_sequences(content: Column | str) -> Column:
    """Number of U+FFFD characters that lossy decoding introduces.

    Counts replacement characters in the decoded text and subtracts the ones the bytes already
    held as valid sequences (EF BF BD, which always decode as a whole).
    """
    c = _col(content)
    decoded = lossy_utf8_decode(c)
    raw = F.decode(c, "ISO-8859-1")
    return _count(decoded, REPLACEMENT_CHAR) - _count(raw, _REPLACEMENT_AS_LATIN1)


def concat_pages(pages: Column | str) -> Column:
    """Pages in order joined by '\\n', leaving out null and empty pages; nothing inside a page
    changes. A null array stays null; an empty one gives ''."""
    return F.array_join(F.filter(_col(pages), lambda p: p.isNotNull() & (p != "")), "\n")


def strip_edges(line: Column) -> Column:
    return F.regexp_replace(line, f"^{EDGE_SPACE}+|{EDGE_SPACE}+$", "")


def normalize_lines(text: Column | str) -> Column:
    """Split into lines, strip each line's edges, drop blank lines, rejoin with '\\n'.

    Inner spaces and case are kept; applying it twice changes nothing.
    """
    lines = F.split(_col(text), LINE_BREAK, -1)
    stripped = F.transform(lines, strip_edges)
    return F.array_join(F.filter(stripped, lambda s: s != ""), "\n")


def document_envelope(text: Column | str) -> Column:
    """JSON text of a parsed-document envelope with exactly one element of type ``text``."""
    return F.to_json(F.struct(F.struct(F.array(F.struct(
        _col(text).alias("content"), F.lit("text").alias("type"))).alias("elements")
    ).alias("document")))


def line_count(text: Column | str) -> Column:
    """Number of '\\n'-separated pieces ('' has one)."""
    return F.size(F.split(_col(text), "\n", -1))


def word_count(text: Column | str) -> Column:
    """Maximal runs of characters that are not Unicode white space."""
    return F.regexp_count(_col(text), F.lit(r"[^" + UNICODE_SPACE[1:] + r"+")).cast("int")


def term_hits(text_lower: Column, term_lower: Column) -> Column:
    """Non-overlapping occurrences of a term in a text (both already lower-cased)."""
    return F.floor((F.length(text_lower) - F.length(F.replace(text_lower, term_lower, F.lit(""))))
                   / F.length(term_lower)).cast("int")
