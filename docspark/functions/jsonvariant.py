"""Lenient JSON parsing into Spark's VARIANT type and reads of parsed-document elements.

Parsing is strict about what counts as JSON -- one complete value, no object holding the same
key twice -- and lenient about failure: bad text gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_strict(text: Column | str) -> Column:
    """VARIANT of one complete JSON value, else null.

    ``try_parse_json`` already rejects malformed text and duplicate keys but ignores text after
    a complete value. So the text is parsed as the first of two array elements, the second being
    its own digest, which the text cannot contain: only if the digest comes right after one value
    was the whole text that value.
    """
    digest = F.sha2(_col(text).cast("binary"), 256)
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest,
                  F.try_variant_get(pair, "$[0]", "variant"))


def json_valid(text: Column | str) -> Column:
    """True for one complete JSON value without duplicate keys, false otherwise, null for null."""
    t = _col(text)
    return F.when(t.isNotNull(), parse_json_strict(t).isNotNull())


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def is_json_object_text(text: Column | str) -> Column:
    """True when the text is one complete JSON object without duplicate keys."""
    t = _col(text)
    return F.coalesce(parse_json_strict(t).isNotNull()
                      & F.regexp_like(t, F.lit(r"^[ \t\n\r]*\{")), F.lit(False))


def top_keys(v: Column) -> Column:
    """Sorted keys of a top-level object, else null."""
    return F.when(is_object(v), F.array_sort(F.map_keys(
        F.try_variant_get(v, "$", "map<string,variant>"))))


def document_elements(v: Column) -> Column:
    """The array at ``document.elements``; null when missing or not an array."""
    return F.try_variant_get(v, "$.document.elements", "array<variant>")


def element_type(e: Column) -> Column:
    """An element's ``type`` when the element is an object and the type is a string."""
    t = F.try_variant_get(e, "$.type", "variant")
    return F.when(F.schema_of_variant(t) == "STRING", F.try_variant_get(t, "$", "string"))


def element_content_text(e: Column) -> Column:
    """An element's ``content`` as text: strings as written, numbers and booleans as JSON text,
    objects and arrays as compact JSON; null when missing, JSON null, or not an object."""
    return F.try_variant_get(e, "$.content", "string")


def element_has_content(e: Column) -> Column:
    c = F.try_variant_get(e, "$.content", "variant")
    return is_object(e) & c.isNotNull() & ~F.is_variant_null(c)


def elements_to_text(elements: Column) -> Column:
    """Element contents in order joined by '\\n'; elements without content are skipped and an
    empty array gives ''."""
    return F.array_join(F.transform(elements, element_content_text), "\n")
