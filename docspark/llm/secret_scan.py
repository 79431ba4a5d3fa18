"""Secret scan: credentials in texts, including multipart ones whose parts stand near each other."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docspark.llm.common import documents, map_texts

# How far, in characters, the parts of one credential may stand apart.
SCOPE_CHARS = 300

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_KEYWORDS = ("passw", "secret", "token", "api_key", "apikey")

# Parts that are too common to report alone.
_IDENTIFIER = re.compile(
    r"""(?:access_?key_?id|client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?"""
    r"""[A-Za-z0-9@._-]{3,}""", re.ASCII | re.IGNORECASE)
_IDENTIFIER_WORDS = ("key_id", "keyid", "client_id", "clientid", "user", "login", "account")
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}"""
                       r"""|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._:/-]{4,}""",
                       re.IGNORECASE)
_WEAK_ASSIGN = re.compile(r"""(?:password|passwd|pwd|pass|secret|token|api_?key|key)["']?\x20*[:=]"""
                          r"""\x20*["']?([A-Za-z0-9+/_.=!@#$%^&*-]{6,})""", re.ASCII | re.IGNORECASE)
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
                     r"(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")

KINDS = ("assign", "access", "hex", "linked_secret", "linked_identifier", "linked_endpoint")


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of secrets that are reported wherever they stand."""
    spans = []
    lowered = text.lower()
    if any(k in lowered for k in _KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def linked_spans(text: str, strong: list[tuple[int, int, int]],
                 scope_chars: int = SCOPE_CHARS) -> list[tuple[int, int, int]]:
    """Weak secrets and their complementary parts, where both stand in one scope.

    A scope is the text within ``scope_chars`` of the secret, up to the nearest blank line. A
    short assigned secret needs an access identifier or an endpoint there; an opaque token
    without a name needs an identifier.
    """
    access = [(s, e) for s, kind, e in strong if kind == 1]
    lowered = text.lower()
    weak_ids = [m.span() for m in _IDENTIFIER.finditer(text)] if any(
        w in lowered for w in _IDENTIFIER_WORDS) else []
    endpoints = [m.span() for m in _ENDPOINT.finditer(text)] if "://" in text or any(
        w in lowered for w in ("host", "endpoint", "server")) else []
    identifiers = sorted(access + weak_ids)
    if not identifiers and not endpoints:
        return []
    taken = sorted((s, e) for s, _, e in strong)

    def overlaps(start, end):
        at = bisect_left(taken, (end, 0))
        return at > 0 and taken[at - 1][1] > start

    def in_scope(parts, starts, low, high, start, end):
        """Parts wholly within the scope, apart from the secret itself."""
        return [p for p in parts[bisect_left(starts, low):bisect_right(starts, high)]
                if p[1] <= high and (p[1] <= start or p[0] >= end)]

    id_starts, endpoint_starts = [s for s, _ in identifiers], [s for s, _ in endpoints]
    found = set()
    candidates = [(m.start(), m.end(), True) for m in _WEAK_ASSIGN.finditer(text)]
    candidates += [(m.start(), m.end(), False) for m in _OPAQUE.finditer(text)]
    for start, end, named in candidates:
        if overlaps(start, end):
            continue
        blank = text.rfind("\n\n", max(start - scope_chars, 0), start)
        low = blank + 2 if blank >= 0 else max(start - scope_chars, 0)
        blank = text.find("\n\n", end, end + scope_chars)
        high = blank if blank >= 0 else end + scope_chars
        ids = in_scope(identifiers, id_starts, low, high, start, end)
        ends = in_scope(endpoints, endpoint_starts, low, high, start, end)
        if ids or (named and ends):
            found.add((start, 3, end))
            found.update((s, 4, e) for s, e in ids if not overlaps(s, e))
            found.update((s, 5, e) for s, e in ends if not overlaps(s, e))
    return sorted(found)


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Secrets in every whole text, as character spans.

    Assigned secrets, access identifiers and long hexadecimal strings are always reported. Weak
    candidates, such as short passwords or opaque tokens, are reported only together with an
    access identifier or endpoint in the same scope; both lists of parts are sorted intervals
    joined by position. Returns one row per input row: ``doc_id``, a count per strong kind,
    ``n_linked`` (weak secrets with a complement), ``base_sha256`` (digest of the strong spans)
    and ``spans`` (``kind:start:end`` of all, by start). Null and empty texts have no spans;
    other columns are not read.
    """
    fields = [("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
              ("n_linked", pa.int64()), ("base_sha256", pa.string()), ("spans", pa.string())]

    def scan(text: str) -> tuple:
        strong = strong_spans(text)
        linked = linked_spans(text, strong, scope_chars)
        kinds = [k for _, k, _ in strong + linked]
        return (kinds.count(0), kinds.count(1), kinds.count(2), kinds.count(3),
                hashlib.sha256(_joined(strong).encode()).hexdigest(),
                _joined(sorted(strong + linked)))

    return map_texts(docs, fields, lambda texts: [scan(t) for t in texts], as_bytes=False)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_spans(documents(spark, tables_dir))
