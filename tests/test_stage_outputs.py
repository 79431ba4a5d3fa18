"""Rows that the stage jobs return, against plain-Python versions of their rules."""

import hashlib
import html
import os
import re

import pytest

from docspark.plans import corpus, stages
from docspark.streaming import jobs
from tests.test_corpus_brute_force import _rows, _suffix_table, py_mime

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def _type_of(b):
    for start, mime, ext in ((b"%PDF-", "application/pdf", "pdf"), (b"\x89PNG\r\n\x1a\n", "image/png", "png"),
                             (b"\xff\xd8\xff", "image/jpeg", "jpg"), (b"\x1f\x8b", "application/gzip", "gz"),
                             (b"PK\x03\x04", "application/zip", "zip")):
        if b.startswith(start):
            return mime, ext
    if re.match(rb"(\xef\xbb\xbf)?[ \t\n\r\f\v]*<(svg|\?xml)", b) and b"<svg" in b[:1024]:
        return "image/svg+xml", "svg"
    try:
        b.decode()
    except UnicodeDecodeError:
        return "application/octet-stream", "bin"
    return ("application/octet-stream", "bin") if b"\0" in b else ("text/plain", "txt")


def _name_type(path, table):
    name = path.rsplit("/", 1)[-1]
    return py_mime(path, table), name.rsplit(".", 1)[-1] or None


@SCALES
def test_ingested_files(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    table, first = _suffix_table(tables), {}
    for path, time, length, content in _rows(
            tables, "SELECT path, epoch_us(modificationTime), length, content FROM read_parquet('{t}/landed_files.parquet')"):
        key = hashlib.sha256(content).hexdigest()
        first[key] = min(first.get(key, (path, time, length, content)), (path, time, length, content))
    expected = {k: (*row, *(_type_of(row[3]) if row[3] else _name_type(row[0], table))) for k, row in first.items()}
    rows = stages.stage_file_ingest_job(spark, tables).selectExpr("*", "unix_micros(modificationTime) AS time").collect()
    assert len(rows) == len(expected) and all(r.event_timestamp for r in rows)
    assert {r.content_hash: (r.path, r.time, r.length, bytes(r.content), r.mime_type, r.extension) for r in rows} == expected
    types = corpus.detect_file_type_job(spark, tables).collect()
    assert len(types) == len(expected)
    assert {r.content_hash: (r.mime_type, r.extension, r.detect_error) for r in types} == {
        k: (*(_type_of(row[3]) if row[3] else (None, None)), None) for k, row in first.items()}


@SCALES
def test_names_of_empty_files(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    table = _suffix_table(tables)
    paths = {p for p, in _rows(tables, "SELECT path FROM read_parquet('{t}/landed_files.parquet') WHERE length = 0")}
    rows = corpus.detect_type_fallback_job(spark, tables).collect()
    assert len(rows) == len(paths)
    assert {r.path: (r.mime_type, r.extension) for r in rows} == {p: _name_type(p, table) for p in paths}


def _lines(text):
    return [stripped for line in text.splitlines() if (stripped := line.strip())]


def _contents(mime, b):
    """Element contents of a document, or None if it cannot be parsed."""
    if not b or not mime:
        return None
    if mime.startswith("application/pdf"):
        head, _, body = b.partition(b"\n")
        if body.startswith(b"%"):
            body = body.partition(b"\n")[2]
        if not head.startswith(b"%PDF-") or re.search(rb"(?m)^[ \t]*\d+ \d+ obj\b", b):
            return None
        try:
            return ["\n".join(_lines("\n".join(p for p in body.decode().split("\f") if p)))]
        except UnicodeDecodeError:
            return None
    if mime.startswith("text/"):
        text = b.decode(errors="replace")
    elif mime.startswith("image/svg"):
        items = re.findall(r"(?s)<text(?:\s[^>]*)?>(.*?)</text>", b.decode(errors="replace"))
        text = "\n".join(html.unescape(re.sub("<[^>]*>", "", t)) for t in items)
    else:
        return None
    blocks = re.split(r"\n[ \t]*\n", re.sub(r"\r\n?", "\n", text))
    return ["\n".join(lines) for block in blocks if (lines := _lines(block))]


@SCALES
def test_converted_and_parsed_files(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    files = _rows(tables, "SELECT content_hash, mime_type, content FROM read_parquet('{t}/ingested_files.parquet')")
    routes = [p for p, in _rows(tables, "SELECT prefix FROM read_parquet('{t}/converter_routes.parquet') WHERE enabled")]
    converted = jobs.stage_file_convert_job(spark, tables).collect()
    assert sorted(r.content_hash for r in converted) == sorted(h for h, _, _ in files)
    assert all(r.event_timestamp for r in converted)
    convertible = {h for h, m, b in files if m and b and m.startswith(tuple(routes))}
    converted = {r.content_hash for r in converted if r.content is not None}
    assert converted <= convertible

    expected = sorted(repr((h, _contents(m, b))) for h, m, b in files if h not in converted)
    for job in (stages.stage_file_parse_job, stages.parse_to_elements_job):
        rows = [r for r in job(spark, tables).collect() if r.content_hash not in converted]
        assert all((r.parsed is None) == (r.error is not None) for r in rows)
        assert sorted(repr((r.content_hash, r.parsed and [
            e["content"] for e in r.parsed.toPython()["document"]["elements"]])) for r in rows) == expected
