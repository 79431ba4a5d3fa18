"""Column functions against Python's own definitions, on rows the tests build."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from docspark.functions.jsonvariant import document_elements, elements_to_text, json_valid, parse_json_strict, top_keys
from docspark.functions.mime import SuffixEntry, SuffixRegistry
from docspark.functions.paths import landing_folder, path_extension
from docspark.functions.text import (bad_utf8_sequences, concat_pages, lossy_utf8_decode,
                                     normalize_lines)
from docspark.operators.detect import SignatureModel, signature_type
from docspark.operators.parse import page_text

LINE_CHARS = "ab \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0     　é"


def _py_normalize(s):
    return "\n".join(x for x in (line.strip() for line in s.splitlines()) if x)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=LINE_CHARS, max_size=30), min_size=1, max_size=40))
def test_normalize_lines_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_lines("t")).collect()]
    assert got == [_py_normalize(t) for t in texts]
    twice = [r[0] for r in df.select(normalize_lines(normalize_lines("t"))).collect()]
    assert twice == got


@settings(max_examples=15, deadline=None)
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=40))
def test_lossy_decode_matches_python(spark, blobs):
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "c binary")
    rows = df.select(lossy_utf8_decode("c"), bad_utf8_sequences("c")).collect()
    for b, (text, bad) in zip(blobs, rows):
        expected = b.decode("utf-8", "replace")
        assert text == expected
        assert bad == expected.count("�") - b.decode("utf-8", "ignore").count("�")


def test_lossy_decode_keeps_bom_and_controls(spark):
    b = b"\xef\xbb\xbfa\x00b\xff"
    df = spark.createDataFrame([(bytearray(b),)], "c binary")
    assert df.select(lossy_utf8_decode("c")).first()[0] == "﻿a\x00b�"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(
    st.binary(max_size=40),
    st.sampled_from([b"%PDF-1.7\nx", b"\x89PNG\r\n\x1a\nzz", b"\xff\xd8\xff\x00", b"\x1f\x8b\x08",
                     b"PK\x03\x04", b"\xef\xbb\xbf  <svg x='1'/>", b"<?xml?><svg/>",
                     b"<?xml version='1.0'?><note/>", b"plain text\n", b"", b"a\x00b"])),
    min_size=1, max_size=30))
def test_signature_type_matches_python_model(spark, blobs):
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "c binary")
    got = [(r[0], r[1]) for r in df.select(signature_type("c").alias("t"))
           .select("t.mime_type", "t.extension").collect()]
    assert got == [SignatureModel.classify(b) for b in blobs]


def test_path_extension_edges(spark):
    paths = ["x/a.PDF", "x/a.tar.gz", "x/README_7", "x/a.", "x/", "", None, "x/.DS7"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(path_extension("p")).collect()]
    assert got == ["PDF", "gz", "README_7", "", None, None, None, "DS7"]


def test_landing_folder(spark):
    df = spark.createDataFrame([("file:/data/landing/invoices/resent/a.txt",), ("file:/x/a",)],
                               "p string")
    got = [r[0] for r in df.select(landing_folder("p", "file:/data/landing/invoices/")).collect()]
    assert got == ["resent", None]


SUFFIXES = SuffixRegistry([
    SuffixEntry("pdf", "application/pdf", None, None), SuffixEntry("tar", "application/x-tar", None, None),
    SuffixEntry("svg", "image/svg+xml", None, None), SuffixEntry("txt", "text/plain", None, None),
    SuffixEntry("gz", None, "gzip", None), SuffixEntry("Z", None, "compress", None),
    SuffixEntry("svgz", None, None, "svg.gz"), SuffixEntry("tgz", None, None, "tar.gz"),
])


def test_mime_from_filename_examples(spark):
    cases = {"x/a.PDF": "application/pdf", "x/a.tar.gz": "application/x-tar",
             "x/a.tgz": "application/x-tar", "x/a.svgz": "image/svg+xml", "x/README_7": None,
             "x/.DS7": None, "x/._x": None, "x/a.gz": None, "x/a.tar.Z": "application/x-tar",
             "x/a.tar.z": None, "x/a.": None, "x/..a.txt": "text/plain", "x/a.TGZ": "application/x-tar"}
    df = spark.createDataFrame([(p,) for p in cases], "p string")
    got = dict(df.select("p", SUFFIXES.mime_type("p")).collect())
    assert got == cases


def test_concat_pages_and_page_text(spark):
    rows = [([" a \n\n\nb", None, "", "c"], None), (["a\r\nb\fc"], None), (["\ta  b "], None),
            ([], None), ([" \n "], None), (None, None), (["x"], "broken")]
    df = spark.createDataFrame(rows, "pages array<string>, error string")
    text, err = page_text("pages", "error")
    got = [tuple(r) for r in df.select(text, err).collect()]
    assert got == [("a\nb\nc", None), ("a\nb\nc", None), ("a  b", None), ("", None),
                   ("", None), (None, "no pages"), (None, "broken")]
    cat = [r[0] for r in df.select(concat_pages("pages")).collect()]
    assert cat[0] == " a \n\n\nb\nc" and cat[3] == "" and cat[5] is None


def test_elements_to_text_cases(spark):
    docs = [
        '{"document":{"elements":[{"content":"a"},{"content":null},{},{"content":""},'
        '{"content":7},{"content":{"k":1}},"z"]}}',
        '{"document":{"elements":[]}}', '{"document":{}}', '{"document":{"elements":"x"}}',
        '{"document":{"elements":[{"content":"a"}]}', '{"a":1,"a":2}', None,
        '{"document":{"elements":[{"content":"a"}]}} trailing',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "p string")
    got = [r[0] for r in df.select(elements_to_text(document_elements(parse_json_strict("p"))))
           .collect()]
    assert got == ['a\n\n7\n{"k":1}', "", None, None, None, None, None, None]


def test_json_valid_and_top_keys(spark):
    docs = ['{"b":1,"a":{"z":1},"B":2}', '[1,2]', '{"a":1,"a":2}', '{"a":', "null", None,
            '{"a":1} {"b":2}', '"s"']
    df = spark.createDataFrame([(d,) for d in docs], "p string")
    got = [tuple(r) for r in df.select(json_valid("p"), top_keys(parse_json_strict("p"))).collect()]
    assert got == [(True, ["B", "a", "b"]), (True, None), (False, None), (False, None),
                   (True, None), (None, None), (False, None), (True, None)]


def test_document_envelope_round_trip(spark):
    from docspark.functions.text import document_envelope
    texts = ["a\nb", "", "é \"q\""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    env = [json.loads(r[0]) for r in df.select(document_envelope("t")).collect()]
    assert env == [{"document": {"elements": [{"content": t, "type": "text"}]}} for t in texts]
    back = df.select(elements_to_text(document_elements(parse_json_strict(document_envelope("t")))))
    assert [r[0] for r in back.collect()] == texts

