"""Pluggable backends run as Spark jobs: loaded once per task, isolated per row."""

import time

import pytest
from pyspark.sql import functions as F

from docspark.functions.mime import ConverterRegistry, Route, SuffixEntry, SuffixRegistry
from docspark.operators.convert import convert_by_mime, convert_bytes
from docspark.operators.detect import detect_with_model, with_type_fallback
from docspark.operators.extract import extract_with_client, rule_based_response
from docspark.operators.parse import decode_pages_with, formfeed_pdf_pages, route_parser


class PickyModel:
    """Stand-in model: raises on a marker, returns a list of extensions otherwise."""

    def predict(self, contents):
        out = []
        for b in contents:
            if b is not None and b"BOOM" in bytes(b):
                raise ValueError("model rejected input")
            out.append(("application/x-test", ["tst", "t"]) if b else (None, []))
        return out


def test_model_detector_isolates_rows_and_falls_back(spark):
    rows = [("a/x.pdf", bytearray(b"fine")), ("a/y.PDF", bytearray(b"BOOM")),
            ("a/z.txt", bytearray(b""))]
    df = spark.createDataFrame(rows, "path string, content binary")
    detected = detect_with_model(df, PickyModel)
    got = {r.path: (r.mime_type, r.extension, r.detect_error is not None) for r in detected.collect()}
    assert got == {"a/x.pdf": ("application/x-test", "tst", False),
                   "a/y.PDF": (None, None, True), "a/z.txt": (None, None, False)}
    suffixes = SuffixRegistry([SuffixEntry("pdf", "application/pdf", None, None),
                               SuffixEntry("txt", "text/plain", None, None)])
    det = F.struct(F.col("mime_type"), F.col("extension"))
    typed = with_type_fallback(detected, suffixes, detected=det,
                               detect_failed=F.col("detect_error").isNotNull())
    got = {r.path: (r.mime_type, r.extension) for r in typed.collect()}
    assert got == {"a/x.pdf": ("application/x-test", "tst"), "a/y.PDF": ("application/pdf", "PDF"),
                   "a/z.txt": ("text/plain", "txt")}


def test_convert_bytes_rules():
    routes = [Route(1, "image/svg", "same"), Route(2, "image/svg", "boom"),
              Route(3, "image/svg", "none"), Route(4, "image/svg", "empty"),
              Route(5, "image/svg", "png")]
    conv = {"same": lambda m, b: b, "boom": lambda m, b: 1 / 0, "none": lambda m, b: None,
            "empty": lambda m, b: b"", "png": lambda m, b: b"PNG"}
    assert convert_bytes("image/svg+xml", b"<svg/>", routes, conv)[0] == b""
    assert convert_bytes("image/svg+xml", b"<svg/>", routes[:3] + routes[4:], conv)[0] == b"PNG"
    out, err = convert_bytes("image/svg+xml", b"<svg/>", routes[:3], conv)
    assert out is None and "ZeroDivisionError" in err
    assert convert_bytes("IMAGE/SVG+XML", b"<svg/>", routes, conv) == (None, None)
    assert convert_bytes("image/svg", b"", routes, conv) == (None, None)


def test_convert_by_mime_keeps_every_row(spark):
    reg = ConverterRegistry([Route(1, "image/svg", "upper"), Route(2, "image/x_%", "upper")])
    conv = {"upper": lambda m, b: b.upper()}
    rows = [("h1", "image/svg+xml", bytearray(b"<svg/>")), ("h2", "IMAGE/SVG+XML", bytearray(b"x")),
            ("h3", None, bytearray(b"x")), ("h4", "image/svg", bytearray(b"")),
            ("h5", "image/xy", bytearray(b"x")), ("h6", "image/x_%z", bytearray(b"q"))]
    df = spark.createDataFrame(rows, "content_hash string, mime_type string, content binary")
    got = {r.content_hash: r.content for r in convert_by_mime(df, reg, conv).collect()}
    assert got == {"h1": bytearray(b"<SVG/>"), "h2": None, "h3": None, "h4": None, "h5": None,
                   "h6": bytearray(b"Q")}


def test_page_decoders(spark):
    def factory():
        def decode(b):
            if b.startswith(b"bad"):
                raise RuntimeError("could not read xref table")
            return b.decode().split("|")
        return decode
    df = spark.createDataFrame([(bytearray(b"p1|p2"),), (bytearray(b"bad"),)], "content binary")
    got = [(r.pages, r.error) for r in decode_pages_with(df, factory).collect()]
    assert got == [(["p1", "p2"], None), (None, "RuntimeError: could not read xref table")]
    pdfs = spark.createDataFrame([(bytearray(b"%PDF-1.7\n%\xe2\xe3\n a \fb\n"),),
                                  (bytearray(b"%PDF-1.4\n%%BROKEN-XREF\n\xff\xfe"),)], "content binary")
    got = [(r.p.pages, r.p.error) for r in pdfs.select(formfeed_pdf_pages("content").alias("p")).collect()]
    assert got == [([" a ", "b\n"], None), (None, "unreadable PDF structure")]


def test_route_parser_keeps_unsupported_rows(spark):
    rows = [("text/plain", bytearray(b"Title\n\nbody line\n")), ("image/png", bytearray(b"\x89PNG")),
            ("application/pdf", bytearray(b"%PDF-1.7\n%x\npage one\fpage two")),
            ("image/svg+xml", bytearray(b"<svg><text x='1'>A &amp; B</text></svg>")),
            ("text/plain", bytearray(b""))]
    df = spark.createDataFrame(rows, "mime_type string, content binary")
    got = [(r.parsed is not None, r.error) for r in route_parser(df).collect()]
    assert got == [(True, None), (False, "unsupported type: image/png"), (True, None), (True, None),
                   (False, "empty content")]
    texts = route_parser(df).select(F.to_json("parsed")).collect()
    assert "A & B" in texts[3][0] and "page one" in texts[2][0]


def test_extract_with_client(spark):
    # made-up model answers for the test
    def factory():
        def call(requests):
            out = []
            for h, text in requests:
                if text == "explode":
                    raise TimeoutError("endpoint timed out")
                out.append('{"invoice": {"invoiceNumber": "%s"}}' % h)
            return out
        return call
    df = spark.createDataFrame([("h1", "a"), ("h2", "explode"), ("h3", "c")],
                               "content_hash string, text string")
    got = {r.content_hash: (r.info.result, r.info.error) for r in extract_with_client(df, factory).collect()}
    assert got["h1"][0] == '{"invoice": {"invoiceNumber": "h1"}}' and got["h1"][1] is None
    assert got["h2"] == (None, "TimeoutError: endpoint timed out")
    with pytest.raises(Exception):
        extract_with_client(df, factory, fail_on_error=True).collect()


def test_rule_based_extractor(spark):
    # a made-up invoice text for the test
    text = ("Acme Parts Ltd\n1 Main St\n\nINVOICE\n\nInvoice Number: INV-0001\nInvoice Date: 2024-01-10\n"
            "PO Number: PO-7\n\nBill To:\nBuyer Co\n\nTerms: Net 30\nDue Date: 2024-02-09\n"
            "Subtotal: 1,000.00\nTax: 10.00\nTotal: 1,010.00\nAmount Due: USD 1,010.00\n")
    df = spark.createDataFrame([(text,), ("",)], "text string")
    rows = df.select(rule_based_response("text").alias("r")).collect()
    import json
    rec = json.loads(rows[0].r.result)
    assert rec["invoice"]["invoiceNumber"] == "INV-0001"
    assert rec["invoice"]["amountDue"] == {"value": 1010.0, "currency": "USD"}
    assert rec["seller"]["name"] == "Acme Parts Ltd" and rec["buyer"]["name"] == "Buyer Co"
    assert rows[1].r.result is None and rows[1].r.error


@pytest.mark.parametrize("filler", ["\n", " \n", "x ", "bill to:\nA\n", "ship to:\n", "tax 11 ", "1 a b 2 3 ", "terms ", "9"])
def test_extraction_time_follows_the_length(spark, filler):
    # made-up text for the test: an invoice number behind 100,000 characters or more of filler
    text = "Seller\n" + filler * 100_000 + "\nInvoice Number: INV-7\n"
    df = spark.createDataFrame([(text,)], "text string").cache()
    df.count()
    spark.createDataFrame([("warm",)], "text string").select(rule_based_response("text")).collect()
    start = time.perf_counter()
    result = df.select(rule_based_response("text").result).first()[0]
    assert time.perf_counter() - start < 5
    assert '"invoiceNumber":"INV-7"' in result


def test_route_parser_with_supplied_backends(spark):
    import json as _json


    def decoder_factory():
        def decode(b):
            if b.startswith(b"%PDF-bad"):
                raise ValueError("EOF marker not found")
            return b[len(b"%PDF-x\n"):].decode().split("\f")
        return decode

    def parser_factory():
        def parse(b, mime):
            if mime.startswith("image/"):
                raise ValueError("no text layer")
            return {"document": {"elements": [{"type": "text", "content": b.decode()}]}}
        return parse

    rows = [("application/pdf", bytearray(b"%PDF-x\n p1 \fp2")), ("application/pdf", bytearray(b"%PDF-bad")),
            ("text/plain", bytearray(b"hello")), ("image/png", bytearray(b"\x89PNG")),
            ("text/plain", bytearray(b""))]
    df = spark.createDataFrame(rows, "mime_type string, content binary")
    got = [(r.parsed and r.parsed.toJson(), r.error) for r in route_parser(
        df, page_decoder_factory=decoder_factory, parser_factory=parser_factory).collect()]
    assert _json.loads(got[0][0]) == {"document": {"elements": [{"content": "p1\np2", "type": "text"}]}}
    assert got[1] == (None, "ValueError: EOF marker not found")
    assert _json.loads(got[2][0])["document"]["elements"][0]["content"] == "hello"
    assert got[3] == (None, "ValueError: no text layer")
    assert got[4] == (None, "empty content")



def _contents(parsed):
    return parsed and [e["content"] for e in parsed.toPython()["document"]["elements"]]


def test_parser_options_change_the_elements(spark):
    rows = [("text/plain", bytearray(b"Title\n\none \n two\n\n\n")), ("application/pdf", bytearray(b"%PDF-1.7\n%x\n a\nb\f \fc"))]
    df = spark.createDataFrame(rows, "mime_type string, content binary").coalesce(1)

    def elements(**parsing):
        return [_contents(r.parsed) for r in route_parser(df, **parsing).collect()]

    assert elements() == [["Title", "one\ntwo"], ["a\nb\nc"]]
    assert elements(options={"text": "lines", "pdf": "pages"}) == [["Title", "one", "two"], ["a\nb", "c"]]
    assert elements(options={"text": "whole"}) == [["Title\none\ntwo"], ["a\nb\nc"]]
    with pytest.raises(ValueError):
        route_parser(df, options={"text": "words"})

    def parser_factory(upper=False):
        def parse(b, mime):
            text = b.decode().split()[0]
            return {"document": {"elements": [{"content": text.upper() if upper else text}]}}
        return parse

    assert elements(parser_factory=parser_factory)[0] == ["Title"]
    assert elements(parser_factory=parser_factory, options={"upper": True, "pdf": "pages"}) == [["TITLE"], ["a\nb", "c"]]
    broken = route_parser(df, parser_factory=lambda: lambda b, m: '{"document":').first()
    assert (broken.parsed, broken.error) == (None, "the parser's answer is not JSON")


def test_pypdf_adapter(spark):
    pytest.importorskip("pypdf")
    from docspark.operators.parse import pypdf_decoder_factory
    df = spark.createDataFrame([(bytearray(b"not a pdf"),)], "content binary")
    row = decode_pages_with(df, pypdf_decoder_factory).first()
    assert row.pages is None and row.error


def test_resvg_adapter():
    pytest.importorskip("resvg_py")
    from docspark.operators.convert import svg_to_png
    png = svg_to_png("image/svg+xml", b'<svg xmlns="http://www.w3.org/2000/svg" width="2" height="2"/>')
    assert png.startswith(b"\x89PNG")


def _responses(spark, *texts):
    # made-up responses for the tests
    rows = [(f"h{i}", f"p/{i}", {"result": t, "error": None}) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "content_hash string, path string, info struct<result: string, error: string>")


def test_inferred_schema_parse(spark):
    from docspark.operators.fields import inferred_columns
    out = inferred_columns(_responses(
        spark, '{"invoice": {"invoiceNumber": "A-1", "total": 10.5}, "notes": "x"}',
        '{"invoice": {"invoiceNumber": "A-2", "total": 7}}', "not json"))
    assert out.columns == ["content_hash", "path", "invoice", "notes"]
    got = {r.content_hash: (r.invoice.invoiceNumber if r.invoice else None, r.notes,
                            None if r.invoice is None else float(r.invoice.total))
           for r in out.collect()}
    assert got == {"h1": ("A-1", "x", 10.5), "h2": ("A-2", None, 7.0), "h3": (None, None, None)}


@pytest.mark.parametrize("texts,columns,values", [
    (['{"Notes": 1, "notes": "a"}'], ["Notes", "notes_2"], [(1, "a")]),
    (['{"Notes": 1}', '{"notes": "a"}'], ["Notes", "notes_2"], [(1, None), (None, "a")]),
    (['{"path": true, "": 2, "a.b\'\\"c": [1, 2.5]}'], ["field", "a.b'\"c", "path_2"], [(2, [1, 2.5], True)]),
    (['{"VOID": {"VOID": 2}, "OBJECT": null}'], ["OBJECT", "VOID"], [(None, (2,))]),
    (["[]", None], [], [(), ()]),
    (['{"a": [{"b": 1}, {"b": 12345678901234567890}], "c": 1e3, "d": [], "e": [1, "x"], "f": [[true]]}'],
     ["a", "c", "d", "e", "f"], [([(1,), (12345678901234567890,)], 1000.0, [], ["1", "x"], [[True]])])])
def test_inferred_columns_of_odd_responses(spark, tmp_path, texts, columns, values):
    from docspark.operators.fields import inferred_columns
    out = inferred_columns(_responses(spark, *texts))
    assert out.columns == ["content_hash", "path", *columns]
    out.write.parquet(str(tmp_path / "columns"))
    assert [tuple(r)[2:] for r in spark.read.parquet(str(tmp_path / "columns")).orderBy("content_hash").collect()] == values


def test_types_of_field_paths(spark):
    from docspark.operators.fields import inferred_columns, response_field_paths
    responses = _responses(spark, '{"VOID": {"VOID": 2}, "x": {"A": 1, "a": 2}}', '{"x": {"A": 2.25}, "y": "\\ud800"}', "{")
    rows = {r.field_path: (r.occurrences, r.type) for r in response_field_paths(responses).collect()}
    assert rows == {"VOID": (1, "STRUCT<`VOID`: BIGINT>"), "VOID.VOID": (1, "BIGINT"), "x": (2, "VARIANT"),
                    "x.A": (2, "DECIMAL(38,2)"), "x.a": (1, "BIGINT"), "y": (1, "STRING")}
    assert {r.type for r in response_field_paths(responses, max_fields=2).collect()} == {"VARIANT"}
    few = inferred_columns(responses, max_fields=2)
    assert few.columns == ["content_hash", "path", "VOID", "x"] and few.where("x is not null").count() == 2
