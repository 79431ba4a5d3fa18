"""Odd model responses and documents. All texts here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from docspark.functions.jsonvariant import is_json_object_text, json_valid
from docspark.operators.extract import rule_based_response
from docspark.operators.fields import response_field_paths
from docspark.operators.graph import components
from docspark.operators.parse import formfeed_pdf_pages, svg_text


def test_text_after_a_json_value_makes_it_invalid(spark):
    cases = {'{"a":1}': True, ' {"a":[1,2]} ': True, '{"a":1}]': False, '{"a":1}] x': False,
             '{"a":1}],[2': False, '{"a":1},{"b":2}': False, '{"a":1} x': False, "": False}
    df = spark.createDataFrame(list(cases.items()), "t string, expected boolean")
    assert df.where((json_valid("t") != F.col("expected"))
                    | (is_json_object_text("t") != F.col("expected"))).count() == 0


def _responses(spark, results):
    return spark.createDataFrame([((r, None),) for r in results], "info struct<result: string, error: string>")


def test_fields_below_conflicting_types_are_found(spark):
    paths = response_field_paths(_responses(spark, ['{"a":{"b":{"c":1}}}', '{"a":"x"}']))
    assert {r.field_path: r.occurrences for r in paths.collect()} == {"a": 2, "a.b": 1, "a.b.c": 1}


def test_deeply_nested_response(spark):
    depth = 30
    text = '{"k":' * depth + "1" + "}" * depth
    assert response_field_paths(_responses(spark, [text])).count() == depth


def test_every_line_number_is_extracted(spark):
    lines = "\n".join(f"{n} PART-{n} A gasket 2 2 1.50 3.00" for n in ("1", "12", "001"))
    df = spark.createDataFrame([(lines,), (None,)], "text string").select(
        rule_based_response("text").alias("info"))
    found, missing = sorted(df.collect(), key=lambda r: r.info.result is None)
    assert [n in found.info.result for n in ('"lineNumber":"1"', '"lineNumber":"12"', '"lineNumber":"001"')] == [True] * 3
    assert missing.info.error


def test_ordinary_pdf_is_never_read_as_text(spark):
    body = b"%PDF-1.4\n1 0 obj << /Length 44 >> stream\nBT (Hello) Tj ET\nendstream endobj\n%%EOF"
    row = spark.createDataFrame([(bytearray(body),)], "c binary").select(formfeed_pdf_pages("c").alias("p")).first()
    assert row.p.pages is None and row.p.error == "needs a PDF decoder"


def test_svg_text_over_lines_and_spans(spark):
    svg = b"<svg><text x='1'>first\nline</text><text><tspan>A</tspan> &amp; B</text></svg>"
    row = spark.createDataFrame([(bytearray(svg),)], "c binary").select(svg_text("c").alias("t")).first()
    assert row.t == "first\nline\nA & B"


@pytest.mark.parametrize("nodes", [1000])
def test_long_chain_is_one_component(spark, nodes):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    order = [(i * 617) % nodes for i in range(nodes)]  # neighbours in the chain have distant ids
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5000), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(nodes)} | {5000: 5000}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
