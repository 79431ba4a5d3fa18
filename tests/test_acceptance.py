"""Checks on extraction results. All files, texts and responses here are made up for the test."""

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pytest

from docspark.plans.acceptance import (files_without_fields, judged_invoices, load_valid_invoices,
                                       reextract_failed_documents, unsupported_response_values,
                                       unsupported_values)

RESPONSES = "content_hash string, text string, info struct<result: string, error: string>"


def _invoice(number="A-1", seller="Seller", date="2025-02-28", currency="USD", amount="12.50"):
    return ('{"invoice":{"invoiceNumber":%s,"invoiceDate":%s,"amountDue":{"currency":%s,"value":%s}},'
            '"seller":{"name":%s}}' % (json.dumps(number), json.dumps(date), json.dumps(currency), amount,
                                       json.dumps(seller)))


def _responses(spark, rows):
    return spark.createDataFrame([(h, t, (r, e)) for h, t, r, e in rows], RESPONSES)


ALL = ["amount_due", "currency", "invoice_date", "invoice_number", "seller_name"]
CASES = {
    "complete": (_invoice(), []),
    "whole amount": (_invoice(amount="1200"), []),
    "trailing zeros": (_invoice(amount="100.000"), []),
    "exponent": (_invoice(amount="1e3"), []),
    "third decimal": (_invoice(amount="1.005"), ["amount_due"]),
    "too large": (_invoice(amount="12345678901234567"), ["amount_due"]),
    "amount as text": (_invoice(amount='"12.50"'), ["amount_due"]),
    "no such day": (_invoice(date="2025-02-29"), ["invoice_date"]),
    "other date format": (_invoice(date="28/02/2025"), ["invoice_date"]),
    "line break after date": (_invoice(date="2025-02-28\n"), ["invoice_date"]),
    "number for a name": (_invoice(seller=7, number=""), ["invoice_number", "seller_name"]),
    "truncated": (_invoice()[:-1], ALL),
    "array": ("[" + _invoice() + "]", ALL),
    "no response": (None, ALL),
}


def test_fields_that_accounting_needs(spark):
    rows = [(name, None, result, None) for name, (result, _) in CASES.items()]
    found = {r.content_hash: r for r in judged_invoices(_responses(spark, rows + rows[:3])).collect()}
    assert {h: r.missing for h, r in found.items()} == {h: missing for h, (_, missing) in CASES.items()}
    assert all(r.accepted == (not r.missing) for r in found.values())
    assert found["complete"][1:6] == ("A-1", "Seller", dt.date(2025, 2, 28), "USD", Decimal("12.50"))
    assert found["exponent"].amount_due == 1000 and found["truncated"].seller_name is None


def test_most_complete_response_is_loaded_and_others_are_quarantined(spark, tmp_path):
    rows = [("a", None, None, "down"), ("a", None, _invoice(number="Z"), None),
            ("a", None, _invoice(number="B"), None), ("a", None, _invoice(number="A", currency=""), None),
            ("b", None, None, "down")]
    load_valid_invoices(_responses(spark, rows), str(tmp_path))
    accepted = spark.read.parquet(str(tmp_path / "invoices")).collect()
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(r.content_hash, r.invoice_number) for r in accepted] == [("a", "B")]
    assert [(r.content_hash, r.missing) for r in rejected] == [("b", ALL)]


def test_only_documents_without_usable_response_are_sent_once_per_text(spark, tmp_path):
    log = str(tmp_path / "calls")

    def factory():
        def answer(requests):
            with open(log, "a") as out:
                out.writelines(text + "\n" for _, text in requests)
            return [ValueError("refused") if text == "bad" else '{"n":%d}' % len(text) for _, text in requests]
        return answer

    rows = [("kept", "never sent", '{"b":1}', None), ("kept", "never sent", '{"a":1}', None),
            ("kept", "aaa", None, "down"), ("one", "same", None, "down"), ("two", "same", "no JSON", None),
            ("two", "same", "no JSON", None), ("three", "bad", "[]", None), ("four", None, None, "down"),
            ("five", "", None, None)]
    repaired = reextract_failed_documents(_responses(spark, rows), factory)
    for _ in range(2):  # reading again sends nothing
        assert {tuple(r) for r in repaired.collect()} == {
            ("kept", "kept", '{"a":1}', None), ("one", "retried", '{"n":4}', None),
            ("two", "retried", '{"n":4}', None), ("three", "failed", None, "refused"),
            ("four", "failed", None, "no text"), ("five", "retried", '{"n":0}', None)}
    with open(log) as calls:
        assert sorted(calls.read().splitlines()) == ["", "bad", "same"]


def test_files_without_fields(spark):
    def digest(content):
        return hashlib.sha256(content).hexdigest()

    files = [("/b", b"x"), ("/a", b"x"), ("/a", b"x"), ("/c", b""), ("/d", b"d"), ("/e", b"e"), ("/f", b"f")]
    landed = spark.createDataFrame(
        [(p, dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in files],
        "path string, modificationTime timestamp, length long, content binary")
    responses = _responses(spark, [
        (digest(b"d"), None, None, "late"), (digest(b"d"), None, None, "down"), (digest(b"e"), None, "{}", None),
        (digest(b"e"), None, None, "down"), (digest(b"f"), None, '{"a":null}', None),
        (digest(b"f"), None, None, "down"), ("elsewhere", None, None, "down")])
    assert {tuple(r) for r in files_without_fields(landed, responses).collect()} == {
        (digest(b"x"), "/a", 2, "not requested", None), (digest(b""), "/c", 1, "empty", None),
        (digest(b"d"), "/d", 1, "failed", "down"), (digest(b"e"), "/e", 1, "unusable", "down")}


@pytest.mark.parametrize("value, text, supported", [
    ("1299", "costs 1,299.00 in all", True), ("-30.50", "30.5", True), ("0.5", "5", False),
    ("1e3", "1000", True), ("1", "10", False), ('"Net  60"', "Ne t 60", True), ('"net 60"', "Net 60", False),
    ('""', "", True), ("true", "", True), ("null", "", True), ('"\\ud800"', "", False)])
def test_supported_values(value, text, supported):
    assert (not unsupported_values('{"a":%s}' % value, text)) == supported


def test_unsupported_values_with_their_paths(spark):
    rows = [("a", "two 2", '{"x":[{"y":3.10},{"y":2}],"z":"one"}', None)] * 2 + [
        ("a", None, '{"z":"two"}', None), ("b", "", "[1]", None), ("c", "", None, "down")]
    assert sorted(map(tuple, unsupported_response_values(_responses(spark, rows)).collect())) == [
        ("a", "x[].y", "3.1"), ("a", "z", "one"), ("a", "z", "two")]
