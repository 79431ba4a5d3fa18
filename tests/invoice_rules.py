"""Plain-Python versions of the invoice record rules, for checking the Spark reports."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import duckdb

CENT = decimal.Decimal("0.01")


def strict(text):
    if text is None:
        return None

    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(kv)
    try:
        return json.loads(text, object_pairs_hook=pairs, parse_float=decimal.Decimal)
    except ValueError:
        return None


def as_string(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return json.dumps(v, separators=(",", ":"), sort_keys=True)


def as_money(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v).quantize(CENT, decimal.ROUND_HALF_UP)
    if isinstance(v, str):
        try:
            return decimal.Decimal(v.strip()).quantize(CENT, decimal.ROUND_HALF_UP)
        except decimal.InvalidOperation:
            return None
    return None


def as_int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def as_date(v):
    if isinstance(v, str):
        m = re.fullmatch(r"\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*", v)
        if m:
            try:
                return dt.date(int(m[1]), int(m[2]), int(m[3]))
            except ValueError:
                return None
    return None


def as_strings(v):
    if not isinstance(v, list):
        return None
    return [as_string(x) for x in v]


def obj(v):
    return v if isinstance(v, dict) else {}


def is_obj(v):
    return isinstance(v, dict)


def record(text):
    """The declared invoice record as a dict of typed values, or None."""
    v = strict(text)
    if not isinstance(v, dict):
        return None
    inv, amt = obj(v.get("invoice")), obj(obj(v.get("invoice")).get("amountDue"))
    items = v.get("lineItems")
    lines = None
    if isinstance(items, list):
        lines = []
        for it in items:
            if not isinstance(it, dict):
                lines.append(None)
                continue
            lines.append({
                "lineNumber": as_string(it.get("lineNumber")),
                "manufacturerPartNumber": as_string(it.get("manufacturerPartNumber")),
                "description": as_string(it.get("description")),
                "quantityOrdered": as_int(it.get("quantityOrdered")),
                "quantityShipped": as_int(it.get("quantityShipped")),
                "unitPrice": as_money(it.get("unitPrice")),
                "extendedPrice": as_money(it.get("extendedPrice")),
                "serialNumbers": as_strings(it.get("serialNumbers"))})
    tot = obj(v.get("totals"))
    return {
        "invoiceNumber": as_string(inv.get("invoiceNumber")),
        "invoiceDate": as_date(inv.get("invoiceDate")),
        "purchaseOrderNumber": as_string(inv.get("purchaseOrderNumber")),
        "currency": as_string(amt.get("currency")) if is_obj(inv.get("amountDue")) else None,
        "value": as_money(amt.get("value")),
        "terms": as_string(inv.get("terms")),
        "dueDate": as_date(inv.get("dueDate")),
        "seller": as_string(obj(v.get("seller")).get("name")),
        "buyer": as_string(obj(v.get("buyer")).get("name")),
        "lineItems": lines,
        "subtotal": as_money(tot.get("subtotal")), "tax": as_money(tot.get("tax")),
        "shipping": as_money(tot.get("shipping")), "total": as_money(tot.get("total")),
        "totals_currency": as_string(tot.get("currency")),
    }


def load_rows(tables):
    return duckdb.connect().sql(
        f"SELECT content_hash, info.result FROM read_parquet('{tables}/extraction_responses.parquet')"
    ).fetchall()


def document_records(rows):
    best = {}
    for h, result in rows:
        rec = record(result)
        if rec is None or rec["invoiceNumber"] is None:
            continue
        if h not in best or result < best[h]:
            best[h] = result
    return {h: record(r) for h, r in best.items()}


def invoice_records(docs):
    chosen = {}
    for h in sorted(docs):
        key = (docs[h]["seller"], docs[h]["invoiceNumber"])
        chosen.setdefault(key, h)
    return {h: docs[h] for h in chosen.values()}
