"""Invoice reports against plain-Python versions of the same rules."""

import decimal
import json
import os
from collections import defaultdict

import duckdb

from docspark.operators.records import document_records, invoice_records
from docspark.plans import invoices
from docspark.plans.responses import linked_document_groups


def _strict(text):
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


def _get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def _money(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None


def _text(v):
    return v if isinstance(v, str) else None


def brute_amount_due(rows):
    best = {}
    for h, result in rows:
        rec = _strict(result)
        inv = _get(rec, "invoice", "invoiceNumber")
        if inv is None:
            continue
        if h not in best or result < best[h]:
            best[h] = result
    per_invoice = {}
    for h in sorted(best):
        rec = _strict(best[h])
        key = (_text(_get(rec, "seller", "name")), _get(rec, "invoice", "invoiceNumber"))
        per_invoice.setdefault(key, rec)
    out = defaultdict(lambda: [0, decimal.Decimal("0.00")])
    for rec in per_invoice.values():
        v = _money(_get(rec, "invoice", "amountDue", "value"))
        if v is None:
            continue
        k = (_text(_get(rec, "buyer", "name")), _text(_get(rec, "invoice", "amountDue", "currency")))
        out[k][0] += 1
        out[k][1] += v
    return sorted(((k[0], k[1], n, s) for k, (n, s) in out.items()), key=repr)


def test_amount_due_by_buyer_matches_brute_force(spark, sf001):
    con = duckdb.connect()
    rows = con.sql(f"SELECT content_hash, info.result FROM "
                   f"read_parquet('{sf001}/extraction_responses.parquet')").fetchall()
    got = sorted((tuple(r) for r in invoices.amount_due_by_buyer_job(spark, sf001).collect()),
                 key=repr)
    assert got == brute_amount_due(rows)


# Responses below are made up for the test: a fenced answer, a truncated one, duplicate keys,
# repeated rows, a re-extraction with another result, and one invoice sent as two documents.
def _resp(inv, seller, buyer, value, cur="USD", extra=""):
    return json.dumps({"invoice": {"invoiceNumber": inv, "amountDue": {"currency": cur,
                       "value": value}}, "seller": {"name": seller}, "buyer": {"name": buyer}}) + extra


ODD_ROWS = [
    ("h1", _resp("A-1", "S", "B", 10.5)),
    ("h1", _resp("A-1", "S", "B", 10.5)),
    ("h1", _resp("A-1", "S", "B", 99.0).replace('"A-1"', '"A-0"')),
    ("h2", _resp("A-2", "S", "B", 5)),
    ("h3", _resp("A-2", "S", "B", 5)),
    ("h4", "```json\n" + _resp("A-4", "S", "B", 1) + "\n```"),
    ("h5", _resp("A-5", "S", "B", 2)[:-3]),
    ("h6", '{"invoice": {"invoiceNumber": "A-6", "invoiceNumber": "A-7"}}'),
    ("h7", _resp("A-8", None, None, "1,234.00")),
    ("h8", _resp("A-9", None, "b ", 3, cur=None)),
    ("h9", None),
]


def _responses_df(spark, rows):
    return spark.createDataFrame(
        [(h, f"p/{h}", {"result": r, "error": None if r else "timeout"}) for h, r in rows],
        "content_hash string, path string, info struct<result: string, error: string>")


def test_amount_due_odd_rows(spark):
    got = sorted((tuple(r) for r in invoices.amount_due_by_buyer(_responses_df(spark, ODD_ROWS))
                  .collect()), key=repr)
    assert got == brute_amount_due(ODD_ROWS)
    docs = {r.content_hash for r in document_records(_responses_df(spark, ODD_ROWS)).collect()}
    assert docs == {"h1", "h2", "h3", "h7", "h8"}
    inv = {r.content_hash for r in invoice_records(document_records(
        _responses_df(spark, ODD_ROWS))).collect()}
    assert inv == {"h1", "h2", "h7", "h8"}


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = defaultdict(list)
    for n, k in edges:
        find(n)
        by_key[k].append(n)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_linked_document_groups_brute_force(spark, sf001):
    con = duckdb.connect()
    rows = con.sql(f"SELECT content_hash, info.result FROM "
                   f"read_parquet('{sf001}/extraction_responses.parquet')").fetchall()
    best = {}
    for h, result in rows:
        rec = _strict(result)
        if _get(rec, "invoice", "invoiceNumber") is None:
            continue
        if h not in best or result < best[h]:
            best[h] = result
    edges = []
    for h, result in best.items():
        rec = _strict(result)
        edges.append((h, "I:" + str(_get(rec, "invoice", "invoiceNumber"))))
        po = _get(rec, "invoice", "purchaseOrderNumber")
        if isinstance(po, str):
            edges.append((h, "P:" + po))
        items = _get(rec, "lineItems")
        for item in items if isinstance(items, list) else []:
            serials = item.get("serialNumbers") if isinstance(item, dict) else None
            for s in serials if isinstance(serials, list) else []:
                if isinstance(s, str):
                    edges.append((h, "S:" + s))
    expected = _components(edges)
    got = {r.content_hash: (r.group_id, r.group_size)
           for r in linked_document_groups(spark.read.parquet(
               os.path.join(sf001, "extraction_responses.parquet"))).collect()}
    assert got == expected


def test_connected_components_hot_key_and_chain(spark):
    from docspark.operators.graph import connected_components
    # one key shared by many nodes, plus a long chain linked pairwise
    edges = [(f"n{i:03d}", "hot") for i in range(60)]
    edges += [(f"c{i:03d}", f"k{i}") for i in range(30)] + [(f"c{i + 1:03d}", f"k{i}") for i in range(29)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {n: c for n, (c, _) in _components(edges).items()}
    assert got == expected
