"""Invoice reports against the plain-Python rules in ``invoice_rules``."""

import datetime as dt
import decimal
import math
import os
import re
from collections import defaultdict

import pytest

from docspark.plans import invoices
from tests.invoice_rules import document_records, invoice_records, load_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    tables = os.path.join(data_dir, request.param)
    docs = document_records(load_rows(tables))
    return tables, docs, invoice_records(docs)


def _set(df):
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()}


def test_line_items(spark, case):
    tables, docs, _ = case
    exp = set()
    for h, r in docs.items():
        for i, it in enumerate(r["lineItems"] or [], start=1):
            it = it or {}
            serials = it.get("serialNumbers")
            exp.add((h, r["invoiceNumber"], i, it.get("lineNumber"), it.get("manufacturerPartNumber"),
                     it.get("description"), it.get("quantityOrdered"), it.get("quantityShipped"),
                     it.get("unitPrice"), it.get("extendedPrice"),
                     None if serials is None else len(serials)))
    assert _set(invoices.invoice_line_items_job(spark, tables)) == exp


def test_totals_check(spark, case):
    tables, docs, _ = case

    def eq(a, b):
        return None if a is None or b is None else a == b
    exp = set()
    for h, r in docs.items():
        items = r["lineItems"]
        lines_sum = None if items is None else sum(
            ((it or {}).get("extendedPrice") or decimal.Decimal("0") for it in items),
            decimal.Decimal("0.00"))
        parts = (r["subtotal"], r["tax"], r["shipping"])
        total_sum = None if None in parts else sum(parts)
        exp.add((h, r["invoiceNumber"], lines_sum, r["subtotal"], r["total"],
                 eq(lines_sum, r["subtotal"]), eq(total_sum, r["total"]), eq(r["value"], r["total"])))
    assert _set(invoices.invoice_totals_check_job(spark, tables)) == exp


def test_duplicates_and_monthly(spark, case):
    tables, docs, inv = case
    groups = defaultdict(list)
    for h, r in docs.items():
        groups[(r["seller"], r["invoiceNumber"])].append(h)
    exp = {(s, n, len(v), tuple(sorted(v))) for (s, n), v in groups.items() if len(v) >= 2}
    assert _set(invoices.duplicate_invoice_numbers_job(spark, tables)) == exp
    month = defaultdict(lambda: [0, None])
    for r in inv.values():
        key = (r["invoiceDate"].strftime("%Y-%m") if r["invoiceDate"] else None, r["totals_currency"])
        month[key][0] += 1
        if r["total"] is not None:
            month[key][1] = (month[key][1] or 0) + r["total"]
    exp = {(m, c, n, t) for (m, c), (n, t) in month.items()}
    assert _set(invoices.monthly_invoice_volume_job(spark, tables)) == exp


def test_aging_and_top_sellers(spark, case):
    tables, _, inv = case
    as_of = dt.date(2026, 12, 31)
    zero = decimal.Decimal("0.00")
    aging = defaultdict(lambda: [zero] * 5)
    spend = defaultdict(lambda: [0, zero])
    for r in inv.values():
        if r["dueDate"] is not None and r["value"] is not None:
            days = (as_of - r["dueDate"]).days
            idx = 0 if days <= 0 else 1 if days <= 30 else 2 if days <= 60 else 3 if days <= 90 else 4
            aging[(r["buyer"], r["currency"])][idx] += r["value"]
        if r["currency"] == "USD" and r["seller"] is not None and r["value"] is not None:
            spend[r["seller"]][0] += 1
            spend[r["seller"]][1] += r["value"]
    assert _set(invoices.receivables_aging_job(spark, tables)) == {k + tuple(v) for k, v in aging.items()}
    by_seller = defaultdict(lambda: [zero] * 5)
    for r in inv.values():
        if r["dueDate"] is not None and r["value"] is not None:
            days = (as_of - r["dueDate"]).days
            idx = 0 if days <= 0 else 1 if days <= 30 else 2 if days <= 60 else 3 if days <= 90 else 4
            by_seller[(r["seller"], r["currency"])][idx] += r["value"]
    assert _set(invoices.aging_by_seller_job(spark, tables)) == {k + tuple(v) for k, v in by_seller.items()}
    ranked = sorted(spend.items(), key=lambda kv: (-kv[1][1], kv[0].encode("utf-8")))[:10]
    exp = [(i + 1, s, n, v) for i, (s, (n, v)) in enumerate(ranked)]
    got = sorted(tuple(r) for r in invoices.top_sellers_by_spend_job(spark, tables).collect())
    assert got == exp


def test_part_stats_and_outliers(spark, case):
    tables, docs, _ = case
    parts = defaultdict(list)
    for h, r in docs.items():
        for i, it in enumerate(r["lineItems"] or [], start=1):
            if it and it["manufacturerPartNumber"] is not None:
                parts[it["manufacturerPartNumber"]].append((h, i, it))
    exp = set()
    for p, lines in parts.items():
        qs = [it["quantityOrdered"] for _, _, it in lines if it["quantityOrdered"] is not None]
        ps = [it["unitPrice"] for _, _, it in lines if it["unitPrice"] is not None]
        exp.add((p, len(lines), len({h for h, _, _ in lines}), sum(qs) if qs else None,
                 min(ps) if ps else None, max(ps) if ps else None,
                 round(float(sum(ps) / len(ps)), 6) if ps else None))
    got = {tuple(round(x, 6) if isinstance(x, float) else x for x in r)
           for r in invoices.part_price_stats_job(spark, tables).collect()}
    assert got == exp
    outliers = set()
    for p, lines in parts.items():
        priced = [(h, i, it["unitPrice"]) for h, i, it in lines if it["unitPrice"] is not None]
        if len(priced) < 5:
            continue
        vals = sorted(v for _, _, v in priced)
        n = len(vals)
        med = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        for h, i, v in priced:
            if v > 3 * med:
                outliers.add((h, i, p, v, float(med)))
    assert _set(invoices.unit_price_outliers_job(spark, tables)) == outliers


def test_serials_backorders_names_terms(spark, case):
    tables, docs, inv = case
    serials = defaultdict(set)
    for r in inv.values():
        for it in r["lineItems"] or []:
            for s in (it or {}).get("serialNumbers") or []:
                if s is not None:
                    serials[s].add((r["seller"], r["invoiceNumber"]))
    exp = {(s, len(v), tuple(sorted({n for _, n in v}))) for s, v in serials.items() if len(v) >= 2}
    assert _set(invoices.serial_number_reuse_job(spark, tables)) == exp

    short = defaultdict(lambda: [0, 0, set()])
    for h, r in docs.items():
        for it in r["lineItems"] or []:
            if it and it["quantityOrdered"] is not None and it["quantityShipped"] is not None \
                    and it["quantityShipped"] < it["quantityOrdered"]:
                slot = short[r["seller"]]
                slot[0] += 1
                slot[1] += it["quantityOrdered"] - it["quantityShipped"]
                slot[2].add(h)
    assert _set(invoices.backordered_lines_job(spark, tables)) == {
        (s, a, b, len(c)) for s, (a, b, c) in short.items()}

    space = r"[\t\n\x0b\x0c\r \x85\xa0  -     　]"
    names = defaultdict(lambda: [set(), 0])
    for r in docs.values():
        if r["buyer"] is None:
            continue
        key = re.sub(space + "+", " ", re.sub(f"^{space}+|{space}+$", "", r["buyer"])).lower()
        names[key][0].add(r["buyer"])
        names[key][1] += 1
    exp = {(k, tuple(sorted(v)), n) for k, (v, n) in names.items() if len(v) >= 2}
    assert _set(invoices.buyer_name_variants_job(spark, tables)) == exp

    terms = set()
    for h, r in docs.items():
        t = r["terms"]
        if t is None or r["invoiceDate"] is None or r["dueDate"] is None:
            continue
        m = re.search(f"(?i)net{space}+([0-9]+)", t)
        days = int(m[1]) if m else (0 if re.sub(f"^{space}+|{space}+$", "", t).lower() == "due on receipt" else None)
        if days is None:
            continue
        expected_due = r["invoiceDate"] + dt.timedelta(days=days)
        terms.add((h, t, days, expected_due, r["dueDate"], expected_due == r["dueDate"]))
    assert _set(invoices.payment_terms_check_job(spark, tables)) == terms


def test_amount_quantiles_within_rank_error(spark, case):
    tables, _, inv = case
    groups = defaultdict(list)
    for r in inv.values():
        if r["value"] is not None:
            groups[r["currency"]].append(r["value"])
    got = {r[0]: r[1:] for r in invoices.approx_amount_quantiles_job(spark, tables).collect()}
    assert set(got) == set(groups)
    for cur, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[cur][0] == n
        for q, p in zip((0.5, 0.9, 0.99), got[cur][1:]):
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks
            # within 0.01 * n of q * n, or the nearest-rank value when no rank is that close
            assert n == 1 or any(abs(k - q * n) <= 0.01 * n or k == math.ceil(q * n - 1e-9)
                                 for k in ranks)


def test_seller_buyer_network(spark, case):
    tables, _, inv = case
    net = {}
    for r in inv.values():
        key = (r["seller"], r["buyer"], r["currency"])
        n, amount, first, last = net.get(key, (0, None, None, None))
        value = r["value"]
        amount = amount if value is None else (value if amount is None else amount + value)
        d = r["invoiceDate"]
        first = d if first is None or (d is not None and d < first) else first
        last = d if last is None or (d is not None and d > last) else last
        net[key] = (n + 1, amount, first, last)
    assert _set(invoices.seller_buyer_network_job(spark, tables)) == {k + v for k, v in net.items()}


def test_median_over_many_ranges_of_values(spark):
    import random
    import statistics
    from pyspark.sql import functions as F
    from docspark.plans.invoices import exact_median
    rng = random.Random(3)
    prices = {"one": [5], "two": [1, 900], "ties": [7, 7, 7, 8], "below zero": [-3, -40, 12],
              "spread": [rng.randrange(-500, 5000) for _ in range(400)]}
    prices["hot"] = [rng.choice([1, 2, 350, 351]) for _ in range(3000)]
    rows = spark.createDataFrame([(k, v) for k, vs in prices.items() for v in vs],
                                 "part string, price bigint").withColumn("price", F.col("price").cast("decimal(18,2)"))
    for block in (1, 10, 10_000):
        found = {r.part: (r.n, float(r._lo), float(r._hi)) for r in exact_median(rows, "part", "price", block).collect()}
        assert found == {k: (len(v), statistics.median_low(v), statistics.median_high(v)) for k, v in prices.items()}
