"""Parser-output and response reports against plain-Python JSON handling."""

import json
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from docspark.operators.records import DECLARED_PATHS
from docspark.plans import documents, responses


class _Dup(ValueError):
    pass


def strict(text):
    """One complete JSON value without duplicate keys, else None (None also for null text)."""
    if text is None:
        return None

    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise _Dup()
        return dict(kv)
    try:
        return ("ok", json.loads(text, object_pairs_hook=pairs))
    except ValueError:
        return None


def _rows(tables, sql):
    return duckdb.connect().sql(sql.format(t=tables)).fetchall()


def _content_text(c):
    if c is None:
        return None
    if isinstance(c, str):
        return c
    return json.dumps(c, separators=(",", ":"), sort_keys=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_output_reports(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    rows = _rows(tables, "SELECT content_hash, parsed FROM read_parquet('{t}/parse_results.parquet')")
    exp_valid, exp_elems, exp_text = {}, {}, {}
    prof = defaultdict(lambda: [0, set(), 0])
    for h, p in rows:
        parsed = strict(p)
        value = parsed[1] if parsed else None
        exp_valid[h] = (None if p is None else parsed is not None,
                        sorted(value) if parsed and isinstance(value, dict) else None)
        doc = value.get("document") if isinstance(value, dict) else None
        els = doc.get("elements") if isinstance(doc, dict) else None
        if not isinstance(els, list):
            exp_elems[h] = (None, None)
            exp_text[h] = None
            continue
        types = [e.get("type") if isinstance(e, dict) and isinstance(e.get("type"), str) else None
                 for e in els]
        exp_elems[h] = (len(els), types)
        texts = [_content_text(e.get("content")) if isinstance(e, dict) else None for e in els]
        exp_text[h] = "\n".join(t for t in texts if t is not None)
        for e, t in zip(els, types):
            slot = prof[t]
            slot[0] += 1
            slot[1].add(h)
            slot[2] += 0 if isinstance(e, dict) and e.get("content") is not None else 1
    got_valid = {r[0]: (r[1], r[2]) for r in documents.json_to_variant_job(spark, tables).collect()}
    assert got_valid == exp_valid
    got_elems = {r[0]: (r[1], r[2]) for r in documents.variant_elements_job(spark, tables).collect()}
    assert got_elems == exp_elems
    assert dict(documents.elements_to_text_job(spark, tables).collect()) == exp_text
    got_prof = {r[0]: (r[1], r[2], r[3]) for r in documents.element_type_profile_job(spark, tables).collect()}
    assert got_prof == {t: (n, len(d), z) for t, (n, d, z) in prof.items()}


def _status(result):
    if result is None:
        return "failed"
    parsed = strict(result)
    return "ok" if parsed and isinstance(parsed[1], dict) else "invalid"


def _paths(value, prefix, out):
    if isinstance(value, dict):
        for k, v in value.items():
            p = k if prefix is None else f"{prefix}.{k}"
            out.add(p)
            _paths(v, p, out)
    elif isinstance(value, list):
        for v in value:
            p = f"{prefix}[]"
            out.add(p)
            _paths(v, p, out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_response_reports(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    rows = _rows(tables, "SELECT content_hash, path, info.result, info.error, "
                         "CAST(modificationTime AS DATE) FROM read_parquet('{t}/extraction_responses.parquet')")
    exp_status = Counter((h, p, _status(r), e) for h, p, r, e, _ in rows)
    got_status = Counter(tuple(r) for r in responses.extraction_error_capture_job(spark, tables).collect())
    assert got_status == exp_status

    per_day = defaultdict(lambda: [0, 0, 0, 0, set()])
    for h, _, r, _, day in rows:
        slot = per_day[day]
        slot[0] += 1
        slot[("failed", "invalid", "ok").index(_status(r)) + 1] += 1
        slot[4].add(h)
    exp_days = {d: (a, b, c, e, len(s)) for d, (a, b, c, e, s) in per_day.items()}
    got_days = {r[0]: tuple(r[1:]) for r in responses.extraction_failure_report_job(spark, tables).collect()}
    assert got_days == exp_days

    occ = Counter()
    for _, _, r, _, _ in rows:
        parsed = strict(r)
        if parsed and isinstance(parsed[1], dict):
            found = set()
            _paths(parsed[1], None, found)
            occ.update(found)
    got = {r[0]: r[1] for r in responses.infer_response_schema_job(spark, tables).collect()}
    assert got == dict(occ)
    drift = {r[0]: r[1] for r in responses.schema_drift_report_job(spark, tables).collect()}
    assert drift == {p: n for p, n in occ.items() if p not in DECLARED_PATHS}
