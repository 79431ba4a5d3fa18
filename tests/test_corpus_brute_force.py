"""Corpus reports over the real tables against plain-Python versions of their rules."""

import hashlib
import os

import duckdb
import pytest

from docspark.operators.detect import SignatureModel
from docspark.plans import corpus


def _rows(tables, sql):
    con = duckdb.connect()
    return con.sql(sql.format(t=tables)).fetchall()


def _suffix_table(tables):
    return {s: (m, e, a) for s, m, e, a in _rows(
        tables, "SELECT suffix, mime_type, encoding, alias_of "
                "FROM read_parquet('{t}/suffix_types.parquet')")}


def py_mime(path, table):
    """The suffix rules as plain Python: aliases, one encoding, then the type."""
    def key(s):
        if s is None:
            return None
        return s if s in table else (s.lower() if s.lower() in table else None)

    def parts_of(name):
        return name.lstrip(".").split(".")

    parts = parts_of(path.rsplit("/", 1)[-1])
    seen = set()
    while len(parts) >= 2:
        k = key(parts[-1])
        if k is None or table[k][2] is None or k in seen:
            break
        seen.add(k)
        parts = parts[:-1] + table[k][2].split(".")
    suffix = parts[-1] if len(parts) >= 2 else None
    k = key(suffix)
    if k is not None and table[k][1] is not None:
        suffix = parts[-2] if len(parts) >= 3 else None
        k = key(suffix)
    return table[k][0] if k is not None and table[k][0] is not None else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mime_from_filename(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    table = _suffix_table(tables)
    got = dict(corpus.mime_from_filename_job(spark, tables).collect())
    paths = [r[0] for r in _rows(tables, "SELECT DISTINCT path FROM read_parquet('{t}/landed_files.parquet')")]
    assert got == {p: py_mime(p, table) for p in paths}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_and_signature_types(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    contents = {hashlib.sha256(bytes(c)).hexdigest(): bytes(c) for (c,) in _rows(
        tables, "SELECT DISTINCT content FROM read_parquet('{t}/landed_files.parquet')")}
    decoded = dict(corpus.lossy_utf8_decode_job(spark, tables).collect())
    assert decoded == {h: b.decode("utf-8", "replace") for h, b in contents.items()}
    typed = {r[0]: (r[1], r[2]) for r in corpus.detect_type_by_signature_job(spark, tables).collect()}
    assert typed == {h: SignatureModel.classify(b) for h, b in contents.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invalid_utf8_and_mismatch(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    table = _suffix_table(tables)
    pairs = {(p, bytes(c)) for p, c in _rows(
        tables, "SELECT DISTINCT path, content FROM read_parquet('{t}/landed_files.parquet')")}
    exp_bad, exp_mis = set(), set()
    for p, b in pairs:
        h = hashlib.sha256(b).hexdigest()
        name_type = py_mime(p, table)
        try:
            b.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        if name_type and name_type.startswith("text/") and not valid:
            n = b.decode("utf-8", "replace").count("�") - b.decode("utf-8", "ignore").count("�")
            exp_bad.add((p, h, n))
        content_type = SignatureModel.classify(b)[0]
        if name_type and content_type and name_type != content_type:
            exp_mis.add((p, h, name_type, content_type))
    assert {tuple(r) for r in corpus.invalid_utf8_files_job(spark, tables).collect()} == exp_bad
    assert {tuple(r) for r in corpus.content_type_mismatch_job(spark, tables).collect()} == exp_mis


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalized_text_duplicates(spark, data_dir, scale):
    from tests.test_functions import _py_normalize
    tables = os.path.join(data_dir, scale)
    groups = {}
    for (c,) in _rows(tables, "SELECT DISTINCT content FROM read_parquet('{t}/landed_files.parquet')"):
        b = bytes(c)
        if SignatureModel.classify(b)[0] != "text/plain":
            continue
        norm = _py_normalize(b.decode("utf-8", "replace"))
        key = hashlib.sha256(norm.encode("utf-8")).hexdigest()
        groups.setdefault(key, set()).add(hashlib.sha256(b).hexdigest())
    expected = {(k, len(v), tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r[0], r[1], tuple(r[2])) for r in corpus.normalized_text_duplicates_job(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    exact = {}
    prefix = "file:/data/landing/invoices/"
    for p, c in _rows(tables, "SELECT path, content FROM read_parquet('{t}/landed_files.parquet')"):
        folder = p[len(prefix):].split("/", 1)[0] if p.startswith(prefix) else None
        slot = exact.setdefault(folder, [0, set()])
        slot[0] += 1
        slot[1].add(hashlib.sha256(bytes(c)).digest())
    got = {r[0]: (r[1], r[2]) for r in corpus.approx_distinct_contents_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for folder, (files, contents) in exact.items():
        assert got[folder][0] == files
        assert abs(got[folder][1] - len(contents)) <= 0.05 * len(contents)


def test_mime_from_filename_random_names(spark, data_dir):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from docspark.functions.mime import SuffixEntry, SuffixRegistry
    tables = os.path.join(data_dir, "sf0.01")
    table = _suffix_table(tables)
    registry = SuffixRegistry([SuffixEntry(k, *v) for k, v in table.items()])
    pieces = st.sampled_from(sorted(table) + [k.upper() for k in table] + ["", "x", "tar", "Gz"])
    names = st.builds(lambda dots, parts: "." * dots + ".".join(parts),
                      st.integers(0, 2), st.lists(pieces, min_size=1, max_size=4))

    @settings(max_examples=10, deadline=None)
    @given(st.lists(names, min_size=1, max_size=40))
    def check(batch):
        paths = [f"dir/{n}" for n in batch]
        df = spark.createDataFrame([(p,) for p in paths], "p string")
        got = [r[0] for r in df.select(registry.mime_type("p")).collect()]
        assert got == [py_mime(p, table) for p in paths]

    check()
