"""Streaming ingest over files the test writes, with a restart between two arrival waves."""

import hashlib
import os
import tempfile

import pytest

from docspark.functions.mime import ConverterRegistry, Route, SuffixEntry, SuffixRegistry
from docspark.sources.tables import run_to_completion, table_stream_sink
from docspark.streaming.ingest import file_ingest_stream
from docspark.streaming.pipeline import fields_summary, run_files_to_fields

SUFFIXES = SuffixRegistry([SuffixEntry("txt", "text/plain", None, None),
                           SuffixEntry("pdf", "application/pdf", None, None)])


def _write(root, rel, data, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    os.utime(path, (mtime, mtime))


def test_ingest_stream_dedups_across_restart(spark):
    base = tempfile.mkdtemp(prefix="ingest-stream-")
    root = os.path.join(base, "landing")
    old = 315532800  # 1980-01-01, older than any default file age window
    _write(root, "a/1.txt", b"alpha", 1_700_000_000)
    _write(root, "b/2.pdf", b"alpha", 1_700_000_100)
    _write(root, "c/deep/3.txt", b"%PDF-1.7\nbeta", old)

    def run():
        q = table_stream_sink(file_ingest_stream(spark, root, SUFFIXES), "ingest_test_table",
                              os.path.join(base, "table"), os.path.join(base, "ckpt"))
        run_to_completion(q)
        return spark.read.parquet(os.path.join(base, "table"))

    first = run().collect()
    _write(root, "d/4.txt", b"gamma", 1_700_000_200)
    _write(root, "resent/5.txt", b"alpha", 1_700_000_300)
    rows = run().collect()

    hashes = sorted(r.content_hash for r in rows)
    expected = sorted(hashlib.sha256(b).hexdigest() for b in (b"alpha", b"%PDF-1.7\nbeta", b"gamma"))
    assert len(first) == 2
    assert hashes == expected
    types = {r.content_hash: r.mime_type for r in rows}
    assert types[hashlib.sha256(b"%PDF-1.7\nbeta").hexdigest()] == "application/pdf"
    assert types[hashlib.sha256(b"gamma").hexdigest()] == "text/plain"


def test_ingest_stream_reads_new_files_from_a_list_made_in_tasks(spark, tmp_path):
    from docspark.sources.files import add_new_files
    root, listed = str(tmp_path / "landing"), str(tmp_path / "file_list")
    for i in range(5):
        _write(root, f"a/{i}/deep/file {i} é.txt", b"text %d" % i, 315532800 + i)
    _write(root, "top.txt", b"text 0", 1_700_000_000)
    _write(root, "a/_hidden.txt", b"hidden", 1_700_000_000)
    _write(root, "a/empty.txt", b"", 1_700_000_000)

    def run():
        stream = file_ingest_stream(spark, root, SUFFIXES, max_files_per_trigger=2, file_list=listed)
        q = (stream.writeStream.format("parquet").option("path", str(tmp_path / "table"))
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
        run_to_completion(q)
        assert all(p.numInputRows <= 2 for p in q.recentProgress)
        rows = spark.read.parquet(str(tmp_path / "table")).collect()
        return sorted(bytes(r.content) for r in rows), len(q.recentProgress)

    assert run()[0] == [b"text %d" % i for i in range(5)]
    _write(root, "a/1/deep/file 1 é.txt", b"rewritten", 1_700_000_000)
    _write(root, "b/new.txt", b"new", 315532800)
    add_new_files(spark, root, listed)
    expected = sorted([b"new", *(b"text %d" % i for i in range(5))])
    assert run()[0] == expected
    assert run()[0] == expected
    assert spark.read.parquet(listed).count() == 7


def test_files_too_long_to_read_keep_their_rows(spark):
    from docspark.operators.dedup import dedup_by_content
    from docspark.sources.files import binary_file_scan, oversize_files
    root = tempfile.mkdtemp(prefix="scan-")
    _write(root, "a/small.txt", b"x" * 10, 1_700_000_000)
    for name in ("big", "other"):
        _write(root, f"a/{name}.txt", b"y" * 100, 1_700_000_000)
    files = binary_file_scan(spark, root, max_length=50)
    assert sorted((r.length, r.content is None) for r in files.collect()) == [
        (10, False), (100, True), (100, True)]
    assert oversize_files(spark, root, max_length=50).count() == 2
    assert dedup_by_content(files).count() == 3
    plan = binary_file_scan(spark, root, max_length=50)._jdf.queryExecution().executedPlan().toString()
    assert "length" in plan and "PushedFilters" in plan


def test_text_stage_join_side_arriving_late(spark):
    import datetime as _dt
    from docspark.streaming.jobs import stage_text_extract_stream
    from docspark.tables import FILE_INGEST_SCHEMA, PARSE_RESULTS_SCHEMA
    base = tempfile.mkdtemp(prefix="late-join-")
    ingest_dir, parsed_dir = os.path.join(base, "ingest"), os.path.join(base, "parsed")
    t = _dt.datetime(2024, 1, 1)
    ingest_rows = [(f"p/{h}", t, 3, bytearray(b"abc"), t, h, "text/plain", "txt") for h in ("h1", "h2")]
    spark.createDataFrame(ingest_rows, FILE_INGEST_SCHEMA).write.mode("append").parquet(ingest_dir)
    spark.createDataFrame([("h9", '{"document":{"elements":[]}}')], PARSE_RESULTS_SCHEMA) \
        .write.mode("append").parquet(parsed_dir)

    def run():
        parsed = spark.readStream.schema(PARSE_RESULTS_SCHEMA).parquet(parsed_dir)
        ingest = spark.readStream.schema(FILE_INGEST_SCHEMA).parquet(ingest_dir)
        stage_text_extract_stream(spark, parsed, ingest, os.path.join(base, "text"),
                                  os.path.join(base, "ckpt"))
        return sorted((r.content_hash, r.text) for r in
                      spark.read.parquet(os.path.join(base, "text")).collect())

    assert run() == []
    # the parser output for h1 and h2 arrives in a later run
    spark.createDataFrame([("h1", '{"document":{"elements":[{"content":"x"}]}}'),
                           ("h2", '{"document":{"elements":"bad"}}')], PARSE_RESULTS_SCHEMA) \
        .write.mode("append").parquet(parsed_dir)
    assert run() == [("h1", "x"), ("h2", None)]
    assert run() == [("h1", "x"), ("h2", None)]


def test_all_stages_start_on_an_empty_folder(spark):
    base = tempfile.mkdtemp(prefix="empty-start-")
    root = os.path.join(base, "landing")
    os.makedirs(root)
    tables = run_files_to_fields(spark, root, base, SUFFIXES, ConverterRegistry([]))
    assert fields_summary(spark, tables["info_parse"]).count() == 0
    _write(root, "a/1.txt", b"Invoice 17", 1_700_000_000)
    tables = run_files_to_fields(spark, root, base, SUFFIXES, ConverterRegistry([]))
    for stage in ("text_extract", "info_parse"):
        assert spark.read.parquet(tables[stage]).count() == 1


def test_all_stages_list_their_folder_in_tasks(spark, tmp_path):
    root, base = str(tmp_path / "landing"), str(tmp_path / "run")
    for wave in (1, 2):
        _write(root, f"a/{wave}.txt", b"Invoice %d" % wave, 1_700_000_000)
        tables = run_files_to_fields(spark, root, base, SUFFIXES, ConverterRegistry([]))
        assert spark.read.parquet(f"{base}/tables/file_list").count() == wave
        assert spark.read.parquet(tables["info_parse"]).count() == wave


def test_scan_lists_a_folder_in_tasks(spark, tmp_path):
    from docspark.sources.files import binary_file_scan
    root = str(tmp_path / "landing")
    for i, name in enumerate(["top.txt", "a/b/c/d/e/Ünï code.txt", "a/%41 [x].txt", "_k=v/part.txt", "_no/x.txt",
                              "a/.hidden", "a/_no.txt", "a/empty.txt"]):
        _write(root, name, b"" if "empty" in name else b"%d" % i, 1_700_000_000.123 + i)
    files = binary_file_scan(spark, root)
    own = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    assert sorted(map(repr, files.collect())) == sorted(map(repr, own.collect()))
    assert files.count() == 4
    assert "binaryFile" not in files._jdf.queryExecution().executedPlan().toString()


def test_scan_of_a_sub_path_reads_bytes_only_if_used(spark, tmp_path):
    from docspark.sources.files import binary_file_scan
    root = str(tmp_path / "landing")
    for name in ("resent/a/1.txt", "resent/2.txt", "resent2/3.txt", "4.txt"):
        _write(root, name, b"x", 1_700_000_000)
    files = binary_file_scan(spark, root, "resent").select("path", "length")
    assert sorted(r.path.removeprefix(f"file:{root}/") for r in files.collect()) == ["resent/2.txt", "resent/a/1.txt"]
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" not in plan and "file_bytes" not in plan


@pytest.mark.parametrize("joins", [False, True])
def test_a_repeated_batch_adds_no_rows(spark, joins):
    base = tempfile.mkdtemp(prefix="replay-")
    root, calls = os.path.join(base, "landing"), os.path.join(base, "calls")
    os.makedirs(calls)

    def convert(mime, content):
        """Never answers twice alike, as a service may."""
        tempfile.mkstemp(dir=calls)
        return content + str(len(os.listdir(calls))).encode()

    def run():
        routes = ConverterRegistry([Route(1, "text/", "numbered")])
        return run_files_to_fields(spark, root, base, SUFFIXES, routes, {"numbered": convert}, joins=joins)

    for i in range(3):
        _write(root, f"a/{i}.txt", b"Invoice Number: %d " % i, 1_700_000_000 + i)
    run()
    _write(root, "b/late.txt", b"Invoice Number: 9 ", 1_700_000_100)
    tables = run()
    before = {s: sorted(map(repr, spark.read.parquet(t).collect())) for s, t in tables.items()}
    # As after a crash between writing a batch and recording it as done.
    repeated = 0
    for checkpoint in os.listdir(os.path.join(base, "checkpoints")):
        commits = os.path.join(base, "checkpoints", checkpoint, "commits")
        last = max((int(n) for n in os.listdir(commits) if n.isdigit()))
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
                repeated += 1
    assert repeated
    run()
    for stage, table in tables.items():
        rows = spark.read.parquet(table)
        assert sorted(map(repr, rows.collect())) == before[stage], stage
        assert rows.count() == rows.select("content_hash").distinct().count() == 4
    assert fields_summary(spark, tables["info_parse"]).where("invoice_number is not null").count() == 4
