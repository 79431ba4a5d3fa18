"""Physical-plan properties: no Python worker on default backends, no file bytes in the text
join, filters and projections at the scan, and one backend call per document."""

import datetime as _dt
import os
import re

from docspark.functions.mime import SuffixRegistry
from docspark.operators.dedup import dedup_by_content, distinct_in_place
from docspark.operators.detect import detect_with_model
from docspark.plans import corpus, stages
from docspark.tables import BINARY_FILE_SCHEMA, load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_backends_stay_in_the_jvm(spark, sf001):
    suffixes = SuffixRegistry.from_dataframe(load(spark, sf001, "suffix_types"))
    fused = stages.files_to_text_fused(load(spark, sf001, "landed_files"), suffixes)
    extracted = stages.stage_info_extract(fused)
    plan = _plan(extracted)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "MapInPandas" not in plan


def test_text_join_reads_no_bytes(spark, sf001):
    df = stages.stage_text_extract_batch_job(spark, sf001)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "ingested_files" in line]
    assert scans and all("content," not in s and "content]" not in s for s in scans)


def test_corpus_reports_shuffle_no_bytes(spark, sf001):
    for job in (corpus.dedup_savings_by_folder_job, corpus.corpus_type_profile_job,
                corpus.path_rewrite_conflicts_job, corpus.content_type_mismatch_job):
        plan = _plan(job(spark, sf001))
        for line in plan.splitlines():
            if "Exchange hashpartitioning" in line:
                assert "content#" not in line.split("hashpartitioning")[1]


def _moved_columns(df) -> set:
    """Columns that any exchange, sort or sorting aggregation of the plan takes in."""
    nodes = re.findall(r"\((\d+)\) (\w+)[^\n]*\n(?:[^\n]+\n)*?Input \[\d+\]: \[([^\n]*)\]",
                       df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))
    assert nodes
    return {c.split("#")[0].strip() for _, name, columns in nodes
            if name in ("Exchange", "BroadcastExchange", "Sort", "SortAggregate", "Window") for c in columns.split(",")}


def test_distinct_contents_are_processed_where_they_are_read(spark, sf001):
    suffixes = SuffixRegistry.from_dataframe(load(spark, sf001, "suffix_types"))
    landed = load(spark, sf001, "landed_files")
    assert "content" in _moved_columns(landed.orderBy("path"))
    for df in (stages.stage_file_ingest(landed, suffixes), stages.files_to_text_fused(landed, suffixes),
               corpus.lossy_decoded_contents(landed), corpus.detect_file_type_job(spark, sf001)):
        assert not _moved_columns(df) & {"content", "text", "original", "_bytes"}


def test_conversion_lengths_join_no_bytes(spark, sf001):
    from docspark.operators.parse import conversion_lengths
    ingest = load(spark, sf001, "ingested_files")
    assert "content" not in _moved_columns(conversion_lengths(ingest, ingest))


def test_distinct_in_place_matches_the_shuffled_form(spark, tmp_path):
    rows = [(f"p/{i % 30:02}", _dt.datetime(2024, 1, 1 + i % 3), i % 7, bytearray(b"x" * (i % 7))) for i in range(90)]
    rows += [("p/long", _dt.datetime(2024, 1, 1), 9, None)] * 3 + [(None, None, None, bytearray(b"y"))] * 2
    table = str(tmp_path / "files")
    spark.createDataFrame(rows, BINARY_FILE_SCHEMA).repartition(5).write.parquet(table)
    files = spark.read.parquet(table)
    columns = ["content_hash", "path", "modificationTime", "length", "content"]
    expected = sorted(map(repr, dedup_by_content(files).select(*columns).collect()))
    for options in ({}, {"max_extra_copies": 3}):
        assert sorted(map(repr, distinct_in_place(files, **options).select(*columns).collect())) == expected


def test_model_called_once_per_document(spark, sf001, tmp_path):
    calls_dir = str(tmp_path)

    class CountingModel:
        def __init__(self):
            self.log = open(os.path.join(calls_dir, f"calls-{os.getpid()}-{id(self)}"), "a")

        def predict(self, contents):
            for _ in contents:
                self.log.write("x")
            self.log.flush()
            return [("text/plain", "txt") for _ in contents]

    files = load(spark, sf001, "landed_files").select("path", "modificationTime", "length",
                                                      "content")
    from docspark.operators.dedup import dedup_by_content
    distinct = dedup_by_content(files)
    n = distinct.count()
    detect_with_model(distinct, CountingModel).write.format("noop").mode("overwrite").save()
    calls = sum(len(open(os.path.join(calls_dir, f)).read()) for f in os.listdir(calls_dir))
    assert calls == n
