"""Exact reports compared with their check SQL in DuckDB over the same tables."""

import os

import pytest

from docspark.plans import corpus, documents, responses, stages
from tests.compare import duckdb_rows, duckdb_views, spark_rows

CASES = [
    (corpus.content_hash_job, corpus.CONTENT_HASHES_SQL),
    (corpus.path_extension_job, corpus.PATH_EXTENSIONS_SQL),
    (corpus.dedup_by_content_job, corpus.DEDUP_BY_CONTENT_SQL),
    (corpus.dedup_savings_by_folder_job, corpus.DEDUP_SAVINGS_BY_FOLDER_SQL),
    (corpus.corpus_type_profile_job, corpus.CORPUS_TYPE_PROFILE_SQL),
    (corpus.out_of_range_file_times_job, corpus.OUT_OF_RANGE_FILE_TIMES_SQL),
    (corpus.skipped_file_report_job, corpus.SKIPPED_FILE_REPORT_SQL),
    (corpus.path_rewrite_conflicts_job, corpus.PATH_REWRITE_CONFLICTS_SQL),
    (corpus.late_arrival_report_job, corpus.LATE_ARRIVALS_SQL),
    (stages.provenance_projection_job, stages.PROVENANCE_PROJECTION_SQL),
    (stages.processing_timestamp_job, stages.PROCESSING_TIMESTAMP_SQL),
    (stages.mime_prefix_match_job, stages.MIME_PREFIX_MATCH_SQL),
    (stages.conditional_content_job, stages.CONDITIONAL_CONTENT_SQL),
    (responses.struct_pack_flatten_job, responses.STRUCT_PACK_FLATTEN_SQL),
    (responses.document_text_stats_job, responses.DOCUMENT_TEXT_STATS_SQL),
    (responses.text_term_search_job, responses.TEXT_TERM_SEARCH_SQL),
    (documents.join_parsed_provenance_job, documents.JOIN_PARSED_PROVENANCE_SQL),
    (documents.concat_pages_job, documents.CONCAT_PAGES_SQL),
    (documents.extract_page_text_job, documents.EXTRACT_PAGE_TEXT_SQL),
    (documents.normalize_lines_job, documents.NORMALIZE_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, data_dir, scale, job, sql):
    tables = os.path.join(data_dir, scale)
    df = job(spark, tables)
    con = duckdb_views(tables)
    assert spark_rows(df) == duckdb_rows(con, sql, df.columns)
