"""Streaming jobs that read the stage tables directly as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docspark.functions.mime import ConverterRegistry
from docspark.plans.stages import stage_file_convert, stage_text_extract
from docspark.session import scratch_path
from docspark.sources.tables import run_to_completion, table_stream_read, table_stream_sink
from docspark.tables import FILE_INGEST_SCHEMA, PARSE_RESULTS_SCHEMA, load, stream_source_path


def stage_file_convert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion stage run as a stream over the ingest table into the file_convert table."""
    ingest = table_stream_read(spark, stream_source_path(tables_dir, "ingested_files"),
                               FILE_INGEST_SCHEMA)
    routes = ConverterRegistry.from_dataframe(load(spark, tables_dir, "converter_routes"))
    base = scratch_path(spark, "file_convert")
    table = "file_convert_" + base[-12:]
    run_to_completion(table_stream_sink(stage_file_convert(ingest, routes), table,
                                        f"{base}/table", f"{base}/checkpoint"))
    return spark.table(table)


def stage_text_extract_stream(spark: SparkSession, parsed: DataFrame, ingest: DataFrame,
                              location: str, checkpoint: str) -> None:
    """Append the text stage for whatever is new in both streams. The ingest stream is cut to
    its lineage columns before the join, so neither the join state nor the scan holds bytes."""
    lineage = ingest.select("content_hash", "modificationTime", "length", "path")
    q = (stage_text_extract(parsed, lineage).writeStream.format("parquet")
         .option("path", location).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_completion(q)


def stage_text_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text stage run as a stream over the parser output and ingest tables."""
    parsed = spark.readStream.schema(PARSE_RESULTS_SCHEMA).parquet(
        stream_source_path(tables_dir, "parse_results"))
    ingest = spark.readStream.schema(FILE_INGEST_SCHEMA).parquet(
        stream_source_path(tables_dir, "ingested_files"))
    base = scratch_path(spark, "text_extract")
    stage_text_extract_stream(spark, parsed, ingest, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")
