"""All six stages run incrementally from a folder of files to typed invoice fields.

Each step is a checkpointed ``availableNow`` query that appends to Parquet stage tables and reads
its inputs from the tables before it, so a second run handles only new files. All tables are written
by Spark's own file sink, which records the files of every finished batch: a batch that runs again
after a crash adds nothing, and a half-written one is never read. Conversion, parsing and flattening
run together over the ingest stream into one table that holds the columns of all three, so the
stages need no stream-stream joins and keep no join state; the join-aligned form remains available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docspark.functions.mime import ConverterRegistry, SuffixRegistry
from docspark.operators.records import INVOICE_DDL
from docspark.plans.stages import (processed_documents, stage_file_convert, stage_file_parse,
                                   stage_info_extract, stage_info_parse, stage_text_extract)
from docspark.sources.tables import run_to_completion, table_stream_read
from docspark.streaming.ingest import file_ingest_stream
from docspark.tables import FILE_CONVERT_SCHEMA, FILE_INGEST_SCHEMA, TEXT_EXTRACT_SCHEMA

STAGES = ("file_ingest", "file_convert", "file_parse", "text_extract", "info_extract",
          "info_parse")


def _append(df: DataFrame, location: str, checkpoint: str) -> None:
    q = (df.writeStream.format("parquet").option("path", location)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    run_to_completion(q)


def run_files_to_fields(spark: SparkSession, root: str, base: str, suffixes: SuffixRegistry,
                        registry: ConverterRegistry, converters=None, extractor=None,
                        joins: bool = False, **parsing) -> dict:
    """Run the six stages once over whatever is new below ``root``; stage tables and
    checkpoints live under ``base``. Returns the stage table locations. ``parsing`` holds options of
    ``route_parser``.

    By default conversion, parsing and flattening run in one query (see ``processed_documents``),
    and their three stages share one location. ``joins=True`` runs them as three queries
    aligned by stream-stream joins on the content hash, as separately scheduled stages would;
    without a watermark that join state keeps every ingested row, file bytes included.
    """
    shared = {s: "documents" for s in ("file_convert", "file_parse", "text_extract")} if not joins else {}
    loc = {s: f"{base}/tables/{shared.get(s, s)}" for s in STAGES}

    def append(name: str, rows: DataFrame) -> None:
        _append(rows, loc[name], f"{base}/checkpoints/{shared.get(name, name)}")

    def ingest() -> DataFrame:
        return table_stream_read(spark, loc["file_ingest"], FILE_INGEST_SCHEMA)

    append("file_ingest", file_ingest_stream(spark, root, suffixes, file_list=f"{base}/tables/file_list"))
    if joins:
        append("file_convert", stage_file_convert(ingest(), registry, converters))
        converted = table_stream_read(spark, loc["file_convert"], FILE_CONVERT_SCHEMA)
        append("file_parse", stage_file_parse(ingest(), converted, keep_errors=True, **parsing))
        parsed = table_stream_read(spark, loc["file_parse"], "content_hash string, parsed variant, error string")
        append("text_extract", stage_text_extract(parsed, ingest()))
    else:
        append("file_convert", processed_documents(ingest(), registry, converters, **parsing))

    extracted = stage_info_extract(table_stream_read(spark, loc["text_extract"], TEXT_EXTRACT_SCHEMA), extractor)
    append("info_extract", extracted)
    append("info_parse", stage_info_parse(table_stream_read(spark, loc["info_extract"], extracted.schema)))
    return loc


def fields_summary(spark: SparkSession, info_parse_location: str) -> DataFrame:
    """Flat view of the typed fields: one row per document, none before the first file."""
    record = StructType.fromDDL(f"record {INVOICE_DDL}")["record"].dataType
    schema = StructType.fromDDL("content_hash string, path string")
    df = spark.read.schema(StructType(schema.fields + record.fields)).parquet(info_parse_location)
    return df.select("content_hash", "path",
                     F.col("invoice.invoiceNumber").alias("invoice_number"),
                     F.col("invoice.invoiceDate").alias("invoice_date"),
                     F.col("seller.name").alias("seller_name"),
                     F.col("buyer.name").alias("buyer_name"),
                     F.col("invoice.amountDue.currency").alias("currency"),
                     F.col("invoice.amountDue.value").alias("amount_due"),
                     F.when(F.col("lineItems").isNotNull(), F.size("lineItems"))
                     .alias("line_items"))
