"""Running aggregates maintained by streams: per-day file arrivals and amount due per buyer.

Both write what each micro-batch changed, tagged with the batch id, to a results folder
(``foreachBatch``): arrivals the new value of a group, of which the latest counts, and amounts due
the difference, which adds up. A batch replayed after a failure writes the same rows again under
the same id, which reading tolerates, so results are exactly-once in effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docspark.functions.jsonvariant import parse_json_strict
from docspark.functions.timestamps import utc_day
from docspark.operators.records import prune_record, response_to_record
from docspark.plans.invoices import MONEY, amount_due_from_records

# Record fields that decide which document stands for an invoice, and what its buyer owes.
RECORD_FIELDS = ["seller.name", "invoice.invoiceNumber", "invoice.amountDue", "buyer.name"]
CHOICES_SCHEMA = (
    "content_hash string, record struct<seller: struct<name: string>, invoice: struct<invoiceNumber: string, "
    "amountDue: struct<currency: string, value: decimal(18,2)>>, buyer: struct<name: string>>, batch_id bigint"
)
CHANGES_SCHEMA = f"buyer_name string, currency string, invoices bigint, amount_due {MONEY}, batch_id bigint"


def daily_arrivals(files: DataFrame) -> DataFrame:
    """Files and bytes per UTC day of file time. No watermark: a file dated decades before the
    others still counts in its own day. State is one row per day."""
    return (files.groupBy(utc_day("modificationTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def _versioned_writer(results_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(results_path)
    return write


def run_update_stream(aggregated: DataFrame, results_path: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending changed groups per batch."""
    return (aggregated.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_versioned_writer(results_path))
            .trigger(availableNow=True).start())


def latest_versions(spark: SparkSession, results_path: str, keys: list[str],
                    values: list[str]) -> DataFrame:
    """Current value of each group: its row from the largest batch id."""
    df = spark.read.parquet(results_path)
    latest = F.max_by(F.struct(*values), "batch_id")
    return df.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                                                      for v in values])


def document_choice(responses: DataFrame) -> DataFrame:
    """Streaming choice of one response per document: the smallest result text among rows
    whose record has an invoice number. State is one row per document; a later, smaller result
    replaces the choice and is emitted as an update."""
    cand = (responses.select("content_hash", F.col("info.result").cast("string").alias("result"))
            .where(F.try_variant_get(parse_json_strict("result"), "$.invoice.invoiceNumber",
                                     "string").isNotNull()))
    return cand.groupBy("content_hash").agg(F.min("result").alias("result"))


def _same_invoice() -> Column:
    return (F.col("record.seller.name").eqNullSafe(F.col("_seller"))
            & (F.col("record.invoice.invoiceNumber") == F.col("_number")))


def changed_amounts(choices: DataFrame, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` changed in the amounts due per buyer and currency.

    ``choices`` holds a document's chosen record once for each batch that touched it. Only invoices
    that a document of this batch belongs to, or belonged to, can have changed, so only their
    documents are grouped: once as they were before the batch, once as they are after it.
    """
    seen = choices.where(F.col("batch_id") <= batch_id)
    arrived = seen.where(F.col("batch_id") == batch_id).select("content_hash").distinct()
    touched = (seen.join(arrived, "content_hash", "left_semi")
               .select(F.col("record.seller.name").alias("_seller"),
                       F.col("record.invoice.invoiceNumber").alias("_number")).distinct())
    members = seen.join(touched, _same_invoice(), "left_semi").select("content_hash").distinct()
    earlier = F.when(F.col("batch_id") < batch_id, F.col("batch_id"))
    versions = (seen.join(members, "content_hash", "left_semi").groupBy("content_hash")
                .agg(F.max_by("record", earlier).alias("before"), F.max_by("record", "batch_id").alias("after")))

    def due(version: str, sign: int) -> DataFrame:
        records = versions.select("content_hash", F.col(version).alias("record"))
        return (amount_due_from_records(records.join(touched, _same_invoice(), "left_semi"))
                .select("buyer_name", "currency", (F.col("invoices") * sign).alias("invoices"),
                        (F.col("amount_due") * sign).alias("amount_due")))

    return _summed(due("after", 1).unionByName(due("before", -1))).where("invoices <> 0 or amount_due <> 0")


def _summed(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("buyer_name", "currency").agg(
        F.sum("invoices").alias("invoices"), F.sum("amount_due").cast(MONEY).alias("amount_due"))


def run_amounts_due(responses: DataFrame, choices_path: str, changes_path: str,
                    checkpoint: str) -> StreamingQuery:
    """Keep the amounts due per buyer current while responses arrive.

    Each micro-batch parses only the documents whose choice it touched, appends the few record
    fields that the report needs to the choices table, and appends the resulting change of each
    buyer's amount to the changes table, which ``amounts_due`` adds up. A later response that changes
    a document's record, its invoice or its buyer takes the old amount back. A replayed batch finds
    the same earlier choices and appends the same rows again, which reading ignores.
    """
    spark = responses.sparkSession
    for path, schema in ((choices_path, CHOICES_SCHEMA), (changes_path, CHANGES_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        session, number = batch.sparkSession, F.lit(batch_id).cast("bigint").alias("batch_id")
        record = prune_record(response_to_record("result"), RECORD_FIELDS)
        batch.select("content_hash", record.alias("record"), number).write.mode("append").parquet(choices_path)
        choices = session.read.schema(CHOICES_SCHEMA).parquet(choices_path)
        changed_amounts(choices, batch_id).select("*", number).write.mode("append").parquet(changes_path)

    return (document_choice(responses).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def amounts_due(spark: SparkSession, changes_path: str) -> DataFrame:
    """Invoices and amount due per buyer and currency after all batches so far."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(changes_path).distinct()
    return _summed(changes).where("invoices > 0")
