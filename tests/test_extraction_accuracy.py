"""Held-out accuracy of the rule-based extractor: its fields against the stored responses of a
key-information model for the same documents."""

import os

from pyspark.sql import functions as F

from docspark.operators.records import document_records, response_to_record
from docspark.plans.stages import stage_info_extract
from docspark.tables import load

FIELDS = ["invoice.invoiceNumber", "invoice.invoiceDate", "invoice.purchaseOrderNumber",
          "invoice.dueDate", "invoice.amountDue.value", "invoice.amountDue.currency",
          "invoice.terms", "invoice.salesOrderNumber", "seller.name", "seller.address",
          "buyer.name", "buyer.address", "shipTo.name", "shipTo.attention", "shipTo.address",
          "lineItems", "totals.subtotal", "totals.tax", "totals.shipping", "totals.total",
          "totals.currency"]


def test_rule_based_fields_agree_with_model(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    responses = load(spark, tables, "extraction_responses")
    truth = document_records(responses).select("content_hash", F.col("record").alias("t"))
    texts = (responses.where(F.col("text").isNotNull()).dropDuplicates(["content_hash"])
             .select("content_hash", "text"))
    mine = stage_info_extract(texts).select(
        "content_hash", response_to_record(F.col("info.result")).alias("m"))
    joined = truth.join(mine, "content_hash")
    n = joined.count()
    assert n >= 100
    agree = joined.agg(*[F.avg(F.col(f"t.{f}").eqNullSafe(F.col(f"m.{f}")).cast("double"))
                         .alias(f) for f in FIELDS]).first()
    for f in FIELDS:
        assert agree[f] >= 0.9, (f, agree[f])
