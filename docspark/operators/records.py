"""Typed invoice records from extraction responses, chosen once per document and per invoice.

Responses are JSON text meant to follow the invoice record below. A response is read with the
declared schema: a missing or mistyped field becomes null on its own, and text that is not one
complete JSON value (truncated, fenced, duplicate keys) gives a null record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docspark.functions.jsonvariant import parse_json_strict

# The declared invoice record (field names as the extraction model emits them).
INVOICE_DDL = (
    "struct<"
    "invoice: struct<invoiceNumber: string, invoiceDate: date, purchaseOrderNumber: string, "
    "salesOrderNumber: string, amountDue: struct<currency: string, value: decimal(18,2)>, "
    "terms: string, dueDate: date>, "
    "seller: struct<name: string, address: array<string>>, "
    "buyer: struct<name: string, address: array<string>>, "
    "shipTo: struct<name: string, attention: string, address: array<string>>, "
    "lineItems: array<struct<lineNumber: string, manufacturerPartNumber: string, "
    "description: string, quantityOrdered: bigint, quantityShipped: bigint, "
    "unitPrice: decimal(18,2), extendedPrice: decimal(18,2), serialNumbers: array<string>>>, "
    "totals: struct<subtotal: decimal(18,2), tax: decimal(18,2), shipping: decimal(18,2), "
    "total: decimal(18,2), currency: string>"
    ">"
)

# Every field path of the declared record, parents included ('[]' steps into an array).
DECLARED_PATHS = (
    "invoice", "invoice.invoiceNumber", "invoice.invoiceDate", "invoice.purchaseOrderNumber",
    "invoice.salesOrderNumber", "invoice.amountDue", "invoice.amountDue.currency",
    "invoice.amountDue.value", "invoice.terms", "invoice.dueDate",
    "seller", "seller.name", "seller.address", "seller.address[]",
    "buyer", "buyer.name", "buyer.address", "buyer.address[]",
    "shipTo", "shipTo.name", "shipTo.attention", "shipTo.address", "shipTo.address[]",
    "lineItems", "lineItems[]", "lineItems[].lineNumber", "lineItems[].manufacturerPartNumber",
    "lineItems[].description", "lineItems[].quantityOrdered", "lineItems[].quantityShipped",
    "lineItems[].unitPrice", "lineItems[].extendedPrice", "lineItems[].serialNumbers",
    "lineItems[].serialNumbers[]",
    "totals", "totals.subtotal", "totals.tax", "totals.shipping", "totals.total",
    "totals.currency",
)


def response_to_record(result: Column | str, ddl: str = INVOICE_DDL) -> Column:
    """Parse response text into the declared struct; null when the text is not one JSON value."""
    r = F.col(result) if isinstance(result, str) else result
    return F.try_variant_get(parse_json_strict(r), "$", ddl)


def response_to_columns(responses: DataFrame, ddl: str = INVOICE_DDL, prefix: str = "",
                        keep_errors: bool = False) -> DataFrame:
    """``content_hash``, ``path`` and the record's fields as top-level columns (the info_parse
    stage). ``keep_errors`` keeps the extraction error next to the fields."""
    from docspark.functions.structs import flatten_struct
    keep = ["content_hash", "path"] + (["error"] if keep_errors else [])
    df = responses.select("content_hash", "path", F.col("info.error").alias("error"),
                          response_to_record(F.col("info.result").cast("string"), ddl)
                          .alias("_record"))
    return flatten_struct(df, "_record", keep=keep, prefix=prefix)


def document_records(responses: DataFrame) -> DataFrame:
    """One record per document: ``content_hash``, ``result`` and ``record``.

    Among a document's responses whose record has an invoice number, the one with the smallest
    result text (ordinal order) is chosen, so repeated and re-extracted rows resolve the same way
    on every run. Only the invoice number is read before the choice; the winning text is parsed
    into the full record once, after the shuffle, so records never travel through it.
    """
    cand = (responses
            .select("content_hash", F.col("info.result").cast("string").alias("result"))
            .where(F.try_variant_get(parse_json_strict("result"), "$.invoice.invoiceNumber",
                                     "string").isNotNull()))
    chosen = cand.groupBy("content_hash").agg(F.min("result").alias("result"))
    return chosen.select("content_hash", "result",
                         response_to_record("result").alias("record"))


def prune_record(record: Column, paths: list[str]) -> Column:
    """A struct holding only the given dotted field paths of ``record``, nested as before, so
    ``record.buyer.name`` still reads the same value from the smaller struct."""
    tree: dict = {}
    for path in sorted(paths, key=lambda x: x.count(".")):
        node = tree
        parts = path.split(".")
        for p in parts[:-1]:
            child = node.setdefault(p, {})
            if child is None:  # an ancestor is already kept whole
                break
            node = child
        else:
            node[parts[-1]] = None

    def build(node: dict, base: Column) -> Column:
        return F.struct(*[(base[k] if sub is None else build(sub, base[k])).alias(k)
                          for k, sub in node.items()])
    return build(tree, record)


def invoice_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One record per invoice: among documents with equal seller name and invoice number (null
    names form one group), the one with the smallest ``content_hash``.

    A single aggregation keeps the smallest ``(content_hash, record)`` pair per key. It combines
    map-side, so an invoice sent many times is reduced within each task before the shuffle, and
    the records are computed and shuffled once (a semi join back to them would read, parse and
    shuffle the responses a second time). Content hashes are unique among records, so the
    comparison never reaches the record itself. ``keep`` names the record fields a report
    needs (dotted paths); only those travel through the shuffle.
    """
    record = F.col("record") if keep is None else prune_record(F.col("record"), keep)
    chosen = (records.groupBy(F.col("record.seller.name").alias("_seller"),
                              F.col("record.invoice.invoiceNumber").alias("_invoice"))
              .agg(F.min(F.struct(F.col("content_hash"), record.alias("record"))).alias("_w")))
    return chosen.select("_w.content_hash", "_w.record")


def line_items(records: DataFrame) -> DataFrame:
    """One row per element of ``lineItems`` with its 1-based ``line_index``."""
    return records.select(
        "content_hash", "record",
        F.posexplode(F.col("record.lineItems")).alias("_pos", "item")
    ).withColumn("line_index", (F.col("_pos") + 1).cast("int")).drop("_pos")
