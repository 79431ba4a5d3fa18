"""Analytics over extracted invoice records: what buyers owe, whether invoices add up, line
items, prices, serial numbers and payment terms.

Every job starts from ``document_records`` (one record per document) and, where an invoice sent
as several files must count once, from ``invoice_records``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docspark.functions.text import UNICODE_SPACE
from docspark.operators.fields import inferred_columns
from docspark.operators.records import (document_records, invoice_records, line_items,
                                       response_to_columns)
from docspark.tables import load

MONEY = "decimal(28,2)"


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "extraction_responses")


def amount_due_by_buyer(responses: DataFrame) -> DataFrame:
    """Invoices and exact amount due per buyer name and currency, each invoice counted once."""
    return amount_due_from_records(document_records(responses))


def amount_due_from_records(records: DataFrame) -> DataFrame:
    """The amount-due report from per-document records (one per ``content_hash``)."""
    inv = invoice_records(records, keep=["buyer.name", "invoice.amountDue"])
    return (inv.where(F.col("record.invoice.amountDue.value").isNotNull())
            .groupBy(F.col("record.buyer.name").alias("buyer_name"),
                     F.col("record.invoice.amountDue.currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("record.invoice.amountDue.value").cast(MONEY).alias("amount_due")))


def amount_due_by_buyer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_due_by_buyer(_responses(spark, tables_dir))


def invoice_line_items(responses: DataFrame) -> DataFrame:
    """One typed row per line item of each document's record."""
    items = line_items(document_records(responses))
    serials = F.col("item.serialNumbers")
    return items.select(
        "content_hash",
        F.col("record.invoice.invoiceNumber").alias("invoice_number"),
        "line_index",
        *[F.col(f"item.{f}").alias(f) for f in (
            "lineNumber", "manufacturerPartNumber", "description", "quantityOrdered",
            "quantityShipped", "unitPrice", "extendedPrice")],
        F.when(serials.isNotNull(), F.size(serials)).cast("int").alias("serial_count"))


def invoice_line_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_line_items(_responses(spark, tables_dir))


def invoice_totals_check(responses: DataFrame) -> DataFrame:
    """Per document: do the lines add up to the subtotal, subtotal + tax + shipping to the
    total, and the total to the amount due? A flag is null when a compared value is null."""
    docs = document_records(responses)
    lines_sum = F.aggregate(
        F.col("record.lineItems"), F.lit(0).cast(MONEY),
        lambda acc, x: (acc + F.coalesce(x["extendedPrice"], F.lit(0))).cast(MONEY))
    t = "record.totals"
    return docs.select(
        "content_hash",
        F.col("record.invoice.invoiceNumber").alias("invoice_number"),
        lines_sum.alias("lines_sum"),
        F.col(f"{t}.subtotal").alias("subtotal"),
        F.col(f"{t}.total").alias("total"),
        (lines_sum == F.col(f"{t}.subtotal")).alias("lines_match"),
        ((F.col(f"{t}.subtotal") + F.col(f"{t}.tax") + F.col(f"{t}.shipping"))
         == F.col(f"{t}.total")).alias("total_match"),
        (F.col("record.invoice.amountDue.value") == F.col(f"{t}.total")).alias("due_match"))


def invoice_totals_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_totals_check(_responses(spark, tables_dir))


def duplicate_invoice_numbers(responses: DataFrame) -> DataFrame:
    """(seller, invoice number) pairs that arrived as two or more distinct documents."""
    docs = document_records(responses)
    return (docs.groupBy(F.col("record.seller.name").alias("seller_name"),
                         F.col("record.invoice.invoiceNumber").alias("invoice_number"))
            .agg(F.count_distinct("content_hash").alias("documents"),
                 F.array_sort(F.collect_set("content_hash")).alias("content_hashes"))
            .where(F.col("documents") >= 2))


def duplicate_invoice_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_invoice_numbers(_responses(spark, tables_dir))


def monthly_invoice_volume(responses: DataFrame) -> DataFrame:
    """Invoices and summed totals per invoice month ('YYYY-MM') and totals currency."""
    inv = invoice_records(document_records(responses),
                          keep=["invoice.invoiceDate", "totals.currency", "totals.total"])
    return (inv.groupBy(F.date_format("record.invoice.invoiceDate", "yyyy-MM").alias("month"),
                        F.col("record.totals.currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("record.totals.total").cast(MONEY).alias("total_amount")))


def monthly_invoice_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_invoice_volume(_responses(spark, tables_dir))


AGING_BUCKETS = (  # (column, lowest days past due, highest days past due)
    ("not_due", None, 0), ("d1_30", 1, 30), ("d31_60", 31, 60), ("d61_90", 61, 90),
    ("over_90", 91, None))


def receivables_aging(responses: DataFrame, as_of: dt.date | str = "2026-12-31",
                      party: str = "buyer") -> DataFrame:
    """Each buyer's (or, with ``party="seller"``, each seller's) amounts due per currency,
    bucketed by days past the due date on ``as_of``."""
    inv = (invoice_records(document_records(responses),
                           keep=[f"{party}.name", "invoice.dueDate", "invoice.amountDue"])
           .where(F.col("record.invoice.dueDate").isNotNull()
                  & F.col("record.invoice.amountDue.value").isNotNull())
           .withColumn("_days", F.datediff(F.lit(str(as_of)).cast("date"),
                                           F.col("record.invoice.dueDate"))))
    value = F.col("record.invoice.amountDue.value")
    aggs = []
    for name, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_days") >= lo)
        if hi is not None:
            cond = cond & (F.col("_days") <= hi)
        aggs.append(F.sum(F.when(cond, value).otherwise(F.lit(0))).cast(MONEY).alias(name))
    return (inv.groupBy(F.col(f"record.{party}.name").alias(f"{party}_name"),
                        F.col("record.invoice.amountDue.currency").alias("currency"))
            .agg(*aggs))


def receivables_aging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receivables_aging(_responses(spark, tables_dir))


def aging_by_seller_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts due per seller and currency by days past due: the supplier-side view of
    receivables aging."""
    return receivables_aging(_responses(spark, tables_dir), party="seller")


def top_sellers_by_spend(responses: DataFrame, n: int = 10, currency: str = "USD") -> DataFrame:
    """The ``n`` sellers with the largest invoiced amount in ``currency``; ties by name.

    The ordering plus limit is a top-k: each task keeps its best ``n`` before one small merge.
    """
    inv = invoice_records(document_records(responses),
                          keep=["seller.name", "invoice.amountDue"])
    spend = (inv.where((F.col("record.invoice.amountDue.currency") == currency)
                       & F.col("record.seller.name").isNotNull()
                       & F.col("record.invoice.amountDue.value").isNotNull())
             .groupBy(F.col("record.seller.name").alias("seller_name"))
             .agg(F.count(F.lit(1)).alias("invoices"),
                  F.sum("record.invoice.amountDue.value").cast(MONEY).alias("spend")))
    top = spend.orderBy(F.col("spend").desc(), F.col("seller_name").asc()).limit(n)
    w = Window.orderBy(F.col("spend").desc(), F.col("seller_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "seller_name", "invoices", "spend")


def top_sellers_by_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_sellers_by_spend(_responses(spark, tables_dir))


def _priced_lines(responses: DataFrame) -> DataFrame:
    return (line_items(document_records(responses))
            .select("content_hash", "line_index",
                    F.col("item.manufacturerPartNumber").alias("part_number"),
                    F.col("item.quantityOrdered").alias("quantity"),
                    F.col("item.unitPrice").alias("unit_price"))
            .where(F.col("part_number").isNotNull()))


def part_price_stats(responses: DataFrame) -> DataFrame:
    """Lines, documents, ordered quantity and unit-price range per manufacturer part number."""
    lines = _priced_lines(responses)
    per_doc = (lines.groupBy("part_number", "content_hash")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
                    F.min("unit_price").alias("lo"), F.max("unit_price").alias("hi"),
                    F.sum("unit_price").alias("s"), F.count("unit_price").alias("c")))
    return (per_doc.groupBy("part_number")
            .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("documents"),
                 F.sum("q").cast("bigint").alias("quantity"),
                 F.min("lo").alias("min_price"), F.max("hi").alias("max_price"),
                 F.try_divide(F.sum("s"), F.sum("c")).cast("double").alias("avg_price")))


def part_price_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return part_price_stats(_responses(spark, tables_dir))


def exact_median(values: DataFrame, key: str, value: str, block: int = 10_000) -> DataFrame:
    """Exact middle values of ``value`` per ``key``: ``n, _lo, _hi``, the last two equal for an odd count.

    Equal values are counted first, within each task too. Counts are then summed over ranges of
    ``block`` units of value, and only the ranges that hold a middle value are ordered inside. No
    window so sees more than the ranges of a key or the values of a range, however many prices a
    key has.
    """
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    ranges = counts.groupBy(key, F.floor(F.col(value) / block).alias("_range")).agg(F.sum("_c").alias("_size"))
    by_range = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (ranges.withColumn("_before", F.sum("_size").over(by_range) - F.col("_size"))
              .withColumn("n", F.sum("_size").over(Window.partitionBy(key)))
              .withColumn("_first", F.floor((F.col("n") + 1) / 2)).withColumn("_second", F.ceil((F.col("n") + 1) / 2))
              .where("_before < _second and _before + _size >= _first").drop("_size"))
    inside = (Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = (counts.withColumn("_range", F.floor(F.col(value) / block)).join(ranges, [key, "_range"])
              .withColumn("_end", F.col("_before") + F.sum("_c").over(inside)))

    def at(rank: str) -> Column:
        return F.min(F.when(F.col("_end") >= F.col(rank), F.col(value)))

    return ranked.groupBy(key).agg(F.first("n").alias("n"), at("_first").alias("_lo"), at("_second").alias("_hi"))


def unit_price_outliers(responses: DataFrame, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """Line items priced above ``factor`` times the median unit price of their part number
    (part numbers with fewer than ``min_lines`` priced lines are skipped)."""
    lines = _priced_lines(responses).where(F.col("unit_price").isNotNull())
    med = exact_median(lines, "part_number", "unit_price").where(F.col("n") >= min_lines)
    joined = lines.join(med, "part_number")
    return (joined.where(F.col("unit_price") * 2 > (F.col("_lo") + F.col("_hi")) * factor)
            .select("content_hash", "line_index", "part_number", "unit_price",
                    ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median_price")))


def unit_price_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_price_outliers(_responses(spark, tables_dir))


def serial_number_reuse(responses: DataFrame) -> DataFrame:
    """Serial numbers billed on two or more distinct invoices."""
    inv = invoice_records(document_records(responses),
                          keep=["seller.name", "invoice.invoiceNumber", "lineItems"])
    serials = (inv.select(F.col("record.seller.name").alias("seller"),
                          F.col("record.invoice.invoiceNumber").alias("invoice_number"),
                          F.explode("record.lineItems").alias("item"))
               .select("seller", "invoice_number",
                       F.explode("item.serialNumbers").alias("serial_number"))
               .where(F.col("serial_number").isNotNull())
               .distinct())
    return (serials.groupBy("serial_number")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.array_sort(F.collect_set("invoice_number")).alias("invoice_numbers"))
            .where(F.col("invoices") >= 2))


def serial_number_reuse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serial_number_reuse(_responses(spark, tables_dir))


def backordered_lines(responses: DataFrame) -> DataFrame:
    """Per seller: line items shipped short of the ordered quantity, and units short."""
    items = line_items(document_records(responses))
    qo, qs = F.col("item.quantityOrdered"), F.col("item.quantityShipped")
    short = items.where(qo.isNotNull() & qs.isNotNull() & (qs < qo))
    return (short.groupBy(F.col("record.seller.name").alias("seller_name"))
            .agg(F.count(F.lit(1)).alias("short_lines"),
                 F.sum(qo - qs).cast("bigint").alias("units_short"),
                 F.count_distinct("content_hash").alias("documents")))


def backordered_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backordered_lines(_responses(spark, tables_dir))


def name_key(name) -> "F.Column":
    """Buyer-name key: edge white space removed, inner runs made one space, lower-cased."""
    space = UNICODE_SPACE
    trimmed = F.regexp_replace(name, f"^{space}+|{space}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{space}+", " "))


def buyer_name_variants(responses: DataFrame) -> DataFrame:
    """Buyer names extracted in several spellings that differ only in case or spacing."""
    docs = document_records(responses).where(F.col("record.buyer.name").isNotNull())
    return (docs.groupBy(name_key(F.col("record.buyer.name")).alias("name_key"))
            .agg(F.array_sort(F.collect_set("record.buyer.name")).alias("variants"),
                 F.count(F.lit(1)).alias("documents"))
            .where(F.size("variants") >= 2))


def buyer_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_name_variants(_responses(spark, tables_dir))


def payment_term_days(terms) -> "F.Column":
    """Days of credit stated by payment terms: 'Net N' (any case, first match) gives N, 'due on
    receipt' gives 0, anything else null."""
    space = UNICODE_SPACE
    digits = F.regexp_extract(terms, f"(?i)net{space}+([0-9]+)", 1)
    trimmed = F.lower(F.regexp_replace(terms, f"^{space}+|{space}+$", ""))
    return (F.when(digits != "", digits.try_cast("int"))
            .when(trimmed == "due on receipt", F.lit(0)))


def payment_terms_check(responses: DataFrame) -> DataFrame:
    """Does each due date equal the invoice date plus the stated payment terms?"""
    docs = document_records(responses)
    out = docs.select("content_hash", F.col("record.invoice.terms").alias("terms"),
                      payment_term_days(F.col("record.invoice.terms")).alias("term_days"),
                      F.col("record.invoice.invoiceDate").alias("_invoice_date"),
                      F.col("record.invoice.dueDate").alias("due_date"))
    out = out.where(F.col("term_days").isNotNull() & F.col("_invoice_date").isNotNull()
                    & F.col("due_date").isNotNull())
    return out.select("content_hash", "terms", "term_days",
                      F.date_add("_invoice_date", F.col("term_days")).alias("expected_due"),
                      "due_date",
                      (F.col("due_date") == F.date_add("_invoice_date", F.col("term_days")))
                      .alias("matches"))


def payment_terms_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_terms_check(_responses(spark, tables_dir))


def approx_amount_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts due per currency.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about n / accuracy), so a
    currency holding most invoices never gathers its values in one task.
    """
    inv = (invoice_records(document_records(responses), keep=["invoice.amountDue"])
           .where(F.col("record.invoice.amountDue.value").isNotNull()))
    value = F.col("record.invoice.amountDue.value")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    out = (inv.groupBy(F.col("record.invoice.amountDue.currency").alias("currency"))
           .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q")))
    return out.select("currency", "invoices",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(_responses(spark, tables_dir))


def response_to_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response as typed columns of the declared invoice record (the info_parse stage):
    ``content_hash``, ``path``, then ``invoice``, ``seller``, ``buyer``, ``shipTo``,
    ``lineItems`` and ``totals``; unusable responses keep their row with null fields."""
    return response_to_columns(_responses(spark, tables_dir))


def inferred_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses parsed with a schema inferred from the responses themselves, so fields the
    declared record does not know (notes, confidence) become columns too."""
    return inferred_columns(_responses(spark, tables_dir))


def seller_buyer_network(responses: DataFrame) -> DataFrame:
    """Invoices, amount due and first/last invoice date per (seller, buyer, currency), each
    invoice counted once: who buys from whom, and how concentrated the supply is."""
    inv = invoice_records(document_records(responses),
                          keep=["seller.name", "buyer.name", "invoice.invoiceDate",
                                "invoice.amountDue"])
    return (inv.groupBy(F.col("record.seller.name").alias("seller_name"),
                        F.col("record.buyer.name").alias("buyer_name"),
                        F.col("record.invoice.amountDue.currency").alias("currency"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("record.invoice.amountDue.value").cast(MONEY).alias("amount_due"),
                 F.min("record.invoice.invoiceDate").alias("first_invoice"),
                 F.max("record.invoice.invoiceDate").alias("last_invoice")))


def seller_buyer_network_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_buyer_network(_responses(spark, tables_dir))
