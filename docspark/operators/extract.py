"""Key-information extraction: running an extractor over document text and classifying its
responses."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docspark.functions.jsonvariant import is_json_object_text
from docspark.functions.text import normalize_lines
from docspark.functions.timestamps import utc_day
from docspark.session import stored

RESPONSE_STRUCT = "struct<result: string, error: string>"


def response_status(result: Column | str) -> Column:
    """'failed' for a null result, 'invalid' when it is not one complete JSON object without
    duplicate keys (truncated, fenced, a sentence, an array), else 'ok' (including '{}')."""
    r = F.col(result) if isinstance(result, str) else result
    return (F.when(r.isNull(), F.lit("failed"))
            .when(~is_json_object_text(r), F.lit("invalid"))
            .otherwise(F.lit("ok")))


def extraction_error_capture(responses: DataFrame) -> DataFrame:
    return responses.select("content_hash", "path",
                            response_status(F.col("info.result")).alias("status"),
                            F.col("info.error").alias("error"))


def extraction_failure_report(responses: DataFrame) -> DataFrame:
    """Requests per UTC day of file time, split by response status, and distinct documents."""
    st = responses.select(utc_day("modificationTime").alias("day"), "content_hash",
                          response_status(F.col("info.result")).alias("status"))
    per_doc = (st.groupBy("day", "content_hash")
               .agg(F.count(F.lit(1)).alias("n"),
                    *[F.sum(F.when(F.col("status") == s, 1).otherwise(0)).alias(s)
                      for s in ("failed", "invalid", "ok")]))
    return (per_doc.groupBy("day")
            .agg(F.sum("n").alias("requests"),
                 *[F.sum(s).cast("bigint").alias(s) for s in ("failed", "invalid", "ok")],
                 F.count(F.lit(1)).alias("documents")))


# Rule-based extraction spec: record field -> regular expression with one capture group, applied to
# the line index of a document (see ``line_index``) with single spaces between words. A trained model
# can replace it through ``extract_with_client``. No pattern can run over the same text more than a
# few times, so long documents take time in proportion to their length.
INVOICE_PATTERNS = {
    "invoice.invoiceNumber": r"(?im)^\s*invoice\s*(?:number|no\.?|#)\s*:?\s*(\S+)",
    "invoice.invoiceDate": r"(?im)^\s*invoice\s+date\s*:?\s*(\d{4}-\d{2}-\d{2})",
    "invoice.purchaseOrderNumber": r"(?im)^\s*(?:po|purchase\s+order)\s*(?:number|no\.?|#)?\s*:?\s*(\S+)",
    "invoice.salesOrderNumber": r"(?im)^\s*sales\s+order\s*(?:number|no\.?|#)?\s*:?\s*(\S+)",
    "invoice.terms": r"(?im)^\s*(?:payment\s+)?terms\s*:?\s*(.+?)\s*$",
    "invoice.dueDate": r"(?im)^\s*due\s+date\s*:?\s*(\d{4}-\d{2}-\d{2})",
    "invoice.amountDue.value": r"(?im)^\s*(?:amount|balance)\s+due\s*:?\s*[A-Z]{0,3}\s*\$?\s*(-?[\d,]+\.\d{2})",
    "invoice.amountDue.currency": r"(?im)^\s*(?:amount|balance)\s+due\s*:?\s*([A-Z]{3})\b",
    "seller.name": r"(?s)^\s*([^\n]+)",
    "buyer.name": r"(?im)^\s*bill\s+to\s*:?\s*\n\s*([^\n]+)",
    "shipTo.name": r"(?im)^\s*ship\s+to\s*:?\s*\n\s*([^\n]+)",
    "shipTo.attention": r"(?im)^\s*attn\.?\s*:?\s*(.+?)\s*$",
    "totals.subtotal": r"(?im)^\s*subtotal\s*:?\s*[A-Z]{0,3}\s*\$?\s*(-?[\d,]+\.\d{2})",
    "totals.tax": r"(?im)^\s*(?:sales\s+)?tax[^\n:]{0,60}:?\s*[A-Z]{0,3}\s*\$?\s*(-?[\d,]+\.\d{2})",
    "totals.shipping": r"(?im)^\s*(?:shipping|freight)[^\n:]{0,60}:?\s*[A-Z]{0,3}\s*\$?\s*(-?[\d,]+\.\d{2})",
    "totals.total": r"(?im)^\s*(?:invoice\s+)?total\s*:?\s*[A-Z]{0,3}\s*\$?\s*(-?[\d,]+\.\d{2})",
}
_NUMERIC = {"invoice.amountDue.value", "totals.subtotal", "totals.tax", "totals.shipping",
            "totals.total"}


def _nest(flat: dict) -> Column:
    tree: dict = {}
    for path, col in flat.items():
        node = tree
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = col

    def build(node):
        return F.struct(*[(build(v) if isinstance(v, dict) else v).alias(k)
                          for k, v in node.items()])
    return build(tree)


# A line-item row of the invoice table (line number, part, description, ordered, shipped, unit
# price, amount), optionally followed by a line of comma-separated serial numbers.
LINE_ITEM_PATTERN = (r"(?m)^(\d++)[ \t]++(\S++)[ \t]++(.+?)[ \t]++(-?\d++)[ \t]++(-?\d++)[ \t]++"
                     r"(-?[\d,]++\.\d{2})[ \t]++(-?[\d,]++\.\d{2})[ \t]*+"
                     r"(?:\nS/N:[ \t]*+([^\n]*))?")
# Address blocks: the lines between a party's name and the next section, after the first header.
ADDRESS_PATTERNS = {
    "seller": r"(?s)\A[^\n]+\n(.*?)\n[^\n]*(?i:invoice)[^\n]*\n",
    "buyer": r"(?is)\A(?>.*?bill[ \t]+to[ \t]*:?\n)[^\n]+\n(.*?)\nship[ \t]+to",
    "shipTo": r"(?is)\A(?>.*?ship[ \t]+to[ \t]*:?\n)[^\n]+\n(?:attn[^\n]*\n)?(.*?)\nline[ \t]+part",
}


def line_index(text: Column | str) -> Column:
    """A text's lines without blank ones and without white space at their edges: what the extraction
    patterns look through, so that each label is tried once per line that says something."""
    return normalize_lines(text)


def _money(c: Column) -> Column:
    return F.regexp_replace(c, ",", "").try_cast("decimal(18,2)")


def _lines(block: Column) -> Column:
    return F.filter(F.transform(F.split(block, "\n", -1), lambda x: F.trim(x)), lambda x: x != "")


def _line_items(t: Column) -> Column:
    rows = F.regexp_extract_all(t, F.lit(LINE_ITEM_PATTERN), 0)

    def item(row):
        g = [F.regexp_extract(row, LINE_ITEM_PATTERN, i) for i in range(1, 9)]
        serials = F.filter(F.split(F.trim(g[7]), r"[ \t]*,[ \t]*", -1), lambda x: x != "")
        return F.struct(g[0].alias("lineNumber"), g[1].alias("manufacturerPartNumber"),
                        F.trim(g[2]).alias("description"),
                        g[3].try_cast("bigint").alias("quantityOrdered"),
                        g[4].try_cast("bigint").alias("quantityShipped"),
                        _money(g[5]).alias("unitPrice"), _money(g[6]).alias("extendedPrice"),
                        serials.alias("serialNumbers"))
    return F.transform(rows, item)


def rule_based_response(text: Column | str, patterns: dict | None = None) -> Column:
    """``struct<result, error>`` from regular expressions over the text (a deterministic
    stand-in for a model: it finds labelled fields and the line-item table, not free-form
    ones). Amounts lose their thousands separators and become JSON numbers; an empty text is an
    error."""
    patterns = INVOICE_PATTERNS if patterns is None else patterns

    def read(lines: Column) -> Column:
        t, spaced = lines["t"], lines["spaced"]
        flat = {}
        for path, pat in patterns.items():
            v = F.nullif(F.regexp_extract(spaced, pat, 1), F.lit(""))
            flat[path] = _money(v) if path in _NUMERIC else v
        flat["totals.currency"] = flat.get("invoice.amountDue.currency")
        for party, pat in ADDRESS_PATTERNS.items():
            flat[f"{party}.address"] = F.when(F.regexp_like(t, F.lit(pat)),
                                              _lines(F.regexp_extract(t, pat, 1)))
        flat["lineItems"] = _line_items(t)
        ok = t.isNotNull() & (F.length(t) > 0)
        return F.struct(F.when(ok, F.to_json(_nest(flat))).alias("result"),
                        F.when(~ok | t.isNull(), F.lit("no text to extract from")).alias("error"))

    # Arrays of one element, so that each form of the text is computed once for all patterns.
    indexed = F.transform(F.array(line_index(text)), lambda t: F.struct(
        t.alias("t"), F.regexp_replace(t, r"[ \t]+", " ").alias("spaced")))
    return F.element_at(F.transform(indexed, read), 1)


def extract_with_client(df: DataFrame, client_factory: Callable[[], Callable[[list], list]],
                        text_col: str = "text", batch_rows: int = 32,
                        fail_on_error: bool = False) -> DataFrame:
    """Append ``info`` = ``struct<result, error>`` from a supplied model client.

    ``client_factory()`` runs once per task and returns ``call(list[(content_hash, text)]) ->
    list[str]``; the content hash travels with each request as an idempotency key, since a
    retried task calls the model again. An exception returned in place of a response is that row's
    error. A batch that fails is retried row by row and a row that
    still fails keeps its error, unless ``fail_on_error`` asks the job to stop.
    """
    info_type = T.StructType([T.StructField("result", T.StringType()),
                              T.StructField("error", T.StringType())])
    out_schema = T.StructType(df.schema.fields + [T.StructField("info", info_type)])
    cols = df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = client_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                chunk = pdf.iloc[start:start + batch_rows].copy()
                reqs = list(zip(chunk["content_hash"], chunk[text_col]))
                try:
                    results = list(call(reqs))
                    errors = [str(r) if isinstance(r, Exception) else None for r in results]
                    results = [r if e is None else None for r, e in zip(results, errors)]
                except Exception:
                    if fail_on_error:
                        raise
                    results, errors = [], []
                    for r in reqs:
                        try:
                            results.append(call([r])[0])
                            errors.append(None)
                        except Exception as exc:  # per-row isolation
                            results.append(None)
                            errors.append(f"{type(exc).__name__}: {exc}")
                chunk["info"] = [{"result": r, "error": e} for r, e in zip(results, errors)]
                yield chunk[cols + ["info"]]

    return df.mapInPandas(run, out_schema)


def client_responses(documents: DataFrame, client_factory: Callable[[], Callable[[list], list]],
                     batch_rows: int = 32) -> DataFrame:
    """``documents`` with ``info`` from a model client that is sent each distinct text once.

    The answers are stored before they are joined back, so later steps never call the model again.
    Documents without text get the error 'no text' and are not sent. See ``extract_with_client``
    for the client.
    """
    keyed = documents.withColumn("_text_key", F.sha2("text", 256))
    texts = (keyed.where("text is not null").groupBy("_text_key")
             .agg(F.min("content_hash").alias("content_hash"), F.any_value("text").alias("text")))
    answers = stored(extract_with_client(texts, client_factory, batch_rows=batch_rows)
                     .select("_text_key", "info"), "model-responses")
    no_text = F.struct(F.lit(None).cast("string").alias("result"), F.lit("no text").alias("error"))
    return (keyed.join(answers, "_text_key", "left")
            .withColumn("info", F.coalesce("info", no_text)).drop("_text_key"))


def extract_key_information(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``info`` from the rule-based extractor (JVM-side, no Python worker)."""
    return df.withColumn("info", rule_based_response(text_col))
