"""Checks on extraction results before accounting relies on them: which invoices may be loaded,
which documents need another model run, which files gave no fields, and which extracted values the
document does not contain."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docspark.functions.hashing import file_hash
from docspark.functions.jsonvariant import is_json_object_text, parse_json_strict
from docspark.functions.text import UNICODE_SPACE
from docspark.operators.extract import client_responses
from docspark.session import scratch_path, stored
from docspark.tables import load

_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _text_at(json_value: Column, path: str) -> Column:
    """The non-empty JSON string at ``path``, else null."""
    part = F.try_variant_get(json_value, path, "variant")
    text = F.try_variant_get(part, "$", "string")
    return F.when((F.schema_of_variant(part) == "STRING") & (text != ""), text)


def _money_at(json_value: Column, path: str) -> Column:
    """The JSON number at ``path`` if two decimals hold it exactly, else null."""
    part = F.try_variant_get(json_value, path, "variant")
    kind = F.schema_of_variant(part)
    plain = F.try_variant_get(part, "$", "string")
    amount = plain.try_cast("decimal(18,2)")
    exact = (F.when(kind == "DOUBLE", amount.cast("double") == F.try_variant_get(part, "$", "double"))
             .when(kind.rlike("^(BIGINT|DECIMAL)"), plain.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z")))
    return F.when(exact, amount)


def judged_invoices(responses: DataFrame) -> DataFrame:
    """Per document, the fields accounting needs from its most complete response.

    A field of the wrong JSON type counts as missing, since a value that had to be guessed should
    not be booked. ``missing`` names the missing fields and ``accepted`` is true if there are none.
    Equally complete responses are told apart by their text, so reruns agree.
    """
    value = F.col("_json")
    date = _text_at(value, "$.invoice.invoiceDate")
    fields = {"invoice_number": _text_at(value, "$.invoice.invoiceNumber"),
              "seller_name": _text_at(value, "$.seller.name"),
              "invoice_date": F.when(date.rlike(_DATE), date.try_cast("date")),
              "currency": _text_at(value, "$.invoice.amountDue.currency"),
              "amount_due": _money_at(value, "$.invoice.amountDue.value")}
    read = (responses.select("content_hash", F.col("info.result").alias("result"))
            .withColumn("_json", parse_json_strict("result"))
            .select("content_hash", "result", *[c.alias(n) for n, c in fields.items()]))
    missing = F.filter(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in sorted(fields)]),
                       lambda name: name.isNotNull())
    best = read.withColumn("missing", missing).groupBy("content_hash").agg(F.min(F.struct(
        F.size("missing").alias("n_missing"), F.col("result").isNull().alias("no_result"), "result",
        *fields, "missing")).alias("best"))
    return best.select("content_hash", *[f"best.{n}" for n in fields], "best.missing",
                       (F.col("best.n_missing") == 0).alias("accepted"))


def load_valid_invoices(responses: DataFrame, target: str) -> DataFrame:
    """Writes accepted invoices to ``<target>/invoices`` and all other documents, with their missing
    fields, to ``<target>/quarantine``; returns both tables as one."""
    judged = stored(judged_invoices(responses), "judged-invoices")
    judged.where("accepted").write.parquet(f"{target}/invoices")
    judged.where("not accepted").write.parquet(f"{target}/quarantine")
    read = responses.sparkSession.read.schema(judged.schema)
    return read.parquet(f"{target}/invoices").unionByName(read.parquet(f"{target}/quarantine"))


def load_valid_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_valid_invoices(load(spark, tables_dir, "extraction_responses"),
                               scratch_path(spark, "invoice-load"))


def reextract_failed_documents(responses: DataFrame, client_factory) -> DataFrame:
    """Runs a model client again for documents without a usable response.

    Documents with a usable response keep it and are never sent. Of the others, each distinct text
    is sent once. Returns one row per document with its ``outcome`` (kept, retried or failed),
    ``result`` and ``error``, stored as a table, so reading it calls no model.
    """
    result = F.col("info.result")
    usable = F.when(is_json_object_text(result), result)
    documents = stored(
        responses.select("content_hash", usable.alias("usable"), "text")
        .select("content_hash", "usable", F.when(F.col("usable").isNull(), F.col("text")).alias("text"))
        .groupBy("content_hash").agg(F.min("usable").alias("usable"), F.min("text").alias("text")),
        "responses-so-far")
    kept = documents.where("usable is not null").select(
        "content_hash", F.lit("kept").alias("outcome"), F.col("usable").alias("result"),
        F.lit(None).cast("string").alias("error"))
    again = client_responses(documents.where("usable is null").select("content_hash", "text"),
                             client_factory)
    retried = again.select(
        "content_hash", F.when(F.col("info.error").isNull(), "retried").otherwise("failed").alias("outcome"),
        "info.result", "info.error")
    return stored(kept.unionByName(retried), "repaired-responses")


def files_without_fields(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct file contents from which no invoice fields came, with the reason.

    Reasons, first that applies: ``empty`` file, ``not requested`` from the model, ``failed``
    requests only, ``unusable`` responses. Files are hashed where they are read, so their bytes are
    not shuffled.
    """
    contents = (files.select(file_hash().alias("content_hash"), "path",
                             (F.octet_length("content") == 0).alias("empty"))
                .groupBy("content_hash", "path", "empty").agg(F.lit(1).alias("one"))
                .groupBy("content_hash", "empty")
                .agg(F.min("path").alias("path"), F.count("one").alias("files")))
    result = F.col("info.result")
    has_fields = F.coalesce(F.schema_of_variant(parse_json_strict(result)).rlike("(?s)^OBJECT<.+>"),
                            F.lit(False))
    answers = responses.groupBy("content_hash").agg(
        F.max(has_fields).alias("has_fields"), F.max(result.isNotNull()).alias("answered"),
        F.min("info.error").alias("error"))
    reason = (F.when(F.col("empty"), "empty").when(F.col("answered").isNull(), "not requested")
              .when(~F.col("answered"), "failed").otherwise("unusable"))
    return (contents.join(answers, "content_hash", "left")
            .where(~F.coalesce("has_fields", F.lit(False)))
            .select("content_hash", "path", "files", reason.alias("reason"), "error"))


def files_without_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_without_fields(load(spark, tables_dir, "landed_files"),
                                load(spark, tables_dir, "extraction_responses"))


# The character class in Python's notation.
_SPACE = re.compile(re.sub(r"\\x\{(\w+)\}", lambda m: chr(int(m[1], 16)), UNICODE_SPACE))
_NUMBER = re.compile(r"[0-9]+(?:\.[0-9]+)?")


def _plain(number: Decimal) -> str:
    """Decimal notation without an exponent or trailing zeros after the point."""
    text = format(number, "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def unsupported_values(result: str, text: str) -> set[tuple[str, str]]:
    """``(field path, value)`` of the strings and numbers of a JSON object that ``text`` lacks."""
    squeezed = _SPACE.sub("", text)
    numbers = {Decimal(n) for n in _NUMBER.findall(text.replace(",", ""))}
    found = set()
    pending = [("", json.loads(result, parse_float=Decimal, parse_int=Decimal))]
    while pending:
        path, value = pending.pop()
        if isinstance(value, dict):
            pending += [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
        elif isinstance(value, list):
            pending += [(f"{path}[]", v) for v in value]
        elif isinstance(value, Decimal):
            if value.copy_abs() not in numbers:
                found.add((path, _plain(value)))
        elif isinstance(value, str) and _SPACE.sub("", value) not in squeezed:
            found.add((path, value))
    # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
    return {tuple(s.encode("utf-8", "replace").decode() for s in pair) for pair in found}


def unsupported_response_values(responses: DataFrame) -> DataFrame:
    """Extracted values that the document's own text does not contain.

    Strings are looked for without white space, numbers by absolute value and without thousands
    separators. Each response is checked against the text of its own row; responses that are not
    one JSON object are left out.
    """
    def check(batches):
        for batch in batches:
            rows = [(doc, path, value) for doc, result, text in zip(*(c.to_pylist() for c in batch.columns))
                    for path, value in unsupported_values(result, text or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.string()) for i in range(3)],
                names=["content_hash", "field_path", "value"])

    usable = responses.where(is_json_object_text("info.result")).select(
        "content_hash", F.col("info.result").alias("result"), "text")
    return usable.mapInArrow(check, "content_hash string, field_path string, value string").distinct()


def unsupported_response_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unsupported_response_values(load(spark, tables_dir, "extraction_responses"))
