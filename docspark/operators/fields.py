"""Field structure of free-form JSON responses: which paths occur, how often, and their types."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docspark.functions.jsonvariant import is_json_object_text, parse_json_strict
from docspark.session import stored

# What was seen at a path; the largest value of each over all responses decides the type.
KINDS = ("boolean", "string", "object", "array", "double", "whole_digits", "scale")
# With more fields than this, objects are VARIANT instead of structs that no table could hold.
MAX_FIELDS = 10_000
# Paths counted in a task before it passes them on.
_BATCH_PATHS = 100_000


def _number(text: str) -> tuple:
    whole, _, fraction = text.lstrip("-").partition(".")
    if "e" in text.lower() or len(whole) + len(fraction) > 38:
        return "double", 1, 0
    return "whole_digits", len(whole), len(fraction)


def _nodes(text: str):
    """Every value below the top of a JSON object: its steps (keys, None for array elements) and
    what it is, as a kind with its size."""
    pending = [((), json.loads(text, parse_int=_number, parse_float=_number))]
    while pending:
        steps, value = pending.pop()
        if isinstance(value, dict):
            pending += [((*steps, key), v) for key, v in value.items()]
            kind = ("object", 1, 0)
        elif isinstance(value, list):
            pending += [((*steps, None), v) for v in value]
            kind = ("array", 1, 0)
        elif isinstance(value, tuple):
            kind = value
        else:
            kind = None if value is None else ("boolean" if isinstance(value, bool) else "string", 1, 0)
        if steps:
            yield steps, kind


def path_text(steps: tuple) -> str:
    """``a.b[].c`` for the steps a, b, None, c."""
    return "".join("[]" if s is None else f".{s}" for s in steps).removeprefix(".")


def response_fields(responses: DataFrame) -> DataFrame:
    """One row per place in the usable responses: ``steps`` (keys, null for array elements), its
    ``field_path``, ``occurrences`` (responses that hold the path) and the columns of ``KINDS``.

    Each response is walked once where it is read. A task sends one row per place it saw, and these
    are merged in a single aggregation, so neither texts nor subtrees are shuffled or stored.
    """
    schema = ("steps array<string>, field_path string, occurrences long, "
              + ", ".join(f"{k} long" for k in KINDS))

    def walk(batches):
        counts, kinds = Counter(), {}

        def table():
            steps = list(kinds)
            clean = lambda s: s and s.encode("utf-8", "replace").decode()
            columns = [pa.array([[clean(s) for s in at] for at in steps], pa.list_(pa.string())),
                       pa.array([clean(path_text(at)) for at in steps]), pa.array([counts[at] for at in steps], pa.int64())]
            columns += [pa.array([kinds[at].get(k, 0) for at in steps], pa.int64()) for k in KINDS]
            return pa.RecordBatch.from_arrays(columns, names=["steps", "field_path", "occurrences", *KINDS])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                paths = set()
                for steps, kind in _nodes(text):
                    known = kinds.setdefault(steps, {})
                    if kind is not None:
                        name, size, scale = kind
                        known[name] = max(known.get(name, 0), size)
                        known["scale"] = max(known.get("scale", 0), scale)
                    # A key may hold a dot or brackets, so that two places have one path.
                    if (path := path_text(steps)) not in paths:
                        paths.add(path)
                        counts[steps] += 1
                if len(kinds) > _BATCH_PATHS:
                    yield table()
                    counts.clear()
                    kinds.clear()
        if kinds:
            yield table()

    texts = responses.select(F.col("info.result").cast("string").alias("result")).where(is_json_object_text("result"))
    return (texts.mapInArrow(walk, schema).groupBy("steps", "field_path")
            .agg(F.sum("occurrences").alias("occurrences"), *[F.max(k).alias(k) for k in KINDS]))


def _scalar_type(row) -> T.DataType:
    kinds = [k for k in ("boolean", "string", "object", "array") if row[k]]
    is_number = row["double"] or row["whole_digits"]
    if is_number and not kinds:
        if row["double"] or row["whole_digits"] + row["scale"] > 38:
            return T.DoubleType()
        if row["scale"] or row["whole_digits"] > 18:
            return T.DecimalType(38, row["scale"])
        return T.LongType()
    return T.BooleanType() if kinds == ["boolean"] and not is_number else T.StringType()


def field_types(fields: list) -> dict[tuple, T.DataType]:
    """A Spark type for each place that can hold every non-null value seen there.

    ``fields`` are rows of ``response_fields``. Conflicting values are read as strings. Objects are
    structs, or VARIANT where keys differ in case only, which Spark would not tell apart.
    """
    rows = {tuple(r["steps"]): r for r in fields}
    below: dict[tuple, list] = {}
    for steps in rows:
        below.setdefault(steps[:-1], []).append(steps[-1])
    types: dict[tuple, T.DataType] = {}
    for steps in sorted(rows, key=len, reverse=True):
        row, children = rows[steps], below.get(steps, [])
        only = [k for k in (*KINDS[:5], "whole_digits") if row[k]]
        if only == ["object"]:
            names = sorted(c for c in children if c is not None)
            clash = len({n.lower() for n in names}) < len(names)
            types[steps] = T.VariantType() if clash or not names else T.StructType(
                [T.StructField(n, types[*steps, n]) for n in names])
        elif only == ["array"]:
            types[steps] = T.ArrayType(types.get((*steps, None), T.StringType()))
        else:
            types[steps] = _scalar_type(row)
    return types


def type_text(kind: T.DataType) -> str:
    """The type as SQL text, with quoted field names."""
    if isinstance(kind, T.StructType):
        return "STRUCT<" + ", ".join("`{}`: {}".format(f.name.replace("`", "``"), type_text(f.dataType))
                                     for f in kind.fields) + ">"
    if isinstance(kind, T.ArrayType):
        return f"ARRAY<{type_text(kind.elementType)}>"
    return kind.simpleString().upper()


def response_field_paths(responses: DataFrame, max_fields: int = MAX_FIELDS) -> DataFrame:
    """Every field path of the usable responses with ``occurrences`` (rows containing it) and a
    Spark ``type`` able to hold its values. Responses with more than ``max_fields`` fields, whose
    names are data, get the type VARIANT throughout."""
    fields = stored(response_fields(responses), "response-fields")
    counted = fields.groupBy("field_path").agg(F.sum("occurrences").alias("occurrences"))
    rows = fields.limit(max_fields + 1).collect()
    if len(rows) > max_fields:
        return counted.withColumn("type", F.lit("VARIANT"))
    texts: dict[str, set] = {}
    for steps, kind in field_types(rows).items():
        texts.setdefault(path_text(steps), set()).add(type_text(kind))
    typed = responses.sparkSession.createDataFrame(
        [(path, found.pop() if len(found) == 1 else "VARIANT") for path, found in texts.items()],
        "field_path string, type string")
    return counted.join(typed, "field_path").select("field_path", "occurrences", "type")


def schema_drift(responses: DataFrame, declared: tuple) -> DataFrame:
    """Field paths the declared record does not know, with their occurrences."""
    return (response_fields(responses).groupBy("field_path").agg(F.sum("occurrences").alias("occurrences"))
            .where(~F.col("field_path").isin(list(declared))))


def inferred_columns(responses: DataFrame, max_fields: int = MAX_FIELDS) -> DataFrame:
    """Responses with a typed column for every top-level field that any of them has.

    Returns ``content_hash``, ``path`` and the fields in order of their names; unusable responses keep
    their row with nulls. A field whose name is taken -- by those two columns, or by a field that
    differs in case only -- gets a number: ``path_2``. With more than ``max_fields`` fields at all
    depths, only the first ``max_fields`` at the top become columns, and objects are VARIANT.
    """
    rows = stored(response_fields(responses), "response-fields")
    found = rows.limit(max_fields + 1).collect()
    if len(found) > max_fields:
        found = rows.where("size(steps) = 1").orderBy("field_path").limit(max_fields).collect()
    types, taken, columns = field_types(found), {"content_hash", "path"}, []
    for steps in sorted((s for s in types if len(s) == 1)):
        name, number = steps[0] or "field", 1
        while name.lower() in taken:
            number += 1
            name = f"{steps[0] or 'field'}_{number}"
        taken.add(name.lower())
        value = F.try_element_at("_fields", F.lit(steps[0]))
        columns.append(F.try_variant_get(value, "$", type_text(types[steps])).alias(name))
    record = F.try_variant_get(parse_json_strict(F.col("info.result").cast("string")), "$", "map<string,variant>")
    return responses.select("content_hash", "path", record.alias("_fields")).select("content_hash", "path", *columns)
