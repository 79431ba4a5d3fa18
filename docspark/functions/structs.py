"""Packing columns into structs, expanding structs, and lineage projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that identify a document and say where it came from.
LINEAGE_COLUMNS = ("content_hash", "modificationTime", "length", "path")


def pack(*names: str) -> Column:
    """Pack named columns into one struct with the same field names."""
    return F.struct(*[F.col(n) for n in names])


def flatten_struct(df: DataFrame, struct_col: str, keep: list[str] | None = None,
                   prefix: str = "") -> DataFrame:
    """Expand ``struct_col`` into top-level columns and drop the wrapper.

    ``keep`` lists the other columns to carry (default: all but the struct). A field whose name
    collides with a kept column raises, unless a ``prefix`` is given for the expanded fields.
    """
    keep = [c for c in df.columns if c != struct_col] if keep is None else list(keep)
    fields = df.schema[struct_col].dataType.fieldNames()
    clashes = sorted(set(prefix + f for f in fields) & set(keep))
    if clashes:
        raise ValueError(f"fields of {struct_col} clash with columns {clashes}; pass a prefix")
    return df.select(*[F.col(c) for c in keep],
                     *[F.col(f"{struct_col}.`{f}`").alias(prefix + f) for f in fields])


def provenance_projection(df: DataFrame) -> DataFrame:
    """Keep a document's key and lineage columns, dropping payloads such as ``content``."""
    return df.select(*LINEAGE_COLUMNS)
