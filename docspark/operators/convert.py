"""Byte conversion through an ordered registry of converters chosen by MIME prefix."""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docspark.functions.mime import ConverterRegistry

Converter = Callable[[str, bytes], "bytes | None"]


def svg_to_png(mime_type: str, content: bytes) -> bytes | None:
    """Rasterise SVG with ``resvg_py``; raises ImportError when it is not installed."""
    import resvg_py
    return bytes(resvg_py.svg_to_bytes(svg_string=content.decode("utf-8", "replace")))


# Converters known by name. Routes naming a converter that is not here fail, and conversion
# moves on to the next matching route.
DEFAULT_CONVERTERS: dict[str, Converter] = {"svg_to_png": svg_to_png}


def convert_bytes(mime_type: str | None, content: bytes | None, routes: list,
                  converters: dict[str, Converter]) -> tuple:
    """(converted, error) for one file: try matching routes in order; the first result that is
    non-null and differs from the input wins; failures, nulls and unchanged bytes move on."""
    if mime_type is None or content is None or len(content) == 0:
        return None, None
    errors = []
    for route in routes:
        if not mime_type.startswith(route.prefix):
            continue
        fn = converters.get(route.converter)
        if fn is None:
            errors.append(f"{route.converter}: not available")
            continue
        try:
            out = fn(mime_type, content)
        except Exception as exc:  # per-row isolation
            errors.append(f"{route.converter}: {type(exc).__name__}: {exc}")
            continue
        if out is not None and bytes(out) != content:
            return bytes(out), None
    return None, ("; ".join(errors) or None)


def convert_by_mime(df: DataFrame, registry: ConverterRegistry,
                    converters: dict[str, Converter] | None = None,
                    keep_errors: bool = False) -> DataFrame:
    """Replace ``content`` by its converted bytes where a route matches, null elsewhere.

    Rows are never removed. Bytes are masked to null before the Python worker for rows that no
    route matches, so only files that can be converted travel to it; each converter failure is
    caught per row (``error`` with ``keep_errors``).
    """
    converters = DEFAULT_CONVERTERS if converters is None else converters
    routes = registry.routes

    @F.pandas_udf("content binary, error string")
    def _convert(mimes: pd.Series, contents: pd.Series) -> pd.DataFrame:
        res = [convert_bytes(m, None if c is None else bytes(c), routes, converters)
               for m, c in zip(mimes, contents)]
        return pd.DataFrame({"content": [r[0] for r in res], "error": [r[1] for r in res]})

    matched = F.coalesce(registry.matches("mime_type"), F.lit(False))
    masked = F.when(matched & (F.length("content") > 0), F.col("content"))
    # Nondeterministic so the optimizer never duplicates the call when results are reused.
    out = df.withColumn("_c", _convert.asNondeterministic()(F.col("mime_type"), masked))
    out = out.withColumn("content", F.col("_c.content"))
    if keep_errors:
        out = out.withColumn("error", F.col("_c.error"))
    return out.drop("_c")
