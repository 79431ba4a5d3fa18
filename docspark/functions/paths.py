"""File names, extensions and landing folders derived from a path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/' (the whole path when it has none)."""
    return F.substring_index(_col(path), "/", -1)


def path_extension(path: Column | str) -> Column:
    """Extension as the name-based fallback gives it.

    The text after the file name's last '.', case and Unicode kept; a name without a dot is its
    own extension; a name ending in '.' gives ''; an empty name (path ending in '/') gives null.
    """
    name = F.nullif(file_name(path), F.lit(""))
    return F.substring_index(name, ".", -1)


def landing_folder(path: Column | str, root: str) -> Column:
    """First path segment below ``root``; null for paths outside it."""
    p = _col(path)
    prefix = root if root.endswith("/") else root + "/"
    rest = F.substring(p, len(prefix) + 1, 1 << 30)
    return F.when(p.startswith(prefix), F.substring_index(rest, "/", 1))


def is_hidden_name(path: Column | str) -> Column:
    """True when the file name starts with '.' or '_', which Spark's file sources skip."""
    name = file_name(path)
    return name.startswith(".") | name.startswith("_")
