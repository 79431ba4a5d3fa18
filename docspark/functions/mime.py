"""MIME types from file names, and MIME-prefix predicates over a converter registry.

Both registries are small configuration tables. They are read once on the driver, behind a
row-count check, and compiled into literal expressions, so every lookup is a Spark expression
evaluated where the rows are, with no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docspark.functions.paths import file_name

# Largest registry compiled into an expression. Registries are hand-maintained configuration;
# anything larger is almost certainly a data table passed by mistake.
MAX_REGISTRY_ROWS = 10_000


def _collect_registry(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_REGISTRY_ROWS + 1).collect()
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError(f"{what} has more than {MAX_REGISTRY_ROWS} rows; it is meant to be a "
                         "small configuration table")
    return rows


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Referring to a bound variable instead of repeating an expression keeps deeply chained
    lookups small; repeating it would double the expression tree at every step.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


@dataclass(frozen=True)
class SuffixEntry:
    suffix: str
    mime_type: str | None
    encoding: str | None
    alias_of: str | None


class SuffixRegistry:
    """File-name suffix table: a suffix maps to a MIME type, marks a compression encoding, or is
    an alias of a longer suffix (``tgz`` for ``tar.gz``)."""

    def __init__(self, entries: list[SuffixEntry]):
        # one entry per suffix (the first), since a repeated key cannot go into a map literal
        seen: dict[str, SuffixEntry] = {}
        for e in entries:
            seen.setdefault(e.suffix, e)
        self.entries = list(seen.values())

    @classmethod
    def from_dataframe(cls, df: DataFrame) -> "SuffixRegistry":
        rows = _collect_registry(df.select("suffix", "mime_type", "encoding", "alias_of"),
                                 "suffix table")
        return cls([SuffixEntry(r["suffix"], r["mime_type"], r["encoding"], r["alias_of"])
                    for r in rows if r["suffix"] is not None])

    def _map(self, field: str) -> Column:
        pairs = [(e.suffix, getattr(e, field)) for e in self.entries
                 if getattr(e, field) is not None]
        if not pairs:
            return F.create_map().cast("map<string,string>")
        return F.create_map(*[F.lit(x) for kv in pairs for x in kv])

    def _row_kind(self) -> Column:
        # kind of each suffix's row: 'A'lias, 'E'ncoding or 'M'ime
        kinds = []
        for e in self.entries:
            kind = "A" if e.alias_of is not None else "E" if e.encoding is not None else "M"
            kinds += [F.lit(e.suffix), F.lit(kind)]
        return F.create_map(*kinds) if kinds else F.create_map().cast("map<string,string>")

    def _key_in_registry(self, suffix: str) -> str | None:
        known = {e.suffix for e in self.entries}
        if suffix in known:
            return suffix
        if suffix.lower() in known:
            return suffix.lower()
        return None

    def alias_tails(self) -> dict[str, str]:
        """For each alias suffix, the text that finally replaces it once every alias met on the
        way has been expanded (``tgz`` -> ``tar.gz``). A cycle stops at its first repeat."""
        by_key = {e.suffix: e for e in self.entries}
        tails = {}
        for e in self.entries:
            if e.alias_of is None:
                continue
            tail, seen = e.alias_of, {e.suffix}
            while True:
                last = tail.rsplit(".", 1)[-1]
                key = self._key_in_registry(last)
                if key is None or by_key[key].alias_of is None or key in seen:
                    break
                seen.add(key)
                tail = tail[: len(tail) - len(last)] + by_key[key].alias_of
            tails[e.suffix] = tail
        return tails

    def mime_type(self, path: Column | str) -> Column:
        """MIME type guessed from the file name, looking through aliases and one compression
        suffix; null when there is no suffix, it is unknown, or the name is only an encoding.

        The name (without leading dots) is split into its dot-separated parts; an alias suffix
        is replaced by the parts of its expansion, an encoding suffix is dropped once, and the
        suffix left is looked up.
        """
        p = F.col(path) if isinstance(path, str) else path
        kinds, mimes = self._row_kind(), self._map("mime_type")
        tails = self.alias_tails()
        tail_map = (F.create_map(*[F.lit(x) for kv in tails.items() for x in kv]) if tails
                    else F.create_map().cast("map<string,string>"))

        def kind(key):
            return F.try_element_at(kinds, key)

        def key_of(suffix):
            return _let(suffix, lambda x: F.when(kind(x).isNotNull(), x)
                        .when(kind(F.lower(x)).isNotNull(), F.lower(x)))

        def last_suffix(parts):
            return F.when(F.size(parts) >= 2, F.element_at(parts, -1))

        def resolve(parts):
            return _let(key_of(last_suffix(parts)), lambda k: _let(
                F.when(kind(k) == "E",
                       F.when(F.size(parts) >= 3, F.element_at(parts, -2)))
                .otherwise(last_suffix(parts)),
                lambda final: _let(key_of(final), lambda fk: F.when(
                    kind(fk) == "M", F.try_element_at(mimes, fk)))))

        def expand(parts):
            return _let(key_of(last_suffix(parts)), lambda k: F.when(
                kind(k) == "A",
                F.concat(F.slice(parts, 1, F.size(parts) - 1),
                         F.split(F.try_element_at(tail_map, k), r"\.", -1))
            ).otherwise(parts))

        stem = F.regexp_replace(file_name(p), r"^\.+", "")
        parts = F.split(stem, r"\.", -1)
        return _let(_let(parts, expand), resolve)


@dataclass(frozen=True)
class Route:
    route_order: int
    prefix: str
    converter: str


class ConverterRegistry:
    """Ordered MIME-prefix routes to named converters (the enabled rows, by ``route_order``)."""

    def __init__(self, routes: list[Route]):
        self.routes = sorted(routes, key=lambda r: r.route_order)

    @classmethod
    def from_dataframe(cls, df: DataFrame, enabled_only: bool = True) -> "ConverterRegistry":
        sel = df.filter(F.col("enabled")) if enabled_only else df
        rows = _collect_registry(sel.select("route_order", "prefix", "converter"),
                                 "converter registry")
        return cls([Route(r["route_order"], r["prefix"], r["converter"]) for r in rows])

    def matches(self, mime_type: Column | str) -> Column:
        """True if the MIME type starts with any prefix, compared byte for byte (case counts,
        '_' and '%' are plain characters); false if none; null for a null type. An empty
        registry gives false everywhere."""
        m = F.col(mime_type) if isinstance(mime_type, str) else mime_type
        if not self.routes:
            return F.lit(False)
        cond = None
        for r in self.routes:
            c = m.startswith(F.lit(r.prefix))
            cond = c if cond is None else (cond | c)
        return cond

    def first_route(self, mime_type: Column | str) -> Column:
        """Smallest ``route_order`` among matching prefixes, else null."""
        m = F.col(mime_type) if isinstance(mime_type, str) else mime_type
        expr = None
        for r in self.routes:
            expr = (F.when(m.startswith(F.lit(r.prefix)), F.lit(r.route_order)) if expr is None
                    else expr.when(m.startswith(F.lit(r.prefix)), F.lit(r.route_order)))
        return expr if expr is not None else F.lit(None).cast("int")
