"""Passages that repeat across documents: content-defined chunks find them, windows of words give
their borders."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docspark.llm.common import documents, packed, stored, unpacked

MIN_PASSAGE = 80  # bytes
# Texts are cut where a rolling hash of GEAR_BYTES bytes is smallest among CUT_SPAN neighbours, and a
# chunk runs from a cut to the first one at least MIN_CHUNK bytes on. So every passage of 100 bytes
# (GEAR_BYTES + MIN_CHUNK + 2 * CUT_SPAN) holds a chunk that depends on its own bytes only.
GEAR_BYTES, CUT_SPAN, MIN_CHUNK = 16, 32, 20
MARGIN = 100  # bytes by which a passage may reach beyond its first and last chunk
# Chunks and windows are sent and compared in blocks of about this many.
BLOCK_WINDOWS = 2 ** 20
MIN_BUCKETS = 64
_BLOCK_BYTES = 2 ** 23  # of text per bucket

_TABLE = np.random.default_rng(41).integers(0, 2 ** 64, 256, np.uint64)
_BASE, _MIX = np.uint64(0xD1342543DE82EF95), np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2 ** 64))
_GEAR = np.random.default_rng(42).integers(0, 2 ** GEAR_BYTES, 256, np.uint16)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def window_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for each window, from running sums over the bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    low = starts.min()
    block = data[low:ends.max()]
    powers = np.cumprod(np.full(len(block), _BASE), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_TABLE[block] * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(len(block), _INVERSE), dtype=np.uint64)
    found = (sums[ends - low] - sums[starts - low]) * back[starts - low]
    found = (found ^ found >> np.uint64(32)) * _MIX
    return found ^ found >> np.uint64(32)


def chunks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the content-defined chunks of a text. They overlap, since one begins at
    every cut; bytes inserted before a chunk do not change it."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < GEAR_BYTES + CUT_SPAN:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # The gear hash shifts by one bit per byte; each step here doubles the bytes it covers.
    gear, reach = _GEAR[data], 1
    while reach < GEAR_BYTES:
        gear = gear[reach:] + (gear[:-reach] << np.uint16(reach))
        reach *= 2
    # Hash and place in one number, so that the smallest tells where it is.
    least, reach = (gear.astype(np.uint64) << np.uint64(40)) + np.arange(len(gear), dtype=np.uint64), 1
    while reach < CUT_SPAN:
        least = np.minimum(least[reach:], least[:-reach])
        reach *= 2
    places = (least & np.uint64(2 ** 40 - 1)).astype(np.int64)
    cuts = places[np.flatnonzero(np.diff(places, prepend=-1))] + GEAR_BYTES
    end = np.searchsorted(cuts, cuts + MIN_CHUNK)
    inside = end < len(cuts)
    return cuts[inside], cuts[end[inside]]


def windows(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the windows of whole words with at least ``size`` bytes: the shortest from
    each word on, and the shortest up to each word.

    Whether a window is one of these depends on its own bytes only, so texts that share a passage
    share all windows in it, and these reach from its first word to its last. Characters of three
    and more bytes count as words, since their scripts may have no spaces.
    """
    data = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], _SPACES[data], [True]])
    border = space | np.concatenate([[False], data >= 0xE0, [False]])
    starts = np.flatnonzero(~space[1:-1] & (border[1:-1] | space[:-2]))
    ends = np.flatnonzero(~space[1:-1] & border[2:]) + 1
    after = np.searchsorted(ends, starts + size)
    before = np.searchsorted(starts, ends - size, side="right") - 1
    has_end, has_start = after < len(ends), before >= 0
    up_to = np.flatnonzero(has_start)
    up_to = up_to[after[before[up_to]] != up_to]  # the others are already there
    return (np.concatenate([starts[has_end], starts[before[up_to]]]),
            np.concatenate([ends[after[has_end]], ends[up_to]]))


def _parts(owner: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Distinct values of the sorted ``owner``, and each column packed per value."""
    used, starts = np.unique(owner, return_index=True)
    cuts = starts[1:]
    return used, [[packed(np.ascontiguousarray(p)) for p in np.split(c, cuts)] for c in columns]


def _joined(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([unpacked(v) for v in table[name].to_pylist()])


def _repeats(docs: DataFrame, pieces, buckets: int, with_first: bool) -> DataFrame:
    """Merged spans of each document whose pieces occur in other documents: ``doc_id, start, end``
    and ``first_ids``, earlier documents that hold the pieces.

    ``pieces`` gives starts and ends from a text and the further columns of ``docs``. Without
    ``with_first`` the spans of a piece's first document are left out. Pieces are compared by hash in
    buckets. What later documents of a block share with an earlier one is known at once and goes to
    buckets by document; only a piece's first document in each block has to meet those of other
    blocks. So a piece that a third of all documents share does not fill the bucket of its hash.
    """
    names = ["keys", "ids", "doc", "first", "start", "length", "known"]

    def send(batches):
        rows, count = [], 0

        def block():
            keys, ids, starts, ends = (np.concatenate(c) for c in zip(*rows))
            order = np.lexsort((ids, keys))
            keys, ids, starts, ends = (c[order] for c in (keys, ids, starts, ends))
            runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(runs, len(keys)))
            first = np.repeat(ids[runs], sizes)
            # A first document is not settled, but whether others share its piece may be.
            shared = np.repeat(ids[np.append(runs[1:], len(keys)) - 1] > ids[runs], sizes)
            settled = ids > first
            by = np.where(settled, ids.astype(np.uint64) * _MIX, keys)
            bucket_of = (by >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.lexsort((keys, bucket_of))
            known, local = np.unique(ids, return_inverse=True)
            used, columns = _parts(bucket_of[order], [
                local[order], np.searchsorted(known, first[order]), starts[order], (ends - starts)[order],
                (settled * 2 + shared)[order].astype(np.int64)])
            cuts = np.searchsorted(bucket_of[order], used[1:])
            key_parts = [packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys[order], cuts)]
            id_parts = []
            for i, parts in enumerate(zip(*columns[:2])):  # only the ids that the bucket needs
                at = [unpacked(p) for p in parts]
                own, places = np.unique(np.concatenate(at), return_inverse=True)
                id_parts.append(packed(np.diff(known[own], prepend=0)))
                columns[0][i], columns[1][i] = (packed(np.ascontiguousarray(p)) for p in np.split(places, [len(at[0])]))
            return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), *(pa.array(c, pa.binary()) for c in (
                key_parts, id_parts, *columns))], names=["bucket", *names])

        for batch in batches:
            for doc_id, text, *more in zip(*(c.to_pylist() for c in batch.columns)):
                starts, ends = pieces(text or b"", *more)
                data = np.frombuffer(text or b"", np.uint8)
                for at in range(0, len(starts), BLOCK_WINDOWS):
                    s, e = starts[at:at + BLOCK_WINDOWS], ends[at:at + BLOCK_WINDOWS]
                    rows.append((window_hashes(data, s, e), np.full(len(s), doc_id, np.int64), s, e))
                    count += len(s)
                    if count >= BLOCK_WINDOWS:
                        yield block()
                        rows, count = [], 0
        if rows:
            yield block()

    def compare(table):
        keys = np.concatenate([np.cumsum(unpacked(k, np.uint64), dtype=np.uint64)
                               for k in table["keys"].to_pylist()])
        of_block = [np.cumsum(unpacked(i)) for i in table["ids"].to_pylist()]
        ids, first = (np.concatenate([known[unpacked(d)] for known, d in zip(of_block, table[c].to_pylist())])
                      for c in ("doc", "first"))
        known = _joined(table, "known")
        open_ones = np.flatnonzero(known < 2)
        order = open_ones[np.lexsort((ids[open_ones], keys[open_ones]))]
        if len(order):
            runs = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
            ends = np.append(runs[1:], len(order))
            first[order] = np.repeat(ids[order[runs]], ends - runs)
            known[order] |= np.repeat(ids[order[ends - 1]] > ids[order[runs]], ends - runs)
        at = np.flatnonzero((known > 0) if with_first else (ids > first))
        group = (ids[at].astype(np.uint64) * _MIX >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        by = np.lexsort((ids[at], group))
        columns = [c[by] for c in (ids[at], _joined(table, "start")[at], _joined(table, "length")[at], first[at])]
        used, parts = _parts(group[by], columns) if len(at) else (np.empty(0), [[]] * 4)
        return pa.table([pa.array(used.astype(np.int64)), *(pa.array(p, pa.binary()) for p in parts)],
                        names=["docs", "doc", "start", "length", "first"])

    def join(table):
        ids, starts, lengths, first = (_joined(table, c) for c in ("doc", "start", "length", "first"))
        order = np.lexsort((starts, ids))
        ids, starts, first = ids[order], starts[order], first[order]
        ends = starts + lengths[order]
        rows = []
        for a, b in zip(cuts := [0, *(np.flatnonzero(np.diff(ids)) + 1)], [*cuts[1:], len(ids)]):
            reach = np.maximum.accumulate(ends[a:b])
            new = [a, *(np.flatnonzero(starts[a + 1:b] > reach[:-1]) + a + 1), b]
            rows += [(ids[i], starts[i], reach[j - 1 - a], np.unique(first[i:j])) for i, j in zip(new, new[1:])]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))], names=["doc_id", "start", "end", "first_ids"])

    sent = docs.mapInArrow(send, "bucket long, " + ", ".join(f"{n} binary" for n in names))
    repeats = sent.groupBy("bucket").applyInArrow(
        compare, "docs long, doc binary, start binary, length binary, first binary")
    return repeats.groupBy("docs").applyInArrow(join, "doc_id long, start long, end long, first_ids array<long>")


def repeated_passages(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Passages of documents that occur in a document with a smaller id.

    A passage is made of whole words and has at least ``min_passage`` bytes. Chunks whose digest occurs
    in several documents show where passages can be; there, windows of words are compared to find
    them from their first word to their last. All passages of 100 bytes and more are found, and most
    shorter ones. Passages that touch or overlap are joined. Returns ``doc_id, start, end`` (byte
    offsets in the UTF-8 text) and ``first_ids``, earlier documents that hold its parts. The first copy
    of a passage is not listed; repeats within one document are not looked for. Null and empty texts
    have no passages. Expects unique integer ids; rows without one are left out, and other columns are
    not read.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, size // _BLOCK_BYTES)
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    places = stored(_repeats(texts, chunks, buckets, with_first=True).groupBy("doc_id")
                    .agg(F.array_sort(F.collect_list("start")).alias("starts"),
                         F.array_sort(F.collect_list("end")).alias("ends")), "repeated-chunks")

    def near(text, low, high):
        starts, ends = windows(text, min_passage)
        # The last place that begins before a window must reach to its end.
        place = np.searchsorted(np.array(low) - MARGIN, starts, side="right") - 1
        reach = np.maximum.accumulate(np.array(high)) + MARGIN
        inside = (place >= 0) & (ends <= reach[np.maximum(place, 0)])
        return starts[inside], ends[inside]

    return stored(_repeats(texts.join(places, "doc_id"), near, buckets, with_first=False), "passages")


def without_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all their columns, each repeated passage cut from its later documents."""
    spans = (repeated_passages(docs, **options).groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cut")))
    text = F.col("text").cast("binary")
    # The text up to each passage, then the rest; offsets count bytes from 0.
    kept = F.aggregate(
        "_cut", F.struct(F.lit(b"").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda acc, s: F.struct(F.concat(acc.text, F.substring(
            text, (acc.at + 1).cast("int"), (s.start - acc.at).cast("int"))).alias("text"),
            s.end.alias("at")),
        lambda acc: F.concat(acc.text, F.substring(text, (acc.at + 1).cast("int"), F.length(text)))
        .cast("string"))
    return (docs.join(spans, "doc_id", "left")
            .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(kept))
            .select(*docs.columns))


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of all documents that occur in earlier ones."""
    return repeated_passages(documents(spark, tables_dir))
