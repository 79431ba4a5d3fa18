"""Token-id files: documents as token ids, each compressed alone with one shared dictionary."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType)

from docspark.llm.common import documents, map_texts
from docspark.session import scratch_path

END_ID = 0
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 110 << 10
# The dictionary is trained on this many documents, the first in hash order, and of each on
# SAMPLE_BYTES of ids from a place chosen by hash; every document is encoded and compressed whole.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 64 << 10
# Memory for encoded text pieces in each Python worker, and what a piece takes besides its text.
CACHE_BYTES, PIECE_BYTES = 200 << 20, 150

# Byte-level tokenizers start a new piece at a space before a visible character.
_PIECE = re.compile(r" (?=\S)")


def _byte_alphabet() -> dict[int, str]:
    """The visible character that byte-level tokenizers write for each byte: itself where it is
    visible in Latin-1, else the next free one from 256 up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts piece by piece, so that a piece met again costs one lookup."""

    def __init__(self, tokenizer_file: str):
        # Spark runs one task per core; threads inside a task would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.alphabet = _byte_alphabet()
        self.cache: dict[str, bytes] = {}  # ids of each piece, keyed without its leading space
        self.cached_bytes = 0

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Adds pieces to the cache. Letters alone form one token sequence, which the model can
        encode without the splitting rules."""
        for piece in pieces:
            if piece.isalpha():
                word = (" " + piece).encode().decode("latin-1").translate(self.alphabet)
                self.cache[piece] = _packed([t.id for t in self.model.tokenize(word)])
        other = [p for p in pieces if not p.isalpha()]
        for start in range(0, len(other), 10_000):
            part = other[start:start + 10_000]
            self.cache.update(zip(part, self._whole([" " + p for p in part])))
        self.cached_bytes += sum(PIECE_BYTES + len(p) + len(self.cache[p]) for p in pieces)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids per text, with the end id."""
        if self.cached_bytes > CACHE_BYTES:
            self.cache.clear()
            self.cached_bytes = 0
        pieces, new = [], set()
        for text in texts:
            parts = text.split(" ")
            unknown = set(parts[1:]).difference(self.cache)
            if any(not p or p[0].isspace() for p in unknown):  # white space after a space
                parts = _PIECE.split(text)
                unknown = set(parts[1:]).difference(self.cache)
            pieces.append(parts)
            new |= unknown
        self._learn(list(new))
        end = _packed([END_ID])
        return [first + b"".join(map(self.cache.__getitem__, parts[1:])) + end
                for first, parts in zip(self._whole([p[0] for p in pieces]), pieces)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """The Python worker's encoder, kept from task to task."""
    return Encoder(tokenizer_file)


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A compression dictionary for serialized ids; empty if the corpus is too small for one."""
    chosen = (docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
              .distinct())
    sample = docs.join(F.broadcast(chosen), "doc_id")  # at most SAMPLE_DOCUMENTS ids

    def part(ids: bytes) -> bytes:
        start = 4 * (zlib.crc32(ids) % (max(len(ids) - SAMPLE_BYTES, 0) // 4 + 1))
        return ids[start:start + SAMPLE_BYTES]

    def parts_of_ids():
        encoder = _encoder(tokenizer_file)
        return lambda texts: [(part(ids),) for ids in encoder.encode(texts)]

    encoded = map_texts(sample, [("ids", pa.binary())], setup=parts_of_ids, as_bytes=False)
    samples = [bytes(r[0]) for r in encoded.orderBy("doc_id", "ids").limit(SAMPLE_DOCUMENTS)
               .select("ids").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str,
                      block_bytes: int = BLOCK_BYTES) -> None:
    """Writes every document's token ids below ``path``, in ascending ``doc_id`` order.

    ``<path>/dictionary`` holds the shared dictionary and its SHA-256. ``<path>/blocks`` holds
    blocks of about ``block_bytes``: the separately compressed documents in one payload, and an
    index of their ids, token counts and offsets. Block rows carry their range of ids, so one
    document is found by reading one block and decompressing one frame. Spark's own Parquet
    writer commits the blocks, so lost executors and repeated tasks leave no partial output.

    Null or empty texts become a single end id. Null ids come first; repeated ids are all kept.
    Other columns are not read. An empty table writes no blocks.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)
    id_type = docs.schema["doc_id"].dataType
    schema = StructType([
        StructField("part", IntegerType()), StructField("first_token", LongType()),
        StructField("first_doc", id_type), StructField("last_doc", id_type),
        StructField("dictionary_hash", StringType()), StructField("doc_ids", ArrayType(id_type)),
        StructField("n_tokens", ArrayType(LongType())), StructField("offsets", ArrayType(LongType())),
        StructField("payload", BinaryType())])

    def encode(batches):
        part = TaskContext.get().partitionId()
        encoder = _encoder(tokenizer_file)
        compressor = zstandard.ZstdCompressor(level=3, **_compression(shared.value))
        first, tokens, ids, counts, offsets, payload = 0, 0, [], [], [0], []

        def block():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([ids[0]], id_arrow), pa.array([ids[-1]], id_arrow), pa.array([digest]),
                 pa.array([ids], pa.list_(id_arrow)), pa.array([counts], pa.list_(pa.int64())),
                 pa.array([offsets], pa.list_(pa.int64())), pa.array([b"".join(payload)], pa.binary())],
                names=schema.names)

        for batch in batches:
            id_arrow = batch.column(0).type
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                texts = ["" if t is None else t for t in piece.column(1).to_pylist()]
                for doc_id, encoded in zip(piece.column(0).to_pylist(), encoder.encode(texts)):
                    payload.append(compressor.compress(encoded))
                    ids.append(doc_id)
                    counts.append(len(encoded) // 4)
                    offsets.append(offsets[-1] + len(payload[-1]))
                    tokens += counts[-1]
                    if offsets[-1] >= block_bytes:
                        yield block()
                        first, ids, counts, offsets, payload = tokens, [], [], [0], []
        if ids:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, schema).write.parquet(f"{path}/blocks"))


def _dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, a checksum of its decompressed ids."""
    blocks = spark.read.parquet(f"{path}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"),
                                               lambda a, n: a + n).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    shared = spark.sparkContext.broadcast(_dictionary(spark, path))
    schema = StructType([StructField("doc_id", blocks.schema["first_doc"].dataType)]
                        + [StructField(n, LongType()) for n in ("start", "n_tokens", "ids_crc32")])

    def decode(batches):
        decompressor = zstandard.ZstdDecompressor(**_compression(shared.value))
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, counts, offsets, payload = (batch.column(i)[row] for i in range(5))
                counts, offsets = counts.values.to_numpy(), offsets.values.to_numpy()
                payload = memoryview(payload.as_buffer())
                sums = [zlib.crc32(decompressor.decompress(payload[a:b]))
                        for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + np.cumsum(counts) - counts),
                     pa.array(counts), pa.array(sums, pa.int64())], names=schema.names)

    return (blocks.join(F.broadcast(parts), "part")  # one row per written partition
            .select(F.col("part_start") + F.col("first_token"), "doc_ids", "n_tokens", "offsets",
                    "payload").mapInArrow(decode, schema))


def read_document(spark: SparkSession, path: str, doc_id) -> np.ndarray | None:
    """Token ids of one document, read through the index; None if it is not in the files."""
    block = (spark.read.parquet(f"{path}/blocks")
             .where((F.col("first_doc") <= F.lit(doc_id)) & (F.col("last_doc") >= F.lit(doc_id)))
             .where(F.array_contains("doc_ids", F.lit(doc_id))).first())
    if block is None:
        return None
    at = block["doc_ids"].index(doc_id)
    frame = block["payload"][block["offsets"][at]:block["offsets"][at + 1]]
    decompressor = zstandard.ZstdDecompressor(**_compression(_dictionary(spark, path)))
    return np.frombuffer(decompressor.decompress(bytes(frame)), "<u4")


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files in the shared folder and returns their index as read back.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR`` and must
    be readable on every executor.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_file
                      or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_index(spark, path)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, as an index with checksums."""
    return tokenized(documents(spark, tables_dir))
