"""Token files: the ids of a corpus as one wavelet matrix per shard.

A wavelet matrix keeps one bit plane for each bit of an id.  Each plane holds its
bit of every id in an order sorted by the higher bits, so a count of the ones
before a position leads from one plane to the next.  That is enough to read the id
at any position, to count an id before a position, and to find its k-th occurrence,
without decoding the rest.  Planes are cut into blocks that are compressed one by
one; the count of ones before each block is kept beside them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import documents, run_folder, saved
from basketlens.llm.tokens import worker_encoder

END_ID = 2
#: A shard is closed when it holds this many ids; a document lies in one shard.
SHARD_TOKENS = 1 << 18
BLOCK_BITS = 1 << 16

_HEAD = "<4sQQBI"
_MAGIC = b"WVM1"

SHARDS = "part int, start bigint, n_docs bigint, n_tokens bigint, shard binary"
TOKENS = "doc_id bigint, part int, start bigint, n_tokens bigint, ids binary"


def build(ids: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray) -> bytes:
    """The file of one shard: ``ids`` of its documents one after another."""
    bits = max(1, int(ids.max(initial=0)).bit_length())
    level = ids.astype("u2" if bits <= 16 else "u4")
    press = zstandard.ZstdCompressor(level=1).compress
    blocks, ones, zeros = [], [], []
    for bit in reversed(range(bits)):
        plane = (level & level.dtype.type(1 << bit)) != 0
        packed = np.packbits(plane)
        starts = range(0, len(packed), BLOCK_BITS // 8)
        before = np.cumsum(np.r_[0, np.add.reduceat(np.bitwise_count(packed), starts, dtype="i8")]) if starts else np.zeros(1, "i8")
        ones += before[:-1].tolist()
        blocks += [press(packed[s : s + BLOCK_BITS // 8]) for s in starts]
        zeros.append(n := len(level) - int(before[-1]))
        below = np.empty_like(level)
        np.compress(~plane, level, out=below[:n])
        np.compress(plane, level, out=below[n:])
        level = below
    names = np.array([d or 0 for d in doc_ids], "<i8").tobytes() + np.array([d is None for d in doc_ids], "?").tobytes()
    table = press(names + lengths.astype("<u8").tobytes())
    return b"".join(
        [
            struct.pack(_HEAD, _MAGIC, len(ids), len(doc_ids), bits, len(table)),
            table,
            np.array(zeros, "<u8").tobytes(),
            np.array(ones, "<u8").tobytes(),
            np.cumsum([0, *map(len, blocks)]).astype("<u8").tobytes(),
            *blocks,
        ]
    )


def _read_block(body: memoryview, ends: np.ndarray, per_plane: int, n_tokens: int, plane: int, block: int) -> np.ndarray:
    """The bits of one block of a plane."""
    k = plane * per_plane + block
    raw = zstandard.ZstdDecompressor().decompress(body[int(ends[k]) : int(ends[k + 1])])
    return np.unpackbits(np.frombuffer(raw, "u1"), count=min(BLOCK_BITS, n_tokens - block * BLOCK_BITS)).view(bool)


class Shard:
    """Reads one shard file."""

    def __init__(self, file: bytes):
        magic, self.n_tokens, self.n_docs, self.bits, table = struct.unpack_from(_HEAD, file)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        at = struct.calcsize(_HEAD) + table
        raw = zstandard.ZstdDecompressor().decompress(file[struct.calcsize(_HEAD) : at])
        missing = np.frombuffer(raw, "?", self.n_docs, 8 * self.n_docs).tolist()
        names = np.frombuffer(raw, "<i8", self.n_docs).tolist()
        self.doc_ids = [None if m else n for n, m in zip(names, missing)]
        self.lengths = np.frombuffer(raw, "<u8", self.n_docs, 9 * self.n_docs).astype("i8")
        self.per_plane = -(-self.n_tokens // BLOCK_BITS)
        n = self.bits * self.per_plane
        self.zeros = np.frombuffer(file, "<u8", self.bits, at).tolist()
        self.ones = np.frombuffer(file, "<u8", n, at + 8 * self.bits)
        self.ends = np.frombuffer(file, "<u8", n + 1, at + 8 * (self.bits + n))
        body = memoryview(file)[at + 8 * (self.bits + 2 * n + 1) :]
        self._block = partial(_read_block, body, self.ends, self.per_plane, self.n_tokens)
        # The cache doesn't refer to the shard, whose memory is thus free as soon as it is dropped.
        self.block = lru_cache(4 * self.bits)(self._block)
        self.body = body

    def _ones(self, plane: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        if at >= self.n_tokens:
            return self.n_tokens - self.zeros[plane]
        block, rest = divmod(at, BLOCK_BITS)
        return int(self.ones[plane * self.per_plane + block]) + int(np.count_nonzero(self.block(plane, block)[:rest]))

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for plane in range(self.bits):
            bit = bool(self.block(plane, at // BLOCK_BITS)[at % BLOCK_BITS])
            ones = self._ones(plane, at)
            at = self.zeros[plane] + ones if bit else at - ones
            found = 2 * found + bit
        return found

    def rank(self, token: int, end: int) -> int:
        """Occurrences of an id before position ``end``."""
        if token >> self.bits:
            return 0
        start = 0
        for plane in range(self.bits):
            a, b = self._ones(plane, start), self._ones(plane, end)
            start, end = (self.zeros[plane] + a, self.zeros[plane] + b) if token >> (self.bits - 1 - plane) & 1 else (start - a, end - b)
        return end - start

    def select(self, token: int, k: int) -> int | None:
        """Position of the k-th occurrence of an id, counted from 0; None if there are fewer."""
        if k < 0 or k >= self.rank(token, self.n_tokens):
            return None
        low, high = 0, self.n_tokens - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > k else (middle + 1, high)
        return low

    def plane(self, plane: int) -> np.ndarray:
        """All bits of a plane."""
        ends = self.ends[plane * self.per_plane : (plane + 1) * self.per_plane + 1].tolist()
        open_ = zstandard.ZstdDecompressor().decompress
        raw = b"".join([open_(self.body[a:b]) for a, b in zip(ends[:-1], ends[1:])])
        return np.unpackbits(np.frombuffer(raw, "u1"), count=self.n_tokens).view(bool)

    def decode(self) -> np.ndarray:
        """All ids in order."""
        level = np.zeros(self.n_tokens, "u2" if self.bits <= 16 else "u4")
        for plane in reversed(range(self.bits)):
            bits = self.plane(plane)
            above = np.empty_like(level)
            above[~bits] = level[: self.zeros[plane]]
            above[bits] = level[self.zeros[plane] :] | level.dtype.type(1 << (self.bits - 1 - plane))
            level = above
        return level.astype("<u4")


def write_tokens(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Encode the texts and write them under ``path`` in ascending ``doc_id`` order, nulls first.

    Every row of the written table is one shard, ``start`` ids after the beginning
    of its ``part``; the parts follow one another.  Each document ends with ``end_id``; null and empty texts
    have no other id.  Rows that repeat a ``doc_id`` are kept, in no fixed order.
    """

    encoder = worker_encoder(docs.sparkSession, tokenizer_dir)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = encoder(), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        names: list[int | None] = []
        held: list[bytes] = []
        start = size = 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            file = build(ids, names, np.array([len(h) // 4 for h in held]))
            values = [part], [start], [len(names)], [len(ids)], [file]
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
            return pa.RecordBatch.from_arrays(
                list(map(pa.array, values, kinds)), ["part", "start", "n_docs", "n_tokens", "shard"]
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(doc_id)
                held.append(encode(text.as_py()) + end)
                size += len(held[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    names, held, start, size = [], [], start + size, 0
        if names:
            yield shard()

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    # Small row groups keep a reader's memory at a few shards.
    return saved(
        ordered.mapInArrow(task, SHARDS), path, **{"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1"}
    )


def read_tokens(shards: DataFrame) -> DataFrame:
    """The documents of written shards: ``start`` counts the ids of all documents before."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, file in zip(*map(batch.column, range(3))):
                shard = Shard(file.as_py())
                ends = np.cumsum(np.r_[0, shard.lengths])
                # The documents' ids share one buffer.  (Arrow never frees memory views that it is given as values.)
                buffers = [None, pa.py_buffer((4 * ends).astype("<i4")), pa.py_buffer(shard.decode())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.doc_ids, pa.int64()),
                        pa.array([part.as_py()] * shard.n_docs, pa.int32()),
                        pa.array(ends[:-1] + start.as_py()),
                        pa.array(shard.lengths),
                        pa.Array.from_buffers(pa.binary(), shard.n_docs, buffers),
                    ],
                    ["doc_id", "part", "start", "n_tokens", "ids"],
                )

    # One row for each part, written so that its size is known before the join.
    offsets = saved(parts, run_folder(shards.sparkSession, "token-parts"))
    read = shards.select("part", "start", "shard").mapInArrow(task, TOKENS)
    return read.join(offsets, "part").select(
        "doc_id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents and read them back, with a checksum for each document."""
    shards = write_tokens(documents(spark, root), run_folder(spark, "tokens"))
    return read_tokens(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
