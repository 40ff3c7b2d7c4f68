"""Packing: documents into training sequences of a fixed number of tokens.

Best-fit decreasing.  A document longer than a sequence is first cut into full
sequences; what is left of every document is placed, longest first, in the open
sequence with the least room that still holds it, which a segment tree indexed
by remaining room finds.  Each task packs blocks of the documents it reads, so
nothing is shuffled and a rerun of a lost task gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import documents
from basketlens.llm.tokens import worker_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Tokens that a task packs together; bounds its memory.
BLOCK_TOKENS = 8_000_000

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)


class OpenSequences:
    """Open sequences by remaining room, in a segment tree over the rooms 0 to ``size``."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``need``, and its room."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece of at most ``size`` tokens, and the number of sequences."""
    sequence, offset, used = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), 0
    tree = OpenSequences(size)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = tree.take(need)
        if found is None:
            found, used = (used, size), used + 1
        sequence[i], offset[i] = found[0], size - found[1]
        if found[1] > need:
            tree.put(found[0], found[1] - need)
    return sequence, offset, used


def pack_block(docs: list[tuple[int | None, bytes]], size: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of the encoded documents, and the next free sequence number."""
    rows = [
        (doc_id, start, min(size, len(ids) // 4 - start), len(ids) // 4, ids[4 * start : 4 * (start + size)])
        for doc_id, ids in docs
        for start in range(0, len(ids) // 4, size)
    ]
    doc_id, start, length, total, ids = zip(*rows)
    sequence, offset, used = best_fit(np.array(length), size)
    order = np.lexsort((offset, sequence))
    batch = pa.RecordBatch.from_arrays(
        [
            pa.array(doc_id, pa.int64()),
            pa.array(start, pa.int64()),
            pa.array(length, pa.int64()),
            pa.array(total, pa.int64()),
            pa.array(sequence + first_sequence),
            pa.array(offset),
            pa.array(ids, pa.binary()),
        ],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )
    return batch.take(pa.array(order)), first_sequence + used


def pack(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    ``docs`` needs the columns ``doc_id`` and ``text``.  ``ids`` holds the token
    ids of the piece as little-endian unsigned 32-bit integers; every document
    ends with ``end_id``, so a null or empty text is one token long.  The pieces
    of a sequence follow one another without a gap from offset 0.  Repeated rows
    are packed as often as they occur.
    """

    encoder = worker_encoder(docs.sparkSession, tokenizer_dir)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(), end_id.to_bytes(4, "little")
        block: list[tuple[int | None, bytes]] = []
        held, following = 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.append((doc_id, encode(text.as_py()) + end))
                held += len(block[-1][1]) // 4
                if held >= block_tokens:
                    out, following = pack_block(block, size, following)
                    block, held = [], 0
                    yield from _small(out)
        if block:
            yield from _small(pack_block(block, size, following)[0])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(task, SCHEMA)


def _small(batch: pa.RecordBatch, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return packed_pieces(documents(spark, root))


def packed_pieces(docs: DataFrame) -> DataFrame:
    return pack(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
