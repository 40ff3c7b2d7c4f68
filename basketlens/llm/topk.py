"""Exact nearest vectors by inner product, searched column by column.

Vectors become whole numbers and are stored in blocks with one row for each
dimension.  A query adds up its products a few dimensions at a time.  What the
remaining dimensions can still add is at most the product of the remaining lengths
of both vectors, so candidates that can no longer reach the query's best rows are
dropped and the others are moved together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.blocks import every_pair
from basketlens.llm.storage import run_folder, saved

SCALE = 256
K = 5
#: Rows of a block, queries that meet it at once, and dimensions added at a time.
BLOCK_ROWS, BLOCK_QUERIES, STEP = 8192, 512, 8


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the floor of ``scale`` times each component.

    Vectors that are null or hold a null or non-finite component are left out; an empty one
    scores zero with every other.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )


def pack_rows(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of a partition: their ids, and one run of values for each dimension.

    Shorter vectors count as ending in zeros.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                lengths = pc.list_value_length(batch.column(1)).to_numpy()
                block = np.zeros((len(lengths), int(lengths.max())), "<i8")
                block[np.arange(block.shape[1]) < lengths[:, None]] = batch.column(1).flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column(0).to_numpy().astype("<i8").tobytes()]),
                        pa.array([np.ascontiguousarray(block.T).tobytes()]),
                    ],
                    ["ids", "columns"],
                )

    return vectors.select("vec_id", "v").mapInArrow(task, "ids binary, columns binary")


class Block:
    """Vectors of a block in columns, with their lengths from every ``STEP``-th dimension on."""

    def __init__(self, ids: bytes, columns: bytes):
        self.ids = np.frombuffer(ids, "<i8")
        whole = np.frombuffer(columns, "<i8").reshape(-1, len(self.ids))
        largest = float(np.abs(whole.astype("f8")).max(initial=0))
        # Doubles add up whole numbers exactly, and fast, as long as the sums stay below 2^53.
        self.columns = whole.astype("f8") if largest**2 * len(whole) < 2**52 else whole
        squares = np.cumsum((whole.astype("f8") ** 2)[::-1], 0)[::-1]
        self.remaining = np.sqrt(np.vstack([squares[::STEP], np.zeros(len(self.ids))]))


def best_rows(query: np.ndarray, left: np.ndarray, block: Block, own: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Rows that may be among the query's ``k`` best, their scores, and a score that ``k`` rows reach.

    ``left`` has the query's remaining lengths, ``own`` the rows that are the query itself.
    """
    size = min(len(query), len(block.columns))
    rows = np.delete(np.arange(len(block.ids)), own)
    score = np.zeros(len(rows), block.columns.dtype)
    for i, at in enumerate(range(0, size, STEP), 1):
        score = score + query[at : min(size, at + STEP)] @ block.columns[at : min(size, at + STEP), rows]
        more = left[i] * block.remaining[i][rows] * (1 + 1e-9) if at + STEP < size else np.zeros(len(rows))
        if len(rows) >= k:
            floor = max(floor, float(np.partition(score - more, -k)[-k]))
        keep = score + more >= floor
        rows, score = rows[keep], score[keep]
    best = np.lexsort((block.ids[rows], -score))[:k]
    return rows[best], score[best], floor


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables have ``vec_id`` and ``v``, whole numbers whose products fit in 64 bits.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  Rows with the query's ``vec_id`` are the query itself.  Without
    vectors or queries the result is empty.
    Blocks of queries meet blocks of vectors; only their best rows leave a task.
    """
    folder = run_folder(vectors.sparkSession, "top-k")
    gathered = queries.repartition(-(-queries.count() // BLOCK_QUERIES) or 1)
    asked = saved(pack_rows(gathered, BLOCK_QUERIES).toDF("query_ids", "query_columns"), f"{folder}/queries")
    pairs = every_pair(saved(pack_rows(vectors, BLOCK_ROWS), f"{folder}/vectors"), asked, "ids")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, float] = {}
        for batch in batches:
            for parts in zip(*batch.columns):
                ids, columns, query_ids, query_columns = (part.as_py() for part in parts)
                block, asking = Block(ids, columns), Block(query_ids, query_columns)
                order = np.argsort(block.ids, kind="stable")
                first, last = (np.searchsorted(block.ids, asking.ids, side, order) for side in ("left", "right"))
                found = []
                for q, query_id in enumerate(asking.ids.tolist()):
                    own = order[first[q] : last[q]]
                    rows, score, floors[query_id] = best_rows(
                        asking.columns[:, q], asking.remaining[:, q], block, own, k, floors.get(query_id, -np.inf)
                    )
                    found.append((np.full(len(rows), query_id), block.ids[rows], score.astype("i8")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(part)) for part in zip(*found)], ["query_id", "vec_id", "score"]
                )

    best = pairs.select("ids", "columns", "query_ids", "query_columns").mapInArrow(
        task, "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = saved(
        whole_numbers(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")), run_folder(spark, "whole-numbers")
    )
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
