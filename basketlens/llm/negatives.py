"""Hard negatives: vectors of another label that score just below an anchor's positives.

Anchors are dealt to blocks, and the anchors of a block are linked to a spanning tree
of short edges.  Only the root is compared with every candidate.  A score differs between
the two ends of an edge by at most the edge's length times the candidate's, so each
anchor's scores lie between bounds that follow from those of its parent.  Candidates
whose bounds don't meet the range that an anchor asks for are passed over, the others
are scored exactly.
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
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these hundredths of the positive's.
LEAST_SHARE, MOST_SHARE = 50, 95
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 128

_ANY = 1 << 62


def labelled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the floor of ``scale`` times each component.

    Rows without a ``vec_id``, label or vector, or with a null or non-finite component,
    are left out.  Of rows that share a ``vec_id``, the one with the smallest label and then
    the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    row = F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("v"))
    return usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points in an order in which parents come first, the parent of each point, and the length of the edge to it."""
    n = len(points)
    parent, edge, order = np.zeros(n, "i8"), np.full(n, np.inf), np.zeros(n, "i8")
    open_ = np.ones(n, bool)
    last = 0
    for i in range(n):
        order[i], open_[last] = last, False
        away = np.sqrt(((points - points[last]) ** 2).sum(1))
        nearer = open_ & (away < edge)
        edge[nearer], parent[nearer] = away[nearer], last
        last = int(np.argmin(np.where(open_, edge, np.inf)))
    return order, parent, edge


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    found = np.zeros((len(lengths), int(lengths.max(initial=0))), "<i8")
    found[np.arange(found.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return found


def _packed(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Rows of ``vec_id``, ``label``, ``v`` and further lists of numbers, up to ``size`` to a block."""
    names = [f"{prefix}_{name}" for name in rows.columns]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, size):
                ids, labels, *lists = whole.slice(start, size).columns
                parts = [ids.to_numpy().astype("<i8"), labels.to_numpy().astype("<i8"), *map(_matrix, lists)]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], names)

    return rows.mapInArrow(task, ", ".join(f"{name} binary" for name in names))


def _read(ids: bytes, *parts: bytes) -> list[np.ndarray]:
    n = len(ids) // 8
    first, *others = (np.frombuffer(p, "<i8") for p in (ids, *parts))
    return [first, others[0], *(p.reshape(n, -1) for p in others[1:])]


def _aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices as wide as the narrower one's vectors need, in a type that adds up their products exactly."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    largest = max(float(np.abs(m.astype("f8")).max(initial=0)) for m in (a, b))
    return (a.astype("f8"), b.astype("f8")) if largest**2 * width < 2**52 else (a, b)


def scan_block(
    anchors: list[np.ndarray], rows: list[np.ndarray], k: int, same_label: bool, floors: dict[tuple[int, int], float]
) -> tuple[list[tuple[int, int, np.ndarray, np.ndarray]], int]:
    """The best ``k`` candidates of a block for each anchor and range, and how many scores were computed.

    ``floors`` remembers a score that ``k`` candidates of earlier blocks reach, for each anchor and range.
    """
    anchor_ids, anchor_labels, points, low, high = anchors
    ids, labels, vectors = rows
    points, vectors = _aligned(points, vectors)
    length = np.sqrt((vectors.astype("f8") ** 2).sum(1)) * (1 + 1e-9)
    order, parent, edge = spanning_tree(points.astype("f8"))
    least, most = np.empty((2, len(points), len(ids)))
    found, scored = [], 0
    for a in order.tolist():
        if a == order[0]:
            reach = np.sqrt((points[a].astype("f8") ** 2).sum()) * length
            least[a], most[a] = -reach, reach
        else:
            change = edge[a] * length + 1e-6
            least[a], most[a] = least[parent[a]] - change, most[parent[a]] + change
        fits = ((labels == anchor_labels[a]) == same_label) & (ids != anchor_ids[a])
        open_ = np.full(len(ids), a == order[0])
        ranges = [s for s in range(low.shape[1]) if low[a, s] <= high[a, s]]
        for s in ranges:
            floor = max(low[a, s], floors.get((int(anchor_ids[a]), s), -np.inf))
            sure = least[a][fits & (least[a] >= low[a, s]) & (most[a] <= high[a, s])]
            if len(sure) >= k:
                floor = max(floor, np.partition(sure, -k)[-k])
            open_ |= fits & (most[a] >= floor) & (least[a] <= high[a, s])
        at = np.flatnonzero(open_)
        score = vectors[at] @ points[a]
        least[a, at] = most[a, at] = score
        scored += len(at)
        for s in ranges:
            own = np.flatnonzero(fits[at] & (score >= low[a, s]) & (score <= high[a, s]))
            best = own[np.lexsort((ids[at[own]], -score[own]))[:k]]
            if len(best) == k:
                key = int(anchor_ids[a]), s
                floors[key] = max(floors.get(key, -np.inf), float(score[best[-1]]))
            found.append((int(anchor_ids[a]), s, ids[at[best]], score[best].astype("i8")))
    return found, scored


def best_in_ranges(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` highest scores of each anchor within each range that it asks for.

    ``vectors`` has ``vec_id``, ``label`` and ``v``; ``anchors`` has ``low`` and ``high`` as well, the
    bounds of its ranges.  Candidates have the anchor's label, or any other one.
    Returns ``anchor_id``, ``range`` (from 0), ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``.  Blocks of anchors meet blocks of vectors, and only the best
    candidates leave a task.
    """
    folder = run_folder(vectors.sparkSession, "ranges")
    blocks = _packed(vectors.select("vec_id", "label", "v"), BLOCK_ROWS, "row")
    # Neighbours in this order are often near each other, which makes short edges.
    sorted_ = anchors.select("vec_id", "label", "v", "low", "high").repartitionByRange(-(-anchors.count() // BLOCK_ANCHORS) or 1, "v")
    asked = saved(_packed(sorted_.sortWithinPartitions("v"), BLOCK_ANCHORS, "anchor"), f"{folder}/anchors")
    pairs = every_pair(saved(blocks, f"{folder}/vectors"), asked, "row_vec_id")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[tuple[int, int], float] = {}
        for batch in batches:
            for parts in zip(*batch.columns):
                values = [part.as_py() for part in parts]
                found, _ = scan_block(_read(*values[:5]), _read(*values[5:]), k, same_label, floors)
                sizes = [len(f[2]) for f in found]
                if sum(sizes):
                    columns = [np.repeat([f[i] for f in found], sizes) for i in (0, 1)] + [np.concatenate([f[i] for f in found]) for i in (2, 3)]
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype("i8")) for c in columns], ["anchor_id", "range", "vec_id", "score"])

    columns = [f"anchor_{c}" for c in ("vec_id", "label", "v", "low", "high")] + [f"row_{c}" for c in ("vec_id", "label", "v")]
    best = pairs.select(*columns).mapInArrow(task, "anchor_id bigint, range bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("anchor_id", "range", "rank", "vec_id", "score")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score clearly less.

    Both tables come from :func:`labelled_vectors`; anchors are rows of ``vectors``.  A score
    is the inner product with the anchor.  Positives are the first rows of the anchor's
    label, negatives the first ones of other labels between 50% and 95% of the
    positive's score.  A positive without such a row has none here; nor has one with a
    negative score.  An empty table gives an empty result.
    """
    folder = run_folder(vectors.sparkSession, "negatives")
    everything = anchors.withColumn("low", F.array(F.lit(-_ANY))).withColumn("high", F.array(F.lit(_ANY)))
    near = saved(
        best_in_ranges(vectors, everything, positives, True).select(
            "anchor_id", (F.col("rank") - 1).cast("bigint").alias("range"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        f"{folder}/positives",
    )
    low, high = (F.col("positive_score") * LEAST_SHARE + 99) / 100, F.col("positive_score") * MOST_SHARE / 100
    listed = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("range", F.floor(low).alias("low"), F.floor(high).alias("high")))).alias("ranges"))
    padding = F.array_repeat(F.struct(F.lit(0).cast("bigint").alias("range"), F.lit(1).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high")), positives)
    full = F.slice(F.concat("ranges", padding), 1, positives)
    asking = anchors.join(listed, anchors["vec_id"] == listed["anchor_id"]).select(
        "vec_id", "label", "v", F.transform(full, lambda r: r["low"]).alias("low"), F.transform(full, lambda r: r["high"]).alias("high")
    )
    found = best_in_ranges(vectors, saved(asking, f"{folder}/anchors"), negatives, False)
    return found.join(near, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
