"""Near-duplicate embeddings, found through an inverted multi-index.

Both halves of the unit vectors have a codebook of their own.  A vector's two nearest
codewords name its cell in the product grid.  Each vector visits cells in the order of
the distance to both codewords, as many as pairs at the threshold need for the target
recall, and is compared there in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import components, forest
from basketlens.llm.runs import repeated
from basketlens.llm.storage import run_folder, saved

LEAST_COSINE = 0.93
CODEWORDS = 16
TARGET_RECALL = 0.97
#: Vectors that the codebooks are fitted on, about.
SAMPLE = 5000
#: A cell that more vectors visit is split into parts of about this size, which meet two by two.
PART_ROWS = 4096


def codebook(rows: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """Centres of ``size`` clusters of the rows, by k-means from a fixed start."""
    centres = rows[np.random.default_rng(0).permutation(len(rows))[:size]]
    for _ in range(rounds):
        near = distances(rows, centres).argmin(1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * rows @ centres.T


def units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype("f8")
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def traverse(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """The ``count`` nearest cells of each unit vector, nearest first.

    Codewords are ordered by distance in each half.  The cell at places (a, b) follows
    all (a + 1)(b + 1) cells at places up to it, so only few can be among the nearest.
    """
    half = len(books[0][0])
    far = distances(rows[:, :half], books[0]), distances(rows[:, half:], books[1])
    order = [np.argsort(f, axis=1, kind="stable") for f in far]
    sorted_far = [np.take_along_axis(f, o, 1) for f, o in zip(far, order)]
    a, b = np.array([(a, b) for a in range(len(books[0])) for b in range(len(books[1])) if (a + 1) * (b + 1) <= count]).T
    nearest = np.argsort(sorted_far[0][:, a] + sorted_far[1][:, b], axis=1, kind="stable")[:, :count]
    first, second = (np.take_along_axis(o, p[nearest], 1) for o, p in zip(order, (a, b)))
    return first * len(books[1]) + second


def cells_to_visit(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """Cells that a vector must visit so that the given share of pairs at the threshold meet."""
    aside = np.random.default_rng(1).standard_normal(rows.shape)
    aside = units(aside - (aside * rows).sum(1, keepdims=True) * rows)
    other = cosine * rows + np.sqrt(1 - cosine**2) * aside
    every = len(books[0]) * len(books[1])
    ways = [traverse(r, books, every) for r in (rows, other)]
    steps = np.minimum(*[(way == home[:, :1]).argmax(1) for way, home in zip(ways, reversed(ways))])
    return int(np.quantile(steps, recall, method="higher")) + 1


def compare(vectors: np.ndarray, number: np.ndarray, home: np.ndarray, visits: np.ndarray, guest: np.ndarray, cosine: float, among: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the connected vectors among those that meet in a part of a cell, their
    links, and the smallest position each is connected to.

    Residents are compared with guests and, if ``among``, with each other.  A resident counts a guest
    only if it doesn't visit the guest's own cell, where it would count it again.  A vector whose links all count elsewhere is still
    returned, since it can be what joins another one to its component.
    """
    links, root = np.zeros(len(vectors), "i8"), np.arange(len(vectors))
    resident = np.flatnonzero(~guest)
    asking = np.arange(len(vectors)) if among else np.flatnonzero(guest)
    for start in range(0, len(asking), 512):
        rows = asking[start : start + 512]
        near = vectors[rows] @ vectors[resident].T >= cosine
        near &= rows[:, None] != resident
        links[rows] += near @ number[resident]
        visitors = np.flatnonzero(guest[rows])
        unseen = near[visitors] & ~(visits[resident][None, :, :] == home[rows[visitors]][:, None, None]).any(2) if len(visitors) else near[visitors]
        links[resident] += number[rows[visitors]] @ unseen
        left, right = near.nonzero()
        root = forest(len(root), root[rows[left]], root[resident[right]])[root]
    kept = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
    return kept, links[kept], root[kept]


def meetings(placed: DataFrame, part_rows: int) -> DataFrame:
    """The vectors of each task's groups, by ``key``: one part's residents of a cell, and one part's guests.

    All that visit a cell are dealt to its parts.  Residents are guests in the other
    parts, and meet each other where both parts are the same (``among``).  So a group
    holds two parts at most, however many vectors a cell has.
    """
    cell = ["label", "size", "cell"]
    visiting = placed.select("*", F.size("embedding").alias("size"), F.posexplode("visits").alias("place", "cell"))
    parts = visiting.groupBy(*cell).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"), F.min("place").alias("nearest"))
    # Where no vector is at home, none is compared.
    seen = visiting.join(parts.where("nearest = 0").drop("nearest"), cell)
    own, every, resident = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1), F.col("place") == 0

    def group(home: F.Column, other: F.Column, guest: bool) -> F.Column:
        return F.struct(home.alias("home"), other.alias("other"), F.lit(guest).alias("guest"))

    at_home = F.transform(F.filter(every, lambda p: resident), lambda p: group(F.col("own"), p, False))
    away = F.transform(F.filter(every, lambda p: ~resident | (p != F.col("own"))), lambda p: group(p, F.col("own"), True))
    return seen.withColumn("own", own).withColumn("meets", F.explode(F.concat(at_home, away))).select(
        F.xxhash64(*cell, "meets.home", "meets.other").alias("key"),
        "node",
        "embedding",
        "number",
        "visits",
        "meets.guest",
        (F.col("meets.home") == F.col("meets.other")).alias("among"),
    )


def near_duplicates(
    vectors: DataFrame, cosine: float = LEAST_COSINE, codewords: int = CODEWORDS, recall: float = TARGET_RECALL
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of each row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors with equal labels
    are linked from ``cosine`` on.  Rows with a null label, and vectors that are null,
    empty, zero or hold a null or non-finite component, have no link.  Vectors of
    different length are never compared.  Equal vectors are compared once, with their
    number.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "multi-index")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = saved(
        rows.where("usable").groupBy("label", "embedding").agg(F.count("*").alias("number"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        f"{folder}/classes",
    )
    chance = F.shiftrightunsigned(F.xxhash64("embedding"), 11) / F.lit(float(1 << 53))
    books, count = {}, {}
    for n, total in classes.groupBy(F.size("embedding")).count().collect():
        sample = classes.where((F.size("embedding") == n) & (chance < SAMPLE / total)).select("embedding").toArrow()
        known = units(np.array(sample["embedding"].to_pylist(), "f8").reshape(-1, n)) if len(sample) else np.eye(1, n)
        books[n] = codebook(known[:, : n // 2], codewords), codebook(known[:, n // 2 :], codewords)
        count[n] = cells_to_visit(known[:1000], books[n], cosine, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1)).to_numpy()
            for n in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == n))
                rows = units(own.column(1).flatten().to_numpy().reshape(-1, n))
                cells = traverse(rows, books[n], count[n])
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))], ["node", "embedding", "label", "number", "visits"]
                )

    kind = dict(classes.dtypes)
    schema = f"node bigint, embedding {kind['embedding']}, label {kind['label']}, number bigint, visits array<int>"
    placed = saved(classes.select("node", "embedding", "label", "number").mapInArrow(visit, schema), f"{folder}/placed")
    meeting = meetings(placed, PART_ROWS)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in repeated(batches):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = rows.slice(start, end - start).combine_chunks()
                node, number, guest = (own[c].to_numpy() for c in ("node", "number", "guest"))
                embedding, visits = (own[c].combine_chunks().flatten().to_numpy().reshape(len(node), -1) for c in ("embedding", "visits"))
                kept, links, root = compare(units(embedding), number, visits[:, 0], visits, guest, cosine, own["among"][0].as_py())
                if len(kept):
                    yield pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(links), pa.array(node[root])], ["a", "links", "b"])

    met = saved(
        meeting.repartition("key").sortWithinPartitions("key").mapInArrow(task, "a bigint, links bigint, b bigint"), f"{folder}/links"
    )
    links = saved(met.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), f"{folder}/counts")
    member = classes.join(links, "node", "left").join(components(met.select("a", "b")), "node", "left")
    member = saved(member.withColumn("component", F.coalesce("component", "node")).drop("node"), f"{folder}/members")
    first = saved(member.groupBy("component").agg(F.min("first").alias("component_id")), f"{folder}/components")
    named = saved(
        member.join(first, "component").select(
            "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("number") - 1).alias("n_links"), "component_id"
        ),
        f"{folder}/named",
    )
    linked = rows.where("usable").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.union(rows.where("NOT usable").select("vec_id", F.lit(0).cast("bigint"), "vec_id"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of near-duplicates of every embedding; one of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
