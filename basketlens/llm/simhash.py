"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are compared through a table of their Hamming distances to reference
fingerprints: zero, and one reference for each pair of neighbouring bits.  By the
triangle inequality, no distance of two fingerprints that differ in d bits differs
by more than d; and each differing bit changes only one pair's distance against
that to zero.  With the pairs in d + 2 groups, at least two groups agree entirely.
So fingerprints meet once for each choice of two groups, under the distances of
both; pairs there are discarded by their largest difference in any distance, and
what is left is verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import components, forest
from basketlens.llm.runs import repeated
from basketlens.llm.storage import documents, run_folder, saved

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
#: Reference fingerprints beside zero: one for each pair of neighbouring bits.
REFERENCES = tuple(3 << bit for bit in range(0, 64, 2))


#: Groups of references whose distances two near fingerprints share.
AGREEING = 3


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if it is set in more than half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = np.frombuffer(b"".join([digest(join(s), SEED) for s in shingles]), "u1").reshape(-1, 8)
    ones = np.zeros(64, "i8")
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)], axis=1).sum(0, "i8")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a ``text_hash`` and ``bits``, the fingerprint as a signed integer, of each row."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.array(found, "u8").view("i8"))], ["doc_id", "text_hash", "bits"]
            )

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_hash"), text).mapInArrow(
        task, "doc_id bigint, text_hash bigint, bits bigint"
    )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def distance_table(prints: DataFrame, groups: int, agreeing: int) -> DataFrame:
    """``bits``, its ``distances`` to zero and the references, and one ``key`` for each choice of ``agreeing`` groups."""
    to_zero = F.bit_count("bits")
    to_pairs = [F.bit_count(F.col("bits").bitwiseXOR(F.lit(_signed(r)))) for r in REFERENCES]
    table = prints.select("bits", F.array(to_zero, *to_pairs).cast("array<tinyint>").alias("distances"))
    # A pair's distance against that to zero is -2, 0 or 2: one digit of the group's value.
    digit = [(F.get("distances", F.lit(i + 1)) - F.get("distances", F.lit(0))).cast("bigint") / 2 + 1 for i in range(len(REFERENCES))]
    value = [
        sum((digit[i].cast("bigint") * 3**place for place, i in enumerate(range(g, len(REFERENCES), groups))), F.lit(0))
        for g in range(groups)
    ]
    keys = [F.xxhash64(F.lit(i), *chosen) for i, chosen in enumerate(combinations(value, agreeing))]
    return table.select(F.explode(F.array(*keys)).alias("key"), "bits", "distances")


def links_in_group(bits: np.ndarray, distances: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints that differ in at most ``most`` bits, each pair once."""
    left, right = [], []
    for i in range(len(bits) - 1):
        near = np.arange(i + 1, len(bits))
        for columns in (slice(0, 1), slice(1, None)):
            near = near[np.abs(distances[near, columns] - distances[i, columns]).max(1) <= most]
        near = near[np.bitwise_count(bits[near] ^ bits[i]) <= most]
        left.append(np.full(len(near), i))
        right.append(near)
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` within ``most`` bits of each other.

    Links that others imply are left out: each group gives at most one for each
    fingerprint in it.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in repeated(batches):
            bits = rows.column(1).to_numpy()
            distances = rows.column(2).combine_chunks().flatten().to_numpy().reshape(len(bits), -1)
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = bits[start:end]
                root = forest(len(own), *links_in_group(own.view("u8"), distances[start:end], most))
                linked = np.flatnonzero(root != np.arange(len(own)))
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[root[linked]])], ["a", "b"])

    return (
        distance_table(prints, most + AGREEING, AGREEING)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(task, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits``, ``component`` and ``component_id`` of each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are compared by their words
    between ASCII white space, with A-Z in lower case.  A text of fewer words than a
    shingle has one shingle; a null, empty or blank one has fingerprint zero.
    ``component_id`` is the smallest ``doc_id`` that the row reaches through
    fingerprints at most ``most`` bits apart; null ids are only chosen where there is
    no other.  ``component`` tells components apart where ids repeat.  An empty table
    gives an empty result.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    prints = saved(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), f"{folder}/distinct")
    linked = components(near_links(distinct, most)).withColumnRenamed("node", "bits")
    member = distinct.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    member = saved(member, f"{folder}/members")
    first = saved(member.groupBy("component").agg(F.min("first").alias("component_id")), f"{folder}/components")
    named = saved(member.join(first, "component").select("bits", "component", "component_id"), f"{folder}/named")
    return prints.join(named, "bits").select("doc_id", "text_hash", "bits", "component", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """One row of ``docs`` from each component of near-duplicates: that with the smallest ``doc_id``.

    Of rows with that id, the smallest hash of the text decides; rows that have both in
    common are equal but for other columns, and any one of them stays.
    """
    found = near_duplicates(docs, shingle_words, most)
    texts = found.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "rows")).alias("first")
    kept = saved(texts.groupBy("component").agg(first).select("first.*"), f"{run_folder(docs.sparkSession, 'simhash')}/kept")
    same = docs["doc_id"].cast("bigint").eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs["text"].cast("string")) == kept["text_hash"])
    single = docs.join(kept.where("rows = 1"), same, "left_semi")
    return single.unionAll(docs.join(kept.where("rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
