"""Mixing sources to target weights.

The words of every source are counted first.  Each source gets a share of all
words by its weight, but at most a fixed number of repetitions; what it cannot
take is shared among the others.  The repetition rate of a source is its target
over its words: a document is emitted floor(rate) times, and once more with the
remaining fraction as probability, drawn from a hash of the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import documents, run_folder, saved

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    spark: SparkSession, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS
) -> DataFrame:
    """Words and target of each source, from one row ``(source, size)`` for each document.

    Sources are ordered by code point, null last, and take the weights in turn.
    A source's target is the smaller of its cap and ``level`` times its weight;
    the level rises until the targets add up to all words.  One row for each
    source passes through one task.
    """
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int")))
        .withColumn("cap", F.lit(most) * F.col("source_size"))
    )
    table = saved(ranked, run_folder(spark, "sources"))
    # Sources reach their cap in the order of cap over weight.  The last source that is
    # capped is the last one whose cap the level over it and all before it still reaches.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (
        table.withColumn("level", level)
        .withColumn("level", F.min_by(open_level, F.when(open_level.isNotNull(), F.struct(F.col("cap") / F.col("weight"), "place"))).over(everything))
        .select(
            F.col("source").alias("target_source"),
            "source_size",
            F.coalesce(F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")), F.col("cap").cast("double")).alias("target"),
        )
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
    seed: int = SEED,
    into: str = "mix",
) -> DataFrame:
    """``docs`` with the column ``into``: ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a column of the name ``into`` is
    replaced.  ``size`` counts the words of the text, 0 for a null or empty one.  A
    source without words has target 0, and its documents no copies.  Repeated rows
    get equal numbers of copies.  An empty table stays empty.
    """
    spark = docs.sparkSession
    sizes = docs.select("source", word_count().alias("size"))
    targets = saved(source_targets(spark, sizes, weights, most), run_folder(spark, "targets"))
    rate = F.least(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0), F.lit(float(most)))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) / F.lit(float(1 << 53))
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
    rows = docs.drop(into).select(F.struct("*").alias("doc"))
    return rows.join(targets, F.col("doc.source").eqNullSafe(F.col("target_source"))).select(
        "doc.*", F.struct(word_count("doc.text").alias("size"), "source_size", "target", copies.alias("copies")).alias(into)
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix(documents(spark, root)).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
