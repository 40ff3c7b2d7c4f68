"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each one gets the documents that the stage before
it kept, as a written table, and the folder of all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import mixing, packing, passages, simhash, storage, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below 0.5."""
    score = toxicity.fitted_scorer(spark, root, docs)
    return docs.where(score("text")["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return simhash.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that occur before.

    A letter of which a repeat took some bytes becomes a replacement character.
    """
    name = storage.unused_name(docs, "cut")
    text = F.make_valid_utf8(F.col(f"{name}.kept").cast("string"))
    changed = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return passages.remove_repeats(docs, into=name).select(*(changed.get(c, F.col(f"`{c}`")) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as its source's share asks for."""
    name = storage.unused_name(docs, "mix")
    copies = F.explode(F.sequence(F.lit(1), F.col(f"{name}.copies"))).alias(storage.unused_name(docs, "copy"))
    return mixing.mix(docs, into=name).where(f"{name}.copies > 0").select(*docs.columns, copies).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    folder = storage.run_folder(spark, "pipeline")
    docs = storage.documents(spark, root)
    for i, (_, stage) in enumerate(STAGES):
        docs = storage.saved(stage(spark, docs, root), f"{folder}/{i}")
    return docs
