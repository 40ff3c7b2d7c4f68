"""Language identification in two steps: the language family, then the language.

Texts are counted by the three-byte sequences of their letters.  Linear support
vector machines tell the families apart, and within a family each pair of
languages has a machine of its own; the language that wins most pairs is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import documents

#: A language that isn't listed is a family of its own.
FAMILIES = {
    **dict.fromkeys(("da", "de", "en", "is", "nl", "no", "sv"), "germanic"),
    **dict.fromkeys(("ca", "es", "fr", "gl", "it", "pt", "ro"), "romance"),
    **dict.fromkeys(("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"), "slavic"),
}
#: Labelled documents of each language that the machines are trained on, about.  Their
#: profiles, 4 KB each, meet on the driver.
EXAMPLES = 1000
PASSES = 12
SLOTS = 1024
UNKNOWN = "und"

# ASCII other than letters counts as a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letter_profile(text: str, slots: int = SLOTS) -> np.ndarray:
    """Root counts of three-byte sequences over hashed slots, of length one."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", "u1").astype("u4")
    codes = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:])[(raw[:-2] != 32) | (raw[1:-1] != 32)]
    counts = np.sqrt(np.bincount((codes * np.uint32(2654435761)) >> 16 & (slots - 1), minlength=slots))
    return (counts / max(1.0, np.linalg.norm(counts))).astype("f4")


def _examples(labelled: DataFrame, per_language: int, slots: int) -> DataFrame:
    """About ``per_language`` profiles of each language, chosen by a hash of the row."""
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    shares = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [letter_profile(t.as_py(), slots).tolist() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float32()))], ["lang", "profile"])

    chosen = labelled.where(chance < shares[F.col("lang")] if counts else F.lit(False)).select("lang", "text")
    return chosen.mapInArrow(task, "lang string, profile array<float>")


def fit_machine(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = PASSES) -> np.ndarray:
    """Weights of the linear machine that tells ``positive`` rows from the others.

    Squared hinge loss, by coordinate descent on the dual: each row in turn moves the
    weights to its own optimum.
    """
    signed = np.where(positive, 1.0, -1.0)[:, None] * rows
    slack = 0.5 / cost
    step = 1 / ((signed**2).sum(1) + slack)
    weights, dual = np.zeros(rows.shape[1]), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)).tolist():
            moved = max(0.0, dual[i] - (signed[i] @ weights - 1 + slack * dual[i]) * step[i])
            if moved != dual[i]:
                weights += (moved - dual[i]) * signed[i]
                dual[i] = moved
    return weights


def train(labelled: DataFrame, per_language: int = EXAMPLES, slots: int = SLOTS) -> dict:
    """Machines for the families and for each pair of languages of a family.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``, none null.
    """
    examples = _examples(labelled, per_language, slots).toArrow().combine_chunks()
    rows = np.hstack([examples["profile"].combine_chunks().flatten().to_numpy().reshape(-1, slots), np.ones((len(examples), 1))])
    lang = np.array(examples["lang"].to_pylist(), object)
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        families.setdefault(FAMILIES.get(name, name), []).append(name)
    machines: dict = {"families": families, "family": {}, "pair": {}}
    for family, members in families.items():
        if len(families) > 1:
            machines["family"][family] = fit_machine(rows, np.isin(lang, members))
        for a, b in combinations(members, 2):
            own = (lang == a) | (lang == b)
            machines["pair"][a, b] = fit_machine(rows[own], lang[own] == a)
    return machines


def classify(profiles: np.ndarray, machines: dict) -> tuple[list[str], np.ndarray]:
    """Language and score of each profile."""
    rows = np.hstack([profiles, np.ones((len(profiles), 1), "f4")])

    def sure(weights: np.ndarray, of: slice | np.ndarray = slice(None)) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(4 * (rows[of] @ weights), -30, 30)))

    names = list(machines["families"])
    family = np.zeros(len(rows), int)
    score = np.ones(len(rows))
    if machines["family"]:
        by_family = np.stack([sure(machines["family"][n]) for n in names])
        family, score = by_family.argmax(0), by_family.max(0)
    found = np.full(len(rows), UNKNOWN, object)
    for i, name in enumerate(names):
        own, members = np.flatnonzero(family == i), machines["families"][name]
        wins, margin = np.zeros((len(members), len(own))), np.zeros((len(members), len(own)))
        for a, b in combinations(range(len(members)), 2):
            first = sure(machines["pair"][members[a], members[b]], own)
            wins[a] += first >= 0.5
            wins[b] += first < 0.5
            margin[a] += first
            margin[b] += 1 - first
        best = (wins + margin / len(members) / 2).argmax(0)
        found[own] = np.array(members, object)[best]
        if len(members) > 1:
            score[own] *= margin[best, np.arange(len(own))] / (len(members) - 1)
    return found.tolist(), score


def identify(docs: DataFrame, machines: dict, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every text
    if the machines know no language.  An empty table gives an empty result.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = [t.as_py() for t in batch.column(1)]
                known = [i for i, t in enumerate(texts) if t and machines["families"] and any(map(str.isalpha, t))]
                languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if known:
                    languages[known], scores[known] = classify(np.stack([letter_profile(texts[i], slots) for i in known]), machines)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        task, "doc_id bigint, lang_pred string, score double"
    )


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; every fourth one, by a checksum of its id, is held out of training."""
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = docs.where(~held_out & F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    machines = train(labelled.select("doc_id", "text", "lang"))
    return identify(docs, machines).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
