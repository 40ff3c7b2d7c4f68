"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their weights over all words of the examples.  A
word weighs more the fewer documents have it, and the more surely it sets toxic and
clean examples apart; none weighs nothing.

The nearest examples are exact, but few are compared in full.  The index keeps a list
of examples for each word, and cuts them into blocks.  Rare words are added up from
their lists.  For frequent words only the largest weight in each block is looked up,
which bounds what they can add; blocks that cannot reach the nearest examples are
skipped.

The neighbours vote with their similarity as weight and are returned as evidence.  How
often texts with such a vote are toxic is learnt from the examples, each judged by
the others, and gives the score.
"""

from __future__ import annotations

import io
import pickle
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import blake2b
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import documents, run_folder, saved

#: Labelled documents that the index is fitted on, about.
EXAMPLES = 20_000
NEIGHBOURS = 15
#: A word's toxic share counts as if so many more examples had it at the overall share.
PRIOR_EXAMPLES = 10
#: Examples in a block of the index, and texts that are weighed at once.
BLOCK, SLICE = 32, 500
#: Words with more than this share of the examples in their list count as frequent.
FREQUENT = 0.1

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words: each letter
# and the next one stand for a word.
_UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003FFFF"
_NO_SPACES = re.compile(f"[{_UNSPACED}]")
_SPACED, _LETTER = rf"[[\p{{L}}\p{{M}}]--[{_UNSPACED}]]+", rf"[[\p{{L}}\p{{M}}]&&[{_UNSPACED}]]"
_MIXED = regex.compile(rf"(?=({_LETTER}{{1,2}}|{_SPACED}))(?:{_LETTER}|{_SPACED})", regex.V1)
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
# ASCII other than letters counts as a space.
_ASCII_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def words(text: str | None) -> list[str]:
    """The whole words of a text in lower case; a null text has none."""
    lower = (text or "").lower()
    found = lower.encode("utf-8", "replace").translate(_ASCII_LETTERS).decode().split()
    if lower.isascii():
        return found
    if _NO_SPACES.search(lower):
        return _MIXED.findall(lower)
    return found if all(map(str.isalpha, found)) else _LETTERS.findall(" ".join(found))


class Shared:
    """An object that every worker process receives once and keeps.

    Only its contents are broadcast, so that workers don't need this package.  They are
    compressed, since the broadcast lies on the disks of the driver and of each executor.
    """

    def __init__(self, context: SparkContext, value: object):
        packed = io.BytesIO()
        with zstandard.ZstdCompressor(level=1).stream_writer(packed, closefd=False) as out:
            pickle.dump(vars(value), out, protocol=5)
        self.kind, self.contents = type(value), context.broadcast({"packed": packed.getvalue()})

    @property
    def value(self):
        held = self.contents.value
        if "packed" in held:
            with zstandard.ZstdDecompressor().stream_reader(held.pop("packed")) as packed:
                held.update(pickle.load(io.BufferedReader(packed, 1 << 20)))
        found = object.__new__(self.kind)
        found.__dict__ = held
        return found


def choose_examples(labels: DataFrame, docs: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """``doc_id``, ``toxic`` and ``text`` of about ``most`` labelled rows, chosen by a hash of their id."""
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = usable.where(chance < most / max(1, usable.count()))
    folder = run_folder(docs.sparkSession, "toxicity")
    # At most about EXAMPLES short rows, so the texts need no shuffle.
    return saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), f"{folder}/examples")


class Vocabulary:
    """The words of the examples, and the weight of each once it is known."""

    def __init__(self, terms: pa.Array, weight: np.ndarray | None = None):
        self.terms, self.weight = terms, weight

    @cached_property
    def places(self) -> dict[str, int]:
        return {word: i for i, word in enumerate(self.terms.to_pylist())}

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of each text's words, and their weights of length one.

        Text i has the places and weights from ``bounds[i]`` to ``bounds[i + 1]``.
        """
        found = [list(map(self.places.get, words(t.as_py()), repeat(-1))) for t in texts]
        place = np.fromiter(chain.from_iterable(found), "i8", sum(map(len, found)))
        row = np.repeat(np.arange(len(found)), list(map(len, found)))
        key, count = np.unique((row * len(self.terms) + place)[place >= 0], return_counts=True)
        row, place = np.divmod(key, max(1, len(self.terms)))
        value = (1 + np.log(count)) * self.weight[place]
        length = np.sqrt(np.bincount(row, value**2, len(found)))
        return np.searchsorted(row, np.arange(len(found) + 1)), place, value / length[row]


def weigh_words(examples: DataFrame, docs: DataFrame) -> Vocabulary:
    """Every word of the examples and its weight: the inverse document frequency over all
    of ``docs``, times how far the word's toxic share is from that of all examples."""

    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[toxic].update(set(words(text.as_py())))
        for toxic, found in enumerate(seen):
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array([toxic] * len(found), pa.int64()), pa.array(found.values(), pa.int64())], ["word", "toxic", "n"]
            )

    counted = examples.select(F.col("toxic").cast("int"), F.col("text").cast("string")).mapInArrow(count_labels, "word string, toxic bigint, n bigint")
    # The examples fit on one machine, and so do their words.
    found = counted.groupBy("word").agg(F.sum("n").alias("seen"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")).toArrow().sort_by("word")
    terms = found["word"].combine_chunks()
    shared = Shared(docs.sparkSession.sparkContext, Vocabulary(terms))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.places
        frequent = np.zeros(len(known), "i8")
        n = 0
        for batch in batches:
            n += batch.num_rows
            for text in batch.column(0):
                own = [p for w in set(words(text.as_py())) if (p := known.get(w)) is not None]
                frequent[own] += 1
        at = np.flatnonzero(frequent)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at]), pa.array(np.r_[n, frequent[at]])], ["place", "n"])

    partial = docs.select(F.col("text").cast("string")).mapInArrow(count_documents, "place bigint, n bigint")
    frequency = partial.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    frequent = np.zeros(len(terms) + 1, "i8")
    frequent[frequency["place"].to_numpy()] = frequency["n"].to_numpy()
    n, n_toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen, toxic = (found[c].to_numpy().astype("f8") for c in ("seen", "toxic"))
    rate = (n_toxic + 1) / (n + 2)
    share = (toxic + PRIOR_EXAMPLES * rate) / (seen + PRIOR_EXAMPLES)
    apart = share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate))
    # The last count is that of all documents.
    rarity = np.log((1 + frequent[-1]) / (1 + frequent[:-1])) + 1
    return Vocabulary(terms, rarity * np.sqrt(np.maximum(apart, 0) + 1e-4))


class ExampleIndex:
    """Inverted lists over distinct example vectors, with the largest weights of each block.

    Examples with equal vectors are one entry that carries their number, how many
    of them are toxic, and the smallest of their ids.  ``rows`` holds id, label, places
    and weights of each example.
    """

    def __init__(self, rows: list[tuple[int, int, np.ndarray, np.ndarray]], n_terms: int):
        # Vectors lie in two large arrays, whose memory returns to the system, and are told apart by a digest.
        places, values = np.empty(size := sum(len(r[2]) for r in rows), "i4"), np.empty(size, "f4")
        entries: dict[bytes, list[int]] = {}
        at = 0
        for doc_id, toxic, own, weights in rows:
            order, end = np.argsort(own), at + len(own)
            places[at:end], values[at:end] = np.asarray(own)[order], np.asarray(weights, "f8")[order].round(6)
            heaviest = places[at + values[at:end].argmax()] if len(own) else -1
            key = blake2b(places[at:end].tobytes() + values[at:end].tobytes(), digest_size=16).digest() if len(own) else b""
            entry = entries.setdefault(key, [0, 0, doc_id, int(heaviest), at, end])
            entry[0] += 1
            entry[1] += toxic
            entry[2] = min(entry[2], doc_id)
            at = end if entry[4] == at else at
        none = entries.pop(b"", [0, 0])
        # Neighbours in a block share their heaviest word, so the block's largest weights are close to those of its examples.
        ordered = sorted(entries.values(), key=lambda entry: (entry[3], entry[2]))
        self.n, self.toxic, self.ids, _, starts, ends = np.array(ordered, "i8").reshape(-1, 6).T.copy()
        self.base = (sum(r[1] for r in rows) + 1) / (len(rows) + 2)
        self.without_terms = (none[1] + self.base) / (none[0] + 1)
        self.bounds = np.r_[0, np.cumsum(ends - starts)]
        taken, _ = _runs(starts, ends)
        self.places, self.values = places[taken], values[taken]
        self.n_terms = n_terms
        # Built once, not by every worker.
        self.lists = self._lists()

    def _lists(self) -> tuple[np.ndarray, ...]:
        """Bounds, entries and weights of each rare word's list; the column of each frequent
        word; its largest weight in each block; and its weight in each entry."""
        entry = np.repeat(np.arange(len(self.n), dtype="i4"), np.diff(self.bounds))
        frequent = np.flatnonzero(np.bincount(self.places, minlength=self.n_terms) > FREQUENT * len(self.n))
        column = np.full(self.n_terms, -1)
        column[frequent] = np.arange(len(frequent))
        inside = column[self.places] >= 0
        blocks = -(-len(self.n) // BLOCK)
        weight = np.zeros((blocks * BLOCK, len(frequent)), "f4")
        weight[entry[inside], column[self.places[inside]]] = self.values[inside]
        most = weight.reshape(blocks, BLOCK, len(frequent)).max(1)
        places, entry, values = self.places[~inside], entry[~inside], self.values[~inside]
        order = np.argsort(places, kind="stable")
        return np.r_[0, np.cumsum(np.bincount(places, minlength=self.n_terms))], entry[order], values[order], column, most, weight

    def _similar(self, text: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Similarity of some entries and a text, given as its weight for each word."""
        at, ends = _runs(self.bounds[entries], self.bounds[entries + 1])
        sums = np.r_[0, np.cumsum(text[self.places[at]] * self.values[at])]
        return np.diff(sums[np.r_[0, ends]]).round(9)

    def search(self, bounds: np.ndarray, places: np.ndarray, values: np.ndarray, k: int, compared: list[int] | None = None) -> Iterator[list[tuple[float, int]]]:
        """Similarity and entry of the ``k`` most similar entries of each text; ties go to the smaller id.

        ``compared`` collects how many entries were compared over their frequent words.
        """
        starts, entry, weight, column, most, frequent = self.lists
        blocks = len(most)
        text = np.zeros(self.n_terms)
        # Single precision finds the candidates, within this margin; double precision orders them.
        margin = 1e-5
        for first in range(0, len(bounds) - 1, 128):
            ends = bounds[first : first + 129]
            own = slice(ends[0], ends[-1])
            row, at = np.repeat(np.arange(len(ends) - 1), np.diff(ends)), column[places[own]]
            asked = np.zeros((len(ends) - 1, most.shape[1]), "f4")
            asked[row[at >= 0], at[at >= 0]] = values[own][at >= 0]
            for q, more, a, b in zip(asked, asked @ most.T + margin, ends[:-1], ends[1:]):
                p, v = places[a:b], values[a:b]
                at, _ = _runs(starts[p], starts[p + 1])
                share = np.repeat(v, starts[p + 1] - starts[p]) * weight[at]
                score = np.bincount(entry[at], share, blocks * BLOCK).reshape(blocks, BLOCK)
                best = score.max(1)
                # The most promising blocks are looked at first and raise the bar for the others.
                order = np.argsort(-(best + more))
                found, sums, least = [], [], 0.0
                size = 8
                while len(order):
                    open_, order = order[:size], order[size:]
                    open_ = open_[best[open_] + more[open_] >= least]
                    if not len(open_):
                        break
                    at = (open_[:, None] * BLOCK + np.arange(BLOCK))[score[open_] + more[open_, None] >= least]
                    found.append(at)
                    sums.append(score.ravel()[at] + frequent[at] @ q)
                    size *= 2
                    seen = np.concatenate(sums)
                    if len(seen) > k:
                        least = max(0.0, np.partition(seen, -k)[-k] - margin)
                found, sums = (np.concatenate(x) if x else np.zeros(0, "i8") for x in (found, sums))
                if compared is not None:
                    compared.append(len(found))
                found = found[(sums >= least) & (found < len(self.n))]
                text[p] = v
                similar = self._similar(text, found)
                text[p] = 0
                near = np.lexsort((self.ids[found], -similar))[:k]
                yield [(s, i) for s, i in zip(similar[near].tolist(), found[near].tolist()) if s > 0]

    def vote(self, near: list[tuple[float, int]], without: int | None = None) -> float:
        """Toxic share of the neighbours' votes; ``without`` is the label of a text that is an example itself, in the first entry."""
        prior = 0.1
        total, toxic = prior, prior * self.base
        for place, (s, i) in enumerate(near):
            n, t = int(self.n[i]), int(self.toxic[i])
            if place == 0 and without is not None:
                n, t = n - 1, t - without
            if n:
                total += s
                toxic += s * t / n
        return toxic / total


def _runs(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start to its end, one run after another, and where each run ends."""
    sizes = end - start
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + sizes, sizes), ends


def fit_calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a vote to the chance that the text is toxic.

    Labels count as slightly uncertain, which keeps the curve finite where votes are always right.
    """
    n_toxic = toxic.sum()
    target = np.where(toxic > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (len(toxic) - n_toxic + 2))
    x = np.stack([votes - 0.5, np.ones(len(votes))], 1)
    fitted = np.array([4.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        spread = x * (chance * (1 - chance))[:, None]
        # A little weight on the start keeps the steps defined with few examples.
        step = np.linalg.solve(spread.T @ x + 1e-2 * np.eye(2), x.T @ (target - chance) - 1e-2 * (fitted - [4.0, 0.0]))
        fitted = fitted + np.clip(step, -5, 5)
    return max(float(fitted[0]), 0.0), float(fitted[1])


def toxicity_scorer(examples: DataFrame, docs: DataFrame, neighbours: int = NEIGHBOURS) -> Callable[[str], Column]:
    """A function from a text column to its ``score`` and ``evidence``, by the whole text.

    ``examples`` has ``doc_id``, ``toxic`` (0 or 1) and ``text``, and is small enough
    for one machine.  ``docs`` are all documents, among which words are rare or frequent.
    A text without any word of the examples, such as a null or empty one, gets the toxic
    share of the examples without words, and no evidence.  Without examples every
    text gets one half.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = weigh_words(examples, docs)
    shared_words = Shared(context, vocabulary)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                bounds, places, values = shared_words.value.vectors(batch.column(2))
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (places.astype("i4"), values.astype("f4"))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["doc_id", "toxic", "places", "weights"])

    vectors = examples.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id bigint, toxic int, places array<int>, weights array<float>"
    )
    vectors = saved(vectors, f"{run_folder(docs.sparkSession, 'toxicity-vectors')}/examples")
    found = vectors.toArrow().sort_by("doc_id")
    rows = [(i.as_py(), t.as_py(), p.values.to_numpy(), w.values.to_numpy()) for i, t, p, w in zip(*found.columns)]
    shared = Shared(context, ExampleIndex(rows, len(vocabulary.terms)))
    del found, rows
    pa.default_memory_pool().release_unused()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            places, values = batch.column(1), batch.column(2)
            bounds = places.offsets.to_numpy() - places.offsets[0].as_py()
            near = index.search(bounds, places.flatten().to_numpy().astype("i8"), values.flatten().to_numpy().astype("f8"), neighbours + 1)
            votes = [index.vote(n, toxic) for n, toxic in zip(near, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.float64()), batch.column(0)], ["vote", "toxic"])

    judged = vectors.select("toxic", "places", "weights").where(F.size("places") > 0).mapInArrow(judge, "vote double, toxic int").toArrow()
    slope, offset = fit_calibration(judged["vote"].to_numpy(), judged["toxic"].to_numpy())

    @F.arrow_udf("score double, evidence array<struct<doc_id: bigint, similarity: double>>")
    def score(texts: pa.Array) -> pa.Array:
        index, scores, evidence = shared.value, [], []
        for start in range(0, len(texts), SLICE):
            bounds, places, values = shared_words.value.vectors(texts.slice(start, SLICE))
            for near, n in zip(index.search(bounds, places, values, neighbours), np.diff(bounds)):
                chance = 1 / (1 + np.exp(-np.clip(slope * (index.vote(near) - 0.5) + offset, -30, 30)))
                scores.append(float(chance) if n else index.without_terms)
                evidence.append([{"doc_id": int(index.ids[i]), "similarity": s} for s, i in near])
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["score", "evidence"])

    return lambda text: score(F.col(text).cast("string"))


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fitted_scorer(spark: SparkSession, root: str, docs: DataFrame) -> Callable[[str], Column]:
    """The scorer that the labels of a folder give over ``docs``."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return toxicity_scorer(choose_examples(labels.where(~held_out()), docs), docs)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = documents(spark, root)
    scored = docs.select("doc_id", fitted_scorer(spark, root, docs)("text").alias("found"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.evidence",
    )
