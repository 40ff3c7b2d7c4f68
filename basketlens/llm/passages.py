"""Repeated passages: removes every byte that a longer run of earlier bytes repeats.

A string of ``SPAN`` bytes that occurs twice holds the same seed both times: the run of
``SEED_BYTES`` bytes with the smallest hash in it.  Neighbouring strings that share
their seed form a context, so texts become few contexts, and equal strings always lie
in contexts of one seed.

1. Contexts are dealt by seed.  Of equal ones, all but the earliest are repeats.
2. Different contexts of a seed can only share a string if they agree in the bytes just
   before the seed or just after it, half of what a string holds beside the seed.  Those
   that do need a closer look: their texts are fetched, and the strings in them compared
   one by one.  Where a seed has very many of them, such as at the edges of a passage that
   many documents share, its strings are dealt one by one too, so that no task holds them
   all.  Each task first drops the strings that it has seen earlier itself.
3. Each document drops the bytes that its repeats cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.runs import repeated
from basketlens.llm.storage import documents, run_folder, saved

SPAN = 100
SEED_BYTES = 16
#: Texts are hashed in buffers of about this size; longer ones are cut, with an overlap.
PIECE_BYTES = 1 << 17
#: Buckets of seeds for each shuffle partition; a task holds one bucket at a time.
BUCKETS = 4
#: Seeds with more contexts to look at than this have their strings dealt one by one.
CROWD = 500
#: Strings that a task gathers before it looks for repeats among them, about.
GATHERED = 200_000

_STEP = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(7).integers(0, 1 << 63, (2, 256), dtype="u8") * np.uint64(2) + np.uint64(1)
_SIDES = ("before", "after")
_CONTEXT = np.dtype([("seed", "<u4"), ("context", "<u8"), *((side, "<u4") for side in _SIDES), ("doc", "<i8"), ("tag", "<u4"), ("start", "<u4"), ("windows", "<u4")])


def seed_hashes(raw: np.ndarray, size: int = SEED_BYTES) -> np.ndarray:
    """A hash of each run of ``size`` bytes, a power of two."""
    found, factor, width = _RANDOM[0][raw], _STEP, 1
    while width < size:
        found = found[:-width] * np.uint64(factor) + found[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    found ^= found >> np.uint64(31)
    return found * np.uint64(_STEP)


def smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """Place of the smallest of each ``size`` neighbouring hashes, the first of equal ones."""
    least = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype="u8")
    width = 1
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < size:
        least = np.minimum(least[: width - size], least[size - width :])
    return (least & np.uint64(0xFFFFFFFF)).astype("i8")


def run_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of any runs of a buffer, from running sums of its bytes times powers of a step."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(raw), _STEP, "u8")])
    sums = np.r_[np.uint64(0), np.cumsum(_RANDOM[1][raw] * powers[:-1])]
    inverses = np.cumprod(np.r_[np.uint64(1), np.full(len(raw), pow(_STEP, -1, 1 << 64), "u8")])
    return (sums[end] - sums[start]) * inverses[start]


def contexts(raw: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, seed and hash of each context of the texts in a buffer, and hashes
    of the bytes just before and after the seed, zero where no string of the context holds them."""
    if len(raw) < span:
        return (np.zeros(0, "i8"),) * 6
    hashes = seed_hashes(raw)
    at = smallest(hashes, span - SEED_BYTES + 1)
    inside = np.ones(len(at) + 1, bool)
    inside[-1] = False
    for end in ends[:-1].tolist():
        inside[max(0, end - span + 1) : end] = False
    new = np.r_[True, at[1:] != at[:-1], True]
    opens = np.flatnonzero(inside[:-1] & (new[:-1] | ~np.r_[False, inside[:-2]]))
    stops = np.flatnonzero(inside[:-1] & (new[1:] | ~inside[1:])) + 1
    seed, half, end = at[opens], (span - SEED_BYTES) // 2, stops + span - 1
    after = seed + SEED_BYTES
    starts = np.r_[opens, np.maximum(seed - half, opens), after]
    whole, *sides = np.split(run_hashes(raw, starts, np.r_[end, seed, np.minimum(after + half, end)]), 3)
    sides = [np.where(held, side >> np.uint64(32) | np.uint64(1), 0) for side, held in zip(sides, (seed - half >= opens, after + half <= end))]
    return opens, stops - opens, hashes[seed].astype("u4"), whole, *sides


def buffers(texts: list[tuple[int, int, bytes]], span: int) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Document, tag, offset and bytes of pieces, gathered to buffers."""
    held, size = [], 0
    for doc, tag, text in texts:
        for start in range(0, max(1, len(text) - span + 1), PIECE_BYTES):
            piece = text[start : start + PIECE_BYTES + span - 1]
            if held and size + len(piece) > PIECE_BYTES:
                yield held
                held, size = [], 0
            held.append((doc, tag, start, piece))
            size += len(piece)
    if held:
        yield held


def find_contexts(texts: list[tuple[int, int, bytes]], span: int) -> np.ndarray:
    found = []
    for pieces in buffers(texts, span):
        ends = np.cumsum([len(p[3]) for p in pieces])
        starts = np.r_[0, ends[:-1]]
        at, windows, seed, whole, before, after = contexts(np.frombuffer(b"".join(p[3] for p in pieces), "u1"), ends, span)
        piece = np.searchsorted(ends, at, "right")
        rows = np.empty(len(at), _CONTEXT)
        rows["seed"], rows["context"], rows["windows"] = seed, whole, windows
        rows["before"], rows["after"] = before, after
        rows["doc"] = np.array([p[0] for p in pieces], "i8")[piece]
        rows["tag"] = np.array([p[1] for p in pieces], "u4")[piece]
        rows["start"] = at - starts[piece] + np.array([p[2] for p in pieces], "i8")[piece]
        found.append(rows)
    return np.concatenate(found) if found else np.empty(0, _CONTEXT)


def earliest(*keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by keys, document and start; where its groups begin; which rows come after their group's first."""
    order = np.lexsort((start, doc, *reversed(keys)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = (doc[order] != doc[order[first]]) | (start[order] != start[order[first]])
    return order, new, later


_SPANS = "doc bigint, tag bigint, start bigint, end bigint"
_FOUND = f"{_SPANS}, seed bigint, crowded boolean"


def _spans(doc: np.ndarray, tag: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype("i8")) for x in (doc, tag, start, end)], ["doc", "tag", "start", "end"])


def _found(spans: pa.RecordBatch, seed: np.ndarray | None = None, crowded: np.ndarray | None = None) -> pa.RecordBatch:
    kinds = (pa.int64(), "seed", None if seed is None else seed.astype("i8")), (pa.bool_(), "crowded", crowded)
    for kind, name, values in kinds:
        spans = spans.append_column(name, pa.nulls(len(spans), kind) if values is None else pa.array(values))
    return spans


def strings(bodies: list[bytes], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The body, the place in it and the hash of each run of ``span`` bytes."""
    sizes = np.array([len(b) for b in bodies], "i8")
    windows = sizes - span + 1
    row = np.repeat(np.arange(len(bodies)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = place + np.repeat(np.cumsum(sizes) - sizes, windows)
    return row, place, run_hashes(np.frombuffer(b"".join(bodies), "u1"), at, at + span)


def occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value occurs among all."""
    _, kind, number = np.unique(values, return_inverse=True, return_counts=True)
    return number[kind]


def deal_contexts(texts: DataFrame, span: int, folder: str) -> DataFrame:
    """Repeats, with ``seed`` null, and the contexts that need a closer look, with their
    ``seed`` and whether it has more than ``CROWD`` of them."""
    buckets = BUCKETS * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowd = CROWD

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Contexts travel packed by bucket, without what their own batch shows to be a repeat of
        # the first one but for its place; so a common passage adds few contexts for each batch.
        press = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            rows = find_contexts(list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), (t.as_py() for t in batch.column(2)))), span)
            order, _, later = earliest(rows["seed"], rows["context"], doc=rows["doc"], start=rows["start"])
            # In the order of the documents, the rest packs best.
            again, rows = rows[order[later]], rows[np.sort(order[~later])]
            bucket = rows["seed"] % np.uint32(buckets)
            by_bucket = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
            packed = [
                (b, press(b"".join(np.ascontiguousarray(part[name]).tobytes() for name in _CONTEXT.names)), len(part))
                for b in range(buckets)
                if len(part := rows[by_bucket[bounds[b] : bounds[b + 1]]])
            ]
            repeats = np.stack([again[n].astype("<i8") for n in ("doc", "tag", "start", "windows")]) if len(again) else None
            if repeats is not None:
                packed.append((int(again["doc"][0]) % buckets, press(repeats.tobytes()), -len(again)))
            if packed:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*packed)], ["bucket", "packed", "n"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = zstandard.ZstdDecompressor().decompress
        rows = ((b, p, n) for batch in batches for b, p, n in zip(*(batch.column(i).to_pylist() for i in range(3))))
        for _, group in groupby(rows, key=lambda r: r[0]):
            parts = []
            for _, packed, n in group:
                raw = open_(packed)
                if n < 0:
                    doc, tag, start, windows = np.frombuffer(raw, "<i8").reshape(4, -n)
                    yield _found(_spans(doc, tag, start, start + windows + span - 1))
                    continue
                part, at = np.empty(n, _CONTEXT), 0
                for name in _CONTEXT.names:
                    part[name] = np.frombuffer(raw, _CONTEXT[name], n, at)
                    at += n * _CONTEXT[name].itemsize
                parts.append(part)
            if not parts:
                continue
            own = np.concatenate(parts)
            order, new, later = earliest(own["seed"], own["context"], doc=own["doc"], start=own["start"])
            again = own[order[later]]
            yield _found(_spans(again["doc"], again["tag"], again["start"], again["start"].astype("i8") + again["windows"] + span - 1))
            first = own[order[new]]
            alike = np.zeros(len(first), bool)
            for side in _SIDES:
                held = np.flatnonzero(first[side])
                alike[held] |= occurrences(first["seed"][held].astype("u8") << np.uint64(32) | first[side][held]) > 1
            unclear = first[alike]
            size = occurrences(unclear["seed"])
            end = unclear["start"].astype("i8") + unclear["windows"] + span - 1
            yield _found(_spans(unclear["doc"], unclear["tag"], unclear["start"], end), unclear["seed"], size > crowd)

    dealt = texts.mapInArrow(cut, "bucket bigint, packed binary, n bigint").repartition("bucket").sortWithinPartitions("bucket")
    return saved(dealt.mapInArrow(settle, _FOUND), folder, compression="zstd")


def compare_contexts(texts: DataFrame, unclear: DataFrame, span: int, folder: str) -> DataFrame:
    """Repeats within contexts that share a seed but differ."""
    wanted = unclear.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "end", "seed", "crowded")).alias("spans"))
    names = ["seed", "doc", "tag", "start", "body", "string", "end"]
    gathered = GATHERED

    def rows(doc: np.ndarray, tag: np.ndarray, start: np.ndarray, **more: np.ndarray | list[bytes]) -> pa.RecordBatch:
        kinds = {"body": pa.binary()}
        columns = {"doc": doc, "tag": tag, "start": start, **more}
        arrays = (pa.array(columns[n], kinds.get(n, pa.int64())) if n in columns else pa.nulls(len(doc), kinds.get(n, pa.int64())) for n in names)
        return pa.RecordBatch.from_arrays(list(arrays), names)

    def settle(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Repeats among the strings that a task has gathered, and the earliest ones, which others may repeat."""
        seed, doc, tag, start, string = np.concatenate(held, 1)
        order, _, later = earliest(string, seed, doc=doc, start=start)
        first, again = order[~later], order[later]
        yield rows(doc[first], tag[first], start[first], seed=seed[first], string=string[first])
        again = again[np.lexsort((start[again], tag[again], doc[again]))]
        doc, tag, start = doc[again], tag[again], start[again]
        new = np.ones(len(again) + 1, bool)
        new[1:-1] = (np.diff(doc) != 0) | (np.diff(tag) != 0) | (np.diff(start) > 1)
        opens, stops = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        if len(again):
            yield rows(doc[opens], tag[opens], start[opens], end=start[stops] + span)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, tag, text, spans in zip(*(batch.column(i) for i in range(4))):
                raw, spans = text.as_py(), pa.RecordBatch.from_struct_array(spans.values)
                for crowded in (False, True):
                    own = spans.filter(spans.column("crowded") if crowded else pc.invert(spans.column("crowded")))
                    if not len(own):
                        continue
                    start, end, seed = (own.column(c).to_numpy() for c in ("start", "end", "seed"))
                    bodies = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
                    if not crowded:
                        yield rows(*(np.full(len(own), x.as_py()) for x in (doc, tag)), start, seed=seed, body=bodies)
                        continue
                    row, place, string = strings(bodies, span)
                    held.append(np.stack([seed[row], *(np.full(len(row), x.as_py()) for x in (doc, tag)), start[row] + place, string.view("i8")]))
                    size += len(row)
                if size >= gathered:
                    yield from settle(held)
                    held, size = [], 0
        if held:
            yield from settle(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in repeated(batches):
            seed, doc, tag, start = (rows[c].to_numpy() for c in ("seed", "doc", "tag", "start"))
            row, place, string = strings(rows["body"].to_pylist(), span)
            order, _, later = earliest(string, seed[row], doc=doc[row], start=start[row] + place)
            again = np.sort(order[later])
            if len(again):
                cut = np.flatnonzero(np.r_[True, (np.diff(again) != 1) | (np.diff(row[again]) != 0)])
                first, last = again[cut], again[np.r_[cut[1:], len(again)] - 1]
                r = row[first]
                yield _spans(doc[r], tag[r], start[r] + place[first], start[r] + place[last] + span)

    bodies = texts.join(wanted, ["doc", "tag"]).select("doc", "tag", "text", "spans")
    schema = "seed bigint, doc bigint, tag bigint, start bigint, body binary, string bigint, end bigint"
    fetched = saved(bodies.mapInArrow(fetch, schema), f"{folder}/fetched", compression="zstd")
    dealt = fetched.where("body IS NOT NULL").select(*names[:5]).repartition("seed").sortWithinPartitions("seed")
    compared = saved(dealt.mapInArrow(compare, _SPANS), f"{folder}/compared", compression="zstd")
    known = fetched.where("end IS NOT NULL").select("doc", "tag", "start", "end")
    return compared.unionAll(known).unionAll(compare_strings(fetched.where("string IS NOT NULL"), span))


def compare_strings(strings: DataFrame, span: int) -> DataFrame:
    """All strings but the earliest of each hash within a seed.

    A common string comes about once from each task, so one task can pass all of them by.
    """

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.empty((4, 0), "i8")
        for batch in batches:
            found = np.stack([batch.column(i).to_numpy() for i in range(5)])
            seen = np.concatenate([first, found[:4]], 1)
            new = np.r_[True, (seen[:2, 1:] != seen[:2, :-1]).any(0)]
            own = seen[:, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            again = (seen[2:] != own[2:]).any(0)[first.shape[1] :]
            first = own[:, -1:]
            _, _, doc, start, tag = found[:, again]
            yield _spans(doc, tag, start, start + span)

    order = ["seed", "string", "doc", "start"]
    return strings.select(*order, "tag").repartition("seed", "string").sortWithinPartitions(*order).mapInArrow(later, _SPANS)


def cut_out(raw: bytes, start: np.ndarray, end: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without the covered bytes, and the number of runs that went."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    start, end = start[new], end[np.r_[new[1:], len(end)] - 1]
    kept = b"".join(raw[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(raw)]))
    return kept, len(start)


def remove_repeats(docs: DataFrame, span: int = SPAN, into: str = "cut") -> DataFrame:
    """``docs`` with the column ``into``: ``kept`` (the bytes that stay), ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte goes if a run of ``span`` bytes over it also starts earlier: in a document
    with a smaller ``doc_id``, or earlier in the same one.  A null text is empty and a
    null ``doc_id`` the smallest.  Rows with equal ``doc_id`` are one document to this
    rule, so that exact copies of a row keep or lose the same bytes.  A column of the
    name ``into`` is replaced.  An empty table stays empty.
    """
    folder = run_folder(docs.sparkSession, "passages")
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(doc.alias("doc"), text.alias("text")).select("doc", F.crc32("text").alias("tag"), "text")
    found = deal_contexts(texts, span, f"{folder}/contexts")
    closer = compare_contexts(texts, found.where("seed IS NOT NULL"), span, f"{folder}/strings")
    repeats = (
        found.where("seed IS NULL").select("doc", "tag", "start", "end").unionAll(closer)
        .groupBy(F.col("doc").alias("_doc"), F.col("tag").alias("_tag"))
        .agg(F.collect_list("start").alias("_start"), F.collect_list(F.col("end")).alias("_end"))
    )

    @F.arrow_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for text, start, end in zip(texts, starts, ends):
            raw = kept = text.as_py()
            n = 0
            if start.is_valid:
                kept, n = cut_out(raw, start.values.to_numpy(), end.values.to_numpy())
            rows.append((kept, len(raw), len(raw) - len(kept), n, hashlib.sha256(kept).hexdigest()))
        kinds = pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )

    own = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    rows = docs.drop(into).select(F.struct("*").alias("row"), doc.alias("_doc"), F.crc32(text).alias("_tag"))
    return rows.join(repeats, ["_doc", "_tag"], "left").select("row.*", cut(own, "_start", "_end").alias(into))


def remove_repeats_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages that occur before."""
    cut = remove_repeats(documents(spark, root).select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
