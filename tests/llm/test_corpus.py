"""Corpus operators against brute-force versions, on small made-up rows with odd cases."""

import gzip
import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm import archive, components, embeddings, language, mixing, packing, passages, simhash, tokens, topk, toxicity, wavelet

DOCS = "doc_id bigint, text string, source string, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, shared passages, nulls, an empty and a long text, and repeated rows."""
    rng = random.Random(4)

    def words(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n))

    common = words(60)
    rows = [(i, words(rng.randint(0, 80)) + common[rng.randint(0, 80) :] + words(20)) for i in range(40)]
    rows += [(5, rows[7][1]), (None, rows[8][1]), (None, None), (61, ""), (62, "ab " * 9000), (64, rows[3][1]), (64, rows[3][1])]
    return [(i, t, rng.choice(["b", "a", "é", None]), "x") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text, end: tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_return_every_document_in_order(spark, docs, texts, encode, scratch):
    found = wavelet.read_tokens(wavelet.write_tokens(docs, f"{scratch}/tokens", shard_tokens=500)).toPandas().sort_values("start")
    assert Counter(map(zlib.crc32, found.ids)) == Counter(crc(encode(t[1], 2)) for t in texts)
    assert (found.start.to_numpy()[1:] == (found.start + found.n_tokens).to_numpy()[:-1]).all()
    assert found.doc_id.dropna().is_monotonic_increasing
    assert wavelet.read_tokens(wavelet.write_tokens(docs.limit(0), f"{scratch}/none")).count() == 0


def test_added_tokens_in_a_text_keep_their_ids(encode):
    # Made-up texts that hold the vocabulary's added token.
    for text in ("a b <|endoftext|> c", "<|endoftext|>", "one<|endoftext|><|endoftext|>\n two", "a <|endoftext| > b"):
        assert np.frombuffer(tokens.TextEncoder()(text), "<u4").tolist() == encode(text, 0)[:-1]


def test_wavelet_matrix_access_rank_and_select():
    ids = np.random.default_rng(1).zipf(1.3, 70_000) % 50_257
    shard = wavelet.Shard(wavelet.build(ids, [5, None], np.array([20_000, 50_000])))
    assert (shard.decode() == ids).all() and shard.doc_ids == [5, None]
    for at in (0, 65_535, 65_536, 69_999):
        assert shard.access(at) == ids[at]
    for token in (1, 2, 77, 60_000, 70_000):
        places = np.flatnonzero(ids == token)
        assert shard.rank(token, 66_000) == (places < 66_000).sum()
        for k in (0, len(places) - 1, len(places)):
            assert shard.select(token, k) == (places[k] if 0 <= k < len(places) else None)


def test_packing_places_every_token_once(docs, texts, encode):
    pieces = packing.pack(docs, size=64, block_tokens=3000).toPandas()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 64
    assert pieces.length.sum() == sum(len(encode(t[1], 1)) for t in texts)
    whole = pieces[pieces.doc_id == 0].sort_values("start")
    assert b"".join(whole.ids) == np.array(encode(texts[0][1], 1), "<u4").tobytes()


def test_best_fit_takes_the_tightest_open_sequence():
    sequence, offset, used = packing.best_fit(np.array([6, 5, 4, 5, 2]), 10)
    assert used == 3 and sequence[2] == sequence[0] and offset[2] == 6 and sequence[1] == sequence[3]


def test_mixing_follows_targets_and_caps(spark):
    rows = [(i, "w " * 10, s, "clash") for s, n in (("a", 5), ("b", 200), ("c", 100), (None, 100)) for i in range(n)]
    found = mixing.mix(spark.createDataFrame(rows, DOCS)).groupBy("source").agg(
        F.first("mix.target").alias("target"), F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.max("mix.copies").alias("most")
    )
    # Weights 5, 2, 1, 5: the first source stops at three times its 50 words.
    rest = 4050 - 150
    want = {"a": 150, "b": rest * 2 / 8, "c": rest / 8, None: rest * 5 / 8}
    for row in found.collect():
        assert row.target == pytest.approx(want[row.source])
        assert row.most <= 3 and abs(row.taken - row.target) < 0.25 * row.target + 1
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing what capped sources cannot take until none is above its cap."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    capped = {i for i, n in enumerate(sizes) if n == 0}
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in capped)
        level = left / (sum(w for i, w in enumerate(weight) if i not in capped) or 1)
        over = {i for i, w in enumerate(weight) if i not in capped and level * w > most * sizes[i] * (1 + 1e-12)}
        if not over:
            return [most * n if i in capped else level * w for i, (n, w) in enumerate(zip(sizes, weight))]
        capped |= over


def test_targets_of_tied_sources_share_all_words(spark):
    rng = random.Random(9)
    mixes = [[100] * 4] + [[rng.choice([0, 1, 2, 4, 10, 10, 50]) for _ in range(rng.randint(1, 12))] for _ in range(12)]
    assert reshared(mixes[0]) == pytest.approx([153.846, 61.538, 30.769, 153.846], abs=1e-3)
    for sizes in mixes:
        given = spark.createDataFrame([(f"s{i:02}", n) for i, n in enumerate(sizes)], "source string, size bigint")
        found = {r.target_source: r.target for r in mixing.source_targets(spark, given).collect()}
        assert [found[f"s{i:02}"] for i in range(len(sizes))] == pytest.approx(reshared(sizes)), sizes


def test_near_duplicates_match_all_pairs(spark, texts):
    near = [(100 + i, " ".join(["word"] * 400 + [f"end{i}"])) for i in range(6)]
    rows = [(t[0], t[1]) for t in texts] + near
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    bits = np.array([r.bits for r in found]).view("u8")
    left, right = (np.bitwise_count(bits[:, None] ^ bits) <= 2).nonzero()
    root = components.forest(len(bits), left, right)
    for i, row in enumerate(found):
        ids = [found[j].doc_id for j in np.flatnonzero(root == root[i]) if found[j].doc_id is not None]
        assert row.component_id == min(ids, default=None)
    assert len({r.component_id for r in found if (r.doc_id or 0) >= 100}) == 1


def test_fingerprint_counts_set_bits_of_shingles():
    import xxhash

    words = "The quick  brown\tfox É jumps".encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The quick  brown\tfox É jumps") == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)] + [(i, i + 1) for i in range(400, 440)]
    a, b = np.array(links).T
    root = components.forest(441, a, b)
    want = {(x, int(root[x])) for link in links if link[0] != link[1] for x in link}
    assert {tuple(r) for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()} == want


@pytest.mark.parametrize("crowd", [passages.CROWD, 1])
def test_repeated_passages_match_brute_force(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    rows = sorted((-(1 << 63) if i is None else i, (t or "").encode()) for i, t, *_ in texts)
    first, want = {}, Counter()
    for i, raw in rows:
        for p in range(len(raw) - 99):
            first[raw[p : p + 100]] = min((i, p), first.get(raw[p : p + 100], (i, p)))
    for i, raw in rows:
        covered = np.zeros(len(raw) + 1, bool)
        for p in range(len(raw) - 99):
            if first[raw[p : p + 100]] < (i, p):
                covered[p : p + 100] = True
        kept = bytes(b for b, c in zip(raw, covered) if not c)
        want[i, len(raw), int(covered.sum()), int((np.diff(covered.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    cut = passages.remove_repeats(docs).select(
        F.coalesce("doc_id", F.lit(-(1 << 63))), "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256"
    )
    assert Counter(map(tuple, cut.collect())) == want


def test_only_contexts_that_may_share_a_string_are_looked_at(spark, scratch, monkeypatch):
    # Made-up texts: all hold one phrase of 50 bytes; the others are copies with one changed letter.
    rng = np.random.default_rng(5)
    letters = rng.integers(97, 123, (300, 500)).astype("u1")
    letters[:, 200:250] = letters[0, :50]
    copies = np.repeat(letters[:1], 300, 0)
    copies[np.arange(300), 240 + np.arange(300) % 20] = rng.integers(65, 91, 300)

    def texts(rows):
        return spark.createDataFrame([(i, 0, bytes(row)) for i, row in enumerate(rows)], "doc bigint, tag bigint, text binary").repartition(3)

    assert passages.deal_contexts(texts(letters), 100, f"{scratch}/phrase").where("seed IS NOT NULL").count() == 0
    monkeypatch.setattr(passages, "CROWD", 1)
    unclear = passages.deal_contexts(texts(copies), 100, f"{scratch}/copies").where("seed IS NOT NULL")
    assert unclear.count() > 300
    # A common string leaves each task once, so there are far fewer rows than strings.
    assert passages.compare_contexts(texts(copies), unclear, 100, f"{scratch}/strings").count() < 10 * 300


def test_archive_stores_payloads_once_and_gives_records_back(spark, scratch):
    page, other = "<p>é</p>" * 200, "<b>x</b>" * 200
    rows = [(1, "http://a/ b", page), (7, "u", page), (3, None, page), (7, "u", page), (4, "v", "short"), (5, "w", "short"), (6, "x", None), (None, "y", other)]
    stored = archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{scratch}/archive")
    assert stored.payloads.count() == 4
    found = archive.read_archive(stored).collect()
    assert Counter((r.page_id, bytes(r.payload).decode()) for r in found) == Counter((i, h or "") for i, _, h in rows)
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in found) == Counter(
        [(1, "revisit", 7), (3, "revisit", 7), (7, "revisit", 7), (7, "response", None)] + [(i, "response", None) for i in (4, 5, 6, None)]
    )
    assert all(r.payload_digest == hashlib.sha1(bytes(r.payload)).hexdigest() for r in found)
    archive.export_warc(stored, f"{scratch}/warc")
    files = b"".join(gzip.open(p).read() for p in Path(f"{scratch}/warc").glob("*.gz"))
    assert files.count(b"WARC/1.1\r\n") == len(rows) and files.count(page.encode()) == 1
    damaged = archive.Archive(stored.headers, stored.payloads.withColumn("payload", F.lit(b"changed")))
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(damaged).collect()


ODD_VECTORS = [None, [], [0.0, 0.0, 0.0, 0.0], [1.0, None, 0.0, 0.0], [float("nan"), 1.0, 0.0, 0.0], [float("inf"), 1.0, 0.0, 0.0]]


def test_top_rows_match_brute_force(spark):
    values = np.random.default_rng(2).normal(size=(300, 20)).round(1)
    values[250:] = values[:50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)] + [(1000 + i, v, 1) for i, v in enumerate(ODD_VECTORS) if i != 2]
    ready = topk.whole_numbers(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    whole = np.floor(256 * values.astype("f4").astype("f8")).astype("i8")
    want = set()
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want |= {(q, rank, int(i), int(score[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in topk.nearest(ready, ready.where("vec_id % 50 = 0")).collect()} == want


def test_near_duplicate_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_ROWS", 20)
    rng = np.random.default_rng(5)
    values = rng.normal(size=(240, 16))
    values[60:160] = values[0] + rng.normal(size=(100, 16)) * 0.05
    values[160:170] = values[1]
    label = rng.integers(0, 2, 240)
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(values, label))]
    rows += [(1000 + i, v, 0) for i, v in enumerate(ODD_VECTORS)] + [(2000, values[0].tolist(), None)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(240, dtype=bool)
    root = components.forest(240, *near.nonzero())
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in range(240)) >= 0.95 * near.sum()
    assert all(found[i].n_links <= near[i].sum() for i in range(240))
    assert np.mean([found[i].component_id == root[i] for i in range(240)]) > 0.95
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in found if i >= 1000)


def test_each_link_joins_its_ends_whatever_their_order():
    vectors, number = embeddings.units(np.array([[1, 0], [1, 0.01]])), np.ones(2, "i8")
    visits = np.array([[0, 1], [1, 0]])
    for guest in ([True, False], [False, True]):
        kept, _, root = embeddings.compare(vectors, number, visits[:, 0], visits, np.array(guest), 0.93)
        assert components.forest(2, kept, root).tolist() == [0, 0]


def test_groups_of_a_crowded_cell_stay_small(spark):
    rows = [(i, [1.0, i / 1000], 0, 1, [i % 2, 1 - i % 2]) for i in range(600)]
    placed = spark.createDataFrame(rows, "node bigint, embedding array<double>, label int, number bigint, visits array<int>")
    sizes = embeddings.meetings(placed, 50).groupBy("key").count()
    assert sizes.agg(F.max("count")).first()[0] < 200


@pytest.mark.parametrize("n_words", [30, 900])
def test_toxicity_finds_the_same_neighbours_as_a_full_scan(n_words):
    rng = np.random.default_rng(6)
    rows = []
    often = 1 / np.arange(1, n_words + 1)
    for i in range(1500):
        places = np.sort(rng.choice(n_words, rng.integers(0, 9), replace=False, p=often / often.sum()))
        # Few different weights make many ties.
        raw = rng.integers(1, 4, len(places)).astype("f8")
        rows.append((int(rng.permutation(9)[0]) * 10_000 + i, int(rng.random() < 0.3), places, (raw / np.linalg.norm(raw)).round(6)))
    index = toxicity.ExampleIndex(rows, n_words)
    dense = np.zeros((len(index.ids), n_words))
    at = {row[0]: row for row in rows}
    for k, i in enumerate(index.ids.tolist()):
        dense[k, at[i][2]] = at[i][3].astype("f4")
    asked = [row for row in rows[:200] if len(row[2])]
    bounds = np.cumsum([0, *(len(row[2]) for row in asked)])
    compared = []
    found = index.search(bounds, np.concatenate([r[2] for r in asked]), np.concatenate([r[3] for r in asked]), 15, compared)
    for near, (_, _, places, values) in zip(found, asked):
        similar = (dense[:, places] @ values).round(9)
        want = np.lexsort((index.ids, -similar))[:15]
        assert [i for _, i in near] == [i for i in want.tolist() if similar[i] > 0]
    # Blocks can be skipped where most words are rare.
    assert n_words == 30 or np.mean(compared) < len(index.ids) / 2


def test_calibrated_votes_are_the_toxic_shares_of_texts_with_such_votes():
    rng = np.random.default_rng(1)
    votes = rng.random(20_000)
    toxic = rng.random(20_000) < 1 / (1 + np.exp(-(8 * votes - 3)))
    slope, offset = toxicity.fit_calibration(votes, toxic.astype(int))
    assert abs(slope - 8) < 0.5 and abs(offset - 1) < 0.1
    slope, offset = toxicity.fit_calibration(np.array([0.0, 0.1, 0.9]), np.array([0, 0, 1]))
    assert slope > 0 and np.isfinite([slope, offset]).all()
    assert np.isfinite(toxicity.fit_calibration(np.zeros(0), np.zeros(0))).all()


def test_toxicity_index_is_broadcast_compressed(spark):
    weight = np.zeros(1_000_000)
    shared = toxicity.Shared(spark.sparkContext, toxicity.Vocabulary(pa.array(["a", "b"]), weight))
    assert len(shared.contents.value["packed"]) < weight.nbytes / 100
    assert shared.value.places == {"a": 0, "b": 1} and (shared.value.weight == weight).all()
    assert "packed" not in shared.contents.value


def test_toxicity_counts_rare_whole_words(spark):
    # Made-up texts: three toxic ones share a rare word; the Thai ones differ after their first letters.
    plain = [f"common words of text {chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    labelled = [(i, 0, t) for i, t in enumerate(plain)] + [(200 + i, 1, "common words interrareword") for i in range(3)]
    labelled += [(300 + i, i % 2, "สวัสดีตอน" + ("เช้า", "เย็น")[i % 2]) for i in range(6)]
    examples = spark.createDataFrame(labelled, "doc_id bigint, toxic int, text string")
    score = toxicity.toxicity_scorer(examples, examples, 3)
    asked = ["words interrareword", "words interval", "สวัสดีตอนเย็น", "สวัสดีตอนเช้า", "", None]
    found = spark.createDataFrame(list(enumerate(asked)), "i int, text string").select("i", score("text")["score"]).collect()
    assert [s >= 0.5 for _, s in sorted(found)] == [True, False, True, False, False, False]


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = language.identify_documents(spark, root).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic IS NOT NULL")
    scored = toxicity.score_documents(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_language_of_texts_without_letters(spark):
    labelled = [(i, f"{'the cat and dog' if i % 2 else 'der Hund und die Katze'} {i}", ("de", "en")[i % 2]) for i in range(40)]
    machines = language.train(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"))
    rows = [(1, None), (2, ""), (3, "12 ..."), (4, "½ ² _"), (5, "the dog"), (6, "und die")]
    given = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r.lang_pred for r in language.identify(given, machines).orderBy("doc_id").collect()] == ["und"] * 4 + ["en", "de"]
    nothing = language.train(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert {r.lang_pred for r in language.identify(given, nothing).collect()} == {"und"}
    assert language.identify(given.limit(0), machines).count() == 0
