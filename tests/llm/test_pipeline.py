"""Each stage of the corpus pipeline, on made-up rows with repeated ids, clashing column names and nulls."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id bigint, text string, source string, n_chars int, size string, mix string, cut string, copy string, target_source string, text_hash string"
CLASHES = ("a", "b", "c", "d", "e", "f")


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    same = words(1, 120)
    rows = [(1, same), (1, same), (1, same), (1, words(2, 90)), (2, same), (3, words(3, 40)), (4, None), (5, ""), (None, words(5, 50)), (None, words(5, 50))]
    return spark.createDataFrame([(i, t, "web" if (i or 0) % 2 else None, len(t or ""), *CLASHES) for i, t in rows], DOCS)


def rows(df):
    return sorted(map(tuple, df.select("doc_id", "text").collect()), key=str)


@pytest.mark.parametrize("stage", [f for name, f in pipeline.STAGES if name not in ("packing", "toxicity")])
def test_stages_keep_the_columns_of_the_documents(spark, docs, stage):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert {tuple(r)[4:] for r in found.collect()} == {CLASHES}
    assert stage(spark, docs.limit(0), "").count() == 0


def test_one_row_of_each_group_of_copies_stays(spark, docs):
    found = rows(pipeline.drop_near_copies(spark, docs, ""))
    # Rows 1, 1, 1 and 2 are copies; so are the empty texts, and the two rows without an id.
    assert found == sorted([(1, words(1, 120)), (1, words(2, 90)), (3, words(3, 40)), (4, None), (None, words(5, 50))], key=str)


def test_repeats_are_cut_from_the_text(spark, docs):
    found = pipeline.cut_repeats(spark, docs.where("doc_id IN (1, 2, 3)"), "").collect()
    assert sorted(len(r["text"]) for r in found if r["doc_id"] == 2) == [0]
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert [r["text"] for r in found if r["doc_id"] == 3] == [words(3, 40)]


def test_toxic_documents_go(spark, scratch):
    rng = random.Random(0)
    # Made-up texts; "vile" marks the toxic ones.
    texts = [(i, words(i, 30) + (" vile" * rng.randint(1, 3) if i % 4 == 0 else "")) for i in range(200)]
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(150)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    given = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id bigint, text string")
    kept = {r["doc_id"] for r in pipeline.drop_toxic(spark, given, scratch).collect()}
    assert kept == {i for i in range(200) if i % 4} | {900, 901}
    assert pipeline.drop_toxic(spark, given.limit(0), scratch).count() == 0


def test_mixed_documents_are_packed_whole(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    pieces = pipeline.pack_sequences(spark, mixed, "").collect()
    assert sum(p["start"] == 0 for p in pieces) == mixed.count()
    assert pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0
