"""Hard negatives against a comparison of all vectors, on small made-up rows."""

import numpy as np

from basketlens.llm import negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


def expected(rows, anchors):
    found = []
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-int(sum(x * y for x, y in zip(vector, v))), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [s for s in scores if rows[s[1]][0] == label][:5]:
            fits = [s for s in scores if rows[s[1]][0] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
            found += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 12))
    data = [(i, int(rng.integers(3)), (centres[i % 9] + rng.normal(size=12) * rng.choice([0, 0.02, 0.4])).tolist(), "x") for i in range(500)]
    # Rows that take no part, and a short, an empty and a repeated vector.
    data += [(500, None, [1.0] * 12, "x"), (510, 1, None, "x"), (520, 1, [1.0, None], "x"), (530, 1, [float("nan")], "x"), (540, 1, [float("inf")], "x")]
    data += [(550, 1, [3.0, 2.0], "x"), (560, 2, [], "x"), (570, 0, data[3][2], "x"), (570, 0, data[3][2], "x"), (None, 1, [1.0], "x")]
    vectors = negatives.labelled_vectors(spark.createDataFrame(data, SCHEMA)).cache()
    rows = {r["vec_id"]: (r["label"], r["v"]) for r in vectors.collect()}
    assert rows.keys() == {*range(500), 550, 560, 570}
    found = negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, found)) == expected(rows, [i for i in rows if i % 10 == 0])
    assert len(found) > 300
    assert negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_bounds_of_near_anchors_spare_scores():
    rng = np.random.default_rng(5)
    near = rng.integers(-300, 300, 16) + rng.integers(-2, 3, (40, 16))
    rows = [np.arange(1000, 3000), np.ones(2000, "i8"), rng.integers(-300, 300, (2000, 16))]
    anchors = [np.arange(40), np.zeros(40, "i8"), near, np.full((40, 1), 200_000), np.full((40, 1), 210_000)]
    found, scored = negatives.scan_block(anchors, rows, 3, False, {})
    assert scored < 0.2 * 40 * 2000
    for a, _, ids, scores in found:
        exact = rows[2] @ near[a]
        fits = sorted((-s, i) for i, s in zip(rows[0].tolist(), exact.tolist()) if 200_000 <= s <= 210_000)[:3]
        assert list(zip((-scores).tolist(), ids.tolist())) == fits
