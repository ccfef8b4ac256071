"""Hard negatives and nearest neighbours against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import vector_blocks
from logweave.llm.hard_negatives import hard_negatives
from logweave.llm.nearest import nearest_neighbours, stopping_ratio

SCHEMA = "vec_id long, label int, embedding array<float>, `my col` string, cell string"


@pytest.fixture(scope="module")
def rows():
    rnd = np.random.default_rng(3)
    centres = rnd.standard_normal((12, 8))
    out = []
    for i in range(900):
        vector = centres[i % 12] + 0.6 * rnd.standard_normal(8) if i % 3 else centres[0]  # a third are copies
        out.append((i, int(i % 4), [float(x) for x in np.float32(vector)], "x", "y"))
    odd = [(901, None, [1.0] * 8), (902, 1, None), (903, 1, [float("nan")] + [1.0] * 7), (904, 2, [None] + [1.0] * 7),
           (905, 2, [float("inf")] * 8), (906, 1, [0.0] * 8), (907, 1, []), (908, 1, [1.0] * 3), (None, 1, [1.0] * 8)]
    return out + [(*r, None, None) for r in odd] + [out[50]]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"vec_id": "id", "embedding": "vector"})


def sound(rows, labelled):
    held = {r[0]: r for r in rows if r[0] is not None and r[2] and len(r[2]) == 8 and None not in r[2] and np.isfinite(r[2]).all()}
    return [r for r in held.values() if r[1] is not None or not labelled]


def expected_negatives(rows, every):
    held = sound(rows, True)
    whole = np.floor(np.array([r[2] for r in held], np.float64) * 256).astype(np.int64)
    out = set()
    for a, anchor in enumerate(held):
        if anchor[0] % every:
            continue
        scored = sorted((-int(s), r[0], r[1]) for s, r in zip(whole @ whole[a], held, strict=True) if r[0] != anchor[0])
        for score, positive, _ in [s for s in scored if s[2] == anchor[1]][:5]:
            fits = [s for s in scored if s[2] != anchor[1] and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out |= {(anchor[0], positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(fits)}
    return out


@pytest.mark.parametrize("block_rows", [4096, 100])
def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr("logweave.llm.hard_negatives.BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block_rows)
    got = hard_negatives(frame(spark, rows), F.col("id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == expected_negatives(rows, 10) and len(got) == len(expected_negatives(rows, 10))


def test_scores_beyond_exact_doubles_are_whole(spark):
    big = 1 << 21
    rows = [(0, 1, [big, 1]), (1, 1, [big, 3]), (2, 2, [big * 0.75, 5]), (3, 2, [big * 0.75, 6])]
    frame_ = spark.createDataFrame([(a, b, [float(x) for x in c]) for a, b, c in rows], "id long, label int, vector array<double>")
    got = [tuple(r) for r in hard_negatives(frame_, F.col("id") == 0).collect()]
    score = [sum(256 * int(x) * 256 * int(y) for x, y in zip(r[2], rows[0][2], strict=True)) for r in rows]
    assert got == [(0, 1, 1, 3, score[1], score[3]), (0, 1, 2, 2, score[1], score[2])]


@pytest.mark.parametrize("block_rows", [4096, 100])
def test_neighbours_are_found_and_measured_exactly(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr("logweave.llm.nearest.BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block_rows)
    held = [r for r in sound(rows, False) if any(r[2])]
    points = np.array([r[2] for r in held], np.float64)
    want = {}
    for q, query in enumerate(held):
        if query[0] % 10 == 0:
            far = np.sqrt(((points - points[q]) ** 2).sum(1))
            want[query[0]] = sorted((d, r[0]) for d, r in zip(far, held, strict=True) if r[0] != query[0])[:10]
    got = {}
    for r in nearest_neighbours(frame(spark, rows), F.col("id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    found = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert found >= 0.97 * 10 * len(want)
    # Copies of the query tie at distance zero; the smallest ids come first.
    assert got[30] == want[30]


def test_tables_without_usable_vectors_give_no_rows(spark, rows):
    for few in ([], rows[901:905], rows[:1]):
        table = frame(spark, few)
        assert not hard_negatives(table, F.col("id") % 10 == 0).collect()
        assert not nearest_neighbours(table, F.col("id") % 10 == 0).collect()


def test_stopping_ratio_is_the_chi_square_quantile():
    assert abs(stopping_ratio(0.95, 16) - 26.296) < 1e-3 and abs(stopping_ratio(0.99, 2) - 9.2103) < 1e-3
