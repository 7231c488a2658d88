"""Exact product search and hard negatives against plain loops over all pairs."""

import math
import random

import numpy as np
import pytest

from benchlens.llm import exact_search, hard_negatives, vector_blocks

VECTORS = "vec_id long, label int, embedding array<float>, score string, cutoff int, positives string, row int"


def made_up(seed, n, width=6):
    draw = random.Random(seed)
    rows = [(i, draw.randrange(3), [draw.uniform(-1, 1) for _ in range(width)]) for i in range(n)]
    for i in range(0, n, 3):  # a third of the rows are equal, so that many scores tie
        rows[i] = (i, rows[i][1], [0.5] * width)
    odd = [None, [], [float("nan")] + [1.0] * (width - 1), [None] * width, [float("inf")] * width, [0.0] * width, [1.0] * (width - 2)]
    rows += [(n + j, 1, v) for j, v in enumerate(odd)]
    rows += [(None, 1, [1.0] * width), (n + 20, None, [0.9] * width), rows[1], rows[1]]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], VECTORS).repartition(3)


def whole(rows, scale, with_label=False):
    """Each sound row's label and scaled vector, continued with zeros."""
    out = {}
    for i, label, vector in rows:
        if i is not None and vector is not None and not any(x is None or not math.isfinite(x) for x in vector) and (label is not None or not with_label):
            out[i] = label, [math.floor(scale * float(np.float32(x))) for x in vector] + [0] * (6 - len(vector))
    return out


@pytest.mark.parametrize("n, k", [(90, 5), (3, 20)])
def test_highest_products_equal_a_full_comparison(spark, monkeypatch, n, k):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", 20)
    monkeypatch.setattr(vector_blocks, "STRIPE_QUERIES", 7)
    rows = made_up(n, n)
    got = exact_search.highest_products(table(spark, rows), table(spark, rows).where("vec_id % 4 = 0"), k=k)
    sound = whole(rows, 64)
    expected = set()
    for q in (i for i in sound if i % 4 == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[q][1], v)), i) for i, (_, v) in sound.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "LEAST_ROWS", 20)
    rows = made_up(5, 120)
    got = hard_negatives.mine_hard_negatives(table(spark, rows), table(spark, rows).where("vec_id % 5 = 0"), positives=3, negatives=4)
    sound = whole(rows, 256, with_label=True)
    expected = set()
    for a in (i for i in sound if i % 5 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(sound[a][1], v)), i) for i, (_, v) in sound.items() if i != a)
        for p, positive in [(-s, i) for s, i in ranked if sound[i][0] == sound[a][0]][:3]:
            inside = [(-s, i) for s, i in ranked if sound[i][0] != sound[a][0] and 30 * p <= -100 * s <= 90 * p]
            expected |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(inside[:4], 1)}
    found = [tuple(r) for r in got.collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_empty_tables(spark):
    empty = table(spark, made_up(1, 6)).where("vec_id < 0")
    assert exact_search.highest_products(empty, empty).count() == 0
    assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0


def test_large_components_stay_exact():
    """Products too large for floating point are added up as integers."""
    rows = np.array([[2.0**27, 1.0], [2.0**27, 2.0]])
    assert vector_blocks.products(rows, rows).tolist() == [[2**54 + 1, 2**54 + 2], [2**54 + 2, 2**54 + 4]]


def test_registered_searches_read_the_whole_table(spark, data_dir):
    found = exact_search.best_matches(spark, f"{data_dir}/sf0.001")
    ids = {r["vec_id"] for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()}
    assert found.count() == 20 * sum(i % 20 == 0 for i in ids)
