import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import inner_products
from eventide.llm.inner_products import integer_vectors, largest_inner_products


def brute_force(rows, every, k):
    found = []
    for q, x in {i: v for i, v in rows if i is not None and i % every == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in rows if i is not None and i != q)
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("block", [2048, 16])
def test_matches_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(inner_products, "BLOCK", block)
    monkeypatch.setattr(inner_products, "LEADING", 3)
    rng = random.Random(4)
    rows = [(i, [int(rng.gauss(0, 9) / (d + 1)) for d in range(8)]) for i in range(300)]
    rows += [(i, [5, 5, 5, 5, 0, 0, 0, 0]) for i in range(300, 360)] + [(400, [0] * 8), (401, [90] + [0] * 7), (7, rows[7][1]), (8, rows[8][1]), (None, [99] * 8), (402, [1, 2])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    got = largest_inner_products(vectors, F.col("id") % 10 == 0, k=20)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 10, 20)


def test_few_rows_and_unusable_vectors(spark):
    rows = [(0, [0.5, -0.01], "a"), (1, [1.0, 0.0], "b"), (2, None, "c"), (3, [None, 1.0], "d"), (4, [float("nan"), 1.0], "e"), (5, [float("inf"), 1.0], "f")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    vectors = integer_vectors(table, 64)
    assert sorted((r.id, r.vector) for r in vectors.collect()) == [(0, [32, -1]), (1, [64, 0])]
    assert [tuple(r) for r in largest_inner_products(vectors, F.col("id") % 2 == 0).collect()] == [(0, 1, 1, 2048)]
    assert largest_inner_products(vectors.where("false"), F.col("id") % 2 == 0).collect() == []


def test_leading_axes_hold_most_of_the_length(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-50, 50, (2, 6))
    rows = [(i, [int(x) for x in rng.integers(-9, 9, 2) @ base]) for i in range(100)]
    axes = inner_products._axes(spark.createDataFrame(rows, "id long, vector array<long>"), 6)
    turned = np.array([v for _, v in rows]) @ axes
    assert np.allclose(turned[:, 2:], 0, atol=1e-6) and np.allclose(axes @ axes.T, np.eye(6))
