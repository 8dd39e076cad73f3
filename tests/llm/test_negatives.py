import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnout.llm.negatives import exact_products, mine_negatives, primes


def plain(rows, is_anchor):
    """Every score of every pair in plain Python."""
    own = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = (label, [int(np.floor(np.float64(x) * 256)) for x in vector])
        own[vec_id] = max(own.get(vec_id, row), row)
    found = set()
    for a in filter(is_anchor, own):
        scored = sorted((-sum(x * y for x, y in zip(own[a][1], v)), i, label == own[a][0]) for i, (label, v) in own.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(-s, i) for s, i, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p]
            found |= {(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fits[:3], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(9)] for _ in range(4)]
    made = [(i, [0.2 * x + rng.gauss(0, 0.06) for x in centres[rng.randrange(4)]], rng.randrange(3)) for i in range(200)]
    made += [(300 + i, made[7][1], i % 2) for i in range(12)]  # equal vectors: ties in every list
    return made + [
        (400, None, 1), (401, [0.1] * 9, None), (402, [None] * 9, 1), (403, [float("nan")] * 9, 1), (404, [float("inf")] + [0.0] * 8, 1),
        (None, [0.3] * 9, 1), (405, [0.0] * 9, 1), (410, [0.5] * 9, 1), (410, [0.5] * 9, 1), (410, [0.4] * 9, 0), (411, [0.9, 0.9], 1), (412, [], 2),
    ]


@pytest.mark.parametrize("anchor_rows, cell_rows", [(2048, 8192), (7, 20)])
def test_equals_brute_force(spark, rows, anchor_rows, cell_rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("values", F.lit("x"))
    found = mine_negatives(df, F.col("vec_id") % 5 == 0, anchor_rows=anchor_rows, cell_rows=cell_rows).collect()
    assert {tuple(r) for r in found} == plain(rows, lambda i: i % 5 == 0)
    assert len(found) == len(set(found)) > 100


def test_some_columns_alone_can_be_read(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = mine_negatives(df, F.col("vec_id") % 5 == 0)
    assert found.count() == found.select("anchor_id").count() == len(plain(rows, lambda i: i % 5 == 0))


def test_empty_table_and_too_large_scores(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert mine_negatives(spark.createDataFrame([], schema), F.col("vec_id") % 5 == 0).count() == 0
    with pytest.raises(ValueError, match="smaller scale"):
        mine_negatives(spark.createDataFrame([(1, [1e9], 1)], schema), F.col("vec_id") % 5 == 0)


@pytest.mark.parametrize("width, size", [(3, 10), (64, 300), (1500, 40_000)])
def test_products_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-size, size, (20, width)), rng.integers(-size, size, (30, width))
    a[0], b[0], b[1] = -size, -size, size
    bound = width * size * size
    assert (exact_products(a, b, bound) == a @ b.T).all()
    assert all(min(width, 1024) * (p // 2) ** 2 <= 1 << 24 for p in primes(min(width, 1024), bound))
