import numpy as np
import pytest
from pyspark.sql import functions as F

from sinopse.llm import search


def _expected(rows, k):
    out = set()
    for q, a in rows.items():
        if q % 20 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows.items() if i != q)[:k]
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.5])
def test_results_match_brute_force(spark, monkeypatch, spread):
    """Vectors of even and of very uneven length, with ties, over many small blocks."""
    monkeypatch.setattr(search, "BLOCK", 64)
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(4)
    matrix = np.floor(rng.normal(0, 4, (700, 12)) * np.exp(rng.normal(0, spread, (700, 1)))).astype(int)
    matrix[100:160] = matrix[0]
    rows = dict(enumerate(matrix.tolist()))
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    found = {tuple(r) for r in search.largest_products(vectors, F.col("vec_id") % 20 == 0).collect()}
    assert found == _expected(rows, 20)


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.01]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 0.0]), (5, [1.0]), (6, []), (7, [1e6, 2.0]), (None, [1.0, 1.0])]
    vectors = search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = search.largest_products(vectors, F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 7, 32 * 64_000_000 - 128), (0, 2, 5, 2048), (0, 3, 6, 0)]
    assert search.largest_products(vectors.limit(0), F.col("vec_id") % 20 == 0).collect() == []
