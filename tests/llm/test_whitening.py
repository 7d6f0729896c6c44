"""Whitening against a plain double-precision computation over the distinct vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from payrisk.llm import queries
from payrisk.llm.whitening import fit_whitening, with_whitened

SCHEMA = "vec_id long, embedding array<float>, component string"


def whitened(spark, vectors):
    rows = spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for r in with_whitened(rows, fit_whitening(rows)).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    return found


def test_equals_plain_computation(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 6)) * [1, 3, 0.5, 2, 0.1, 1] + [5, -3, 0, 0, 9, 1]).astype(np.float32)
    given = [*vectors.tolist(), vectors[0].tolist(), vectors[0].tolist(), None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    found = whitened(spark, given)
    assert set(found) == set(range(302))
    x = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    for row in (0, 17, 299):
        for k in range(1, 5):
            r = found[row][k]
            assert r.n == n and r.deviation == int(((n * x[row] - sums) ** 2).sum())
            expected = (x[row] - sums / n) @ directions[:, -k] / math.sqrt(values[-k])
            assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-9)
            assert r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9
    assert [found[0][k].whitened for k in range(1, 5)] == [found[301][k].whitened for k in range(1, 5)]
    spread = np.array([[found[i][k].whitened for k in range(1, 5)] for i in range(300)])
    assert np.abs(np.cov(spread.T, bias=True) - np.eye(4)).max() < 1e-6


def test_lengths_are_whitened_apart_and_lacking_variance_is_null(spark):
    found = whitened(spark, [[0.0, 0.0], [1.0, 0.0], [7.0], [7.0]])
    assert [found[0][1].whitened, found[1][1].whitened] in ([-1.0, 1.0], [1.0, -1.0])
    assert found[0][2].whitened is None and found[0][2].explained == 0
    assert found[2][1].whitened is None and found[2][1].n == 1 and found[2][1].deviation == 0


def test_values_beyond_64_bits_do_not_fail(spark):
    found = whitened(spark, [[1e30, 0.0], [0.0, 1.0], [-1e30, 5.0]])
    assert found[0][1].deviation is None and abs(found[0][1].whitened) == pytest.approx(math.sqrt(1.5))


def test_empty_table(spark):
    assert whitened(spark, []) == {} and whitened(spark, [None]) == {}


def test_query_returns_all_usable_rows(spark, sf0001):
    result = queries.whitened_embeddings(spark, sf0001)
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert result.select("vec_id").distinct().count() == spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
