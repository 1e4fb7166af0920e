"""Whitening and exact eigenvalues against numpy, on small made-up rows."""

import numpy as np
import pytest

from eddy.llm import exact_roots
from eddy.llm.whitening import product_sums, whiten, whole_vector


def test_polynomial_has_the_known_coefficients_and_roots():
    # eigenvalues 1, 3, 3 and 9
    matrix = [[5, 4, 0, 0], [4, 5, 0, 0], [0, 0, 3, 0], [0, 0, 0, 3]]
    left = [(prime, exact_roots.polynomial_modulo(matrix, prime)) for prime in exact_roots.primes_for(16, 4)]
    polynomial = exact_roots.from_remainders(left)
    assert polynomial == [81, -144, 78, -16, 1]
    assert [exact_roots.roots_above(polynomial, point) for point in (0, 1, 2, 3, 8, 9)] == [4, 3, 3, 1, 1, 0]
    roots = exact_roots.largest_roots(polynomial, 4, 20)
    assert np.allclose(np.array(roots) / 2 ** 20, [9, 3, 3, 1], atol=2e-6)
    vectors = exact_roots.unit_vectors(matrix, [root << 180 for root in roots], 200)
    assert np.allclose(vectors @ vectors.T, np.eye(4)) and np.allclose(vectors @ np.array(matrix), np.diag([9, 3, 3, 1]) @ vectors, atol=1e-5)


def test_vectors_are_whitened_as_by_numpy(spark):
    random = np.random.default_rng(3)
    values = np.floor(random.normal(size=(80, 6)) * [50, 30, 20, 9, 4, 2]).astype(int)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(values)] + [(80, values[0].tolist(), "clash"), (81, None, None), (82, [], None), (83, [1, 2], None)]
    found = whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, n string"), components=4).collect()
    assert len(found) == 81 * 4
    distinct = np.unique(values, axis=0)
    n, centre = len(distinct), distinct.sum(axis=0)
    variances, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (values - centre / n) @ basis[:, ::-1] / np.sqrt(variances[::-1])
    signs = {k: np.sign(next(r["whitened"] for r in found if r["vec_id"] == 0 and r["component"] == k) * expected[0, k - 1]) for k in range(1, 5)}
    for row in found:
        i, k = row["vec_id"] % 80, row["component"]
        assert row["whitened"] == pytest.approx(signs[k] * expected[i, k - 1], abs=1e-9)
        assert row["deviation"] == ((n * values[i] - centre) ** 2).sum() and row["n"] == n
        assert row["explained"] == pytest.approx(variances[::-1][k - 1] / variances.sum()) and row["identity_error"] < 1e-9


def test_sums_of_products_are_exact_for_large_numbers(spark):
    values = [[3 ** 30, -(7 ** 20)], [-(5 ** 24), 2 ** 59 + 1], [1, -1]]
    sums = product_sums(spark.createDataFrame([(v,) for v in values], "vector array<bigint>"), 2, [0, 0])
    with_one = [[1, *v] for v in values]
    assert sums == [[sum(v[i] * v[j] for v in with_one) for j in range(3)] for i in range(3)]


def test_vectors_without_variance_and_unusable_entries(spark):
    equal = spark.createDataFrame([(1, [2, 2]), (2, [2, 2])], "vec_id bigint, vector array<bigint>")
    assert whiten(equal).collect() == [] and whiten(equal.filter("false")).collect() == []
    odd = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([None, 1.0],), ([float("inf"), 1.0],), ([1e30, 1.0],), (None,)], "v array<double>")
    assert [r[0] for r in odd.select(whole_vector(odd.v, 64.0, 10)).collect()] == [[42, 9]] + [None] * 5
