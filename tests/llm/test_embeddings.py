"""Operators on embeddings against plain versions, on small made-up vectors."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from recordflow.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string, n long"


def made_up(n, dimensions=64, seed=1):
    draw = np.random.default_rng(seed)
    middle = draw.normal(0, 0.2, (5, dimensions))
    rows = [(i, [float(x) for x in np.float32(middle[i % 5] + draw.normal(0, 0.05, dimensions))]) for i in range(n)]
    odd = [(-1, None), (-2, [0.1] * (dimensions - 1) + [None]), (-3, [float("nan")] * dimensions),
           (-4, [float("inf")] + [0.0] * (dimensions - 1)), (-5, []), (-6, [1.0] * (dimensions - 1))]
    return rows + rows[:7] + [(None, rows[3][1]), (n, [-9.5] * dimensions)], odd


def plain_clusters(rows, n_clusters=8):
    x = np.array([np.floor(1024 * np.array(v)) for _, v in rows]).astype(int)
    name = [hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest() for i, _ in rows]
    c = x[sorted(range(len(x)), key=name.__getitem__)[:n_clusters]]
    for last in [False] * 10 + [True]:
        distance = ((x[:, None] - c) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if not last:
            c = np.array([x[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c[k] for k in range(len(c))])
    near = distance.min(axis=1)
    return sorted(((i or -9), int(k), int(d), int(near[own == k].sum()), int(near.sum()),
                   hashlib.sha256(",".join(map(str, c[k])).encode()).hexdigest()) for (i, _), k, d in zip(rows, own, near))


@pytest.mark.parametrize("first", [0, 406])
def test_clusters(spark, first):
    rows, odd = made_up(400)
    rows = rows[first:]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(4)
    found = centroids.centroid_clusters(table)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted((r[0] or -9, *r[1:]) for r in found.collect()) == plain_clusters(rows)
    assert centroids.centroid_clusters(table.where("vec_id < 0")).count() == 0


def test_dot_products_of_planes_with_different_sizes():
    a = np.random.default_rng(2).integers(-5000, 5000, (20, 64))
    b = np.array([[0] * 64, [-1] * 64, [1 << 26] * 64, range(64)])
    assert (centroids.dot_products(centroids.packed(a), centroids.packed(b)) == a @ b.T).all()


def test_whitening(spark):
    rows, odd = made_up(400, dimensions=12)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(4)
    found = whitening.whitened(table, components=5).collect()
    x = np.array([np.floor(1024 * np.array(v)) for _, v in rows]).astype(int)
    n, values, axes = len(x), *np.linalg.eigh(np.cov(x.T, bias=True))
    scores = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 5 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    place = {i: k for k, (i, _) in reversed([*enumerate(rows)])}
    for k in range(1, 6):
        mine = [r for r in found if r.component == k]
        want = scores[[place[r.vec_id] for r in mine], -k]
        sign = np.sign(want[0] * mine[0].whitened)
        assert np.allclose([r.whitened for r in mine], sign * want, atol=1e-9)
        assert [r.deviation for r in mine] == [deviation[place[r.vec_id]] for r in mine]
        assert np.allclose([r.explained for r in mine], values[-k] / values.sum(), rtol=1e-12)


def test_whitening_has_as_many_components_as_have_variance(spark):
    rows = [(i, [float(x), float(y), 1.0]) for i, (x, y) in enumerate([(0, 1), (0, -1), (1, 0), (-1, 0)])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = whitening.whitened(table).collect()  # two equal eigenvalues
    assert len(found) == 8 and {r.explained for r in found} == {0.5} and found[0].identity_error < 1e-12
    assert whitening.whitened(table.where("vec_id = 0")).count() == 0
    assert whitening.whitened(table.where("vec_id < 0")).count() == 0
    assert whitening.whitened(table.selectExpr("vec_id", "cast(null as array<double>) embedding")).count() == 0


def test_exact_polynomial(spark):
    x = np.random.default_rng(4).integers(-9, 9, (30, 6))
    x[:, 4] = x[:, 2]
    matrix = whitening.exact_products(x)
    assert (matrix == x.T @ x).all() and (whitening.exact_products(x << 35) == (x.T @ x).astype(object) << 70).all()
    found = whitening.characteristic_polynomial(spark, matrix)
    for point in range(7):  # seven values fix a polynomial of degree six
        minors = np.array([[Fraction(int(v)) for v in row] for row in point * np.eye(6, dtype=int) - matrix], object)
        value = Fraction(1)
        for i in range(6):
            pivot = next((r for r in range(i, 6) if minors[r, i]), i)
            minors[[i, pivot]] = minors[[pivot, i]]
            value *= minors[i, i] * (1 if pivot == i else -1)
            if minors[i, i]:
                minors[i + 1:] = minors[i + 1:] - np.outer(minors[i + 1:, i] / minors[i, i], minors[i])
        assert sum(c * point ** k for k, c in enumerate(found)) == value
    assert len(whitening.largest_roots(found, 6)) == 5
