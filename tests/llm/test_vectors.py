"""Clusters and whitening against plain numpy and whole-number arithmetic, on vectors made up here."""

import hashlib
import math

import numpy as np
import pytest

from vidtally.llm import centroid_clusters, singular, whitening

ROWS = "vec_id long, embedding array<float>, cluster string, x int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Blobs of short vectors with repeated rows and ids, and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(k, [float(np.float32(c)) for c in centres[k % 5] + 0.3 * rng.normal(size=6)]) for k in range(700)]
    rows += [(700 + k, rows[3][1]) for k in range(300)] + [rows[5], rows[5], (6, rows[7][1])]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] + [1.0] * 5), (2004, [float("nan")] * 6), (2005, [float("inf")] * 6),
           (None, [1.0] * 6)]
    return spark.createDataFrame([(*r, "x", 1) for r in rows + odd], ROWS).repartition(7), rows


def clustered(rows, k, rounds, scale, seed=3):
    """The same clusters by comparing every vector with every centroid."""
    whole = [(i, tuple(math.floor(scale * c) for c in v)) for i, v in rows]
    centres = [v for _, v in sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    for step in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in whole]
        if step < rounds:
            for j in range(len(centres)):
                own = [v for (_, v), (_, o) in zip(whole, found) if o == j]
                centres[j] = tuple(sum(c) // len(own) for c in zip(*own)) if own else centres[j]
    inertia = [sum(d for d, o in found if o == j) for j in range(len(centres))]
    return sorted((i, o, d, inertia[o], sum(inertia), hashlib.sha256(",".join(map(str, centres[o])).encode()).hexdigest())
                  for (i, _), (d, o) in zip(whole, found))


@pytest.mark.parametrize(("rounds", "lead", "scale"), [(0, 3, 1024), (4, 2, 1024), (10, 6, 1024), (3, 1, 2)])
def test_clusters(vectors, rounds, lead, scale):
    found = centroid_clusters.cluster(vectors[0], rounds=rounds, width=6, lead=lead, scale=scale, sample_rows=100)
    assert sorted(tuple(r) for r in found.collect()) == clustered(vectors[1], 8, rounds, scale)


def test_few_vectors(spark, vectors):
    one = spark.createDataFrame([(1, [0.5, -0.5])], "vec_id long, embedding array<float>")
    assert [(r.cluster, r.distance, r.inertia) for r in centroid_clusters.cluster(one, width=2).collect()] == [(0, 0, 0)]
    none = vectors[0].limit(0)
    assert centroid_clusters.cluster(none).count() == 0 and whitening.whiten(none).count() == 0
    assert whitening.whiten(one.union(one)).count() == 0
    with pytest.raises(Exception, match="too large"):
        centroid_clusters.cluster(spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<float>"), width=2)


def test_whitening(vectors):
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in vectors[1]])
    n, sums = len(x), x.sum(axis=0)
    values = np.linalg.eigvalsh(np.cov((x - 1_000_000).T, bias=True))[::-1]
    rows = whitening.whiten(vectors[0], components=4).collect()
    assert len(rows) == 4 * n and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    assert sorted((r.vec_id, r.deviation) for r in rows if r.component == 1) == sorted(
        (i, int(((n * v - sums) ** 2).sum())) for (i, _), v in zip(vectors[1], x))
    axes = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))[1][:, ::-1]
    for component in range(1, 5):
        own = [r for r in rows if r.component == component]
        assert {round(r.explained, 10) for r in own} == {round(values[component - 1] / values.sum(), 10)}
        want = sorted(((x - sums / n) @ axes[:, component - 1] / math.sqrt(values[component - 1])).tolist())
        got = sorted(r.whitened for r in own)
        assert np.allclose(got, want, atol=1e-6) or np.allclose(got, [-w for w in reversed(want)], atol=1e-6)


def test_many_parts_merge_in_rounds(vectors):
    parts = whitening._fit_list(vectors[0].repartition(40), 64, 0)[0]
    total = whitening._reduced(parts.repartition(40), lambda x: x.sum(axis=0, keepdims=True).astype(float), np.add, fan_in=3)
    assert total.astype(int).tolist() == [np.sum([[math.floor(64 * c) for c in v] for _, v in vectors[1]], axis=0).tolist()]


def test_deviation_beyond_64_bits():
    assert whitening.deviations(np.array([[3, 4], [2 ** 32, 0], [2 ** 31, 1]])) == [25, None, 2 ** 62 + 1]


@pytest.mark.parametrize("values", [np.geomspace(1, 1e-7, 30), np.repeat([5.0, 2.0, 1.0], 10), 1 + 1e-11 * np.arange(30)[::-1], np.repeat([3.0, 0.0], 15),
                                    [2.0], [3.0, 1.0]])
def test_singular_values(values):
    rng, d = np.random.default_rng(1), len(values)
    u, v = (np.linalg.qr(rng.normal(size=(d, d)))[0] for _ in range(2))
    matrix = u @ np.diag(values) @ v
    diagonal, upper, turned = singular.bidiagonal(matrix)
    squares = singular.squared_singular_values(diagonal, upper)
    assert np.allclose(np.sqrt(np.maximum(squares, 0)), values, rtol=1e-8, atol=1e-13)
    kept = squares[squares > 1e-20]
    axes = turned @ singular.right_vectors(diagonal, upper, kept)
    assert np.allclose(axes.T @ axes, np.eye(len(kept)), atol=1e-9)
    assert np.allclose(matrix.T @ matrix @ axes, axes * kept, atol=1e-12)
