"""Whitened vectors equal those of a dense eigendecomposition."""

import numpy as np

from ledgerkit.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, n string"


def dense(vectors, count=4):
    """Whitened values (without sign), squared distances and explained shares, by numpy on the whole matrix."""
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(x.shape[1], -1))
    values, turn = values[::-1][:count], turn[:, ::-1][:, :count]
    return (np.abs((x - fit.mean(0)) @ turn / np.sqrt(values)),
            [sum(int(d) ** 2 for d in len(fit) * row - fit.sum(0)) for row in x], values / fit.var(0).sum(), len(fit))


def run(spark, vectors):
    rows = [(i, v, 0, "") for i, v in enumerate(vectors)]
    return whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "embedding").collect()


def check(found, vectors, kept):
    whitened, deviation, explained, n = dense([vectors[i] for i in kept])
    assert sorted({r.vec_id for r in found}) == kept and len(found) == len(kept) * len(explained)
    place = {i: k for k, i in enumerate(kept)}
    for r in found:
        i, k = place[r.vec_id], r.component - 1
        assert abs(abs(r.whitened) - whitened[i, k]) < 1e-8
        assert (r.n, r.deviation) == (n, deviation[i])
        assert abs(r.explained / explained[k] - 1) < 1e-9 and r.identity_error < 1e-9


def test_equals_dense_result_and_leaves_odd_rows_out(spark):
    pick = np.random.default_rng(1)
    vectors = (pick.standard_normal((400, 40)) * np.linspace(1.2, 1, 40) + 3).tolist()
    vectors += [vectors[0]] * 300  # copies have no weight
    kept = list(range(len(vectors)))
    vectors += [None, [], [None] * 40, [float("nan")] + [0.0] * 39, [float("-inf")] * 40, [1.0] * 3]
    check(run(spark, vectors), vectors, kept)


def test_few_dimensions_and_flat_directions(spark):
    check(run(spark, plain := [[0.0, 1.0], [2.0, 1.5], [-1.0, 4.0], [0.5, 0.5]]), plain, [0, 1, 2, 3])
    line = run(spark, [[float(i), 2.0 * i, 0.0, 1.0, 0.0] for i in range(9)])
    assert {r.component for r in line} == {1} and abs(line[0].explained - 1) < 1e-12


def test_nothing_to_whiten(spark):
    assert run(spark, [None, []]) == []
    assert run(spark, [[1.0, 2.0]] * 3) == []
    assert whitening.whiten(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").collect() == []
