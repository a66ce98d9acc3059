"""Whitening against NumPy's own eigenvectors on small made-up vectors."""

import numpy as np
import pytest

from logspan.llm.whitening import components, fixed_point, whiten

SCHEMA = "id long, vector array<double>, component string, n double"  # two columns whose names clash with result columns


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 0, 0, 0], [1, 0, -1], [3], [0, 0], 10.0 ** -np.arange(12), np.arange(60)])
def test_components_of_known_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = components((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(1, *values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, *values))


def test_whitening(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1] + 1e6
    rows = [(i, v.tolist(), "x", 0.5) for i, v in enumerate(x)]
    rows += [(300, rows[0][1], None, None), (None, rows[1][1], None, None)]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")]]
    table = spark.createDataFrame(rows + [(400 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA).repartition(3)
    got = whiten(fixed_point(table, "vector", 64), "id", "vector", 4).collect()
    assert len(got) == 4 * len(rows)

    whole = np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64)
    centred = whole - whole.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(whole))
    order = np.argsort(-values)[:4]
    want = {r[0]: w for r, w in zip(rows, centred @ vectors[:, order] / np.sqrt(values[order]), strict=True)}
    by_id = {(r["id"], r["component"]): r for r in got}
    for k in range(1, 5):
        ours, theirs = (np.array([f(i) for i in want]) for f in (lambda i: by_id[i, k]["whitened"], lambda i: want[i][k - 1]))
        assert np.allclose(ours * np.sign(ours @ theirs), theirs, atol=1e-8)
        assert by_id[0, k]["explained"] == pytest.approx(values[order[k - 1]] / values.sum())
    deviations = {r[0]: sum((len(whole) * int(c) - int(s)) ** 2 for c, s in zip(w, whole.sum(0), strict=True)) for r, w in zip(rows, whole, strict=True)}
    assert {r["id"]: r["deviation"] for r in got} == deviations
    assert {r["n"] for r in got} == {len(whole)} and max(r["identity_error"] for r in got) < 1e-9


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [2.0, 3.0], "x", 0.5) for i in range(3)], SCHEMA)
    assert {(r["deviation"], r["whitened"], r["explained"]) for r in whiten(fixed_point(same, "vector", 1), "id", "vector").collect()} == {(0, 0.0, 0.0)}
    assert whiten(fixed_point(same.limit(0), "vector", 1), "id", "vector").collect() == []
