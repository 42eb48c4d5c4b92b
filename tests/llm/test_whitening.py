import numpy as np
import pytest

from caskflow.llm.whitening import whiten


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int").repartition(3)


def check(found, vectors, components):
    """Compare with the eigenvectors of the whole covariance matrix."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)) + 100_000
    n = len(x)
    centred = x - x.sum(axis=0) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    found = found.toPandas().sort_values(["vec_id", "component"])
    assert len(found) == n * components and (found.n == n).all()
    got = found.whitened.to_numpy().reshape(n, -1)
    assert np.abs(got.T @ got / n - np.eye(components)).max() < 1e-9 > found.identity_error.max()
    assert found.explained.to_numpy()[:components] == pytest.approx(variances / centred.var(axis=0).sum(), rel=1e-9)
    exact = [sum(int(c) ** 2 for c in n * row - x.sum(axis=0)) for row in x]
    assert found.deviation.to_numpy().reshape(n, -1)[:, 0].tolist() == exact
    return got, centred @ axes / np.sqrt(variances)


def test_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(200, 12)) * np.linspace(0.05, 1, 12)).tolist()
    vectors += [vectors[0]] * 40
    unusable = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12, [1.0] * 5]
    got, wanted = check(whiten(spark, table(spark, vectors + unusable), 4), vectors, 4)
    assert np.abs(got * np.sign((got * wanted).sum(axis=0)) - wanted).max() < 1e-9


def test_variances_that_repeat_are_all_found(spark):
    vectors = np.vstack([np.eye(6), -np.eye(6)]).tolist()
    check(whiten(spark, table(spark, vectors), 5), vectors, 5)


def test_no_component_without_variance(spark):
    line = [[float(i), 2.0 * i, 0.0] for i in range(9)]
    assert {r.component for r in whiten(spark, table(spark, line)).collect()} == {1}
    assert whiten(spark, table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whiten(spark, table(spark, [[1.0, 2.0]]).limit(0)).count() == 0
