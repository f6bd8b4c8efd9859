import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.vector_search import whole_components
from ledgerlens.llm.whitening import fit_whitener, identity_error, leading_components, whiten


def test_components_equal_a_direct_eigendecomposition(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    ids = [row["vec_id"] for row in table]
    x = np.floor(1024 * np.array([row["embedding"] for row in table], float)).astype(np.int64) + 100000
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    expected = apart @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    deviations = dict(zip(ids, np.square(len(x) * x - x.sum(axis=0)).sum(axis=1).tolist()))

    rows = queries.whitened_vectors(spark, sf_dir).collect()
    assert len(rows) == 8 * len(x)
    found = np.zeros_like(expected)
    place = {vec_id: i for i, vec_id in enumerate(ids)}
    for row in rows:
        found[place[row["vec_id"]], row["component"] - 1] = row["whitened"]
        assert row["deviation"] == deviations[row["vec_id"]] and row["n"] == len(x) and row["identity_error"] < 1e-10
        assert row["explained"] == pytest.approx(values[-row["component"]] / values.sum())
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-8


@pytest.mark.parametrize("matrix", [
    np.diag(np.arange(1.0, 10)), np.diag([5.0, 5, 5, 1, 1, 0, 0]), np.eye(4), np.zeros((3, 3)), np.array([[0, 1.0], [1, 0]]),
    np.outer(range(1, 12), range(1, 12)).astype(float), np.diag([1e9, 3, 3, 1, 1e-3]), np.array([[2.0]]),
])
def test_components_of_awkward_matrices(matrix):
    values, vectors = leading_components(matrix, 8)
    count = min(8, len(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12 * max(1, np.abs(matrix).max()))
    assert np.allclose(vectors.T @ vectors, np.eye(count)) and np.allclose(matrix @ vectors, vectors * values)


def test_odd_vectors(spark):
    """Nulls, other lengths, repeated rows and clashing names; a constant table has no components."""
    nan = float("nan")
    rows = [(1, [0.5, 1.0], "a"), (1, [0.5, 1.0], "a"), (2, None, "b"), (3, [nan, 1.0], "c"), (4, [None, 1.0], "d"), (5, [1.0], "e"),
            (6, [], "f"), (None, [2.0, 0.0], None), (7, [1.0, 7.0], "g")]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>, component string").select("*", whole_components(F.col("v"), 1024).alias("x"))
    table = table.select("vec_id", F.col("component").alias("n"), "x")
    model = fit_whitener(table, 8)
    assert model.n == 4 and len(model.variances) == 2 and identity_error(table, model) < 1e-12
    assert sorted(row["vec_id"] or 0 for row in whiten(table, model).collect()) == [0, 0, 1, 1, 1, 1, 7, 7]
    for few in (table.where("vec_id = 1"), table.limit(0)):
        model = fit_whitener(few, 8)
        assert whiten(few, model).collect() == [] and identity_error(few, model) == 0
