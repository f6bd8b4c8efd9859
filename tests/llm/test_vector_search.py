import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.vector_search import candidates, nearest, whole_components


def plain(rows, queries_of, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in filter(queries_of, usable):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        found += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(found)


def test_every_fiftieth_vector_by_plain_search(spark, sf_dir):
    rows = [tuple(row) for row in spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, queries.nearest_vectors(spark, sf_dir).collect())) == plain(rows, lambda i: i % 50 == 0, 5)


def test_ties_and_unusable_vectors(spark):
    rows = [(i, [0.5, -0.25, float(i % 3)]) for i in range(200)] + [(300, None), (301, [0.1, None, 0.2]), (302, [float("nan")] * 3), (303, [float("inf"), 0.0, 0.0]), (304, [1.0])]
    vectors = spark.createDataFrame(rows + rows[:5], "vec_id long, embedding array<float>").select(
        "vec_id", whole_components(F.col("embedding"), 256).alias("components"), F.lit(1).alias("score"))
    found = nearest(vectors, vectors.where("vec_id % 7 = 0"), 4).collect()
    assert sorted(map(tuple, found)) == plain(rows, lambda i: i % 7 == 0, 4)
    assert nearest(vectors.limit(0), vectors, 4).count() == 0


def test_few_exact_vectors_are_read(spark):
    """Random vectors, one of them with a component far from all others."""
    random = np.random.default_rng(3)
    values = random.normal(0, 30, (4000, 32)).astype(int)
    values[7, 5] = 1_000_000
    vectors = spark.createDataFrame([(i, row) for i, row in enumerate(values.tolist())], "vec_id long, components array<long>").withColumn("size", F.lit(32))
    queries = vectors.where("vec_id % 100 = 0")
    assert candidates(vectors, queries, 5).count() < 0.03 * 4000 * 40
    expected = plain([(i, [x / 256 for x in row]) for i, row in enumerate(values.tolist())], lambda i: i % 100 == 0, 5)
    assert sorted(map(tuple, nearest(vectors, queries, 5).collect())) == expected


def test_many_copies_of_a_vector_give_few_candidates(spark):
    rows = [(i, [0.5, 0.25] if i % 3 else [-i / 900, -0.5]) for i in range(900)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", whole_components(F.col("embedding"), 256).alias("components"), F.lit(2).alias("size"))
    queries = vectors.where("vec_id % 100 = 1 AND vec_id % 3 <> 0")
    assert candidates(vectors, queries, 3).count() <= 6 * 4
    assert sorted(map(tuple, nearest(vectors, queries, 3).collect())) == plain(rows, lambda i: i % 100 == 1 and i % 3, 3)
