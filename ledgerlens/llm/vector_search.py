"""Exact nearest vectors by inner product with vector-approximation files.

Each component of a vector is put into one of 64 cells, and the cells of all vectors are written
as a table of their own, an eighth of the vectors' size.  A search scans only this table: a vector's
cells bound its score from both sides, which leaves few candidates for a query.  Their exact vectors
are then read in the order of their bounds: first the ``k`` with the best, then those whose bound
reaches the k-th score found.  No other vector can be among the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored

CELLS = 64
# All but the two outer cells are equally wide and share this middle part of the values.
USUAL = (0.001, 0.999)
VECTOR_BLOCK = 8192
QUERY_BLOCK = 8192
QUERIES_AT_ONCE = 256

_BOUNDS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("lower", pa.float64()), ("upper", pa.float64())])


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null when the vector is null or has a null or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``components`` (array<bigint>).  Ties go to the smaller
    vec_id; a query never finds rows with its own id; only vectors of the query's length
    count.  Repeated rows count once; rows without components take no part.  A score that
    exceeds 64 bits stops the search.
    """
    vectors, queries = (
        table.where("vec_id IS NOT NULL AND components IS NOT NULL").select(F.col("vec_id").cast("long"), "components", F.size("components").alias("size"))
        for table in (vectors, queries)
    )
    queries = queries.distinct()
    found = candidates(vectors, queries, k)
    first = stored(_scores(found.where(F.col("turn") <= k), vectors, queries), "vector-scores")
    least = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
    others = found.where(F.col("turn") > k).join(least, "query_id", "left").where("least IS NULL OR upper >= least")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    scores = first.union(_scores(others, vectors, queries)).withColumn("rank", F.row_number().over(order))
    return scores.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def candidates(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Vectors that can be among each query's best ``k`` by their cells: query_id, vec_id, upper, turn.

    ``upper`` is the highest score that the cells allow; ``turn`` counts from 1 in its order.
    """
    grids = _grids(vectors)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [_cells(np.array(row, np.int64), *grids[len(row)]).tobytes() if row else b"" for row in batch["components"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["size"], batch["copy"], pa.array(cells, pa.binary())], ["vec_id", "size", "copy", "cells"])

    marked = vectors.withColumn("copy", F.xxhash64("components"))
    approximations = marked.mapInArrow(approximate, "vec_id long, size int, copy long, cells binary").distinct()
    # Copies of a vector tie, so only the smallest ids can be found: k of them and the query's own.
    among_copies = F.row_number().over(Window.partitionBy("size", "copy", "cells").orderBy("vec_id"))
    approximations = stored(approximations.withColumn("n", among_copies).where(F.col("n") <= k + 1).select("vec_id", "size", "cells"), "vector-cells")

    def bound(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not (held.num_rows and asked.num_rows):
            return _BOUNDS.empty_table()
        size = held["size"][0].as_py()
        cells = np.frombuffer(b"".join(held["cells"].to_pylist()), np.uint8).reshape(-1, size)
        components = np.array(asked["components"].to_pylist(), float).reshape(-1, size)
        return _bounds(held["vec_id"].to_numpy(), cells, asked["vec_id"].to_numpy(), components, grids.get(size), k)

    blocks = [max(1, -(-table.count() // block)) for table, block in ((approximations, VECTOR_BLOCK), (queries, QUERY_BLOCK))]

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    places = [F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in blocks]
    held = approximations.withColumn("v", places[0]).withColumn("q", every(blocks[1]))
    asked = queries.withColumn("q", places[1]).withColumn("v", every(blocks[0]))
    keys = ["size", "v", "q"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(bound, "query_id long, vec_id long, lower double, upper double")
    query = Window.partitionBy("query_id")
    whole = query.orderBy(F.desc("lower")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    possible = found.withColumn("sure", F.nth_value("lower", k).over(whole)).where("sure IS NULL OR upper >= sure")
    possible = possible.groupBy("query_id", "vec_id").agg(F.max("upper").alias("upper"))
    return stored(possible.withColumn("turn", F.row_number().over(query.orderBy(F.desc("upper"), "vec_id"))), "vector-candidates")


def _scores(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Exact scores of (query_id, vec_id) pairs; of the vectors only those in a pair are read on."""
    read = vectors.join(pairs.select("vec_id").distinct(), "vec_id", "left_semi").distinct()
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("components").alias("query"), "size")
    products = F.zip_with("query", "components", lambda x, y: x * y)
    score = F.aggregate(products, F.lit(0).cast("long"), lambda total, product: total + product)
    return pairs.select("query_id", "vec_id").join(read, "vec_id").join(asked, ["query_id", "size"]).select("query_id", "vec_id", score.alias("score"))


def _grids(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors the first and the last value of every cell, by place in the vector."""
    usual = F.percentile_approx("value", list(USUAL))
    values = vectors.select("size", F.posexplode("components").alias("place", "value")).groupBy("size", "place")
    rows = values.agg(F.min("value").alias("least"), F.max("value").alias("most"), usual.alias("usual")).orderBy("size", "place").collect()
    grids = {}
    for size in {row["size"] for row in rows}:
        least, most, low, high = np.array([(row["least"], row["most"], *row["usual"]) for row in rows if row["size"] == size], np.int64).T
        width = np.maximum(1, -(-(high - low + 1) // (CELLS - 2)))[:, None]
        firsts = low[:, None] + width * np.arange(-1, CELLS - 1)
        lasts = firsts + width - 1
        firsts[:, 0], lasts[:, -1] = np.minimum(firsts[:, 0], least), np.maximum(lasts[:, -1], most)
        grids[size] = firsts, lasts
    return grids


def _cells(vector: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    low, width = firsts[:, 1], firsts[:, 2] - firsts[:, 1]
    return np.clip((vector - low) // width + 1, 0, CELLS - 1).astype(np.uint8)


def _bounds(
    ids: np.ndarray, cells: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, grid: tuple[np.ndarray, np.ndarray] | None, k: int
) -> pa.Table:
    """Score bounds of the vectors that can be among a query's best ``k`` of this block."""
    middles = reach = np.zeros(cells.shape)
    if grid is not None:
        firsts, lasts = (np.take_along_axis(edges, cells.T.astype(np.int64), axis=1).T.astype(float) for edges in grid)
        middles, reach = (firsts + lasts) / 2, (lasts - firsts) / 2
    parts = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        block, block_ids = queries[start : start + QUERIES_AT_ONCE], query_ids[start : start + QUERIES_AT_ONCE]
        estimates = block @ middles.T
        slack = np.abs(block) @ reach.T
        slack += 1e-9 * (np.abs(block) @ np.abs(middles).max(axis=0) + 1)[:, None]  # for rounding
        lower, upper = estimates - slack, estimates + slack
        own = block_ids[:, None] == ids
        lower[own] = upper[own] = -np.inf
        sure = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) >= k else np.full(len(block), -np.inf)
        rows, found = np.nonzero((upper >= sure[:, None]) & ~own)
        parts.append(pa.table([block_ids[rows], ids[found], lower[rows, found], upper[rows, found]], schema=_BOUNDS))
    return pa.concat_tables(parts)
