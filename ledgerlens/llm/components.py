"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches, as (node, root).

    ``links`` has bigint columns ``a`` and ``b``; nodes without links get no row.  Each round
    first hangs every larger neighbour of a node on the smallest one, then does the same for
    smaller neighbours, which shortens chains about by half.  Minima are pre-aggregated and
    joined back, so a node with very many links is spread over tasks.  Each round's links are
    written to the shared folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "components")
    before = None
    while True:
        edges = stored(_hang_smaller(_hang_larger(edges)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smallest.select("a", F.col("least").alias("b")).union(moved).distinct()
