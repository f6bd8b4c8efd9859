"""Near copies of texts by SimHash fingerprints and vantage-point trees.

A text's 64-bit fingerprint has a bit set where more than half of its word shingles' hashes
have it.  Texts are linked when their fingerprints differ in few bits, and groups of linked
texts share a component.

Links are found exactly.  Two fingerprints within 3 bits of each other are within 1 bit on
one of their 32-bit halves, so a vantage-point tree over each half needs a search radius of 1
instead of 3, which prunes far more branches.  The top of the tree deals fingerprints to
shards: each goes to its own shard and, by the triangle inequality, to every shard that
could hold a fingerprint within the radius.  Inside a shard the tree goes on in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.texts import per_text, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints sampled to place the shard boundaries; every fingerprint is searched.
SAMPLE = 4096
SHARD_SIZE = 4000
MIN_LEVELS, MAX_LEVELS = 5, 12
# A branch with fewer pairs than this is compared directly.
DIRECT_PAIRS = 1 << 14
BLOCK_PAIRS = 1 << 20

# For each byte value, its 8 bits spread over the 8 bytes of a word.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxh64_intdigest(line, HASH_SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-shingle_words] + 1))
        pairs = zip(starts.tolist(), ends[shingle_words - 1 :].tolist())
        hashes = np.fromiter((xxh64_intdigest(line[i:j], HASH_SEED) for i, j in pairs), np.uint64, starts.size)
    counts = np.zeros(64, np.int64)
    for first in range(0, hashes.size, 255 << 8):
        spread = _SPREAD[hashes[first : first + (255 << 8)].view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)  # at most 255 a byte
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > hashes.size, bitorder="little").view(np.int64)[0])


def near_copy_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row of ``documents`` (doc_id, text) with its fingerprint and component.

    ``fingerprint`` is a bigint, ``component_id`` the smallest doc_id that can be reached over
    links.  Null and empty texts have fingerprint 0 and are linked like any other; repeated
    rows are kept; a null doc_id takes its group's id.  ``max_bits`` is at most 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    of_text = per_text(lambda text: (fingerprint(text, shingle_words),), fingerprint="bigint")
    prints = stored(documents.select("doc_id", of_text(F.col("text"))["fingerprint"].alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(find_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join the same groups as all pairs within ``max_bits`` bits.

    ``fingerprints`` holds distinct values of a bigint column ``fingerprint``.  Each shard
    reduces the pairs it finds to one link per fingerprint and group.
    """
    levels = int(np.clip(np.ceil(np.log2(max(1, fingerprints.count()) / SHARD_SIZE)), MIN_LEVELS, MAX_LEVELS))
    sample = [row[0] for row in fingerprints.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()]
    halves = np.array(sample, np.int64).view(np.uint32).reshape(-1, 2)
    trees = [plant(halves[:, half], levels) for half in (0, 1)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            parts = values.view(np.uint32).reshape(-1, 2)
            for half, tree in enumerate(trees):
                rows, shards, own = route(parts[:, half], tree, levels)
                yield pd.DataFrame({"half": half, "shard": shards, "own": own, "fingerprint": values[rows]})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(group["fingerprint"].to_numpy(np.int64))
        own = np.searchsorted(values, group.loc[group["own"], "fingerprint"].to_numpy(np.int64))
        roots = join_near(values.view(np.uint64), own, int(group["half"].iloc[0]), max_bits)
        moved = np.flatnonzero(roots != np.arange(values.size))
        return pd.DataFrame({"a": values[moved], "b": values[roots[moved]]})

    dealt = fingerprints.select("fingerprint").mapInPandas(deal, "half int, shard int, own boolean, fingerprint long")
    return dealt.groupBy("half", "shard").applyInPandas(search, "a long, b long")


def plant(values: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a full tree, node 1 at the top, children 2i and 2i + 1.

    Of a few candidates the vantage point with the fewest values at the boundary is taken.
    """
    points, radii = np.zeros(1 << levels, np.uint32), np.full(1 << levels, 16, np.int64)
    inside = {1: values}
    for node in range(1, 1 << levels):
        held = inside.pop(node, values[:0])
        if held.size:
            best = None
            for point in held[:: max(1, held.size // 8)]:
                distances = np.bitwise_count(held ^ point)
                counts = np.bincount(distances, minlength=34)
                left = np.cumsum(counts)
                radius = int(np.abs(left - held.size / 2).argmin())
                cost = abs(left[radius] - held.size / 2) + counts[radius] + counts[radius + 1]
                if best is None or cost < best[0]:
                    best = cost, point, radius
            _, points[node], radii[node] = best
        near = np.bitwise_count(held ^ points[node]) <= radii[node]
        inside[2 * node], inside[2 * node + 1] = held[near], held[~near]
    return points, radii


def route(values: np.ndarray, tree: tuple[np.ndarray, np.ndarray], levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each value the shards within 1 bit of it: row, shard, and whether it is its own."""
    points, radii = tree
    rows, nodes, own = np.arange(values.size), np.ones(values.size, np.int64), np.ones(values.size, bool)
    for _ in range(levels):
        distances = np.bitwise_count(values[rows] ^ points[nodes]).astype(np.int64)
        near, radius = distances <= radii[nodes], radii[nodes]
        to_near, to_far = distances - 1 <= radius, distances + 1 > radius
        rows = np.concatenate((rows[to_near], rows[to_far]))
        own = np.concatenate((own[to_near] & near[to_near], own[to_far] & ~near[to_far]))
        nodes = np.concatenate((2 * nodes[to_near], 2 * nodes[to_far] + 1))
    return rows, nodes - (1 << levels), own


def join_near(values: np.ndarray, own: np.ndarray, half: int, max_bits: int) -> np.ndarray:
    """Group the sorted distinct ``values`` by near pairs (any, own): each one's smallest index."""
    halves = np.ascontiguousarray(values).view(np.uint32).reshape(-1, 2)[:, half]
    firsts, seconds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    branches = [(np.arange(values.size), own)]
    while branches:
        queries, members = branches.pop()
        if not (queries.size and members.size):
            continue
        if queries.size * members.size > DIRECT_PAIRS:
            point = members[members.size // 2]
            for keys, reach in ((halves, 1), (values, max_bits)):
                to_members = np.bitwise_count(keys[members] ^ keys[point]).astype(np.int64)
                radius = int(np.median(to_members))
                radius -= radius == to_members.max()
                near = to_members <= radius
                if near.any():
                    break
            if near.any() and not near.all():
                to_queries = np.bitwise_count(keys[queries] ^ keys[point]).astype(np.int64)
                branches.append((queries[to_queries - reach <= radius], members[near]))
                branches.append((queries[to_queries + reach > radius], members[~near]))
                continue
        step = max(1, BLOCK_PAIRS // members.size)
        for first in range(0, queries.size, step):
            block = queries[first : first + step]
            x, y = np.nonzero(np.bitwise_count(values[block][:, None] ^ values[members]) <= max_bits)
            x, y = block[x], members[y]
            firsts.append(x[x != y])
            seconds.append(y[x != y])
    return _smallest_reached(values.size, np.concatenate(firsts), np.concatenate(seconds))


def _smallest_reached(size: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    roots = np.arange(size)
    while True:
        least = np.minimum(roots[x], roots[y])
        moved = roots.copy()
        for ends in (x, y, roots[x], roots[y]):
            np.minimum.at(moved, ends, least)
        moved = moved[moved]
        if (moved == roots).all():
            return roots
        roots = moved
