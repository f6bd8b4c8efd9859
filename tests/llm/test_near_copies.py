import numpy as np
from xxhash import xxh64_intdigest

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.near_copies import find_links, fingerprint, near_copy_groups


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids: list, links: list) -> dict:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_fingerprints(odd_documents):
    for text in ["", "one", "one two", "A b  c\x0bd", "é É x y z é", *(row["text"] or "" for row in odd_documents.collect())]:
        assert fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_links_join_the_same_groups_as_all_pairs(spark):
    """Random fingerprints with chains of copies a few bits apart, some in very dense clusters."""
    random = np.random.default_rng(5)
    values = set()
    for size in (1, 1, 3, 40, 700, *([1] * 300)):
        value = int(random.integers(0, 1 << 63)) * 2
        for _ in range(size):
            values.add(value)
            for bit in random.integers(0, 64 if size < 700 else 20, random.integers(0, 6)):
                value ^= 1 << int(bit)
    prints = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    array = np.array(prints).view(np.uint64)
    near = [(prints[a], prints[b]) for a, b in zip(*np.nonzero(np.bitwise_count(array[:, None] ^ array) <= 3)) if a < b]
    links = find_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {row["node"]: row["root"] for row in connected_components(links).collect()}
    expected = components(prints, near)
    assert {p: found.get(p, p) for p in prints} == expected


def test_long_chain(spark):
    links = spark.range(300).selectExpr("id * 7 % 301 AS a", "(id + 1) * 7 % 301 AS b")
    assert {row["root"] for row in connected_components(links).collect()} == {0}


def test_odd_documents(odd_documents, no_documents):
    rows = near_copy_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    groups = {row["doc_id"]: row["component_id"] for row in rows}
    assert groups[1] == groups[5] == 1
    assert groups[2] == groups[3] == groups[4] == 2  # without words
    assert groups[None] is None
    assert near_copy_groups(no_documents).count() == 0
