import numpy as np

from ledgerlens.llm import queries
from ledgerlens.llm.leaks import MIN_COVER, _covering_windows, common_subsequence, find_leaks, prepare, without_leaks, words_of


def test_common_subsequence_by_table():
    random = np.random.default_rng(4)
    for _ in range(50):
        a, b = random.integers(0, 6, random.integers(1, 90)), random.integers(0, 6, random.integers(0, 90))
        table = np.zeros((a.size + 1, b.size + 1), int)
        for i in range(a.size):
            for j in range(b.size):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_planted_passages_are_found(spark, sf_dir):
    """Against a plain search for all of a passage's words in a row."""
    documents = {row["doc_id"]: words_of(row["text"]) for row in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    items = {row["item_id"]: words_of(row["text"]) for row in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()}
    lines = {doc_id: b" ".join([b"", *words, b""]) for doc_id, words in documents.items()}
    literal = {(d, i) for i, words in items.items() for d, line in lines.items() if b" ".join([b"", *words, b""]) in line}
    found = {(row["doc_id"], row["item_id"]) for row in queries.benchmark_leaks(spark, sf_dir).collect()}
    assert literal and literal <= found
    assert len(found - literal) <= 0.05 * len(literal)


def test_reworded_passage_and_clean_text(spark, odd_documents, no_documents):
    """Made-up question, once with words changed and left out."""
    question = "which glacier feeds the upper reaches of the river that crosses the amber valley before joining the northern delta"
    changed = "which glacier supplies the upper part of the river that crosses the amber valley before it joins the northern delta"
    filler = " ".join(f"filler{i}" for i in range(90))
    rows = [(1, f"{filler} {changed} {filler}"), (2, f"{filler} the river of the valley {filler}"), (3, None), (4, ""), (5, question), (5, question)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text").where("doc_id > 5"))
    benchmark = spark.createDataFrame([("q1", question), ("q2", None), ("q3", ""), ("q4", "the of")], "item_id string, text string")
    assert sorted((row["doc_id"], row["item_id"]) for row in find_leaks(documents, benchmark).collect()) == [(1, "q1"), (5, "q1"), (5, "q1")]
    assert without_leaks(documents, benchmark).count() == documents.count() - 3
    assert find_leaks(no_documents, benchmark).count() == find_leaks(documents, benchmark.limit(0)).count() == 0


def test_literal_copies_of_a_large_benchmark(spark):
    """Made-up items of words of their own, each copied once among words of the others."""
    random = np.random.default_rng(5)
    items = [[f"i{item}w{i}" for i in range(random.integers(8, 14))] for item in range(1000)]
    others = np.array([word for item in items for word in item])
    rows = [(i, " ".join([*random.choice(others, 50), *item, *random.choice(others, 50)])) for i, item in enumerate(items)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in find_leaks(documents, benchmark).collect()}
    assert {(i, i) for i in range(1000)} <= found


def test_passage_in_a_third_of_the_documents(spark):
    """Made-up items; the first one is copied widely, next to rare words of the others."""
    random = np.random.default_rng(6)
    items = [[f"i{item}w{i}" for i in range(20)] for item in range(40)]
    others = [word for item in items[1:] for word in item]
    rows = [(i, " ".join([*random.choice(others, 20), *(items[0] if i % 3 == 0 else []), *random.choice(others, 20)])) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = find_leaks(documents, benchmark).where("item_id = 0").collect()
    assert {row["doc_id"] for row in found} == set(range(0, 900, 3))


def test_short_items_and_scripts_without_spaces(spark):
    """Made-up items; a short one is found only as a whole, and a single word is no passage."""
    japanese = "この川は北の谷を流れて海に注ぐ"
    rows = [(1, "what is the Capital of Burkina Faso? nobody knew"), (2, "the capital of Faso, Burkina"), (3, f"前に{japanese}と書いた。"), (4, "川と谷と海"), (5, "capital of burkina")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("city", "capital of burkina faso"), ("river", japanese), ("word", "capital")], "item_id string, text string")
    for items in (benchmark, benchmark.where("item_id <> 'river'")):
        found = sorted((row["doc_id"], row["item_id"]) for row in find_leaks(documents, items).collect())
        assert found == [(1, "city"), (3, "river")][: items.count() - 1]
    assert sorted(row["doc_id"] for row in without_leaks(documents, benchmark).collect()) == [2, 4, 5]


def test_only_covering_windows_are_projected(spark):
    """Made-up passages that share words: the lists of passages by word give the latent products of all windows."""
    random = np.random.default_rng(7)
    items = [(i, " ".join(f"w{word}" for word in random.integers(0, 400, 14))) for i in range(60)]
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "string(null) AS answer")
    passages = prepare(benchmark, benchmark)
    (size, holders), = passages.windows.items()
    terms = random.integers(0, len(passages.terms), 400)
    halves = np.arange(terms.size) // size
    latent = np.stack([passages.weighted[part].sum(axis=0) for part in passages.words]).astype(float)
    sizes = np.linalg.norm(latent, axis=1)
    sums = np.stack([passages.weighted[terms[(halves == half) | (halves == half + 1)]].sum(axis=0) for half in range(halves[-1] + 1)])
    products = sums @ (latent / sizes[:, None]).T
    found = {(half, column): product for half, column, product in _covering_windows(halves, terms, holders)}
    expected = {place: products[place] for place in zip(*np.nonzero(products >= MIN_COVER * sizes))}
    assert found.keys() == expected.keys() and 0 < len(found) < 0.2 * products.size
    assert np.allclose([found[place] for place in expected], list(expected.values()), rtol=1e-4)
