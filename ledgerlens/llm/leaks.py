"""Benchmark passages that leaked into a corpus, also when reworded.

Candidates come from latent semantic retrieval.  Words are weighted by inverse document
frequency over the whole corpus and over the benchmark; a randomised singular value
decomposition of the benchmark's passages gives a latent space with a direction for each
passage; and every window of every document is compared with every benchmark passage of
about its length by the cosine there.  That space holds every passage whole, so a word adds to
the products with the passages that hold it and to no others: products are summed from lists of
these, and only windows that cover enough of a passage are projected for the cosine.  A
candidate counts as a leak when the
longest common subsequence of words covers most of the passage, and, below a near-literal
match, when the passage's answer is there too.

Items of two to four words are too short for that and are matched exactly, as a run of words.  In
scripts without spaces every character counts as a word.

The benchmark is handled in blocks of a bounded number of passages, so what each task holds
does not grow with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import per_text, sum_vectors

BLOCK_PASSAGES = 512
PASSAGE_WORDS = 64
MIN_PASSAGE_WORDS = 5  # shorter items are matched exactly,
MIN_ITEM_WORDS = 2  # and single words, which are no passages, not at all
OVERSAMPLING = 16
POWER_ROUNDS = 2
HALF_WINDOWS = (8, 16, 32)  # words in half a window; windows overlap by half
COMMON_SHARE = 0.05  # words in more of the documents than this do not make candidates
COMMON_DOCUMENTS = 50  # but words in this few documents always do,
BENCHMARK_SHARE, BENCHMARK_PASSAGES = 0.25, 3  # and so do words in few of the passages: their leaks may have made them common
MIN_TERMS = 2
MIN_COSINE = 0.4
MIN_COVER = 0.3  # of the passage's length in the latent space
LITERAL, REWORDED = 0.85, 0.6
ANSWER_SHARE = 0.6

_PUNCTUATION = bytes(b if chr(b).isalnum() or b >= 0x80 else 32 for b in range(256))


# Thai to Burmese, Japanese kana, and Chinese characters
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
_UNSPACED_STARTS = bytes([0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF])  # first bytes of these characters in UTF-8


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without punctuation; single characters in scripts without spaces."""
    text = (text or "").lower()
    encoded = text.encode("utf-8", "replace")
    if not encoded.isascii() and len(encoded.translate(None, _UNSPACED_STARTS)) < len(encoded):
        encoded = _UNSPACED.sub(r" \g<0> ", text).encode("utf-8", "replace")
    return encoded.translate(_PUNCTUATION).split()


@dataclass(frozen=True)
class Holders:
    """Some passages, and for each term those that hold it, one term after the other."""

    members: np.ndarray  # numbers of the passages
    sizes: np.ndarray  # their lengths in the latent space
    firsts: np.ndarray  # where each term's part begins in the next two; one more for the end
    columns: np.ndarray  # places in ``members``
    products: np.ndarray  # of the term's and the passage's latent directions


@dataclass(frozen=True)
class Passages:
    """Benchmark passages as term numbers, with the terms' weights and latent directions."""

    item_ids: list
    terms: dict[bytes, int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    weights: np.ndarray  # inverse frequency in documents or passages; 0 for words too common to search by
    weighted: np.ndarray  # one row per term: its latent directions times its weight
    windows: dict[int, Holders]  # the passages searched by each length of half windows
    short: dict[int, list[tuple[object, np.ndarray]]]  # items too short for that, by their first term


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, first_word, overlap, similarity.

    ``first_word`` is about where the best match starts, ``overlap`` the share of the
    passage's words in the common subsequence, ``similarity`` the latent cosine.  The answer
    is column ``answer`` of the benchmark where there is one, else the passage's last quarter.  Null and empty texts match nothing; repeated rows give repeated matches.
    """
    texts = documents.where("text IS NOT NULL").select("doc_id", "text")
    ids = [f"{name} {table.schema[name].dataType.simpleString()}" for table, name in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = ", ".join([*ids, "first_word long", "overlap double", "similarity double"])
    found = [_search(texts, passages, schema) for passages in _passage_blocks(texts, benchmark)]
    return reduce(DataFrame.union, found, documents.sparkSession.createDataFrame([], schema))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for passages in _passage_blocks(documents.where("text IS NOT NULL"), benchmark):
        leaked = per_text(lambda text, passages=passages: (len(match_text(text.decode("utf-8", "replace"), passages)),), n="bigint")
        documents = documents.where(leaked(F.col("text"))["n"] == 0)
    return documents


def _passage_blocks(texts: DataFrame, benchmark: DataFrame) -> Iterator[Passages]:
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("text IS NOT NULL").select("item_id", "text", answer.alias("answer"))
    parts = F.ceil(F.size(F.split("text", r"\s+")) / PASSAGE_WORDS)
    blocks = max(1, -(-(items.agg(F.sum(parts)).first()[0] or 0) // BLOCK_PASSAGES))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        if (passages := prepare(texts, part)) is not None:
            yield passages


def prepare(texts: DataFrame, items: DataFrame) -> Passages | None:
    """Cut a block of the benchmark to passages, weigh its words over all texts, and fit the latent space."""
    items = [(row["item_id"], words_of(row["text"]), words_of(row["answer"])) for row in items.collect()]
    brief = [(item_id, words) for item_id, words, _ in items if MIN_ITEM_WORDS <= len(words) < MIN_PASSAGE_WORDS]
    rows = [
        (item_id, words[len(words) * part // parts : len(words) * (part + 1) // parts], answer)
        for item_id, words, answer in items
        for parts in [-(-len(words) // PASSAGE_WORDS)]
        for part in range(parts if len(words) >= MIN_PASSAGE_WORDS else 0)
    ]
    used = {word for _, words, answer in rows for word in words + answer} | {word for _, words in brief for word in words}
    terms = {word: number for number, word in enumerate(sorted(used))}
    short: dict[int, list] = {}
    for item_id, words in brief:
        short.setdefault(terms[words[0]], []).append((item_id, np.array([terms[word] for word in words])))
    if not rows:
        none = np.zeros(0)
        return Passages([], terms, [], [], np.zeros(len(terms)), none, {}, short) if short else None
    documents, frequency = _document_frequencies(texts, terms)
    idf = np.log((documents + 1) / (frequency + 1)) + 1e-3
    words = [np.array([terms[word] for word in part]) for _, part, _ in rows]
    holding = np.bincount(np.concatenate([np.unique(part) for part in words]), minlength=idf.size)
    weights = np.where(frequency <= max(COMMON_DOCUMENTS, COMMON_SHARE * documents), idf, 0.0)
    own = holding <= max(BENCHMARK_PASSAGES, BENCHMARK_SHARE * len(words))
    weights[own] = np.maximum(idf, np.log1p(len(words) / np.maximum(holding, 1)))[own]
    weights[holding == 0] = 0  # words of answers only
    for part in words:  # a passage of common words only is searched by its rarest ones
        rarest = np.unique(part)[np.argsort(-idf[np.unique(part)], kind="stable")][: MIN_TERMS + 2]
        weights[rarest] = idf[rarest]
    answers = [
np.array([terms[word] for word in answer], np.int64) if answer else part[-max(3, part.size // 4) :]
        for part, (_, _, answer) in zip(words, rows)
    ]
    table = pa.table({"terms": pa.array(words, pa.list_(pa.int64()))})  # unlike a list of rows, it needs no further Python workers
    directions = latent_directions(texts.sparkSession.createDataFrame(table), weights, len(words))
    latent = np.stack([(np.bincount(part, minlength=weights.size) * weights) @ directions for part in words])
    sizes = np.linalg.norm(latent, axis=1)
    latent /= sizes[:, None] + 1e-12
    weighted = weights[:, None] * directions
    halves = np.array(HALF_WINDOWS)[np.searchsorted(2 * np.array(HALF_WINDOWS[:-1]), [part.size for part in words])]
    windows = {int(half): _holders(np.flatnonzero(halves == half), words, weighted, latent, sizes) for half in np.unique(halves)}
    return Passages([row[0] for row in rows], terms, words, answers, weights.astype(np.float32), weighted.astype(np.float32), windows, short)


def _holders(members: np.ndarray, words: list[np.ndarray], weighted: np.ndarray, latent: np.ndarray, sizes: np.ndarray) -> Holders:
    held = [np.unique(words[passage]) for passage in members]
    terms, columns = np.concatenate(held), np.repeat(np.arange(members.size), [part.size for part in held])
    products = np.concatenate([weighted[part] @ latent[passage] for part, passage in zip(held, members)])
    order = np.argsort(terms, kind="stable")
    firsts = np.searchsorted(terms[order], np.arange(len(weighted) + 1))
    return Holders(members, sizes[members], firsts, columns[order], products[order])


def _document_frequencies(texts: DataFrame, terms: dict[bytes, int]) -> tuple[float, np.ndarray]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(terms) + 1)
        for batch in batches:
            total[-1] += len(batch)
            for text in batch["text"]:
                present = terms.keys() & set(words_of(text))
                total[[terms[word] for word in present]] += 1
        yield pd.DataFrame({"vector": [total.tobytes()]})

    total = sum_vectors(texts.select("text").mapInPandas(count, "vector binary"))
    return (0.0, np.zeros(len(terms))) if total is None else (total[-1], total[:-1])


def _tf_idf(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    row = np.bincount(terms, minlength=weights.size) * weights
    return row / (np.linalg.norm(row) + 1e-12)


def latent_directions(passages: DataFrame, weights: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, one column each.

    Randomised subspace iteration: each round multiplies a thin matrix by the passages'
    matrix and its transpose, task by task, and orthogonalises the sum.
    """
    width = min(rank + OVERSAMPLING, weights.size)
    basis = np.linalg.qr(np.random.default_rng(11).normal(size=(weights.size, width)))[0]
    for _ in range(POWER_ROUNDS + 1):
        start = basis

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((weights.size, width))
            for batch in batches:
                for terms in batch["terms"]:
                    row = _tf_idf(terms, weights)
                    present = np.flatnonzero(row)
                    total[present] += np.outer(row[present], row[present] @ start[present])
            yield pd.DataFrame({"vector": [total.tobytes()]})

        product = sum_vectors(passages.mapInPandas(multiply, "vector binary")).reshape(weights.size, width)
        basis, sizes, _ = np.linalg.svd(product, full_matrices=False)
    return basis[:, : max(1, min(rank, int((sizes > 1e-9 * sizes[0]).sum())))]


def _search(texts: DataFrame, passages: Passages, schema: str) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"]) for match in match_text(text, passages)]
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return texts.mapInPandas(search, schema)


def match_text(text: str, passages: Passages) -> list[tuple]:
    """The benchmark items found in one text, each with its best match."""
    words = words_of(text)
    numbers = np.fromiter(map(passages.terms.get, words, repeat(-1)), np.int64, len(words))
    places = np.flatnonzero(numbers >= 0)
    best: dict = _exact_items(numbers, places, passages.short) if passages.short else {}
    places = places[passages.weights[numbers[places]] > 0]
    if places.size < MIN_TERMS:
        return [(item, *match) for item, match in best.items()]
    terms = numbers[places]
    for size, holders in passages.windows.items():
        for half, column, product in _covering_windows(places // size, terms, holders):
            first, last = np.searchsorted(places, (half * size, (half + 2) * size))
            length = np.linalg.norm(passages.weighted[terms[first:last]].sum(axis=0))
            if product < MIN_COSINE * length or places[first] >= (half + 1) * size:  # the next window holds the same words
                continue
            passage = holders.members[column]
            start, overlap = _verify(numbers, places[first:last], passages.words[passage], passages.answers[passage])
            item = passages.item_ids[passage]
            if overlap and (item not in best or overlap > best[item][1]):
                best[item] = start, overlap, float(product / length)
    return [(item, *match) for item, match in best.items()]


def _covering_windows(halves: np.ndarray, terms: np.ndarray, holders: Holders) -> Iterator[tuple[int, int, float]]:
    """Windows that cover enough of a passage, with its place among the members and their product.

    ``halves`` says in which half window each term stands; a window is a half and the one after it.
    """
    firsts = holders.firsts[terms]
    counts = holders.firsts[terms + 1] - firsts
    ends = np.cumsum(counts)
    entries = np.arange(ends[-1]) + np.repeat(firsts - ends + counts, counts)
    width = holders.members.size
    cells = np.repeat(halves * width, counts) + holders.columns[entries]
    products = np.bincount(cells, holders.products[entries], (halves[-1] + 1) * width).reshape(-1, width)
    products[:-1] += products[1:]
    for half, column in zip(*(places.tolist() for places in np.nonzero(products >= MIN_COVER * holders.sizes))):
        yield half, column, products[half, column]


def _exact_items(numbers: np.ndarray, places: np.ndarray, short: dict[int, list[tuple[object, np.ndarray]]]) -> dict:
    """The short items that a text holds word by word, with their first place."""
    found = {}
    for term in short.keys() & set(numbers[places].tolist()):
        starts = places[numbers[places] == term]
        for item, words in short[term]:
            fit = starts[starts + words.size <= numbers.size]
            whole = fit[(numbers[fit[:, None] + np.arange(words.size)] == words).all(axis=1)]
            if whole.size:
                found[item] = int(whole[0]), 1.0, 1.0
    return found


def _verify(numbers: np.ndarray, held: np.ndarray, passage: np.ndarray, answer: np.ndarray) -> tuple[int, float]:
    """Where the passage would start and its common share there; a share of 0 is no leak."""
    order = np.argsort(passage, kind="stable")
    at = np.searchsorted(passage[order], numbers[held])
    shared = (at < passage.size) & (passage[order[np.minimum(at, passage.size - 1)]] == numbers[held])
    if not shared.any():
        return 0, 0.0
    offset = int(np.median(held[shared] - order[at[shared]]))
    slack = max(4, passage.size // 4)
    first = max(0, offset - slack)
    window = numbers[first : max(0, offset) + passage.size + slack]
    share = common_subsequence(passage, window) / passage.size
    answered = np.isin(answer, window).mean() >= ANSWER_SHARE
    return max(0, offset), share if share >= LITERAL or share >= REWORDED and answered else 0.0


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of ``left``."""
    masks: dict[int, int] = {}
    for place, word in enumerate(left.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    row = full = (1 << left.size) - 1
    for word in right.tolist():
        matched = row & masks.get(word, 0)
        row = (row + matched | row - matched) & full
    return left.size - row.bit_count()
