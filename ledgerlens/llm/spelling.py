"""Groups of spelling variants: words one edit apart, led to the form that is written most.

The vocabulary's words go into Bloom filters, one or more for each word length, which all tasks
receive.  Every word's edits (one character dropped or replaced) are made and probed there; an
insertion into one word is a dropped character of the other.  Only edits that a filter may hold
are shuffled to a join with the vocabulary, which removes the false ones.

A word is hashed as a polynomial over its characters, so an edit's hash follows from the word's in
one step, without making the edited word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored

LEAST_LENGTH = 6
LEAST_COUNT = 5
FORM_RATIO = 5
LONG_RUN = f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SHARD_WORDS = 1 << 18
WORDS_PER_BLOCK = 3
FILTER_BYTES = 64 << 20
CELLS_AT_ONCE = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHARACTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def written_words(documents: DataFrame) -> DataFrame:
    """Every word of column ``text`` as (doc_id, word): runs of letters, with only A to Z put in lower case.

    Runs shorter than a word of the vocabulary are left out, as are null texts.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LONG_RUN), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """The vocabulary (word, n) of column ``word``: words of at least 6 characters that occur at least 5 times."""
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE))), dtype=np.uint64)


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _letters(words: list[str] | np.ndarray) -> np.ndarray:
    """Words of one length as rows of character codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), len(words[0]))


def _by_length(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each length among ``words`` with the indexes of its words."""
    sizes = np.array([len(word) for word in words], int)
    for size in np.unique(sizes).tolist():
        yield size, np.flatnonzero(sizes == size)


class LengthFilter:
    """The Bloom filter of one word length: shards ``first`` and on of ``n_shards``, each of ``n_blocks`` 64-bit blocks."""

    def __init__(self, n_shards: int, n_blocks: int, first: int = 0, bits: np.ndarray | None = None):
        self.n_shards, self.n_blocks, self.first, self.bits = n_shards, n_blocks, first, bits

    def place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's block, over all shards, and its four bits there."""
        spread = _spread(hashes)
        shard = ((spread >> np.uint64(48)) * np.uint64(self.n_shards)) >> np.uint64(16)
        block = ((spread >> np.uint64(16) & np.uint64(0xFFFFFFFF)) * np.uint64(self.n_blocks)) >> np.uint64(32)
        picks = (spread * _BASE) >> np.uint64(40)
        one, low = np.uint64(1), np.uint64(63)
        mask = (one << (picks & low)) | (one << (picks >> np.uint64(6) & low)) | (one << (picks >> np.uint64(12) & low)) | (one << (picks >> np.uint64(18)))
        return (shard * np.uint64(self.n_blocks) + block).astype(np.int64), mask

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place, mask = self.place(hashes)
        place -= self.first * self.n_blocks
        if self.first == 0 and len(self.bits) == self.n_shards * self.n_blocks:
            return self.bits[place] & mask == mask
        inside = (place >= 0) & (place < len(self.bits))
        return inside & (self.bits[np.where(inside, place, 0)] & mask == mask)


def _hashes(letters: np.ndarray) -> np.ndarray:
    return (_CHARACTERS[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def build_filters(vocabulary: DataFrame) -> tuple[dict[int, LengthFilter], DataFrame]:
    """The layout of each word length's filter, and their bits as rows (length, shard, bits).

    A length has as many shards as it needs for each to hold about 2^18 words at most.
    """
    counts = {row["length"]: row["count"] for row in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    layout = {}
    for length, count in counts.items():
        n_shards = -(-count // SHARD_WORDS)
        layout[length] = LengthFilter(n_shards, -(-count // (n_shards * WORDS_PER_BLOCK)) + 1)

    @F.arrow_udf("int")
    def shard(words: pa.Array) -> pa.Array:
        texts = np.array(words.to_pylist(), object)
        found = np.zeros(len(texts), np.int32)
        for size, same in _by_length(texts):
            found[same] = layout[size].place(_hashes(_letters(texts[same])))[0] // layout[size].n_blocks
        return pa.array(found)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        length, shard = key[0].as_py(), key[1].as_py()
        part = layout[length]
        place, mask = part.place(_hashes(_letters(table["word"].to_pylist())))
        bits = np.zeros(part.n_blocks, np.uint64)
        np.bitwise_or.at(bits, place - shard * part.n_blocks, mask)
        return pa.table({"length": pa.array([length], pa.int32()), "shard": pa.array([shard], pa.int32()), "bits": [bits.tobytes()]})

    keyed = vocabulary.select("word", F.length("word").alias("length"), shard("word").alias("shard"))
    return layout, keyed.groupBy("length", "shard").applyInArrow(build, "length int, shard int, bits binary")


def _loads(layout: dict[int, LengthFilter], most_bytes: int) -> Iterator[list[tuple[int, int, int]]]:
    """Shards (length, first, end) to send out together, at most ``most_bytes`` of them at once, or one."""
    load, room = [], most_bytes
    for length, part in sorted(layout.items()):
        first = 0
        while first < part.n_shards:
            fit = min(part.n_shards - first, max(room // (8 * part.n_blocks), 0 if load else 1))
            if fit:
                load.append((length, first, first + fit))
                first, room = first + fit, room - fit * 8 * part.n_blocks
            else:
                yield load
                load, room = [], most_bytes
    if load:
        yield load


def _possible_edits(words: list[str], filters: dict[int, LengthFilter], alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Indexes of words of one length, with those of their edits that a filter may hold."""
    letters, size = _letters(words), len(words[0])
    powers, mixed = _powers(size), _CHARACTERS[letters]
    terms = mixed * powers
    totals = terms.sum(axis=1, dtype=np.uint64)[:, None]
    if size in filters:
        for code in alphabet:  # a replacement is tried from the word with the smaller character
            row, at = np.nonzero((letters < code) & filters[size].may_hold(totals + (_CHARACTERS[code] - mixed) * powers))
            yield row, [words[r][:p] + chr(code) + words[r][p + 1 :] for r, p in zip(row.tolist(), at.tolist())]
    if size - 1 in filters:
        through = np.cumsum(terms, axis=1, dtype=np.uint64)
        last_of_run = np.hstack((letters[:, 1:] != letters[:, :-1], np.ones((len(words), 1), bool)))
        row, at = np.nonzero(last_of_run & filters[size - 1].may_hold(through - terms + (totals - through) * _BASE_INVERSE))
        yield row, [words[r][:p] + words[r][p + 1 :] for r, p in zip(row.tolist(), at.tolist())]


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Pairs of vocabulary words exactly one inserted, dropped or replaced character apart: word, n, near, near_n.

    Each pair appears once.  ``vocabulary`` holds distinct words (word, n) of the letters up to ÿ.
    No more than ``filter_bytes`` of filters are sent to the tasks at once; a larger vocabulary is
    probed in several passes.
    """
    layout, shards = build_filters(vocabulary)
    shards = stored(shards, "spelling-filters")
    characters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()
    alphabet = np.array(sorted(ord(row["c"]) for row in characters if row["c"]), np.int64)
    found = None
    for load in _loads(layout, filter_bytes):
        wanted = [f"{length}:{shard}" for length, first, end in load for shard in range(first, end)]
        bits = {(row["length"], row["shard"]): row["bits"] for row in shards.where(F.concat_ws(":", "length", "shard").isin(wanted)).collect()}
        filters = {}
        for length, first, end in load:
            part, held = layout[length], b"".join(bits[length, shard] for shard in range(first, end))
            filters[length] = LengthFilter(part.n_shards, part.n_blocks, first, np.frombuffer(held, np.uint64))
        edits = _probe(vocabulary, filters, alphabet)
        found = edits if found is None else found.union(edits)
    if found is None:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _probe(vocabulary: DataFrame, filters: dict[int, LengthFilter], alphabet: np.ndarray) -> DataFrame:
    sent = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.array(batch["word"].to_pylist(), object), batch["n"].to_numpy()
            for size, same in _by_length(words):
                step = max(1, CELLS_AT_ONCE // size)
                for some in (same[i : i + step] for i in range(0, len(same), step)):
                    for row, edits in _possible_edits(words[some].tolist(), sent.value, alphabet):
                        if edits:
                            yield pa.RecordBatch.from_pydict({"word": pa.array(words[some][row]), "n": counts[some][row], "near": edits})

    return vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")


def spelling_forms(words: DataFrame) -> DataFrame:
    """Each word of the vocabulary of ``words`` (column ``word``, one row per occurrence) with its form, the end of its chain of forms (root) and the number of its near words.

    A word's form is the near word with the most occurrences (ties: first in code-point order), if
    these are at least five times its own; else null.  A word without a form is its own root.
    """
    vocabulary = stored(count_words(words), "vocabulary")
    pairs = near_words(vocabulary)
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= FORM_RATIO * F.col("n")
    near = stored(near.select(
        "word", "n_near", F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _last_forms(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    joined = vocabulary.join(near, "word", "left").join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow (word, root) to the last form.  Each round doubles the steps taken; occurrences grow fivefold a step."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
