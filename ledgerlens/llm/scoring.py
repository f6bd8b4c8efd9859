"""Masked pseudo-likelihood scores from a small two-sided window network.

The network predicts every word of a text from the two words on each side of it; the summed
logarithms of these probabilities score the text.

All words of the corpus are counted.  Words that make up at least ``COMMON_SHARE`` of it are
known to the network: each has its own vector as context and its own as prediction.  A
prediction has two steps, so that it compares a few hundred vectors and not the whole
vocabulary: the word's class, then the word within its class.  Rarer words form one more class;
within it a word's probability is its share of the class.  The most frequent of these words take
their shares to the workers, the others are looked up in the table of counts with a join.
Probabilities of all counted words sum to one, less a little room for words
that the corpus lacks.

Each task trains a copy of the network on its texts and the copies are averaged, weighted by
their words, in several rounds; each round takes its own part of the texts.

Null and empty texts, and texts of white space, have 0 words and score 0.  Each input row gives
a row, repeated rows and rows without ``doc_id`` too.  Of the input only ``doc_id`` and
``text`` are used, so other columns may have any name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored, sum_vectors

COMMON_SHARE = 5e-5  # at most 20,000 words can be this common, however large the corpus
CARRIED_SHARE = 5e-6  # of all rare words; likewise at most 200,000 can have it
COUNTED_AT_ONCE = 200_000
NEIGHBOURS = np.array([-2, -1, 1, 2])
HIDDEN = 16
ROUNDS = 2
BATCH = 4096
SCORED_AT_ONCE = 8192
BYTES_AT_ONCE = 1 << 17
LEARNING_RATE = 0.1
STEPS_AT_ONCE = 8
UNSEEN = 0.5  # occurrences that a word counts for when the corpus lacks it


def count_words(documents: DataFrame) -> DataFrame:
    """Every lower-case word of all texts with its number of occurrences: word (binary), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.as_py().lower().split())
                if len(seen) >= COUNTED_AT_ONCE:
                    yield _counts(seen)
                    seen = Counter()
        yield _counts(seen)

    return stored(_texts(documents).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _counts(seen: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


@dataclass(frozen=True)
class Vocabulary:
    """The common words, most frequent first, in classes of ``width`` words; ``rare`` stands for all others."""

    ids: dict[bytes, int]
    width: int
    rare: int
    n_rare: int
    class_prior: np.ndarray  # logarithm of each class's share of all words
    word_prior: np.ndarray  # logarithm of each word's share of its class, by class and place in it

    @property
    def padding(self) -> int:
        """Stands for places before and after a text."""
        return self.rare + 1


def common_words(counts: DataFrame, share: float = COMMON_SHARE) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = counts.where(F.col("n") >= share * total).collect()
    rows.sort(key=lambda row: (-row["n"], row["word"]))
    width = max(1, int(np.ceil(np.sqrt(len(rows)))))
    classes = -(-len(rows) // width)
    held = np.zeros(classes * width)
    held[: len(rows)] = [row["n"] for row in rows]
    held = held.reshape(classes, width)
    n_rare = total - int(held.sum())
    mass = np.append(held.sum(axis=1), max(n_rare, UNSEEN))
    with np.errstate(divide="ignore"):
        word_prior = np.maximum(np.log(held / mass[:-1, None]), -1e4)
    ids = {bytes(row["word"]): place for place, row in enumerate(rows)}
    return Vocabulary(ids, width, classes * width, n_rare, np.log(mass / mass.sum()).astype(np.float32), word_prior.astype(np.float32))


@dataclass(frozen=True)
class Words:
    """The words of some texts in a row, with room between texts."""

    stream: np.ndarray
    places: np.ndarray  # where in the stream the words are
    words: list[list[bytes]]

    def windows(self, size: int = BATCH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Neighbours and word of up to ``size`` places at a time."""
        for first in range(0, self.places.size, size):
            places = self.places[first : first + size]
            yield self.stream[places[:, None] + NEIGHBOURS], self.stream[places]


def look_up(texts: list[bytes | None], vocabulary: Vocabulary) -> Words:
    room = np.full(2, vocabulary.padding, np.int32)
    parts, words = [room], [(text or b"").lower().split() for text in texts]
    for own in words:
        parts += (np.fromiter(map(vocabulary.ids.get, own, repeat(vocabulary.rare)), np.int32, len(own)), room)
    stream = np.concatenate(parts)
    return Words(stream, np.flatnonzero(stream != vocabulary.padding), words)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BYTES_AT_ONCE`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    firsts = np.unique(np.cumsum(sizes) // BYTES_AT_ONCE, return_index=True)[1]
    for first, end in zip(firsts, np.append(firsts[1:], batch.num_rows)):
        yield batch.slice(first, end - first)


class WindowNetwork:
    """Probabilities of a word from the words around it."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None) -> None:
        classes = vocabulary.class_prior.size
        shapes = ((vocabulary.padding + 1, HIDDEN), (HIDDEN,), (HIDDEN, classes), (classes - 1, HIDDEN, vocabulary.width))
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        random = np.random.default_rng(7)
        # each neighbour's place weighs the parts of a word's vector in its own fixed way
        self.by_place = random.normal(0, 1, (NEIGHBOURS.size, HIDDEN)).astype(np.float32)
        self.weights = (random.normal(0, 0.1, ends[-1]) if weights is None else weights).astype(np.float32)
        self.context, self.bias, self.classes, self.words = (
            part.reshape(shape) for part, shape in zip(np.split(self.weights, ends[:-1]), shapes)
        )
        self.vocabulary = vocabulary

    def hidden(self, around: np.ndarray) -> np.ndarray:
        total = np.tile(self.bias, (len(around), 1))
        for place, weights in enumerate(self.by_place):
            total += self.context.take(around[:, place], axis=0) * weights
        return np.tanh(total, out=total)

    def class_values(self, hidden: np.ndarray) -> np.ndarray:
        return hidden @ self.classes + self.vocabulary.class_prior

    def word_values(self, hidden: np.ndarray, of_class: int) -> np.ndarray:
        """How strongly the words of one class are expected, given that class."""
        return hidden @ self.words[of_class] + self.vocabulary.word_prior[of_class]

    def by_class(self, classes: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Each class of common words among the sorted ``classes``, with its rows."""
        ends = np.searchsorted(classes, np.arange(len(self.words) + 1)).tolist()
        for of_class, (first, end) in enumerate(zip(ends, ends[1:])):
            if first < end:
                yield of_class, slice(first, end)

    def log_chances(self, around: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Logarithm of each target's probability; of a rare word, that of the rare class."""
        order, classes, places = self._sorted(targets)
        hidden = self.hidden(around.take(order, axis=0))
        chances = _chances(self.class_values(hidden), classes)
        for of_class, part in self.by_class(classes):
            chances[part] *= _chances(self.word_values(hidden[part], of_class), places[part])
        found = np.empty_like(chances)
        found[order] = np.log(np.maximum(chances, 1e-30))
        return found

    def learn(self, around: np.ndarray, targets: np.ndarray) -> None:
        """One step of gradient descent on the log-loss of some words."""
        order, classes, places = self._sorted(targets)
        around, rows = around.take(order, axis=0), np.arange(targets.size)
        hidden = self.hidden(around)
        error = _softmax(self.class_values(hidden))
        error[rows, classes] -= 1
        back = error @ self.classes.T
        self.classes -= _rate(targets.size) * (hidden.T @ error)
        for of_class, part in self.by_class(classes):
            seen, size = hidden[part], part.stop - part.start
            error = _softmax(self.word_values(seen, of_class))
            error[rows[:size], places[part]] -= 1
            back[part] += error @ self.words[of_class].T
            self.words[of_class] -= (seen * _rate(size)).T @ error
        back *= 1 - hidden * hidden
        self.bias -= _rate(targets.size) * back.sum(axis=0)
        order, words, firsts = _groups(around.ravel(order="F"))
        steps = np.concatenate([back * weights for weights in self.by_place]).take(order, axis=0)
        times = np.diff(firsts, append=order.size)
        self.context[words] -= np.add.reduceat(steps, firsts, axis=0) * _rates(times)[:, None]

    def _sorted(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order that sorts targets by class, and in that order their classes and places in the class."""
        classes = (targets // self.vocabulary.width).astype(np.min_scalar_type(len(self.words)))  # short integers sort fastest
        order = np.argsort(classes, kind="stable")
        classes = classes[order].astype(np.int64)
        return order, classes, targets[order] - classes * self.vocabulary.width


def _rate(times: int) -> float:
    """Step for a sum of ``times`` gradients: up to ``STEPS_AT_ONCE`` count in full, more are averaged down to that."""
    return LEARNING_RATE * min(1, STEPS_AT_ONCE / times)


def _rates(times: np.ndarray) -> np.ndarray:
    return np.float32(LEARNING_RATE) * np.minimum(1, STEPS_AT_ONCE / times).astype(np.float32)


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts ``values``, the different values, and where each one's group begins in that order."""
    order = np.argsort(values.astype(np.min_scalar_type(int(values.max()))), kind="stable")  # short integers sort fastest
    held = values[order]
    firsts = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
    return order, held[firsts], firsts


def _exponentials(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials, in place of the values, and their sum in each row."""
    np.exp(np.minimum(values, 80, out=values), out=values)
    return values, values @ np.ones(values.shape[1], np.float32) + np.float32(1e-30)


def _softmax(values: np.ndarray) -> np.ndarray:
    values, sums = _exponentials(values)
    values /= sums[:, None]
    return values


def _chances(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One entry of each row of the softmax."""
    values, sums = _exponentials(values)
    return values[np.arange(places.size), places] / sums


def train(documents: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> WindowNetwork:
    """Train on every text once; each round continues from the average of the last."""
    network = WindowNetwork(vocabulary)
    texts = _texts(documents)
    for turn in range(rounds):
        start = network.weights

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = WindowNetwork(vocabulary, start.copy()), 0
            for batch in batches:
                for portion in _portions(batch):
                    for around, targets in look_up(portion["text"].to_pylist(), vocabulary).windows():
                        own.learn(around, targets)
                        seen += targets.size
            if seen:
                total = np.append(own.weights * float(seen), seen).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["vector"])

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        total = sum_vectors(part.mapInArrow(learn, "vector binary"))
        if total is not None:
            network = WindowNetwork(vocabulary, total[:-1] / total[-1])
    return network


def pseudo_likelihoods(documents: DataFrame, network: WindowNetwork, counts: DataFrame) -> DataFrame:
    """Each document's ``n_words``, ``log_likelihood`` and ``per_word`` (the mean of a word), with its ``doc_id``."""
    vocabulary = network.vocabulary
    frequent = counts.where(F.col("n") >= CARRIED_SHARE * vocabulary.n_rare).collect()
    shares = {bytes(row["word"]): float(np.log(row["n"] / (vocabulary.n_rare + 1))) for row in frequent}
    names = ["doc_id", "n_words", "known", "rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in _portions(batch):
                words = look_up(portion["text"].to_pylist(), vocabulary)
                lengths = np.array(list(map(len, words.words)), np.int64)
                of_text = np.repeat(np.arange(lengths.size), lengths)
                chances = np.concatenate([np.zeros(0), *(network.log_chances(*window) for window in words.windows(SCORED_AT_ONCE))])
                is_rare = words.stream[words.places] == vocabulary.rare
                rare = list(compress(chain.from_iterable(words.words), is_rare.tolist()))
                own = np.fromiter(map(shares.get, rare, repeat(np.nan)), float, len(rare))
                chances[is_rare] += np.nan_to_num(own)
                missing = np.isnan(own)
                ends = np.cumsum(np.bincount(of_text[is_rare][missing], minlength=lengths.size))
                others = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(list(compress(rare, missing.tolist())), pa.binary()))
                known = np.bincount(of_text, chances, lengths.size).astype(float)
                yield pa.RecordBatch.from_arrays([portion["doc_id"], pa.array(lengths), pa.array(known), others], names)

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(score, f"doc_id {kind}, n_words long, known double, rare array<binary>")
    # stored, so that the row numbers stay the same when a task is repeated
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "likelihoods")
    of_word = F.log(F.coalesce("n", F.lit(UNSEEN)) / F.lit(float(vocabulary.n_rare + 1)))
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(F.sum(of_word).alias("shares"))
    total = F.col("known") + F.coalesce("shares", F.lit(0.0))
    return found.join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).otherwise(0.0).alias("per_word")
    )


def _texts(documents: DataFrame) -> DataFrame:
    return documents.where("text IS NOT NULL").select(F.col("text").cast("binary").alias("text"))
