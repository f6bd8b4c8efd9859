import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import scoring
from ledgerlens.llm.scoring import WindowNetwork, common_words, count_words, look_up, pseudo_likelihoods, train
from ledgerlens.llm.texts import stored


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def _per_word(spark, texts, network, counts):
    return [row["per_word"] for row in pseudo_likelihoods(_documents(spark, texts), network, counts).orderBy("doc_id").collect()]


def test_text_beats_words_swapped_for_equally_frequent_ones(spark):
    """A made-up language of 3,000 equally frequent words in 100 topics: a text keeps to one topic."""
    random = np.random.default_rng(1)

    def text(topic):
        return " ".join(f"t{topic}w{word}" for word in random.integers(0, 30, 80))

    documents = _documents(spark, [text(topic) for _ in range(60) for topic in range(100)]).coalesce(1)
    counts = count_words(documents)
    vocabulary = common_words(counts)
    assert len(vocabulary.ids) == 3000
    network = train(documents, vocabulary)
    real = [text(topic) for topic in range(100)]
    words = [word for line in real for word in line.split()]
    random.shuffle(words)
    swapped = [" ".join(words[first : first + 80]) for first in range(0, len(words), 80)]
    scores = np.array(_per_word(spark, real + swapped, network, counts)).reshape(2, 100)
    assert scores[0].mean() > scores[1].mean() + 0.5
    assert (scores[0] > scores[1]).mean() > 0.9


def test_probabilities_sum_to_one(spark):
    counts = count_words(_documents(spark, ["a a a a b b b c c d", "a b c e f"]))
    vocabulary = common_words(counts, share=0.15)
    assert sorted(vocabulary.ids) == [b"a", b"b", b"c"] and vocabulary.n_rare == 3
    network = WindowNetwork(vocabulary)
    around = np.tile(next(look_up([b"a b c d"], vocabulary).windows())[0][1], (4, 1))
    chances = np.exp(network.log_chances(around, np.array([0, 1, 2, vocabulary.rare])))
    assert chances.sum() == pytest.approx(1, abs=1e-4)


def test_scores_by_plain_sums(spark):
    """Each word's probability, taken one at a time from the weights and from a plain count."""
    texts = ["The cat saw the dog", "the dog saw a bird", "", "the the the bird"]
    documents = _documents(spark, texts)
    counts = count_words(documents)
    plain = Counter(word for text in texts for word in text.lower().encode().split())
    assert {bytes(row["word"]): row["n"] for row in counts.collect()} == plain
    vocabulary = common_words(counts, share=0.12)
    network = train(documents, vocabulary)
    rows = {row["doc_id"]: row for row in pseudo_likelihoods(documents, network, counts).collect()}
    for doc_id, text in enumerate(texts):
        words = text.lower().encode().split()
        ids = [vocabulary.padding] * 2 + [vocabulary.ids.get(word, vocabulary.rare) for word in words] + [vocabulary.padding] * 2
        total = 0.0
        for place, word in enumerate(words):
            around = [ids[place], ids[place + 1], ids[place + 3], ids[place + 4]]
            hidden = np.tanh(network.bias + sum(network.context[near] * network.by_place[i] for i, near in enumerate(around)))
            values = np.exp(hidden @ network.classes + vocabulary.class_prior)
            of_class, at = divmod(ids[place + 2], vocabulary.width)
            total += math.log(values[of_class] / values.sum())
            if word in vocabulary.ids:
                values = np.exp(hidden @ network.words[of_class] + vocabulary.word_prior[of_class])
                total += math.log(values[at] / values.sum())
            else:
                total += math.log(plain[word] / (vocabulary.n_rare + 1))
        assert rows[doc_id]["n_words"] == len(words)
        assert rows[doc_id]["log_likelihood"] == pytest.approx(total, abs=1e-3)


def test_odd_texts(odd_documents, no_documents):
    for documents in (odd_documents, no_documents):
        counts = count_words(documents)
        network = train(documents, common_words(counts))
        rows = pseudo_likelihoods(odd_documents, network, counts).collect()
        expected = odd_documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
        assert Counter((r["doc_id"], r["n_words"]) for r in rows) == Counter((r["doc_id"], len(r["text"].encode().split())) for r in expected)
        assert all(r["log_likelihood"] < 0 or not r["n_words"] for r in rows)
    assert pseudo_likelihoods(no_documents, network, counts).isEmpty()


def test_carried_shares_equal_looked_up_ones(spark, monkeypatch):
    """Made-up texts with many rare words: frequent ones are not sent to the join, and scores stay the same."""
    random = np.random.default_rng(2)
    texts = [" ".join(f"w{int(word)}" for word in random.zipf(1.3, 300) % 5000) for _ in range(40)]
    documents = _documents(spark, texts)
    counts = count_words(documents)
    network = train(documents, common_words(counts, share=0.01))
    scores, joined = [], []
    for share in (2.0, 1e-3):
        monkeypatch.setattr(scoring, "CARRIED_SHARE", share)
        monkeypatch.setattr(scoring, "stored", lambda found, job: joined.append(found.select(F.sum(F.size("rare"))).first()[0]) or stored(found, job))
        scores.append(_per_word(spark, texts, network, counts))
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    assert 0 < joined[1] < 0.7 * joined[0]
