import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm.spelling import near_words, spelling_forms, written_words


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words():
    random.seed(5)
    words = []
    for _ in range(60):
        word = "".join(random.choices("abéÿ", k=random.randint(6, 9)))
        words += [word] * random.choice((4, 5, 30, 200))
        at = random.randrange(len(word))
        words += [word[:at] + random.choice(("", "a", "ÿb")) + word[at + 1 :]] * random.choice((5, 6, 40))
    words += ["kettel"] * 5 + ["kettels"] * 30 + ["kettelsy"] * 200
    return words + ["x" * 3000] * 5 + ["x" * 3001] * 25 + ["short"] * 99 + [None] * 9


def test_forms_equal_comparing_all_words(spark):
    occurrences = made_up_words()
    counts = {word: n for word, n in Counter(occurrences).items() if word and n >= 5 and len(word) >= 6}
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other), default=None) for word, others in near.items()}
    forms = {word: other if other and counts[other] >= 5 * counts[word] else None for word, other in best.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    words = spark.createDataFrame([(word,) for word in occurrences], "word string")
    found = {row["word"]: row.asDict() for row in spelling_forms(words).collect()}
    assert found == {word: {"word": word, "form": forms[word], "root": root(word), "n": n, "n_near": len(near[word]), "form_n": counts.get(forms[word])}
                     for word, n in counts.items()}
    assert any(forms[word] and forms[forms[word]] for word in counts)


def test_passes_over_parts_of_the_filters_find_the_same_pairs(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.spelling.SHARD_WORDS", 16)
    counts = {word: n for word, n in Counter(made_up_words()).items() if word and len(word) >= 6}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = {frozenset((a, b)) for a in counts for b in counts if a < b and one_edit_apart(a, b)}
    for filter_bytes in (1, 400, 1 << 20):
        pairs = [frozenset((row["word"], row["near"])) for row in near_words(vocabulary, filter_bytes).collect()]
        assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_words_are_whole_runs_of_letters_and_short_runs_are_never_made(spark):
    texts = ["Kettles,kettle's ÀÉÎÕÜÿ short  sixsix5sevens\nΩmegaword-", "", None, "a" * 9000, "abcde fghij", "\U0001f600letters\U0001f600", "l'Éclair×÷ PLURALS plurals"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, texts[0])]
    words = written_words(spark.createDataFrame(rows, "doc_id long, text string"))
    runs = [(i, run) for i, text in rows for run in re.split("[^A-Za-zÀ-ÿ]+", text or "") if len(run) >= 6]
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    assert sorted(map(tuple, words.collect()), key=repr) == sorted(((i, run.translate(lower)) for i, run in runs), key=repr)
    plan = words._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan and "Filter" not in plan


def test_words_of_odd_texts(spark, odd_documents, no_documents):
    words = {(row["doc_id"], row["word"]) for row in written_words(odd_documents).collect()}
    assert (9, "ünïcödé") not in words and (9, "Ünïcödé") in words and all(len(word) >= 6 for _, word in words)
    assert spelling_forms(written_words(no_documents)).collect() == []
    assert spelling_forms(written_words(odd_documents.where(F.col("doc_id") == 6))).collect() == []
